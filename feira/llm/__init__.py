"""Text corpus preprocessing for LLM training: filtering, deduplication, formatting, tokenization and packing.

Nothing else in Feira depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
