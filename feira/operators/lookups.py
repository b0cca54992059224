"""Semi and anti joins that filter a large table by a much smaller batch of keys.

Spark broadcasts a small batch automatically. Larger batches rely on runtime filters and adaptive query execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def matching(table: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``table`` whose key is in ``batch``.

    Spark cannot broadcast the preserved side of an outer or anti join, so use this to pre-filter the other side.
    """
    return table.join(batch.select(*key), list(key), "left_semi")


def excluding(table: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``table`` whose key is not in ``batch``."""
    return table.join(batch.select(*key), list(key), "left_anti")
