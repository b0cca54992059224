"""Deterministic fixed-size sampling, independent of row order and partitioning."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deterministic_sample(
    df: DataFrame, unique_id: str, size: int, seed: int
) -> DataFrame:
    """Return the ``size`` rows whose IDs have the smallest seeded hashes, or all rows if there are fewer.

    A plain top-k would have every task send ``size`` rows to the final task. Hashes are uniform, so pre-filtering
    to the lowest ones, with a margin of ten standard deviations, bounds the shuffle.
    """
    id_hash = F.xxhash64(F.lit(seed), unique_id)
    fraction = (size + 10 * math.sqrt(size) + 100) / max(df.count(), 1)
    if fraction < 1:
        df = df.where(id_hash < int(fraction * 2**64) - 2**63)
    return df.orderBy(id_hash, unique_id).limit(size)
