"""Salted joins for skewed data, where a single join key may account for a large fraction of the rows.

Adaptive query execution detects skew by partition bytes, so it misses a hot key whose rows are narrow or compress well.
These joins use row counts instead.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.operators.sizing import find_hot_groups
from feira.session import shuffle_partitions

SALT = "_salt"

# A key gets one salt per ROWS_PER_SALT rows, capped at SALTS_PER_PARTITION for each shuffle partition.
ROWS_PER_SALT = 128
SALTS_PER_PARTITION = 4

# Maximum number of keys to salt, largest first. This bounds the broadcast, and no remaining key can account for
# more than 1 / SALTED_KEYS of the rows.
SALTED_KEYS = 20_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    sizes: DataFrame,
    spread: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``df`` to ``lookup_df``, which has only a few rows per key, salting the hot keys.

    ``sizes`` has at most one row per key, with the row count in its last column. The rows of a hot key are
    distributed across tasks by the hash of ``spread``, and its lookup rows are replicated for each salt. Rows with
    a null key are distributed too. Wrong or missing sizes can leave skew, but never change the result.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"repeated facts would show in a {how} join")
    salted_df, replicated_df = salt_join_sides(df, lookup_df, key, sizes, spread)
    return salted_df.join(replicated_df, [*key, SALT], how).drop(SALT)


def salt_join_sides(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    sizes: DataFrame,
    spread: Column | str,
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a :func:`salted_join`, ready to be joined on the key and the ``SALT`` column."""
    max_salts = SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    large_keys = sizes.toDF(*key, "_rows").where(F.col("_rows") > ROWS_PER_SALT)
    top_keys = large_keys.orderBy(F.desc("_rows"), *key).limit(SALTED_KEYS)
    required_salts = F.least(F.ceil(F.col("_rows") / ROWS_PER_SALT), F.lit(max_salts))
    salted_keys = F.broadcast(top_keys.select(*key, required_salts.alias("_salts")))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(salted_keys, list(key), "left")
            .withColumn(SALT, salt)
            .drop("_salts")
        )

    num_salts = F.coalesce("_salts", F.lit(1))
    has_null_key = reduce(operator.or_, map(F.isnull, key))
    salted_df = with_salt(
        df,
        F.pmod(
            F.xxhash64(spread), F.when(has_null_key, max_salts).otherwise(num_salts)
        ),
    )
    return salted_df, with_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )


def auto_salted_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a :func:`salted_join` without precomputed key counts, detecting hot keys from a sample.

    Rows are salted by their input partition ID, so that even exact duplicates are spread across tasks.
    """
    hot = find_hot_groups(df, key)
    if hot is None:
        return df.join(lookup_df, list(key), how)
    return salted_join(
        df,
        lookup_df,
        key,
        hot.groups.select(*key, F.lit(hot.total_rows)),
        F.spark_partition_id(),
        how,
    )
