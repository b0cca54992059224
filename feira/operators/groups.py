"""Per-key deduplication and top-N selection. Rows are reduced map-side, so hot keys do not skew the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key_cols: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the lowest ``order_col`` for each key. Tied rows must be exact duplicates."""
    agg_exprs = [
        F.min_by(name, order_col).alias(name)
        for name in df.columns
        if name not in key_cols
    ]
    return df.groupBy(*key_cols).agg(*agg_exprs).select(*df.columns)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``version_cols`` values for each key, comparing columns from left to right."""
    return top_per_key(
        df, key_cols, [F.desc(name) for name in version_cols], 1, "_rank"
    ).drop("_rank")


def top_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the top ``limit`` rows for each key, numbered from 1 in ``rank_col``.

    Spark pushes a constant limit on a row number down to each map task, so a task shuffles at most ``limit``
    rows per key, regardless of how many it reads.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    )
    return ranked_df.where(F.col(rank_col) <= limit)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
