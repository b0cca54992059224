"""Size estimation and skew detection for DataFrames, so that operators can choose a suitable plan."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.session import tune_shuffle_partitions, max_group_rows, shuffle_partitions
from feira.sources.scratch import materialize, materialize_with_metrics

# Low estimate of the size of one row in Parquet.
STORED_ROW_BYTES = 12

# Expected number of sampled rows for a group at the size limit during hot group detection.
SAMPLED_ROWS_AT_LIMIT = 200

# Up to this input size any plan is fast, and materializing a result would cost more than it saves.
TRIVIAL_BYTES = 5 * 2**20

# Input size per task for steps with a high per-row cost.
COMPUTE_HEAVY_TASK_BYTES = 2**20


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of the sources of ``df``. Spark gets it from the file listing, so no job runs."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )


def ensure_shuffle_partitions(table: DataFrame) -> DataFrame:
    """Ensure the session has enough shuffle partitions for a newly loaded table, and return the table unchanged."""
    tune_shuffle_partitions(table.sparkSession, estimate_input_bytes(table))
    return table


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to give the planner reliable size statistics, unless its input is clearly small.

    Use it on an aggregate before joining it to a large table. The planner assumes an aggregate is as large
    as its input, and cannot apply skew handling to a join directly on top of one. Once materialized, the
    aggregate is broadcast if it is under the threshold, and otherwise joined with skewed partitions split.
    """
    threshold_bytes = min(
        TRIVIAL_BYTES, max_group_rows(df.sparkSession) * STORED_ROW_BYTES
    )
    return df if estimate_input_bytes(df) <= threshold_bytes else materialize(df)


def estimate_compute_heavy_tasks(df: DataFrame) -> int:
    """Estimate the task count for a step that is far more expensive than its input size suggests."""
    spark = df.sparkSession
    tasks_by_size = min(
        estimate_input_bytes(df) // COMPUTE_HEAVY_TASK_BYTES, shuffle_partitions(spark)
    )
    return max(tasks_by_size, spark.sparkContext.defaultParallelism)


@dataclass(frozen=True)
class HotGroups:
    """The groups that are too large for one task, one row each, and their estimated total row count."""

    groups: DataFrame
    key: Sequence[str]
    total_rows: int

    def inside(self, df: DataFrame) -> DataFrame:
        return null_safe_join(df, self.groups, self.key, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        return null_safe_join(df, self.groups, self.key, "left_anti")


def find_hot_groups(
    df: DataFrame,
    key: Sequence[str],
    limit: int | None = None,
    summaries: Sequence[Column] = (),
) -> HotGroups | None:
    """Return the groups with more than about ``limit`` rows (default: the session's limit), or None if there are none.

    Group sizes and the aliased ``summaries`` aggregates are computed from a sample. The result is only used to
    choose between two exact plans, so misclassifying a group near the limit is harmless.
    """
    limit = limit or max_group_rows(df.sparkSession)
    if estimate_input_bytes(df) <= limit * STORED_ROW_BYTES:
        return None
    fraction = min(1.0, SAMPLED_ROWS_AT_LIMIT / limit)
    group_sizes = (
        df.sample(fraction, seed=0)
        .groupBy(*key)
        .agg((F.count("*") / fraction).alias("_rows"), *summaries)
    )
    hot_df, metrics = materialize_with_metrics(
        group_sizes.where(F.col("_rows") > limit), F.sum("_rows").alias("total")
    )
    return (
        HotGroups(hot_df.drop("_rows"), key, int(metrics["total"]))
        if metrics["total"]
        else None
    )


def null_safe_join(
    df: DataFrame, groups: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to per-group data. Null keys match each other, as in ``groupBy`` and unlike in a plain join."""
    aliases = {name: f"_group_{name}" for name in key}
    join_condition = reduce(
        operator.and_,
        (F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()),
    )
    return df.join(groups.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
