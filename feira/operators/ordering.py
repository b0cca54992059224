"""Running aggregates, row numbers and ntiles that never put a large group, or a whole table, into one task."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from feira.operators.sizing import HotGroups, null_safe_join, materialize_unless_small
from feira.session import max_group_rows, shuffle_partitions
from feira.sources.scratch import materialize, materialize_with_metrics

# monotonically_increasing_id() stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33

# Margin on either side of a tile boundary estimated from a sample, in standard deviations.
_BRACKET_DEVIATIONS = 3


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    hot: HotGroups | None,
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums (0 if none) and maxima (null if none) over the preceding rows of each row's group.

    A regular group uses one window partition. A ``hot`` group is range-partitioned into slices, each windowed
    separately and combined with the totals of the preceding slices. ``order`` must break any ties that matter.
    """
    spark, sums, maxima = df.sparkSession, sums or {}, maxima or {}
    if hot is None or hot.total_rows <= max_group_rows(spark):
        return _with_window_aggregates(df, key, order, sums, maxima)

    num_slices = min(
        math.ceil(hot.total_rows / max_group_rows(spark)), shuffle_partitions(spark)
    )
    # Range boundaries come from a sample, so materialize the slices to keep them identical in both downstream plans.
    sliced = materialize(
        hot.inside(df)
        .repartitionByRange(num_slices, *key, *order)
        .withColumn("_slice", F.spark_partition_id())
    )
    slice_key = [*key, "_slice"]
    carry_columns = {name: f"_carried_{name}" for name in [*sums, *maxima]}
    slice_totals = sliced.groupBy(*slice_key).agg(
        *(F.sum(value).alias(carry_columns[name]) for name, value in sums.items()),
        *(F.max(value).alias(carry_columns[name]) for name, value in maxima.items()),
    )
    preceding_totals = _with_window_aggregates(
        slice_totals,
        key,
        ["_slice"],
        sums={carry_columns[name]: F.col(carry_columns[name]) for name in sums},
        maxima={carry_columns[name]: F.col(carry_columns[name]) for name in maxima},
    )
    partitioned_by_slice = null_safe_join(
        sliced, materialize_unless_small(preceding_totals), slice_key
    ).repartitionById(num_slices, "_slice")
    hot_df = _with_window_aggregates(
        partitioned_by_slice, slice_key, order, sums, maxima
    ).withColumns(
        {name: F.col(name) + F.col(carry_columns[name]) for name in sums}
        | {name: F.greatest(name, carry_columns[name]) for name in maxima}
    )
    regular_df = _with_window_aggregates(hot.outside(df), key, order, sums, maxima)
    return regular_df.unionByName(hot_df.select(*regular_df.columns))


def _with_window_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            name: F.coalesce(F.sum(value).over(preceding_window), F.lit(0))
            for name, value in sums.items()
        }
        | {name: F.max(value).over(preceding_window) for name, value in maxima.items()}
    )


def with_position(
    df: DataFrame, order: Sequence[Column | str], name: str = "position"
) -> DataFrame:
    """Add a global 1-based row number using one range-partitioned sort. Only partition sizes are collected."""
    ranked = materialize(
        df.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    partition_sizes = dict(ranked.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    partition_offsets = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )
    return ranked.withColumn(
        name,
        F.get(partition_offsets, partition_id)
        + F.col(name).bitwiseAND(2**_ROW_BITS - 1),
    )


def with_ntiles(
    df: DataFrame, num_tiles: int, measures: Mapping[str, Column], tiebreak: str
) -> DataFrame:
    """Add SQL's ``NTILE`` for each integer measure, in descending order with ties broken by the unique ``tiebreak``.

    Only the last entry of each tile is collected. Rows are assigned to tiles by comparison with those boundaries,
    which avoids a join. Measures must not be null.
    """
    df, metrics = materialize_with_metrics(df, F.count("*").alias("count"))
    tile_size, remainder = divmod(metrics["count"], num_tiles)
    boundary_ranks = {
        tile * tile_size + min(tile, remainder) for tile in range(1, num_tiles)
    }

    values = F.array(*(measure.cast("bigint") for measure in measures.values()))
    entries = df.select(
        F.posexplode(values).alias("measure", "value"),
        F.col(tiebreak).alias("tiebreak"),
    )
    if metrics["count"] <= max_group_rows(df.sparkSession):
        boundaries = _collect_at_ranks(entries, boundary_ranks)
    else:
        boundaries = _collect_at_ranks_bucketed(
            entries, boundary_ranks, metrics["count"], len(measures)
        )

    def assign_tile(index: int, measure: Column) -> Column:
        return 1 + _count_preceding_boundaries(
            measure,
            F.col(tiebreak),
            [row for row in boundaries if row.measure == index],
        )

    return df.withColumns(
        {
            name: assign_tile(index, measure)
            for index, (name, measure) in enumerate(measures.items())
        }
    )


def _count_preceding_boundaries(
    value: Column, tiebreak: Column, boundaries: Sequence[Row]
) -> Column:
    """Count the ``boundaries`` that sort before an entry."""
    precedes_flags = (
        (value < row.value) | ((value == row.value) & (tiebreak > row.tiebreak))
        for row in boundaries
    )
    return sum((flag.cast("int") for flag in precedes_flags), F.lit(0))


def _collect_at_ranks(entries: DataFrame, ranks: Collection[int]) -> list[Row]:
    """Collect each measure's entries at the given 1-based ranks. Each measure must fit in one task."""
    rank = F.row_number().over(
        Window.partitionBy("measure").orderBy(F.desc("value"), "tiebreak")
    )
    return (
        entries.withColumn("position", rank)
        .where(F.col("position").isin(list(ranks)))
        .collect()
    )


def _collect_at_ranks_bucketed(
    entries: DataFrame, ranks: Collection[int], count: int, num_measures: int
) -> list[Row]:
    """Like :func:`_collect_at_ranks`, but scales to any ``count`` of entries per measure.

    A sample splits each measure into buckets, with a narrow one around each rank. Exact counts then identify the
    buckets that contain the ranks, and only those are sorted. The sample affects performance, not the result.
    """
    sample_size = max_group_rows(entries.sparkSession)
    fraction = sample_size / count
    margin = _BRACKET_DEVIATIONS * math.sqrt(sample_size)
    sample_ranks = {
        round(rank * fraction + sign * margin) for rank in ranks for sign in (-1, 1)
    }
    boundaries = _collect_at_ranks(entries.sample(fraction, seed=0), sample_ranks)
    buckets_per_measure = len(sample_ranks) + 1
    bucket_indexes = (
        _count_preceding_boundaries(
            F.col("value"),
            F.col("tiebreak"),
            [row for row in boundaries if row.measure == index],
        )
        for index in range(num_measures)
    )
    entries = entries.withColumn(
        "bucket",
        F.col("measure") * buckets_per_measure
        + F.get(F.array(*bucket_indexes), "measure"),
    )
    bucket_sizes = dict(entries.groupBy("bucket").count().collect())
    bucket_ends = list(
        accumulate(
            bucket_sizes.get(bucket, 0)
            for bucket in range(num_measures * buckets_per_measure)
        )
    )

    global_ranks = [
        index * count + rank for index in range(num_measures) for rank in ranks
    ]
    bucket_by_rank = {rank: bisect_left(bucket_ends, rank) for rank in global_ranks}
    selected_buckets = sorted(set(bucket_by_rank.values()))
    selected_ends = dict(
        zip(
            selected_buckets,
            accumulate(bucket_sizes[bucket] for bucket in selected_buckets),
            strict=True,
        )
    )
    target_ranks = [
        rank - bucket_ends[bucket] + selected_ends[bucket]
        for rank, bucket in bucket_by_rank.items()
    ]
    ranked = with_position(
        entries.where(F.col("bucket").isin(selected_buckets)),
        ["measure", F.desc("value"), "tiebreak"],
    )
    return ranked.where(F.col("position").isin(target_ranks)).collect()
