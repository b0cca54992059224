"""Overlap counts, point lookups and non-overlapping selection for keyed intervals, without a pairwise self-join.

Intervals are rows with a ``key`` column, integer bounds ``lower`` (inclusive) and ``upper`` (exclusive)
with ``lower < upper``, and a unique, sortable ``priority``. The smallest priority value takes precedence.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.operators.groups import union_all
from feira.operators.ordering import with_running_aggregates
from feira.operators.sizing import HotGroups, find_hot_groups, materialize_unless_small
from feira.session import max_group_rows
from feira.sources.scratch import materialize

# Maximum intervals per key for a direct join. Comparing a point with this many intervals costs about as much
# as sorting it.
MAX_DIRECT_COMPARISONS = 256

# Greedy selection keeps the accepted intervals in a sorted list, which stays fast up to about this size.
REPLAY_BATCH_SIZE = 100_000


def _explode_endpoints(intervals: DataFrame, key: str) -> DataFrame:
    """Emit one row per endpoint. Sorting by ``at`` and ``opens`` closes an interval before an adjacent one opens."""
    endpoints_sql = "inline(array(named_struct('at', lower, 'opens', 1), named_struct('at', upper, 'opens', 0)))"
    return intervals.selectExpr(key, "priority", endpoints_sql)


def count_overlaps(intervals: DataFrame, key: str) -> DataFrame:
    """Return the ``overlap_count`` and ``starts_later`` flag of each interval.

    ``starts_later`` is true if an overlapping interval precedes it in (lower, priority) order.

    An interval overlaps those that open before it closes, except those that close before it opens, so two
    running counts over the sorted endpoints are enough.
    """
    opens = F.col("opens")
    running_counts = with_running_aggregates(
        _explode_endpoints(intervals, key),
        [key],
        ["at", "opens", "priority"],
        find_hot_groups(intervals, [key]),
        sums={"opened": opens, "closed": 1 - opens},
    )
    return running_counts.groupBy(key, "priority").agg(
        F.expr("sum(if(opens = 1, -closed, opened - 1)) AS overlap_count"),
        F.expr("bool_or(opens = 1 AND opened > closed) AS starts_later"),
    )


def find_best_covering_interval(
    points: DataFrame, intervals: DataFrame, key: str, hot: HotGroups | None
) -> DataFrame:
    """Return each distinct point covered by an interval of its key, with the smallest covering ``priority``.

    The ``at`` column gives a point's position. Keys with few intervals are joined directly. For other
    keys, the intervals are first flattened into a timeline, which is merged with the points in time order.
    ``hot`` identifies the keys with too many points and intervals to merge in one task.
    """

    def join_directly(sparse_intervals: DataFrame) -> DataFrame:
        covered_points = points.join(
            sparse_intervals.select(key, "lower", "upper", "priority"), key
        ).where("lower <= at AND at < upper")
        return covered_points.groupBy(*points.columns).agg(
            F.min("priority").alias("priority")
        )

    dense_groups = find_hot_groups(
        intervals,
        [key],
        min(MAX_DIRECT_COMPARISONS, max_group_rows(points.sparkSession)),
    )
    if dense_groups is None:
        return join_directly(intervals)

    timeline = materialize_unless_small(
        _build_priority_timeline(dense_groups.inside(intervals), key)
    )
    merged = with_running_aggregates(
        union_all([timeline, dense_groups.inside(points).distinct()]),
        [key],
        [
            "at",
            F.asc_nulls_last("step"),
            *(name for name in points.columns if name not in (key, "at")),
        ],
        hot,
        maxima={
            "_latest": F.when(F.col("step").isNotNull(), F.struct("step", "priority"))
        },
    )
    covered_points = merged.where(
        "step IS NULL AND _latest.priority IS NOT NULL"
    ).select(*points.columns, "_latest.priority")
    return join_directly(dense_groups.outside(intervals)).unionByName(covered_points)


def _build_priority_timeline(intervals: DataFrame, key: str) -> DataFrame:
    """Number each key's endpoints as steps, and find the smallest active priority from each ``step`` to the next.

    Steps are grouped into aligned blocks of 1, 2, 4, ... as in a segment tree. An interval is the union of
    at most two blocks of each size, and a step lies in one of each size, so the cost is O(n log n).
    """
    hot = find_hot_groups(intervals, [key])
    numbered = with_running_aggregates(
        _explode_endpoints(intervals, key),
        [key],
        ["at", "priority"],
        hot,
        sums={"step": F.lit(1)},
    )
    steps = materialize_unless_small(numbered.withColumn("step", F.col("step") + 1))
    spans = steps.groupBy(key, "priority").agg(
        F.min("step").alias("start"), F.max("step").alias("stop")
    )
    block_priorities = (
        spans.selectExpr(
            "*", "explode(sequence(0, length(bin(stop - start)) - 1)) AS level"
        )
        .selectExpr(
            "*",
            "shiftright(start - 1, level) + 1 AS first",
            "shiftright(stop, level) - 1 AS last",
        )
        .where("first <= last")
        .selectExpr(
            key,
            "priority",
            "level",
            "explode(array_distinct(array(first, last))) AS block",
        )
        .groupBy(key, "level", "block")
        .agg(F.min("priority").alias("priority"))
    )
    return (
        steps.selectExpr(
            key, "at", "step", "explode(sequence(0, length(bin(step)) - 1)) AS level"
        )
        .selectExpr("*", "shiftright(step, level) AS block")
        .join(
            materialize_unless_small(block_priorities), [key, "level", "block"], "left"
        )
        .groupBy(key, "at", "step")
        .agg(F.min("priority").alias("priority"))
    )


def select_non_overlapping(intervals: DataFrame, key: str) -> DataFrame:
    """Greedily select intervals in priority order, rejecting any that overlaps one already accepted.

    Intervals with no overlaps are accepted immediately. For the rest, each decision depends on earlier ones,
    so one task processes a whole key sequentially. A hot key is first split into independent chains
    of overlapping intervals. If a chain is still too long, a task processes as many intervals as the batch limit
    allows; those that overlap the accepted ones are dropped, and the remainder is split again.
    """
    # Pack the bounds into a struct after the unique priority to avoid joining them back later.
    priority_with_bounds = F.struct("priority", "lower", "upper").alias("priority")
    overlap_counts = materialize(
        count_overlaps(
            intervals.select(key, "lower", "upper", priority_with_bounds), key
        )
    )
    columns = (key, "priority.lower", "priority.upper", "priority.priority")
    pending = overlap_counts.where("overlap_count > 0").select(*columns)
    accepted_dfs = [overlap_counts.where("overlap_count = 0").select(*columns)]
    limit = min(max_group_rows(intervals.sparkSession), REPLAY_BATCH_SIZE)
    while hot := find_hot_groups(pending, [key], limit):
        chained = materialize(_with_overlap_group(pending, key, hot))
        long_chains = find_hot_groups(chained, [key, "chain"], limit)
        if long_chains is None:
            return union_all([*accepted_dfs, _select_greedily(chained, key)])
        ranked = materialize(
            with_running_aggregates(
                long_chains.inside(chained),
                [key, "chain"],
                ["priority"],
                long_chains,
                sums={"ahead": F.lit(1)},
            )
        )
        accepted_batch = materialize(
            _select_greedily(ranked.where(F.col("ahead") < limit).drop("ahead"), key)
        )
        accepted_dfs += [
            _select_greedily(long_chains.outside(chained), key),
            accepted_batch,
        ]
        remaining = ranked.where(F.col("ahead") >= limit).drop("ahead", "chain")
        pending = materialize(_drop_overlapping(remaining, accepted_batch, key, hot))
    return union_all(
        [*accepted_dfs, _select_greedily(pending.withColumn("chain", F.lit(0)), key)]
    )


def _with_overlap_group(intervals: DataFrame, key: str, hot: HotGroups) -> DataFrame:
    """Add a ``chain`` column that identifies each run of overlapping intervals by its start (gaps and islands)."""
    order = ["lower", "priority"]
    with_max_upper = with_running_aggregates(
        intervals, [key], order, hot, maxima={"reach": F.col("upper")}
    )
    chain_start = F.expr("if(reach > lower, NULL, lower)")
    chained = with_running_aggregates(
        materialize(with_max_upper), [key], order, hot, maxima={"chain": chain_start}
    )
    return chained.withColumn("chain", F.coalesce(chain_start, "chain")).drop("reach")


def _drop_overlapping(
    candidates: DataFrame, accepted: DataFrame, key: str, hot: HotGroups
) -> DataFrame:
    """Drop the candidates that overlap an accepted interval.

    A candidate is kept if every accepted interval that opens before its end closes at or before its start.
    """
    candidate_ends = candidates.selectExpr("*", "upper AS at", "false AS taken")
    events = candidate_ends.unionByName(
        accepted.selectExpr("*", "lower AS at", "true AS taken")
    )
    with_max_upper = with_running_aggregates(
        events,
        [key],
        ["at", "taken", "priority"],
        hot,
        maxima={"reach": F.expr("if(taken, upper, NULL)")},
    )
    return with_max_upper.where(
        "NOT taken AND (reach IS NULL OR reach <= lower)"
    ).select(*candidates.columns)


def _select_greedily(chained: DataFrame, key: str) -> DataFrame:
    """Select each chain's non-overlapping intervals in priority order, keeping only accepted bounds in memory."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_chain, bounds = None, []
        for batch in batches:
            mask = []
            for *chain, lower, upper in zip(
                *(batch[name].to_pylist() for name in (key, "chain", "lower", "upper"))
            ):
                if chain != current_chain:
                    current_chain, bounds = chain, []
                # Lower and upper bounds alternate, so an even index lies between two accepted intervals.
                index = bisect.bisect_right(bounds, lower)
                mask.append(
                    index % 2 == 0 and (index == len(bounds) or upper <= bounds[index])
                )
                if mask[-1]:
                    bounds[index:index] = lower, upper
            yield batch.filter(pa.array(mask, pa.bool_()))

    sorted_df = chained.repartition(key, "chain").sortWithinPartitions(
        key, "chain", "priority"
    )
    return sorted_df.mapInArrow(filter_batches, sorted_df.schema).drop("chain")
