"""Exact quantiles for groups of any size.

The q-quantile of n sorted values lies at the 0-based position q * (n - 1), with linear
interpolation. Nulls are ignored. Spark's built-in ``percentile`` uses the same definition, but buffers all distinct
values of a group in one task.

For a hot group, histograms first narrow down a value range that contains the quantile and few rows. Values
outside that range only need to be counted, which each task does by partial aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.operators.sizing import (
    find_hot_groups,
    null_safe_join,
    materialize_unless_small,
)
from feira.session import max_group_rows
from feira.sources.scratch import materialize_with_metrics

# Bins per histogram. Two passes reduce a trillion uniformly distributed rows to few enough for one task.
BINS = 4096

# The initial range spans this fraction of a sample on either side of the quantile. A miss costs one extra pass.
FIRST_GUESS_MARGIN = 0.15


class Quantile(NamedTuple):
    column: str
    share: float


def group_quantiles(
    df: DataFrame,
    key: Sequence[str],
    quantiles: Mapping[str, Quantile],
    *extra_aggs: Column,
) -> DataFrame:
    """Return one row per group, with the ``extra_aggs`` aggregates and a column for each of the ``quantiles``."""

    def summarize_range(name: str, column: str) -> Column:
        """Collect the sorted values strictly inside the range (all if there is none), and count those before them."""
        low = f"_range_{name}[0]"
        high = f"_range_{name}[1]"
        return F.struct(
            F.expr(f"count({column}) AS count"),
            F.expr(f"count_if({column} <= {low}) AS up_to_low"),
            F.expr(f"max({low}) AS low"),
            F.expr(
                f"sort_array(collect_list(if({column} <= {low} OR {column} >= {high}, NULL, {column}))) AS inside"
            ),
            F.expr(f"max({high}) AS high"),
        ).alias(name)

    def value_at_rank_sql(name: str, rank: str) -> str:
        in_range_value = (
            f"get({name}.inside, try_cast({rank} - {name}.up_to_low AS int))"
        )
        return f"if({rank} < {name}.up_to_low, {name}.low, coalesce({in_range_value}, {name}.high))"

    def interpolate(name: str, probability: float) -> Column:
        position = f"(({name}.count - 1) * {probability!r}D)"
        lower, upper = (
            value_at_rank_sql(name, f"{round_func}{position}")
            for round_func in ("floor", "ceil")
        )
        return F.expr(
            f"if({lower} = {upper}, {lower}, {lower} * (1 - {position} % 1) + {upper} * ({position} % 1))"
        )

    summaries = (
        summarize_range(name, quantile.column) for name, quantile in quantiles.items()
    )
    groups = (
        _with_quantile_ranges(df, key, quantiles, F.lit(1))
        .groupBy(*key)
        .agg(*extra_aggs, *summaries)
    )
    return groups.withColumns(
        {
            name: interpolate(name, quantile.share)
            for name, quantile in quantiles.items()
        }
    )


def quantiles_from_counts(
    value_counts: DataFrame,
    key: Sequence[str],
    quantiles: Mapping[str, Quantile],
    *extra_aggs: Column,
) -> DataFrame:
    """Like :func:`group_quantiles`, but takes one row per group and distinct value, with its ``count``.

    This suits low-cardinality values such as prices: counting them takes one scan and a small shuffle.
    """

    def compute_quantile(name: str, quantile: Quantile) -> Column:
        # Clamping values to the range preserves the quantile and leaves few distinct values to buffer.
        value = F.col(quantile.column).cast("double")
        bounds = F.col(f"_range_{name}")
        clamped = (
            F.when(value < bounds[0], bounds[0])
            .when(value > bounds[1], bounds[1])
            .otherwise(value)
        )
        return F.percentile(clamped, quantile.share, F.col("count")).alias(name)

    with_ranges = _with_quantile_ranges(
        materialize_unless_small(value_counts), key, quantiles, F.col("count")
    )
    return with_ranges.groupBy(*key).agg(
        *extra_aggs,
        *(compute_quantile(name, quantile) for name, quantile in quantiles.items()),
    )


def _with_quantile_ranges(
    df: DataFrame, key: Sequence[str], quantiles: Mapping[str, Quantile], weight: Column
) -> DataFrame:
    """Add ``_range_<name>`` per quantile: two of a hot group's values that bound it tightly, or null for other groups."""

    def estimate_initial_range(name: str, quantile: Quantile) -> Column:
        probabilities = [
            max(quantile.share - FIRST_GUESS_MARGIN, 0.0),
            min(quantile.share + FIRST_GUESS_MARGIN, 1.0),
        ]
        return F.percentile_approx(
            F.col(quantile.column).cast("double"), probabilities, 100
        ).alias(f"_range_{name}")

    hot = find_hot_groups(
        df,
        key,
        summaries=[
            estimate_initial_range(name, quantile)
            for name, quantile in quantiles.items()
        ],
    )
    if hot is None:
        return df.selectExpr(
            "*",
            *(f"CAST(NULL AS array<double>) AS _range_{name}" for name in quantiles),
        )

    ranges = hot.groups
    while True:
        histograms = _build_histograms(
            null_safe_join(df, ranges, key), key, quantiles, weight
        )
        narrowed, metrics = materialize_with_metrics(
            _narrow_ranges(histograms, key, quantiles), F.max("_held").alias("held")
        )
        ranges = narrowed.drop("_held")
        if (metrics["held"] or 0) <= max_group_rows(df.sparkSession):
            return null_safe_join(df, ranges, key, "left")


def _build_histograms(
    with_ranges: DataFrame,
    key: Sequence[str],
    quantiles: Mapping[str, Quantile],
    weight: Column,
) -> DataFrame:
    """Return the non-empty bins of the range for each group and quantile, including underflow and overflow bins."""
    stack_args = ", ".join(
        f"'{name}', {probability!r}D, CAST({column} AS double), _range_{name}[0], _range_{name}[1]"
        for name, (column, probability) in quantiles.items()
    )
    bin_index = F.expr(
        f"CASE WHEN _value < _low THEN -1 WHEN _value > _high THEN {BINS + 2} WHEN _value = _high THEN {BINS + 1}"
        f" ELSE floor((_value - _low) / (_high - _low) * {BINS}) END"
    )
    stacked = F.expr(
        f"stack({len(quantiles)}, {stack_args}) AS (_name, _share, _value, _low, _high)"
    )
    return (
        with_ranges.select(*key, weight.alias("_weight"), stacked)
        .where("_value IS NOT NULL")
        .groupBy(*key, "_name", "_share", bin_index)
        .agg(
            F.count("*").alias("_rows"),
            F.sum("_weight").alias("_weight"),
            F.min("_value").alias("_least"),
            F.max("_value").alias("_greatest"),
        )
    )


def _narrow_ranges(
    histograms: DataFrame, key: Sequence[str], quantiles: Mapping[str, Quantile]
) -> DataFrame:
    """Return each group's narrowed ranges, with ``_held`` as an upper bound on the rows inside any one of them.

    A quantile lies either within one bin, which becomes its range, or in the gap between two, which has no rows.
    """
    histogram_window = Window.partitionBy(*key, "_name")
    return (
        histograms.repartition(*key)
        .withColumn(
            "_position", (F.sum("_weight").over(histogram_window) - 1) * F.col("_share")
        )
        .withColumn(
            "_through", F.sum("_weight").over(histogram_window.orderBy("_least"))
        )
        .where("_through > floor(_position) AND _through - _weight <= ceil(_position)")
        .groupBy(*key, "_name")
        .agg(
            F.expr("sort_array(array(max(_least), min(_greatest))) AS _range"),
            F.expr("if(max(_least) < min(_greatest), sum(_rows), 0) AS _held"),
        )
        .groupBy(*key)
        .agg(
            F.max("_held").alias("_held"),
            *(
                F.expr(f"max(_range) FILTER (WHERE _name = '{name}') AS _range_{name}")
                for name in quantiles
            ),
        )
    )
