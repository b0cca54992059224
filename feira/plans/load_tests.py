"""Reports built from the raw measurements of database load tests and tuning sessions.

Percentiles are exact and include only successful operations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.domain import CUMULATIVE_PERIODS, Period
from feira.functions.numbers import ratio
from feira.operators.quantiles import Quantile, group_quantiles
from feira.plans.orders import count_per_period
from feira.session import run_concurrently
from feira.sources.report_folder import ReportFolder
from feira.sources.scratch import materialize
from feira.sources.tables import Tables

LOAD_SUITES = ("concurrency", "scalability")
STEP_KEY = ("run_id", "suite", "engine", "label", "concurrency")
PERCENTILES = {
    f"p{percent}_ms": Quantile("latency_ms", percent / 100) for percent in (50, 95, 99)
}
_P95 = {"p95_ms": PERCENTILES["p95_ms"]}

# Load test settings: the step duration, the concurrency level used to compare engines,
# and the maximum acceptable slowdown relative to the single-client baseline.
STEP_SECONDS = 10
COMPARISON_CONCURRENCY = 10
SLOWDOWN_LIMIT = 3.0

# A tuning label encodes the store, the query, and whether it was measured before or after the change.
TUNING_LABEL_PATTERN = r"\A(PG|MDB)_(Q[0-9]+_[A-Za-z0-9_]+)_(ANTES|DESPUES)\z"


def summarize_steps(
    operations: DataFrame, percentiles: Mapping[str, Quantile] = PERCENTILES
) -> DataFrame:
    """Compute success and error counts, throughput and latency percentiles for each step of each run."""
    return group_quantiles(
        _get_outcomes(operations),
        STEP_KEY,
        percentiles,
        F.expr("count_if(NOT failed) AS total_ops"),
        F.expr("count_if(failed) AS errors"),
        F.expr(f"count_if(NOT failed) / {STEP_SECONDS} AS throughput_ops_s"),
    )


def load_test_report(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Summarise every step and export a CSV per suite, a JSON document per run and the engine comparison.

    A step is one combination of engine, query type and concurrency level. Throughput is its success count divided
    by its nominal duration. Files are written to a new directory under ``report_dir``.
    """
    steps = materialize(
        summarize_steps(_load_operations(spark, data_dir, *LOAD_SUITES))
    )
    step_struct = F.struct(*(name for name in steps.columns if name != "run_id"))
    settings = F.struct(
        F.lit(STEP_SECONDS).alias("step_seconds"),
        F.sort_array(F.collect_set("concurrency")).alias("client_levels"),
        F.lit(SLOWDOWN_LIMIT).alias("slowdown_limit"),
    )
    runs = steps.groupBy("run_id").agg(
        settings.alias("settings"),
        F.sort_array(F.collect_list(step_struct)).alias("steps"),
    )
    report = ReportFolder(spark, report_dir, "load-test")
    run_concurrently(
        spark,
        partial(report.write_csv, "steps", steps, decimals=2, per="suite"),
        partial(report.write_json, "runs", runs),
        partial(
            report.write_csv,
            "engine_comparison",
            _compare_engines(steps, COMPARISON_CONCURRENCY),
            decimals=2,
        ),
    )
    return steps


def engine_comparison(
    spark: SparkSession, data_dir: str, clients: int = COMPARISON_CONCURRENCY
) -> DataFrame:
    """Compare engines per query type at one concurrency level, including each p95's ratio to the lowest."""
    operations = _load_operations(spark, data_dir, "concurrency").where(
        F.col("concurrency") == clients
    )
    return _compare_engines(summarize_steps(operations), clients)


def _compare_engines(steps: DataFrame, clients: int) -> DataFrame:
    return (
        steps.where(
            (F.col("suite") == "concurrency") & (F.col("concurrency") == clients)
        )
        .select("run_id", "label", "engine", "throughput_ops_s", *PERCENTILES, "errors")
        .withColumn(
            "p95_vs_best",
            ratio(
                "p95_ms", F.min("p95_ms").over(Window.partitionBy("run_id", "label"))
            ),
        )
    )


def break_points(
    spark: SparkSession,
    data_dir: str,
    slowdown_limit: float = SLOWDOWN_LIMIT,
    report_dir: str | None = None,
) -> DataFrame:
    """Find the lowest concurrency at which each engine and query type has errors or exceeds its p95 threshold.

    The threshold is ``slowdown_limit`` times the single-client p95. ``reason`` is "errors" or "latency" for a series
    with a breaking point, "none" if it passes at every level, and "no_baseline" if it has no single-client
    measurement. The result is also exported as CSV.
    """
    series_keys = ["run_id", "engine", "label"]
    steps = summarize_steps(_load_operations(spark, data_dir, "concurrency"), _P95)
    baseline = F.max(F.when(F.col("concurrency") == 1, F.col("p95_ms"))).over(
        Window.partitionBy(*series_keys)
    )
    series_summary = (
        steps.withColumn("baseline_p95_ms", baseline)
        .withColumn("threshold_ms", F.col("baseline_p95_ms") * slowdown_limit)
        .groupBy(*series_keys, "baseline_p95_ms", "threshold_ms")
        .agg(
            F.expr("bool_or(concurrency = 1) AS has_baseline"),
            F.expr(
                "min(concurrency) FILTER (WHERE errors > 0 OR p95_ms > threshold_ms) AS first_broken"
            ),
            F.expr("min(concurrency) FILTER (WHERE errors > 0) AS first_failing"),
        )
    )
    breaking_points = materialize(
        series_summary.selectExpr(
            *series_keys,
            "baseline_p95_ms",
            "threshold_ms",
            "if(has_baseline, first_broken, NULL) AS break_concurrency",
            "CASE WHEN NOT has_baseline THEN 'no_baseline' WHEN first_broken IS NULL THEN 'none'"
            " WHEN first_broken = first_failing THEN 'errors' ELSE 'latency' END AS reason",
        )
    )
    ReportFolder(spark, report_dir, "break-points").write_csv(
        "break_points", breaking_points
    )
    return breaking_points


def scaling_factor(
    spark: SparkSession, data_dir: str, subsets: Sequence[Period] = CUMULATIVE_PERIODS
) -> DataFrame:
    """Compute p95 latency per subset of orders and its growth factor from the smallest subset to the largest.

    A factor near 1 means that an engine's latency is independent of data volume.
    """
    subset_sizes = count_per_period(
        Tables(spark, data_dir)["shop_orders"], subsets
    ).toDF("label", "n_orders")
    group_keys = ["run_id", "engine", "label"]
    latencies = group_quantiles(
        _get_outcomes(_load_operations(spark, data_dir, "scalability")),
        group_keys,
        _P95,
    )
    size_window = (
        Window.partitionBy("run_id", "engine")
        .orderBy("n_orders", "label")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    growth_factor = ratio(
        F.last("p95_ms").over(size_window), F.first("p95_ms").over(size_window)
    )
    return latencies.join(subset_sizes, "label").select(
        *group_keys, "n_orders", "p95_ms", growth_factor.alias("factor")
    )


def tuning_gains(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Compare each query's latest measurements before and after tuning, and export one CSV per store.

    The metric is latency for the relational store, and documents examined per document returned for the document store.
    """
    capture_groups = {"store": 1, "query_name": 2, "moment": 3}
    measurements = (
        _load_operations(spark, data_dir, "tuning")
        .where(F.col("label").rlike(TUNING_LABEL_PATTERN))
        .withColumns(
            {
                name: F.regexp_extract("label", TUNING_LABEL_PATTERN, group)
                for name, group in capture_groups.items()
            }
        )
        .selectExpr(
            "*",
            "CASE WHEN error_message IS NOT NULL THEN NULL WHEN store = 'PG' THEN latency_ms"
            " ELSE docs_examined / if(docs_returned < 1, 1, docs_returned) END AS value",
        )
    )
    before_after = measurements.groupBy("run_id", "store", "query_name").agg(
        F.expr("max_by(value, op_id) FILTER (WHERE moment = 'ANTES') AS before_value"),
        F.expr("max_by(value, op_id) FILTER (WHERE moment = 'DESPUES') AS after_value"),
    )
    gain_pct = 100 * (1 - ratio("after_value", "before_value"))
    gains = materialize(
        before_after.withColumns(
            {"ratio": ratio("before_value", "after_value"), "gain_pct": gain_pct}
        )
    )
    ReportFolder(spark, report_dir, "tuning").write_csv(
        "gains", gains, decimals=2, per="store"
    )
    return gains


def _load_operations(spark: SparkSession, data_dir: str, *suites: str) -> DataFrame:
    return Tables(spark, data_dir)["query_timings"].where(F.col("suite").isin(*suites))


def _get_outcomes(operations: DataFrame) -> DataFrame:
    """Select each operation's step key, ``failed`` flag and latency (null for failed operations)."""
    return operations.selectExpr(
        *STEP_KEY,
        "error_message IS NOT NULL AS failed",
        "if(error_message IS NULL, latency_ms, NULL) AS latency_ms",
    )
