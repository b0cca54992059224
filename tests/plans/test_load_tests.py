"""Tests for load test summaries and their exported reports."""

import json

from feira.plans import load_tests, load_tests_sql
from tests.support import (
    assert_same_rows,
    for_each_query,
    read_csv,
    run_sql,
    collect_tuples,
    write_tables,
)


@for_each_query(
    {
        load_tests.load_test_report: load_tests_sql.STEP_SUMMARY,
        load_tests.engine_comparison: load_tests_sql.ENGINE_COMPARISON,
        load_tests.break_points: load_tests_sql.BREAK_POINTS,
        load_tests.scaling_factor: load_tests_sql.SCALING_FACTOR,
        load_tests.tuning_gains: load_tests_sql.TUNING_GAINS,
    }
)
def test_matches_sql(compare_with_sql, query, sql):
    compare_with_sql(query, sql)


def test_percentiles_match_sql_with_skewed_steps(spark, odd_dir, tiny_tasks):
    assert_same_rows(
        load_tests.load_test_report(spark, odd_dir),
        run_sql(load_tests_sql.STEP_SUMMARY, odd_dir),
    )


def test_break_points_report_each_reason(spark, tmp_path):
    # Latency by concurrency level; None marks a failed operation.
    series = {
        "steady": {1: 10.0, 5: 30.0},
        "slow": {1: 10.0, 5: 30.1, 10: None},
        "failing": {1: 10.0, 5: None, 10: 99.0},
        "unanchored": {5: None},
    }
    base_timing = {"run_id": 1, "suite": "concurrency", "engine": "document"}
    timings = [
        base_timing
        | {
            "label": label,
            "concurrency": concurrency,
            "latency_ms": ms,
            "error_message": None if ms else "timeout",
        }
        for label, steps in series.items()
        for concurrency, ms in steps.items()
    ]
    break_points_df = load_tests.break_points(
        spark, write_tables(tmp_path, query_timings=timings), report_dir=tmp_path
    )
    assert collect_tuples(
        break_points_df, "label", "threshold_ms", "break_concurrency", "reason"
    ) == [
        ("failing", 30.0, 5, "errors"),
        ("slow", 30.0, 5, "latency"),
        ("steady", 30.0, None, "none"),
        ("unanchored", None, None, "no_baseline"),
    ]
    assert len(read_csv(tmp_path, "break-points-*/*/*.csv")) == 4


def test_exports_csv_and_json_reports(spark, small_dir, tmp_path):
    steps = load_tests.load_test_report(spark, small_dir, tmp_path).collect()
    for suite in load_tests.LOAD_SUITES:
        exported = read_csv(tmp_path, f"*/steps.csv/suite={suite}/*.csv")
        assert len(exported) == sum(step.suite == suite for step in steps) > 0
        assert all(len(row["p95_ms"].partition(".")[2]) <= 2 for row in exported)
    runs = [
        json.loads(line)
        for file in tmp_path.glob("*/runs.json/*.json")
        for line in file.read_text().splitlines()
    ]
    assert sum(len(run["steps"]) for run in runs) == len(steps)
    assert runs[0]["settings"]["step_seconds"] == 10
    assert read_csv(tmp_path, "*/engine_comparison.csv/*.csv")

    load_tests.tuning_gains(spark, small_dir, tmp_path)
    assert {
        partition_dir.name
        for partition_dir in tmp_path.glob("tuning-*/gains.csv/store=*")
    } == {"store=PG", "store=MDB"}
