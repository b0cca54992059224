"""DuckDB SQL versions of the load test and tuning reports."""

from __future__ import annotations

from feira.plans.orders_sql import CUMULATIVE_PERIODS, PURCHASED_UTC


def _percentile(quantile: float) -> str:
    return f"quantile_cont(latency_ms, {quantile}) FILTER (error_message IS NULL)"


STEP_SUMMARY = f"""
SELECT run_id, suite, engine, label, concurrency, count(*) - count(error_message) AS total_ops,
    count(error_message) AS errors, (count(*) - count(error_message)) / 10 AS throughput_ops_s,
    {_percentile(0.5)} AS p50_ms, {_percentile(0.95)} AS p95_ms, {_percentile(0.99)} AS p99_ms
FROM query_timings WHERE suite IN ('concurrency', 'scalability') GROUP BY 1, 2, 3, 4, 5
"""

ENGINE_COMPARISON = f"""
SELECT run_id, label, engine, throughput_ops_s, p50_ms, p95_ms, p99_ms, errors,
    p95_ms / nullif(min(p95_ms) OVER (PARTITION BY run_id, label), 0) AS p95_vs_best
FROM ({STEP_SUMMARY}) WHERE suite = 'concurrency' AND concurrency = 10
"""

BREAK_POINTS = f"""
WITH steps AS (FROM ({STEP_SUMMARY}) WHERE suite = 'concurrency'),
baselines AS (SELECT run_id, engine, label, p95_ms AS baseline, true AS measured FROM steps WHERE concurrency = 1),
breaks AS (
    SELECT run_id, engine, label, concurrency, errors FROM steps JOIN baselines USING (run_id, engine, label)
    WHERE errors > 0 OR p95_ms > 3 * baseline
    QUALIFY row_number() OVER (PARTITION BY run_id, engine, label ORDER BY concurrency) = 1
)
SELECT run_id, engine, label, baseline AS baseline_p95_ms, 3 * baseline AS threshold_ms,
    concurrency AS break_concurrency,
    CASE WHEN measured IS NULL THEN 'no_baseline' WHEN errors > 0 THEN 'errors' WHEN errors = 0 THEN 'latency'
        ELSE 'none' END AS reason
FROM (SELECT DISTINCT run_id, engine, label FROM steps)
    LEFT JOIN baselines USING (run_id, engine, label) LEFT JOIN breaks USING (run_id, engine, label)
"""

SCALING_FACTOR = f"""
SELECT *, last_value(p95_ms) OVER by_size / nullif(first_value(p95_ms) OVER by_size, 0) AS factor FROM (
    SELECT run_id, engine, label, n_orders, {_percentile(0.95)} AS p95_ms FROM query_timings JOIN (
        SELECT label, count(order_id) AS n_orders FROM (VALUES {CUMULATIVE_PERIODS}) periods(label, since, before)
        LEFT JOIN shop_orders ON {PURCHASED_UTC} >= since AND {PURCHASED_UTC} < before GROUP BY 1
    ) USING (label) WHERE suite = 'scalability' GROUP BY 1, 2, 3, 4
) WINDOW by_size AS (
    PARTITION BY run_id, engine ORDER BY n_orders, label ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
"""

TUNING_GAINS = """
WITH measurements AS (
    SELECT run_id, split(label, '_')[1] AS store, array_to_string(split(label, '_')[2:-2], '_') AS query_name,
        split(label, '_')[-1] AS moment,
        CASE WHEN error_message IS NOT NULL THEN NULL WHEN label LIKE 'PG%' THEN latency_ms
            WHEN docs_returned IS NOT NULL THEN docs_examined / greatest(docs_returned, 1) END AS value
    FROM query_timings
    WHERE suite = 'tuning' AND regexp_full_match(label, '(PG|MDB)_Q[0-9]+_[A-Za-z0-9_]+_(ANTES|DESPUES)')
    QUALIFY op_id = max(op_id) OVER (PARTITION BY run_id, label)
)
SELECT *, before_value / nullif(after_value, 0) AS ratio, 100 * (1 - after_value / nullif(before_value, 0)) AS gain_pct
FROM (
    SELECT run_id, store, query_name, max(value) FILTER (moment = 'ANTES') AS before_value,
        max(value) FILTER (moment = 'DESPUES') AS after_value
    FROM measurements GROUP BY 1, 2, 3
)
"""
