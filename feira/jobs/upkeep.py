"""Store maintenance: row count reconciliation, obsolete file detection, compaction and bucketing."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.session import run_concurrently
from feira.sources.scratch import create_literal_df
from feira.sources.store import COMMIT_COLUMN, Store

log = logging.getLogger(__name__)

ORDER_TABLES = ("shop_orders", "order_items", "order_payments")

# Row counts for a complete export of the shop's first three years, used to validate the initial load.
EXPECTED_ROWS = {
    "geolocation": 19_015,
    "categories": 71,
    "customers": 99_441,
    "sellers": 3_095,
    "products": 32_951,
    "shop_orders": 99_441,
    "order_items": 112_650,
    "order_payments": 103_886,
}


def inventory(
    store: Store, expected_rows: Mapping[str, int] | None = None
) -> DataFrame:
    """Return each table's row count, size in bytes and row count status: ok, unexpected, empty or missing."""
    snapshot, expected_rows = store.snapshot(), expected_rows or {}
    table_sizes = {name: files.bytes for name, files in snapshot.tables.items()}
    table_stats = [
        (name, table_sizes.get(name), expected_rows.get(name))
        for name in sorted({*table_sizes, *expected_rows})
    ]
    row_counts = create_literal_df(store.spark, [], "table_name string, rows bigint")
    for name in table_sizes:
        row_counts = row_counts.union(
            snapshot.read(name).select(F.lit(name), F.count("*"))
        )
    status_expr = (
        "CASE WHEN rows IS NULL THEN 'missing' WHEN rows = expected_rows THEN 'ok' WHEN rows = 0 THEN 'empty'"
        " WHEN rows != expected_rows THEN 'unexpected' ELSE 'ok' END AS status"
    )
    return (
        create_literal_df(
            store.spark,
            table_stats,
            "table_name string, bytes bigint, expected_rows bigint",
        )
        .join(row_counts, "table_name", "left")
        .selectExpr("table_name", "rows", "bytes", "expected_rows", status_expr)
    )


def compare_counts(
    store: Store, expected_rows: Mapping[str, int] = EXPECTED_ROWS
) -> DataFrame:
    """Reconcile actual and expected row counts after a load. A missing table counts as zero rows.

    Mismatches do not fail the job, and empty tables log a warning.
    """
    snapshot = store.snapshot()

    def reconcile_table(name: str, expected_count: int) -> tuple:
        actual_count = snapshot.read(name).count() if name in snapshot else 0
        if not actual_count:
            log.warning("%s is empty", name)
        return (
            name,
            expected_count,
            actual_count,
            actual_count - expected_count,
            actual_count == expected_count,
        )

    results = run_concurrently(
        store.spark,
        *(partial(reconcile_table, *entry) for entry in expected_rows.items()),
    )
    counts_schema = "expected_rows bigint, stored_rows bigint, difference bigint"
    return create_literal_df(
        store.spark, results, f"table_name string, {counts_schema}, as_expected boolean"
    )


def obsolete_folders(store: Store, kept_versions: int = 10) -> DataFrame:
    """List data directories not referenced by any retained version, for manual cleanup. Nothing is deleted.

    The result includes uncommitted writes, such as those of aborted jobs, so call this only when no job is writing.
    """
    latest_version = store.latest_version()
    retained_snapshots = (
        store.snapshot(version)
        for version in range(latest_version, 0, -1)[: max(kept_versions, 1)]
    )
    referenced_dirs = {
        commit_dir
        for snapshot in retained_snapshots
        for files in snapshot.tables.values()
        for commit_dir in files.writes
    }
    commit_dirs = {
        name
        for name in store.files.children(store.data_dir)
        if name.startswith(f"{COMMIT_COLUMN}=")
    }
    paths = [
        f"{store.data_dir}/{commit_dir}"
        for commit_dir in sorted(commit_dirs - referenced_dirs)
    ]
    return create_literal_df(
        store.spark,
        ((path, store.files.size(path)) for path in paths),
        "path string, bytes bigint",
    )


def compact_tables(store: Store, names: Sequence[str] = ()) -> None:
    """Compact tables into evenly sized files. Defaults to all tables made up of more than one write."""
    snapshot = store.snapshot()
    for name in names or [
        name for name, files in snapshot.tables.items() if len(files.writes) > 1
    ]:
        with store.transaction() as transaction:
            transaction.compact(name)
        log.info("%s compacted", name)


def colocate_orders(store: Store, buckets: int) -> None:
    """Bucket orders, items and payments by ``order_id`` so that joins and aggregations on it avoid a shuffle.

    Worthwhile when several marts, reports and syncs run between loads. Aim for about 500 MB of items per bucket.
    Buckets cannot be split, so avoid this on skewed data where a single order has millions of line items.
    """
    with store.transaction() as transaction:
        run_concurrently(
            store.spark,
            *(
                partial(transaction.bucket, name, "order_id", buckets)
                for name in ORDER_TABLES
            ),
        )
