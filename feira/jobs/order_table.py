"""Extend and query the orders table, which is partitioned by purchase year.

Each query reads the table from the store. If it does not exist yet, it is first created from the orders in ``data_dir``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.domain import (
    CUMULATIVE_PERIODS,
    ORDER_FIELDS,
    PURCHASE_TIMESTAMP_COL,
    Period,
)
from feira.functions.dates import utc, utc_year
from feira.operators.groups import first_per_key, union_all
from feira.operators.lookups import matching
from feira.plans.orders import (
    ORIGINAL_ORDERS_TABLE,
    count_per_period,
    look_up_by_order_ids,
)
from feira.sources.order_years import (
    DEFAULT_PARTITION,
    ORDERS,
    PARTITION_COLUMN,
    YEARS_METADATA_KEY,
    declared_years,
    partition_and_sort,
    purchase_partition,
    read_periods,
    create_orders_table,
    year_partition,
)
from feira.sources.report_folder import ReportFolder
from feira.sources.scratch import create_literal_df
from feira.sources.store import Snapshot, Store, Transaction
from feira.sources.tables import Tables

log = logging.getLogger(__name__)

COUNTED_PERIODS = (Period("june_2018", utc(2018, 6), utc(2018, 7)), *CUMULATIVE_PERIODS)


def add_year_partition(store: Store, year: int) -> bool:
    """Create a partition for ``year`` and move its orders out of the default one. Return False if it already exists."""
    with store.transaction() as transaction:
        years = declared_years(transaction)
        created = year not in years
        if created:
            years = transaction.notes[YEARS_METADATA_KEY] = sorted([*years, year])
            default_partition_df = transaction.read(ORDERS).where(
                F.col(PARTITION_COLUMN) == DEFAULT_PARTITION
            )
            transaction.replace_partition(
                ORDERS,
                DEFAULT_PARTITION,
                partition_and_sort(default_partition_df, years),
            )
    log.info(
        "partition %s %s",
        year_partition(year),
        "created" if created else "exists already",
    )
    return created


def extend_years(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    years: Sequence[int] = (2018, 2019, 2020, 2019),
    first_years: Sequence[int] = (2016, 2017, 2018),
) -> DataFrame:
    """Add any missing partitions for ``years``, then list all partitions. A new table starts with ``first_years``."""
    tables = Tables(spark, data_dir)
    store = tables.store(store_dir)
    create_orders_table(store, tables["shop_orders"], first_years)
    added_years = [year for year in years if add_year_partition(store, year)]
    snapshot = store.snapshot()
    year_partitions = [
        (year_partition(year), year in added_years) for year in declared_years(snapshot)
    ]
    partitions = create_literal_df(
        spark,
        [*year_partitions, (DEFAULT_PARTITION, False)],
        f"{PARTITION_COLUMN} string, added boolean",
    )
    return (
        union_all(
            [
                partitions,
                snapshot.read(ORDERS).select(PARTITION_COLUMN, PURCHASE_TIMESTAMP_COL),
            ]
        )
        .groupBy(PARTITION_COLUMN)
        .agg(
            F.max("added").alias("added"),
            F.count(PURCHASE_TIMESTAMP_COL).alias("orders"),
            F.min(PURCHASE_TIMESTAMP_COL).alias("first_purchase"),
            F.max(PURCHASE_TIMESTAMP_COL).alias("last_purchase"),
        )
    )


def save_original_orders(
    transaction: Transaction, before_df: DataFrame, order_ids: DataFrame
) -> None:
    """Save each order's state from before the change feed first modified it, as the baseline for the audit trail."""
    original_df = matching(before_df, order_ids, ["order_id"]).select(
        "order_id", *ORDER_FIELDS
    )
    if ORIGINAL_ORDERS_TABLE in transaction:
        already_saved_df = matching(
            transaction.read(ORIGINAL_ORDERS_TABLE), order_ids, ["order_id"]
        )
        order_ids = order_ids.join(already_saved_df, "order_id", "left_anti")
    transaction.append(
        ORIGINAL_ORDERS_TABLE, order_ids.join(original_df, "order_id", "left")
    )


def insert_new_orders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert the earliest version of each new order in the change feed. Existing rows are left unchanged.

    Orders are keyed by id and purchase time. Returns all orders, flagging those that this run ``inserted``.
    """
    tables = Tables(spark, data_dir)
    store = tables.store(store_dir)
    create_orders_table(store, tables["shop_orders"])
    key_cols = ["order_id", PURCHASE_TIMESTAMP_COL]
    incoming_df = tables["order_changes"].where("operation != 'DELETE'")
    batch = first_per_key(incoming_df, key_cols, "change_id").select(
        "order_id", *ORDER_FIELDS
    )
    with store.transaction() as transaction:
        batch = batch.withColumn(
            PARTITION_COLUMN, purchase_partition(declared_years(transaction))
        )
        insert_result = transaction.insert_absent(
            ORDERS, batch, key_cols, PARTITION_COLUMN
        )
        if insert_result.count:
            save_original_orders(
                transaction,
                transaction.base.read(ORDERS),
                insert_result.read().select("order_id").distinct(),
            )
    log.info("%d rows offered, %d inserted", incoming_df.count(), insert_result.count)
    output_cols = [*key_cols, "customer_id", "order_status"]
    existing_df = transaction.base.read(ORDERS).selectExpr(
        *output_cols, "false AS inserted"
    )
    return existing_df.union(
        insert_result.read().selectExpr(*output_cols, "true AS inserted")
    )


def orders_between(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    first: datetime = utc(2018),
    last: datetime = utc(2018, 12, 31),
) -> DataFrame:
    """Return the orders purchased between the timestamps ``first`` and ``last``, inclusive.

    Partition pruning limits the scan to the years in that range.
    """
    period = Period("range", first, last + timedelta(microseconds=1))
    return read_periods(
        _get_orders_snapshot(spark, data_dir, store_dir), [period]
    ).select("order_id", "order_status", PURCHASE_TIMESTAMP_COL)


def count_orders(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    periods: Sequence[Period] = COUNTED_PERIODS,
    report_dir: str | None = None,
) -> DataFrame:
    """Return the number of orders purchased in each period, and export the counts as CSV."""
    aggregated_df = count_per_period(
        read_periods(_get_orders_snapshot(spark, data_dir, store_dir), periods), periods
    )
    counts = create_literal_df(spark, aggregated_df.collect(), aggregated_df.schema)
    ReportFolder(spark, report_dir, "order-counts").write_csv(
        "counts", counts.coalesce(1)
    )
    return counts


def find_orders(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    order_ids: Sequence[str] = (),
) -> DataFrame:
    """Look up orders by id (default: all in the change feed). Ids do not encode the year, so all partitions are read."""
    requested_ids, matched_df = look_up_by_order_ids(
        _get_orders_snapshot(spark, data_dir, store_dir).read(ORDERS),
        order_ids,
        Tables(spark, data_dir),
    )
    return requested_ids.join(matched_df, "order_id", "left").select(
        "order_id",
        F.isnotnull(PURCHASE_TIMESTAMP_COL).alias("found"),
        "order_status",
        utc_year(PURCHASE_TIMESTAMP_COL).alias("purchase_year"),
    )


def _get_orders_snapshot(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> Snapshot:
    tables = Tables(spark, data_dir)
    return create_orders_table(tables.store(store_dir), tables["shop_orders"])
