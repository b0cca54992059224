"""Purchase-year partitioning for orders, order lines and order documents. Orders also have a default partition."""

from __future__ import annotations

import operator
from collections.abc import Collection, Sequence
from datetime import MAXYEAR, UTC, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.domain import PURCHASE_TIMESTAMP_COL, Period, in_any_period
from feira.functions.dates import utc_year
from feira.sources.store import Snapshot, Store

ORDERS = "shop_orders"
PARTITION_COLUMN = "partition_name"
DEFAULT_PARTITION = "orders_default"
YEARS_METADATA_KEY = "order_years"
DEFAULT_YEARS = (2016, 2017, 2018, 2019, 2020)

LINE_TABLES = ("order_items", "order_payments")
PURCHASE_YEAR = "purchase_year"


def year_partition(year: int) -> str:
    return f"orders_{year}"


def declared_years(snapshot: Snapshot) -> list[int]:
    """Return the years that have a dedicated partition, even if it is still empty."""
    return snapshot.notes.get(YEARS_METADATA_KEY, list(DEFAULT_YEARS))


def purchase_partition(years: Collection[int]) -> Column:
    year = utc_year(PURCHASE_TIMESTAMP_COL)
    return F.when(
        year.isin(*years), F.concat(F.lit("orders_"), year.cast("string"))
    ).otherwise(DEFAULT_PARTITION)


def partition_and_sort(orders: DataFrame, years: Collection[int]) -> DataFrame:
    """Add the partition column and sort by purchase time within partitions so range filters can skip row groups."""
    return orders.withColumn(
        PARTITION_COLUMN, purchase_partition(years)
    ).sortWithinPartitions(PARTITION_COLUMN, PURCHASE_TIMESTAMP_COL)


def create_orders_table(
    store: Store, orders: DataFrame, years: Collection[int] = DEFAULT_YEARS
) -> Snapshot:
    """Create the partitioned orders table from ``orders`` if it does not exist in the store."""
    with store.transaction() as transaction:
        if ORDERS not in transaction:
            transaction.replace(
                ORDERS, partition_and_sort(orders, years), PARTITION_COLUMN
            )
            transaction.notes[YEARS_METADATA_KEY] = sorted(years)
    return transaction


def read_periods(snapshot: Snapshot, periods: Sequence[Period]) -> DataFrame:
    """Read the orders purchased in any of ``periods``, with partition pruning.

    A timestamp filter alone would scan every partition because Spark cannot infer the partition from it.
    """
    partition_years = declared_years(snapshot)
    requested_years = {year for period in periods for year in _years_in_period(period)}
    partitions = {
        year_partition(year) if year in partition_years else DEFAULT_PARTITION
        for year in requested_years
    }
    return snapshot.read(ORDERS).where(
        F.col(PARTITION_COLUMN).isin(sorted(partitions))
        & in_any_period(periods, PURCHASE_TIMESTAMP_COL)
    )


def with_purchase_year(
    df: DataFrame, timestamp_col: str = PURCHASE_TIMESTAMP_COL
) -> DataFrame:
    return df.withColumn(PURCHASE_YEAR, utc_year(timestamp_col))


def purchased_in(
    periods: Sequence[Period], timestamp_col: str = PURCHASE_TIMESTAMP_COL
) -> Column:
    """Build a partition-pruning filter for stored order lines or documents purchased in any of ``periods``."""
    year_filters = (
        F.col(PURCHASE_YEAR).between(years.start, years.stop - 1)
        for years in map(_years_in_period, periods)
    )
    return reduce(operator.or_, year_filters) & in_any_period(periods, timestamp_col)


def _years_in_period(period: Period) -> range:
    end_year = (
        MAXYEAR
        if period.end is None
        else (period.end - timedelta(microseconds=1)).astimezone(UTC).year
    )
    return range(period.start.astimezone(UTC).year, end_year + 1)
