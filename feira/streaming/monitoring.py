"""Change feed monitoring: per-change notifications and hourly counts, deduplicated by change ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.dates import JSON_TIMESTAMP_OPTIONS, hour_start
from feira.operators.groups import union_all
from feira.operators.lookups import matching
from feira.sources.store import Transaction
from feira.sources.tables import Tables
from feira.streaming.feed import Pace, follow

NOTICES = "order_notices"
HOURLY_CHANGES = "hourly_changes"
COUNTED_CHANGES = "hourly_changes_counted"

_OPERATIONS = {"inserts": "INSERT", "updates": "UPDATE", "deletes": "DELETE"}


def publish_notices(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append a notification with a JSON payload for each insert and update, skipping deletes and redeliveries."""

    def append_notices(transaction: Transaction, batch: DataFrame) -> None:
        payload_cols = ("order_id", "operation", "updated_at")
        changes = (
            batch.where("operation IN ('INSERT', 'UPDATE')")
            .select("change_id", *payload_cols)
            .distinct()
        )
        notices = changes.withColumn(
            "payload", F.to_json(F.struct(*payload_cols), JSON_TIMESTAMP_OPTIONS)
        )
        transaction.insert_absent(NOTICES, notices, ["change_id"])

    return follow(Tables(spark, data_dir), store_dir, NOTICES, append_notices, pace)


def count_changes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain insert, update, delete and distinct order counts per event-time hour, including late changes."""
    return follow(
        Tables(spark, data_dir), store_dir, HOURLY_CHANGES, _update_hourly_counts, pace
    )


def _update_hourly_counts(transaction: Transaction, batch: DataFrame) -> None:
    """Merge the batch's new changes into the hourly counts, subtracting orders already counted in the same hour."""
    order_hour_keys = ["hour_start", "order_id"]
    changes = batch.select(
        "change_id",
        "order_id",
        "operation",
        hour_start("updated_at").alias("hour_start"),
    )
    new_changes = transaction.insert_absent(
        COUNTED_CHANGES, changes.distinct(), ["change_id"]
    ).read()
    order_hour_counts = new_changes.groupBy(*order_hour_keys).agg(
        *(
            F.count_if(F.col("operation") == operation).alias(name)
            for name, operation in _OPERATIONS.items()
        ),
        F.expr("1L AS orders_touched"),
    )
    partial_counts = [order_hour_counts]
    if HOURLY_CHANGES in transaction:
        affected_hours = new_changes.select("hour_start").distinct()
        min_hour = F.timestamp_seconds(
            F.lit(new_changes.agg(F.min(F.unix_seconds("hour_start"))).first()[0])
        )
        processed_changes = transaction.base.read(COUNTED_CHANGES).where(
            F.col("hour_start") >= min_hour
        )
        already_counted = (
            matching(processed_changes, order_hour_counts, order_hour_keys)
            .select(*order_hour_keys)
            .distinct()
        )
        partial_counts += [
            matching(transaction.read(HOURLY_CHANGES), affected_hours, ["hour_start"]),
            already_counted.selectExpr("*", "-1L AS orders_touched"),
        ]
    sum_exprs = (F.sum(name).alias(name) for name in (*_OPERATIONS, "orders_touched"))
    transaction.upsert(
        HOURLY_CHANGES,
        union_all(partial_counts).groupBy("hour_start").agg(*sum_exprs),
        ["hour_start"],
    )
