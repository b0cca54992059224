"""Change tracking for tables: audit entries, snapshot diffs, and activity counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.domain import ORDER_FIELDS
from feira.functions.dates import JSON_TIMESTAMP_OPTIONS
from feira.operators.checks import matching_condition_names
from feira.operators.groups import union_all
from feira.operators.lookups import matching
from feira.operators.ordering import with_running_aggregates
from feira.operators.sizing import find_hot_groups
from feira.plans.orders import (
    CHANGE_VERSION_COLUMNS,
    get_current_orders,
    get_original_orders,
)
from feira.sources.tables import Tables

_ORDER_STRUCT = f"struct(order_id, {', '.join(ORDER_FIELDS)})"


def build_audit_entries(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Build one audit entry per distinct change, with before and after images of the order.

    Inserts have no before image and deletes have no after image. An update's before image comes from the order's
    previous change, falling back to its exported row. It is null if the previous change was a delete.
    """
    # The exported row has a null change timestamp, so it sorts first in its order's history.
    exported_orders = matching(
        orders, changes.select("order_id").distinct(), ["order_id"]
    )
    history = with_running_aggregates(
        union_all([changes.distinct(), exported_orders]),
        ["order_id"],
        CHANGE_VERSION_COLUMNS,
        find_hot_groups(changes, ["order_id"]),
        maxima={
            "previous": F.struct(
                *CHANGE_VERSION_COLUMNS,
                F.expr(f"if(operation = 'DELETE', NULL, {_ORDER_STRUCT}) AS row"),
            )
        },
    )
    row_images = history.where("change_id IS NOT NULL").selectExpr(
        "change_id",
        "order_id",
        "left(operation, 1) AS operation",
        "updated_at",
        f"CASE operation WHEN 'INSERT' THEN NULL WHEN 'DELETE' THEN {_ORDER_STRUCT} ELSE previous.row END AS before",
        f"if(operation = 'DELETE', NULL, {_ORDER_STRUCT}) AS after",
    )
    return _with_change_details(row_images).selectExpr(
        "change_id",
        "'orders' AS table_name",
        "order_id AS record_pk",
        "operation",
        "updated_at AS changed_at",
        "before.order_status AS status_before",
        "after.order_status AS status_after",
        "changed_columns",
        "changes",
    )


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the inserted (I), updated (U) and deleted (D) keys, comparing on the columns of ``new_df``.

    Each row has the ``operation``, the ``before`` and ``after`` images, ``changed_columns`` and JSON ``changes``.
    """
    row_struct = F.struct(*new_df.columns)
    joined = old_df.select(key, row_struct.alias("before")).join(
        new_df.select(key, row_struct.alias("after")), key, "full"
    )
    operation = "CASE WHEN before IS NULL THEN 'I' WHEN after IS NULL THEN 'D' ELSE 'U' END AS operation"
    return _with_change_details(
        joined.where("NOT before <=> after").selectExpr("*", operation)
    )


def _with_change_details(row_images: DataFrame) -> DataFrame:
    """Add ``changed_columns`` (sorted by name, null unless both images exist) and ``changes`` (the images as JSON)."""

    def build_json_payload(**field_columns: str) -> Column:
        fields = (F.col(column).alias(name) for name, column in field_columns.items())
        return F.to_json(
            F.struct(*fields), {**JSON_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}
        )

    diff_conditions = {
        name: f"NOT before.{name} <=> after.{name}"
        for name in sorted(row_images.schema["after"].dataType.names)
    }
    return row_images.withColumns(
        {
            "changed_columns": F.when(
                F.expr("before IS NOT NULL AND after IS NOT NULL"),
                matching_condition_names(diff_conditions),
            ),
            "changes": F.when(
                F.expr("operation = 'I' AND before IS NULL"),
                build_json_payload(inserted_row="after"),
            )
            .when(F.col("after").isNull(), build_json_payload(deleted_row="before"))
            .otherwise(build_json_payload(before="before", after="after")),
        }
    )


def table_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live rows, inserts and updates for orders and order items. Duplicate rows and changes count once."""
    tables = Tables(spark, data_dir)
    orders = get_original_orders(tables)
    changes = tables["order_changes"]
    events = [
        get_current_orders(orders, changes).selectExpr("true AS live"),
        orders.selectExpr("'INSERT' AS operation"),
        changes.select("change_id", "operation").distinct().select("operation"),
    ]
    order_activity = union_all(events).selectExpr(
        "'orders' AS table_name",
        "count(live) AS records",
        "count_if(operation = 'INSERT') AS inserts",
        "count_if(operation = 'UPDATE') AS updates",
    )
    item_keys = tables["order_items"].select("order_id", "order_item_id").distinct()
    return order_activity.union(
        item_keys.selectExpr("'order_items'", "count(*)", "count(*)", "0L")
    )
