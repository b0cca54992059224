"""Predict delivery time from features available at the time of purchase.

The model is a linear regression on log-transformed delivery days, so it targets the typical delivery and is not
skewed by a few very late ones. It is fitted in a single pass, and its weights are saved in the store's metadata.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.domain import MAIN_WAREHOUSE, PURCHASE_TIMESTAMP_COL
from feira.functions.dates import fractional_days, utc, utc_date
from feira.functions.geodesy import great_circle_metres
from feira.operators.quantiles import Quantile, group_quantiles
from feira.operators.sizing import materialize_unless_small
from feira.plans.geography import (
    POINT,
    ZIP,
    get_or_compute_prefix_points,
    get_customer_locations,
)
from feira.plans.orders import filter_delivered
from feira.sources.scratch import materialize
from feira.sources.store import Snapshot, Store
from feira.sources.tables import Tables

log = logging.getLogger(__name__)

MODEL_METADATA_KEY = "delivery_model"
DELIVERY_DATE_COL = "order_delivered_customer_date"
REGULARISATION = 0.001

# The last digits of a fitted weight depend on task completion order. Rounding them off makes training reproducible.
WEIGHT_DECIMALS = 5

# Model features as SQL expressions. Nulls are imputed with 0, and missing-value indicators let the model compensate.
FEATURES = {
    "log_promised_days": "log1p(greatest(promised_days, 0D))",
    "no_promise": "promised_days IS NULL",
    "megametres": "metres / 1e6",
    "root_megametres": "sqrt(metres / 1e6)",
    "no_location": "metres IS NULL",
    "peak_season": "month(purchase_day) >= 11",
    "weekend": "weekday(purchase_day) >= 5",
}


def with_purchase_features(orders: DataFrame, tables: Tables) -> DataFrame:
    """Add the purchase date, promised delivery days, and distance in metres from the main warehouse to the customer."""
    metres = great_circle_metres(POINT, MAIN_WAREHOUSE.point).alias("metres")
    distances = get_customer_locations(tables).join(
        materialize_unless_small(
            get_or_compute_prefix_points(tables).select(ZIP, metres)
        ),
        ZIP,
    )
    return (
        orders.join(distances.select("customer_id", "metres"), "customer_id", "left")
        .withColumn("purchase_day", utc_date(PURCHASE_TIMESTAMP_COL))
        .withColumn(
            "promised_days",
            fractional_days(PURCHASE_TIMESTAMP_COL, "order_estimated_delivery_date"),
        )
    )


def train(store: Store, training_df: DataFrame) -> Snapshot:
    """Fit and save the model on orders with purchase features and ``actual_days``. With no rows, it predicts 0."""
    single_group_df = training_df.withColumn("everything", F.lit(True))
    median = group_quantiles(
        single_group_df, ["everything"], {"days": Quantile("actual_days", 0.5)}
    ).first()
    model = {
        "median_days": median.days if median else 0.0,
        "intercept": 0.0,
        "weights": {},
    }
    if median is not None:
        features = array_to_vector(F.array(*map(_feature, FEATURES)))
        assembled_df = training_df.select(
            features.alias("features"), F.log1p("actual_days").alias("label")
        )
        lr_model = LinearRegression(solver="normal", regParam=REGULARISATION).fit(
            assembled_df
        )
        model["intercept"] = round(lr_model.intercept, WEIGHT_DECIMALS)
        model["weights"] = dict(
            zip(
                FEATURES,
                lr_model.coefficients.toArray().round(WEIGHT_DECIMALS).tolist(),
            )
        )
    with store.transaction() as transaction:
        transaction.notes[MODEL_METADATA_KEY] = model
    return transaction


def predict(snapshot: Snapshot, orders: DataFrame) -> DataFrame:
    """Add ``predicted_days`` from the saved model to orders that already have purchase features."""
    model = snapshot.notes[MODEL_METADATA_KEY]
    log_days = sum(
        (_feature(name) * weight for name, weight in model["weights"].items()),
        F.lit(model["intercept"]),
    )
    return orders.withColumn(
        "predicted_days", F.greatest(F.expm1(log_days), F.lit(0.0))
    )


def backtest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    split_at: datetime = utc(2018, 7),
) -> DataFrame:
    """Train on orders delivered before ``split_at``, and score delivered orders purchased at or after it."""
    tables = Tables(spark, data_dir)
    delivered_df = filter_delivered(tables["shop_orders"]).where(
        F.col(DELIVERY_DATE_COL) > F.col(PURCHASE_TIMESTAMP_COL)
    )
    labelled_df = materialize(
        with_purchase_features(delivered_df, tables)
        .withColumn(
            "actual_days", fractional_days(PURCHASE_TIMESTAMP_COL, DELIVERY_DATE_COL)
        )
        .select(
            "order_id",
            PURCHASE_TIMESTAMP_COL,
            DELIVERY_DATE_COL,
            "actual_days",
            "purchase_day",
            "promised_days",
            "metres",
        )
    )
    model_snapshot = train(
        tables.store(store_dir), labelled_df.where(F.col(DELIVERY_DATE_COL) < split_at)
    )
    predictions = predict(
        model_snapshot, labelled_df.where(F.col(PURCHASE_TIMESTAMP_COL) >= split_at)
    )
    estimates = (
        F.col("predicted_days"),
        model_snapshot.notes[MODEL_METADATA_KEY]["median_days"],
    )
    errors = predictions.agg(
        *(
            F.round(F.avg(F.abs(F.col("actual_days") - estimate)), 3)
            for estimate in estimates
        )
    ).first()
    log.info(
        "mean absolute error: %s days, against %s for always predicting the median",
        *errors,
    )
    return predictions.select("order_id", "actual_days", "predicted_days")


def predict_pending(tables: Tables, store: Store) -> DataFrame:
    """Score orders that are neither delivered nor canceled with the saved model."""
    pending_df = tables["shop_orders"].where(
        f"{DELIVERY_DATE_COL} IS NULL AND order_status != 'canceled'"
    )
    predictions = predict(store.snapshot(), with_purchase_features(pending_df, tables))
    return predictions.select("order_id", "promised_days", "predicted_days")


def _feature(name: str) -> Column:
    return F.expr(f"coalesce(CAST({FEATURES[name]} AS double), 0D)")
