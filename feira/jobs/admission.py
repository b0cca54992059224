"""Validate submitted promotions and split them into accepted and rejected tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.plans.promotions import with_rejection_reasons
from feira.sources.tables import Tables

ACCEPTED_TABLE = "promotions_accepted"
REJECTED_TABLE = "promotions_refused"


def admit_promotions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite the accepted and rejected promotion tables and return each promotion's outcome.

    Accepted promotions for the same product never overlap, so at most one discount applies to each sale.
    """
    tables = Tables(spark, data_dir)
    with tables.store(store_dir).transaction() as transaction:
        transaction.clear(ACCEPTED_TABLE)
        transaction.append_or_reject(
            ACCEPTED_TABLE,
            with_rejection_reasons(tables["promotions"], tables["products"]),
            REJECTED_TABLE,
        )
    accepted_df = transaction.read(ACCEPTED_TABLE).selectExpr(
        "promotion_id", "product_id", "'accepted' AS outcome"
    )
    return accepted_df.union(
        transaction.read(REJECTED_TABLE).selectExpr(
            "promotion_id", "product_id", "reasons[0] AS outcome"
        )
    )
