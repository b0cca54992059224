"""Test that salted joins match plain joins and spread hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from feira.operators import salting
from feira.operators.salting import auto_salted_join, salted_join
from tests.support import settings, collect_tuples


@pytest.fixture
def rows(spark):
    """Create a DataFrame in which a third of the rows have key 0 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(12_000, numPartitions=24).selectExpr("id", key_expr)


@pytest.fixture
def facts(spark):
    return spark.range(4_000).selectExpr("nullif(id div 2, 7) AS key", "id AS fact")


def max_partition_fraction(joined_df):
    """Return the fraction of rows in the largest partition, with AQE disabled so Spark does not split it."""
    with settings(joined_df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = [
            size
            for _, size in collect_tuples(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "size", ["count", "1", "1000"], ids=["counted", "too low", "all tied"]
)
def test_salted_join_matches_plain_join_regardless_of_size_estimates(
    rows, facts, monkeypatch, how, size
):
    monkeypatch.setattr(salting, "SALTED_KEYS", 5)
    key_sizes_df = rows.groupBy("key").count().selectExpr("key", size)
    assert collect_tuples(
        salted_join(rows, facts, ["key"], key_sizes_df, "id", how)
    ) == collect_tuples(rows.join(facts, "key", how))


def test_hot_and_null_keys_are_spread_across_partitions(rows, facts, tiny_tasks):
    assert max_partition_fraction(rows.join(facts, "key", "left")) > 0.45
    assert (
        max_partition_fraction(
            salted_join(rows, facts, ["key"], rows.groupBy("key").count(), "id", "left")
        )
        < 0.25
    )


def test_auto_salting_spreads_duplicate_rows_across_partitions(rows, facts, tiny_tasks):
    duplicates_df = rows.select("key")
    joined_df = auto_salted_join(duplicates_df, facts, ["key"])
    assert collect_tuples(joined_df) == collect_tuples(duplicates_df.join(facts, "key"))
    assert max_partition_fraction(joined_df) < 0.4


def test_rejects_full_join_that_would_emit_replicated_rows(rows, facts):
    with pytest.raises(ValueError, match="full join"):
        salted_join(rows, facts, ["key"], facts, "id", "full")
