"""Test sampling, and compare distributed running totals, row numbers and ntiles with plain window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feira.operators import ordering
from feira.operators.ordering import with_position, with_running_aggregates, with_ntiles
from feira.operators.sampling import deterministic_sample
from feira.operators.sizing import find_hot_groups
from feira.session import MAX_GROUP_ROWS
from tests.support import assert_same_rows, collect_dicts, settings, collect_tuples


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def create_skewed_df(spark, num_rows: int):
    """Create a DataFrame in which a third of the rows have key 0 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 50 + 1 END AS key"
    return spark.range(num_rows).selectExpr(
        "id", key_expr, "pmod(hash(id), 20) AS value"
    )


def test_only_large_groups_are_hot(spark, tiny_tasks):
    hot_groups = find_hot_groups(create_skewed_df(spark, 300), ["key"])
    assert (collect_tuples(hot_groups.groups), hot_groups.total_rows) == (
        [(None,), (0,)],
        200,
    )
    assert find_hot_groups(create_skewed_df(spark, 300), ["id"]) is None


def test_running_aggregates_match_window_functions(spark, any_tasks):
    df = create_skewed_df(spark, 300)
    value = F.col("value")
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(F.desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select(
        "*",
        F.coalesce(F.sum(value).over(preceding_window), F.lit(0)).alias("total"),
        F.max(value).over(preceding_window).alias("peak"),
    )
    hot_groups = find_hot_groups(df, ["key"])
    result_df = with_running_aggregates(
        df,
        ["key"],
        [F.desc("id")],
        hot_groups,
        sums={"total": value},
        maxima={"peak": value},
    )
    assert_same_rows(result_df, collect_dicts(expected_df))


def test_positions_match_global_row_number(spark):
    df = create_skewed_df(spark, 500)
    expected_df = df.withColumn(
        "position", F.row_number().over(Window.orderBy("value", "id"))
    )
    assert_same_rows(with_position(df, ["value", "id"]), collect_dicts(expected_df))


@pytest.mark.parametrize("count", [0, 1, 4, 5, 7, 503])
def test_ntiles_match_builtin_ntile_with_ties(spark, any_tasks, count):
    df = create_skewed_df(spark, count).selectExpr(
        "CAST(id AS string) AS name", "value", "1 AS same"
    )
    measures = {"by_value": F.col("value"), "by_same": F.col("same")}
    expected_columns = {
        name: F.ntile(5).over(Window.orderBy(measure.desc(), "name"))
        for name, measure in measures.items()
    }
    assert_same_rows(
        with_ntiles(df, 5, measures, "name"),
        collect_dicts(df.withColumns(expected_columns)),
    )


def test_ntiles_on_large_table_sort_only_rows_near_boundaries(spark, monkeypatch):
    sorted_row_counts = []

    def spy_with_position(df, order):
        sorted_row_counts.append(df.count())
        return with_position(df, order)

    monkeypatch.setattr(ordering, "with_position", spy_with_position)
    with settings(spark, {MAX_GROUP_ROWS: "40000"}):
        result_df = with_ntiles(spark.range(200_000), 5, {"tile": -F.col("id")}, "id")
    assert result_df.where("tile != 1 + id div 40000").isEmpty()
    assert 0 < sum(sorted_row_counts) < 30_000


def test_sample_is_exact_size_uniform_and_independent_of_partitioning(spark):
    df = spark.range(100_000)
    sample = collect_tuples(deterministic_sample(df, "id", 20_000, seed=42))
    assert len(set(sample)) == 20_000
    assert sample == collect_tuples(
        deterministic_sample(
            df.repartition(3).sortWithinPartitions(F.desc("id")), "id", 20_000, 42
        )
    )
    assert sample != collect_tuples(deterministic_sample(df, "id", 20_000, seed=43))
    for decile in range(10):
        assert sum(row_id // 10_000 == decile for (row_id,) in sample) == pytest.approx(
            2_000, abs=150
        )
