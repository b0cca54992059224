"""Tests for user-defined SQL functions."""

import pytest

from feira.plans import routines, routines_sql
from tests.support import assert_same_rows, for_each_query, run_sql, collect_tuples


@for_each_query(
    {
        routines.shipping_by_state: routines_sql.SHIPPING_BY_STATE,
        routines.category_completions: routines_sql.CATEGORY_COMPLETIONS,
    }
)
def test_matches_sql(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), run_sql(sql, data_dir))


def test_run_sql_resolves_tables_and_scalar_functions(spark, odd_dir):
    statement = "SELECT count(*), trigram_similarity('word', 'two words'), great_circle_metres(0, 0, 1, 0) FROM sellers"
    assert collect_tuples(routines.run_sql(spark, odd_dir, statement)) == [
        (14, 4 / 11, pytest.approx(111_318.845))
    ]
