"""Test batch lookups against plain semi and anti joins."""

import pytest

from feira.operators.lookups import excluding, matching
from tests.support import executed_plan, collect_tuples

JOIN_KEYS = ["name", "number"]


@pytest.fixture
def table(spark):
    return spark.range(3_000).selectExpr(
        "id", "if(id % 50 = 0, NULL, string(id % 700)) AS name", "id % 3 AS number"
    )


@pytest.fixture
def batch(spark):
    return spark.range(200).selectExpr(
        "if(id = 0, NULL, string(id % 150 * 5)) AS name", "id % 3 AS number"
    )


def test_batch_too_large_to_broadcast_uses_single_plain_join(table, batch, tiny_tasks):
    for lookup_fn, how in {matching: "left_semi", excluding: "left_anti"}.items():
        result_df = lookup_fn(table, batch, JOIN_KEYS)
        assert collect_tuples(result_df) == collect_tuples(
            table.join(batch, JOIN_KEYS, how)
        )
        assert "bit_or" not in executed_plan(result_df)
        assert result_df.sameSemantics(
            table.join(batch.select(*JOIN_KEYS), JOIN_KEYS, how)
        )


def test_auto_broadcast_batch_skips_bitmap_filter(table, batch):
    assert "bit_or" not in executed_plan(matching(table, batch, JOIN_KEYS))
