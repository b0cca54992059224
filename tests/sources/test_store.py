"""Tests for store commits, upserts and snapshot isolation."""

import random

import pytest
from pyspark.errors import PySparkException

from feira.sources import store as storage
from feira.sources.scratch import create_literal_df
from feira.sources.store import ConcurrentWriteError
from tests.support import collect_tuples


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_literal_df(
        spark, pairs, "id bigint, name string"
    ).coalesce(1)


def test_uncommitted_changes_are_invisible_to_other_readers(store, rows):
    store.publish("names", rows((1, "old")))
    with store.transaction() as transaction:
        transaction.replace("names", rows((1, "new")))
        transaction.replace("others", rows((2, "new")))
        assert collect_tuples(transaction.read("names")) == [(1, "new")]
        assert collect_tuples(store.read("names")) == [(1, "old")]
        assert "others" not in store.snapshot()
    assert collect_tuples(store.read("names").union(store.read("others"))) == [
        (1, "new"),
        (2, "new"),
    ]


def test_reader_is_pinned_to_its_snapshot(store, rows):
    store.publish("names", rows((1, "old")))
    snapshot_df = store.read("names")
    store.publish("names", rows((1, "new")))
    assert (
        collect_tuples(snapshot_df)
        == collect_tuples(store.snapshot(1).read("names"))
        == [(1, "old")]
    )


def test_failed_transaction_is_rolled_back(spark, store, rows):
    store.publish("names", rows((1, "old")))
    failing_df = spark.range(8).selectExpr(
        "id", "if(id = 7, raise_error('lost'), 'new') AS name"
    )
    with pytest.raises(PySparkException), store.transaction() as transaction:
        transaction.notes["mark"] = 1
        transaction.append("names", rows((2, "new")))
        transaction.append("names", failing_df)
    assert (collect_tuples(store.read("names")), store.snapshot().notes) == (
        [(1, "old")],
        {},
    )


def test_concurrent_writes_to_different_tables_do_not_conflict(store, rows):
    with store.transaction() as transaction:
        transaction.replace("slow", rows((1, "a")))
        store.publish("fast", rows((2, "b")))
    assert set(store.snapshot().tables) == {"slow", "fast"}


def test_concurrent_writes_to_same_table_fail_on_second_commit(store, rows):
    with pytest.raises(ConcurrentWriteError), store.transaction() as transaction:
        transaction.replace("names", rows((1, "slow")))
        store.publish("names", rows((1, "fast")))
    assert collect_tuples(store.read("names")) == [(1, "fast")]


def test_latest_version_tracks_each_commit(store):
    for version in range(1, 20):
        with store.transaction() as transaction:
            transaction.notes["count"] = version
        assert store.latest_version() == version


def test_insert_absent_preserves_existing_rows(store, rows):
    store.publish("names", rows((1, "old"), (5, "old")))
    with store.transaction() as transaction:
        assert (
            transaction.insert_absent(
                "names", rows((5, "new"), (6, "new")), ["id"]
            ).count
            == 1
        )
        assert transaction.insert_absent("names", rows(), ["id"]).count == 0
    assert collect_tuples(store.read("names")) == [(1, "old"), (5, "old"), (6, "new")]


def test_repeated_appends_are_compacted(store, rows, monkeypatch):
    monkeypatch.setattr(storage, "MAX_FOLDERS", 4)
    for row_id in range(8):
        with store.transaction() as transaction:
            transaction.append("names", rows((row_id, "a")))
    assert len(store.snapshot().tables["names"].folders) <= 4
    assert collect_tuples(store.read("names"), "id") == [
        (row_id,) for row_id in range(8)
    ]


@pytest.mark.parametrize(
    "size",
    [10, 20_000],
    ids=["patches merged into the table", "patches merged together"],
)
def test_upserts_and_deletes_match_dict_semantics(spark, store, monkeypatch, size):
    monkeypatch.setattr(storage, "MAX_PATCHES", 3)
    rng = random.Random(size)
    expected = dict.fromkeys(range(size), "start")
    store.publish(
        "names", spark.range(size).selectExpr("id", "'start' AS name").coalesce(1)
    )
    for batch in range(7):
        changes = [
            (key, f"batch {batch}", rng.random() < 0.3)
            for key in rng.sample(range(-4, 6), 5)
        ]
        with store.transaction() as transaction:
            patch_df = create_literal_df(
                spark, changes, "id bigint, name string, gone boolean"
            ).coalesce(1)
            transaction.upsert("names", patch_df, ["id"], removed="gone")
        expected |= {
            key: None if is_deleted else name for key, name, is_deleted in changes
        }
        assert len(store.snapshot().tables["names"].patches) <= 3
    assert collect_tuples(store.read("names")) == sorted(
        (key, name) for key, name in expected.items() if name
    )


def test_small_upsert_does_not_rewrite_table(spark, store, rows):
    folders = store.publish(
        "names", spark.range(1000).selectExpr("id", "'a' AS name")
    ).folders
    with store.transaction() as transaction:
        assert transaction.upsert("names", rows((1, "b")), ["id"]).count == 1
    assert store.snapshot().tables["names"].folders == folders


def test_upsert_rejects_schema_mismatch(store, rows):
    store.publish("names", rows((1, "a")))
    with pytest.raises(
        ValueError, match="names holds"
    ), store.transaction() as transaction:
        transaction.upsert("names", rows((1, "a")).drop("name"), ["id"])
