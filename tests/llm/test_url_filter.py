"""URL filter tests. All hosts and filter lists are synthetic."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from feira.llm.url_filter import ACTIONS, filter_captures, build_validity_intervals
from feira.sources.scratch import create_literal_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import parse_utc, settings, collect_tuples


def day(offset):
    return None if offset is None else parse_utc("2020-01-01") + timedelta(days=offset)


def create_entries_df(spark, rows):
    timestamped_rows = [(*entry, day(day_offset)) for *entry, day_offset in rows]
    return create_literal_df(
        spark,
        timestamped_rows,
        "list_name string, pattern string, action string, effective_at timestamp",
    )


def create_captures_df(spark, rows):
    timestamped_rows = [
        (index, url, day(day_offset)) for index, (url, day_offset) in enumerate(rows)
    ]
    return with_conflicting_columns(
        create_literal_df(
            spark, timestamped_rows, "capture int, url string, fetched_at timestamp"
        )
    )


def test_entry_is_valid_until_next_entry_in_same_list(spark):
    rows = [
        ("a", "X.example", "block", None),
        ("a", "x.example/", "remove", 5),
        ("a", "x.example", "allow", 9),
    ]
    rows += [
        ("a", "x.example", "block", 9),
        ("a", "x.example", "block", 9),
        (None, "http://x.example/p/", "allow", 2),
    ]
    rows += [
        ("a", None, "block", 1),
        ("a", "/p", "block", 1),
        ("a", "x.example", None, 7),
        ("a", "x.example", "?", 7),
    ]
    assert collect_tuples(build_validity_intervals(create_entries_df(spark, rows))) == [
        ("", "x.example/p", "allow", day(2), None),
        ("a", "x.example", "block", None, day(5)),
        ("a", "x.example", "block", day(9), None),
    ]


def test_applies_most_specific_entry_active_at_fetch_time(spark):
    entries = [
        ("a", "bad.example", "block", 10),
        ("a", "bad.example", "remove", 20),
        ("a", "bad.example", "block", 30),
    ]
    entries += [("b", "bad.example/help", "allow", 0), ("c", "[::1]", "block", None)]
    cases = [
        *(
            ("http://bad.example", day_offset, kept)
            for day_offset, kept in [(9, True), (10, False), (20, True), (None, False)]
        ),
        *[("HTTPS://user@WWW.Bad.Example.:8080/x?y#z", 15, False)] * 2,
        ("http://notbad.example/", 15, True),
        ("http://bad.example.org/bad.example", 15, True),
        ("http://bad.example@good.example/", 15, True),
        ("bad.example/%68elp/page", 15, True),
        ("http://bad.example/helpless", 15, False),
        ("http://bad.example/help/../100%", 15, False),
        (f"http://{'a.' * 5000}bad.example{'/b' * 5000}", 15, False),
        ("http://[::1]:80/", 0, False),
        *((url, 15, True) for url in (None, "", "?", "http://")),
    ]
    captures_df = create_captures_df(
        spark, [(url, day_offset) for url, day_offset, _ in cases]
    )
    result_df = filter_captures(captures_df, create_entries_df(spark, entries))
    assert collect_tuples(result_df, "capture", "kept", "at") == [
        (index, case[2], "at") for index, case in enumerate(cases)
    ]


def test_long_histories_split_into_slots_match_brute_force(spark, tiny_tasks):
    rng = random.Random(0)
    hosts = ["hot.example"] * 6 + ["a.example", "b.example"]
    entries = [
        (rng.choice("xy"), rng.choice(hosts), rng.choice(ACTIONS), rng.randrange(200))
        for _ in range(300)
    ]
    captures = [(rng.choice(hosts), rng.randrange(-20, 220)) for _ in range(400)]

    def compute_expected(host, fetch_day):
        history = sorted(
            (effective_day, ACTIONS.index(action), name)
            for name, pattern, action, effective_day in entries
            if pattern == host
        )
        active_ranks = [
            rank
            for rank in {
                name: rank
                for effective_day, rank, name in history
                if effective_day <= fetch_day
            }.values()
            if rank
        ]
        return len(active_ranks), ACTIONS.index("block") not in active_ranks

    result_df = filter_captures(
        create_captures_df(spark, captures),
        create_entries_df(spark, entries),
        intervals_per_slot=3,
    )
    assert collect_tuples(result_df, "capture", "n_active", "kept") == [
        (i, *compute_expected(*row)) for i, row in enumerate(captures)
    ]


@pytest.mark.parametrize(("url", "kept"), [("bad.example/page", False), (None, True)])
def test_hot_url_captures_are_spread_across_partitions(spark, tiny_tasks, url, kept):
    captures_df = create_captures_df(spark, [(url, None)] * 3000)
    entries_df = create_entries_df(spark, [("a", "bad.example", "block", 1)])
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = filter_captures(captures_df.repartition(32), entries_df)
        partition_counts = Counter(
            collect_tuples(result_df.select("kept", F.spark_partition_id()))
        )
    assert {is_kept for is_kept, _ in partition_counts} == {kept}
    assert partition_counts.total() == 3000
    assert max(partition_counts.values()) < 1500


def test_empty_tables(spark):
    assert collect_tuples(
        filter_captures(
            create_captures_df(spark, [("a.example", 1)]), create_entries_df(spark, [])
        ),
        "kept",
    ) == [(True,)]
    assert (
        collect_tuples(
            filter_captures(
                create_captures_df(spark, []),
                create_entries_df(spark, [("a", "b", "block", 1)]),
            ),
            "kept",
        )
        == []
    )
