"""Tests for Spark session defaults and concurrent jobs."""

import os

import pytest

from feira import session
from feira.session import (
    RUNTIME_DEFAULTS,
    run_concurrently,
    configure_session,
    shuffle_partitions,
)
from feira.sources.tables import Tables
from tests.support import settings


def test_defaults_do_not_override_user_config(spark):
    key = next(iter(RUNTIME_DEFAULTS))
    with settings(spark, {key: "false"}):
        assert configure_session(spark).conf.get(key) == "false"


def test_all_concurrent_actions_finish_before_error_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_shuffle_partitions_scale_with_largest_table_unless_configured(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(session, "PARTITION_SIZES", [(1, 200), (10, 100_000)])
    unconfigured_session = spark.newSession()
    unconfigured_session.conf.unset("spark.sql.shuffle.partitions")
    for spark_session in (spark, unconfigured_session):
        for table in ("order_items", "sellers"):
            assert Tables(spark_session, small_dir)[table].columns
    assert (
        shuffle_partitions(unconfigured_session)
        == os.path.getsize(f"{small_dir}/order_items.parquet") // 10
    )
    assert shuffle_partitions(spark) == 8
