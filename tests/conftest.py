"""Shared fixtures, including the Spark session and test data directories."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial

import pytest
from pyspark.sql import DataFrame, SparkSession

from feira.session import MAX_GROUP_ROWS, build_session, run_concurrently
from feira.sources.exports import Exports
from feira.sources.files import HadoopFileSystem
from feira.sources.store import Store
from feira.sources.tables import Tables
from tests import odd_market
from tests.support import (
    assert_same_rows,
    export_tables,
    run_sql,
    sample_dir,
    settings,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    # Use a non-UTC session time zone because results must not depend on it. Implicit cross joins are disabled,
    # and failed tasks are retried once.
    session = build_session(
        "feira-tests",
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_market.tables())


@pytest.fixture(scope="session")
def odd_exports(
    spark: SparkSession, odd_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> Exports:
    return export_tables(Tables(spark, odd_dir), tmp_path_factory.mktemp("exports"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small", "odd", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def compare_with_sql(
    spark: SparkSession, small_dir: str, odd_dir: str, empty_dir: str
) -> Callable[..., None]:
    """Return a function asserting that a query matches its reference SQL on the sample, edge-case and empty datasets."""

    def assert_matches_sql(
        query: Callable[[SparkSession, str], DataFrame], sql: str, dataset_dir: str
    ) -> None:
        try:
            assert_same_rows(query(spark, dataset_dir), run_sql(sql, dataset_dir))
        except AssertionError as error:
            error.add_note(f"on the tables in {dataset_dir}")
            raise

    def assert_matches_on_all_datasets(
        query: Callable[[SparkSession, str], DataFrame], sql: str
    ) -> None:
        run_concurrently(
            spark,
            *(
                partial(assert_matches_sql, query, sql, dataset_dir)
                for dataset_dir in (small_dir, odd_dir, empty_dir)
            ),
        )

    return assert_matches_on_all_datasets


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Force large-table plans on small data by lowering the skew threshold to 12 rows and disabling auto-broadcast."""
    with settings(
        spark, {MAX_GROUP_ROWS: "12", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture(params=["roomy", "tiny"])
def any_tasks(request: pytest.FixtureRequest) -> None:
    """Parametrize a test over the default and skew-handling plans."""
    if request.param == "tiny":
        request.getfixturevalue("tiny_tasks")


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def stopped(monkeypatch: pytest.MonkeyPatch) -> Callable[..., AbstractContextManager]:
    """Simulate a crash: within ``with stopped(after_commits=n)``, commit n + 1 fails after writing its data files."""

    @contextmanager
    def inject_commit_failure(after_commits: int = 0) -> Iterator[None]:
        original_publish = HadoopFileSystem.publish_text
        commit_paths = set()

        def publish_or_fail(fs: HadoopFileSystem, path: str, text: str) -> bool:
            commit_paths.add(path)
            if len(commit_paths) > after_commits:
                raise OSError("stopped by the test")
            return original_publish(fs, path, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(HadoopFileSystem, "publish_text", publish_or_fail)
            yield

    return inject_commit_failure
