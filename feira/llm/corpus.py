"""Helpers for reading corpus tables and minimizing the disk usage of intermediate results."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from feira.operators.sizing import ensure_shuffle_partitions
from feira.session import configure_session

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_CODEC_CONF = "spark.sql.parquet.compression.codec"
_PAGE_ROW_LIMIT_CONF = "parquet.page.row.count.limit"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus's ``<name>.parquet`` file or directory, such as ``documents``, ``labels`` or ``embeddings``."""
    return ensure_shuffle_partitions(
        configure_session(spark).read.parquet(
            f"{str(data_dir).rstrip('/')}/{name}.parquet"
        )
    )


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete a query's shuffle files as soon as its result has been written.

    Otherwise they remain until the next garbage collection, and disk usage accumulates across all steps of a job.
    An explicit session setting takes precedence.
    """
    return _default_conf(spark, _SHUFFLE_CLEANUP_CONF, "true")


def zstd_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily write Parquet with Zstandard, which compresses natural language text far better than Snappy.

    An explicit session setting takes precedence.
    """
    return _default_conf(spark, _PARQUET_CODEC_CONF, "zstd")


def small_parquet_pages(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily lower the Parquet page row limit, so a filter on a sorted column can skip most of a file.

    An explicit session setting takes precedence.
    """
    return _default_conf(spark, _PAGE_ROW_LIMIT_CONF, "256")


@contextmanager
def _default_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    already_set = spark.conf.get(key, None) is not None
    if not already_set:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if not already_set:
            spark.conf.unset(key)
