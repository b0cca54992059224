"""Parquet directories bucketed by one column, so that joins and aggregations on it avoid a shuffle.

Spark stores bucketing metadata in the catalog rather than in the files, so each directory is registered as an
external table whose name is derived from its path.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CATALOG_LOCK = threading.Lock()


def write_bucketed(
    df: DataFrame,
    path: str,
    partition_by: str | None,
    bucket_col: str,
    num_buckets: int,
) -> None:
    """Write one sorted file per bucket and partition."""
    writer = (
        df.repartition(num_buckets, bucket_col)
        .write.bucketBy(num_buckets, bucket_col)
        .sortBy(bucket_col)
    )
    writer.saveAsTable(
        _catalog_name(path), "parquet", partitionBy=partition_by, path=path
    )


def read_bucketed(
    spark: SparkSession,
    schema: StructType,
    path: str,
    partition_by: str | None,
    bucket_col: str,
    num_buckets: int,
) -> DataFrame:
    """Read a table written by :func:`write_bucketed`, registering it in the session catalog if needed."""
    table_name = _catalog_name(path)
    partition_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
    create_table_sql = (
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toNullable().toDDL()}) USING parquet {partition_clause}"
        f" CLUSTERED BY ({bucket_col}) SORTED BY ({bucket_col}) INTO {num_buckets} BUCKETS LOCATION :path"
    )
    with _CATALOG_LOCK:
        spark.sql(create_table_sql, {"path": path})
        if partition_by:
            spark.catalog.recoverPartitions(table_name)
    return spark.table(table_name).select(*schema.names)


def _catalog_name(path: str) -> str:
    return f"feira_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
