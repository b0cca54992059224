"""Write reports as CSV, JSON or Parquet files."""

from __future__ import annotations

import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.dates import JSON_TIMESTAMP_OPTIONS
from feira.sources.exports import csv_writer
from feira.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)


class ReportFolder:
    """A unique per-run output directory under ``report_dir``, so that earlier reports are not overwritten."""

    def __init__(self, spark: SparkSession, report_dir: str | None, name: str):
        base_dir = str(report_dir or new_scratch_path(spark, "reports")).rstrip("/")
        self.path = f"{base_dir}/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"
        log.info("writing to %s", self.path)

    def write_csv(
        self,
        name: str,
        df: DataFrame,
        *,
        decimals: int | None = None,
        per: str | None = None,
    ) -> None:
        """Write CSV with nested columns as JSON, optionally partitioning by ``per`` and rounding doubles to ``decimals``."""
        df = df.withColumns(
            {
                column: F.to_json(column, JSON_TIMESTAMP_OPTIONS)
                for column, dtype in df.dtypes
                if "<" in dtype
            }
        )
        if decimals is not None:
            double_cols = [column for column, dtype in df.dtypes if dtype == "double"]
            df = df.withColumns(
                {column: F.round(column, decimals) for column in double_cols}
            )
        csv_writer(df).save(f"{self.path}/{name}.csv", partitionBy=per)

    def write_json(self, name: str, df: DataFrame) -> None:
        df.write.options(**JSON_TIMESTAMP_OPTIONS, ignoreNullFields="false").json(
            f"{self.path}/{name}.json"
        )

    def write_parquet(self, name: str, df: DataFrame) -> None:
        df.write.parquet(f"{self.path}/{name}.parquet")
