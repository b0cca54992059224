"""Stream the order change feed into the audit log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feira.jobs.audit import AUDIT_LOG, log_changes
from feira.sources.tables import Tables
from feira.streaming.feed import Pace, follow


def follow_audit_log(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append an entry for each change in the feed's new files to the audit log shared with the batch job.

    The stream tracks which files are new, so finding new changes needs no join against the log. Entries are
    append-only: each before image reflects only the changes known when the entry was written.
    """
    tables = Tables(spark, data_dir)
    return follow(tables, store_dir, AUDIT_LOG, partial(log_changes, tables), pace)
