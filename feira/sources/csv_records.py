"""Parallel reading of CSV files whose quoted fields contain line breaks.

A line with an odd number of quotes opens or closes a multiline field. A running count of those lines determines
whether each line is a complete record and, if not, which record it belongs to. Only multiline records are reassembled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.operators.ordering import with_running_aggregates
from feira.operators.sizing import find_hot_groups
from feira.sources.scratch import materialize, materialize_with_metrics

# An RFC 4180 record: quotes may only enclose a field, or appear doubled inside a quoted field.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\r?\z"


def source_position() -> Column:
    """Return a sort key for source order: file name, input split offset and row position within the split."""
    return F.struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )


def has_odd_quotes(line: Column | str) -> Column:
    return F.regexp_count(line, F.lit('"')) % 2 == 1


def assemble_records(lines: DataFrame) -> DataFrame | None:
    """Assemble text lines into CSV records with columns ``value``, ``place`` (source position) and ``is_header``.

    Blank lines between records are skipped. Returns None if a quote is misplaced or unclosed, since counting quotes
    could then merge the wrong lines.
    """
    indexed_lines = materialize(
        lines.select("value", "_metadata.file_path", source_position().alias("place"))
    )
    is_unbalanced = has_odd_quotes("value")
    is_nonblank = F.col("value").rlike(r"[^\x00-\x20]")
    sums = {
        "odd_before": is_unbalanced.cast("int"),
        "filled_before": is_nonblank.cast("int"),
    }
    lines_with_counts = with_running_aggregates(
        indexed_lines,
        ["file_path"],
        ["place"],
        find_hot_groups(indexed_lines, ["file_path"]),
        sums=sums,
    )

    starts_in_quotes = F.col("odd_before") % 2 == 1
    balanced_line = F.concat_ws(
        "",
        F.when(starts_in_quotes, '"'),
        "value",
        F.when(starts_in_quotes != is_unbalanced, '"'),
    )
    lines_with_counts, metrics = materialize_with_metrics(
        lines_with_counts, F.count_if(~balanced_line.rlike(_RECORD)).alias("misquoted")
    )
    if (
        metrics["misquoted"]
        or not lines_with_counts.where(is_unbalanced)
        .groupBy("file_path")
        .count()
        .where("count % 2 = 1")
        .isEmpty()
    ):
        return None

    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "value")))
    multiline_groups = lines_with_counts.where(
        starts_in_quotes | is_unbalanced
    ).groupBy("file_path", F.shiftright("odd_before", 1).alias("record"))
    multiline_records = multiline_groups.agg(
        F.array_join(sorted_lines["value"], "\n"),
        F.min("place"),
        F.min("filled_before"),
    )
    single_line_records = lines_with_counts.where(
        ~starts_in_quotes & ~is_unbalanced & is_nonblank
    ).select("value", "place", "filled_before")
    return single_line_records.union(
        multiline_records.drop("file_path", "record")
    ).select(
        F.regexp_replace("value", r"\r\z", "").alias("value"),
        "place",
        (F.col("filled_before") == 0).alias("is_header"),
    )
