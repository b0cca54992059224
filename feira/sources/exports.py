"""Read and write the shop's CSV exports and the JSON sidecar file of category specifications."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from feira.operators.sizing import ensure_shuffle_partitions
from feira.session import configure_session
from feira.sources import schemas
from feira.sources.csv_records import has_odd_quotes, source_position, assemble_records
from feira.sources.files import HadoopFileSystem
from feira.sources.scratch import create_literal_df

log = logging.getLogger(__name__)

LINE_NO = "line_no"

# RFC 4180 quoting, preserving leading and trailing whitespace. Timestamps without an offset are UTC.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
_CSV_TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Files above this size are worth splitting across tasks.
SPLIT_ABOVE_BYTES = 128 * 2**20


def csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format("csv").options(
        **_CSV_DIALECT, timestampFormat=_CSV_TIMESTAMP
    )


def csv_columns(table: str) -> list[str]:
    """Return the columns read from a table's export, including ``line_no`` where row order matters."""
    line_no_cols = [LINE_NO] if LINE_NO in schemas.COLUMNS[table] else []
    return line_no_cols + schemas.exported_columns(table)


class Exports:
    """A directory with one CSV file or subdirectory per table: ``<table>.csv`` unless overridden by ``file_names``."""

    def __init__(
        self,
        spark: SparkSession,
        export_dir: str,
        file_names: Mapping[str, str] | None = None,
    ):
        self.spark = configure_session(spark)
        self.export_dir = str(export_dir).rstrip("/")
        self._file_names = file_names or {}
        self._files = HadoopFileSystem(spark, self.export_dir)

    def path(self, table: str) -> str:
        return f"{self.export_dir}/{self._file_names.get(table, f'{table}.csv')}"

    def __contains__(self, table: str) -> bool:
        return self._files.exists(self.path(table))

    def __getitem__(self, table: str) -> DataFrame:
        """Read an export with its declared schema. Empty or unparseable values become null; a header mismatch fails.

        If the file has no line numbers, ``line_no`` is a struct that sorts in source order.
        """
        columns = csv_columns(table)
        header = self._header(table)
        if LINE_NO not in columns or LINE_NO in header or not header:
            return self._read(table, columns, header, placed=False)
        return self._read(table, schemas.exported_columns(table), header, placed=True)

    def or_empty(self, table: str) -> DataFrame:
        """Read an export, or return an empty DataFrame if its file is missing."""
        return (
            self[table]
            if table in self
            else create_literal_df(
                self.spark, [], schemas.ddl(table, csv_columns(table))
            )
        )

    def specifications(self) -> DataFrame:
        """Read each category's specifications as a JSON string. The result is empty if there is no sidecar file.

        ``specifications.json`` is a single JSON object mapping category names to specifications, either nested or
        serialized as strings. ``specifications.jsonl`` has one such object per line.
        """
        specs = create_literal_df(
            self.spark, [], "product_category_name string, specifications string"
        )
        for extension in ("json", "jsonl"):
            path = f"{self.export_dir}/specifications.{extension}"
            if self._files.exists(path):
                reader = self.spark.read.options(
                    singleVariantColumn="value", multiLine=extension == "json"
                )
                entries = F.explode(F.col("value").cast("map<string,string>"))
                specs = specs.union(reader.json(path, mode="FAILFAST").select(entries))
        return specs

    def write(self, table: str, df: DataFrame, max_records_per_file: int = 0) -> None:
        """Export a table in the format that this class reads, with one file per task by default."""
        csv_writer(df.select(*csv_columns(table))).option(
            "maxRecordsPerFile", max_records_per_file
        ).save(self.path(table))

    def write_specifications(self, categories: DataFrame) -> None:
        json_lines = categories.select(
            F.to_json(F.create_map("product_category_name", "specifications"))
        )
        json_lines.write.text(f"{self.export_dir}/specifications.jsonl")

    def _read(
        self, table: str, columns: list[str], header: str, *, placed: bool
    ) -> DataFrame:
        """Read a table's CSV files, adding the source position as ``line_no`` if ``placed`` is true.

        Quoted fields may span lines, but Spark's ``multiLine`` mode reads each file in a single task, which only suits
        small files. Large files are split by Spark's CSV reader if a parallel scan finds no line with unbalanced
        quotes. Otherwise they are read as text and their multiline records are reassembled.
        """
        path = self.path(table)
        schema = schemas.ddl(table, columns)
        reader = self.spark.read.schema(schema).options(
            **_CSV_DIALECT, enforceSchema="false"
        )
        is_large = self._has_large_file(path)
        needs_reassembly = (
            is_large
            and not self.spark.read.text(path).where(has_odd_quotes("value")).isEmpty()
        )
        if needs_reassembly:
            lines = ensure_shuffle_partitions(self.spark.read.text(path, lineSep="\n"))
            if (records := assemble_records(lines)) is not None:
                return _parse_records(records, schema, columns, placed)
            log.warning(
                "%s has quotes out of place, so its large files cannot be split over tasks",
                path,
            )
        if needs_reassembly or not is_large:
            # Set lineSep explicitly: with auto-detection, the parser also converts CRLF to LF inside quoted fields.
            reader = reader.options(
                multiLine=True, **({"lineSep": "\r\n"} if header.endswith("\r") else {})
            )
        df = ensure_shuffle_partitions(reader.csv(path))
        return df.select(source_position().alias(LINE_NO), "*") if placed else df

    def _header(self, table: str) -> str:
        """Return the first line, including any trailing carriage return, or an empty string if the file is empty."""
        first_row = self.spark.read.text(self.path(table), lineSep="\n").first()
        return first_row.value if first_row else ""

    def _has_large_file(self, path: str) -> bool:
        if self._files.size(path) <= SPLIT_ABOVE_BYTES:
            return False
        return any(
            size_bytes > SPLIT_ABOVE_BYTES
            for _, size_bytes, _ in self._files.describe(path)
        )


def _parse_records(
    records: DataFrame, schema: str, columns: list[str], placed: bool
) -> DataFrame:
    """Validate each file's header against ``columns``, then parse the data records using ``schema``."""
    normalized_header = F.lower(F.translate("value", '"\ufeff', ""))
    if invalid_header := records.where(
        F.col("is_header") & (normalized_header != ",".join(columns))
    ).first():
        raise ValueError(
            f"the header of {invalid_header.place.file_name} does not name {', '.join(columns)}"
        )
    parsed_row = F.from_csv("value", schema, _CSV_DIALECT).alias("row")
    df = records.where("NOT is_header").select(
        F.col("place").alias(LINE_NO), parsed_row
    )
    return df.select(LINE_NO, "row.*") if placed else df.select("row.*")
