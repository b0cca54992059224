"""Helpers for building small test tables and comparing results regardless of row order."""

from __future__ import annotations

import csv
import io
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.sources import schemas
from feira.sources.exports import Exports
from feira.sources.tables import Tables

_UTC_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": _UTC_TIMESTAMP_TYPE,
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(6,2)": pa.decimal128(6, 2),
    "decimal(10,2)": pa.decimal128(10, 2),
    "struct<lower:timestamp,upper:timestamp>": pa.struct(
        {"lower": _UTC_TIMESTAMP_TYPE, "upper": _UTC_TIMESTAMP_TYPE}
    ),
}


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def for_each_query(sql_by_query: Mapping[Callable, str]) -> pytest.MarkDecorator:
    """Parametrize a test over each ``query`` and its reference ``sql``."""
    return pytest.mark.parametrize(
        ("query", "sql"),
        sql_by_query.items(),
        ids=[query.__name__ for query in sql_by_query],
    )


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of ``table``.

    Missing columns are null. Timestamps accept ISO strings, and decimals accept any numeric type.
    """
    column_types = schemas.COLUMNS[table]

    def cast_value(column: str, value: object) -> object:
        if column_types[column] == "timestamp" and isinstance(value, str):
            return parse_utc(value)
        return (
            Decimal(str(value))
            if column_types[column].startswith("decimal") and value is not None
            else value
        )

    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in column_types.items()}
    )
    typed_rows = [
        {column: cast_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def add_file(data_dir: Path | str, table: str, rows: Iterable[Mapping]) -> None:
    """Atomically add a Parquet file to a table's directory, so a stream never reads a partial file."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table, rows), table_dir / ".draft")
    (table_dir / ".draft").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def rewrite_file(data_dir: Path | str, table: str, rows: Iterable[Mapping]) -> int:
    """Overwrite a table's first Parquet file and return its size in bytes.

    Compression is disabled so that values can change without changing the file size.
    """
    path = Path(data_dir, f"{table}.parquet", "part-000.parquet")
    pq.write_table(arrow_table(table, rows), path, compression="none")
    return path.stat().st_size


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given tables to ``data_dir`` and return its path. All other tables are written empty."""
    for table in schemas.COLUMNS:
        add_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def export_tables(tables: Tables, export_dir: Path) -> Exports:
    """Write the tables to ``export_dir`` in the shop's export format."""
    exports = Exports(tables.spark, str(export_dir))
    for table in schemas.EXPORTS:
        exports.write(table, tables[table])
    exports.write_specifications(tables["categories"])
    return exports


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in schemas.COLUMNS:
            path = Path(data_dir, f"{table}.parquet")
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame into plain dicts and lists, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def read_csv(output_dir: Path, pattern: str) -> list[dict]:
    """Read the rows of all report CSV files matching ``pattern`` under ``output_dir``."""
    return [
        row
        for path in sorted(output_dir.glob(pattern))
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan, including adaptive query execution changes."""
    df.collect()
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def evaluate(spark: SparkSession, expression: Column, **columns: object) -> object:
    """Evaluate an expression against a single row with the given column values."""
    df = spark.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in columns.items())
    )
    return collect_dicts(df.select(expression.alias("result")))[0]["result"]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted(
        (tuple(row.values()) for row in rows), key=partial(_sort_key, digits=20)
    )


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that column names, column order and rows match, ignoring row order and small floating-point errors."""
    actual = collect_dicts(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for found, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert _close(found, wanted), f"\n   found {found}\nexpected {wanted}"


def _sort_key(value: object, digits: int = 4) -> tuple:
    if isinstance(value, dict | list | tuple):
        elements = list(value.values() if isinstance(value, dict) else value)
        return 1, [_sort_key(element, digits) for element in elements]
    return (
        (0, 0)
        if value is None
        else (1, round(value, digits) if isinstance(value, float) else value)
    )


def _close(found: object, wanted: object) -> bool:
    if isinstance(found, dict) and isinstance(wanted, dict):
        return list(found) == list(wanted) and _close(
            list(found.values()), list(wanted.values())
        )
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
