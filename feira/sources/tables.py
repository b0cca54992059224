"""Read the marketplace tables from a store populated by the load job, Parquet files or CSV exports."""

from __future__ import annotations

import copy
import hashlib
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from feira.domain import PURCHASE_TIMESTAMP_COL, Period, in_any_period
from feira.functions.dates import format_utc_sql
from feira.operators.groups import latest_per_key
from feira.operators.sizing import ensure_shuffle_partitions
from feira.sources import schemas
from feira.sources.exports import Exports
from feira.sources.order_years import (
    LINE_TABLES,
    ORDERS,
    PARTITION_COLUMN,
    PURCHASE_YEAR,
    purchased_in,
    read_periods,
)
from feira.sources.store import MissingTableError, Snapshot, Store

# Reviews are loaded as a document collection under a different name.
_STORED_TABLE_NAMES = {"order_reviews": "reviews"}

# The load job renames, nests or parses some columns. These expressions map them back to the input schema.
_INPUT_COLUMN_MAPPINGS = {
    "geolocation": {
        "line_no": "zip_code_prefix",
        "geolocation_zip_code_prefix": "zip_code_prefix",
        "geolocation_lat": "lat",
        "geolocation_lng": "lng",
        "geolocation_city": "city",
        "geolocation_state": "state",
    },
    "customers": {"customer_zip_code_prefix": "zip_code_prefix"},
    "products": {
        "product_name_lenght": "product_name_length",
        "product_description_lenght": "product_description_length",
        "product_weight_g": "dims.weight_g",
        "product_length_cm": "dims.length_cm",
        "product_height_cm": "dims.height_cm",
        "product_width_cm": "dims.width_cm",
    },
    "order_reviews": {
        column: format_utc_sql(column)
        for column in ("review_creation_date", "review_answer_timestamp")
    },
}


class Tables:
    """Look up tables by name: ``Tables(spark, data_dir)["shop_orders"]``.

    Tables are resolved from the store in ``data_dir`` first, then ``<name>.parquet``, then ``<name>.csv``.
    The store version is pinned on construction, so all tables in a query come from a consistent snapshot.
    ``frames`` overrides these sources, letting a job read some tables from elsewhere, such as a database.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        frames: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.stored = Store(spark, self.data_dir).snapshot()
        self._files = self.stored.store.files
        self._frames = frames or {}

    def __contains__(self, name: str) -> bool:
        files = (f"{name}.parquet", f"{name}.csv")
        return (
            name in self._frames
            or _STORED_TABLE_NAMES.get(name, name) in self.stored
            or any(map(self._has_file, files))
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        if name not in schemas.COLUMNS:
            return self.stored.read(name)
        if (stored_name := _STORED_TABLE_NAMES.get(name, name)) in self.stored:
            df = self.stored.read(stored_name)
            has_raw_schema = stored_name == name and set(schemas.COLUMNS[name]) <= set(
                df.columns
            )
            return _conform_to_schema(
                df, name, {} if has_raw_schema else _INPUT_COLUMN_MAPPINGS.get(name, {})
            )
        if self._has_file(f"{name}.parquet"):
            reader = self.spark.read.schema(schemas.ddl(name))
            return ensure_shuffle_partitions(
                reader.parquet(f"{self.data_dir}/{name}.parquet")
            )
        if self._has_file(f"{name}.csv"):
            return _conform_to_schema(self._exported(name), name, {})
        raise MissingTableError(
            f"{self.data_dir} has no stored table {name!r}, no {name}.parquet and no {name}.csv"
        )

    def orders(self, periods: Sequence[Period] = ()) -> DataFrame:
        """Return the parent orders of :meth:`lines`, optionally filtered to purchases in any of the ``periods``.

        A store may hold several purchases per order id. Lines without a purchase timestamp belong to the latest one.
        """
        if not all(self.dates_lines(name) for name in LINE_TABLES if name in self):
            orders_df = self.latest_orders()
        elif periods and self._partition_of(ORDERS) == PARTITION_COLUMN:
            return _conform_to_schema(read_periods(self.stored, periods), ORDERS, {})
        else:
            orders_df = self[ORDERS]
        return (
            orders_df.where(in_any_period(periods, PURCHASE_TIMESTAMP_COL))
            if periods
            else orders_df
        )

    def latest_orders(self) -> DataFrame:
        """Return the latest purchase for each order id."""
        return (
            latest_per_key(self[ORDERS], ["order_id"], [PURCHASE_TIMESTAMP_COL])
            if self.is_stored(ORDERS)
            else self[ORDERS]
        )

    def lines(self, name: str, periods: Sequence[Period] = ()) -> DataFrame:
        """Return order items or payments. Only loaded tables have the purchase timestamp and are filtered by ``periods``."""
        if not self.dates_lines(name):
            return self[name]
        lines_df = self.stored.read(name)
        return (lines_df.where(purchased_in(periods)) if periods else lines_df).drop(
            PURCHASE_YEAR
        )

    def dates_lines(self, name: str) -> bool:
        return self._partition_of(name) == PURCHASE_YEAR

    def is_stored(self, name: str) -> bool:
        return (
            name not in self._frames
            and _STORED_TABLE_NAMES.get(name, name) in self.stored
        )

    def identity(self, name: str) -> str:
        """Return a fingerprint that changes whenever the table may have. Tables in ``frames`` get a new one on every call."""
        if name in self._frames:
            return uuid.uuid4().hex
        if self.is_stored(name):
            table = self.stored.tables[_STORED_TABLE_NAMES.get(name, name)]
            hash_inputs = sorted(table.folders | table.patches)
        else:
            files = filter(self._has_file, (f"{name}.parquet", f"{name}.csv"))
            hash_inputs = [
                self._files.describe(f"{self.data_dir}/{file}") for file in files
            ]
        return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()

    def over(self, snapshot: Snapshot) -> Tables:
        """Return a copy that reads from ``snapshot``, falling back to the files in ``data_dir`` for missing tables."""
        tables = copy.copy(self)
        tables.stored = snapshot
        return tables

    def names(self) -> list[str]:
        return sorted(
            {*self.stored.tables, *(name for name in schemas.COLUMNS if name in self)}
        )

    def stored_or(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the stored mart or collection ``name``, or compute it with ``build`` if it has not been stored."""
        return self.stored.read(name) if name in self.stored else build()

    def store(self, store_dir: str | None = None) -> Store:
        """Return the output store: ``store_dir`` if given, else ``data_dir`` if it is a store, else a scratch store."""
        return (
            self.stored.store
            if store_dir is None and self.stored.version
            else Store(self.spark, store_dir)
        )

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a Parquet file stream."""
        reader = self.spark.readStream.schema(schemas.ddl(name))
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # A streaming source path must be a directory or a glob; using a glob also matches a single file.
        return reader.parquet(f"{self.data_dir}/{{{name}.parquet}}")

    def _partition_of(self, name: str) -> str | None:
        return self.stored.tables[name].partition_by if self.is_stored(name) else None

    def _has_file(self, name: str) -> bool:
        return self._files.exists(f"{self.data_dir}/{name}")

    def _exported(self, name: str) -> DataFrame:
        exports = Exports(self.spark, self.data_dir)
        if name == "categories":
            return exports[name].join(
                exports.specifications(), "product_category_name", "left"
            )
        return exports[name]


def _conform_to_schema(
    df: DataFrame, table: str, column_mapping: dict[str, str]
) -> DataFrame:
    """Select the table's declared columns using ``column_mapping``, falling back to the same-named column, then null."""
    column_mapping = {column: column for column in df.columns} | column_mapping
    columns = schemas.COLUMNS[table].items()
    return df.selectExpr(
        *(
            f"{column_mapping.get(name, f'CAST(NULL AS {dtype})')} AS {name}"
            for name, dtype in columns
        )
    )
