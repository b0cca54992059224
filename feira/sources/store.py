"""Versioned Parquet tables with atomic commits.

Spark's ``overwrite`` mode deletes a table before writing the new one, and ``append`` exposes files as they
are written. Here, readers must never see a partial write, and an interrupted job must leave tables
unchanged. Each result is therefore written to a new folder, and a JSON manifest lists the current folders::

    commits/0000000007.json
    data/_commit=0000000007-<id>/_table=<name>/[<partition column>=<value>/]*.parquet

Upserts are merge-on-read: only the changed rows are written, as a patch, so the cost scales with the batch
size rather than the table size. Files are never deleted, so old versions remain readable.
"""

from __future__ import annotations

import itertools
import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feira.operators.groups import latest_per_key
from feira.operators.lookups import excluding, matching
from feira.session import tune_shuffle_partitions, configure_session
from feira.sources.buckets import read_bucketed, write_bucketed
from feira.sources.files import HadoopFileSystem
from feira.sources.scratch import (
    create_literal_df,
    materialize_with_metrics,
    new_scratch_path,
)

COMMIT_COLUMN = "_commit"
TABLE_COLUMN = "_table"
TOMBSTONE_COLUMN = "_removed"

# Thresholds above which the small folders accumulated over many batches are compacted.
MAX_FOLDERS = 24
MAX_PATCHES = 8

# Compact a table once multiple patches together exceed this fraction of its size in bytes.
MAX_PATCH_RATIO = 0.5


class MissingTableError(LookupError):
    """The requested table does not exist."""


class ConcurrentWriteError(RuntimeError):
    """Another job committed a change to the same table or metadata entry first."""


@dataclass(frozen=True)
class TableFiles:
    """Manifest entry for one table version: its base folders and patches, each mapped to its size in bytes."""

    schema: dict
    folders: dict[str, int] = field(default_factory=dict)
    partition_by: str | None = None
    patches: dict[str, int] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    # Bucketed tables only: [folder, bucket column, number of buckets].
    bucketing: list | None = None

    @property
    def bytes(self) -> int:
        return sum((self.folders | self.patches).values())

    @property
    def writes(self) -> set[str]:
        """The top-level folder of each write that contributes to this table version."""
        return {folder.split("/")[0] for folder in self.folders | self.patches}

    def with_folders(self, folders: dict[str, int]) -> TableFiles:
        """Return this entry with the given folders. Changing the folders invalidates bucketing."""
        return (
            self
            if folders == self.folders
            else replace(self, folders=folders, bucketing=None)
        )

    def with_patches(self, patches: dict[str, int], key: Sequence[str]) -> TableFiles:
        return replace(self, patches=patches, key=list(key))


@dataclass(frozen=True)
class WriteResult:
    """The schema, output folders and row count of a single write."""

    store: Store
    schema: StructType
    folders: dict[str, int]
    count: int

    def read(self) -> DataFrame:
        return self.store.scan(self.schema, self.folders)

    def unique_by(self, key: Sequence[str]) -> WriteResult:
        """Validate that the written rows have no duplicate keys and return ``self``."""
        if self.count > 1 and (
            duplicate := self.read().groupBy(*key).count().where("count > 1").first()
        ):
            raise ValueError(f"the batch holds a key more than once: {duplicate}")
        return self


class Store:
    """Versioned tables under ``root``. If no root is given, a new store is created in scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = configure_session(spark)
        self.root = str(root or new_scratch_path(spark, "store")).rstrip("/")
        self.data_dir = f"{self.root}/data"
        self.files = HadoopFileSystem(spark, self.root)

    def commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:010d}.json"

    def latest_version(self) -> int:
        """Return the latest version (0 if empty). Versions are contiguous, so binary search avoids a file listing."""
        step = 1
        while self.files.exists(self.commit_path(step)):
            step *= 2
        version = step // 2
        step //= 4
        while step:
            if self.files.exists(self.commit_path(version + step)):
                version += step
            step //= 2
        return version

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of all tables as of ``version``, which defaults to the latest."""
        version = self.latest_version() if version is None else version
        if version == 0:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(self.files.read_text(self.commit_path(version)))
        tables = {
            name: TableFiles(**files) for name, files in manifest["tables"].items()
        }
        return Snapshot(self, version, tables, manifest["notes"])

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the block atomically on exit. Nothing is committed if the block raises."""
        transaction = Transaction(self.snapshot())
        yield transaction
        transaction.commit()

    def publish(self, name: str, df: DataFrame) -> WriteResult:
        """Overwrite a single table in its own transaction."""
        with self.transaction() as transaction:
            return transaction.replace(name, df)

    def scan(self, schema: StructType, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.data_dir)
        return reader.parquet(
            *(f"{self.data_dir}/{folder}" for folder in folders)
        ).select(*schema.names)


class Snapshot:
    """One version of a store. ``notes`` holds small JSON metadata values, such as a job's high-water mark."""

    def __init__(
        self, store: Store, version: int, tables: dict[str, TableFiles], notes: dict
    ):
        self.store = store
        self.version = version
        self.tables = tables
        self.notes = notes

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        if name not in self:
            raise MissingTableError(
                f"{self.store.root} has no table {name!r} in version {self.version}"
            )
        table = self.tables[name]
        tune_shuffle_partitions(self.store.spark, table.bytes)
        schema = StructType.fromJson(table.schema)
        base_df = (
            self._bucketed(table, schema)
            if table.bucketing
            else self.store.scan(schema, table.folders)
        )
        if not table.patches:
            return base_df
        unchanged_df = excluding(
            base_df, self.store.scan(schema, table.patches), table.key
        )
        upserted_df = (
            self._merged_patches(table)
            .where(~F.col(TOMBSTONE_COLUMN))
            .drop(TOMBSTONE_COLUMN)
        )
        return unchanged_df.unionByName(upserted_df).select(*schema.names)

    def _bucketed(self, table: TableFiles, schema: StructType) -> DataFrame:
        folder, column, buckets = table.bucketing
        path = self.store.files.absolute(f"{self.store.data_dir}/{folder}")
        return read_bucketed(
            self.store.spark, schema, path, table.partition_by, column, buckets
        )

    def _merged_patches(self, table: TableFiles) -> DataFrame:
        schema = StructType.fromJson(table.schema).add(TOMBSTONE_COLUMN, "boolean")
        if len(table.patches) == 1:
            return self.store.scan(schema, table.patches)
        patches_df = self.store.scan(schema.add(COMMIT_COLUMN, "string"), table.patches)
        return latest_per_key(patches_df, table.key, [COMMIT_COLUMN]).drop(
            COMMIT_COLUMN
        )


class Transaction(Snapshot):
    """Pending changes on top of a snapshot, visible only to this transaction until it commits."""

    def __init__(self, base: Snapshot):
        super().__init__(base.store, base.version, dict(base.tables), dict(base.notes))
        self.base = base
        self._writes = itertools.count(1)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> WriteResult:
        """Overwrite the table with ``df``."""
        result = self._write(name, df, partition_by)
        self.tables[name] = TableFiles(
            df.schema.jsonValue(), result.folders, partition_by
        )
        return result

    def clear(self, name: str) -> None:
        """Truncate the table if it exists."""
        if name in self:
            self.tables[name] = self.tables[name].with_folders({}).with_patches({}, [])

    def replace_partition(self, name: str, value: str, df: DataFrame) -> WriteResult:
        """Replace one partition with ``df``, which may span several partitions. Other files are unchanged."""
        table = self._unpatched(name)
        partition_suffix = f"/{table.partition_by}={value}"
        retained_folders = {
            folder: size
            for folder, size in table.folders.items()
            if not folder.endswith(partition_suffix)
        }
        result = self._write(name, df, table.partition_by)
        self.tables[name] = table.with_folders(retained_folders | result.folders)
        return result

    def append(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> WriteResult:
        result = self._write(name, df, partition_by)
        self._add_folders(name, df.schema, result.folders, partition_by)
        return result

    def insert_absent(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        partition_by: str | None = None,
    ) -> WriteResult:
        """Append the rows whose key is not already in the table. Keys in ``df`` must be unique.

        The lookup is limited to the batch's range of the first key column, so increasing ids let it skip old files.
        """
        if name in self:
            incoming_df, key_range = materialize_with_metrics(
                df, F.min(key[0]).alias("low"), F.max(key[0]).alias("high")
            )
            existing_keys_df = (
                self.read(name)
                .select(*key)
                .where(F.col(key[0]).between(key_range["low"], key_range["high"]))
            )
            df = incoming_df.join(
                matching(existing_keys_df, incoming_df, key), list(key), "left_anti"
            ).select(*df.columns)
        return self.append(name, df, partition_by)

    def append_or_reject(
        self,
        name: str,
        df: DataFrame,
        rejects_table: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        """In one pass, append rows with an empty ``reasons`` array and overwrite ``rejects_table`` with the rest."""
        commit_folder = self._new_commit_folder()
        routed_df = df.withColumn(
            TABLE_COLUMN, F.when(F.size("reasons") == 0, name).otherwise(rejects_table)
        )
        partition_columns = (
            [TABLE_COLUMN, partition_by] if partition_by else [TABLE_COLUMN]
        )
        writer = routed_df.sortWithinPartitions(
            *partition_columns, *sort_by
        ).write.partitionBy(*partition_columns)
        writer.parquet(f"{self.store.data_dir}/{commit_folder}")
        accepted_folders = self._list_folders(
            f"{commit_folder}/{TABLE_COLUMN}={name}", partition_by
        )
        rejected_folders = self._list_folders(
            f"{commit_folder}/{TABLE_COLUMN}={rejects_table}", partition_by
        )
        self._add_folders(
            name, df.drop("reasons").schema, accepted_folders, partition_by
        )
        self.tables[rejects_table] = TableFiles(
            df.schema.jsonValue(), rejected_folders, partition_by
        )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        removed: str | None = None,
        partition_by: str | None = None,
    ) -> WriteResult:
        """Insert or update rows by ``key``. ``removed`` names an extra boolean column that flags deletes.

        Keys must be non-null, and a batch with duplicate keys is rejected. ``partition_by`` only applies to a new table.
        """
        if name not in self:
            inserts_df = df.where(~F.col(removed)).drop(removed) if removed else df
            return self.replace(name, inserts_df, partition_by).unique_by(key)
        patch_df = (
            df.withColumnRenamed(removed, TOMBSTONE_COLUMN)
            if removed
            else df.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        )
        self._require_same_columns(name, patch_df.drop(TOMBSTONE_COLUMN).schema)
        result = self._write(name, patch_df).unique_by(key)
        if result.folders:
            table = self.tables[name]
            self.tables[name] = table.with_patches(table.patches | result.folders, key)
            self._limit_patches(name)
        return result

    def compact(self, name: str) -> None:
        """Rewrite a table into evenly sized files, merging in its patches. The data is unchanged."""
        partition_by = self.tables[name].partition_by
        self.replace(
            name,
            self.read(name).hint("rebalance", *filter(None, [partition_by])),
            partition_by,
        )

    def bucket(self, name: str, column: str, buckets: int) -> None:
        """Rewrite a table bucketed by ``column``. A later append or rewrite invalidates the bucketing."""
        df = self.read(name)
        partition_by = self.tables[name].partition_by
        folder = f"{self._new_commit_folder()}/{TABLE_COLUMN}={name}"
        path = self.store.files.absolute(f"{self.store.data_dir}/{folder}")
        write_bucketed(df, path, partition_by, column, buckets)
        folders = self._list_folders(folder, partition_by)
        bucketing = [folder, column, buckets]
        self.tables[name] = TableFiles(
            df.schema.jsonValue(), folders, partition_by, bucketing=bucketing
        )

    def commit(self) -> None:
        """Commit with optimistic concurrency control, retrying on top of non-conflicting concurrent commits."""
        base = self.base
        changed_tables = {
            name: files
            for name, files in self.tables.items()
            if files != base.tables.get(name)
        }
        changed_notes = {
            name: note
            for name, note in self.notes.items()
            if note != base.notes.get(name)
        }
        latest = base
        while changed_tables or changed_notes:
            table_entries = {
                name: asdict(files)
                for name, files in {**latest.tables, **changed_tables}.items()
            }
            manifest_json = json.dumps(
                {"tables": table_entries, "notes": {**latest.notes, **changed_notes}}
            )
            if self.store.files.publish_text(
                self.store.commit_path(latest.version + 1), manifest_json
            ):
                self.version = latest.version + 1
                return
            latest = self.store.snapshot()
            conflicts = [
                name
                for name in changed_tables
                if latest.tables.get(name) != base.tables.get(name)
            ]
            conflicts += [
                name
                for name in changed_notes
                if latest.notes.get(name) != base.notes.get(name)
            ]
            if conflicts:
                raise ConcurrentWriteError(
                    f"another job changed {', '.join(conflicts)} in {self.store.root}"
                )

    def _unpatched(self, name: str) -> TableFiles:
        """Return the table's files after compacting any patches, which could otherwise mask new base rows."""
        if self.tables[name].patches:
            self.compact(name)
        return self.tables[name]

    def _limit_patches(self, name: str) -> None:
        table = self.tables[name]
        if (
            len(table.patches) > 1
            and sum(table.patches.values()) > MAX_PATCH_RATIO * table.bytes
        ):
            self.compact(name)
        elif len(table.patches) > MAX_PATCHES:
            self.tables[name] = table.with_patches(
                self._write(name, self._merged_patches(table)).folders, table.key
            )

    def _add_folders(
        self,
        name: str,
        schema: StructType,
        new_folders: dict[str, int],
        partition_by: str | None,
    ) -> None:
        self.tables.setdefault(name, TableFiles(schema.jsonValue(), {}, partition_by))
        self._require_same_columns(name, schema)
        table = self._unpatched(name)
        if table.partition_by != partition_by:
            raise ValueError(f"appending to {name} needs the table's own partitioning")
        folders = table.folders | new_folders
        if partition_by is None and len(folders) > MAX_FOLDERS:
            smallest_folders = sorted(folders, key=folders.get)[: MAX_FOLDERS // 2]
            compacted = self._write(
                name, self.store.scan(schema, smallest_folders).hint("rebalance")
            )
            folders = {
                folder: size
                for folder, size in folders.items()
                if folder not in smallest_folders
            } | compacted.folders
        self.tables[name] = table.with_folders(folders)

    def _require_same_columns(self, name: str, schema: StructType) -> None:
        stored_schema = StructType.fromJson(self.tables[name].schema)
        if sorted(f.simpleString() for f in stored_schema) != sorted(
            f.simpleString() for f in schema
        ):
            raise ValueError(
                f"{name} holds {stored_schema.simpleString()}, not {schema.simpleString()}"
            )

    def _write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> WriteResult:
        folder = f"{self._new_commit_folder()}/{TABLE_COLUMN}={name}"
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("count"))
        observed_df.write.parquet(
            f"{self.store.data_dir}/{folder}", partitionBy=partition_by
        )
        row_count = observation.get["count"]
        return WriteResult(
            self.store,
            df.schema,
            self._list_folders(folder, partition_by) if row_count else {},
            row_count,
        )

    def _new_commit_folder(self) -> str:
        """Return a unique folder name. Names sort in write order, which determines patch precedence."""
        return f"{COMMIT_COLUMN}={self.base.version + 1:010d}-{next(self._writes):04d}-{uuid.uuid4().hex[:12]}"

    def _list_folders(self, folder: str, partition_by: str | None) -> dict[str, int]:
        fs = self.store.files
        data_dir = self.store.data_dir
        if partition_by is None:
            folders = [folder] if fs.exists(f"{data_dir}/{folder}") else []
        else:
            folders = [
                f"{folder}/{child}"
                for child in fs.children(f"{data_dir}/{folder}")
                if "=" in child
            ]
        return {folder: fs.size(f"{data_dir}/{folder}") for folder in folders}
