"""Parquet table storage with atomic multi-table commits.

A job writes to new folders and then commits one small manifest, which lists the folders of
every table and the batches applied so far::

    <root>/data/write=<table>-<id>/[<column>=<value>/]part-*.parquet
    <root>/_manifests/0000000007.json

Readers use the latest manifest, so a failed job leaves the previous tables readable and its
uncommitted files are never visible. A batch is recorded in the same commit that makes it visible.
Data from earlier runs is never deleted here; ``unused_folders`` lists candidates for cleanup.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from posixpath import basename, dirname
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from mazorca.filesystem import FileSystem
from mazorca.operators.columns import create_literal_table
from mazorca.scratch import new_folder
from mazorca.session import run_concurrently

FILE_COLUMN = "_file"

# Compact an incrementally updated table's recent folders once it has this many folders.
_MANY_FOLDERS_THRESHOLD = 8

# Streams in the same application may share a store and publish from separate threads.
_PUBLISH_LOCK = threading.Lock()


class MissingTableError(LookupError):
    """Raised when a required table has never been published."""


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: JSON schema, data folders and retired (logically deleted) files.

    Non-Parquet output, such as a model, has one folder and no schema.
    """

    schema: dict[str, Any] | None
    folders: list[str]
    partition_by: str | None = None
    retired: list[str] = field(default_factory=list)
    properties: dict[str, str] = field(default_factory=dict)

    @property
    def writes(self) -> set[str]:
        """The top-level folders containing the table's data, one per write."""
        return {folder.partition("/")[0] for folder in self.folders}

    @property
    def sole_folder(self) -> str | None:
        """The single folder containing exactly the table's data, or ``None`` if there is none."""
        folders = self.writes if self.partition_by else set(self.folders)
        return folders.pop() if len(folders) == 1 and not self.retired else None


@dataclass(frozen=True)
class Manifest:
    """A snapshot of all tables, with the latest commit metadata for each label."""

    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    applied: dict[str, dict[str, Any]] = field(default_factory=dict)

    @property
    def writes(self) -> set[str]:
        """The top-level folders referenced by any table."""
        return {folder for table in self.tables.values() for folder in table.writes}


class TableStore:
    """A versioned table store under ``root``, which defaults to a new shared folder.

    Long-running streams can set ``keep_versions``: a folder written by this instance is deleted
    once none of the last ``keep_versions`` commits references it. ``on_publish`` is called with
    the names of the tables changed by each commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        keep_versions: int | None = None,
        on_publish: Callable[[Collection[str]], None] | None = None,
    ) -> None:
        if keep_versions is not None and keep_versions < 1:
            raise ValueError("the current version must be kept")
        root = root or new_folder(spark, "tables")
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.qualified(root)
        self.data = f"{self.root}/data"
        self._keep_versions = keep_versions
        self._on_publish = on_publish
        self._known_number = 0
        self._last_use: dict[str, int] = {}

    def manifest(self) -> Manifest:
        """Return the latest manifest, using exponential search to limit filesystem calls."""
        version, step = self._known_number, 1
        while step:
            if self.files.exists(self._manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if not version:
            return Manifest()
        self._known_number = version
        payload = json.loads(self.files.read_text(self._manifest_path(version)))
        tables = {
            name: StoredTable(**table) for name, table in payload["tables"].items()
        }
        return Manifest(payload["number"], tables, payload["applied"])

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table; later commits do not affect the result."""
        return self.draft().read(name)

    def location(self, name: str) -> str:
        """Return the current path of a single-folder table, for use by external tools."""
        folder = self.draft().table(name).sole_folder
        if folder is None:
            raise ValueError(
                f"{name} is not one folder; read it through the store or the catalog"
            )
        return f"{self.data}/{folder}"

    def draft(self) -> Draft:
        """Start a transaction from the latest manifest."""
        return Draft(self, self.manifest())

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with ``rows``, publish it and read it back."""
        draft = self.draft()
        draft.replace(name, rows, partition_by)
        draft.publish()
        return draft.read(name)

    def replace_folder(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` with a new path, publish its output as ``name`` and return the path."""
        draft = self.draft()
        draft.replace_folder(name, write_fn)
        draft.publish()
        return f"{self.data}/{draft.table(name).sole_folder}"

    def unused_folders(self) -> list[str]:
        """List folders that no current table uses: superseded, orphaned or still being written."""
        used = self.manifest().writes
        return [
            f"{self.data}/{name}"
            for name in self.files.names(self.data)
            if name not in used
        ]

    def commit(
        self,
        base: Manifest,
        changes: Mapping[str, StoredTable],
        metadata: Mapping[str, dict],
    ) -> None:
        """Commit a draft's changes as a new manifest; raise if another job changed those tables."""
        with _PUBLISH_LOCK:
            latest = self.manifest()
            for name in changes:
                if latest.tables.get(name) != base.tables.get(name):
                    raise RuntimeError(
                        f"another job changed table {name}; run this one again"
                    )
            updated = Manifest(
                latest.number + 1, latest.tables | changes, latest.applied | metadata
            )
            self.files.create_text(
                self._manifest_path(updated.number), json.dumps(asdict(updated))
            )
            if self._on_publish and changes:
                self._on_publish(changes)
            if self._keep_versions:
                self._expire(updated, written=updated.writes - latest.writes)

    def _expire(self, manifest: Manifest, written: set[str]) -> None:
        in_use = manifest.writes & {*self._last_use, *written}
        self._last_use |= dict.fromkeys(in_use, manifest.number)
        for folder, version in list(self._last_use.items()):
            if version <= manifest.number - self._keep_versions:
                self.files.remove_own(f"{self.data}/{folder}")
                del self._last_use[folder]

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:010d}.json"


# A job's output target: a path, an open store (such as a database's), or None for a new folder.
Output = str | TableStore | None


def open_store(spark: SparkSession, output: Output) -> TableStore:
    """Resolve ``output`` to a ``TableStore``."""
    return output if isinstance(output, TableStore) else TableStore(spark, output)


class Draft:
    """A transaction whose changes are written eagerly but hidden from others until ``publish``."""

    def __init__(self, store: TableStore, base: Manifest) -> None:
        self.spark = store.spark
        self._store = store
        self._base = base
        self._changed: dict[str, StoredTable] = {}

    def is_applied(self, label: str) -> bool:
        """Return whether changes were already published under this label."""
        return label in self._base.applied

    def notes(self, label: str) -> dict[str, Any]:
        """Return the latest commit metadata for this label, or an empty dict."""
        return self._base.applied.get(label, {})

    def has(self, name: str) -> bool:
        """Return whether the table is published or part of this draft."""
        return name in self._changed or name in self._base.tables

    def table(self, name: str) -> StoredTable:
        """Return table metadata including pending changes; raise if the table is missing."""
        if not self.has(name):
            raise MissingTableError(f"table {name} is missing from {self._store.root}")
        return self._changed.get(name) or self._base.tables[name]

    def read(self, name: str, with_file: bool = False) -> DataFrame:
        """Read a table with pending changes, optionally adding file names as ``FILE_COLUMN``."""
        return self._scan(self.table(name), with_file)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        properties: Mapping[str, str] | None = None,
        rows_per_file: int | None = None,
    ) -> None:
        """Overwrite the table with ``rows``, optionally partitioned by ``partition_by``."""
        folders = self._write(name, rows, partition_by, rows_per_file)
        schema = rows.schema.jsonValue()
        self._changed[name] = StoredTable(
            schema, folders, partition_by, [], dict(properties or {})
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several independent tables concurrently."""
        writes = (partial(self.replace, name, df) for name, df in tables.items())
        run_concurrently(self.spark, *writes)

    def replace_routed(
        self, rows: DataFrame, route_col: str, tables: Mapping[str, Sequence[str]]
    ) -> None:
        """Overwrite several tables in one pass, routing each row to the table in ``route_col``.

        ``tables`` maps each table name to its columns.
        """
        folders = self._write(route_col, rows, route_col)
        for name, columns in tables.items():
            partitions = [
                folder
                for folder in folders
                if basename(folder) == f"{route_col}={name}"
            ]
            self._changed[name] = StoredTable(
                rows.select(*columns).schema.jsonValue(), partitions
            )

    def replace_folder(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Replace ``name`` with the files, in any format, that ``write_fn`` puts at a new path."""
        path = self._fresh_path(name)
        write_fn(path)
        self._changed[name] = StoredTable(None, [basename(path)])

    def clear(self, name: str) -> None:
        """Truncate the table if it exists."""
        if self.has(name):
            self._changed[name] = replace(self.table(name), folders=[], retired=[])

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows without rewriting existing files, and read the appended rows back."""
        table = self._to_extend(name, rows)
        new_folders = self._write(name, rows)
        self._changed[name] = replace(table, folders=table.folders + new_folders)
        return self._scan(StoredTable(table.schema, new_folders))

    def append_compactly(self, name: str, rows: DataFrame) -> None:
        """Append rows, compacting them with small recent writes once there are many folders."""
        if self.has(name) and len(self.table(name).folders) >= _MANY_FOLDERS_THRESHOLD:
            self.rewrite(
                name,
                (),
                lambda recent_df: recent_df.unionByName(rows).hint("rebalance"),
            )
        else:
            self.append(name, rows)

    def rewrite(
        self,
        name: str,
        file_names: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        rows_per_file: int | None = None,
    ) -> DataFrame:
        """Rewrite selected files of an unpartitioned table by applying ``transform`` to their rows.

        Once there are many folders, small recent writes are compacted too, so the folder count
        grows only logarithmically with table size. Returns the rows passed to ``transform``.
        """
        table = self.table(name)
        small_folders = self._small_recent_folders(name)
        input_files = (
            "/".join(path.split("/")[-2:]) for path in self.read(name).inputFiles()
        )
        active_files = set(input_files) - set(table.retired)
        to_rewrite = {
            f
            for f in active_files
            if basename(f) in file_names or dirname(f) in small_folders
        }
        original_df = self._scan(StoredTable(table.schema, sorted(to_rewrite)))
        updated_df = transform(original_df)
        self._to_extend(name, updated_df)

        retained_folders = set(map(dirname, active_files - to_rewrite))
        folders = [folder for folder in table.folders if folder in retained_folders]
        retired = sorted(
            f for f in {*table.retired, *to_rewrite} if dirname(f) in retained_folders
        )
        folders += self._write(name, updated_df, rows_per_file=rows_per_file)
        self._changed[name] = replace(table, folders=folders, retired=retired)
        return original_df

    def replace_partitions(self, name: str, rows: DataFrame, partition_by: str) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        table = self._to_extend(name, rows, partition_by)
        folders = table.folders + self._write(name, rows, partition_by)
        latest_by_partition = {basename(folder): folder for folder in folders}
        self._changed[name] = replace(table, folders=[*latest_by_partition.values()])

    def publish(self, label: str | None = None, **metadata: Any) -> None:
        """Atomically commit all changes, along with ``label`` and its metadata if given."""
        if self._changed or label is not None:
            self._store.commit(
                self._base, self._changed, {} if label is None else {label: metadata}
            )

    def _to_extend(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> StoredTable:
        if not self.has(name):
            return StoredTable(rows.schema.jsonValue(), [], partition_by)
        table = self.table(name)
        if table.partition_by != partition_by:
            raise ValueError(
                f"{name} is partitioned by {table.partition_by}, not {partition_by}"
            )
        schema = StructType.fromJson(table.schema).simpleString()
        if rows.schema.simpleString() != schema:
            raise ValueError(
                f"{name} has the columns {schema}, not {rows.schema.simpleString()}"
            )
        return table

    def _small_recent_folders(self, name: str) -> list[str]:
        """Return folders to compact, starting at the first no larger than all later ones summed."""
        folders = self.table(name).folders
        store = self._store
        if len(folders) < _MANY_FOLDERS_THRESHOLD:
            return []
        sizes = [store.files.size(f"{store.data}/{folder}") for folder in folders]
        start_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return folders[next(start_indices, len(folders)) :]

    def _scan(self, table: StoredTable, with_file: bool = False) -> DataFrame:
        spark = self.spark
        data_path = self._store.data
        schema = StructType.fromJson(table.schema)
        columns = [f"`{column}`" for column in schema.names]
        if not table.folders:
            empty_df = create_literal_table(spark, [], schema)
            return empty_df.withColumn(FILE_COLUMN, lit("")) if with_file else empty_df
        reader = spark.read.schema(schema).option("basePath", data_path)
        df = reader.parquet(*(f"{data_path}/{folder}" for folder in table.folders))
        if table.retired:
            # Spark uses this filter to prune the file listing, so retired files are never opened.
            df = df.filter(
                ~col("_metadata.file_name").isin(*map(basename, table.retired))
            )
        return df.selectExpr(
            *columns, *[f"_metadata.file_name AS {FILE_COLUMN}"] * with_file
        )

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        rows_per_file: int | None = None,
    ) -> list[str]:
        path = self._fresh_path(name)
        options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        rows.write.options(**options).parquet(path, partitionBy=partition_by)
        if partition_by is None:
            return [basename(path)]
        return [
            f"{basename(path)}/{partition}"
            for partition in self._store.files.names(path)
        ]

    def _fresh_path(self, name: str) -> str:
        return self._store.files.fresh_path(self._store.data, f"write={name}")
