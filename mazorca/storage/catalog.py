"""Register stored tables in the session catalog so they can be queried with plain SQL.

A table stored in a single folder is registered as an external Parquet table. One that spans
folders after appends or merges is a view over ``<table>__parts``, with one partition per folder.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping
from posixpath import basename
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mazorca.scratch import new_folder
from mazorca.storage.tables import StoredTable, TableStore

# Not a valid table name, so it cannot collide with another table's folder.
_STORE_FOLDER = "mazorca.tables"

_OWNER_PROPERTY, _OWNER = "created_by", "mazorca"
_FOLDER_COLUMN = "stored_in"


class Database:
    """A catalog database backed by a ``TableStore`` under the database location.

    Tables published to ``store`` are registered immediately, unless their name starts with an
    underscore. A missing database is created along with its first table, at ``location`` if given
    or in the session's warehouse directory. If ``name`` is omitted, a unique name is generated
    and the location defaults to the shared scratch folder.
    """

    def __init__(
        self, spark: SparkSession, name: str | None = None, location: str | None = None
    ) -> None:
        if name is None:
            name = f"cacao_{uuid.uuid4().hex}"
            location = location or new_folder(spark, "warehouse")
        self.spark = spark
        self.name = _validate_identifier(name)
        root = f"{location or self._default_location()}/{_STORE_FOLDER}"
        self.store = TableStore(spark, root, on_publish=self.register)
        self._registered: dict[str, StoredTable] = {}

    def read(self, table: str) -> DataFrame:
        """Read a published table; raise ``MissingTableError`` if it does not exist."""
        return self.store.read(table)

    def require_replaceable(self, tables: Iterable[str]) -> None:
        """Raise if any of these tables is in the catalog but was not created by this library."""
        for table in tables:
            self._own_kind(table)

    def replace(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite and publish a table, then read it back."""
        self.require_replaceable([table])
        return self.store.replace(table, rows, partition_by)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables in a single commit, then read them back."""
        self.require_replaceable(tables)
        draft = self.store.draft()
        draft.replace_all(tables)
        draft.publish()
        return {name: draft.read(name) for name in tables}

    def register(self, tables: Iterable[str] | None = None) -> None:
        """Point the catalog at the current files of the given tables (all tables by default).

        Unpublished tables are skipped. Registration is idempotent and can be rerun to restore
        the entries in a session whose catalog is not persistent.
        """
        if not self._registered:
            location = _sql_literal(self.store.root.removesuffix(f"/{_STORE_FOLDER}"))
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {location}"
            )
        published = self.store.manifest().tables
        for name in published if tables is None else published.keys() & set(tables):
            table = published[name]
            if (
                table.schema
                and not name.startswith("_")
                and table != self._registered.get(name)
            ):
                (
                    self._register_folder
                    if _is_plain_table(table)
                    else self._register_parts
                )(name, table)
                self._registered[name] = table

    def _default_location(self) -> str:
        if self.spark.catalog.databaseExists(self.name):
            return dict(self.spark.sql(f"DESCRIBE DATABASE {self.name}").collect())[
                "Location"
            ]
        return (
            f"{self.spark.conf.get('spark.sql.warehouse.dir')}/{self.name.lower()}.db"
        )

    def _register_folder(self, table: str, meta: StoredTable) -> None:
        spark = self.spark
        name = f"{self.name}.{table}"
        schema = _schema(meta)
        location = _sql_literal(f"{self.store.data}/{meta.sole_folder}")
        kind = self._own_kind(table)
        if (
            kind == "table"
            and not meta.partition_by
            and _matches_schema(spark, name, schema)
        ):
            spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
            spark.catalog.refreshTable(name)
            return
        self._drop_entry(name, kind)
        partition_sql = (
            f"PARTITIONED BY (`{meta.partition_by}`)" if meta.partition_by else ""
        )
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING PARQUET {partition_sql} LOCATION {location} "
            + _table_properties_sql(
                meta.properties, "partitioned table" if partition_sql else "table"
            )
        )
        if partition_sql:
            spark.catalog.recoverPartitions(name)

    def _register_parts(self, table: str, meta: StoredTable) -> None:
        spark = self.spark
        name = f"{self.name}.{table}"
        schema = _schema(meta)
        parts_table = f"{name}__parts"
        keys = [_FOLDER_COLUMN, *filter(None, [meta.partition_by])]
        fields = _schema(meta).add(_FOLDER_COLUMN, "string")
        parts_schema = StructType(
            [*(f for f in fields if f.name not in keys), *(fields[k] for k in keys)]
        )
        if not (
            (kind := self._own_kind(f"{table}__parts"))
            and _matches_schema(spark, parts_table, parts_schema)
        ):
            self._drop_entry(parts_table, kind)
            spark.sql(
                f"CREATE TABLE {parts_table} ({parts_schema.toDDL()}) USING PARQUET "
                f"PARTITIONED BY ({', '.join(keys)}) LOCATION {_sql_literal(self.store.data)} "
                + _table_properties_sql({}, "partitioned table")
            )
        if meta.folders:
            partition_specs = " ".join(
                self._partition(keys, folder) for folder in meta.folders
            )
            spark.sql(f"ALTER TABLE {parts_table} ADD IF NOT EXISTS {partition_specs}")

        active_filter = f"{_FOLDER_COLUMN} IN ({_sql_literals(meta.folders or [''])})"
        if meta.retired:
            retired_files = _sql_literals(map(basename, meta.retired))
            active_filter += f" AND _metadata.file_name NOT IN ({retired_files})"
        if (kind := self._own_kind(table)) != "view":
            self._drop_entry(name, kind)
        spark.sql(
            f"CREATE OR REPLACE VIEW {name} {_table_properties_sql(meta.properties, 'view')} AS "
            f"SELECT {', '.join(f'`{column}`' for column in schema.names)} "
            f"FROM {parts_table} WHERE {active_filter}"
        )

    def _partition(self, keys: list[str], folder: str) -> str:
        values = (folder, unquote(folder.rpartition("=")[2]))
        pairs = (
            f"{key} = {_sql_literal(value)}"
            for key, value in zip(keys, values, strict=False)
        )
        return f"PARTITION ({', '.join(pairs)}) LOCATION {_sql_literal(f'{self.store.data}/{folder}')}"

    def _drop_entry(self, name: str, kind: str | None) -> None:
        # The tables are external, so this drops the catalog entry without deleting data files.
        if kind:
            self.spark.sql(f"DROP {'VIEW' if kind == 'view' else 'TABLE'} {name}")

    def _own_kind(self, table: str) -> str | None:
        name = f"{self.name}.{_validate_identifier(table)}"
        if not self.spark.catalog.tableExists(name):
            return None
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        if properties.get(_OWNER_PROPERTY) != _OWNER:
            raise ValueError(
                f"{name} was not created by this library; drop or rename it"
            )
        return properties.get("registered_as", "table")


def open_database(spark: SparkSession, database: Database | str | None) -> Database:
    """Return a ``Database`` for the given instance or name, or a new one for ``None``."""
    return database if isinstance(database, Database) else Database(spark, database)


def _schema(meta: StoredTable) -> StructType:
    return StructType.fromJson(meta.schema).toNullable()


def _is_plain_table(meta: StoredTable) -> bool:
    # The catalog would move a partition column to the end; a view preserves column order.
    return bool(meta.sole_folder) and meta.partition_by in (
        None,
        _schema(meta).names[-1],
    )


def _matches_schema(spark: SparkSession, name: str, schema: StructType) -> bool:
    return spark.table(name).schema.simpleString() == schema.simpleString()


def _table_properties_sql(custom_properties: Mapping[str, str], kind: str) -> str:
    properties = {**custom_properties, _OWNER_PROPERTY: _OWNER, "registered_as": kind}
    pairs = (
        f"{_sql_literal(key)} = {_sql_literal(value)}"
        for key, value in properties.items()
    )
    return f"TBLPROPERTIES ({', '.join(pairs)})"


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a valid database or table name")
    return name


def _sql_literals(values: Iterable[str]) -> str:
    return ", ".join(map(_sql_literal, values))


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
