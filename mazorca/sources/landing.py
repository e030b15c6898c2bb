"""Read warehouse inputs from Parquet landing tables or directly from source files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    regexp_extract,
    regexp_substr,
    replace,
    url_decode,
)

from mazorca.functions.numbers import whole_number
from mazorca.operators.partitions import ensure_min_parallelism
from mazorca.session import tune_session
from mazorca.sources.decoding import with_decoded_text
from mazorca.sources.files import read_numbered_lines, read_whole_files, require_paths
from mazorca.sources.semicolon_files import Layout, SemicolonFiles

SCHEMAS = {
    "country_list": "id_pais bigint, nombre_pais string",
    "period_list": "id_periodo bigint, mes string, anio int",
    "export_rows": (
        "id_exportacion bigint, id_pais bigint, id_periodo bigint, peso string, fob string, "
        "sender_id bigint, received_at timestamp_ntz"
    ),
    "price_files": (
        "file_id bigint, sender_id bigint, file_name string, received_at timestamp_ntz, "
        "file_text string"
    ),
    "product_files": (
        "file_id bigint, sender_id bigint, file_name string, received_at timestamp_ntz, "
        "file_bytes binary"
    ),
    "product_labels": "nombre_producto string, categoria string",
    "production_lines": "file_id bigint, line_no bigint, anio int, line_bytes binary",
    "saved_queries": "tile_id bigint, dashboard string, tile string, sql_text string",
}

EXPORT_FILE_COLUMNS = ("id_exportacion", "id_pais", "id_periodo", "peso", "fob")
EXPORT_LAYOUT = Layout(EXPORT_FILE_COLUMNS)

DELIVERY, RECORD_HASH = "delivery", "record_hash"

_WHOLE_FILE_INPUTS = ("price_files", "product_files")
_YEAR_IN_FILE_NAME = r"(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])"

Paths = str | Sequence[str] | None


@dataclass(frozen=True)
class SourceFiles:
    """Source file paths for each input. Multiple paths are loaded in the order given.

    An empty list means the input has no files, whereas an omitted input fails any job that needs
    it. The sender id is extracted from the file path by the first capture group of
    ``sender_pattern``, e.g. ``/senders/([0-9]+)/``. Without a pattern, all files use ``sender_id``.
    """

    product_files: Paths = None
    country_list: Paths = None
    period_list: Paths = None
    export_rows: Paths = None
    price_files: Paths = None
    production_lines: Paths = None
    product_labels: Paths = None
    saved_queries: Paths = None
    sender_id: int = 0
    sender_pattern: str | None = None

    def sender_of(self, path_col: str) -> Column:
        """Return the sender id for each file URI. The query fails if the pattern finds no id."""
        if self.sender_pattern is None:
            return lit(self.sender_id).cast("bigint")
        path = url_decode(replace(path_col, lit("+"), lit("%2B")))
        sender_id = whole_number(regexp_extract(path, self.sender_pattern, 1), "bigint")
        return coalesce(
            sender_id, raise_error(concat(lit("no sender is named in "), path))
        )


# Either a landing directory that holds each input as `<name>.parquet`, or the raw source files.
Source = str | SourceFiles


def input_columns(name: str) -> list[str]:
    """Return the column names of an input."""
    return [definition.split()[0] for definition in SCHEMAS[name].split(",")]


def input_paths(source: Source, name: str) -> list[str]:
    """Return the paths of an input."""
    if not isinstance(source, SourceFiles):
        return [f"{source}/{name}.parquet"]
    paths = getattr(source, name)
    if paths is None:
        raise FileNotFoundError(f"no source file was given for {name}")
    return [paths] if isinstance(paths, str) else list(paths)


def read_input(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input with the columns declared in ``SCHEMAS``, regardless of source type."""
    df = _read(spark, source, name)
    return df.select(*input_columns(name)) if isinstance(source, SourceFiles) else df


def read_deliveries(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read files or export records with a ``DELIVERY`` key that is stable across runs.

    For landing tables, a delivery is a file id, or one sender's export records for one day. For
    source files it is a file, and a sheet or report becomes a new delivery when its size or
    modification time changes. Export records also get a ``RECORD_HASH``, since records may be
    appended to their deliveries.
    """
    is_file_source = isinstance(source, SourceFiles)
    columns = input_columns(name)
    if name == "export_rows":
        delivery = (
            "file_path"
            if is_file_source
            else "sender_id || ' ' || unix_date(date(received_at))"
        )
        hash_cols = EXPORT_FILE_COLUMNS if is_file_source else columns
        # xxhash64 skips nulls, so include a null indicator for each column.
        columns.append(
            f"xxhash64({', '.join(f'{c}, isnull({c})' for c in hash_cols)}) {RECORD_HASH}"
        )
    else:
        delivery = (
            "concat_ws(' ', file_path, edition)"
            if is_file_source
            else "string(file_id)"
        )
    return _read(spark, source, name).selectExpr(*columns, f"{delivery} AS {DELIVERY}")


def require_inputs(spark: SparkSession, source: Source, names: Sequence[str]) -> None:
    """Raise ``FileNotFoundError`` if any of the named inputs is missing."""
    require_paths(spark, [path for name in names for path in input_paths(source, name)])


def _read(spark: SparkSession, source: Source, name: str) -> DataFrame:
    tune_session(spark)
    paths = input_paths(source, name)
    if isinstance(source, SourceFiles):
        raw_df = _read_input_files(spark, name, paths)
        return raw_df.withColumn("sender_id", source.sender_of("file_path"))
    df = spark.read.schema(SCHEMAS[name]).parquet(*paths)
    return ensure_min_parallelism(df, "file_id") if name in _WHOLE_FILE_INPUTS else df


def _read_input_files(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    if name in _WHOLE_FILE_INPUTS:
        files = with_decoded_text(read_whole_files(spark, paths))
        return files.selectExpr(
            "*", "if(encoding = 'UTF-8', string(file_bytes), text) file_text"
        )
    if name == "saved_queries":
        return with_decoded_text(read_whole_files(spark, paths)).selectExpr(
            "file_path",
            "file_id AS tile_id",
            "url_decode(replace(split_part(file_path, '/', -2), '+', '%2B')) AS dashboard",
            "regexp_replace(file_name, '[.]sql$', '') AS tile",
            "text AS sql_text",
        )
    if name == "production_lines":
        year = regexp_substr("file_name", lit(_YEAR_IN_FILE_NAME))
        return read_numbered_lines(spark, paths).withColumn("anio", year.cast("int"))
    if name == "period_list":
        # The year of a period is optional: the countries load needs only its id and month.
        periods = SemicolonFiles(
            spark, paths, Layout(input_columns(name), at_least=2)
        ).records()
        return periods.withColumn("anio", whole_number("anio"))
    layout = EXPORT_LAYOUT if name == "export_rows" else Layout(input_columns(name))
    return SemicolonFiles(spark, paths, layout).records()
