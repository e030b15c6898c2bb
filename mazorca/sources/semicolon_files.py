"""Read and validate semicolon-delimited UTF-8 files with a header row.

Each file is read once. A load also parses it once and stages the result, so the stored records are
exactly those that were validated. Validation alone does not stage the parsed rows. Files with a
newline inside a quoted cell are the exception: they are not splittable and are re-read whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    is_valid_utf8,
    isnull,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    size,
    when,
)

from mazorca.functions.delimited import (
    cell_at,
    has_unclosed_quote,
    split_cells,
    split_records,
    strip_byte_order_mark,
)
from mazorca.functions.numbers import whole_number
from mazorca.functions.text import trim
from mazorca.scratch import stage
from mazorca.sources.files import (
    literal_path,
    scan_lines,
    scan_whole_files,
    strip_carriage_return,
)

OK = "ok"

_MAX_FILES_IN_ERROR = 10
_ERROR_MESSAGES = {
    "empty": "is empty",
    "not_utf8": "is not UTF-8",
    "bad_header": "has {n_columns} columns, expected {expected}",
    "wide_row": "has a record with more cells than its header",
    "bad_id": "has an id that is no whole number",
}


class UnreadableFileError(ValueError):
    """Raised when input files fail validation and cannot be loaded."""


@dataclass(frozen=True)
class Layout:
    """A file's column names, in positional order. Columns named ``id_*`` hold integers.

    By default the header must have one cell per name. If ``at_least`` is set, it is the minimum
    column count instead: extra columns are dropped and missing ones are null.
    """

    names: Sequence[str]
    at_least: int | None = None


class SemicolonFiles:
    """Validating file reader that skips empty lines and pads short records with nulls.

    ``verdicts`` has one row per file with ``file_id``, ``file_path``, ``status`` and, for ``ok``
    files, ``n_records``. An invalid file's status is its first failed check, in this order:
    ``empty`` (no header), ``not_utf8``, ``bad_header``, ``wide_row``, ``bad_id``.
    """

    def __init__(
        self, spark: SparkSession, paths: Sequence[str], layout: Layout
    ) -> None:
        self._spark = spark
        self._layout = layout
        self._scan = scan_lines(spark, paths)

    @cached_property
    def verdicts(self) -> DataFrame:
        """The validation status of each file."""
        _, status_df = self._checked(_parse_lines(self._scan.rows, self._layout))
        return status_df

    def records(self) -> DataFrame:
        """Return records with source metadata; raise ``UnreadableFileError`` on invalid files."""
        parsed_df, status_df = self._checked(
            stage(_parse_lines(self._scan.rows, self._layout))
        )
        invalid_df = status_df.filter(col("status") != OK)
        if reported_files := invalid_df.orderBy("file_id").take(_MAX_FILES_IN_ERROR):
            expected = ", ".join(self._layout.names)
            errors = (
                f"{unquote(file.file_path)} "
                + _ERROR_MESSAGES[file.status].format(
                    expected=expected, **file.asDict()
                )
                for file in reported_files
            )
            raise UnreadableFileError(
                f"{invalid_df.count()} unreadable: {'; '.join(errors)}"
            )
        # The header's row ID is nonzero only in files that are split or start with empty lines.
        # Joining against just those few files, rather than all, can avoid shuffling the records.
        headers_df = stage(
            status_df.filter("header_id != 0").select("file_path", "header_id")
        )
        df = parsed_df.join(headers_df, "file_path", "left").filter(
            "row_id != zeroifnull(header_id)"
        )
        return df.select(*self._layout.names, "file_path", "received_at", "edition")

    def _checked(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the parsed rows and per-file statuses, re-reading any unsplittable files."""
        status_df = stage(_validate_files(df, self._scan.listing, self._layout))
        unsplittable_df = status_df.filter("spans_lines").select("file_path")
        if paths := {literal_path(path) for (path,) in unsplittable_df.collect()}:
            reread_df = stage(
                _parse_lines(
                    _read_multiline_records(self._spark, sorted(paths)), self._layout
                )
            )
            df = df.join(unsplittable_df, "file_path", "left_anti").unionByName(
                reread_df
            )
            status_df = stage(_validate_files(df, self._scan.listing, self._layout))
        return df, status_df


def _read_multiline_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    files_df = scan_whole_files(spark, paths).rows
    text = col("value").cast("string")
    # Splitting would replace invalid UTF-8 bytes, so leave such files whole to fail validation.
    records = when(is_valid_utf8(text), split_records(strip_byte_order_mark(text), ";"))
    df = files_df.select(
        *(name for name in files_df.columns if name != "value"),
        posexplode(coalesce(records, array(text)).cast("array<binary>")),
    )
    return df.withColumns(
        {"value": strip_carriage_return("col"), "row_id": expr("bigint(pos)")}
    )


def _parse_lines(df: DataFrame, layout: Layout) -> DataFrame:
    non_empty_df = df.filter("length(value) > 0").withColumn(
        "line", col("value").cast("string")
    )
    cells = {name: cell_at("cells", index) for index, name in enumerate(layout.names)}
    ids = {
        name: _parse_id(cell) for name, cell in cells.items() if name.startswith("id_")
    }
    bad_id_flags = (
        when(isnull(name) & (trim(cells[name]) != ""), True) for name in ids
    )
    return (
        non_empty_df.withColumn("cells", split_cells("line", ";"))
        .withColumns(cells | ids)
        .select(
            *(
                "file_path",
                "split_start",
                "row_id",
                "received_at",
                "edition",
                *layout.names,
            ),
            size("cells").alias("n_cells"),
            (~is_valid_utf8("line")).alias("not_utf8"),
            has_unclosed_quote("line", ";").alias("spans_lines"),
            coalesce(*bad_id_flags, lit(False)).alias("bad_id"),
        )
    )


def _parse_id(cell: Column) -> Column:
    # Spreadsheets may write the id 7 as 7.0 or 7,00.
    normalized = regexp_replace(trim(cell), r"[.,]0{1,2}\z", "")
    return coalesce(cell.try_cast("bigint"), whole_number(normalized, "bigint"))


def _validate_files(
    parsed_df: DataFrame, listing_df: DataFrame, layout: Layout
) -> DataFrame:
    max_aggs = [
        F.max(name).alias(name) for name in ("n_cells", "not_utf8", "spans_lines")
    ]
    header_columns = {
        "header_id": "row_id",
        "n_columns": "n_cells",
        "header_names_ids": "bad_id",
    }
    split_stats_df = parsed_df.groupBy("file_path", "split_start").agg(
        *(
            min_by(column, "row_id").alias(name)
            for name, column in header_columns.items()
        ),
        count("*").alias("n_lines"),
        count_if("bad_id").alias("n_bad_ids"),
        *max_aggs,
    )
    file_stats_df = split_stats_df.groupBy("file_path").agg(
        *(min_by(name, "split_start").alias(name) for name in header_columns),
        *(F.sum(name).alias(name) for name in ("n_lines", "n_bad_ids")),
        *max_aggs,
    )
    width_check = (
        f">= {layout.at_least}" if layout.at_least else f"= {len(layout.names)}"
    )
    return listing_df.join(file_stats_df, "file_path", "left").selectExpr(
        *("file_id", "file_path", "header_id", "n_columns", "spans_lines"),
        f"""CASE
            WHEN n_lines IS NULL THEN 'empty'
            WHEN not_utf8 THEN 'not_utf8'
            WHEN NOT n_columns {width_check} THEN 'bad_header'
            WHEN n_cells > n_columns THEN 'wide_row'
            WHEN n_bad_ids > int(header_names_ids) THEN 'bad_id'
            ELSE '{OK}' END AS status""",
        f"if(status = '{OK}', n_lines - 1, NULL) AS n_records",
    )
