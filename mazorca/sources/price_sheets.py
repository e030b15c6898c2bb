"""Weekly prices by grade, read from semicolon-delimited files with varying headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    col,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    regexp_extract,
    size,
    transform,
)

from mazorca.functions.dates import iso_week_start
from mazorca.functions.delimited import (
    BYTE_ORDER_MARK,
    cell_at,
    split_numbered_lines,
    split_cells,
    strip_byte_order_mark,
)
from mazorca.functions.numbers import plain_number, whole_number
from mazorca.functions.text import normalise_header
from mazorca.operators.columns import require_columns, with_columns_no_pushdown
from mazorca.operators.reshape import unnest, unpivot_numbered
from mazorca.sources.landing import Source, read_input

# Normalised header names. A grade's id is its 1-based position; grade 1 is the most expensive.
GRADE_COLUMNS = ("cacao_grado_1", "cacao_grado_2", "cacao_grado_3")
PRICE_COLUMNS = ("anio", "mes", "semana", *GRADE_COLUMNS)

# Deduplication key for quotes, and the ordering columns that determine the latest price.
QUOTE_KEY = ("sender_id", "id_grado", "week_start")
QUOTE_PRECEDENCE = ("received_at", "file_id", "line_no")

# Matches the first non-empty line without splitting the rest of the file.
_HEADER_LINE_PATTERN = rf"\A{BYTE_ORDER_MARK}?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"


def parse_sheets(files: DataFrame) -> DataFrame:
    """Parse each file into one row with normalised ``header`` names and data ``lines``."""
    lines = split_numbered_lines(
        strip_byte_order_mark("file_text"), lambda line: line != ""
    )
    return (
        files.withColumns(
            {
                "lines": lines,
                "top": regexp_extract("file_text", _HEADER_LINE_PATTERN, 1),
            }
        )
        .withColumn("header", transform(split_cells("top", ";"), normalise_header))
        .selectExpr(
            "file_id",
            "sender_id",
            "received_at",
            "if(top = '', array(), header) AS header",
            "slice(lines, 2, size(lines)) AS lines",
        )
    )


def require_price_columns(files: DataFrame) -> None:
    """Raise ``ValueError`` for the first of ``PRICE_COLUMNS`` that is missing from every file."""
    known_columns = array_intersect(lit(list(PRICE_COLUMNS)), "header")
    headers = parse_sheets(files).select(known_columns.alias("names"))
    # One of the first files usually has every column, which avoids a full scan.
    if headers.filter(size("names") == len(PRICE_COLUMNS)).isEmpty():
        found_columns = headers.select(explode("names")).distinct().collect()
        require_columns([name for (name,) in found_columns], PRICE_COLUMNS)


def parse_price_rows(files: DataFrame) -> DataFrame:
    """Union the data lines of all files by column name, keeping cell values as strings.

    Column indexes are resolved once per file, using the first occurrence of a duplicate name.
    A cell is null if it is empty, its line is too short, or the column is missing from its file.
    """
    indexes = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in PRICE_COLUMNS
    )
    sheets = parse_sheets(files).withColumn("places", expr(f"array({indexes})"))
    lines = unnest(sheets, "lines").withColumn("cells", split_cells("line", ";"))
    cells = {
        name: cell_at("cells", get("places", index))
        for index, name in enumerate(PRICE_COLUMNS)
    }
    return lines.withColumns(cells).drop("header", "places", "line", "cells")


def dated_rows(files: DataFrame) -> DataFrame:
    """Return price rows with a valid ISO week, with typed year, week and Monday ``week_start``."""
    parsed = with_columns_no_pushdown(
        parse_price_rows(files),
        anio=whole_number("anio"),
        semana=whole_number("semana"),
    )
    dated = with_columns_no_pushdown(
        parsed, week_start=iso_week_start(col("anio"), col("semana"))
    )
    return dated.filter("week_start IS NOT NULL")


def resolve_weekly_offers(files: DataFrame) -> DataFrame:
    """Deduplicate to one row per sender and ISO week, with the latest offer in each grade column.

    An offer is a struct of ``QUOTE_PRECEDENCE`` and ``valor_fob``, or null if no file has a
    positive price. Grades stay in wide format through the shuffle, so it moves a third as many
    rows and queries for one grade skip parsing the others.
    """
    prices = dated_rows(files).withColumns(
        {name: plain_number(name) for name in GRADE_COLUMNS}
    )
    precedence = ", ".join(QUOTE_PRECEDENCE)
    return prices.groupBy("sender_id", "week_start", "anio", "semana").agg(
        *(
            expr(
                f"max(if({name} > 0, struct({precedence}, {name} AS valor_fob), NULL)) {name}"
            )
            for name in GRADE_COLUMNS
        )
    )


def weekly_quotes(files: DataFrame) -> DataFrame:
    """Return the latest valid price per sender, grade and week, with its source file and line."""
    offers = unpivot_numbered(
        resolve_weekly_offers(files), GRADE_COLUMNS, "id_grado", "offer"
    )
    return offers.filter("offer IS NOT NULL").selectExpr(
        *QUOTE_KEY, "anio", "semana", "offer.*"
    )


def read_quotes(spark: SparkSession, source: Source) -> DataFrame:
    """Read all price files from a source and return their ``weekly_quotes``."""
    return weekly_quotes(read_input(spark, source, "price_files"))


def read_top_grade_quotes(spark: SparkSession, source: Source) -> DataFrame:
    """Read only the grade 1 quotes, which serve as a proxy for the market price."""
    weekly_offers = resolve_weekly_offers(read_input(spark, source, "price_files"))
    return weekly_offers.filter(isnotnull(GRADE_COLUMNS[0])).selectExpr(
        "sender_id", "week_start", "anio", f"{GRADE_COLUMNS[0]}.valor_fob"
    )


def read_price_files(spark: SparkSession, source: Source) -> DataFrame:
    """Read ``PRICE_COLUMNS`` from the data lines of all price files as untrimmed strings."""
    price_rows = parse_price_rows(read_input(spark, source, "price_files"))
    return price_rows.select("file_id", "line_no", *PRICE_COLUMNS)
