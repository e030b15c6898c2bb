"""Yearly exports by product, read from tab-separated cross-tabs with year and metric headers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, expr, get, transform, zip_with

from mazorca.functions.delimited import cell_at, split_numbered_lines, split_cells
from mazorca.functions.numbers import grouped_number
from mazorca.functions.text import flatten_header, keyword_category, trim
from mazorca.operators.columns import with_columns_no_pushdown
from mazorca.operators.reshape import unnest, unpivot_cells
from mazorca.sources.decoding import LATIN_1, with_decoded_text
from mazorca.sources.landing import Source, read_input

# (keyword, category) pairs; the first rule that matches a product name applies.
CATEGORY_RULES = (
    ("cacao", "Cacao"),
    ("banano", "Banano"),
    ("cafe", "Café"),
    ("madera", "Madera"),
    ("palma", "Aceite de Palma"),
    ("rosa", "Flores"),
    ("flor", "Flores"),
)
OTHER_CATEGORY = "Otros"

# Suffixes that follow the year in the flattened weight and value column names.
WEIGHT_SUFFIX = "_Peso_t"
VALUE_SUFFIX = "_FOB_USD_miles"

_ONLY_EMPTY_CELLS = r'\A(?:"")?+(?:\t(?:"")?+)*+\z'


@dataclass(frozen=True)
class ProductRules:
    """Product sheet parsing options: years to load, category rules and fallback encoding."""

    years: tuple[int, ...] = (2021, 2022, 2023, 2024, 2025)
    categories: tuple[tuple[str, str], ...] = CATEGORY_RULES
    other_category: str = OTHER_CATEGORY
    fallback_encoding: str = LATIN_1

    def category_of(self, name: Column | str) -> Column:
        """Categorise a product name by keyword, using accent-sensitive substring matching."""
        return keyword_category(name, self.categories, self.other_category)


DEFAULT_RULES = ProductRules()


def parse_sheets(files: DataFrame, rules: ProductRules = DEFAULT_RULES) -> DataFrame:
    """Parse each file into one row with flattened ``column_names`` and data ``lines``.

    Headers are parsed within each file's row, which avoids joining them to the data lines.
    Lines with only empty cells are dropped, including those before or between the header lines.
    """
    decoded = with_decoded_text(files, rules.fallback_encoding)
    non_empty_lines = split_numbered_lines(
        "text", lambda line: ~line.rlike(_ONLY_EMPTY_CELLS)
    )
    headers = transform(
        F.slice("lines", 1, 2), lambda item: split_cells(item["line"], "\t")
    )
    # zip_with pads the shorter header line with nulls, so the extra cells get no column name.
    names = array_compact(
        zip_with(get("headers", 0), get("headers", 1), flatten_header)
    )
    return (
        decoded.select("file_id", non_empty_lines.alias("lines"))
        .withColumn("headers", headers)
        .withColumn("names", names)
        .selectExpr(
            "file_id",
            "slice(names, 2, size(names)) AS column_names",
            "slice(lines, 3, size(lines)) AS lines",
        )
    )


def explode_data_lines(sheets: DataFrame) -> DataFrame:
    """Explode parsed sheets into one row per data line, with ``cells`` and trimmed ``producto``."""
    lines = unnest(sheets, "lines").withColumn("cells", split_cells("line", "\t"))
    return lines.withColumn("producto", trim(get("cells", 0))).drop("line")


def with_year_layout(
    sheets: DataFrame, rules: ProductRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``layout``: the ``status`` and both measures' cell indexes for each configured year."""
    years = ", ".join(f"{year:d}" for year in rules.years)
    indexes_by_year = f"""transform(array({years}), anio -> named_struct(
        'anio', anio,
        'weights', {_cell_indexes_sql(WEIGHT_SUFFIX)},
        'values', {_cell_indexes_sql(VALUE_SUFFIX)}))"""
    layout = f"""transform({indexes_by_year}, year -> named_struct(
        'anio', year.anio,
        'status', CASE
            WHEN size(lines) = 0 THEN 'no_data'
            WHEN least(size(year.weights), size(year.values)) = 0 THEN 'missing_column'
            WHEN greatest(size(year.weights), size(year.values)) > 1 THEN 'repeated_column'
            ELSE 'ok' END,
        'weight_at', get(year.weights, 0),
        'value_at', get(year.values, 0)))"""
    return sheets.withColumn("layout", expr(layout))


def unpivot_years(lines: DataFrame, condition: str = "status = 'ok'") -> DataFrame:
    """Unpivot to one row per line and year matching ``condition``, with raw and parsed measures."""
    measures = {"peso_text": "weight_at", "fob_text": "value_at"}
    unpivoted = unpivot_cells(lines, "cells", "layout", measures).filter(condition)
    return with_columns_no_pushdown(
        unpivoted,
        peso_toneladas=grouped_number("peso_text"),
        valor_fob_miles_usd=grouped_number("fob_text"),
    )


def product_facts(files: DataFrame, rules: ProductRules = DEFAULT_RULES) -> DataFrame:
    """Build one fact per line and year where both measures parse, without assigning keys."""
    lines = explode_data_lines(with_year_layout(parse_sheets(files, rules), rules))
    unpivoted = unpivot_years(
        lines.withColumn("categoria", rules.category_of("producto"))
    )
    return unpivoted.dropna(
        subset=["peso_toneladas", "valor_fob_miles_usd"]
    ).selectExpr(
        "file_id",
        "line_no",
        "anio",
        "producto AS nombre_producto",
        "peso_toneladas",
        "valor_fob_miles_usd",
        "categoria",
    )


def read_product_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Read all product files from a source and return their ``product_facts``."""
    return product_facts(read_input(spark, source, "product_files"))


def read_product_files(spark: SparkSession, source: Source) -> DataFrame:
    """Read product files as one row per data cell with its flattened header, for all years."""
    lines = explode_data_lines(parse_sheets(read_input(spark, source, "product_files")))
    cells = lines.selectExpr(
        "*", "posexplode_outer(column_names) AS (name_index, column_name)"
    )
    return cells.filter("column_name IS NOT NULL").select(
        "file_id",
        "line_no",
        expr("name_index + 2 AS column_no"),
        "producto",
        "column_name",
        cell_at("cells", expr("name_index + 1")).alias("cell_text"),
    )


def _cell_indexes_sql(suffix: str) -> str:
    """Build SQL for the indexes of all cells whose column name is ``anio`` plus ``suffix``."""
    index_if_match = (
        f"(name, index) -> if(name = concat(anio, '{suffix}'), index + 1, NULL)"
    )
    return f"array_compact(transform(column_names, {index_if_match}))"
