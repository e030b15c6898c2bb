"""Transformations that build each star schema from its inputs, without accessing warehouse tables.

Use ``guarded`` to check for empty or unusable inputs when the result will overwrite stored tables.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from mazorca.functions.numbers import plain_number, whole_number
from mazorca.functions.text import format_prefixed_key, trim
from mazorca.operators.columns import (
    select_first_columns,
    create_literal_table,
    rename_by_position,
    zero_fill,
)
from mazorca.operators.dimensions import (
    look_up_key,
    get_distinct_members,
    number_members,
)
from mazorca.operators.merged_cells import choose_block_rows
from mazorca.operators.ordering import number_colocated_rows
from mazorca.operators.reshape import unpivot_numbered
from mazorca.plans import model
from mazorca.session import run_concurrently
from mazorca.sources import price_sheets
from mazorca.sources.exports import export_facts
from mazorca.sources.landing import EXPORT_FILE_COLUMNS
from mazorca.sources.price_sheets import GRADE_COLUMNS, PRICE_COLUMNS
from mazorca.sources.product_sheets import DEFAULT_RULES, ProductRules, product_facts
from mazorca.sources.production_reports import MEASURES, parse_report_rows

log = logging.getLogger(__name__)

# Static values that are not derived from the inputs: key prefixes, unit of measure and grade names.
PRODUCT_PREFIX = "P"
PROVINCE_PREFIX = "PRV"
CROP_TYPE_PREFIX = "TC"
PRODUCT_UNIT = "Toneladas"
GRADES = ((1, "Cacao_Grado_1"), (2, "Cacao_Grado_2"), (3, "Cacao_Grado_3"))


class GeneratedKey(NamedTuple):
    """A dimension's surrogate key prefix and the attributes that form its natural key."""

    prefix: str
    attributes: tuple[str, ...]


GENERATED_DIMENSIONS = {
    model.DIM_PRODUCT: GeneratedKey(PRODUCT_PREFIX, ("nombre_producto",)),
    model.DIM_PRICE_PERIOD: GeneratedKey("", ("anio", "mes")),
    model.DIM_PROVINCE: GeneratedKey(PROVINCE_PREFIX, ("nombre_provincia", "region")),
    model.DIM_CROP_TYPE: GeneratedKey(CROP_TYPE_PREFIX, ("nombre_tipo_cultivo",)),
}


def products_star(
    product_files: DataFrame, rules: ProductRules = DEFAULT_RULES, guarded: bool = True
) -> model.Star:
    """Build the product dimension and one fact per line and year.

    If ``guarded``, raise ``ValueError`` when there are no facts.
    """
    facts = build_numbered_product_facts(product_files, rules)
    if guarded and facts.isEmpty():
        raise ValueError("the product files hold no loadable figures")
    return build_star_from_product_facts(facts, rules)


def build_numbered_product_facts(
    product_files: DataFrame, rules: ProductRules
) -> DataFrame:
    """Build product facts with lineage columns, numbered from 1 by file, line and year."""
    facts = product_facts(product_files, rules).drop("categoria")
    return number_colocated_rows(
        facts, ["file_id"], ["line_no", "anio"], "id_exportacion"
    )


def build_star_from_product_facts(facts: DataFrame, rules: ProductRules) -> model.Star:
    """Derive the dimension from ``build_numbered_product_facts`` and add its key to the facts."""
    members = number_members(
        get_distinct_members(facts, ["nombre_producto"], "id_exportacion")
    )
    products = build_product_dimension(members, rules)
    keyed_facts = look_up_key(facts, products, ["nombre_producto"], "producto_id")
    return _reorder_columns(
        {model.DIM_PRODUCT: products, model.FACT_PRODUCTS: keyed_facts}
    )


def build_product_dimension(
    members: DataFrame, rules: ProductRules = DEFAULT_RULES
) -> DataFrame:
    """Build the product dimension from product names that have a ``member_no``."""
    return members.select(
        format_prefixed_key(PRODUCT_PREFIX, "member_no").alias("producto_id"),
        "nombre_producto",
        rules.category_of("nombre_producto").alias("categoria"),
        lit(PRODUCT_UNIT).alias("unidad_medida"),
    )


def countries_star(
    country_list: DataFrame,
    period_list: DataFrame,
    export_rows: DataFrame,
    guarded: bool = True,
) -> model.Star:
    """Build the country and period dimensions and the export facts, with blanks zero-filled.

    If ``guarded``, log a warning when there are no export records. Duplicates and orphan records
    are kept so that the audit can report them.
    """
    if guarded and export_rows.isEmpty():
        log.warning("the export files hold no record; their fact table will be empty")
    return {
        model.DIM_COUNTRY: build_country_dimension(country_list),
        model.DIM_PERIOD: build_period_dimension(period_list),
        model.FACT_COUNTRIES: export_facts(
            select_first_columns(export_rows, EXPORT_FILE_COLUMNS)
        ),
    }


def build_country_dimension(country_list: DataFrame) -> DataFrame:
    """Build the country dimension, with one row per entry in the country list."""
    columns = model.DIM_COUNTRY.columns
    return zero_fill(rename_by_position(country_list, columns), columns)


def build_period_dimension(period_list: DataFrame) -> DataFrame:
    """Build one row per listed period, described by its month. See ``plans.calendar`` for the year."""
    columns = model.DIM_PERIOD.columns
    return zero_fill(select_first_columns(period_list, columns), columns)


def prices_star(price_files: DataFrame, guarded: bool = True) -> model.Star:
    """Build the period and grade dimensions and three price facts per line.

    If ``guarded``, raise when a required column is missing from all files.
    """
    if guarded:
        price_sheets.require_price_columns(price_files)
    lines = number_colocated_rows(
        _parse_price_lines(price_files), ["file_id"], ["line_no"], "row_no"
    )
    periods = number_members(
        get_distinct_members(lines, ["anio", "mes"], "row_no")
    ).withColumnRenamed("member_no", "id_periodo_precio")
    keyed_lines = look_up_key(lines, periods, ["anio", "mes"], "id_periodo_precio")
    facts = unpivot_numbered(
        keyed_lines, GRADE_COLUMNS, "id_grado", "valor_fob"
    ).withColumn("id_precio", expr(f"(row_no - 1) * {len(GRADES)} + id_grado"))
    grades = create_literal_table(price_files.sparkSession, GRADES, model.DIM_GRADE.ddl)
    return _reorder_columns(
        {
            model.DIM_PRICE_PERIOD: periods,
            model.DIM_GRADE: grades,
            model.FACT_PRICES: facts,
        }
    )


def build_price_facts(price_files: DataFrame) -> DataFrame:
    """Build denormalized ``prices_star`` facts for reporting, without generating surrogate keys."""
    facts = unpivot_numbered(
        _parse_price_lines(price_files), GRADE_COLUMNS, "id_grado", "valor_fob"
    )
    grades = create_literal_table(price_files.sparkSession, GRADES, model.DIM_GRADE.ddl)
    return facts.join(grades, "id_grado")


def build_production_facts(production_lines: DataFrame) -> DataFrame:
    """Build one fact per report line with a province and production value, without assigning keys.

    Locations are forward-filled before filtering, because a dropped line may still supply the
    province for the lines below it. Subtotal rows are attributed to the preceding province;
    ``quality.production`` reports how much they inflate the totals.
    """
    valid_rows = parse_report_rows(production_lines).dropna(
        subset=["provincia", "produccion_tm"]
    )
    return valid_rows.select(
        "file_id",
        "line_no",
        trim("provincia").alias("nombre_provincia"),
        trim("region").alias("region"),
        col("tipo_cultivo").alias("nombre_tipo_cultivo"),
        *MEASURES,
    )


def production_star(production_lines: DataFrame, guarded: bool = True) -> model.Star:
    """Build the province and crop type dimensions and the production facts.

    If ``guarded``, log a warning and return no tables when there are no facts.
    """
    block_id = expr(f"line_no div {choose_block_rows(production_lines)}")
    facts_with_block = build_production_facts(production_lines).withColumn(
        "block", block_id
    )
    facts = number_colocated_rows(
        facts_with_block, ["file_id", "block"], ["line_no"], "id_registro"
    )
    if guarded and facts.isEmpty():
        log.warning(
            "the production reports hold no loadable line; their tables stay as they are"
        )
        return {}

    def build_dimension(table: model.Table, prefix: str) -> DataFrame:
        members = number_members(
            get_distinct_members(facts, table.columns[1:], "id_registro")
        )
        return members.withColumn(table.key, format_prefixed_key(prefix, "member_no"))

    provinces, crop_types = run_concurrently(
        facts.sparkSession,
        lambda: build_dimension(model.DIM_PROVINCE, PROVINCE_PREFIX),
        lambda: build_dimension(model.DIM_CROP_TYPE, CROP_TYPE_PREFIX),
    )
    keyed_facts = look_up_key(
        facts, provinces, ["nombre_provincia", "region"], "id_provincia"
    )
    keyed_facts = look_up_key(
        keyed_facts, crop_types, ["nombre_tipo_cultivo"], "id_tipo_cultivo"
    )
    dimensions = {model.DIM_PROVINCE: provinces, model.DIM_CROP_TYPE: crop_types}
    return _reorder_columns({**dimensions, model.FACT_PRODUCTION: keyed_facts})


def _parse_price_lines(price_files: DataFrame) -> DataFrame:
    # Zero-fill blanks before parsing numbers, so only malformed values become null.
    filled_df = zero_fill(price_sheets.parse_price_rows(price_files), PRICE_COLUMNS)
    return filled_df.drop("sender_id", "received_at").withColumns(
        {
            **{name: whole_number(name) for name in ("anio", "semana")},
            **{name: plain_number(name) for name in GRADE_COLUMNS},
        }
    )


def _reorder_columns(star: model.Star) -> model.Star:
    return {table: df.selectExpr(*table.columns) for table, df in star.items()}
