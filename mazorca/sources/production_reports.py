"""Parse farm production reports: Latin-1 text with a preamble and merged location cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import decode

from mazorca.functions.delimited import cell_at, split_cells
from mazorca.functions.numbers import grouped_number
from mazorca.operators.columns import with_columns_no_pushdown
from mazorca.operators.merged_cells import Header, fill_down
from mazorca.sources.decoding import LATIN_1
from mazorca.sources.landing import Source, read_input

MEASURES = ("sup_plantada_ha", "sup_cosechada_ha", "produccion_tm", "ventas_tm")
TITLE_LINES = 2

# Matches province-level detail rows, excluding totals, subtotals and footers.
IS_DETAIL = "provincia IS NOT NULL AND row_label IS NULL"

_CELL_NAMES = ("first_cell", "provincia", "tipo_cultivo", *MEASURES)


def parse_report_rows(lines_df: DataFrame) -> DataFrame:
    """Parse the first seven cells of each line after the header and forward-fill locations.

    The header is the first non-empty line after the titles; empty lines are skipped. The first
    cell is a region only if the line also has a province. Otherwise it is the ``row_label`` of a
    total, subtotal or footer. Region and province are never filled across reports.
    """
    cells_df = (
        lines_df.withColumn("line", decode("line_bytes", LATIN_1))
        .withColumn("cells", split_cells("line", ";"))
        .withColumns(
            {name: cell_at("cells", index) for index, name in enumerate(_CELL_NAMES)}
        )
    )
    labeled_df = cells_df.selectExpr(
        "file_id",
        "line_no",
        "anio",
        "if(provincia IS NOT NULL, first_cell, NULL) AS region",
        "provincia",
        "if(provincia IS NULL, first_cell, NULL) AS row_label",
        "tipo_cultivo",
        *MEASURES,
        "length(line_bytes) > 0 AS has_text",
    )
    header = Header(TITLE_LINES, "has_text")
    filled_df = fill_down(
        labeled_df, ["region", "provincia"], "file_id", "line_no", header
    )
    body_df = filled_df.filter("has_text").drop("has_text")
    return with_columns_no_pushdown(
        body_df, **{name: grouped_number(name) for name in MEASURES}
    )


def read_production_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Read the body rows of all production reports, filling merged cells and parsing numbers."""
    return parse_report_rows(read_input(spark, source, "production_lines"))
