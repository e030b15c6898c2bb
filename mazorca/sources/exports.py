"""Export records by destination and period, which arrive with their keys already assigned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from mazorca.functions.numbers import plain_number
from mazorca.operators.columns import with_columns_no_pushdown, zero_fill
from mazorca.sources.landing import (
    EXPORT_FILE_COLUMNS,
    EXPORT_LAYOUT,
    Source,
    read_input,
)
from mazorca.sources.semicolon_files import SemicolonFiles

WEIGHT, VALUE = "peso_t_miles", "fob_usd_miles"

_RAW_COLUMN_BY_MEASURE = {WEIGHT: "peso", VALUE: "fob"}


def export_facts(
    records: DataFrame, measures: Sequence[str] = (WEIGHT, VALUE)
) -> DataFrame:
    """Parse raw records: blank ids and measures become 0, and malformed measures become null.

    Records are not filtered or deduplicated. Parsing dominates the cost of a scan, so jobs can
    request only the measures they need.
    """
    filled = zero_fill(records, EXPORT_FILE_COLUMNS)
    renamed = filled.withColumnsRenamed(
        {_RAW_COLUMN_BY_MEASURE[name]: name for name in measures}
    )
    parsed = with_columns_no_pushdown(
        renamed, **{name: plain_number(name) for name in measures}
    )
    return parsed.drop(*_RAW_COLUMN_BY_MEASURE.values())


def with_unit_value(facts: DataFrame) -> DataFrame:
    """Filter to facts with positive weight and value, and add ``unit_value`` per tonne."""
    valid_facts = facts.filter(f"{WEIGHT} > 0 AND {VALUE} > 0")
    return valid_facts.withColumn("unit_value", expr(f"{VALUE} / {WEIGHT}"))


def read_export_facts(
    spark: SparkSession, source: Source, measures: Sequence[str] = (WEIGHT, VALUE)
) -> DataFrame:
    """Read all export records from a source and apply ``export_facts``."""
    return export_facts(read_input(spark, source, "export_rows"), measures)


def scan_export_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read export files without filling blanks, counting each record's malformed measures."""
    records = SemicolonFiles(spark, paths, EXPORT_LAYOUT).records()
    parsed = records.withColumns(
        {
            **{name: plain_number(name) for name in _RAW_COLUMN_BY_MEASURE.values()},
            "n_filled": expr("if(peso != '', 1, 0) + if(fob != '', 1, 0)"),
        }
    )
    return parsed.selectExpr(
        *EXPORT_FILE_COLUMNS,
        "n_filled - int(peso IS NOT NULL) - int(fob IS NOT NULL) AS n_malformed",
    )
