"""Calendar dimension for export periods.

The loaded period dimension has no year, and its IDs are not in chronological order. All monthly
and yearly reports take their dates from this calendar instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from mazorca.functions.dates import FIRST_YEAR, LAST_YEAR, month_number
from mazorca.sources.exports import VALUE, WEIGHT, read_export_facts
from mazorca.sources.landing import Source, read_input
from mazorca.storage.tables import Output, open_store


def build_calendar(period_list: DataFrame) -> DataFrame:
    """Return one row per period ID with a valid month and year, keeping the earliest duplicate."""
    valid_periods = period_list.withColumn("month_no", month_number("mes")).filter(
        f"id_periodo != 0 AND anio BETWEEN {FIRST_YEAR} AND {LAST_YEAR} AND month_no IS NOT NULL"
    )
    earliest_month = expr("min(make_date(anio, month_no, 1)) AS month_start")
    months = valid_periods.groupBy("id_periodo").agg(earliest_month)
    return months.selectExpr(
        "*",
        "year(month_start) AS anio",
        "quarter(month_start) AS quarter_no",
        "month(month_start) AS month_no",
    )


def read_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Read the source's period list and apply ``build_calendar``."""
    return build_calendar(read_input(spark, source, "period_list"))


def read_dated_facts(
    spark: SparkSession, source: Source, measures: Sequence[str] = (WEIGHT, VALUE)
) -> DataFrame:
    """Read the export facts and inner join them to the calendar on period ID."""
    facts = read_export_facts(spark, source, measures)
    return facts.join(read_calendar(spark, source), "id_periodo")


def read_all_facts_with_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Left join all export facts to the calendar. Unmatched facts get year and quarter 0."""
    facts = read_export_facts(spark, source)
    joined = facts.join(read_calendar(spark, source), "id_periodo", "left")
    return joined.fillna(0, ["anio", "quarter_no"])


def period_calendar(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write the calendar to the ``dim_calendario`` table and return it."""
    return open_store(spark, output).replace(
        "dim_calendario", read_calendar(spark, source)
    )
