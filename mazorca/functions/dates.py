"""Spanish month names, ISO weeks and month arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    date_add,
    lit,
    make_date,
    month,
    nullifzero,
    trunc,
    weekofyear,
    when,
)

from mazorca.functions.text import normalize_label

# Month names in calendar order.
MONTH_NAMES = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)

# Years outside this range are treated as typos. The range also caps every time series at 2,412
# months or 10,488 weeks, so a whole series safely fits in one window partition.
FIRST_YEAR, LAST_YEAR = 1900, 2100


def month_number(name: Column | str) -> Column:
    """Map a Spanish month name to 1-12, ignoring case and padding; null if unrecognized."""
    return nullifzero(
        array_position(lit(list(MONTH_NAMES)), normalize_label(name))
    ).cast("int")


def iso_week_start(year: Column, week: Column) -> Column:
    """Return the Monday of an ISO week, or null if the year or week is out of range."""
    # 4 January is always in the first ISO week of a year, and 28 December in the last.
    first_monday = trunc(make_date(year, lit(1), lit(4)), "week")
    last_week = weekofyear(make_date(year, lit(12), lit(28)))
    monday = when(week.between(1, last_week), date_add(first_monday, (week - 1) * 7))
    return when(year.between(FIRST_YEAR, LAST_YEAR), monday)


def month_of_week(week_start: Column | str) -> Column:
    """Return the first day of the month that contains the week's Thursday."""
    return trunc(date_add(week_start, 3), "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date_col) * 12 + month(date_col)
