"""Parse and format spreadsheet numbers. Invalid input returns null instead of raising an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, replace, rlike, when

from mazorca.functions.text import WHITE_SPACE_CLASS, trim

# Validate the format first, because the cast would also accept "12d", "nan" and "0x1p3".
_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++[.,]?+[0-9]*+|[.,][0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_INTEGER_PATTERN = r"[+-]?+[0-9]++"

# Fast path: nearly all cells have this format, which needs no trimming and cannot overflow.
_SIMPLE_NUMBER_PATTERN = r"\A[0-9]{1,300}+[.,]?+[0-9]*+\z"


def plain_number(text: Column | str) -> Column:
    """Parse a number with a decimal comma or point and no digit grouping: ``12,5`` or ``12.5``."""
    normalized = replace(text, lit(","), lit("."))
    return when(
        rlike(text, lit(_SIMPLE_NUMBER_PATTERN)), normalized.try_cast("double")
    ).when(
        _matches_with_padding(text, _NUMBER_PATTERN),
        finite_or_null(trim(normalized).try_cast("double")),
    )


def grouped_number(text: Column | str, thousands_mark: str = ".") -> Column:
    """Parse a number, ignoring thousands separators in any position: ``1.234,5`` is 1234.5."""
    return plain_number(replace(text, lit(thousands_mark)))


def whole_number(text: Column | str, data_type: str = "int") -> Column:
    """Parse an optionally signed integer; null if it is invalid or overflows ``data_type``."""
    return when(
        _matches_with_padding(text, _INTEGER_PATTERN), trim(text).try_cast(data_type)
    )


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity leaves finite values unchanged and returns NaN otherwise. Unlike a
    # comparison inside `when`, it evaluates `number` only once.
    return nanvl(number % math.inf, lit(None))


def format_decimal_comma(number: Column | str) -> Column:
    """Format a double so it round-trips exactly through ``plain_number`` and ``grouped_number``."""
    column = col(number) if isinstance(number, str) else number
    return replace(column.cast("string"), lit("."), lit(","))


def sum_or_zero(number: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(number), lit(0.0))


def _matches_with_padding(text: Column | str, pattern: str) -> Column:
    return rlike(text, lit(rf"\A{WHITE_SPACE_CLASS}*+{pattern}{WHITE_SPACE_CLASS}*+\z"))
