"""Parse a column of delimited text into lines and cells.

Lines end with LF or CRLF. A cell fully enclosed in double quotes is unquoted on read, may contain
the separator, and escapes a quote as ``""``. Only ``split_records`` supports multiline cells.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    concat,
    contains,
    format_string,
    get,
    length,
    lit,
    named_struct,
    nullif,
    regexp_extract_all,
    replace,
    rlike,
    split,
    startswith,
    substr,
    transform,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep the regex engine from recursing on very long cells.
_QUOTED_CELL_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'


def strip_byte_order_mark(text: Column | str) -> Column:
    """Drop one leading byte order mark."""
    start = when(startswith(text, lit(BYTE_ORDER_MARK)), 2).otherwise(1)
    return substr(text, start)


def split_numbered_lines(
    text: Column | str, predicate: Callable[[Column], Column]
) -> Column:
    """Number all lines from 1 and return those matching ``predicate`` as ``(line_no, line)``."""

    def number_line(line: Column, index: Column) -> Column:
        line_no = index.cast("bigint") + 1
        return when(
            predicate(line), named_struct(lit("line_no"), line_no, lit("line"), line)
        )

    return array_compact(transform(split(text, r"\r?\n"), number_line))


def split_cells(line: Column | str, separator: str) -> Column:
    """Split a line into unquoted cells. Only lines containing a quote use the slower regex."""
    sep = _escape_separator(separator)
    cell_pattern = rf"{sep}({_QUOTED_CELL_PATTERN}(?={sep}|\z)|[^{sep}]*+)"
    raw_cells = regexp_extract_all(concat(lit(separator), line), lit(cell_pattern), 1)
    return when(contains(line, lit('"')), transform(raw_cells, _unquote)).otherwise(
        split(line, sep)
    )


def has_unclosed_quote(line: Column | str, separator: str) -> Column:
    """Return whether a line ends with an unterminated quoted cell."""
    sep = _escape_separator(separator)
    pattern = rf'\A(?:(?:{_QUOTED_CELL_PATTERN}|(?!")[^{sep}]*+){sep})*+"[^"]*+(?:""[^"]*+)*+\z'
    return contains(line, lit('"')) & rlike(line, lit(pattern))


def split_records(text: Column | str, separator: str) -> Column:
    """Split text on LF into non-empty records, preserving newlines inside quoted cells."""
    sep = _escape_separator(separator)
    cell_pattern = rf"(?:{_QUOTED_CELL_PATTERN}(?={sep}|\r?\n|\z))?+[^{sep}\n]*+"
    return regexp_extract_all(
        text, lit(rf"(?=[^\n])(?:{cell_pattern}{sep})*+{cell_pattern}"), 0
    )


def cell_at(cells: Column | str, index: Column | str | int) -> Column:
    """Return the cell at a zero-based index; null if it is empty or the index is out of range."""
    return nullif(get(cells, index), lit(""))


def quote_cell(text: Column, separator: str) -> Column:
    """Quote a cell where needed so that it round-trips through ``split_cells``."""
    quoted = format_string('"%s"', replace(text, lit('"'), lit('""')))
    return when(text.contains(separator) | text.rlike('["\r\n]'), quoted).otherwise(
        text
    )


def _escape_separator(separator: str) -> str:
    return separator if separator.isalnum() else "\\" + separator


def _unquote(cell: Column) -> Column:
    unquoted = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(rlike(cell, lit(rf"\A{_QUOTED_CELL_PATTERN}\z")), unquoted).otherwise(
        cell
    )
