"""Tests for column expressions on numbers, text, delimited cells and dates."""

from __future__ import annotations

import sys
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_join, col, struct, transform

from mazorca.functions import dates, delimited, numbers, text
from mazorca.operators.columns import create_literal_table
from mazorca.sources.product_sheets import DEFAULT_RULES
from tests.inputs import BOM, NO_BREAK

few_examples = settings(max_examples=10, deadline=None, database=None)


def evaluate(spark, build_expr, values, data_type="string"):
    df = create_literal_table(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [result for (result,) in df.select(build_expr(col("value"))).collect()]


@pytest.mark.parametrize(
    ("cell", "plain", "grouped", "whole"),
    [
        ("12,5", 12.5, 12.5, None),
        ("1.5", 1.5, 15.0, None),
        ("1.234,5", None, 1234.5, None),
        (f"\t-7{NO_BREAK}", -7.0, -7.0, -7),
        ("+,5E+03", 500.0, 500.0, None),
        ("2147483648", 2147483648.0, 2147483648.0, None),
        *(
            (invalid, None, None, None)
            for invalid in (None, "", " ", "nan", "inf", "12d", "1e999", ".")
        ),
    ],
)
def test_parses_number_formats(spark, cell, plain, grouped, whole):
    parsers = (numbers.plain_number, numbers.grouped_number, numbers.whole_number)
    (actual,) = evaluate(
        spark, lambda value: struct(*(parse(value) for parse in parsers)), [cell]
    )
    assert tuple(actual) == (plain, grouped, whole)


def test_supports_comma_as_thousands_separator(spark):
    assert evaluate(
        spark, lambda cell: numbers.grouped_number(cell, ","), ["1,234.5"]
    ) == [1234.5]


@few_examples
@given(values=st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=20))
def test_formatted_numbers_round_trip(spark, values):
    def round_trip(value):
        return numbers.grouped_number(numbers.format_decimal_comma(value))

    assert evaluate(spark, round_trip, values, "double") == values


@few_examples
@given(lines=st.lists(st.lists(st.text('ab;" \t'), min_size=1), min_size=20))
def test_quoted_cells_round_trip(spark, lines):
    def round_trip(cells):
        quoted = transform(cells, lambda cell: delimited.quote_cell(cell, ";"))
        return delimited.split_cells(array_join(quoted, ";"), ";")

    assert evaluate(spark, round_trip, lines, "array<string>") == lines


def test_split_cells_keeps_long_quoted_cell_intact(spark):
    line = '"' + 'a;""' * 200_000 + '";b'
    (cells,) = evaluate(spark, lambda value: delimited.split_cells(value, ";"), [line])
    assert cells == ['a;"' * 200_000, "b"]


def test_splits_on_lf_or_crlf_and_preserves_line_numbers(spark):
    def split_lines(value):
        return delimited.split_numbered_lines(
            delimited.strip_byte_order_mark(value), lambda x: x != ""
        )

    (actual,) = evaluate(spark, split_lines, [BOM + "a\r\n\nb\rc\nd"])
    assert actual == [(1, "a"), (3, "b\rc"), (4, "d")]


def test_trim_removes_only_unicode_whitespace(spark):
    # str.isspace() also matches four control characters that are not Unicode whitespace.
    characters = map(chr, range(sys.maxunicode))
    whitespace = [c for c in characters if c.isspace() and not "\x1c" <= c <= "\x1f"]
    non_whitespace = ["\x1c", "\N{ZERO WIDTH SPACE}", BOM, "à"]
    assert set(evaluate(spark, text.trim, [f"{c}a b{c}" for c in whitespace])) == {
        "a b"
    }
    assert evaluate(spark, text.trim, non_whitespace) == non_whitespace


def test_normalise_header_changes_only_case_spaces_and_acute_accents(spark):
    actual = evaluate(
        spark, text.normalise_header, [" Cacao GRÁDO  1 ", "Año", "Agüero"]
    )
    assert actual == ["cacao_grado__1", "año", "agüero"]


def test_category_uses_first_matching_rule_and_is_accent_sensitive(spark):
    names = ["Banano con CACAO", "Café verde", "Cafetera", "Coliflor", "Palmarosa"]
    actual = evaluate(spark, DEFAULT_RULES.category_of, names)
    assert actual == ["Cacao", "Otros", "Café", "Flores", "Aceite de Palma"]


def test_prefixed_keys_are_zero_padded_without_truncation(spark):
    actual = evaluate(
        spark, lambda number: text.format_prefixed_key("P", number), [7, 1000], "bigint"
    )
    assert actual == ["P007", "P1000"]


def test_iso_week_start_matches_python_for_every_year(spark):
    def expected_week_start(year, week):
        has_week = 1 <= week <= date(year, 12, 28).isocalendar().week
        return (
            date.fromisocalendar(year, week, 1)
            if has_week and 1900 <= year <= 2100
            else None
        )

    weeks = [
        (year, week) for year in range(1899, 2102) for week in (0, 1, 27, 52, 53, 54)
    ]
    pair_type = "array<int>"
    actual = evaluate(
        spark, lambda pair: dates.iso_week_start(pair[0], pair[1]), weeks, pair_type
    )
    assert actual == [expected_week_start(*week) for week in weeks]
