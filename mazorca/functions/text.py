"""Text helpers for trimming, header normalization, keyword categorization and prefixed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    contains,
    format_string,
    lit,
    regexp_replace,
    translate,
    when,
)

# The characters with the Unicode White_Space property, and the same set as a regex class.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE_CLASS = r"\p{IsWhite_Space}"


def trim(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only strips ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a manually entered label for comparison, preserving accents."""
    return F.lower(trim(text))


def normalise_header(name: Column | str) -> Column:
    """Turn `` Cacao Grádo 1`` into ``cacao_grado_1``; ``ñ`` and ``ü`` stay as they are."""
    return translate(normalize_label(name), " áéíóú", "_aeiou")


def flatten_header(upper: Column, lower: Column) -> Column:
    """Flatten a two-row header: ``2024`` above ``Peso (t)`` becomes ``2024_Peso_t``."""
    return translate(concat(upper, lit("_"), lower), " ()", "_")


def keyword_category(
    name: Column | str, rules: Sequence[tuple[str, str]], default: str
) -> Column:
    """Return the category of the first ``(keyword, category)`` match in the lowercased name."""
    lower_name = F.lower(name)
    matches = [
        when(contains(lower_name, lit(word)), category) for word, category in rules
    ]
    return coalesce(*matches, lit(default))


def format_prefixed_key(prefix: str, number: Column | str) -> Column:
    """Format a key zero-padded to at least three digits, such as ``P007`` or ``P1234``."""
    return format_string("%s%03d", lit(prefix), number)


def extract_key_number(key: str) -> Column:
    """Extract the number from a ``format_prefixed_key`` result or a plain numeric key."""
    return regexp_replace(col(key).cast("string"), "^[A-Z]+", "").cast("bigint")
