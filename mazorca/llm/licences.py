"""Detect licences by the hash of their canonicalized text.

Copies of a licence differ in case, line wrapping, comment markers, the copyright line, and British
or American spelling. Canonicalization removes those differences, so a hash join on SHA-256 finds
them. Each document is looked up in full, as is each paragraph and line, where notices usually
appear. Matching is exact: one different word prevents a match, so mere mentions are not detected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_set,
    concat_ws,
    explode,
    expr,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    sort_array,
)

from mazorca.llm.tables import row_key
from mazorca.operators.joins import broadcast_if_small
from mazorca.scratch import stage, stage_with_count

# Substring replacements that map spelling variants to a canonical spelling.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# Match a copyright line and an optional "all rights reserved" line below it. A wrapped line that
# happens to start with "copyright notice", or a clause such as "(c) You must", does not match.
_PUNCTUATION_PATTERN = r"[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_MARKER_PATTERN = (
    r"(?:©|copyright[ \t:]*+(?:©|\(c\)|[0-9<\[{])|\(c\)[ \t]*+(?:[0-9]{4}|copyright))"
)
_COPYRIGHT_LINE_PATTERN = rf"\n{_PUNCTUATION_PATTERN}{_COPYRIGHT_MARKER_PATTERN}[^\n]*+(?:\n{_PUNCTUATION_PATTERN}all rights reserved{_PUNCTUATION_PATTERN}(?=\n))?"


def scan_licences(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``canonical_sha256`` and the detected licences for each document.

    ``catalogue`` must have ``licence_id`` and ``text`` columns; see ``licence_catalogue``.
    ``licences`` holds the sorted ids that match the document or any of its paragraphs or lines.
    ``is_licence`` is true if the entire document matches. Null text is treated as empty, and empty
    text never matches. Catalogue rows with a null in either column are ignored; one text may map to
    several ids.
    """
    entries = catalogue.select("licence_id", canonicalize_text("text").alias("form"))
    by_digest = entries.filter("form != '' AND licence_id IS NOT NULL").groupBy(
        sha2("form", 256).alias("digest")
    )
    lookup = broadcast_if_small(
        *stage_with_count(by_digest.agg(collect_set("licence_id").alias("ids")))
    )

    canonical = docs.select(
        row_key(docs).alias("key"), _canonicalize_lines(docs["text"]).alias("lines")
    )
    units = canonical.selectExpr(
        "key",
        r"""posexplode(array_union(
                array(replace(lines, '\n', '')),
                array_union(split(replace(replace(lines, '\n\n', ' '), '\n', ''), ' '),
                            split(lines, '\n')))) AS (unit, form)""",
    )
    hashed = units.select(
        "key", expr("unit = 0 AS whole"), sha2("form", 256).alias("digest")
    )
    joined = stage(
        hashed.join(lookup, "digest", "left").filter("whole OR ids IS NOT NULL")
    )

    matches = joined.select("key", explode("ids").alias("id"))
    doc_licences = matches.groupBy("key").agg(
        sort_array(collect_set("id")).alias("licences")
    )
    documents = joined.filter("whole").join(doc_licences, "key", "left")
    return documents.selectExpr(
        "key.doc_id",
        "digest AS canonical_sha256",
        "coalesce(licences, array()) AS licences",
        "ids IS NOT NULL AS is_licence",
    )


def canonicalize_text(text: Column | str) -> Column:
    """Lower-case text, strip copyright lines, normalize spelling and keep only alphanumerics."""
    return replace(_canonicalize_lines(text), lit("\n"))


def _canonicalize_lines(text: Column | str) -> Column:
    padded = concat_ws("\n", lit(""), lower(text), lit(""))
    without_copyright = regexp_replace(padded, _COPYRIGHT_LINE_PATTERN, "\n")
    normalized = reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        without_copyright,
    )
    return regexp_replace(replace(normalized, lit(" ")), r"[^a-z\n\p{L}\p{N}]+", "")
