"""Tests for licence text canonicalization and matching. The copyright holders are fictional."""

from __future__ import annotations

import textwrap

from mazorca.llm.licence_catalogue import (
    LICENCE_TEXTS,
    build_default_catalogue,
    read_licence_catalogue,
)
from mazorca.llm.licences import canonicalize_text, scan_licences
from mazorca.llm.queries import licence_findings
from mazorca.operators.columns import create_literal_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import make_documents, read_texts

MIT = LICENCE_TEXTS["MIT"][0]
BSD = LICENCE_TEXTS["BSD-3-Clause"][0]

NOTICES = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
}


def collect_findings(spark, catalogue, *texts):
    findings = scan_licences(make_documents(spark, *texts), catalogue)
    return [row[2:] for row in collect_sorted_rows(findings)]


def test_canonicalize_text(spark):
    expected_by_text = {
        "The  LICENCE, v2.0 — “Ñu” & co\r\n": "thelicensev20ñuandco",
        "Copyright (c) 2031 Ana\n# © Bo\n * (C) 2031 Cy\r\nAll rights reserved.\r\nText": "text",
        "copyright notice\n(c) You must\n": "copyrightnoticecyoumust",
        "https://a.example sub-licence copyright\nowner": "httpaexamplesublicensecopyrightholder",
        None: "",
    }
    actual = make_documents(spark, *expected_by_text).select(
        "doc_id", canonicalize_text("text")
    )
    assert collect_sorted_rows(actual) == list(enumerate(expected_by_text.values()))


def test_detects_licence_regardless_of_formatting(spark):
    commented_mit = textwrap.indent(
        textwrap.fill(MIT.replace("sublicense", "sub-licence"), 40), " * "
    )
    bsd_variant = BSD.replace("COPYRIGHT\nHOLDER", "COPYRIGHT OWNER")
    texts = [
        f"MIT License\n\nCopyright (c) 2031 Ana Example\n\n{MIT}\n",
        f"/* Copyright 2030-2031 Example Ltd\n{commented_mit.upper()}\n */",
        f"Copyright <year> <owner>\nAll rights reserved.\n\n{bsd_variant}",
    ]
    expected = [(["MIT"], True), (["MIT"], True), (["BSD-3-Clause"], True)]
    assert collect_findings(spark, build_default_catalogue(spark), *texts) == expected


def test_modified_terms_and_incidental_mentions_do_not_match(spark):
    texts = [
        f"{MIT}\nThe Software shall not be sold.",
        MIT.replace("free of charge", "for a fee"),
        "It was never released under the MIT License.",
        "Copyright 2031 Ana Example",
        "",
        None,
    ]
    assert collect_findings(spark, build_default_catalogue(spark), *texts) == [
        ([], False)
    ] * len(texts)


def test_detects_line_and_paragraph_notices_in_long_document(scattered_spark):
    wrapped_notice = "// Licenced under the Apache\n// Licence, version 2.0\n//\n"
    text = (
        "words\n" * 50_000
        + f"\n{wrapped_notice}code\n# SPDX-License-Identifier: MIT\n" * 2
    )
    findings = collect_findings(
        scattered_spark, build_default_catalogue(scattered_spark), text
    )
    assert findings == [(["Apache-2.0", "MIT"], False)]


def test_file_based_catalogue_handles_duplicate_and_invalid_rows(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Do as\nyou please.")
    (tmp_path / "notes.md").write_text("Do as you please.")
    edge_cases = [
        ("Twin", "DO AS YOU PLEASE"),
        ("Twin", "do as you please"),
        (None, "x"),
        ("Void", "…"),
    ]
    extra_entries = create_literal_table(
        spark, [*edge_cases, ("Null", None)], "licence_id string, text string"
    )
    catalogue = read_licence_catalogue(spark, str(tmp_path)).union(extra_entries)
    findings = collect_findings(spark, catalogue, "do as you please!", "x", "")
    assert findings == [(["Own-1.0", "Twin"], True), ([], False), ([], False)]


def test_detects_all_sample_notices_without_false_positives(spark, sample_data):
    expected = [
        (
            doc_id,
            ",".join(
                sorted({NOTICES[line] for line in text.split("\n") if line in NOTICES})
            ),
        )
        for doc_id, text in sorted(read_texts(sample_data))
    ]
    assert any(licences for _, licences in expected)
    assert (
        collect_sorted_rows(
            licence_findings(spark, sample_data).select("doc_id", "licences")
        )
        == expected
    )
