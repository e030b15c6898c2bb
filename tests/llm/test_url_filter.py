"""Tests for URL rule precedence under both lookup strategies. All URLs are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from mazorca.llm.digest_array import DigestArray, serialize_digest_array
from mazorca.llm.queries import url_verdicts
from mazorca.llm.url_filter import judge_urls
from mazorca.operators.columns import create_literal_table
from tests.comparison import collect_sorted_rows

RULE_SCHEMA = "host string, path string, verdict string"
RULES = [
    *[("Bad.example", None, "block"), ("bad.example", "/docs", "allow")],
    *[("a.example", "/xy", "block"), ("b.a.example", "/", "allow")],
    *[("both.example", "/", verdict) for verdict in ("allow", "block", "allow")],
    *[(None, "/", "block"), ("", "", "block"), ("odd.exam", "ple/", "block")],
    *[("example", "", None), ("bad.example/docs", "", "block")],
]
EXPECTED_VERDICTS = {
    "http://bad.example": ("bad.example", "block"),
    "https://x.y.BAD.example/a?b": ("bad.example", "block"),
    "http://x.bad.example/docs2": ("bad.example/docs", "allow"),
    "http://notbad.example/": (None, "review"),
    "http://bad.example.test/": (None, "review"),
    "http://b.a.example/xy": ("b.a.example/", "allow"),
    "http://both.example/": ("both.example/", "block"),
    "http://odd.example/": (None, "review"),
    "bad.example": (None, "review"),
    None: (None, "review"),
}


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 0])
def test_longest_matching_rule_takes_precedence(spark, max_index_bytes):
    pages = create_literal_table(
        spark, enumerate(EXPECTED_VERDICTS), "page_id long, url string"
    )
    rules = create_literal_table(spark, RULES, RULE_SCHEMA)
    result = judge_urls(pages.union(pages), rules, "review", max_index_bytes)
    assert result.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    assert [row[4:] for row in collect_sorted_rows(result)] == [
        v for v in EXPECTED_VERDICTS.values() for _ in range(2)
    ]


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 0])
def test_many_overlapping_rules_match_brute_force(scattered_spark, max_index_bytes):
    rng = Random(0)

    def make_host_path():
        host = ".".join(rng.choices(["a", "b", "ab", "é", ""], k=rng.randint(2, 5)))
        return host, ("/" + "".join(rng.choices("x/😀", k=6)))[: rng.randint(0, 7)]

    rules = {make_host_path(): rng.choice(["allow", "block"]) for _ in range(400)}

    def match_longest_rule(host, path):
        matches = [
            (h, p)
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        longest = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        return ("".join(longest), rules[longest]) if longest else (None, "review")

    host_paths = [make_host_path() for _ in range(1000)]
    urls = (f"http://{host}{path}" for host, path in host_paths)
    pages = create_literal_table(
        scattered_spark, enumerate(urls), "page_id long, url string"
    )
    rules_df = create_literal_table(
        scattered_spark, [(*pair, v) for pair, v in rules.items()], RULE_SCHEMA
    )
    rows = collect_sorted_rows(judge_urls(pages, rules_df, "review", max_index_bytes))
    assert [row[2:] for row in rows] == [
        (*pair, *match_longest_rule(*pair)) for pair in host_paths
    ]
    assert {row[-1] for row in rows} == {"allow", "block", "review"}


def test_empty_rule_set_defaults_to_allow(spark):
    pages = create_literal_table(spark, [("http://a.example/b#c",)], "url string")
    result = judge_urls(pages, create_literal_table(spark, [], RULE_SCHEMA))
    assert collect_sorted_rows(result.drop("url")) == [
        ("a.example", "/b", None, "allow")
    ]


def test_digest_array_resolves_hash_collisions(tmp_path):
    table = pa.table({"key": [7, -2, 7, 7, 9], "string": ["a", "b", "c", "d", "e"]})
    (tmp_path / "index").write_bytes(serialize_digest_array(table))
    allocated_before = pa.total_allocated_bytes()
    index = DigestArray(str(tmp_path / "index"))
    assert pa.total_allocated_bytes() == allocated_before

    positions = index.find(np.array([7, 7, 7, -2, 9, 8, 10]), pa.array(list("daxbbee")))
    strings = [index.rows["string"][i].as_py() if i >= 0 else None for i in positions]
    assert strings == ["d", "a", None, "b", None, None, None]


def test_plan_has_single_lookup_no_shuffle_and_prunes_html(spark, sample_data, capsys):
    url_verdicts(spark, sample_data).explain()
    plan = capsys.readouterr().out
    assert plan.count("fitting_rules(") == 1 and "Exchange" not in plan
    assert "struct<page_id:bigint,url:string>" in plan
