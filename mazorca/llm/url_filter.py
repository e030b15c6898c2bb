"""Allow or block URLs using host and path rules.

Rules are indexed as sorted arrays of xxHash64 keys. Each node downloads and memory-maps the arrays
once, and URLs are looked up in batches by binary search. The first array maps each domain that has
rules to the lengths of its rule paths. The second is probed only for path prefixes of those
lengths, so rules for other hosts add no lookups. The pages are not shuffled.
"""

from __future__ import annotations

import posixpath
import string
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    least,
    lit,
    octet_length,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    xxhash64,
)
from xxhash import xxh64_intdigest

from mazorca.llm.digest_array import DigestArray, serialize_digest_array
from mazorca.llm.ragged import to_list_array
from mazorca.llm.tasks import make_batched_udf, write_shared_file
from mazorca.scratch import stage

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_BYTES_PER_RULE = 48
_DOMAINS_PER_BATCH = 1 << 13

# The seed of Spark's xxhash64, so that keys are the same in the JVM and in Python.
_SEED = 42


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_index_bytes: int = 256 << 20,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best matching ``rule`` and a ``verdict``.

    The host follows the first ``://``, with A-Z lowercased, and the path ends at ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path; a null path matches any path. The
    longest rule takes precedence, with ties broken by the longer host. If no rule matches, ``rule``
    is null and the verdict is ``default``. For rules with the same host and path, block overrides
    allow. Rules with no host, an unknown verdict or a non-empty path that does not start with ``/``
    are ignored.

    If the rule index would exceed ``max_index_bytes``, a join is used instead of distributing the
    index to every node.
    """
    entries = stage(_build_rule_entries(rules))
    entry_bytes = octet_length("host") + octet_length("string") + _BYTES_PER_RULE
    index_bytes, max_labels = entries.agg(
        F.sum(entry_bytes), F.max(_count_host_labels())
    ).first()
    verdicts = entries.select("string", "verdict")
    hosts = entries.groupBy(col("host").alias("string")).agg(
        collect_set("path_length").alias("path_lengths")
    )

    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _lower_ascii(host), "path": path})
    domains = _domain_suffixes(max_labels or 1)
    if (index_bytes or 0) <= max_index_bytes:
        return _with_verdict(
            parsed, _find_matching_rules(hosts, verdicts, domains), default
        )

    url_keys = parsed.select(struct("host", "path").alias("place")).distinct()
    with_domains = url_keys.select("*", "place.*").withColumn(
        "string", explode(domains)
    )
    with_lengths = with_domains.join(hosts, "string").withColumn(
        "n", explode("path_lengths")
    )
    candidates = with_lengths.filter("n <= length(path)").selectExpr(
        "place", "string || left(path, n) AS string"
    )
    matching_rules = collect_list(struct("string", "verdict")).alias("fitting")
    matches = candidates.join(verdicts, "string").groupBy("place").agg(matching_rules)
    joined = parsed.join(matches, struct("host", "path") == matches["place"], "left")
    return _with_verdict(joined, matches["fitting"], default).drop(
        matches["place"], matches["fitting"]
    )


def _build_rule_entries(rules: DataFrame) -> DataFrame:
    normalized = rules.select(
        _lower_ascii(col("host")).alias("host"),
        expr("coalesce(path, '') AS path"),
        "verdict",
    )
    valid_rules = normalized.filter(
        "host != '' AND NOT contains(host, '/') AND left(path, 1) IN ('', '/')"
    )
    grouped = valid_rules.filter(col("verdict").isin(ALLOW, BLOCK)).groupBy(
        "host", expr("host || path AS string"), expr("length(path) AS path_length")
    )
    return grouped.agg(F.max("verdict").alias("verdict"))


def _count_host_labels() -> Column:
    return size(split("host", r"\."))


def _domain_suffixes(max_labels: int) -> Column:
    """Return the host and its parent domains, keeping those with at most ``max_labels`` labels."""
    counts = sequence(lit(1), least(_count_host_labels(), lit(max_labels)))
    return transform(
        counts, lambda n: call_function("substring_index", "host", lit("."), -n)
    )


def _find_matching_rules(
    hosts: DataFrame, verdicts: DataFrame, domains: Column
) -> Column:
    """Return the ``string`` and ``verdict`` of every rule that matches a URL."""
    index_files = [_distribute_digest_array(table) for table in (hosts, verdicts)]

    def match_rules(urls: pa.Array) -> pa.Array:
        return _look_up_rules(
            urls, *(DigestArray(SparkFiles.get(name)) for name in index_files)
        )

    def build_probe(domain: Column) -> Column:
        return struct(xxhash64(domain).alias("key"), domain.alias("domain"), "path")

    result_type = "array<struct<string: string, verdict: string>>"
    match_udf = make_batched_udf(
        hosts.sparkSession, match_rules, result_type, _DOMAINS_PER_BATCH
    )
    return match_udf(transform(domains, build_probe))


def _distribute_digest_array(table: DataFrame) -> str:
    keyed = table.select(xxhash64("string").alias("key"), "*")
    path = write_shared_file(
        table.sparkSession, serialize_digest_array(keyed.toArrow()), ".arrow"
    )
    table.sparkSession.sparkContext.addFile(path)
    return posixpath.basename(path)


def _look_up_rules(
    urls: pa.ListArray, hosts: DigestArray, verdicts: DigestArray
) -> pa.ListArray:
    probes = urls.flatten()
    host_rows = hosts.find(probes.field("key").to_numpy(), probes.field("domain"))
    host_hits = np.flatnonzero(host_rows >= 0)
    columns = [probes.field(name).take(host_hits) for name in ("domain", "path")]
    columns.append(hosts.rows["path_lengths"].take(host_rows[host_hits]))
    candidates = [
        [(domain + path[:length]).encode() for length in lengths if length <= len(path)]
        for domain, path, lengths in zip(*map(np.asarray, columns), strict=True)
    ]

    prefixes = list(chain.from_iterable(candidates))
    keys = np.fromiter(
        map(xxh64_intdigest, prefixes, repeat(_SEED)), np.uint64, len(prefixes)
    )
    rule_rows = verdicts.find(keys.view(np.int64), pa.array(prefixes, pa.string()))
    matches = verdicts.rows.select(["string", "verdict"]).take(
        rule_rows[rule_rows >= 0]
    )

    probe_to_url = np.repeat(np.arange(len(urls)), urls.value_lengths().to_numpy())
    url_indices = np.repeat(
        probe_to_url[host_hits], np.fromiter(map(len, candidates), np.int64)
    )
    return to_list_array(
        matches.to_struct_array(),
        np.bincount(url_indices[rule_rows >= 0], minlength=len(urls)),
    )


def _with_verdict(pages: DataFrame, matching_rules: Column, default: str) -> DataFrame:
    def build_sort_key(rule: Column) -> Column:
        host = substring_index(rule["string"], "/", 1)
        return struct(F.length(rule["string"]), F.length(host), rule.alias("rule"))

    best_match = array_max(transform(matching_rules, build_sort_key))["rule"]
    verdict = coalesce(best_match["verdict"], lit(default))
    return pages.withColumns({"rule": best_match["string"], "verdict": verdict})


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
