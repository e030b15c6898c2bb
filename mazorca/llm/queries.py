"""Queries that run each operator on a full corpus table with its production parameters.

A corpus folder contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as
``<name>.parquet``. Texts and arrays are reported as SHA-256 digests, so that results are cheap to
store and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
    zeroifnull,
)

from mazorca.llm.byte_bpe import ByteBpe, encode_and_decode
from mazorca.llm.decontamination import find_benchmark_overlap
from mazorca.llm.factorization import FactorizationMachine
from mazorca.llm.licence_catalogue import build_default_catalogue
from mazorca.llm.licences import scan_licences
from mazorca.llm.quality import judge_quality
from mazorca.llm.sharding import assign_shards
from mazorca.llm.simhash import near_duplicate_groups
from mazorca.llm.substrings import remove_repeated_passages
from mazorca.llm.tables import read_documents, read_table
from mazorca.llm.token_counts import count_tokens
from mazorca.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from mazorca.llm.url_filter import ALLOW, BLOCK, judge_urls
from mazorca.llm.words import WHITE_SPACE_CHARS
from mazorca.operators.columns import create_literal_table

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"

# URL filter rules applied to pages, as (host, path, verdict).
URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]

# Hold out the labels of 20% of the documents to evaluate the scores.
_HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 = 0"


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's measures and quality result relative to its language and source."""
    measure_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = judge_quality(read_documents(spark, folder))
    reasons = array_join("outliers", ",").alias("outliers")
    return results.select("doc_id", *measure_cols, "base_failed", "kept", reasons)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier ones, and hash the rest."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(
            "text", rf"[\x09-\x0D][{WHITE_SPACE_CHARS}]*| [{WHITE_SPACE_CHARS}]+", " "
        )
    )
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def token_counts(
    spark: SparkSession,
    folder: str,
    tokenizer_file: str = COUNTING_TOKENIZER,
    limit: int = 512,
) -> DataFrame:
    """Return byte and token counts per document, flagging those over context length ``limit``."""
    counted = count_tokens(read_documents(spark, folder), tokenizer_file)
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counted.select(
        "doc_id", _text_byte_length().alias("n_bytes"), "n_tokens", over_limit
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and report the matched items."""
    benchmark = read_table(spark, folder, "benchmark")
    return find_benchmark_overlap(read_documents(spark, folder), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _hash_string_array(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        expr("n_hit > 0 AS contaminated"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored = score_toxicity(
        read_documents(spark, folder), train_toxicity_model(spark, folder)
    )
    return scored.selectExpr(
        "doc_id",
        f"{_HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"int(score >= {THRESHOLD}) AS predicted",
    )


def shard_assignment(spark: SparkSession, folder: str, n_shards: int = 40) -> DataFrame:
    """Return each document's shard, slot, record size and checksum.

    A record is the text plus a 16-byte header. ``law`` indicates that shards are balanced by row
    count. Changing the shard count reassigns all rows, so ``grown_shard`` (the assignment after
    adding one shard) is null.
    """
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        (_text_byte_length() + 16).alias("size"),
        zeroifnull(crc32("text")).alias("text_crc32"),
    )
    return assign_shards(records, n_shards).selectExpr(
        *records.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def licence_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the common licences each document matches by full text or notice, comma-separated."""
    return scan_licences(
        read_documents(spark, folder), build_default_catalogue(spark)
    ).select(
        "doc_id",
        "canonical_sha256",
        size("licences").cast("long").alias("n_licences"),
        array_join("licences", ",").alias("licences"),
        "is_licence",
    )


def token_round_trip(
    spark: SparkSession, folder: str, ranks: str = ENCODING_RANKS
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded bytes."""
    encoded = encode_and_decode(read_documents(spark, folder), ByteBpe.from_file(ranks))
    return encoded.select("doc_id", *token_digest_columns())


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum ID in its cluster."""
    clusters = near_duplicate_groups(read_documents(spark, folder))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host and path, the rule applied, and the allow or block verdict."""
    rules = create_literal_table(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    results = judge_urls(read_table(spark, folder, "pages"), rules)
    return results.select("page_id", "host", "path", "rule", "verdict")


def train_toxicity_model(spark: SparkSession, folder: str) -> FactorizationMachine:
    """Train a toxicity model on the folder's labelled documents, excluding the holdout set."""
    labels = read_table(spark, folder, "labels").filter(f"NOT {_HOLDOUT_PREDICATE}")
    return fit_toxicity(read_table(spark, folder, "documents"), labels)


def token_digest_columns() -> list[Column]:
    """Derive ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` from ``encode_and_decode`` output."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        _hash_string_array(col("token_ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _hash_string_array(strings: Column) -> Column:
    return sha2(array_join(strings, ","), 256)


def _text_byte_length() -> Column:
    return zeroifnull(octet_length("text")).cast("long")
