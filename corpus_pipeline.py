"""Tokenize a raw corpus after toxicity filtering, deduplication and benchmark decontamination.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory, which holds
the labels and the benchmark. All stages but the last preserve their input columns. See the
operators' docstrings for how nulls, duplicate rows and empty tables are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from mazorca.llm.byte_bpe import ByteBpe, encode_and_decode
from mazorca.llm.decontamination import drop_contaminated
from mazorca.llm.queries import (
    ENCODING_RANKS,
    token_digest_columns,
    train_toxicity_model,
)
from mazorca.llm.simhash import drop_near_duplicates
from mazorca.llm.substrings import without_repeated_passages
from mazorca.llm.tables import read_table, repartition_small_scan
from mazorca.llm.toxicity import drop_toxic
from mazorca.scratch import stage
from mazorca.session import build_session


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def filter_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (SimHash Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans found in an earlier document, and drop documents with no words left."""
    return without_repeated_passages(docs, window=50)


def filter_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, with a digest of the decoded text for verification."""
    encoded = encode_and_decode(docs, ByteBpe.from_file(ENCODING_RANKS))
    return encoded.select("doc_id", *token_digest_columns(), "token_ids")


STAGES = [
    ("toxicity", filter_toxic),
    ("simhash_near_dedup", filter_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", filter_contaminated),
    ("byte_bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each intermediate result."""
    (_, first_stage), *remaining_stages = STAGES
    docs = first_stage(
        spark, repartition_small_scan(read_table(spark, sf_dir, "documents")), sf_dir
    )
    for _, run_stage in remaining_stages:
        docs = run_stage(spark, repartition_small_scan(stage(docs)), sf_dir)
    return docs


def main() -> None:
    """Run the pipeline under ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
