"""Helpers for reading corpus tables and identifying their rows by key."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

from mazorca.filesystem import FileSystem
from mazorca.operators.joins import broadcast_if_small
from mazorca.scratch import stage_with_count
from mazorca.session import tune_session

_SMALL_BYTES_PER_CORE = 8 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``folder``."""
    tune_session(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it consists of a few small files."""
    return repartition_small_scan(read_table(spark, folder, "documents"))


def repartition_small_scan(docs: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores. Larger scans are left unchanged."""
    spark = docs.sparkSession
    files = docs.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < cores:
        return docs
    total_bytes = sum(
        FileSystem(spark, path).size(path) for path in map(unquote, files)
    )
    return (
        docs.repartition(cores, "doc_id")
        if total_bytes <= cores * _SMALL_BYTES_PER_CORE
        else docs
    )


def row_key(docs: DataFrame) -> Column:
    """Build a composite key of id and text hash, usable even when ids are null or duplicated."""
    return struct(
        docs["doc_id"].alias("doc_id"), xxhash64(docs["text"]).alias("text_hash")
    )


def drop_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the documents whose ``row_key`` appears in the ``key`` column of ``keys``.

    The texts are not shuffled if ``keys`` is small enough to broadcast.
    """
    keys = broadcast_if_small(*stage_with_count(keys.select("key")))
    return docs.join(keys, row_key(docs) == keys["key"], "left_anti")
