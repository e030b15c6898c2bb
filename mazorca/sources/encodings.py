"""Report the character encodings of product files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mazorca.sources.decoding import with_decoded_text
from mazorca.sources.landing import Source, read_input


def detect_file_encodings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product file's encoding and its length in bytes and characters."""
    return with_decoded_text(read_input(spark, source, "product_files")).selectExpr(
        "file_id",
        "encoding",
        "used_bom",
        "bigint(length(file_bytes)) AS n_bytes",
        "bigint(length(text)) AS n_chars",
    )
