"""Yearly exports by product, deduplicated to remove the double counting in the standard load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    when,
)

from mazorca.functions.numbers import sum_or_zero
from mazorca.functions.text import trim
from mazorca.quality.product_names import cluster_names
from mazorca.scratch import stage, staging_scope
from mazorca.sources.landing import Source, read_input
from mazorca.sources.product_sheets import DEFAULT_RULES, product_facts
from mazorca.storage.catalog import Database, open_database

CONSOLIDATED_TABLE = "consolidated_product_exports"

_MEASURES = ("peso_toneladas", "valor_fob_miles_usd")


def consolidate_product_exports(
    spark: SparkSession, source: Source, database: Database | str | None = None
) -> DataFrame:
    """Publish deduplicated export totals per canonical product name and year.

    For each sender and year, only the latest file containing a fact is used; facts from the other
    files are superseded. Duplicate lines in that file count once. Spelling variants are merged as
    in ``cluster_product_names``, and labelled categories take precedence over keyword rules.
    """
    files = read_input(spark, source, "product_files")
    with staging_scope(spark):
        grouped_facts = product_facts(files).groupBy(
            "file_id", "anio", "nombre_producto", *_MEASURES
        )
        deduped_facts = stage(grouped_facts.agg(count("*").alias("n_facts")))
        name_counts = deduped_facts.groupBy("nombre_producto").agg(
            F.sum("n_facts").alias("n_facts")
        )
        name_mapping = stage(
            cluster_names(name_counts).select("nombre_producto", "canonical_name")
        )

        flagged_facts = deduped_facts.join(
            _get_latest_files(deduped_facts, files), ["file_id", "anio"], "left"
        )
        is_latest = isnotnull("sender_id")
        by_product_year = flagged_facts.join(name_mapping, "nombre_producto").groupBy(
            "canonical_name", "anio"
        )
        totals = by_product_year.agg(
            count_if(is_latest).alias("n_kept"),
            F.sum(when(is_latest, col("n_facts") - 1).otherwise(0)).alias("n_repeated"),
            F.sum(when(is_latest, 0).otherwise(col("n_facts"))).alias("n_superseded"),
            count_distinct("sender_id").alias("n_senders"),
            *(
                sum_or_zero(when(is_latest, col(name))).alias(name)
                for name in _MEASURES
            ),
        )
        labelled_categories = _get_majority_categories(
            read_input(spark, source, "product_labels"), name_mapping
        )
        category = coalesce("categoria", DEFAULT_RULES.category_of("canonical_name"))
        result = totals.join(labelled_categories, "canonical_name", "left").select(
            *totals.columns[:2], category.alias("categoria"), *totals.columns[2:]
        )
        return open_database(spark, database).replace(CONSOLIDATED_TABLE, result)


def _get_latest_files(facts: DataFrame, files: DataFrame) -> DataFrame:
    file_metadata = files.select("file_id", "sender_id", "received_at")
    file_years = (
        facts.select("file_id", "anio").distinct().join(file_metadata, "file_id")
    )
    latest_file_id = expr("max(struct(received_at, file_id)).file_id AS file_id")
    return file_years.groupBy("sender_id", "anio").agg(latest_file_id)


def _get_majority_categories(labels: DataFrame, name_mapping: DataFrame) -> DataFrame:
    cleaned_labels = labels.withColumn(
        "nombre_producto", trim("nombre_producto")
    ).dropna()
    category_counts = (
        cleaned_labels.join(name_mapping, "nombre_producto")
        .groupBy("canonical_name", "categoria")
        .count()
    )
    most_common_category = expr("min(struct(-count, categoria)).categoria AS categoria")
    return category_counts.groupBy("canonical_name").agg(most_common_category)
