"""Learn product categories from labelled names to handle accents and typos that keywords miss.

The classifier is naive Bayes over character 4-grams. The model is a table of counts, so a labelled
name can be held out by subtracting its own counts. This gives exact leave-one-out predictions from
a single fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode_outer,
    expr,
    format_string,
    lit,
    lower,
    regexp_extract_all,
    size,
)

from mazorca.functions.text import trim
from mazorca.operators.partitions import ensure_min_parallelism
from mazorca.scratch import stage
from mazorca.session import run_concurrently
from mazorca.sources.landing import Source, read_input
from mazorca.sources.product_sheets import DEFAULT_RULES, read_product_facts
from mazorca.storage.tables import Output, open_store

MODEL_TABLE = "category_model"

_GRAM_LENGTH = 4

# Pseudocount added to an n-gram's overall count when smoothing its per-category frequency with
# its overall frequency. This limits the influence of rare n-grams.
_PRIOR_COUNT = 20


def get_unanimous_labels(product_labels: DataFrame) -> DataFrame:
    """Return one ``reviewed_category`` per trimmed name, dropping names with conflicting labels."""
    by_name = product_labels.dropna().groupBy(
        trim("nombre_producto").alias("nombre_producto")
    )
    unanimous_label = expr("if(min(categoria) = max(categoria), min(categoria), NULL)")
    return by_name.agg(unanimous_label.alias("reviewed_category")).dropna()


def fit_category_model(labels: DataFrame) -> DataFrame:
    """Count names per n-gram and category as ``n``, with n-gram, category and overall totals."""
    counts = stage(
        _explode_ngrams(labels)
        .groupBy("gram", col("reviewed_category").alias("category"))
        .agg(count("*").alias("n"))
    )
    category_totals = stage(
        counts.groupBy("category").agg(F.sum("n").alias("n_category"))
    )
    return counts.join(category_totals, "category").withColumns(
        {
            "n_gram": F.sum("n").over(Window.partitionBy("gram")),
            "n_all": category_totals.select(F.sum("n_category")).scalar(),
        }
    )


def predict_categories(model: DataFrame, names: DataFrame) -> DataFrame:
    """Return ``predicted_category`` for each name that shares an n-gram with another labelled name.

    For names in the training set, ``reviewed_category`` must hold the label used in training.
    """
    matched_ngrams = _explode_ngrams(names).join(model, "gram")
    leave_one_out = matched_ngrams.selectExpr(
        "nombre_producto",
        "category",
        "int(reviewed_category IS NOT NULL) AS in_model",
        "int(reviewed_category <=> category) AS in_category",
        f"(n - in_category) / (n_gram - in_model + {_PRIOR_COUNT}) AS share_of_gram",
        "try_divide(n_category - in_category * n_own, n_all - in_model * n_own) AS prior",
    )
    # Sum fixed-point integers (scaled by 1e6) so that scores and ties do not depend on row order.
    score_sql = (
        "sum(bigint(1e6 * log1p(share_of_gram / prior))) + bigint(1e6 * ln(max(prior)))"
    )
    scores = (
        leave_one_out.filter("share_of_gram > 0")
        .groupBy("nombre_producto", "category")
        .agg(expr(f"{score_sql} AS score"))
    )
    return scores.groupBy("nombre_producto").agg(
        expr("max(struct(score, category)).category AS predicted_category")
    )


def learn_product_categories(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Return the keyword, reviewed and predicted category for every loaded product name.

    The model is saved as ``category_model``. Predictions never use a name's own label, and a name
    that shares no n-gram with another labelled name falls back to its keyword category.
    """
    labels = get_unanimous_labels(read_input(spark, source, "product_labels"))
    products = read_product_facts(spark, source).select("nombre_producto").distinct()
    names, model = run_concurrently(
        spark,
        lambda: stage(products.join(labels, "nombre_producto", "left")),
        lambda: open_store(spark, output).replace(
            MODEL_TABLE, fit_category_model(labels)
        ),
    )
    predictions = predict_categories(
        model, ensure_min_parallelism(names, "nombre_producto")
    )
    classified = names.join(predictions, "nombre_producto", "left")
    keyword_category = DEFAULT_RULES.category_of("nombre_producto")
    return classified.withColumn("keyword_category", keyword_category).selectExpr(
        "nombre_producto",
        "keyword_category",
        "reviewed_category",
        "coalesce(predicted_category, keyword_category) AS predicted_category",
    )


def _explode_ngrams(names: DataFrame) -> DataFrame:
    """Explode each space-padded name into distinct character n-grams, counted in ``n_own``."""
    padded = format_string(" %s ", lower("nombre_producto"))
    ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{_GRAM_LENGTH}}}))."), 1)
    ngram_df = names.withColumn("grams", array_distinct(ngrams)).withColumn(
        "n_own", size("grams")
    )
    return (
        ngram_df.withColumn("gram", explode_outer("grams"))
        .drop("grams")
        .dropna(subset="gram")
    )
