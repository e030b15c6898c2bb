"""Cluster the spelling variants that split one product across multiple dimension rows."""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    expr,
    lower,
    monotonically_increasing_id,
    regexp_replace,
)

from mazorca.functions.text import WHITE_SPACE_CLASS
from mazorca.operators.components import connected_components
from mazorca.operators.partitions import get_task_count
from mazorca.operators.similarity import find_one_edit_edges
from mazorca.scratch import stage
from mazorca.sources.landing import Source
from mazorca.sources.product_sheets import read_product_facts


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, strip its accents and collapse each run of whitespace to one space."""
    # Spark has no built-in Unicode normalization.
    decompose = arrow_udf(lambda texts: pc.utf8_normalize(texts, "NFD"), "string")
    unaccented = regexp_replace(decompose(lower(name)), r"\p{M}", "")
    return regexp_replace(unaccented, f"{WHITE_SPACE_CLASS}+", " ")


def cluster_names(names: DataFrame) -> DataFrame:
    """Add ``canonical_name`` and ``cluster_size`` to distinct ``nombre_producto``, ``n_facts``.

    Clusters are the connected components of normalized names linked by an edit distance of 1.
    The canonical name is the one with the most facts; ties go to the first in code point order.
    """
    normalized = stage(
        names.withColumns(
            {
                "form": normalize_name("nombre_producto"),
                "name_id": monotonically_increasing_id(),
            }
        )
    )
    nodes = normalized.groupBy("form").agg(F.min("name_id").alias("node"))
    # Each name explodes into a row per character, so repartition even small inputs over all cores.
    edges = find_one_edit_edges(
        nodes.repartition(get_task_count(normalized), "node"), "node", "form"
    )
    cluster_lookup = nodes.join(connected_components(edges), "node", "left").selectExpr(
        "form", "coalesce(component, node) AS cluster"
    )
    members = stage(
        normalized.join(cluster_lookup, "form").select(*names.columns, "cluster")
    )
    clusters = members.groupBy("cluster").agg(
        expr(
            "min(struct(-n_facts, nombre_producto)).nombre_producto AS canonical_name"
        ),
        count("*").alias("cluster_size"),
    )
    return members.join(clusters, "cluster").drop("cluster")


def cluster_product_names(spark: SparkSession, source: Source) -> DataFrame:
    """Map each loaded product name to the canonical name among its spelling variants."""
    facts = read_product_facts(spark, source)
    return cluster_names(
        facts.groupBy("nombre_producto").agg(count("*").alias("n_facts"))
    )
