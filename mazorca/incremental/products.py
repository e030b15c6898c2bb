"""Load the products star schema incrementally, preserving existing surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from mazorca.incremental.batches import apply_labelled, apply_unseen
from mazorca.incremental.stars import append_star
from mazorca.operators.columns import create_literal_table
from mazorca.plans import model
from mazorca.plans.stars import (
    build_numbered_product_facts,
    build_star_from_product_facts,
)
from mazorca.session import run_concurrently
from mazorca.sources.landing import Source, read_deliveries
from mazorca.sources.product_sheets import DEFAULT_RULES, ProductRules
from mazorca.storage.ledger import Ledger
from mazorca.storage.tables import Draft, Output, TableStore, open_store

PRODUCTS = model.DIM_PRODUCT.name
FACTS = model.FACT_PRODUCTS.name
ORIGINS = model.PRODUCT_LINEAGE_TABLE

_LAST_LOAD_TABLE = "_last_product_load"


def add_product_files(
    draft: Draft, files: DataFrame, rules: ProductRules = DEFAULT_RULES
) -> None:
    """Append the new products and all facts from ``files`` under the next load number.

    This writes to the warehouse tables, so it can also extend the result of a full load.
    """
    spark = files.sparkSession
    facts = build_numbered_product_facts(files, rules)
    id_offset = draft.read(FACTS).count() if draft.has(FACTS) else 0
    load_no = (
        draft.read(_LAST_LOAD_TABLE).first()[0] + 1
        if draft.has(_LAST_LOAD_TABLE)
        else 1
    )
    lineage = facts.selectExpr(
        f"id_exportacion + {id_offset} AS id_exportacion",
        "file_id",
        "line_no",
        f"{load_no} load_no",
    )
    run_concurrently(
        spark,
        lambda: append_star(
            draft, build_star_from_product_facts(facts, rules), compact=True
        ),
        lambda: draft.append_compactly(ORIGINS, lineage),
        lambda: draft.replace(
            _LAST_LOAD_TABLE, create_literal_table(spark, [(load_no,)], "load_no int")
        ),
    )


def apply_product_files(
    store: TableStore, files: DataFrame, label: str, rules: ProductRules = DEFAULT_RULES
) -> None:
    """Apply ``add_product_files`` exactly once per batch label."""
    apply_labelled(store, partial(add_product_files, rules=rules), files, label)


def extend_product_dimension(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    cutoffs: Sequence[date] = (date(2025, 1, 1),),
) -> DataFrame:
    """Load unprocessed product files into ``output`` and return the product dimension.

    The first run splits the files into batches at ``cutoffs``. Each product row includes the load
    number that introduced it (0 for a full load) and its fact count.
    """
    store = open_store(spark, output)
    files = read_deliveries(spark, source, "product_files")
    apply_unseen(store, Ledger(FACTS), add_product_files, files, cutoffs)
    fact_counts = (
        store.read(FACTS)
        .groupBy("producto_id")
        .agg(
            F.min("id_exportacion").alias("id_exportacion"), count("*").alias("n_facts")
        )
    )
    empty_lineage = create_literal_table(
        spark, [], "id_exportacion bigint, load_no int"
    )
    lineage = store.read(ORIGINS) if store.draft().has(ORIGINS) else empty_lineage
    product_stats = fact_counts.join(lineage, "id_exportacion", "left").selectExpr(
        "producto_id", "coalesce(load_no, 0) AS first_load", "n_facts"
    )
    return store.read(PRODUCTS).drop("unidad_medida").join(product_stats, "producto_id")
