"""Tests for streaming jobs with late data, restarts and replayed batches."""

from __future__ import annotations

import pytest

from mazorca import plain_sql
from mazorca.streaming import sheets
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql


def remove_first_batch_commit(tmp_path):
    """Delete batch 0's commit file to simulate a crash between publishing and checkpointing."""
    (commits_dir,) = (tmp_path / "tables" / "_progress").glob("*/commits")
    (commits_dir / "0").unlink()
    (commits_dir / ".0.crc").unlink(missing_ok=True)


def test_streamed_product_star_facts_match_full_load(spark, awkward_data):
    star_df = sheets.stream_product_star(spark, awkward_data)
    expected = run_sql(plain_sql.statement("product_facts"), awkward_data)
    assert_same_rows(star_df.select(*expected.column_names), expected)
    products = collect_sorted_rows(
        star_df.select("producto_id", "nombre_producto").distinct()
    )
    product_count = len(expected["nombre_producto"].unique())
    assert [key for key, _ in products] == [
        f"P{number:03d}" for number in range(1, product_count + 1)
    ]
