"""Tests for table publishing, the catalog, scratch storage and spreadsheet output."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from mazorca.filesystem import FileSystem
from mazorca.operators.columns import create_literal_table
from mazorca.scratch import shared_root, stage, staging_scope
from mazorca.session import run_concurrently
from mazorca.storage.catalog import Database
from mazorca.storage.tables import MissingTableError, TableStore
from tests.comparison import collect_sorted_rows


def test_draft_changes_become_visible_atomically_on_publish(spark, store):
    draft = store.draft()
    draft.replace_all({"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(MissingTableError, match="table a"):
        store.read("a")
    draft.publish("first")
    reopened_store = TableStore(spark, store.root)
    assert (reopened_store.read("a").count(), reopened_store.read("b").count()) == (
        1,
        2,
    )
    assert reopened_store.draft().is_applied("first")


def test_failed_write_preserves_table_and_leaves_unused_folder(spark, store):
    store.replace("a", spark.range(3))
    failing_df = spark.range(5).filter(
        assert_true(col("id") < 4, "made-up fault").isNull()
    )
    with pytest.raises(Exception, match="made-up fault"):
        store.replace("a", failing_df)
    assert store.read("a").count() == 3
    assert len(store.unused_folders()) == 1


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    snapshot_df = store.replace("a", spark.range(3))
    store.replace("a", spark.range(5))
    assert (snapshot_df.count(), store.read("a").count()) == (3, 5)


def test_publish_fails_on_conflicting_write_to_same_table(spark, store):
    drafts = [store.draft() for _ in range(3)]
    for draft, table_name in zip(drafts, "aba", strict=True):
        draft.append(table_name, spark.range(1))
    drafts[0].publish()
    drafts[1].publish()
    with pytest.raises(RuntimeError, match="another job changed table a"):
        drafts[2].publish()
    assert sorted(store.manifest().tables) == ["a", "b"]


def test_append_rejects_schema_mismatch(spark, store):
    store.replace("a", spark.range(1))
    with pytest.raises(ValueError, match="has the columns"):
        store.draft().append("a", spark.range(1).toDF("other"))


def test_remove_own_rejects_directory_not_created_by_current_run(spark, tmp_path):
    with pytest.raises(PermissionError):
        FileSystem(spark, str(tmp_path)).remove_own(str(tmp_path))


def test_catalog_table_reflects_appends_rewrites_and_replacements(spark, database_name):
    store = Database(spark, database_name).store

    def publish_and_collect(apply_change):
        apply_change(draft := store.draft())
        draft.publish()
        catalog_df = spark.table(f"{database_name}.a")
        assert catalog_df.dtypes == store.read("a").dtypes
        return collect_sorted_rows(catalog_df)

    def negate_first_id(draft):
        file_path = draft.read("a", with_file=True).filter("id = 1").first()[-1]
        draft.rewrite("a", [file_path], lambda df: df.withColumn("id", -col("id")))

    def make_partition_overwrite(*rows):
        replacement_df = create_literal_table(spark, rows, "year int, id bigint")
        return lambda draft: draft.replace_partitions("a", replacement_df, "year")

    assert publish_and_collect(lambda draft: draft.append("a", spark.range(1, 3))) == [
        (1,),
        (2,),
    ]
    assert publish_and_collect(lambda draft: draft.append("a", spark.range(3, 4))) == [
        (1,),
        (2,),
        (3,),
    ]
    assert publish_and_collect(negate_first_id) == [(-1,), (2,), (3,)]
    assert publish_and_collect(lambda draft: draft.replace("a", spark.range(1))) == [
        (0,)
    ]
    yearly_df = create_literal_table(
        spark, [(2030, 1), (2031, 2)], "year int, id bigint"
    )
    assert publish_and_collect(lambda draft: draft.replace("a", yearly_df, "year")) == [
        (2030, 1),
        (2031, 2),
    ]
    assert publish_and_collect(make_partition_overwrite((2031, 5))) == [
        (2030, 1),
        (2031, 5),
    ]


def test_replace_all_updates_catalog_table_data_and_schema(
    spark, tmp_path, database_name
):
    database = Database(spark, database_name, str(tmp_path / "it's here"))
    for df in (spark.range(1), spark.range(2), spark.range(3).toDF("renamed")):
        database.replace_all({"numbers": df})
        catalog_df = spark.table(f"{database_name}.numbers")
        assert (catalog_df.columns, collect_sorted_rows(catalog_df)) == (
            df.columns,
            collect_sorted_rows(df),
        )


def test_replace_all_does_not_drop_managed_table_created_outside_library(
    spark, database_name
):
    database = Database(spark, database_name)
    spark.sql(f"CREATE DATABASE {database_name}")
    spark.range(7).write.saveAsTable(f"{database_name}.theirs")
    with pytest.raises(ValueError, match="not created by this library"):
        database.replace_all({"theirs": spark.range(1)})
    assert spark.table(f"{database_name}.theirs").count() == 7
    assert database.store.manifest().tables == {}


def test_database_rejects_sql_injection_in_name(spark):
    with pytest.raises(ValueError, match="not a valid"):
        Database(spark, "a; DROP DATABASE b")


def test_stage_writes_to_configured_checkpoint_dir(spark):
    staged_files = stage(spark.range(3)).inputFiles()
    assert staged_files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in staged_files
    )


def test_staging_scope_removes_only_files_staged_by_its_threads(spark):
    def input_files_exist(df):
        return all(FileSystem(spark, path).exists(path) for path in df.inputFiles())

    unscoped_df = stage(spark.range(3))
    with staging_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: stage(spark.range(3)))
        assert input_files_exist(scoped_df)
    assert input_files_exist(unscoped_df) and not input_files_exist(scoped_df)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
