"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import functools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from mazorca.filesystem import FileSystem
from mazorca.session import run_concurrently

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_MAX_CONCURRENT_PARTS = 4

# A row may hold a whole file. Small row groups keep read splits even and memory use low.
_PART_WRITE_OPTIONS = {"parquet.block.size": 16 << 20}

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Required except in local mode."""
    context = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="mazorca-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory, for output with no explicit location."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike ``checkpoint()``, it
    allows downstream column pruning and gives the planner accurate size statistics for joins. That
    is why small aggregates are staged before they are joined back: Spark would otherwise shuffle
    the large side on a low-cardinality join key.

    The files are kept until the enclosing ``staging_scope`` exits or, outside a scope, until the
    application ends.
    """
    spark = df.sparkSession
    path = _staging_path(df.sparkSession)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``df`` and return it with the row count observed during the write."""
    observation = Observation()
    staged = stage(df.observe(observation, count("*").alias("rows")))
    return staged, observation.get["rows"]


def stage_parts(
    spark: SparkSession, builders: Sequence[Callable[[], DataFrame]], schema: str
) -> DataFrame:
    """Stage the union of DataFrames with large query plans, building only a few at a time."""
    path = _staging_path(spark)
    n_workers = min(len(builders), _MAX_CONCURRENT_PARTS)

    def write_parts(worker: int) -> None:
        for index in range(worker, len(builders), n_workers):
            builders[index]().write.options(**_PART_WRITE_OPTIONS).parquet(
                f"{path}/{index}"
            )

    run_concurrently(
        spark, *(functools.partial(write_parts, worker) for worker in range(n_workers))
    )
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def stage_partitioned(
    df: DataFrame, partition_key: Column
) -> list[tuple[int, DataFrame]]:
    """Stage ``df`` partitioned by a non-null, low-cardinality integer key."""
    spark = df.sparkSession
    path = _staging_path(df.sparkSession)
    df.withColumn("staged_as", partition_key).write.parquet(
        path, partitionBy="staged_as"
    )
    folders = {
        int(name.partition("=")[2]): name
        for name in FileSystem(spark, path).names(path)
    }
    reader = spark.read.schema(df.schema)
    return [
        (value, reader.parquet(f"{path}/{folders[value]}")) for value in sorted(folders)
    ]


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged within the block on exit, for jobs that persist their own results."""
    root = shared_root(spark)
    with FileSystem(spark, root).temporary_folder(root, "staged") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


@functools.lru_cache(maxsize=8)
def application_folder(spark: SparkSession) -> str:
    """Return a shared staging directory that exists for the lifetime of the application."""
    root = shared_root(spark)
    return FileSystem(spark, root).application_folder(root, "staged")


def _staging_path(spark: SparkSession) -> str:
    return f"{_scope_folder.get() or application_folder(spark)}/{uuid.uuid4().hex}"
