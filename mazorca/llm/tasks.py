"""Helpers for running NumPy and Arrow code in Spark tasks with bounded batch sizes."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from mazorca.filesystem import FileSystem
from mazorca.llm.ragged import slice_by_budget
from mazorca.scratch import application_folder

# Intermediate arrays take tens of bytes per byte of text, so this keeps worker memory low.
SLICE_BYTES = 1 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_PACKAGE_DIR = Path(__file__).parents[1]

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to Python workers and set a small Arrow batch size if none is configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    # If the package is not a directory, it is a --py-files archive that the workers already have.
    if spark.sparkContext in _prepared_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    spark.sparkContext.addPyFile(write_shared_file(spark, buffer.getvalue(), ".zip"))
    _prepared_contexts.add(spark.sparkContext)


def write_shared_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Write ``content`` to a shared file kept for the application's lifetime; return its path."""
    folder = application_folder(spark)
    fs = FileSystem(spark, folder)
    path = fs.qualified(f"{folder}/{uuid.uuid4().hex}{suffix}")
    fs.create_bytes(path, content)
    return path


def make_batched_udf(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_size: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that passes ``function`` about ``slice_size`` bytes or elements per call.

    Only the input column is sent to Python. A single value is never split, regardless of its size.
    """
    prepare_workers(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            length_fn = (
                pc.list_value_length
                if pa.types.is_nested(batch.type)
                else pc.binary_length
            )
            for batch_slice in slice_by_budget(
                length_fn(batch).fill_null(0).to_numpy(), slice_size
            ):
                yield function(batch[batch_slice])
        release_memory()

    apply.__name__ = function.__name__
    return arrow_udf(apply, result_type)


def release_memory() -> None:
    """Return unused memory to the OS. Workers are reused across tasks and would retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sanitize_text(column: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, for use in Python UDFs."""
    return make_valid_utf8(coalesce(column, lit("")))
