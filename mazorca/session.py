"""Spark session configuration and concurrent execution of independent actions."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_TUNING_CONF = {
    # Otherwise a skewed join key stays in one task whenever the next step groups by that key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JVM lower-casing matches ICU for this data and avoids seconds of ICU start-up time.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Avoid a sort when writing to a small number of partitions, such as one per year.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
    # Otherwise listing a large number of paths launches one task per path.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share readers, and therefore most of their generated code. It is compiled only once if
    # the codegen cache is large enough and streaming queries share a class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_MAX_CONCURRENT_ACTIONS = 16

_SETTINGS_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("mazorca").config(
        map={**_DEFAULT_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_session(spark: SparkSession) -> None:
    """Apply the runtime settings that the jobs expect, without overriding existing values."""
    for key, value in _TUNING_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Holds a lock, so keep the block short."""
    with _SETTINGS_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def in_background(
    spark: SparkSession, *actions: Callable[[], T]
) -> Iterator[list[Future[T]]]:
    """Start the actions in the caller's job group, yield their futures and wait for all on exit."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        yield [pool.submit(copy_context().run, target) for target in targets]


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently, so that small jobs do not leave the cluster idle."""
    with in_background(spark, *actions) as futures:
        return [future.result() for future in futures]
