"""Spark session defaults and helpers for running independent Spark jobs concurrently."""

import os
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # One refresh compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile longer methods, and interpreting them is slower than Spark's fallback to smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# In local mode, files are cheap to list and open. Use one shuffle partition per core.
LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
}

_override_lock = threading.Lock()
# Maps (session, config key) to a stack of previous values, one per active override.
_active_overrides: dict[tuple[SparkSession, str], list[str]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If ``master`` is omitted, it comes from spark-submit."""
    builder = SparkSession.builder.appName("tillbook").config(map=SESSION_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if is_local(master) else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether ``master`` runs Spark in single-process local mode."""
    return master.partition("[")[0] == "local"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value. If overrides overlap, the last to exit restores the original."""
    with _override_lock:
        previous_values = _active_overrides.setdefault((spark, name), [])
        previous_values.append(spark.conf.get(name))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _override_lock:
            spark.conf.set(name, previous_values.pop())
            if not previous_values:
                del _active_overrides[spark, name]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run jobs concurrently so that small ones do not leave the cluster idle, and return their results in order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
