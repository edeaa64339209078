"""Materialize intermediate tables in the cluster's shared checkpoint folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillbook.session import is_local
from tillbook.sources.files import TemporaryFolder

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage, deleted when the active scope (or else the application) exits."""
    folder = _scope.get() or _get_application_folder(spark)
    return folder.path(f"{prefix}-{uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit, so they do not accumulate in long-running jobs."""
    folder = TemporaryFolder(spark, _get_shared_folder(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, truncating lineage and giving Spark accurate size statistics."""
    location = new_scratch_location(rows.sparkSession, "table")
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def materialize_observed(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect bounded-size aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized_df, metrics = materialize_observed(rows, count=F.count("*"))
    return materialized_df, metrics["count"]


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    shared_folder = _get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_folder)
    if key not in _application_folders:
        _application_folders[key] = TemporaryFolder(spark, shared_folder)
    return _application_folders[key]
