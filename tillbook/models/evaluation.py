"""Store model predictions together with their error metrics."""

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation

from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def store_with_errors(
    warehouse: Warehouse, name: str, df: DataFrame, metrics: Mapping[str, Column]
) -> DataFrame:
    """Publish ``df``, computing ``metrics`` during the write. The metrics are logged and saved in the table's notes."""
    observation = Observation()
    observed = df.observe(
        observation,
        *(metric.cast("double").alias(label) for label, metric in metrics.items())
    )
    table = warehouse.stage(name, observed)
    warehouse.publish(replace(table, notes=observation.get))
    log.info("%s: %s", name, observation.get)
    return warehouse.open(table)
