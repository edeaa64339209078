"""Readers for the four Parquet input tables in a data folder, using explicit schemas."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tillbook.schema import (
    BACKLOG_SCHEMA,
    CORRECTIONS_SCHEMA,
    EXPORT_LINES_SCHEMA,
    HISTORY_SCHEMA,
)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ingested transactions, typed but not cleaned. Rows with the same ``transaction_id`` are duplicates."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/wallet_transactions.parquet"
    )


def read_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read manually entered paper slips. Only ``entry_id`` and ``source_file`` are reliable."""
    return spark.read.schema(BACKLOG_SCHEMA).parquet(
        f"{data_dir}/paper_entries.parquet"
    )


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read updates, inserts and deletes for the transaction history."""
    return spark.read.schema(CORRECTIONS_SCHEMA).parquet(
        f"{data_dir}/transaction_corrections.parquet"
    )


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of CSV exports, one row per line."""
    return spark.read.schema(EXPORT_LINES_SCHEMA).parquet(
        f"{data_dir}/export_lines.parquet"
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as model parameters, without a Python worker."""
    parsed = F.from_json(
        F.lit(json.dumps(list(rows))), ArrayType(DataType.fromDDL(schema))
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
