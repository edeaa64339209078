"""Streaming ingestion of export files, manually entered slips, and a transaction feed that contains duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.layers.rules import standardized_rules
from tillbook.layers.silver import deduplicate_transactions, standardize
from tillbook.operators.expectations import broken_rules
from tillbook.operators.joins import lookup
from tillbook.operators.key_sets import KeySet
from tillbook.plans.gates import stage_with_quarantine
from tillbook.sources.exports import with_lineage
from tillbook.sources.partitions import Layout, PartitionedTable
from tillbook.sources.warehouse import TableVersion, Warehouse
from tillbook.streaming.runner import StreamJob
from tillbook.table_names import (
    ACCEPTED_SLIPS,
    BRONZE,
    FILE_LOADS,
    LIVE_TRANSACTIONS,
    QUARANTINED_SLIPS,
)


class BronzeIngest(StreamJob):
    """Appends each export file to bronze exactly once, on arrival. Use :func:`stream_exports` as the source.

    A batch size limit may split a large export's part files across micro-batches. Later parts then reuse the
    ingestion timestamp recorded for the first.
    """

    name = "bronze_ingest"

    def stage(self, batch_df: DataFrame) -> list[TableVersion]:
        df = with_lineage(batch_df)
        if FILE_LOADS in self.warehouse:
            joined_df = lookup(df, self.warehouse.read(FILE_LOADS), ["source_file"])
            ingestion_ts = F.coalesce("loaded_at", "ingestion_timestamp")
            df = joined_df.withColumn("ingestion_timestamp", ingestion_ts).select(
                df.columns
            )
        bronze = self.warehouse.stage(BRONZE, df)
        loads_df = (
            self.warehouse.open(bronze)
            .groupBy("source_file")
            .agg(F.min("ingestion_timestamp").alias("loaded_at"))
        )
        if FILE_LOADS in self.warehouse:
            loads_df = loads_df.join(
                self.warehouse.read(FILE_LOADS), "source_file", "left_anti"
            )
        return [
            self.warehouse.appended(table)
            for table in (bronze, self.warehouse.stage(FILE_LOADS, loads_df))
        ]

    def result(self) -> DataFrame:
        return self.warehouse.read(BRONZE)


class SlipRouting(StreamJob):
    """Standardizes slips, appends valid ones to the accepted table, and quarantines the rest with their violations."""

    name = "slip_routing"

    def stage(self, batch_df: DataFrame) -> list[TableVersion]:
        checked_df = standardize(batch_df).withColumn(
            "broken_rules", broken_rules(standardized_rules(self.policy))
        )
        staged = stage_with_quarantine(
            self.warehouse, checked_df, ACCEPTED_SLIPS, QUARANTINED_SLIPS
        )
        return [self.warehouse.appended(table) for table in staged]

    def result(self) -> DataFrame:
        tables = self.warehouse.release().tables
        valid_df = self.warehouse.open(tables[ACCEPTED_SLIPS]).withColumn(
            "route", F.lit("accepted")
        )
        return valid_df.union(
            self.warehouse.open(tables[QUARANTINED_SLIPS]).withColumn(
                "route", F.lit("quarantined")
            )
        )


class Deduplication(StreamJob):
    """Appends the first occurrence of each transaction and drops duplicates, no matter how late they arrive."""

    name = "deduplication"

    def stage(self, batch_df: DataFrame) -> list[TableVersion]:
        _, staged = deduplicate_batch(
            self.warehouse, LIVE_TRANSACTIONS, batch_df, self.layout
        )
        return [staged]

    def result(self) -> DataFrame:
        return self.warehouse.read(LIVE_TRANSACTIONS)


def deduplicate_batch(
    warehouse: Warehouse, name: str, batch_df: DataFrame, layout: Layout
) -> tuple[DataFrame, TableVersion]:
    """Deduplicate ``batch_df`` against table ``name`` and return the new rows and a version with them appended.

    The table holds the deduplication state, so no state accumulates on the executors. Only IDs from the partitions
    affected by the batch are read, and only the ID column is shuffled for rows seen for the first time.
    """
    state_table = PartitionedTable(warehouse, name, layout.by_id())
    new_df = deduplicate_transactions(batch_df)
    if state_table.published:
        seen_ids = state_table.read(state_table.partitions_of(batch_df)).select(
            "transaction_id"
        )
        duplicate_ids = lookup(
            batch_df.select("transaction_id"), seen_ids, ["transaction_id"], "left_semi"
        ).distinct()
        new_df = KeySet(duplicate_ids, null_safe=False).outside(new_df)
    staged = state_table.stage_whole(new_df)
    return warehouse.open(staged), warehouse.appended(staged)
