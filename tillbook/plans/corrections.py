"""Merge transaction corrections (updates, inserts and deletes) into the stored raw history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.layers.silver import deduplicate_transactions
from tillbook.operators.key_sets import KeySet
from tillbook.schema import RAW_COLUMNS, WALLET
from tillbook.session import run_concurrently
from tillbook.sources.partitions import Layout, PartitionedTable, stage_partitioned
from tillbook.sources.scratch import materialize, materialize_counted
from tillbook.sources.warehouse import TableVersion, Warehouse
from tillbook.table_names import LIVE_CORRECTIONS, LIVE_HISTORY

HISTORY_COLUMNS = [*RAW_COLUMNS, "source_file"]


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction per transaction. Null timestamps sort oldest; the higher ID breaks ties."""
    payload = F.struct(
        *(column for column in corrections.columns if column != "transaction_id")
    )
    return (
        corrections.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.max_by(payload, _precedence()).alias("winner"))
        .select("transaction_id", "winner.*")
    )


def replacement_rows(latest_corrections: DataFrame) -> DataFrame:
    """Return the history rows to upsert, with their ``correction_id``, excluding deletions."""
    return latest_corrections.filter(~F.col("is_deletion").eqNullSafe(True)).select(
        *HISTORY_COLUMNS, "correction_id"
    )


def corrected_history(history: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the deduplicated history with all corrections applied, without persisting the result."""
    latest_corrections = get_latest_corrections(corrections)
    unchanged_df = KeySet(
        latest_corrections.select("transaction_id"), null_safe=False
    ).outside(deduplicate_transactions(history))
    return unchanged_df.unionByName(
        replacement_rows(latest_corrections).drop("correction_id")
    )


def stage_history(
    warehouse: Warehouse, history: DataFrame, layout: Layout
) -> TableVersion:
    """Deduplicate the uncorrected history and stage it as the merge target for corrections."""
    df = deduplicate_transactions(history).select(
        *HISTORY_COLUMNS, F.lit(None).cast("bigint").alias("correction_id")
    )
    return stage_partitioned(warehouse, LIVE_HISTORY, df, layout.by_id())


class CorrectionBatch:
    """A batch of corrections. ``winners`` holds the latest per transaction, if newer than any already applied.

    The warehouse tracks the last correction applied to every transaction, including deleted ones. Batches are therefore
    idempotent and may arrive out of order: an older correction never overwrites a newer one or restores a deleted row.
    """

    def __init__(self, warehouse: Warehouse, corrections: DataFrame):
        partitioning = warehouse.table(LIVE_HISTORY).partitioning
        self._spark = warehouse.spark
        self._history = PartitionedTable(warehouse, LIVE_HISTORY, partitioning)
        self._applied = PartitionedTable(warehouse, LIVE_CORRECTIONS, partitioning)

        latest_corrections = get_latest_corrections(corrections)
        if self._applied.published:
            applied_df = self._applied.read(self._applied.partitions_of(corrections))
            is_newer = F.col("precedence").isNull() | (
                _precedence() > F.col("precedence")
            )
            latest_corrections = (
                latest_corrections.join(applied_df, "transaction_id", "left")
                .filter(is_newer)
                .drop("precedence")
            )
        self.winners, self.size = materialize_counted(latest_corrections)

    def superseded(self) -> DataFrame:
        """Return the wallet and transaction ID of each stored row that this batch replaces or deletes."""
        existing_df = self._history.read(
            self._history.partitions_of(self.winners)
        ).select(WALLET, "transaction_id")
        return materialize(
            KeySet(self.winners.select("transaction_id"), null_safe=False).inside(
                existing_df
            )
        )

    def stage(self) -> list[TableVersion]:
        """Stage the corrected history and the record of applied corrections, which must be published together."""
        merge_keys = ["transaction_id"]
        corrected_ids = self.winners.select(merge_keys)
        applied_df = self.winners.select(*merge_keys, _precedence().alias("precedence"))
        return run_concurrently(
            self._spark,
            lambda: self._history.stage_merge(
                merge_keys, replacement_rows(self.winners), corrected_ids
            ),
            lambda: self._applied.stage_merge(merge_keys, applied_df, corrected_ids),
        )


def apply_corrections(warehouse: Warehouse, corrections: DataFrame) -> int:
    """Merge one batch into the stored history and return the number of corrections applied."""
    batch = CorrectionBatch(warehouse, corrections)
    if batch.size:
        warehouse.publish(*batch.stage())
    return batch.size


def _precedence() -> Column:
    return F.struct("corrected_at", "correction_id")
