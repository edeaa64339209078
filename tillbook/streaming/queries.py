"""Backfill streaming jobs from the input tables in a data directory, restarting each job between replay batches."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.archive import RestoredExports
from tillbook.sources.exports import read_exports, stream_exports, with_lineage
from tillbook.sources.scratch import new_scratch_location
from tillbook.sources.tables import read_backlog, read_export_lines, read_history
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.activity import CustomerVisits, HourlyTakings
from tillbook.streaming.intake import BronzeIngest, SlipRouting
from tillbook.streaming.ledger import LedgerRepair, ShiftAlerts, WalletBalances
from tillbook.streaming.replay import NUM_REPLAY_BATCHES, assign_replay_batches, replay
from tillbook.streaming.runner import FILE_SOURCE_OPTIONS
from tillbook.table_names import BRONZE


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archived exports into the bronze table in batches, processing each file exactly once."""
    exports = RestoredExports(
        read_export_lines(spark, data_dir),
        new_scratch_location(spark, "exports"),
        NUM_REPLAY_BATCHES,
    )
    job = BronzeIngest(Warehouse.temporary(spark))
    for batch_id in range(NUM_REPLAY_BATCHES):
        exports.land(batch_id)
        job.catch_up(stream_exports(spark, exports.landing, FILE_SOURCE_OPTIONS))
    return (
        job.result()
        if BRONZE in job.warehouse
        else with_lineage(read_exports(spark, exports.landing))
    )


def stream_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize incoming slips and route each to the accepted or quarantine table."""
    return replay(SlipRouting, _read_backlog_batches(spark, data_dir)).result()


def stream_shift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each shift's profit and balance alert as slips are entered."""
    return replay(ShiftAlerts, _read_backlog_batches(spark, data_dir)).result()


def stream_ledger_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the repaired ledger as transactions arrive out of order."""
    return replay(LedgerRepair, _read_history_batches(spark, data_dir)).result()


def stream_wallet_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each wallet's latest balance and remaining capacity under the balance cap."""
    return replay(WalletBalances, _read_history_batches(spark, data_dir)).result()


def stream_hourly_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate provisional revenue by branch and hour."""
    return replay(HourlyTakings, _read_history_batches(spark, data_dir)).result()


def stream_customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the transaction stream into customer visits."""
    return replay(CustomerVisits, _read_history_batches(spark, data_dir)).result()


def _read_history_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_replay_batches(read_history(spark, data_dir), "transaction_id")


def _read_backlog_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_replay_batches(read_backlog(spark, data_dir), "entry_id")
