"""Streaming jobs that maintain the repaired ledger, its shift alerts, and the latest balance of each wallet."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import closing_balance_by_threshold
from tillbook.layers.shifts import imbalance_reason
from tillbook.layers.silver import as_recorded, imputed_balance, standardize
from tillbook.operators.joins import lookup
from tillbook.plans.live_ledger import LiveLedger, read_live_ledger
from tillbook.plans.live_shifts import ShiftRevision, revise_shifts
from tillbook.schema import BALANCE, MONEY, SHIFT_KEY, WALLET
from tillbook.sources.partitions import PartitionedTable
from tillbook.sources.scratch import materialize
from tillbook.sources.warehouse import TableVersion
from tillbook.streaming.runner import StreamJob
from tillbook.table_names import LIVE_ALERT_LOG, LIVE_SHIFTS, LIVE_WALLET_BALANCES


class LedgerRepair(StreamJob):
    """Keeps the repaired ledger equivalent to a full rebuild, updating existing rows when IDs arrive out of order."""

    name = "ledger_repair"

    def stage(self, batch_df: DataFrame) -> list[TableVersion]:
        return (
            LiveLedger(self.warehouse, self.layout, self.policy)
            .revise(standardize(batch_df))
            .tables
        )

    def result(self) -> DataFrame:
        return read_live_ledger(self.warehouse)


class ShiftAlerts(StreamJob):
    """Maintains the ledger and each shift's profit and balance, and logs every alert raised or cleared."""

    name = "shift_alerts"

    def stage(self, batch_df: DataFrame) -> list[TableVersion]:
        ledger_revision = LiveLedger(self.warehouse, self.layout, self.policy).revise(
            standardize(batch_df)
        )
        shift_revision = revise_shifts(self.warehouse, ledger_revision, self.layout)
        alert_log = self.warehouse.appended(
            self.warehouse.stage(LIVE_ALERT_LOG, _build_alert_events(shift_revision))
        )
        return [*ledger_revision.tables, shift_revision.table, alert_log]

    def result(self) -> DataFrame:
        alert = imbalance_reason(F.col("difference")).alias("alert")
        return self.warehouse.read(LIVE_SHIFTS).select(
            *SHIFT_KEY, "entries", "profit", "difference", alert
        )


class WalletBalances(StreamJob):
    """Maintains each wallet's current balance and remaining headroom under the cap.

    Balance imputation looks back at most one row, so only the two highest IDs per wallet are kept as state.
    """

    name = "wallet_balances"

    def stage(self, batch_df: DataFrame) -> list[TableVersion]:
        balances_table = PartitionedTable(
            self.warehouse, LIVE_WALLET_BALANCES, self.layout.by_wallet()
        )
        recorded = as_recorded(self.policy).alias("recorded")
        row_struct = F.struct(
            "transaction_id",
            "branch_name",
            "date",
            "transaction_type",
            BALANCE,
            recorded,
        )
        latest_df = _filter_top_two_ids(batch_df.filter(F.col(WALLET).isNotNull()))
        candidates_df = standardize(latest_df).select(WALLET, row_struct.alias("row"))
        buckets = set()
        if balances_table.published:
            buckets = balances_table.partitions_of(candidates_df)
            candidates_df = candidates_df.union(
                balances_table.read(buckets).select(WALLET, F.explode("recent"))
            )

        recency_window = Window.partitionBy(WALLET).orderBy(F.desc("row"))
        wallets_df = (
            candidates_df.distinct()
            .withColumn("age", F.row_number().over(recency_window))
            .filter(F.col("age") <= 2)
            .groupBy(WALLET)
            .agg(F.sort_array(F.collect_list("row"), asc=False).alias("recent"))
        )
        last = F.get("recent", 0)
        previous = F.get("recent", 1)
        last_balance = F.coalesce(
            last[BALANCE], imputed_balance(last["recorded"], previous["recorded"])
        )
        available = closing_balance_by_threshold(
            last["transaction_type"], F.col("last_balance"), self.policy
        )
        balances_df = wallets_df.withColumn("last_balance", last_balance).select(
            WALLET,
            last["transaction_id"].alias("last_id"),
            last["branch_name"].alias("branch_name"),
            last["date"].alias("date"),
            "last_balance",
            available.alias("available"),
            (self.policy.wallet_cap - available).try_cast(MONEY).alias("headroom"),
            "recent",
        )
        return [balances_table.stage_partitions(buckets, balances_df)]

    def result(self) -> DataFrame:
        return self.warehouse.read(LIVE_WALLET_BALANCES).drop("recent")


def _filter_top_two_ids(df: DataFrame) -> DataFrame:
    """Keep the rows with the two highest distinct IDs in each wallet, holding only one ID per wallet in memory."""
    transaction_id = F.col("transaction_id")
    bound = F.col("bound")

    def get_max_ids(ids_df: DataFrame) -> DataFrame:
        return materialize(
            ids_df.groupBy(WALLET).agg(F.max(transaction_id).alias("bound"))
        )

    second_max_df = get_max_ids(
        lookup(df, get_max_ids(df), [WALLET]).filter(transaction_id < bound)
    )
    return (
        lookup(df, second_max_df, [WALLET])
        .filter(bound.isNull() | (transaction_id >= bound))
        .drop("bound")
    )


def _build_alert_events(shift_revision: ShiftRevision) -> DataFrame:
    """Build one event per cleared or raised alert. A change of alert reason emits both."""
    old, new = (
        F.when(F.col(side).isNotNull(), imbalance_reason(F.col(side)["difference"]))
        for side in ("old", "new")
    )
    return (
        shift_revision.side_by_side()
        .select(
            *SHIFT_KEY,
            F.col("new.difference").alias("difference"),
            old.alias("cleared"),
            new.alias("raised")
        )
        .filter(~F.col("cleared").eqNullSafe(F.col("raised")))
        .unpivot([*SHIFT_KEY, "difference"], ["cleared", "raised"], "event", "alert")
        .filter(F.col("alert").isNotNull())
        .withColumn("logged_at", F.current_timestamp())
    )
