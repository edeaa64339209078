"""Propagate corrections to the live ledger, shift aggregates and star schema, and report the resulting changes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.layers.shifts import BALANCE_MEASURES
from tillbook.layers.silver import standardize
from tillbook.plans.corrections import CorrectionBatch, replacement_rows, stage_history
from tillbook.plans.live_ledger import LedgerRevision, LiveLedger
from tillbook.plans.live_shifts import ShiftRevision, revise_shifts, unchanged_shifts
from tillbook.plans.live_star import revise_star, stage_star
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.schema import BALANCE, MONEY_TOTAL
from tillbook.session import run_concurrently
from tillbook.sources.partitions import Layout
from tillbook.sources.warehouse import Warehouse
from tillbook.table_names import (
    LIVE_HISTORY,
    LIVE_LEDGER,
    LIVE_SHIFTS,
    LIVE_TRANSACTION_FACT,
)

MONEY_FIELDS = {
    "amount": "amount",
    "before": "total_before",
    "after": BALANCE,
    "commission": "commission",
}


@dataclass(frozen=True)
class Restatement:
    """The result of applying one correction batch. ``shifts`` is None if the warehouse has no shift aggregates.

    ``rekeyed_ids`` holds the transactions whose fact rows were rebuilt, or None if the fact table was not updated.
    """

    corrected_ids: DataFrame
    ledger: LedgerRevision
    shifts: ShiftRevision | None
    rekeyed_ids: DataFrame | None = None

    def transaction_changes(self) -> DataFrame:
        """Return transactions whose monetary fields changed. ``is_knock_on`` flags those not corrected directly."""
        money_struct = F.struct(
            *(F.col(column).alias(field) for field, column in MONEY_FIELDS.items())
        )
        outdated_df, revised_df = self.ledger.altered
        old_df = outdated_df.select("transaction_id", money_struct.alias("old"))
        new_df = revised_df.select("transaction_id", money_struct.alias("new"))
        return (
            old_df.join(new_df, "transaction_id", "full")
            .filter(~F.col("old").eqNullSafe(F.col("new")))
            .join(
                self.corrected_ids.withColumn("is_named", F.lit(True)),
                "transaction_id",
                "left",
            )
            .select(
                "transaction_id",
                _change_type(),
                *(
                    F.col(side)[field].alias(f"{side}_{field}")
                    for side in ("old", "new")
                    for field in MONEY_FIELDS
                ),
                F.col("is_named").isNull().alias("is_knock_on"),
            )
        )

    def shift_changes(self) -> DataFrame:
        """Return shifts whose measures changed, with their old and new profit and reconciliation status."""
        old, new = (
            F.struct(*(f"{side}.{name}" for name in (*BALANCE_MEASURES, "profit")))
            for side in ("old", "new")
        )
        profit_change = F.zeroifnull("new.profit") - F.zeroifnull("old.profit")
        return (
            self.shifts.side_by_side()
            .filter(old != new)
            .select(
                "branch_name",
                "date",
                _change_type(),
                F.col("old.profit").alias("old_profit"),
                F.col("new.profit").alias("new_profit"),
                profit_change.cast(MONEY_TOTAL).alias("profit_change"),
                F.col("old.is_true_shift").alias("was_true_shift"),
                F.col("new.is_true_shift").alias("is_true_shift"),
            )
        )


def open_books(
    warehouse: Warehouse,
    history_df: DataFrame,
    layout: Layout,
    policy: Policy = DEFAULT_POLICY,
    with_shifts: bool = True,
    with_star: bool = False,
) -> None:
    """Initialize the live tables that corrections update: history, ledger and optionally shifts and the star schema."""
    if LIVE_HISTORY in warehouse or LIVE_LEDGER in warehouse:
        raise ValueError(f"{warehouse.folder.location} already holds live books")
    history_table = stage_history(warehouse, history_df, layout)
    standardized_df = standardize(warehouse.open(history_table).drop("correction_id"))
    ledger = LiveLedger(warehouse, layout, policy).revise(standardized_df)
    shift_tables = (
        [revise_shifts(warehouse, ledger, layout).table] if with_shifts else []
    )
    star_tables = (
        stage_star(warehouse, ledger.revised, layout, policy) if with_star else []
    )
    warehouse.publish(history_table, *ledger.tables, *shift_tables, *star_tables)


def restate(
    warehouse: Warehouse, corrections_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> Restatement:
    """Apply a correction batch to the tables created by :func:`open_books` and publish all changes atomically."""
    batch = CorrectionBatch(warehouse, corrections_df)
    corrected_ids = batch.winners.select("transaction_id")
    live_ledger = LiveLedger(warehouse, Layout(), policy)
    if not batch.size:
        return Restatement(
            corrected_ids, live_ledger.unchanged(), unchanged_shifts(warehouse)
        )

    incoming_df = standardize(replacement_rows(batch.winners).drop("correction_id"))
    history_tables, ledger = run_concurrently(
        warehouse.spark,
        batch.stage,
        lambda: live_ledger.revise(incoming_df, batch.superseded()),
    )
    shifts = (
        revise_shifts(warehouse, ledger, Layout()) if LIVE_SHIFTS in warehouse else None
    )
    star_tables, rekeyed_ids = (
        revise_star(warehouse, ledger, policy)
        if LIVE_TRANSACTION_FACT in warehouse
        else ([], None)
    )
    warehouse.publish(
        *history_tables,
        *ledger.tables,
        *([shifts.table] if shifts else []),
        *star_tables,
    )
    return Restatement(corrected_ids, ledger, shifts, rekeyed_ids)


def _change_type() -> Column:
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return change_type.alias("change_type")
