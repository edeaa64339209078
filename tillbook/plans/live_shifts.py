"""Shift aggregates maintained incrementally from live ledger revisions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.layers.shifts import SHIFT_INPUT_COLUMNS, has_shift_key, aggregate_shifts
from tillbook.layers.silver import get_transaction_order_columns
from tillbook.operators.joins import lookup
from tillbook.plans.live_ledger import LedgerRevision
from tillbook.schema import SHIFT_KEY
from tillbook.sources.partitions import Layout, PartitionedTable
from tillbook.sources.scratch import materialize_observed
from tillbook.sources.warehouse import TableVersion, Warehouse
from tillbook.table_names import LIVE_SHIFTS


@dataclass(frozen=True)
class ShiftRevision:
    """A staged shift change: the affected shifts before and after it, and the table version to publish."""

    before: DataFrame
    after: DataFrame
    table: TableVersion

    def side_by_side(self) -> DataFrame:
        """Return each affected shift's metrics as ``old`` and ``new`` structs, null where the shift is absent."""
        metrics = F.struct(
            *(column for column in self.after.columns if column not in SHIFT_KEY)
        )
        old = self.before.select(*SHIFT_KEY, metrics.alias("old"))
        new = self.after.select(*SHIFT_KEY, metrics.alias("new"))
        return old.join(new, SHIFT_KEY, "full")


def revise_shifts(
    warehouse: Warehouse, revision: LedgerRevision, layout: Layout
) -> ShiftRevision:
    """Recompute the shifts whose rows changed in more than rank, and stage the shift table.

    For insert-only revisions, recompute the shift of every revised row, which is cheaper than diffing those rows.
    """
    shifts = PartitionedTable(warehouse, LIVE_SHIFTS, layout.by_date("date"))
    ledger = warehouse.open(revision.ledger)
    if not shifts.published:
        staged = shifts.stage_whole(aggregate_shifts(ledger))
        return ShiftRevision(warehouse.open(staged, ()), warehouse.open(staged), staged)

    changes = revision.revised
    if revision.corrected is not None:
        changes = revision.net_changes(
            *get_transaction_order_columns(ledger), *SHIFT_INPUT_COLUMNS
        )
    affected_keys, date_range = materialize_observed(
        changes.select(SHIFT_KEY).filter(has_shift_key()).distinct(),
        first=F.min("date"),
        last=F.max("date"),
    )
    partitions = shifts.partitions_of(affected_keys)
    stored_shifts = shifts.read(partitions)
    affected_rows = lookup(
        ledger.filter(F.col("date").between(date_range["first"], date_range["last"])),
        affected_keys,
        SHIFT_KEY,
        "left_semi",
    )
    staged = shifts.stage_partitions(
        partitions,
        stored_shifts.join(affected_keys, SHIFT_KEY, "left_anti").union(
            aggregate_shifts(affected_rows)
        ),
    )
    before, after = (
        df.join(affected_keys, SHIFT_KEY, "left_semi")
        for df in (stored_shifts, warehouse.open(staged, partitions))
    )
    return ShiftRevision(before, after, staged)


def unchanged_shifts(warehouse: Warehouse) -> ShiftRevision | None:
    """Return a no-op revision, or ``None`` if the warehouse has no shift table."""
    published = warehouse.release().tables.get(LIVE_SHIFTS)
    return published and ShiftRevision(
        warehouse.open(published, ()), warehouse.open(published, ()), published
    )
