"""Incrementally maintained ledger that handles late rows, updates and deletes and always matches a full rebuild.

Repairing a row requires its *resume point*: its rank and the recorded values of the two preceding rows. Every stored
row includes its own resume point, and a small state table holds the one after each wallet's last row. The work needed
depends on the type of change:

* in-order rows are appended without reading the stored ledger;
* an updated row keeps its rank, and only it and the next two rows are repaired again;
* a late or deleted row re-ranks the rest of its wallet (the *tail*), which is stored within a single wallet bucket.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tillbook.layers.silver import (
    RECORDED_COLUMN_MAP,
    LAG_COLUMNS,
    as_recorded,
    repair_sequenced,
    sequence_wallets,
    get_transaction_order_columns,
    with_recorded_money,
)
from tillbook.operators.joins import fits_broadcast, join_null_safe, lookup
from tillbook.operators.key_sets import KeySet
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.schema import WALLET
from tillbook.session import run_concurrently
from tillbook.sources.partitions import Layout, PartitionedTable
from tillbook.sources.scratch import materialize
from tillbook.sources.warehouse import TableVersion, Warehouse
from tillbook.table_names import LIVE_LEDGER, LIVE_WALLET_ENDS

_ROW = [WALLET, "transaction_id"]
_PLACE = [WALLET, "ranked"]


@dataclass(frozen=True)
class LedgerRevision:
    """A staged ledger change: the outdated rows, their replacements, and the table versions to publish.

    For a correction, ``corrected`` holds the wallet and transaction ID of each upserted or deleted row.
    """

    outdated: DataFrame
    revised: DataFrame
    ledger: TableVersion
    wallet_ends: TableVersion
    corrected: DataFrame | None = None

    @property
    def tables(self) -> list[TableVersion]:
        return [self.ledger, self.wallet_ends]

    @cached_property
    def altered(self) -> tuple[DataFrame, DataFrame]:
        """Return ``outdated`` and ``revised``, excluding rows known to differ only in rank.

        A row is excluded if neither it nor its two preceding rows were corrected, in both the old and the new order.
        """
        if self.corrected is None:
            return self.outdated, self.revised
        corrected_keys = KeySet(self.corrected.distinct())

        def get_affected_keys(df: DataFrame) -> DataFrame:
            return (
                _affected_positions(corrected_keys.inside(df)).inside(df).select(_ROW)
            )

        tasks = (partial(get_affected_keys, df) for df in (self.outdated, self.revised))
        old_keys, new_keys = run_concurrently(self.revised.sparkSession, *tasks)
        affected_keys = KeySet(old_keys.union(new_keys).distinct())
        return affected_keys.inside(self.outdated), affected_keys.inside(self.revised)

    def net_changes(self, *columns: str) -> DataFrame:
        """Return each combination of ``columns`` whose row count changed, with the delta in ``rows``."""
        outdated, revised = self.altered
        removed = outdated.select(*columns, F.lit(-1).alias("rows"))
        added = revised.select(*columns, F.lit(1))
        return (
            removed.union(added)
            .groupBy(*columns)
            .agg(F.sum("rows").alias("rows"))
            .filter("rows != 0")
        )


def read_live_ledger(warehouse: Warehouse) -> DataFrame:
    """Read the stored ledger, dropping the internal columns used for incremental updates."""
    return warehouse.read(LIVE_LEDGER).drop(*LAG_COLUMNS, *RECORDED_COLUMN_MAP.values())


class LiveLedger:
    """A snapshot of the published ledger, taken when this object is created."""

    def __init__(
        self, warehouse: Warehouse, layout: Layout, policy: Policy = DEFAULT_POLICY
    ):
        self._warehouse = warehouse
        self._policy = policy
        self._ledger = PartitionedTable(
            warehouse, LIVE_LEDGER, layout.by_wallet_and_id()
        )
        self._wallet_ends = PartitionedTable(
            warehouse, LIVE_WALLET_ENDS, layout.by_wallet()
        )

    def revise(
        self, incoming: DataFrame, delete_keys: DataFrame | None = None
    ) -> LedgerRevision:
        """Stage a revision that adds the standardized ``incoming`` rows and removes stored rows by ``delete_keys``.

        Each wallet and ``transaction_id`` pair in ``delete_keys`` must match exactly one stored row.
        """
        if not self._ledger.published:
            return self._create(incoming)

        inserts = incoming
        rerank_keys = incoming.select(WALLET, *get_transaction_order_columns(incoming))
        updates = None
        if delete_keys is not None:
            inserts = join_null_safe(incoming, delete_keys, _ROW, "left_anti")
            deletes = materialize(
                join_null_safe(delete_keys, incoming.select(_ROW), _ROW, "left_anti")
            )
            rerank_keys = inserts.select(_ROW).unionByName(deletes)
            updates = self._in_stored_places(
                join_null_safe(incoming, delete_keys, _ROW, "left_semi")
            )

        changed_keys = (
            rerank_keys if delete_keys is None else rerank_keys.unionByName(delete_keys)
        )
        buckets = self._wallet_ends.partitions_of(changed_keys)
        wallet_ends = _with_replaced_ends(
            self._wallet_ends.read(buckets), updates, self._policy
        )
        rerank_starts = rerank_keys.groupBy(WALLET).agg(
            F.min(_position(rerank_keys)).alias("first_shift")
        )
        rerank_wallets = materialize(
            join_null_safe(rerank_starts, wallet_ends, [WALLET], "left")
        )
        late_wallets = rerank_wallets.filter("first_shift <= position")
        tail_starts = materialize(
            late_wallets.select(
                WALLET, "first_shift", F.col("resume.ranked").alias("last_rank")
            )
        )
        tails, affected_rows, retained_version = self._take_out(tail_starts, updates)

        retained_tails = _restore_recorded_values(tails).select(incoming.columns)
        tail_points = _first_resume_points(tails)
        if delete_keys is not None:
            tail_updates = _rows_from_tail_start(updates, tail_starts).select(
                incoming.columns
            )
            retained_tails = KeySet(delete_keys.select(_ROW)).outside(retained_tails)
            inserts = materialize(inserts.union(tail_updates))
            tail_points = _with_replaced_ends(
                materialize(tail_points), updates, self._policy
            )
        resume_points = materialize(
            _earliest_resume_points(rerank_wallets, tail_points)
        )
        sequenced = _apply_resume_points(
            self._sequenced(inserts.union(retained_tails)), resume_points
        )
        if delete_keys is not None:
            in_place_updates = _rows_before_tail_start(updates, tail_starts)
            sequenced = sequenced.unionByName(
                _with_replaced_rows(
                    _restore_recorded_values(affected_rows),
                    in_place_updates,
                    self._policy,
                )
            )
        revised_version = self._ledger.stage_whole(
            repair_sequenced(sequenced, self._policy)
        )
        revised = self._warehouse.open(revised_version)

        # If a wallet only had trailing rows deleted, its resume point becomes its new end.
        other_wallet_ends = join_null_safe(
            wallet_ends, rerank_wallets.select(WALLET), [WALLET], "left_anti"
        )
        new_ends = _latest_per_wallet(
            _last_resume_points(revised, self._policy)
            .union(resume_points)
            .union(other_wallet_ends)
        )
        staged_ledger = self._warehouse.consolidated(
            revised_version.added_to(retained_version)
        )
        staged_ends = self._wallet_ends.stage_partitions(buckets, new_ends)
        corrected_keys = (
            None
            if delete_keys is None
            else delete_keys.select(_ROW).union(incoming.select(_ROW))
        )
        return LedgerRevision(
            tails.union(affected_rows),
            revised,
            staged_ledger,
            staged_ends,
            corrected_keys,
        )

    def unchanged(self) -> LedgerRevision:
        empty_df = self._ledger.read(())
        return LedgerRevision(
            empty_df, empty_df, self._ledger.published, self._wallet_ends.published
        )

    def _create(self, standardized: DataFrame) -> LedgerRevision:
        staged_ledger = self._ledger.stage_whole(
            repair_sequenced(self._sequenced(standardized), self._policy)
        )
        ledger = self._warehouse.open(staged_ledger)
        staged_ends = self._wallet_ends.stage_whole(
            _last_resume_points(ledger, self._policy)
        )
        return LedgerRevision(ledger.limit(0), ledger, staged_ledger, staged_ends)

    def _sequenced(self, standardized: DataFrame) -> DataFrame:
        return sequence_wallets(with_recorded_money(standardized), self._policy)

    def _in_stored_places(self, updates: DataFrame) -> DataFrame:
        """Join each update to the resume point of the stored row it replaces."""
        stored_points = self._ledger.read(self._ledger.partitions_of(updates)).select(
            *_ROW, "ranked", *LAG_COLUMNS
        )
        return materialize(
            with_recorded_money(
                lookup(stored_points, updates, _ROW, "inner", null_safe=True)
            )
        )

    def _take_out(
        self, tail_starts: DataFrame, updates: DataFrame | None
    ) -> tuple[DataFrame, DataFrame, TableVersion]:
        """Return the stored rows to re-rank, other rows affected by updates, and a ledger version excluding both."""
        scan_ranges = tail_starts.select(
            WALLET, "first_shift.transaction_id", "last_rank"
        )
        empty_df = self._ledger.read(())
        if updates is not None:
            scan_ranges = scan_ranges.union(
                updates.select(*_ROW, F.col("ranked") + len(LAG_COLUMNS))
            )
        agg_exprs = (
            F.count("*"),
            F.count("transaction_id"),
            F.min("transaction_id"),
            F.max("last_rank"),
        )
        range_count, id_count, min_id, max_rank = scan_ranges.agg(*agg_exprs).first()
        if not range_count:
            return empty_df, empty_df, self._ledger.published

        scan_filter = (
            F.col("transaction_id") >= min_id
            if id_count == range_count
            else F.lit(True)
        )
        scan_filter &= F.col("ranked") <= max_rank
        candidates = self._ledger.read(self._ledger.buckets_of(scan_ranges)).filter(
            scan_filter
        )
        tails = _rows_from_tail_start(candidates, tail_starts)
        affected_rows = empty_df
        # Table versions are immutable, so materialize the tails only if computing them requires a shuffle.
        tails = tails if fits_broadcast(tail_starts) else materialize(tails)
        if updates is not None:
            affected_positions = _affected_positions(updates)
            affected_rows = materialize(
                affected_positions.inside(
                    _rows_before_tail_start(candidates, tail_starts)
                )
            )
        partitions = self._ledger.partitions_of(tails.union(affected_rows))
        retained_rows = _rows_before_tail_start(
            self._ledger.read(partitions), tail_starts
        )
        retained_rows = (
            retained_rows
            if updates is None
            else affected_positions.outside(retained_rows)
        )
        return (
            tails,
            affected_rows,
            self._ledger.stage_partitions(partitions, retained_rows),
        )


def _affected_positions(df: DataFrame) -> KeySet:
    """Return the (wallet, rank) keys of the rows in ``df`` and of the rows whose lookback window includes them."""
    ranks = F.explode(F.sequence("ranked", F.col("ranked") + len(LAG_COLUMNS))).alias(
        "ranked"
    )
    return KeySet(df.select(WALLET, ranks))


def _rows_from_tail_start(df: DataFrame, tail_starts: DataFrame) -> DataFrame:
    return (
        lookup(df, tail_starts, [WALLET], null_safe=True)
        .filter(_is_shifted(df))
        .select(df.columns)
    )


def _rows_before_tail_start(df: DataFrame, tail_starts: DataFrame) -> DataFrame:
    return (
        lookup(df, tail_starts, [WALLET], null_safe=True)
        .filter(~_is_shifted(df))
        .select(df.columns)
    )


def _with_replaced_rows(df: DataFrame, updates: DataFrame, policy: Policy) -> DataFrame:
    updates = materialize(updates)
    unmatched_rows = lookup(
        df, updates.select(_PLACE), _PLACE, "left_anti", null_safe=True
    )
    return _update_lookback_rows(unmatched_rows.unionByName(updates), updates, policy)


def _with_replaced_ends(
    wallet_ends: DataFrame, updates: DataFrame | None, policy: Policy
) -> DataFrame:
    if updates is None:
        return wallet_ends
    updated_ends = _update_lookback_rows(
        wallet_ends.select(WALLET, "position", "resume.*"), updates, policy
    )
    return updated_ends.select(
        WALLET, "position", F.struct("ranked", *LAG_COLUMNS).alias("resume")
    )


def _update_lookback_rows(
    resume_points: DataFrame, updates: DataFrame, policy: Policy
) -> DataFrame:
    """Refresh each resume point's lag columns where either of its two preceding rows was updated."""
    for offset, name in enumerate(LAG_COLUMNS, 1):
        lag_values = updates.select(
            WALLET,
            (F.col("ranked") + offset).alias("ranked"),
            as_recorded(policy).alias("new"),
        )
        resume_points = (
            lookup(resume_points, lag_values, _PLACE, null_safe=True)
            .withColumn(name, F.coalesce("new", name))
            .drop("new")
        )
    return resume_points


def _is_shifted(df: DataFrame) -> Column:
    return (_position(df) >= F.col("first_shift")).eqNullSafe(True)


def _position(df: DataFrame) -> Column:
    return F.struct(*get_transaction_order_columns(df)).alias("position")


def _restore_recorded_values(ledger: DataFrame) -> DataFrame:
    return ledger.withColumns(
        {column: F.col(recorded) for column, recorded in RECORDED_COLUMN_MAP.items()}
    ).drop("total_before")


def _first_resume_points(ledger: DataFrame) -> DataFrame:
    """Return the resume point of each wallet's first row."""
    resume_point = F.struct("ranked", *LAG_COLUMNS)
    return _select_resume_point_per_wallet(
        ledger.select(WALLET, _position(ledger), resume_point.alias("resume")), F.min_by
    )


def _last_resume_points(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Return the resume point after each wallet's last row."""
    resume_point = F.struct(
        (F.col("ranked") + 1).alias("ranked"),
        as_recorded(policy).alias("previous"),
        F.col("previous").alias("second_previous"),
    )
    return _select_resume_point_per_wallet(
        _restore_recorded_values(ledger).select(
            WALLET, _position(ledger), resume_point.alias("resume")
        ),
        F.max_by,
    )


def _select_resume_point_per_wallet(
    resume_points: DataFrame, agg_func: Callable[[Column, Column], Column]
) -> DataFrame:
    """Select one resume point per wallet by rank. Aggregating each field separately avoids sorting all rows."""
    rank = F.col("resume.ranked")

    def aggregate_fields(column: Column, data_type: DataType) -> Column:
        if not isinstance(data_type, StructType):
            return agg_func(column, rank)
        fields = (
            aggregate_fields(column[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return F.when(agg_func(column.isNotNull(), rank), F.struct(*fields))

    agg_exprs = (
        aggregate_fields(F.col(name), resume_points.schema[name].dataType).alias(name)
        for name in ("position", "resume")
    )
    return resume_points.groupBy(WALLET).agg(*agg_exprs)


def _earliest_resume_points(
    rerank_wallets: DataFrame, tail_points: DataFrame
) -> DataFrame:
    """Return the resume point of each wallet's first re-ranked row, falling back to its end (null for a new wallet)."""
    return (
        rerank_wallets.select(WALLET, F.col("first_shift").alias("position"), "resume")
        .union(tail_points)
        .groupBy(WALLET)
        .agg(F.min("position").alias("position"), F.min("resume").alias("resume"))
    )


def _latest_per_wallet(resume_points: DataFrame) -> DataFrame:
    return resume_points.groupBy(WALLET).agg(
        F.max("position").alias("position"), F.max("resume").alias("resume")
    )


def _apply_resume_points(sequenced: DataFrame, resume_points: DataFrame) -> DataFrame:
    """Offset the ranks and fill the lag columns of a separately sequenced batch using each wallet's resume point."""
    second_lag_fallback = F.when(
        F.col("ranked") == 1, F.col("resume.second_previous")
    ).otherwise(F.col("resume.previous"))
    resumed_columns = {
        "previous": F.coalesce("previous", "resume.previous"),
        "second_previous": F.coalesce("second_previous", second_lag_fallback),
        "ranked": F.col("ranked") + F.coalesce(F.col("resume.ranked") - 1, F.lit(0)),
    }
    joined = lookup(
        sequenced, resume_points.select(WALLET, "resume"), [WALLET], null_safe=True
    )
    return joined.withColumns(resumed_columns).drop("resume")
