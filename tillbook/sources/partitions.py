"""Incremental updates to large warehouse tables that rewrite only the partitions affected by a batch."""

import math
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tillbook.operators.key_sets import KeySet
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.schema import WALLET
from tillbook.sources.warehouse import OPEN_PARTITIONS, TableVersion, Warehouse

MAX_PARTITIONS = 4096
ROWS_PER_PARTITION = 10_000_000
# Partitions with the same value of partition // BUCKET_STRIDE belong to the same wallet bucket.
BUCKET_STRIDE = 100_000


@dataclass(frozen=True)
class Layout:
    """Partitioning scheme for new tables. Existing tables keep the layout they were created with.

    IDs and dates are partitioned by range, so a batch of recent rows affects few partitions. Partition numbers are
    taken modulo the partition count, which bounds the number of partitions for any range of IDs or dates.
    """

    partitions: int = 1024
    ids_per_partition: int = ROWS_PER_PARTITION
    days_per_partition: int = 7

    @classmethod
    def for_rows(cls, row_count: int, policy: Policy = DEFAULT_POLICY) -> "Layout":
        """Return a layout sized for about ``row_count`` transactions over the business period."""
        num_partitions = min(
            max(math.ceil(row_count / ROWS_PER_PARTITION), 1), MAX_PARTITIONS
        )
        days = (policy.last_date - policy.first_date).days + 1
        return cls(
            num_partitions,
            max(ROWS_PER_PARTITION, row_count // num_partitions),
            math.ceil(days / num_partitions),
        )

    def by_id(self) -> str | None:
        return _build_pmod_expr(
            f"coalesce(transaction_id, 0) div {self.ids_per_partition}", self.partitions
        )

    def by_wallet_and_id(self) -> str | None:
        """Partition by wallet hash bucket, then by ID range, so that reading one wallet scans few others."""
        num_buckets = math.isqrt(self.partitions)
        id_range_expr = Layout(
            self.partitions // num_buckets, self.ids_per_partition * num_buckets
        ).by_id()
        return (
            f"{self.by_wallet()} * {BUCKET_STRIDE} + {id_range_expr}"
            if num_buckets > 1
            else id_range_expr
        )

    def by_date(self, column: str) -> str | None:
        return _build_pmod_expr(
            f"unix_date(date({column})) div {self.days_per_partition}", self.partitions
        )

    def by_wallet(self) -> str | None:
        """Partition by wallet hash. Intended for tables with one row per wallet, which are much smaller."""
        return _build_pmod_expr(f"xxhash64({WALLET})", math.isqrt(self.partitions))


class PartitionedTable:
    """A snapshot of a published table taken at construction, with methods to stage its next version.

    The staging methods scan their inputs more than once, so pass materialized DataFrames.
    """

    def __init__(self, warehouse: Warehouse, name: str, partitioning: str | None):
        self._warehouse = warehouse
        self._name = name
        self.published = warehouse.release().tables.get(name)
        self._partitioning = (
            self.published.partitioning if self.published else partitioning
        )

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the partitions that the rows of ``df`` map to. The result size is bounded by the layout."""
        if self._partitioning is None:
            return {0}
        return {
            partition
            for (partition,) in df.selectExpr(self._partitioning).distinct().collect()
        }

    def buckets_of(self, df: DataFrame) -> set[int]:
        """Return all published partitions that may contain rows for the wallets in ``df``."""
        buckets = {partition // BUCKET_STRIDE for partition in self.partitions_of(df)}
        return {
            partition
            for partition in self.published.partitions
            if partition // BUCKET_STRIDE in buckets
        }

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        return self._warehouse.open(self.published, partitions)

    def stage_whole(self, df: DataFrame) -> TableVersion:
        """Stage a version that contains only ``df``."""
        return stage_partitioned(self._warehouse, self._name, df, self._partitioning)

    def stage_partitions(
        self, partitions: Collection[int], df: DataFrame
    ) -> TableVersion:
        """Stage a version that overwrites ``partitions`` with ``df``."""
        staged = self.stage_whole(df)
        if not self.published:
            return staged
        replaced_folders = set(self.published.folders_of(partitions))
        unchanged_folders = [
            folder
            for folder in self.published.folders
            if folder not in replaced_folders
        ]
        return replace(staged, folders=unchanged_folders + staged.folders)

    def stage_merge(
        self, key_cols: Sequence[str], upserts_df: DataFrame, deletes_df: DataFrame
    ) -> TableVersion:
        """Stage a version that deletes the keys in ``deletes_df`` and upserts ``upserts_df``.

        Keys are only matched in the partitions of the input rows, so a row that changes partition must also be listed
        in ``deletes_df``.
        """
        if not self.published:
            return self.stage_whole(upserts_df)
        changes_df = upserts_df.select(deletes_df.columns).union(deletes_df)
        partitions = self.partitions_of(changes_df)
        unchanged_df = KeySet(changes_df.select(*key_cols).distinct()).outside(
            self.read(partitions)
        )
        return self.stage_partitions(partitions, unchanged_df.unionByName(upserts_df))


def stage_partitioned(
    warehouse: Warehouse, name: str, df: DataFrame, partitioning: str | None
) -> TableVersion:
    """Stage a table with :class:`Layout` partitioning, shuffling only when needed to avoid many small files."""
    if partitioning is None or _max_partition_count(partitioning) <= OPEN_PARTITIONS:
        return warehouse.stage_in_place(name, df, partitioning)
    return warehouse.stage(name, df, partitioning)


def _max_partition_count(partitioning: str) -> float:
    """Return the maximum cardinality of an expression built with :func:`_build_pmod_expr`, or infinity otherwise."""
    moduli = re.findall(r"pmod\(.*?, ([1-9]\d*)\)", partitioning)
    return math.prod(map(int, moduli)) if moduli else math.inf


def _build_pmod_expr(expr: str, num_partitions: int) -> str | None:
    return f"pmod({expr}, {num_partitions})" if num_partitions > 1 else None
