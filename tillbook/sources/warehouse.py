"""Versioned Parquet tables that follow the write-audit-publish pattern.

Spark writes each table version to a new folder, ``<layer>/<table>/<version>``. A small, numbered release manifest
lists the folders visible to readers, so publishing any number of tables takes a single rename and a job that fails
midway has no visible effect. Data is never overwritten or deleted.
"""

import json
import threading
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.schema import HIGH_CARDINALITY_COLUMNS
from tillbook.session import setting
from tillbook.sources import catalog
from tillbook.sources.files import Folder
from tillbook.sources.scratch import new_scratch_location

PARTITION_COLUMN = "table_partition"
RELEASES_DIR = "_releases"
# Compaction threshold: this many folders in one partition and generation merge into one next-generation folder.
FOLDERS_PER_MERGE = 8
# Maximum number of partitions a task writes concurrently before it falls back to sorting its rows.
OPEN_PARTITIONS = 32
# Dictionary encoding is slow for high-cardinality columns, and zstd level 1 compresses transactions better without it.
TRANSACTION_ENCODING = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    **{
        f"parquet.enable.dictionary#{column}": "false"
        for column in HIGH_CARDINALITY_COLUMNS
    },
}

_publish_lock = threading.Lock()


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one table snapshot. ``partitioning`` is the SQL expression that computes a row's partition."""

    name: str
    version: str
    schema: dict
    folders: list[str]
    partitioning: str | None = None
    notes: dict = field(default_factory=dict)

    @property
    def partitions(self) -> set[int]:
        return set(map(_parse_partition, self.folders))

    def folders_of(self, partitions: Collection[int]) -> list[str]:
        """Return the folders of the given partitions. An unpartitioned table is treated as partition 0."""
        return [
            folder for folder in self.folders if _parse_partition(folder) in partitions
        ]

    def added_to(self, base: "TableVersion | None") -> "TableVersion":
        """Return this version appended to ``base``, or unchanged if there is no base version."""
        return replace(self, folders=base.folders + self.folders) if base else self


@dataclass
class Release:
    """Manifest of published ``tables``, completed but unpublished ``drafts``, and each job's batch ``progress``."""

    number: int = 0
    tables: dict[str, TableVersion] = field(default_factory=dict)
    drafts: dict[str, TableVersion] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)

    def has_reached(self, job: str, batch_id: int) -> bool:
        """Return whether the job has already published this batch or a later one."""
        return job in self.progress and self.progress[job] >= batch_id


class Warehouse:
    """Tables stored under one root location, named ``layer.table``. Each table supports only one writer at a time.

    If ``serves_names`` is true, published tables can immediately be queried by name in the session, including in SQL.
    """

    def __init__(self, spark: SparkSession, location: str, serves_names: bool = True):
        self.spark = spark
        self.serves_names = serves_names
        self.folder = Folder(spark, location)
        self._latest_release = 0

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space, for results that need not outlive the application."""
        return cls(spark, new_scratch_location(spark, "warehouse"), serves_names=False)

    def __contains__(self, name: str) -> bool:
        return name in self.release().tables

    def release(self) -> Release:
        """Load the latest release. Open tables from the same release to get a consistent snapshot."""
        number = self._latest_release = self._find_latest_release()
        if not number:
            return Release()
        manifest = json.loads(self.folder.read_text(_get_release_path(number)))
        for section in ("tables", "drafts"):
            manifest[section] = {
                name: TableVersion(**table) for name, table in manifest[section].items()
            }
        return Release(**manifest)

    def table(self, name: str) -> TableVersion:
        """Return the published version of a table."""
        table = self.release().tables.get(name)
        if table is None:
            raise LookupError(f"{name} is not published in {self.folder.location}")
        return table

    def read(self, name: str) -> DataFrame:
        """Read the published snapshot of a table. Later releases do not affect the returned DataFrame."""
        return self.open(self.table(name))

    def open(
        self, table: TableVersion, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table version, published or not, optionally pruned to the given partitions."""
        schema = StructType.fromJson(table.schema)
        folders = table.folders if partitions is None else table.folders_of(partitions)
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*map(self.folder.path, folders))

    def stage(
        self,
        name: str,
        rows: DataFrame,
        partitioning: str | None = None,
        generation: int = 0,
    ) -> TableVersion:
        """Write a new table version without publishing it."""
        if partitioning is None:
            write_options = (
                TRANSACTION_ENCODING if "transaction_id" in rows.columns else {}
            )
            return self._write(name, rows, generation, **write_options)
        # Rebalance to produce well-sized files and split skewed partitions across tasks.
        rebalanced_df = rows.withColumn(PARTITION_COLUMN, F.expr(partitioning)).hint(
            "rebalance", PARTITION_COLUMN
        )
        return replace(
            self._write(name, rebalanced_df, generation), partitioning=partitioning
        )

    def stage_in_place(
        self, name: str, rows: DataFrame, partitioning: str | None
    ) -> TableVersion:
        """Like :meth:`stage`, but without a shuffle or sort. Use when there are few partitions.

        Intended for frequently updated tables. All their versions stay on disk, so stronger compression is used.
        """
        output_df = (
            rows
            if partitioning is None
            else rows.withColumn(PARTITION_COLUMN, F.expr(partitioning))
        )
        with setting(
            rows.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            str(OPEN_PARTITIONS + 1),
        ):
            return replace(
                self._write(name, output_df, compression="zstd"),
                partitioning=partitioning,
            )

    def stage_split(
        self, rows: DataFrame, condition: Column, name: str, other_name: str
    ) -> list[TableVersion]:
        """In one pass, stage the rows that match ``condition`` as ``name`` and all others as ``other_name``."""
        staged = self._write(
            name, rows.withColumn(PARTITION_COLUMN, F.when(condition, 0).otherwise(1))
        )
        matched_folders = staged.folders_of([0])
        unmatched_folders = staged.folders_of([1])
        return [
            replace(staged, folders=matched_folders),
            replace(staged, name=other_name, folders=unmatched_folders),
        ]

    def appended(self, staged: TableVersion) -> TableVersion:
        """Return a version that appends the staged rows to the published table."""
        return self.consolidated(
            staged.added_to(self.release().tables.get(staged.name))
        )

    def consolidated(self, table: TableVersion) -> TableVersion:
        """Apply tiered compaction: n appends result in O(log n) folders per partition and O(log n) rewrites per row."""
        tiers = {
            folder: (_parse_generation(folder), _parse_partition(folder))
            for folder in table.folders
        }
        full_tiers = {
            tier
            for tier, count in Counter(tiers.values()).items()
            if count >= FOLDERS_PER_MERGE
        }
        if not full_tiers:
            return table
        generation, _ = min(full_tiers)
        to_compact = {
            folder
            for folder, tier in tiers.items()
            if tier in full_tiers and tier[0] == generation
        }
        df = self.open(replace(table, folders=sorted(to_compact)))
        compacted = self.stage(table.name, df, table.partitioning, generation + 1)
        return self.consolidated(
            replace(
                table, folders=sorted(tiers.keys() - to_compact) + compacted.folders
            )
        )

    def publish(
        self, *tables: TableVersion, progress: Mapping[str, int] | None = None
    ) -> None:
        """Atomically publish ``tables``, replacing their previous versions."""

        def update_release(release: Release) -> None:
            for table in tables:
                release.tables[table.name] = table
                release.drafts.pop(table.name, None)
            release.progress.update(progress or {})

        self._amend(update_release)
        if self.serves_names:
            self.serve([table.name for table in tables])

    def serve(self, names: Collection[str] | None = None) -> None:
        """Register published tables (default: all) in the session catalog, including those from other applications."""
        catalog.serve(self.spark, self.folder, lambda: self.release().tables, names)

    def keep_draft(self, table: TableVersion) -> None:
        """Save a completed version as an unpublished draft so that a restarted job can recover it."""
        self._amend(lambda release: release.drafts.update({table.name: table}))

    def store(
        self, name: str, rows: DataFrame, partitioning: str | None = None
    ) -> DataFrame:
        """Publish ``rows`` as the full contents of a table and return the stored DataFrame."""
        table = self.stage(name, rows, partitioning)
        self.publish(table)
        return self.open(table)

    def _write(
        self, name: str, rows: DataFrame, generation: int = 0, **options: str
    ) -> TableVersion:
        version = uuid4().hex + (f"-{generation}" if generation else "")
        folder = f"{name.replace('.', '/')}/{version}"
        if PARTITION_COLUMN in rows.columns:
            rows.write.options(**options).partitionBy(PARTITION_COLUMN).parquet(
                self.folder.path(folder)
            )
            folders = [
                f"{folder}/{part}"
                for part in self.folder.names(folder)
                if part.startswith(f"{PARTITION_COLUMN}=")
            ]
        else:
            rows.write.options(**options).parquet(self.folder.path(folder))
            folders = [folder]
        return TableVersion(
            name,
            version,
            rows.drop(PARTITION_COLUMN).schema.toNullable().jsonValue(),
            folders,
        )

    def _find_latest_release(self) -> int:
        """Find the latest release number by exponential search.

        Release numbers are contiguous, so there is no need to list the many manifests that a stream produces.
        """
        number, step = self._latest_release, 1
        while step:
            if self.folder.exists(_get_release_path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number

    def _amend(self, update_fn: Callable[[Release], None]) -> None:
        while True:
            # Optimistic concurrency: if another application commits the next release first, retry on top of it.
            with _publish_lock, suppress(FileExistsError):
                release = self.release()
                update_fn(release)
                release.number += 1
                pending_path = f"{RELEASES_DIR}/{uuid4().hex}.pending"
                self.folder.write_text(pending_path, json.dumps(asdict(release)))
                self.folder.move(pending_path, _get_release_path(release.number))
                return


def _parse_partition(folder: str) -> int:
    return int(folder.partition(f"/{PARTITION_COLUMN}=")[2] or 0)


def _parse_generation(folder: str) -> int:
    return int(folder.split("/")[2].partition("-")[2] or 0)


def _get_release_path(number: int) -> str:
    return f"{RELEASES_DIR}/{number:012d}.json"
