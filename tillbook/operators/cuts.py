"""Sample a table to find the range boundaries (cuts) that partition it into task-sized slices."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillbook.sources.scratch import materialize

ROWS_PER_SLICE_SETTING = "spark.tillbook.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 500_000
ROWS_PER_TASK_SETTING = "spark.tillbook.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000
MAX_SLICES = 2**16
SAMPLES_PER_SLICE = 32
# Slices are hash-partitioned across tasks, so each task needs several for the load to balance.
SLICES_PER_TASK = 8
# Literals are serialized with every task, so longer lists of cuts are materialized and broadcast instead.
MAX_LITERAL_CUTS = 1024
# Up to this many keys, a linear search per row is cheaper than a join.
MAX_COMPARED_KEYS = 16


def rows_per_slice(spark: SparkSession) -> int:
    """Return the maximum number of rows that a single task should sort."""
    return int(spark.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE)))


def tasks_needed(spark: SparkSession, count: int) -> int | None:
    """Return the number of tasks needed to shuffle ``count`` rows, or None if the session's partitions suffice."""
    num_tasks = math.ceil(
        count / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
    )
    return (
        num_tasks
        if num_tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
        else None
    )


def spread(rows: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Repartition about ``count`` rows by ``keys``, using enough partitions to keep the rows per task bounded."""
    num_tasks = tasks_needed(rows.sparkSession, count)
    return rows.repartition(num_tasks, *keys) if num_tasks else rows.repartition(*keys)


def small_groups(rows: DataFrame, keys: Sequence[str], count: int) -> GroupedData:
    """Group ``count`` materialized rows by high-cardinality keys.

    Map-side aggregation on such keys only wastes memory, so large inputs are repartitioned first unless a key is hot.
    """
    if (
        tasks_needed(rows.sparkSession, count)
        and not Cuts.sample(rows, keys, count).has_ties
    ):
        rows = spread(rows, keys, count)
    return rows.groupBy(*keys)


@dataclass(frozen=True)
class Cuts:
    """Ascending, JSON-encoded range boundaries that each start a new slice. Always fewer than ``MAX_SLICES``."""

    spark: SparkSession
    schema: StructType
    positions: list[str]

    @classmethod
    def sample(cls, rows: DataFrame, columns: Sequence[str], count: int) -> "Cuts":
        """Sample cuts on ``columns`` for about ``count`` rows. Input that fits one slice gets none and is not read."""
        return KeySample(rows.select(*columns), count, is_shared=False).cuts(columns)

    @property
    def has_ties(self) -> bool:
        """Whether any cut is duplicated, meaning that a single value has more rows than fit in a slice."""
        return len(set(self.positions)) < len(self.positions)

    def of_large_keys(self, keys: Sequence[str], count: int) -> "Cuts":
        """Return only the cuts needed to split hot keys: values of the leading ``keys`` too large for one task.

        A key with n cuts has fewer rows than n + 1 slices of the ``count`` rows. A single cut can fall on any key, so
        it does not indicate skew. Very small slices are merged, and trailing columns that are not needed to
        distinguish the cuts are dropped.
        """
        max_rows = rows_per_slice(self.spark)
        slice_rows = max(count / (len(self.positions) + 1), 1)
        by_key = (
            list(cuts)
            for _, cuts in groupby(
                self.positions, lambda cut: _serialize_cut(cut, keys)
            )
        )
        skewed = [
            cuts
            for cuts in by_key
            if not keys or (len(cuts) > 1 and (len(cuts) + 1) * slice_rows > max_rows)
        ]
        names = self.schema.names
        skewed_cuts = [cut for cuts in skewed for cut in cuts]
        prefix_len = len(keys) + 1
        while prefix_len < len(names) and len(
            {_serialize_cut(cut, names[:prefix_len]) for cut in skewed_cuts}
        ) < len(skewed_cuts):
            prefix_len += 1
        step = max(int(max_rows / SLICES_PER_TASK / slice_rows), 1)
        return Cuts(
            self.spark,
            self.schema[:prefix_len],
            [cut for cuts in skewed for cut in cuts[::step]],
        )

    def as_rows(self) -> DataFrame:
        return self._numbered.select("_cut.*")

    def falls_on(self, keys: Sequence[str]) -> Column | None:
        """Return a predicate for rows whose leading ``keys`` match a cut.

        Returns None if ``keys`` is empty or the cuts have more than ``MAX_COMPARED_KEYS`` distinct key values.
        """
        cut_keys = list(
            {_serialize_cut(cut, keys): cut for cut in self.positions}.values()
        )
        if not keys or len(cut_keys) > MAX_COMPARED_KEYS:
            return None
        return F.array_contains(
            replace(self, schema=self.schema[: len(keys)])._literal(cut_keys),
            F.struct(*keys),
        )

    def with_slice(
        self, rows: DataFrame, slice_col: str, condition: Column | None = None
    ) -> DataFrame:
        """Add each row's slice index, the number of cuts at or before it, as ``slice_col``.

        The binary search is unrolled so that it runs as generated code. Rows that do not match ``condition`` skip the
        search and are assigned to slice 0.
        """
        position = F.struct(*self.schema.names)
        sliced = rows.withColumns(
            {
                "_position": (
                    position if condition is None else F.when(condition, position)
                ),
                slice_col: F.lit(0),
            }
        )
        for level in reversed(range(len(self.positions).bit_length())):
            offset, stride = 2**level - 1, 2 ** (level + 1)
            midpoints = self.positions[offset::stride]
            if len(midpoints) <= MAX_LITERAL_CUTS:
                sliced = sliced.withColumn(
                    "_cut", F.get(self._literal(midpoints), slice_col)
                )
            else:
                level_cuts = self._numbered.filter(F.col("number") % stride == offset)
                cuts_by_slice = level_cuts.select(
                    F.shiftright("number", level + 1).alias(slice_col), "_cut"
                )
                sliced = sliced.join(F.broadcast(cuts_by_slice), slice_col, "left")
            in_upper_half = F.when(F.col("_position") >= F.col("_cut"), 1).otherwise(0)
            sliced = sliced.withColumn(
                slice_col, F.col(slice_col) * 2 + in_upper_half
            ).drop("_cut")
        return sliced.drop("_position")

    @cached_property
    def _numbered(self) -> DataFrame:
        cuts = F.posexplode(self._literal(self.positions)).alias("number", "_cut")
        numbered = self.spark.range(1, numPartitions=1).select(cuts)
        return (
            numbered
            if len(self.positions) <= MAX_LITERAL_CUTS
            else materialize(numbered)
        )

    def _literal(self, positions: Sequence[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(positions)}]"), ArrayType(self.schema.toNullable())
        )


class KeySample:
    """A reusable sample of a table's key columns for computing cuts on any of them. Drawn lazily on first use."""

    def __init__(
        self, keys: DataFrame, count: int | None = None, is_shared: bool = True
    ):
        self._keys = keys
        self._count = count
        self._is_shared = is_shared

    def cuts(self, columns: Sequence[str]) -> Cuts:
        """Compute cuts on ``columns``, ignoring any that are not in the sample."""
        columns = [column for column in columns if column in self._keys.columns]
        spark = self._keys.sparkSession
        schema = self._keys.select(*columns).schema
        sample, num_slices = self._drawn
        if num_slices == 1:
            return Cuts(spark, schema, [])
        # The sample is sorted in a single task, but has at most about MAX_SLICES * SAMPLES_PER_SLICE rows.
        lower_bounds = (
            sample.select(F.struct(*columns).alias("position"))
            .withColumn("slice", F.ntile(num_slices).over(Window.orderBy("position")))
            .groupBy("slice")
            .agg(F.to_json(F.min("position")))
        )
        return Cuts(
            spark, schema, [bound for _, bound in sorted(lower_bounds.collect())[1:]]
        )

    @cached_property
    def count(self) -> int:
        """The number of rows in the source table."""
        return self._keys.count() if self._count is None else self._count

    @cached_property
    def _drawn(self) -> tuple[DataFrame, int]:
        spark, count = self._keys.sparkSession, self.count
        if count <= rows_per_slice(spark):
            return self._keys, 1
        num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_slices = min(
            max(math.ceil(count / rows_per_slice(spark)), num_tasks * SLICES_PER_TASK),
            MAX_SLICES,
        )
        sample = self._keys.sample(
            min(1.0, num_slices * SAMPLES_PER_SLICE / count), seed=0
        )
        return materialize(sample) if self._is_shared else sample, num_slices


def _serialize_cut(cut: str, columns: Sequence[str]) -> str:
    """Serialize the given columns of a cut to a string, preserving full decimal precision."""
    values = json.loads(cut, parse_float=str)
    return repr([values.get(column) for column in columns])
