"""Split a table into ordered, equally sized shards using histogram sort (Kale and Krishnan, 1993).

Candidate boundaries (probes) are sampled from the keys, and one aggregation counts the exact bytes below each of them.
If no probe is close enough to a target boundary, more are sampled between the two that enclose it. These passes read
only keys and sizes. Full rows are shuffled once, after all boundaries are known.
"""

import json
import math
from bisect import bisect_right
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.columns import with_passthrough_columns, restore
from tillbook.operators.cuts import Cuts
from tillbook.sources.scratch import materialize_observed

# Per-document storage overhead on top of the text.
ID_BYTES = 8
MAX_RANGES = 2**15
MIN_PROBES = 512
PROBES_PER_BOUNDARY = 4
# An all-null key. No row sorts before it.
LOWEST_KEY = "{}"


class _Probe(NamedTuple):
    """A candidate boundary key (JSON, or None for the end of the table) with the exact byte and row counts below it."""

    key: str | None
    bytes_below: int
    rows_below: int


def shard_documents(
    docs: DataFrame, num_shards: int, tolerance: float = 0.01
) -> DataFrame:
    """Shuffle documents deterministically into shards of equal byte size, adding ``size``, ``shard`` and ``slot``.

    Rows are ordered by text hash, which keeps duplicates adjacent, then by ``doc_id``. Null text counts as zero bytes.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + ID_BYTES
    return assign_shards(
        docs, num_shards, [F.xxhash64("text"), F.col("doc_id")], size, tolerance
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    sort_keys: Sequence[Column],
    size: Column,
    tolerance: float = 0.01,
    task_bytes: int = 2**27,
) -> DataFrame:
    """Add ``size`` and contiguous, zero-based ``shard`` and ``slot`` indices, ordered by integer or string keys.

    Each shard deviates from the mean size by at most the fraction ``tolerance`` or the largest row, whichever is
    greater. Rows with the same leading keys are split across shards only if that bound requires it. Shards larger than
    ``task_bytes`` are sorted by multiple tasks.

    Null keys sort first, and null or negative sizes count as 0. Rows with identical keys, such as duplicates, always
    get the same shard and consecutive slots. With fewer rows than shards, some shards are empty. Other columns are
    preserved unless an added column has the same name.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keys = {f"key{position}": column for position, column in enumerate(sort_keys)}
    keyed_df = with_passthrough_columns(
        df, size=F.greatest(size.cast("bigint"), F.lit(0)), **keys
    )
    histogram = _Histogram(keyed_df.select(*keys, "size"))
    ranges_per_shard = max(
        1,
        min(
            math.ceil(histogram.bytes / num_shards / task_bytes),
            MAX_RANGES // num_shards,
        ),
    )
    num_ranges = num_shards * ranges_per_shard
    # Each end of a shard may use half of the tolerance, capped at a fraction of one task's input.
    starts = histogram.range_starts(
        num_ranges,
        slack=histogram.bytes * min(tolerance / num_shards, 0.5 / num_ranges) / 2,
    )

    slot_offsets = [
        start.rows_below - starts[i - i % ranges_per_shard].rows_below
        for i, start in enumerate(starts)
    ]
    slot_offset = F.get(
        F.from_json(F.lit(json.dumps(slot_offsets)), "array<bigint>"), "range"
    )
    window = (
        Window.partitionBy("range")
        .orderBy(*keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partitioned_df = (
        histogram.cuts(starts)
        .with_slice(keyed_df, "range")
        .repartitionById(num_ranges, F.col("range"))
    )
    # Deriving the shard from the window stops downstream filters on it from being pushed into the binary search.
    shard = F.floor(F.first("range").over(window) / ranges_per_shard).cast("int")
    return restore(
        partitioned_df,
        df,
        "size",
        shard=shard,
        slot=slot_offset + F.row_number().over(window) - 1,
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one new directory per shard. Reading its files in name order yields the rows in slot order."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


class _Histogram:
    """Finds range boundaries by scanning a table's materialized keys and sizes."""

    def __init__(self, sizes_df: DataFrame):
        self._sizes, totals = materialize_observed(
            sizes_df, bytes=F.sum("size"), rows=F.count("*"), most=F.max("size")
        )
        self._schema = self._sizes.drop("size").schema
        self.bytes = totals["bytes"] or 0
        self._rows = totals["rows"]
        self._largest = totals["most"] or 0

    def range_starts(self, num_ranges: int, slack: float) -> list[_Probe]:
        """Return the start of each range, within ``slack`` bytes of its target or as close as row boundaries allow."""
        targets = [self.bytes * i / num_ranges for i in range(1, num_ranges)]
        first_probe = _Probe(LOWEST_KEY, 0, 0)
        probes = [first_probe, _Probe(None, self.bytes, self._rows)]
        for prefix_length in range(1, len(self._schema) + 1):
            probes = self._refine(
                probes, targets, slack, self._schema.names[:prefix_length]
            )
            slack = max(slack, self._largest / 2)
        return [first_probe, *(_nearest_probe(probes, target) for target in targets)]

    def cuts(self, probes: Sequence[_Probe]) -> Cuts:
        return Cuts(
            self._sizes.sparkSession,
            self._schema,
            [probe.key for probe in probes[1:] if probe.key],
        )

    def _refine(
        self,
        probes: list[_Probe],
        targets: list[float],
        slack: float,
        columns: list[str],
    ) -> list[_Probe]:
        while missed := [
            target
            for target in targets
            if abs(_nearest_probe(probes, target).bytes_below - target) > slack
        ]:
            sample_size = max(MIN_PROBES, PROBES_PER_BOUNDARY * len(missed))
            sampled_keys = self._draw(
                probes,
                {_find_bin(probes, target) for target in missed},
                columns,
                sample_size,
            )
            if not sampled_keys:
                break
            bins = sorted({_find_bin(probes, target) for target in targets})
            keys = (
                key
                for i in bins
                for key in (probes[i].key, *sampled_keys.get(i, ()), probes[i + 1].key)
            )
            probes = self._measure(
                [key for key in dict.fromkeys(keys) if key not in (LOWEST_KEY, None)]
            )
        return probes

    def _draw(
        self,
        probes: list[_Probe],
        bins: Collection[int],
        columns: list[str],
        sample_size: int,
    ) -> dict[int, list]:
        """Sample new keys from each bin, in ascending order. Bins containing only their probe's key are omitted."""
        cuts, key = self.cuts(probes), F.struct(*columns)
        sample_hash = F.xxhash64(F.to_json(key), F.lit(probes[min(bins)].rows_below))
        is_candidate = F.col("bin").isin(*bins) & ~F.to_json(key).isin(
            LOWEST_KEY, *cuts.positions
        )
        # A filter on the bin would be pushed down into the binary search, doubling the expression size at each level.
        sampled_df = (
            cuts.with_slice(self._sizes, "bin")
            .withColumn("lot", F.when(is_candidate, sample_hash))
            .groupBy("bin", F.pmod("lot", sample_size // len(bins)))
            .agg(F.min_by(key, "lot").alias("key"))
            .filter(F.col("key").isNotNull())
            .groupBy("bin")
            .agg(
                F.transform(
                    F.sort_array(F.collect_list("key")), lambda value: F.to_json(value)
                )
            )
        )
        return dict(sampled_df.collect())

    def _measure(self, keys: list[str]) -> list[_Probe]:
        binned_df = Cuts(self._sizes.sparkSession, self._schema, keys).with_slice(
            self._sizes, "bin"
        )
        totals = {
            i: (size, count)
            for i, size, count in binned_df.groupBy("bin")
            .agg(F.sum("size"), F.count("*"))
            .collect()
        }
        probes = [_Probe(LOWEST_KEY, 0, 0)]
        for i, key in enumerate([*keys, None]):
            size, count = totals.get(i, (0, 0))
            probes.append(
                _Probe(
                    key, probes[-1].bytes_below + size, probes[-1].rows_below + count
                )
            )
        return probes


def _find_bin(probes: Sequence[_Probe], target: float) -> int:
    return (
        bisect_right(
            probes, target, hi=len(probes) - 1, key=lambda probe: probe.bytes_below
        )
        - 1
    )


def _nearest_probe(probes: Sequence[_Probe], target: float) -> _Probe:
    i = _find_bin(probes, target)
    return min(probes[i : i + 2], key=lambda probe: abs(probe.bytes_below - target))
