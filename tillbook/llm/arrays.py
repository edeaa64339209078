"""NumPy helpers for flat arrays that hold one segment per text. Segment ``i`` is ``offsets[i]:offsets[i + 1]``."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

Counts = tuple[np.ndarray, np.ndarray]
# Number of keys a task pre-aggregates before flushing their counts to the shuffle.
MAX_BUFFERED_KEYS = 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()


def find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in an ascending array, or -1 if it is not found."""
    if not len(sorted_array):
        return np.full(values.shape, -1)
    positions = np.searchsorted(sorted_array, values)
    return np.where(sorted_array.take(positions, mode="clip") == values, positions, -1)


def count_values(values: np.ndarray) -> Counts:
    """Return the distinct values in ascending order and their counts."""
    values = np.sort(values)
    run_starts = np.flatnonzero(run_start_mask(values))
    return values[run_starts], np.diff(run_starts, append=len(values))


def aggregate_count_stream(partial_counts: Iterable[Counts]) -> Iterator[Counts]:
    """Partially aggregate a stream of key counts in bounded memory. A key may be emitted more than once."""
    buffer: list[Counts] = []
    for batch in partial_counts:
        buffer.append(batch)
        if sum(len(keys) for keys, _ in buffer[1:]) > MAX_BUFFERED_KEYS // 2:
            buffer = [merge_counts(buffer)]
            if len(buffer[0][0]) > MAX_BUFFERED_KEYS:
                yield buffer.pop()
    if buffer:
        yield merge_counts(buffer)


def merge_counts(partial_counts: Iterable[Counts]) -> Counts:
    """Return the distinct keys in ascending order and their summed counts."""
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys)
    run_starts = np.flatnonzero(run_start_mask(keys[order]))
    return keys[order[run_starts]], np.add.reduceat(
        counts[order], run_starts, dtype=np.int64
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
