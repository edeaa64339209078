"""Prefix filtering with token combinations (Wang, Xiao, Qin, Wang, Zhang and Ishikawa, 2016).

The similarity threshold limits how many of a set's tokens can be missing from a similar set. Standard prefix filtering
indexes the rarest tokens, one more than that limit. When even those are frequent, many sets share one by chance. Tokens
are therefore grouped into classes by frequency, and a class of order k is indexed by combinations of k tokens. Two sets
with no common combination share at most k - 1 tokens of that class, so each additional token counts as a mismatch. The
prefix is extended until the mismatches exceed the limit, which guarantees that similar sets share a signature.

To limit the number of combinations, frequent classes are hash-partitioned, with more partitions for larger sets. Two
sets are matched at the split level of the smaller one, so each set also emits signatures for the levels of any smaller
sets it could match.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from tillbook.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
)

MAX_SIGNATURES_PER_TOKEN = 16


def signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    size: int,
    threshold: Fraction,
    class_limits: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the signatures of a set of ``size`` tokens from its shared tokens, sorted by ascending frequency.

    Tokens with a frequency up to the first of ``class_limits`` are indexed individually, those up to the second in
    pairs, and so on. Each signature is returned with its reach: an upper bound on the overlap with any set that first
    matches on that signature.
    """
    min_overlap = math.ceil(threshold * size)
    class_limits = _cap_class_limits(class_limits, float(threshold))
    orders = 1 + np.searchsorted(class_limits, frequencies)
    per_level = []
    for level in range(
        _split_level(min_overlap, threshold, class_limits),
        _split_level(size, threshold, class_limits) + 1,
    ):
        # At level 0 the set has too few tokens to use combinations.
        num_parts = 2**level // 2
        classes = (
            np.where(orders > 1, orders * num_parts + tokens % num_parts, 0)
            if num_parts
            else np.zeros_like(orders)
        )
        per_level.append(
            _combinations(
                tokens,
                orders if num_parts else np.ones_like(orders),
                classes,
                min_overlap,
            )
        )
    hashes, max_overlaps = map(np.concatenate, zip(*per_level))
    sort_indices = np.lexsort((-max_overlaps, hashes))
    distinct_indices = sort_indices[run_start_mask(hashes[sort_indices])]
    return hashes[distinct_indices], max_overlaps[distinct_indices]


def _cap_class_limits(class_limits: Sequence[int], threshold: float) -> Sequence[int]:
    """Merge the highest orders to cap the signature count when a low threshold gives long prefixes and few partitions."""
    order = len(class_limits) + 1
    tokens_per_part = math.ceil(4 * sum(range(order)) * (1 - threshold) / threshold**2)
    if (
        math.comb(tokens_per_part + order - 1, order)
        <= MAX_SIGNATURES_PER_TOKEN * tokens_per_part
    ):
        return class_limits
    return _cap_class_limits(class_limits[:-1], threshold)


def _split_level(size: int, threshold: Fraction, class_limits: Sequence[int]) -> int:
    """Return the finest split level that extends the prefix by at most half of the remaining tokens."""
    extension_per_part = sum(range(len(class_limits) + 1))
    return (
        int(threshold * size / (2 * extension_per_part)).bit_length()
        if class_limits
        else 0
    )


def _combinations(
    tokens: np.ndarray, orders: np.ndarray, classes: np.ndarray, min_overlap: int
) -> tuple[np.ndarray, ...]:
    by_class = np.argsort(classes, kind="stable")
    rank = np.argsort(by_class)
    class_start = np.maximum.accumulate(
        np.arange(len(tokens)) * run_start_mask(classes[by_class])
    )[rank]
    ends_combination = rank - class_start >= orders - 1
    max_overlap = len(tokens) - (np.cumsum(ends_combination) - ends_combination)

    # Build each combination backwards from its last token, within one class. Its hash is the sum of its tokens.
    last = np.flatnonzero(ends_combination & (max_overlap >= min_overlap))
    sums, first_rank = tokens[last], rank[last]
    hashes, max_overlaps = [], []
    for length in range(1, orders.max(initial=1) + 1):
        is_complete = orders[last] == length
        hashes.append(sums[is_complete])
        max_overlaps.append(max_overlap[last[is_complete]])
        num_choices = np.where(is_complete, 0, first_rank - class_start[last])
        parents = offsets_to_segment_ids(lengths_to_offsets(num_choices))
        first_rank = concat_ranges(class_start[last], num_choices)
        last = last[parents]
        sums = sums[parents] + tokens[by_class[first_rank]]
    return np.concatenate(hashes), np.concatenate(max_overlaps)
