"""Aggregate per-block cell counts and return the global totals for each block's cells to that block.

One row per cell would be ten times the size of the source text. Instead, a block sends one packed message to each
reducer (the task that sums 2**32 consecutive cell IDs), and only totals above 1 are returned. There are as many
reducers as blocks, so in a very large corpus a block would have barely one cell per reducer. In that case messages go
through intermediate combiners, each aggregating many blocks' counts for one range of reducers, which keeps messages
well filled at any scale.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.arrays import (
    Counts,
    merge_counts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_sorted_indices,
    run_start_mask,
)

MESSAGE_SCHEMA = "sender int, receiver int, cells binary, counts binary"
MAX_FAN_OUT = 2**13
CELL_BITS = 32
MAX_COUNT = 2**32 - 1


def route(blocks: int, fan_out: int = MAX_FAN_OUT) -> list[int]:
    """Return the number of reducers per receiver at each hop, so that no task sends more than ``fan_out`` messages."""
    if fan_out < 2:
        raise ValueError("a task must be able to send at least two messages")
    num_hops = 1
    while fan_out**num_hops < blocks:
        num_hops += 1
    branching_factor = min(math.ceil(blocks ** (1 / num_hops)), fan_out)
    return [branching_factor**hop for hop in reversed(range(num_hops))]


def send(sender: int, cell_counts: Counts, span: int) -> pa.Table:
    """Partition sorted cells and their counts into messages for receivers that each cover ``span`` reducers."""
    cells, counts = cell_counts
    base_reducers = (cells >> CELL_BITS) // span * span
    run_starts = np.flatnonzero(run_start_mask(base_reducers))
    receivers = base_reducers[run_starts] + sender % span
    return _pack_messages(
        np.full(len(run_starts), sender),
        receivers,
        cells,
        counts,
        np.append(run_starts, len(cells)),
        span,
    )


def compute_shared_counts(messages: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Return each message's cells whose total count across all blocks exceeds 1, along with those totals."""
    span, *remaining_spans = spans
    by_receiver = messages.groupBy("receiver")
    if not remaining_spans:
        return by_receiver.applyInArrow(
            lambda inbox: _build_replies(inbox, _sum_message_counts(inbox, span), span),
            MESSAGE_SCHEMA,
        )

    def forward_counts(inbox: pa.Table) -> pa.Table:
        return send(
            inbox["receiver"][0].as_py(),
            _sum_message_counts(inbox, span),
            remaining_spans[0],
        )

    def relay_replies(inbox: pa.Table, replies: pa.Table) -> pa.Table:
        return _build_replies(
            inbox, decode_shared_counts(replies, remaining_spans[0]), span
        )

    replies = compute_shared_counts(
        by_receiver.applyInArrow(forward_counts, MESSAGE_SCHEMA), remaining_spans
    )
    return by_receiver.cogroup(replies.groupBy("sender")).applyInArrow(
        relay_replies, MESSAGE_SCHEMA
    )


def decode_shared_counts(replies: pa.Table, span: int) -> Counts:
    """Decode the replies to one sender into cells, in ascending order, and their totals."""
    cells, totals, _ = _unpack_messages(replies.sort_by("receiver"), span)
    return cells, totals


def _sum_message_counts(inbox: pa.Table, span: int) -> Counts:
    cells, counts, _ = _unpack_messages(inbox, span)
    return merge_counts([(cells, counts)])


def _build_replies(inbox: pa.Table, cell_counts: Counts, span: int) -> pa.Table:
    (cells, _, offsets), (known_cells, totals) = (
        _unpack_messages(inbox, span),
        cell_counts,
    )
    indices = find_sorted_indices(known_cells[totals > 1], cells)
    is_shared = indices >= 0
    endpoints = (inbox[name].to_numpy() for name in ("sender", "receiver"))
    return _pack_messages(
        *endpoints,
        cells[is_shared],
        totals[totals > 1][indices[is_shared]],
        lengths_to_offsets(is_shared)[offsets],
        span
    )


def _pack_messages(
    senders: np.ndarray,
    receivers: np.ndarray,
    cells: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
    span: int,
) -> pa.Table:
    """Pack each non-empty segment into a message, storing cell IDs relative to the receiver's first cell."""

    def to_binary_array(values: np.ndarray) -> pa.Array:
        byte_offsets = (values.itemsize * offsets).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(senders),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
        )

    columns = {
        "sender": senders.astype(np.int32),
        "receiver": receivers.astype(np.int32),
        "cells": to_binary_array(
            (cells % (span << CELL_BITS)).astype(_cell_dtype(span))
        ),
        "counts": to_binary_array(np.minimum(counts, MAX_COUNT).astype("<u4")),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _unpack_messages(
    messages: pa.Table, span: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    cells, counts = (messages[name].to_pylist() for name in ("cells", "counts"))
    offsets = lengths_to_offsets(
        np.array([len(packed) // 4 for packed in counts], np.int64)
    )
    base_cells = (
        messages["receiver"].to_numpy().astype(np.int64) // span * span << CELL_BITS
    )
    relative_cells = np.frombuffer(b"".join(cells), _cell_dtype(span))
    return (
        base_cells[offsets_to_segment_ids(offsets)] + relative_cells,
        np.frombuffer(b"".join(counts), "<u4"),
        offsets,
    )


def _cell_dtype(span: int) -> str:
    return "<u4" if span == 1 else "<i8"
