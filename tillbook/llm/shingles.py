"""Build each document's set of word shingles, ordered by ascending corpus frequency.

Shingles are 64-bit hashes. Counting them is the only step that shuffles data for every word in the corpus, so the
payload is kept small: each block of documents pre-aggregates its counts and shuffles them as packed arrays (see
``cell_counts``). A shingle that appears in every document therefore costs one entry per block.
"""

import math
from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    count_values,
    offsets_to_segment_ids,
    find_sorted_indices,
    concat_ranges,
    run_start_mask,
    sort_segments,
)
from tillbook.llm.cell_counts import (
    MAX_FAN_OUT,
    MESSAGE_SCHEMA,
    compute_shared_counts,
    decode_shared_counts,
    route,
    send,
)
from tillbook.llm.texts import (
    ROW_BYTES,
    SPLIT_AT_WHITESPACE,
    Words,
    chunks,
    hash_values,
    text_bytes,
)
from tillbook.sources.scratch import materialize

BLOCK_BYTES = 2**22
# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SETS_SCHEMA = "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, tokens array<bigint>, frequencies array<bigint>"


def shingle_sets(texts: Sequence[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles and their offsets. Fewer than ``width`` words form one shingle."""
    words = Words.of(texts, SPLIT_AT_WHITESPACE)
    word_hashes = hash_values(words.vocabulary)[words.ids]
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    lengths = np.repeat(words.counts, counts)
    shingles = word_hashes[starts]
    for i in range(1, width):
        extended = (shingles ^ shingles >> 32) * MULTIPLIER + word_hashes.take(
            starts + i, mode="clip"
        )
        shingles = np.where(i < lengths, extended, shingles)

    offsets = lengths_to_offsets(counts)
    sort_segments(shingles, offsets)
    is_first = run_start_mask(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def ranked_sets(
    docs: DataFrame,
    width: int,
    min_shared: float,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``text_hash``, ``n_shingles`` and a ``digest`` of its shingle set.

    ``tokens`` holds the shingles that also occur in other documents, sorted by ascending ``frequencies``, then by
    value. If they make up less than the fraction ``min_shared`` of the set, no other set can reach that similarity, so
    both arrays are empty and the digest is null, as for a text with no words.

    Shingles are counted in hash buckets (cells), 2**32 per block of the corpus. The few that collide get the sum of
    their counts. That sum is the same for every document and never an underestimate, so the ordering is still valid
    for a similarity join.
    """
    texts_df, blocks = assign_blocks(docs, block_bytes)
    by_block = texts_df.groupBy("block")
    spans = route(blocks, fan_out)
    messages_df = by_block.applyInArrow(
        lambda rows: _count_block(rows, width, blocks, spans[0]), MESSAGE_SCHEMA
    )
    counts_by_sender = compute_shared_counts(messages_df, spans).groupBy("sender")
    rank = partial(
        _rank_block, width=width, blocks=blocks, span=spans[0], min_shared=min_shared
    )
    return by_block.cogroup(counts_by_sender).applyInArrow(
        lambda rows, counts: rank(rows, counts), _SETS_SCHEMA
    )


def assign_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Assign documents to blocks of about ``block_bytes`` and return them with the number of blocks.

    The output has ``doc_id``, ``text_hash``, ``text`` and ``block``. Assignments are stable across scans, and even
    exact duplicate rows are spread across blocks.
    """
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64("text").alias("text_hash"),
        text_bytes().alias("text"),
    )
    row_hash = F.xxhash64("doc_id", "text_hash")
    row_size = F.length("text") + ROW_BYTES
    group_sizes_df = texts_df.groupBy(row_hash).agg(
        F.sum(row_size).alias("all"), F.max(row_size).alias("one")
    )
    total_bytes, max_duplicate_bytes = group_sizes_df.agg(
        F.sum("all"), F.max(F.col("all") - F.col("one"))
    ).first()
    if total_bytes and max_duplicate_bytes > block_bytes:
        # Exact duplicates need a generated ID to tell them apart. Materialize it so it is stable across task retries.
        texts_df = materialize(
            texts_df.withColumn("lot", F.xxhash64(F.monotonically_increasing_id()))
        )
        row_hash = F.col("lot")
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(math.ceil((total_bytes or 0) / block_bytes), num_partitions)
    return (
        texts_df.withColumn("block", F.pmod(row_hash, blocks).cast("int")).drop("lot"),
        blocks,
    )


def _counter_keys(shingles: np.ndarray, blocks: int) -> np.ndarray:
    """Return keys with the counter index in the high 32 bits and the cell index in the low 32 bits."""
    return (shingles // np.uint64(math.ceil(2**32 / blocks))).view(np.int64)


def _count_block(rows: pa.Table, width: int, blocks: int, span: int) -> pa.Table:
    shingles = [shingle_sets(texts, width)[0] for _, texts in chunks(rows["text"])]
    return send(
        rows["block"][0].as_py(),
        count_values(_counter_keys(np.concatenate(shingles), blocks)),
        span,
    )


def _rank_block(
    rows: pa.Table,
    answers: pa.Table,
    width: int,
    blocks: int,
    span: int,
    min_shared: float,
) -> pa.Table:
    shared_cells, totals = decode_shared_counts(answers, span)

    def rank_chunk(row_slice: slice, texts: list[bytes]) -> pa.Table:
        shingles, offsets = shingle_sets(texts, width)
        text_ids = offsets_to_segment_ids(offsets)
        cell_ids = find_sorted_indices(shared_cells, _counter_keys(shingles, blocks))
        num_shared = np.bincount(text_ids[cell_ids >= 0], minlength=len(texts))
        num_shared[num_shared < np.floor(min_shared * np.diff(offsets))] = 0
        selected = np.flatnonzero((cell_ids >= 0) & (num_shared[text_ids] > 0))
        selected = selected[
            np.argsort(
                text_ids[selected] << 32 | totals[cell_ids[selected]], kind="stable"
            )
        ]
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ]
        columns = {
            "n_shingles": np.diff(offsets),
            "digest": pa.array(digests, pa.binary(), mask=num_shared == 0),
            "tokens": to_list_array(
                shingles[selected].view(np.int64), lengths_to_offsets(num_shared)
            ),
            "frequencies": to_list_array(
                totals[cell_ids[selected]].astype(np.int64),
                lengths_to_offsets(num_shared),
            ),
        }
        return pa.table(
            {
                "doc_id": rows["doc_id"][row_slice],
                "text_hash": rows["text_hash"][row_slice],
                **columns,
            }
        )

    return pa.concat_tables(rank_chunk(*chunk) for chunk in chunks(rows["text"]))
