"""Detect and remove benchmark contamination using an FM-index over each shard of the training corpus.

Each task splits its documents into shards, indexes all words in a shard, and searches the index for every benchmark
n-gram. Words are compared exactly rather than by hash, and the corpus is never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from tillbook.llm.columns import with_passthrough_columns, restore
from tillbook.llm.fm_index import FMIndex
from tillbook.llm.texts import (
    ROW_BYTES,
    SPLIT_AT_PUNCTUATION,
    Words,
    text_bytes,
    with_analysis,
)
from tillbook.sources.scratch import materialize

SPANS_TYPE = "array<struct<first_word bigint, end_word bigint, first_byte bigint, end_byte bigint>>"
_MATCH_SCHEMA = (
    f"n_words bigint, spans {SPANS_TYPE}, found_items array<string>, remainder binary"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2**21,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Annotate where each ``text`` matches ``window`` consecutive words of a benchmark item, or all of a shorter item.

    Text is tokenized on ASCII punctuation, whitespace and control characters, and A-Z is lowercased. Adds:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a matching n-gram;
    - ``spans``: the matches as half-open word and UTF-8 byte ranges, with overlapping or adjacent matches merged;
    - ``item_ids``: the distinct ``item_id`` values of the matched items, as sorted strings;
    - ``clean_text``: the text with the spans removed.

    The benchmark is sent to the tasks in blocks of about ``block_bytes``, each requiring one pass over the corpus.

    Null and empty texts have no words, so they never match on either side and their ``clean_text`` is unchanged. A
    long text enlarges its shard and is never split. Items with a null ID still match but are left out of ``item_ids``.
    Rows are processed independently, including duplicates. Either input may be empty. Other columns are preserved
    unless they share a name with an output column.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    empty_array = F.array()
    annotated = with_passthrough_columns(
        docs,
        "text",
        spans=empty_array.cast(SPANS_TYPE),
        item_ids=empty_array.cast("array<string>"),
    )
    for block_index, windows in enumerate(
        _iter_ngram_blocks(benchmark, window, block_bytes)
    ):
        annotated = materialize(annotated) if block_index else annotated
        search = partial(_search_shard, windows)
        annotated = with_analysis(
            annotated, search, _MATCH_SCHEMA, F.col("spans"), chunk_bytes=shard_bytes
        )
        annotated = annotated.withColumn(
            "item_ids", F.array_sort(F.array_union("item_ids", "found_items"))
        )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    clean_text = F.coalesce(F.col("remainder").cast("string"), "text")
    return restore(
        annotated,
        docs,
        "n_words",
        "spans",
        "item_ids",
        n_hit=n_hit,
        clean_text=clean_text,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows in which ``find_leaks`` finds a match, leaving the other rows unchanged."""
    return restore(
        find_leaks(with_passthrough_columns(docs, "text"), benchmark, window).filter(
            "n_hit = 0"
        ),
        docs,
    )


class _BenchmarkNgrams:
    """The n-grams of a block of benchmark items, each with its source item, length and end offset in ``word_ids``."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window: int):
        words = Words.of([text for _, text in items], SPLIT_AT_PUNCTUATION)
        ngram_lengths = np.minimum(words.counts, window)
        ngrams_per_item = np.where(
            ngram_lengths > 0, words.counts - ngram_lengths + 1, 0
        )
        self.vocabulary = words.vocabulary
        self.word_ids = words.ids
        self.item_ids = [item_id for item_id, _ in items]
        self.items = offsets_to_segment_ids(lengths_to_offsets(ngrams_per_item))
        self.lengths = ngram_lengths[self.items]
        self.ends = concat_ranges(words.bounds[:-1] + ngram_lengths, ngrams_per_item)


def _iter_ngram_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[_BenchmarkNgrams]:
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    (total_bytes,) = items.agg(F.sum(F.length("text") + ROW_BYTES)).first()
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_index in range(num_blocks):
        yield _BenchmarkNgrams(
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_index
            ).collect(),
            window,
        )


def _search_shard(
    windows: _BenchmarkNgrams, texts: list[bytes], earlier_spans: pa.ListArray
) -> dict:
    words = Words.of(texts, SPLIT_AT_PUNCTUATION)
    # End each text with a unique terminator so that matches and spans cannot cross text boundaries.
    terminators = np.arange(len(texts))
    index = FMIndex(
        np.insert(words.ids + len(terminators), words.bounds[1:], terminators)
    )
    text_starts = lengths_to_offsets(words.counts + 1)

    symbols = (
        pc.add(pc.index_in(windows.vocabulary, words.vocabulary), len(terminators))
        .fill_null(-1)
        .to_numpy()
    )
    first_suffix, match_counts = index.search(
        symbols[windows.word_ids], windows.ends, windows.lengths
    )
    matched_ngrams = np.flatnonzero(match_counts)
    # Identical n-grams match the same suffixes, so deduplicate them into phrases and locate each phrase once.
    match_keys = np.stack(
        [first_suffix[matched_ngrams], windows.lengths[matched_ngrams]], axis=1
    )
    _, unique_indices, ngram_to_phrase = np.unique(
        match_keys, axis=0, return_index=True, return_inverse=True
    )
    phrases = matched_ngrams[unique_indices]
    hit_to_phrase = offsets_to_segment_ids(lengths_to_offsets(match_counts[phrases]))
    hit_positions = index.locate(
        concat_ranges(first_suffix[phrases], match_counts[phrases])
    )

    items_by_phrase = defaultdict(set)
    items_by_text = [set() for _ in texts]
    for phrase_index, item_index in zip(
        ngram_to_phrase.ravel().tolist(), windows.items[matched_ngrams].tolist()
    ):
        items_by_phrase[phrase_index].add(windows.item_ids[item_index])
    for text_index, phrase_index in set(
        zip(
            _find_text_indices(text_starts, hit_positions).tolist(),
            hit_to_phrase.tolist(),
        )
    ):
        items_by_text[text_index] |= items_by_phrase[phrase_index]

    spans = _merge_spans(
        words,
        text_starts,
        concat_ranges(hit_positions, windows.lengths[phrases][hit_to_phrase]),
        earlier_spans,
    )
    return {
        "n_words": words.counts,
        "spans": spans,
        "found_items": [list(items - {None}) for items in items_by_text],
        "remainder": [
            _remove_spans(text, text_spans) if text_spans else None
            for text, text_spans in zip(texts, spans.to_pylist())
        ],
    }


def _merge_spans(
    words: Words,
    text_starts: np.ndarray,
    covered_positions: np.ndarray,
    earlier_spans: pa.ListArray,
) -> pa.ListArray:
    """Merge the shard's ``covered_positions`` with ``earlier_spans`` into maximal contiguous word spans."""
    is_hit = np.zeros(text_starts[-1], bool)
    is_hit[covered_positions] = True
    starts, ends = (
        earlier_spans.flatten().field(name).to_numpy()
        for name in ("first_word", "end_word")
    )
    is_hit[
        concat_ranges(
            np.repeat(text_starts[:-1], earlier_spans.value_lengths().to_numpy())
            + starts,
            ends - starts,
        )
    ] = True

    boundaries = np.flatnonzero(np.diff(is_hit, prepend=False))
    text_indices = _find_text_indices(text_starts, boundaries[::2])
    starts = boundaries[::2] - text_starts[text_indices]
    ends = boundaries[1::2] - text_starts[text_indices]
    field_names = ["first_word", "end_word", "first_byte", "end_byte"]
    spans = pa.StructArray.from_arrays(
        [starts, ends, *words.byte_ranges(text_indices, starts, ends)], field_names
    )
    return to_list_array(spans, np.searchsorted(boundaries[::2], text_starts))


def _find_text_indices(text_starts: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(text_starts, positions, "right") - 1


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    starts = [0, *(span["end_byte"] for span in spans)]
    ends = [*(span["first_byte"] for span in spans), None]
    return b"".join(text[start:end] for start, end in zip(starts, ends))
