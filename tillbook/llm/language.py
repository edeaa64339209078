"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the top n-grams of a text or language by descending frequency, with ties broken by byte order. Each
n-gram is 1 to 4 bytes of a lowercased UTF-8 word padded with a space on both sides. A text is assigned the language
whose profile has the smallest out-of-place distance to its own.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    Counts,
    merge_counts,
    lengths_to_offsets,
    count_values,
    offsets_to_segment_ids,
    find_sorted_indices,
    concat_ranges,
    sort_segments,
    aggregate_count_stream,
)
from tillbook.llm.columns import with_passthrough_columns, restore
from tillbook.llm.texts import BLANK, chunks, text_bytes, with_analysis

Profiles = Mapping[str, Sequence[bytes]]

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
NUM_CANDIDATE_GROUPS = 16
# Keys pack a zero-padded n-gram into the low bits of an integer and its text or language ID into the high bits.
NGRAM_BYTES = 4
NGRAM_BITS = 8 * NGRAM_BYTES
NGRAM_MASK = 2**NGRAM_BITS - 1
# A chunk's n-grams take 32 times its size in memory, and sort fastest when they fit in the CPU cache.
CHUNK_BYTES = 2**17
SEGMENT_BYTES = 2**19


def learn_profiles(labeled_docs: DataFrame, profile_size: int = 400) -> Profiles:
    """Return the ``profile_size`` most frequent n-grams per ``lang``, counted over each row's full ``text``.

    Rows with a null language or no letters are ignored. Duplicate rows are counted once per occurrence.
    """
    texts_df = labeled_docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), text_bytes().alias("text")
    )
    counts_df = texts_df.mapInArrow(
        _count_by_language, "lang string, gram bigint, count bigint"
    )
    ranked_df = counts_df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    # Two-stage top-k: rank within hash buckets first, so the per-language window stays small for any task count.
    for partition_cols in (
        ["lang", F.pmod(F.xxhash64("gram"), NUM_CANDIDATE_GROUPS)],
        ["lang"],
    ):
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(F.desc("count"), "gram")
        )
        ranked_df = ranked_df.withColumn("rank", rank).filter(
            F.col("rank") <= profile_size
        )
    profiles_df = ranked_df.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"]
    )
    profiles = profiles_df.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it does not hold languages"
        )
    return {
        lang: [ngram.to_bytes(NGRAM_BYTES, "big").rstrip(b"\0") for ngram in ngrams]
        for lang, ngrams in profiles
    }


def identify_language(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Classify each full ``text``, adding ``lang_pred``, ``score`` and ``lead`` (the margin over the second best).

    The score is 1 minus the normalized distance: 1 for identical profiles and 0 for profiles with no n-grams in
    common. Ties go to the first language by name. Null texts and texts without letters get ``und`` with score 0, as
    do all texts when there are no profiles. Rows are classified independently, so empty input gives empty output
    and duplicates are preserved. Existing columns are kept unless an output column has the same name.
    """
    schema = "lang_pred string, score double, lead double"
    return with_analysis(
        docs, _NgramRanks(profiles).nearest, schema, chunk_bytes=CHUNK_BYTES
    )


def filter_known_languages(
    docs: DataFrame, profiles: Profiles, min_score: float = 0.1, min_lead: float = 0.02
) -> DataFrame:
    """Return the original rows whose language is identified with at least ``min_score`` and ``min_lead``."""
    identified_df = identify_language(
        with_passthrough_columns(docs, "text"), profiles
    ).filter(F.col("lang_pred") != UNDETERMINED)
    return restore(
        identified_df.filter(
            (F.col("score") >= min_score) & (F.col("lead") >= min_lead)
        ),
        docs,
    )


class _NgramRanks:
    """Per-language n-gram rank index used to find the nearest profile."""

    def __init__(self, profiles: Profiles):
        self._length = max(map(len, profiles.values()), default=0)
        self._known, _ = count_values(
            _encode_ngrams(
                [ngram for profile in profiles.values() for ngram in profile]
            )
        )
        self._profiles = {
            lang: np.searchsorted(self._known, _encode_ngrams(profiles[lang]))
            for lang in sorted(profiles)
        }

    def nearest(self, texts: list[bytes]) -> dict:
        ngrams, lengths = _top_ngrams(texts, self._length)
        text_ids = offsets_to_segment_ids(lengths_to_offsets(lengths))
        text_ranks = concat_ranges(0, lengths)
        vocab_indices = find_sorted_indices(self._known, ngrams)
        languages, best, second_best = np.full(
            len(texts), UNDETERMINED, object
        ), *np.zeros((2, len(texts)))
        for lang, profile_indices in reversed(self._profiles.items()):
            # The extra last entry is a sentinel for out-of-vocabulary n-grams.
            lang_ranks = np.full(len(self._known) + 1, 2 * self._length)
            lang_ranks[profile_indices] = np.arange(len(profile_indices))
            rank_distances = np.minimum(
                np.abs(lang_ranks[vocab_indices] - text_ranks), self._length
            )
            score = np.bincount(
                text_ids, self._length - rank_distances, len(texts)
            ) / np.maximum(lengths * self._length, 1)
            languages[(score >= best) & (lengths > 0)] = lang
            best, second_best = np.maximum(best, score), np.maximum(
                second_best, np.minimum(best, score)
            )
        return {"lang_pred": languages, "score": best, "lead": best - second_best}


def _encode_ngrams(ngrams: Sequence[bytes]) -> np.ndarray:
    return np.array(
        [int.from_bytes(ngram.ljust(NGRAM_BYTES, b"\0"), "big") for ngram in ngrams],
        np.int64,
    )


def _top_ngrams(texts: list[bytes], profile_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated n-gram profiles of the texts and the length of each profile."""
    keys, counts = _count_ngrams(texts, np.arange(len(texts)))
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << NGRAM_BITS)
    sort_keys = -counts << NGRAM_BITS | keys & NGRAM_MASK
    sort_segments(sort_keys, offsets)
    lengths = np.minimum(np.diff(offsets), profile_size)
    return sort_keys[concat_ranges(offsets[:-1], lengths)] & NGRAM_MASK, lengths


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lang_to_id: dict[str, int] = {}

    def iter_chunk_counts() -> Iterator[Counts]:
        for batch in batches:
            lang_ids = np.array(
                [
                    lang_to_id.setdefault(lang, len(lang_to_id))
                    for lang in batch["lang"].to_pylist()
                ]
            )
            for rows, texts in chunks(batch["text"], CHUNK_BYTES):
                yield _count_ngrams(texts, lang_ids[rows])

    for keys, counts in aggregate_count_stream(iter_chunk_counts()):
        languages = pa.array(list(lang_to_id), pa.string()).take(keys >> NGRAM_BITS)
        yield pa.record_batch(
            {"lang": languages, "gram": keys & NGRAM_MASK, "count": counts}
        )


def _count_ngrams(texts: list[bytes], group_ids: np.ndarray) -> Counts:
    """Count n-gram occurrences per group of texts."""
    padded = pa.array(
        [f" {text.decode(errors='replace')} " for text in texts], pa.large_string()
    )
    normalized = pc.replace_substring_regex(pc.utf8_lower(padded), r"[^\pL\pM ]+", " ")
    normalized = (
        pc.if_else(pc.match_substring_regex(normalized, r"\pL"), normalized, "")
        .cast(pa.large_binary())
        .to_pylist()
    )
    data = np.frombuffer(b"".join(normalized) + b" " * NGRAM_BYTES, np.uint8)
    offsets = lengths_to_offsets([len(text) for text in normalized])
    total_counts = None
    # Process very long texts one segment at a time.
    for start in range(0, offsets[-1] + 1, SEGMENT_BYTES):
        end = min(start + SEGMENT_BYTES, offsets[-1])
        keys = np.repeat(group_ids << NGRAM_BITS, np.diff(offsets.clip(start, end)))
        segment_counts = _count_segment_ngrams(data[start : end + NGRAM_BYTES], keys)
        total_counts = (
            merge_counts([total_counts, segment_counts])
            if total_counts
            else segment_counts
        )
    return total_counts


def _count_segment_ngrams(data: np.ndarray, keys: np.ndarray) -> Counts:
    """Count the n-grams starting in the first ``len(keys)`` bytes. Each key encodes that byte's group ID."""
    in_word = data != BLANK
    size = len(keys)
    ngram_keys = []
    for last_offset in range(NGRAM_BYTES):
        keys |= data[last_offset : last_offset + size].astype(np.int64) << 8 * (
            NGRAM_BYTES - 1 - last_offset
        )
        # A valid n-gram contains a letter and has no interior spaces.
        interior_masks = [
            in_word[offset : offset + size] for offset in range(1, last_offset)
        ]
        is_valid = (
            np.logical_and.reduce(interior_masks)
            if interior_masks
            else in_word[:size] | in_word[last_offset : last_offset + size]
        )
        ngram_keys.append(keys.compress(is_valid))
    return count_values(np.concatenate(ngram_keys))
