"""Batch whole texts into size-bounded chunks for NumPy, and tokenize each chunk with vectorized operations."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillbook.llm.arrays import lengths_to_offsets, run_start_mask
from tillbook.llm.columns import with_passthrough_columns, restore

CHUNK_BYTES = 2**19
# Per-row overhead added to each text's size, which also bounds the number of rows in a chunk.
ROW_BYTES = 64
BLANK = ord(" ")


def _build_translation_table(separators: Iterable[int]) -> bytes:
    separators = bytes(separators)
    return bytes.maketrans(
        ascii_uppercase.encode() + separators,
        ascii_lowercase.encode() + b" " * len(separators),
    )


# Tables for ``bytes.translate`` that lowercase ASCII letters and replace word separators with spaces.
SPLIT_AT_WHITESPACE = _build_translation_table(b" \t\n\v\f\r")
SPLIT_AT_PUNCTUATION = _build_translation_table(
    code for code in range(128) if not chr(code).isalnum()
)


@dataclass(frozen=True)
class Words:
    """The concatenated words of a batch of texts, dictionary-encoded as ``ids`` into ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    _edges: np.ndarray
    _text_starts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], translation_table: bytes) -> "Words":
        joined = b" ".join([b"", *texts, b""]).translate(translation_table)
        in_word = np.frombuffer(joined, np.uint8) != BLANK
        edges = np.append(np.flatnonzero(in_word[1:] != in_word[:-1]) + 1, len(joined))
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(joined)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(edges) - 1, buffers
        )
        words = words_and_separators.take(
            np.arange(0, len(words_and_separators), 2)
        ).dictionary_encode()
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        bounds = np.searchsorted(edges, text_starts) // 2
        return cls(
            words.dictionary, words.indices.to_numpy(), bounds, edges, text_starts
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def byte_ranges(
        self, text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of the words ``start:end`` within each given text."""
        first_edge = 2 * self.bounds[text_ids]
        text_start = self._text_starts[text_ids]
        return (
            self._edges[first_edge + 2 * starts] - text_start,
            self._edges[first_edge + 2 * ends - 1] - text_start,
        )


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each value in a binary array."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield each chunk's row slice and texts. Texts are never split, so the last one may overrun ``max_bytes``."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + ROW_BYTES)[:-1]
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(offsets // max_bytes)).tolist(), len(texts)]
    ):
        yield slice(start, end), texts[start:end].to_pylist()


def with_analysis(
    docs: DataFrame,
    analyse: Callable[..., Mapping],
    schema: str,
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``analyse`` to each chunk of texts and its ``extra_cols`` values.

    No shuffle is needed, and only the inputs to ``analyse`` leave the JVM.
    """
    result_type = DataType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @F.arrow_udf(result_type)
    def analyse_batch(inputs: pa.Array) -> pa.Array:
        texts, *columns = inputs.flatten()
        outputs = [pa.array([], pa.struct(fields))]
        for row_slice, chunk in chunks(texts, chunk_bytes):
            result = analyse(chunk, *(column[row_slice] for column in columns))
            arrays = [pa.array(result[field.name], field.type) for field in fields]
            outputs.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(outputs)

    analysed_df = with_passthrough_columns(
        docs, found=analyse_batch(F.struct(text_bytes(), *extra_cols))
    )
    return restore(
        analysed_df, docs, **{name: F.col("found")[name] for name in result_type.names}
    )
