import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import documents, generate_text
from tillbook.llm.cell_counts import (
    CELL_BITS,
    MAX_FAN_OUT,
    decode_shared_counts,
    route,
    send,
)
from tillbook.llm.shingles import BLOCK_BYTES, assign_blocks, ranked_sets, shingle_sets


@pytest.mark.parametrize("corpus_bytes", [10**9, 10**12, 10**14, 10**15])
def test_routing_bounds_fan_out_and_preserves_counts_at_any_corpus_size(corpus_bytes):
    rng = np.random.default_rng(0)
    num_blocks = corpus_bytes // BLOCK_BYTES
    sender = num_blocks - 1
    counter_ids = range(num_blocks)
    for span in route(num_blocks):
        cells = np.unique(
            rng.integers(
                counter_ids.start << CELL_BITS, counter_ids.stop << CELL_BITS, 200_000
            )
        )
        counts = rng.integers(1, 1000, len(cells))
        messages = send(sender, (cells, counts), span)
        assert len(messages) <= MAX_FAN_OUT
        assert np.array_equal(decode_shared_counts(messages, span), (cells, counts))
        sender = messages["receiver"][-1].as_py()
        counter_ids = range(sender // span * span, (sender // span + 1) * span)
    assert len(counter_ids) == 1


@pytest.mark.parametrize("fan_out", [MAX_FAN_OUT, 6, 3])
def test_document_frequencies_are_exact_for_any_fan_out(spark, fan_out):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randrange(40), 5) for _ in range(200)] + [None]
    shingles, offsets = shingle_sets([(text or "").encode() for text in texts], 5)
    tokens_by_doc = [
        tokens.tolist() for tokens in np.split(shingles.view(np.int64), offsets[1:-1])
    ]
    doc_freqs = Counter(token for tokens in tokens_by_doc for token in tokens)

    rows = ranked_sets(
        documents(spark, enumerate(texts)), 5, 0, block_bytes=1100, fan_out=fan_out
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = {
            token: doc_freqs[token]
            for token in tokens_by_doc[row.doc_id]
            if doc_freqs[token] > 1
        }
        assert dict(
            zip(row.tokens, row.frequencies)
        ) == expected and row.frequencies == sorted(row.frequencies)


def test_heavily_duplicated_row_does_not_skew_blocks(spark):
    rng = random.Random(2)
    docs_df = documents(
        spark,
        [(None, generate_text(rng, 20))] * 1000
        + [(i, generate_text(rng, 20)) for i in range(2000)],
    )
    texts_df, num_blocks = assign_blocks(docs_df, block_bytes=20_000)
    block_sizes = Counter(row.block for row in texts_df.collect())
    assert (
        block_sizes.total() == 3000
        and max(block_sizes.values()) < 2 * 3000 / num_blocks
    )

    duplicates = (
        ranked_sets(docs_df, 5, 0.75, block_bytes=20_000)
        .filter("doc_id IS NULL")
        .collect()
    )
    assert [row.frequencies for row in duplicates] == [[1000] * 16] * 1000
