import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_matches_corpus_sql,
    assert_input_columns_preserved,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    tokenize_words,
)
from tillbook.llm.decontamination import drop_contaminated, find_leaks
from tillbook.llm.fm_index import FMIndex, build_suffix_array
from tillbook.llm.queries import benchmark_leaks
from tillbook.llm.tables import BENCHMARK_SCHEMA
from tillbook.sql_checks import statement


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([1, 2, 5]), max_size=200),
    st.lists(st.integers(-1, 5), min_size=1, max_size=4),
)
def test_fm_index_matches_linear_search(sequence, pattern):
    symbols = [*sequence, 6, 0]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )
    index = FMIndex(np.array(symbols))
    length = np.array([len(pattern)])
    (start,), (count,) = index.search(np.array(pattern), length, length)
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(start, start + count))) == expected


def find_leaks_brute_force(text, items):
    item_ids_by_ngram = {}
    for item_id, item in items:
        item = tokenize_words(item)
        for start in range(max(len(item) - 9, 1) if item else 0):
            item_ids_by_ngram.setdefault(tuple(item[start : start + 10]), set()).add(
                item_id
            )
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for width in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - width + 1):
            if (ngram := tuple(words[start : start + width])) in item_ids_by_ngram:
                hit_positions.update(range(start, start + width))
                item_ids |= item_ids_by_ngram[ngram]
    return hit_positions, sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 3000, "block_bytes": 1200}])
def test_find_leaks_matches_brute_force(spark, sizes):
    rng = random.Random(4)
    items = [
        (i, generate_text(rng, rng.choice([3, 4, 9, 10, 11, 30]), 6)) for i in range(20)
    ]
    items += [
        (20, None),
        (21, "?!"),
        (None, "another text"),
        (3, items[3][1]),
        (100, items[3][1]),
    ]
    items += [(22, LONG_TEXT[-70:]), (23, "É 🙂 A")]
    quotes = [rng.choice(items[:20])[1].upper().replace(" ", ",\n") for _ in range(60)]
    rows = [
        (
            i,
            f"{generate_text(rng, i % 7, 6)} {quotes[i][i % 9 :]} {generate_text(rng, i % 5, 6)}",
        )
        for i in range(60)
    ]
    docs = with_conflicting_columns(documents(spark, rows + EDGE_CASE_DOCUMENTS))
    result = find_leaks(docs, table(spark, items, BENCHMARK_SCHEMA), **sizes).collect()

    assert len(result) == len(rows + EDGE_CASE_DOCUMENTS)
    assert_input_columns_preserved(result, {"n_words", "n_hit", "spans"})
    for row in result:
        words, (hit_positions, item_ids) = tokenize_words(
            row.text
        ), find_leaks_brute_force(row.text, items)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            item_ids,
        )
        assert [span.first_word for span in row.spans] == sorted(
            i for i in hit_positions if i - 1 not in hit_positions
        )
        assert tokenize_words(row.clean_text) == [
            word for i, word in enumerate(words) if i not in hit_positions
        ]
        assert hit_positions or row.clean_text == row.text


def test_matches_do_not_cross_document_boundaries(spark):
    docs = documents(
        spark, [(1, "so one two"), (2, "three four"), (3, "One; two, THREE.")]
    )
    clean_docs = drop_contaminated(
        docs, table(spark, [(0, "one two three")], BENCHMARK_SCHEMA)
    )
    assert clean_docs.collect() == docs.collect()[:2]


def test_handles_empty_inputs_and_null_text(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, "a b")]), table(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )
    assert (
        find_leaks(
            documents(spark, []), table(spark, [(0, "a")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert (
        find_leaks(
            documents(spark, [(1, None)]), table(spark, [(0, "a")], BENCHMARK_SCHEMA)
        )
        .first()
        .n_words
        == 0
    )


def test_benchmark_leaks_matches_reference_sql(spark, small_data):
    assert_matches_corpus_sql(
        benchmark_leaks(spark, small_data), statement("benchmark_leaks"), small_data
    )
