import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_matches_corpus_sql,
    assert_input_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tillbook.llm.jaccard import JaccardJoin
from tillbook.llm.queries import near_copy_groups
from tillbook.llm.signatures import signatures
from tillbook.sql_checks import statement


def shingles_of(text):
    words = tokenize_words(text, rb"[^\x20\x09-\x0D]+")
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_text(
            rng, rng.randrange(1, 3), 40
        ).split()
    return " ".join(words)


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 4), Fraction(1, 2), Fraction(1, 5), Fraction(1)]
)
def test_similar_sets_share_signature_with_sufficient_overlap_bound(threshold):
    rng, n_similar = np.random.default_rng(8), 0
    for _ in range(400):
        size = rng.choice([3, 12, 40, 150, 600])
        tokens = rng.integers(-(2**63), 2**63 - 1, size)
        frequencies = np.sort(
            rng.choice([2, 50, 9000], size, p=rng.dirichlet([1, 1, 1]))
        )
        # Sets that differ only in their rarest tokens are the hardest to find.
        drop_probs = (
            rng.random()
            * (1 - threshold)
            * rng.choice([np.ones(size), np.linspace(1.5, 0, size) ** 3])
        )
        left_mask, right_mask = rng.random((2, size)) >= drop_probs
        if (overlap := (left_mask & right_mask).sum()) and overlap >= threshold * (
            left_mask | right_mask
        ).sum():
            n_similar += 1
            token_sets = [
                (tokens[mask], frequencies[mask], int(mask.sum()))
                for mask in (left_mask, right_mask)
            ]
            set_signatures = [
                signatures(*token_set, threshold, (32, 4096))
                for token_set in token_sets
            ]
            assert np.intersect1d(
                *(hashes[bounds >= overlap] for hashes, bounds in set_signatures)
            ).size
    assert n_similar > 100


def test_frequent_tokens_are_indexed_only_in_combinations():
    tokens = np.sort(np.random.default_rng(0).integers(0, 2**62, 400))
    rare, _ = signatures(tokens, np.full(400, 2), 400, Fraction(3, 4), (32, 4096))
    frequent, _ = signatures(tokens, np.full(400, 50), 400, Fraction(3, 4), (32, 4096))
    assert rare.tolist() == tokens[:101].tolist()
    assert 101 <= len(frequent) < 1000 and set(frequent) <= {
        a + b for a, b in combinations(tokens, 2)
    }


def test_links_and_components_match_brute_force(spark):
    rng = random.Random(8)
    template = generate_text(rng, 120)
    chain = [generate_text(rng, 90)]
    passage = generate_text(rng, 60)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        apply_random_edits(rng, template, rng.choice([0, 1, 1, 2, 3, 5]))
        for _ in range(250)
    ] + chain
    texts += [
        f"{passage} {generate_text(rng, rng.randrange(4, 30))}" for _ in range(60)
    ]
    texts += [generate_text(rng, rng.randrange(9), 2) for _ in range(60)]
    texts += [
        "a b c d e f g",
        "A b c d e f g h",
        None,
        LONG_TEXT,
        apply_random_edits(rng, LONG_TEXT, 30),
    ]
    rng.shuffle(texts)
    join = JaccardJoin(
        documents(spark, enumerate(texts)), class_limits=(4, 100), block_bytes=150_000
    )

    sets = list(map(shingles_of, texts))
    representatives = [
        sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    ]
    links = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(set(representatives)), 2)
        if sets[a] & sets[b]
        and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    }
    labels = list(representatives)
    for pair in links:
        endpoint_labels = {labels[node] for node in pair}
        labels = [
            min(endpoint_labels) if label in endpoint_labels else label
            for label in labels
        ]
    assert 0.75 in links.values()
    assert sorted(join.components().collect()) == [
        (i, len(shingles), labels[i]) for i, shingles in enumerate(sets)
    ]
    assert sorted(join.links().collect()) == [
        (*pair, similarity) for pair, similarity in links.items()
    ]
    assert sorted(join.membership().collect()) == list(enumerate(representatives))
    match_counts = [
        sum(a == b or (min(a, b), max(a, b)) in links for b in representatives)
        for a in representatives
    ]
    assert sorted(join.link_counts().collect()) == [
        (i, count - 1) for i, count in enumerate(match_counts)
    ]


def test_deduplicates_edge_case_rows(spark, sliced):
    rows = (
        JaccardJoin(with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS)))
        .survivors()
        .collect()
    )
    assert Counter(row[:5] for row in rows) == Counter(EDGE_CASE_DOCUMENTS) - Counter(
        [EDGE_CASE_DOCUMENTS[7], EDGE_CASE_DOCUMENTS[9]]
    )
    assert_input_columns_preserved(rows)


def test_links_duplicate_rows_but_not_rows_without_words(spark):
    rows = (
        JaccardJoin(with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS)))
        .link_counts()
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert Counter(tuple(row) for row in rows if row.n_links != 0) == {
        (906, 2): 2,
        (None, 2): 1,
    }


def test_empty_input_and_empty_texts_produce_no_links(spark):
    empty_join = JaccardJoin(documents(spark, []))
    assert empty_join.components().collect() == empty_join.link_counts().collect() == []
    assert sorted(
        JaccardJoin(documents(spark, [(1, ""), (2, "")])).components().collect()
    ) == [(1, 0, 1), (2, 0, 2)]


def test_near_copy_groups_matches_reference_sql(spark, medium_data):
    assert_matches_corpus_sql(
        near_copy_groups(spark, medium_data), statement("near_copy_groups"), medium_data
    )
