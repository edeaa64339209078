import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_input_columns_preserved,
    documents,
    table,
    with_conflicting_columns,
)
from tillbook.llm.cube import draw_cube_sample, run_flight_phase
from tillbook.llm.mixing import round_robin_weights, mix, plan_mix
from tillbook.llm.queries import source_mix

WEIGHTS_SCHEMA = "source string, weight double"


@pytest.mark.parametrize("spread", [0, 1.5])
def test_flight_phase_preserves_totals_and_leaves_at_most_two_fractional_units(spread):
    rng = np.random.default_rng(0)
    values = np.stack([rng.lognormal(5, spread, 5000).round(), np.ones(5000)], axis=1)
    probs = rng.random(5000)
    updated_probs = run_flight_phase(probs, values, rng)
    assert updated_probs @ values == pytest.approx(probs @ values)
    assert ((updated_probs > 0) & (updated_probs < 1)).sum() <= 2


def test_sampling_frequencies_match_inclusion_probabilities():
    rng = np.random.default_rng(1)
    probs = np.array([0.1, 0.3, 0.5, 0.5, 0.8, 0.95, 0, 1])
    values = np.stack([[900, 3, 40, 41, 7, 300, 5, 5], np.ones(8)], axis=1)
    assert np.mean(
        [draw_cube_sample(probs, values, rng) for _ in range(2000)], axis=0
    ) == pytest.approx(probs, abs=0.04)


def test_redistributes_excess_from_capped_sources_and_meets_word_and_document_targets(
    spark,
):
    rng = random.Random(10)
    rows = [(i, "w " * rng.randrange(1, 60), None, "hot") for i in range(9000)]
    rows += [(-i, "w " * 50, None, "mid" if i > 40 else "tiny") for i in range(1, 1041)]
    docs = documents(spark, rows)
    weights = table(spark, [("hot", 1), ("mid", 2), ("tiny", 3)], WEIGHTS_SCHEMA)
    planned = plan_mix(docs, weights).collect()
    assert Counter(planned) == Counter(plan_mix(docs.repartition(7), weights).collect())

    hot_rows = [row for row in planned if row.source == "hot"]
    hot_size = sum(row["size"] for row in hot_rows)
    target = hot_size + 52_000 - 3 * 52_000
    assert {row.source: row.target for row in planned} == pytest.approx(
        {"hot": target, "mid": 150_000, "tiny": 6000}
    )
    assert {(row.source, row.copies) for row in planned} == {
        ("hot", 0),
        ("hot", 1),
        ("mid", 3),
        ("tiny", 3),
    }
    assert abs(sum(row["size"] * row.copies for row in hot_rows) - target) < 60
    assert (
        abs(sum(row.copies for row in hot_rows) - len(hot_rows) * target / hot_size) < 2
    )


def test_mix_matches_plan_for_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    weights = round_robin_weights(docs, [1, 2, 3])
    assert dict(weights.collect()) == {"": 1, "books": 2, "web": 3, None: 1}
    planned = plan_mix(docs, weights).collect()
    assert Counter(row[:5] for row in planned) == Counter(EDGE_CASE_DOCUMENTS)
    assert {
        (row.source_size, row.target, row.copies)
        for row in planned
        if row.source == "web"
    } == {(26, 78, 3)}
    assert {
        (row.source_size, row.target, row.copies)
        for row in planned
        if row.source is None
    } == {(0, 0, 0)}
    mixed = mix(docs, weights).collect()
    assert Counter(row[:5] for row in mixed) == Counter(
        row[:5] for row in planned for _ in range(row.copies)
    )
    assert_input_columns_preserved(mixed)


def test_empty_input_or_null_weights_produce_no_rows(spark):
    empty_docs = documents(spark, [])
    assert plan_mix(empty_docs, round_robin_weights(empty_docs, [1])).collect() == []
    assert mix(
        documents(spark, [(1, "a b", None, "web")]),
        table(spark, [("web", None)], WEIGHTS_SCHEMA),
    ).isEmpty()


def test_sampled_words_per_source_are_close_to_target(spark, medium_data):
    rows = source_mix(spark, medium_data).collect()
    sampled_words = defaultdict(int)
    for row in rows:
        assert row.taken in [copies * row["size"] for copies in range(4)]
        sampled_words[row.source_size, row.target] += row.taken
    assert sum(target for _, target in sampled_words) == pytest.approx(
        sum(row["size"] for row in rows)
    )
    assert all(
        n_words == pytest.approx(target, rel=0.02)
        for (_, target), n_words in sampled_words.items()
    )
