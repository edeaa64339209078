import random

import numpy as np
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_input_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillbook.llm.queries import toxicity_scores
from tillbook.llm.tables import read_labels
from tillbook.llm.toxicity import (
    TrainingConfig,
    risk_gradient,
    score_toxicity,
    train_toxicity,
)

# These insults are made up for the test.
INSULTS = ["grobnak", "Snivvet", "plurgish", "plurgoon"]


def generate_posts(spark, rng, count, toxic_fraction):
    texts = [
        f"{generate_text(rng, 60, 400)} {rng.choice(INSULTS) if i < toxic_fraction * count else ''}"
        for i in range(count)
    ]
    return documents(spark, enumerate(texts))


def test_risk_gradient_matches_finite_differences_including_negative_risk_correction():
    toxic_weights = np.array([0.15, 0.15, 0, 0])
    unlabelled_weights = np.array([0, 0, 0.5, 0.5])

    def objective(log_odds):
        score = 1 / (1 + np.exp(-log_odds))
        clean_risk = (unlabelled_weights - toxic_weights) @ score
        return (
            toxic_weights @ (1 - score) + clean_risk if clean_risk >= 0 else -clean_risk
        )

    for log_odds in np.array([[0.5, -1, 0.2, -2], [4, 5, -3, -4]]):
        numerical_grad = [
            (objective(log_odds + step) - objective(log_odds - step)) / 2e-6
            for step in 1e-6 * np.eye(4)
        ]
        assert risk_gradient(
            log_odds, toxic_weights, unlabelled_weights
        ) == pytest.approx(numerical_grad, abs=1e-8)


def test_learns_insults_from_positive_and_unlabelled_examples_only(spark):
    rng = random.Random(2)
    config = TrainingConfig(max_toxic=150, max_unlabelled=800)
    toxic_df = generate_posts(spark, rng, 200, 1)
    unlabelled_df = generate_posts(spark, rng, 1000, 0.2)
    unlabelled_df = with_conflicting_columns(
        unlabelled_df.union(documents(spark, EDGE_CASE_DOCUMENTS))
    )
    model = train_toxicity(toxic_df, unlabelled_df, 0.2, config)
    retrained_model = train_toxicity(
        toxic_df.union(toxic_df).repartition(5),
        unlabelled_df.repartition(3),
        0.2,
        config,
    )
    assert np.array_equal(model.weights, retrained_model.weights)

    toxic_docs = [
        (1, "you SNIVVET!"),
        (2, f"{LONG_TEXT} grobnak"),
        (3, "what a plurgoid"),
    ]
    rows = score_toxicity(
        with_conflicting_columns(documents(spark, toxic_docs + EDGE_CASE_DOCUMENTS)),
        model,
    ).collect()
    assert [row.score >= 0.7 for row in rows] == [True] * len(toxic_docs) + [
        False
    ] * len(EDGE_CASE_DOCUMENTS)
    assert_input_columns_preserved(rows, {"score"})


def test_long_toxic_near_duplicates_do_not_reduce_recall_in_any_language(spark):
    # The languages and their insults are made up for the test.
    rng = random.Random(3)
    toxic_counts = {"big": 200, "mid": 60, "rare": 40}

    def make_post(lang, insult_id=None):
        words = " ".join(f"{lang}{rng.randrange(200)}" for _ in range(30))
        return words if insult_id is None else f"{words} {lang[0]}{insult_id % 4}grob"

    toxic = [
        make_post(lang, i) for lang, count in toxic_counts.items() for i in range(count)
    ]
    clean = [
        make_post(lang)
        for lang, count in toxic_counts.items()
        for _ in range(9 * count)
    ]
    held_out = [
        (i, make_post(lang, i if i < 20 else None), lang)
        for lang in toxic_counts
        for i in range(40)
    ]
    long_texts = [
        f"{generate_text(rng, 3000, 10**6)} {make_post('big', i)}" for i in range(2)
    ]
    near_duplicates = [f"{text} reply{i}" for text in long_texts for i in range(30)]

    def train_and_predict(toxic_texts):
        toxic_df = documents(spark, enumerate(toxic_texts))
        unlabelled_df = documents(spark, enumerate(toxic_texts + clean))
        model = train_toxicity(
            toxic_df, unlabelled_df, len(toxic_texts) / len(toxic_texts + clean)
        )
        rows = (
            score_toxicity(documents(spark, held_out), model)
            .filter("score >= 0.7")
            .collect()
        )
        return {
            lang: sorted(row.doc_id for row in rows if row.lang == lang)
            for lang in toxic_counts
        }

    assert (
        train_and_predict(toxic + near_duplicates)
        == train_and_predict(toxic)
        == dict.fromkeys(toxic_counts, list(range(20)))
    )


def test_scores_fall_back_to_prior_without_usable_training_data(spark):
    empty_df = documents(spark, [])
    no_tokens_df = documents(spark, [(1, None), (2, "?")])
    for toxic_df, unlabelled_df in (
        (empty_df, no_tokens_df),
        (no_tokens_df, empty_df),
        (no_tokens_df, no_tokens_df),
    ):
        model = train_toxicity(toxic_df, unlabelled_df, 0.1)
        assert [
            row.score for row in score_toxicity(no_tokens_df, model).collect()
        ] == pytest.approx([0.1, 0.1])
    assert score_toxicity(empty_df, model).collect() == []


def test_held_out_recall_and_precision_meet_thresholds(spark, large_data):
    rows = (
        toxicity_scores(spark, large_data)
        .filter("held_out")
        .join(read_labels(spark, large_data), "doc_id")
        .collect()
    )
    true_positives = sum(row.toxic and row.predicted for row in rows)
    assert true_positives >= 0.8 * sum(
        row.toxic for row in rows
    ) and true_positives >= 0.9 * sum(row.predicted for row in rows)
