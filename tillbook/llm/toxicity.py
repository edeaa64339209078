"""A toxicity classifier trained by positive-unlabelled (PU) learning, with no labelled clean examples.

A known fraction of the unlabelled text, the class prior, is toxic. The loss on clean text can therefore be estimated as
the loss on unlabelled text minus the prior times the loss on toxic text. Overfitting the toxic examples drives that
estimate below zero, so training reverses the gradient when that happens (Kiryo, Niu, du Plessis and Sugiyama, 2017).

Spark draws two bounded samples and selects the features (cues): words and stems that are significantly more common in
toxic text. Several tasks each fit a linear classifier to a bootstrap of the samples, and their weights are averaged.
Near-duplicates share the sample weight of one text. Otherwise, all the ordinary words in a heavily duplicated toxic
text would be selected as features.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    Counts,
    to_list_array,
    lengths_to_offsets,
    count_values,
    offsets_to_segment_ids,
    find_sorted_indices,
    aggregate_count_stream,
)
from tillbook.llm.jaccard import JaccardJoin
from tillbook.llm.texts import (
    SPLIT_AT_PUNCTUATION,
    Words,
    chunks,
    hash_values,
    text_bytes,
    with_analysis,
)
from tillbook.operators.joins import lookup
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize, materialize_counted

STEM_BYTES = (4, 6)
# Chi-squared critical value for one degree of freedom at p = 0.01.
MIN_LIKELIHOOD_RATIO = 6.63
# A feature must be at least this many times as common in toxic text as in the clean part of the unlabelled text.
MIN_LIFT = 8
# The sample weight of one text. Weights are integers so that their sums do not depend on row order.
TEXT_MASS = 2**30


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The first two fields cap the sample sizes; the number of features is not capped."""

    max_toxic: int = 10_000
    max_unlabelled: int = 40_000
    classifiers: int = 4
    steps: int = 300
    learning_rate: float = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over binary features: a text's log-odds are ``bias`` plus the weights of the ``cues`` present."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on the ``text`` column of both tables, where ``prior`` is the fraction of unlabelled texts that are toxic.

    Exact duplicates count once, as does each group of near-duplicates, and null is treated as empty text. The same
    texts always produce the same model. If either table is empty or no word distinguishes them, the model has no
    features and predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior is a share between 0 and 1")
    prior = float(np.clip(prior, 1e-9, 1 - 1e-9))
    (toxic_df, num_toxic), (unlabelled_df, num_unlabelled) = run_concurrently(
        toxic_df.sparkSession,
        partial(_sample, toxic_df, config.max_toxic, is_toxic=True),
        partial(_sample, unlabelled_df, config.max_unlabelled, is_toxic=False),
    )
    examples, features = toxic_df.union(unlabelled_df), np.empty(0, np.int64)
    if num_toxic and num_unlabelled:
        examples = _with_sample_weights(examples)
        weight_sums = dict(
            examples.groupBy("is_toxic").agg(F.sum("mass") / TEXT_MASS).collect()
        )
        weighted_prior = min(
            prior
            * (weight_sums[True] / num_toxic)
            / (weight_sums[False] / num_unlabelled),
            1 - 1e-9,
        )
        features = _select_features(
            examples, weight_sums[True], weight_sums[False], weighted_prior
        )
    if not len(features):
        return ToxicityModel(features, np.empty(0), _log_odds(prior))

    def fit(rows: pa.Table) -> pa.Table:
        sorted_rows = rows.sort_by([("is_toxic", "ascending"), ("lot", "ascending")])
        return pa.table(
            {"weights": [_fit(sorted_rows, len(features), weighted_prior, config)]}
        )

    def extract_features(texts: list[bytes]) -> dict:
        text_ids, feature_ids = _find_features(features, texts)
        return {
            "cues": to_list_array(
                feature_ids, np.searchsorted(text_ids, np.arange(len(texts) + 1))
            )
        }

    # For a given seed, the weight depends only on the text, so it is the same in both samples regardless of other rows.
    bootstrap_weight = -F.log((F.pmod(F.xxhash64("lot", "seed"), 2**32) + 0.5) / 2**32)
    models_df = (
        with_analysis(examples, extract_features, "cues array<int>")
        .select("lot", "is_toxic", "mass", "cues")
        .withColumn("seed", F.explode(F.sequence(F.lit(1), F.lit(config.classifiers))))
        .withColumn("mass", F.col("mass") * bootstrap_weight)
        .repartitionById(config.classifiers, F.col("seed"))
        .groupBy("seed")
        .applyInArrow(fit, "weights array<double>")
    )
    weights = np.mean(sorted(row.weights for row in models_df.collect()), axis=0)
    return ToxicityModel(features, weights[:-1], float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1, where higher means some part of ``text`` is more likely to be toxic.

    Clean words do not lower the score, however long the text. Null and empty texts score the same as any text with no
    matching features. Rows are scored independently, so an empty table stays empty and duplicates are kept. Other
    columns are preserved, but an existing ``score`` is overwritten.
    """

    def score(texts: list[bytes]) -> dict:
        text_ids, feature_ids = _find_features(model.cues, texts)
        return {
            "score": _sigmoid(
                model.bias
                + np.bincount(text_ids, model.weights[feature_ids], len(texts))
            )
        }

    return with_analysis(docs, score, "score double")


def risk_gradient(
    log_odds: np.ndarray, toxic_weight: np.ndarray, unlabelled_weight: np.ndarray
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk (sigmoid loss) with respect to each example's log-odds.

    Toxic sample weights sum to the prior, and unlabelled sample weights sum to 1. When the estimated loss on clean
    text is negative, only that term is used, with its sign reversed.
    """
    score = _sigmoid(log_odds)
    clean_weight = unlabelled_weight - toxic_weight
    return (
        score
        * (1 - score)
        * (-clean_weight if clean_weight @ score < 0 else clean_weight - toxic_weight)
    )


def _sample(rows: DataFrame, limit: int, is_toxic: bool) -> tuple[DataFrame, int]:
    """Sample the ``limit`` distinct texts with the lowest hashes. Only the sampled texts are shuffled."""
    texts_df = rows.select(
        text_bytes().alias("text"), F.xxhash64(text_bytes()).alias("lot")
    )
    (max_hash,) = (
        texts_df.select("lot")
        .distinct()
        .orderBy("lot")
        .limit(limit)
        .agg(F.max("lot"))
        .first()
    )
    sampled_df = texts_df.filter(F.col("lot") <= F.lit(max_hash)).distinct()
    return materialize_counted(sampled_df.withColumn("is_toxic", F.lit(is_toxic)))


def _with_sample_weights(examples: DataFrame) -> DataFrame:
    """Add the sample weight ``mass``, split evenly within each near-duplicate group and identical in both samples."""
    docs = examples.select(F.col("lot").alias("doc_id"), F.col("text").cast("string"))
    members_df = (
        JaccardJoin(docs)
        .components()
        .select(F.col("doc_id").alias("lot"), "component_id")
    )
    members_df = materialize(members_df.distinct())
    weights_df = members_df.groupBy("component_id").agg(
        F.ceil(TEXT_MASS / F.count("*")).alias("mass")
    )
    return lookup(
        examples,
        materialize(
            lookup(members_df, weights_df, ["component_id"]).drop("component_id")
        ),
        ["lot"],
    )


def _select_features(
    examples: DataFrame, num_toxic: float, num_unlabelled: float, prior: float
) -> np.ndarray:
    """Return all features that pass the likelihood-ratio and lift thresholds, in ascending order.

    There is no top-k cutoff, because the weakest features may be the only insults in a rare language.
    """
    counts_df = examples.mapInArrow(
        _count_features, "feature bigint, toxic bigint, unlabelled bigint"
    )
    toxic = F.sum("toxic") / TEXT_MASS
    unlabelled = F.sum("unlabelled") / TEXT_MASS
    pooled_rate = (toxic + unlabelled) / (num_toxic + num_unlabelled)
    likelihood_ratio = _deviance(toxic, num_toxic, pooled_rate) + _deviance(
        unlabelled, num_unlabelled, pooled_rate
    )
    clean_rate = (unlabelled / num_unlabelled - prior * toxic / num_toxic) / (1 - prior)
    is_selected = (likelihood_ratio >= MIN_LIKELIHOOD_RATIO) & (
        toxic / num_toxic >= MIN_LIFT * clean_rate
    )
    selected_df = (
        counts_df.groupBy("feature").agg(is_selected.alias("is_cue")).filter("is_cue")
    )
    return np.sort(selected_df.select("feature").toArrow()["feature"].to_numpy())


def _deviance(hits: Column, num_texts: float, expected_rate: Column) -> Column:
    cells = (
        (hits, num_texts * expected_rate),
        (num_texts - hits, num_texts * (1 - expected_rate)),
    )
    return 2 * sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
        for observed, expected in cells
    )


def _hash_features(words: Words) -> np.ndarray:
    """Hash each distinct word and its stems, one row per feature kind. The lowest bit is always zero."""
    forms = [
        words.vocabulary,
        *(pc.binary_slice(words.vocabulary, 0, length) for length in STEM_BYTES),
    ]
    return np.stack(
        [
            (hash_values(form).view(np.int64) + kind) << 1
            for kind, form in enumerate(forms)
        ]
    )


def _occurrences(
    words: Words, vocab_feature_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text ID, feature ID) pairs, skipping features with ID -1."""
    text_ids = offsets_to_segment_ids(words.bounds)
    feature_ids = vocab_feature_ids[:, words.ids]
    pairs, _ = count_values((text_ids << 32 | feature_ids)[feature_ids >= 0])
    return pairs >> 32, pairs & 0xFFFFFFFF


def _find_features(
    features: np.ndarray, texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts, SPLIT_AT_PUNCTUATION)
    return _occurrences(words, find_sorted_indices(features, _hash_features(words)))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the toxic and unlabelled sample weights for each feature. The lowest bit of each key encodes the label."""

    def iter_counts() -> Iterator[Counts]:
        for batch in batches:
            is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)
            weights = batch["mass"].to_numpy()
            for rows, texts in chunks(batch["text"]):
                words = Words.of(texts, SPLIT_AT_PUNCTUATION)
                features, vocab_feature_ids = np.unique(
                    _hash_features(words), return_inverse=True
                )
                text_ids, feature_ids = _occurrences(words, vocab_feature_ids)
                totals = np.bincount(
                    feature_ids << 1 | is_toxic[rows][text_ids], weights[rows][text_ids]
                ).astype(np.int64)
                nonzero = np.flatnonzero(totals)
                yield features[nonzero >> 1] | nonzero & 1, totals[nonzero]

    for keys, counts in aggregate_count_stream(iter_counts()):
        yield pa.record_batch(
            {
                "feature": keys & ~1,
                "toxic": counts * (keys & 1),
                "unlabelled": counts * (~keys & 1),
            }
        )


def _fit(
    examples: pa.Table, num_features: int, prior: float, config: TrainingConfig
) -> np.ndarray:
    """Fit one Bayesian bootstrap replicate with Adam. Return the non-negative feature weights followed by the bias."""
    is_toxic = examples["is_toxic"].to_numpy()
    feature_lists = examples["cues"].combine_chunks()
    text_ids = offsets_to_segment_ids(
        lengths_to_offsets(feature_lists.value_lengths().to_numpy())
    )
    feature_ids = feature_lists.flatten().to_numpy()
    sample_weight = examples["mass"].to_numpy()
    toxic_weight = prior * sample_weight * is_toxic / (sample_weight @ is_toxic)
    unlabelled_weight = sample_weight * ~is_toxic / (sample_weight @ ~is_toxic)

    weights = np.append(np.zeros(num_features), _log_odds(prior))
    moment1 = np.zeros_like(weights)
    moment2 = np.zeros_like(weights)
    for step in range(1, config.steps + 1):
        log_odds = weights[-1] + np.bincount(
            text_ids, weights[feature_ids], len(examples)
        )
        log_odds_grad = risk_gradient(log_odds, toxic_weight, unlabelled_weight)
        gradient = np.append(
            np.bincount(feature_ids, log_odds_grad[text_ids], num_features),
            log_odds_grad.sum(),
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        weights -= (
            config.learning_rate
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-12)
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _log_odds(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))
