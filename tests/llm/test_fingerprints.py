import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_input_columns_preserved,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillbook.llm.fingerprints import IMatch, build_lexicon, fingerprint_similarity

RNG = random.Random(5)
TEXTS = [f"the {generate_text(RNG, 150, 2000)} serial{number}" for number in range(200)]


def test_lexicon_keeps_terms_within_document_frequency_range(spark):
    frequencies = Counter(word for text in TEXTS for word in set(text.split()))
    expected = table(
        spark,
        [(word,) for word, count in frequencies.items() if 10 < count <= 20],
        "word string",
    )
    lexicon = build_lexicon(
        documents(spark, enumerate(TEXTS)), (math.log(200 / 20.5), math.log(200 / 10.5))
    )
    assert sorted(lexicon.collect()) == sorted(
        expected.select(F.xxhash64("word")).collect()
    )


def test_duplicates_do_not_change_lexicon(spark, sliced_spark):
    expected = sorted(
        build_lexicon(documents(spark, enumerate([*TEXTS, ""]))).collect()
    )
    texts_with_duplicates = [
        *TEXTS,
        *TEXTS[:1] * 100,
        *TEXTS[:30],
        *TEXTS[20:40],
        *["", None] * 50,
    ]
    for session in (spark, sliced_spark):
        assert (
            sorted(
                build_lexicon(
                    documents(session, enumerate(texts_with_duplicates))
                ).collect()
            )
            == expected
        )


def test_similarity_ignores_word_order_and_non_lexicon_terms_and_decreases_with_edits(
    spark,
):
    imatch = IMatch(build_lexicon(documents(spark, enumerate(TEXTS))))
    pairs = [
        (0, text, ", ".join(text.upper().split()[-2:0:-1]) + " typo")
        for text in TEXTS[:50]
    ]
    for n_edits in (3, 30, 75, 152):
        pairs += [
            (n_edits, a, " ".join(b.split()[:n_edits] + a.split()[n_edits:]))
            for a, b in zip(TEXTS, TEXTS[100:])
        ]
    df = table(spark, pairs, "changed int, text string, other string")
    df = imatch.with_fingerprint(
        imatch.with_fingerprint(df), "other", "other_fingerprint"
    )
    scores = df.groupBy("changed").agg(
        F.avg(fingerprint_similarity(F.col("fingerprint"), F.col("other_fingerprint")))
    )
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Join" not in plan and " AS buckets" not in plan
    no_edits, few_edits, some_edits, half_edited, unrelated = (
        mean for _, mean in sorted(scores.collect())
    )
    assert (
        1 == no_edits > few_edits > some_edits > half_edited > 1.5 * unrelated
        and unrelated < 0.02
    )
    # Replacing two words changes four terms. A hash still matches if its lexicon subset excludes all four.
    exclusion_probs = [
        1 - 0.5**level for level in range(11) for _ in range(min(2**level, 16))
    ]
    expected_matches = sum(p**4 * (1 - p**143) for p in exclusion_probs)
    assert few_edits == pytest.approx(
        expected_matches / sum(1 - p**147 for p in exclusion_probs), abs=0.05
    )


@pytest.mark.parametrize("words", [20, 200, 1000])
def test_half_rewritten_text_usually_scores_higher_than_unrelated_text(spark, words):
    rng = random.Random(words)
    halves = [
        [generate_text(rng, words // 2, 20_000) for _ in range(4)] for _ in range(100)
    ]
    rows = [(f"{a} {b}", f"{a} {c}", f"{c} {d}") for a, b, c, d in halves]
    df = table(spark, rows, "text string, rewritten string, unrelated string")
    imatch = IMatch(
        spark.range(20_000).select(
            F.xxhash64(F.format_string("w%d", "id")).alias("term")
        )
    )
    for name in df.columns:
        df = imatch.with_fingerprint(df, name, name)
    is_more_similar = fingerprint_similarity(
        F.col("text"), F.col("rewritten")
    ) > fingerprint_similarity(F.col("text"), F.col("unrelated"))
    assert sum(flag for (flag,) in df.select(is_more_similar).collect()) >= 90


def test_joined_and_inlined_lexicons_give_same_fingerprints_including_edge_cases(spark):
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(TEXTS), *EDGE_CASE_DOCUMENTS])
    )
    lexicon = build_lexicon(docs)
    rows = IMatch(lexicon).with_fingerprint(docs).collect()
    assert Counter(rows) == Counter(
        IMatch(lexicon, max_inline_terms=10).with_fingerprint(docs).collect()
    )
    assert_input_columns_preserved(rows, {"fingerprint"})
    edge_case_fingerprints = [row.fingerprint for row in rows[len(TEXTS) :]]
    assert [edge_case_fingerprints.index(fp) for fp in edge_case_fingerprints] == [
        0,
        0,
        0,
        0,
        4,
        5,
        6,
        6,
        8,
        6,
        10,
    ]


def test_empty_corpus_produces_empty_lexicon(spark):
    imatch = IMatch(build_lexicon(documents(spark, [])))
    assert imatch.with_fingerprint(documents(spark, [])).collect() == []
    similarity = fingerprint_similarity(F.col("fingerprint"), F.col("fingerprint"))
    assert imatch.with_fingerprint(documents(spark, [(1, None), (2, "a")])).select(
        similarity
    ).collect() == [(1,), (1,)]
