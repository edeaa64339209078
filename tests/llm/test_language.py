from collections import Counter

import pytest
import regex

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_input_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tillbook.llm.language import (
    SEGMENT_BYTES,
    identify_language,
    filter_known_languages,
    learn_profiles,
)
from tillbook.llm.queries import predicted_languages
from tillbook.llm.tables import read_documents

SENTENCES = [
    (1, "The weather is nice, and the children are playing in the garden.", "en"),
    (2, "Das Wetter ist schön, und die Kinder spielen im Garten.", "de"),
    (3, "Погода хорошая, и дети играют в саду.", "ru"),
    (4, "Погода хорошая, и дети играют в саду.", "be"),
    (5, "they are in there", None),
    (6, "ΞΨΩ", None),
]


def build_ngram_profile(texts, profile_size):
    counts = Counter()
    for word, frequency in Counter(
        regex.findall(r"[\pL\pM]+", " ".join(texts).lower())
    ).items():
        padded = f" {word} ".encode()
        for ngram in (
            padded[start : start + n]
            for n in range(1, 5)
            for start in range(len(padded) - n + 1)
        ):
            counts[ngram] += frequency
    return sorted(counts.keys() - {b" "}, key=lambda ngram: (-counts[ngram], ngram))[
        :profile_size
    ]


def find_nearest_language(text, profiles, profile_size):
    if not (doc_profile := build_ngram_profile([text or ""], profile_size)):
        return "und", 0
    distance, lang = min(
        (
            sum(
                abs(rank - ngrams.index(ngram)) if ngram in ngrams else profile_size
                for rank, ngram in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, ngrams in profiles.items()
    )
    return lang, pytest.approx(1 - distance / (profile_size * len(doc_profile)))


def test_profiles_and_distances_match_reference_implementation(spark):
    rows = SENTENCES + EDGE_CASE_DOCUMENTS
    docs = with_conflicting_columns(documents(spark, rows))
    profiles = learn_profiles(docs, 120)
    assert profiles == {
        lang: build_ngram_profile([row[1] or "" for row in rows if row[2] == lang], 120)
        for lang in ("be", "de", "en", "ru")
    }
    result = identify_language(docs, profiles).collect()
    assert [(row.lang_pred, row.score) for row in result] == [
        find_nearest_language(row[1], profiles, 120) for row in rows
    ]
    assert [row.lang_pred for row in result if row.doc_id in (3, 6, 904)] == [
        "be",
        "be",
        "und",
    ]
    assert_input_columns_preserved(result, {"score", "lang_pred"})


def test_counts_ngrams_across_all_segments(spark):
    text = " ".join(
        f"{sentence} " * (SEGMENT_BYTES // len(sentence))
        for _, sentence, _ in SENTENCES[:3]
    )
    docs = documents(spark, [(1, text, "mul"), SENTENCES[1]])
    profiles = learn_profiles(docs, 120)
    assert profiles["mul"] == build_ngram_profile([text], 120)
    assert identify_language(docs, profiles).select("lang_pred", "score").collect() == [
        ("mul", 1),
        ("de", 1),
    ]


def test_drops_documents_with_unknown_or_ambiguous_language(spark):
    docs = documents(spark, [*SENTENCES, (7, None), (8, "1984")])
    assert (
        filter_known_languages(docs, learn_profiles(docs)).collect()
        == docs.filter("doc_id IN (1, 2, 5)").collect()
    )


def test_handles_empty_corpus_and_empty_profiles(spark):
    assert learn_profiles(documents(spark, [])) == {}
    assert {
        row[-3:] for row in identify_language(documents(spark, SENTENCES), {}).collect()
    } == {("und", 0, 0)}
    assert identify_language(documents(spark, []), {"en": [b"e"]}).collect() == []


def test_held_out_accuracy_meets_threshold(spark, medium_data):
    predictions = predicted_languages(spark, medium_data).filter("held_out")
    rows = predictions.join(read_documents(spark, medium_data), "doc_id").collect()
    assert len(rows) > 150 and sum(
        row.lang_pred == row.lang for row in rows
    ) >= 0.97 * len(rows)
