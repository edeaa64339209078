"""Tests for texts larger than any chunk, block or shard. Expected matches are at the very end to catch truncation."""

import zlib

import pytest

from tests.llm.corpus import documents, huge_text, table
from tillbook.llm import queries
from tillbook.llm.tables import BENCHMARK_SCHEMA

# Synthetic question, not taken from a real benchmark.
QUESTION = "which of the nine moons of the outer planet rises first"
TEXTS = [
    f"{huge_text()} {QUESTION} all rights reserved",
    huge_text(),
    "why do big dogs dig",
]
WORD_COUNTS = [text.count(" ") + 1 for text in TEXTS]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("huge")
    rows = zip(range(3), TEXTS, ["fi", "fi", "en"], ["web"] * 3)
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    table(spark, [(1, QUESTION)], BENCHMARK_SCHEMA).write.parquet(
        str(data_dir / "benchmark.parquet")
    )

    def collect_columns(query, *columns):
        return [
            row[1:]
            for row in sorted(
                query(spark, str(data_dir)).select("doc_id", *columns).collect()
            )
        ]

    return collect_columns


def test_identifies_language(run):
    assert run(queries.predicted_languages, "lang_pred") == [("fi",), ("fi",), ("en",)]


def test_groups_near_duplicates(run):
    assert run(queries.near_copy_groups, "n_shingles", "component_id") == [
        (WORD_COUNTS[0] - 4, 0),
        (WORD_COUNTS[1] - 4, 0),
        (1, 2),
    ]


def test_detects_benchmark_leak(run):
    assert run(queries.benchmark_leaks, "n_words", "n_hit") == list(
        zip(WORD_COUNTS, [len(QUESTION.split()), 0, 0])
    )


def test_detects_license(run):
    expected = [(WORD_COUNTS[0] - 3, "reserved"), (None, ""), (None, "")]
    assert run(queries.license_findings, "first_word", "base_labels") == expected


def test_mixing_includes_all_words(run):
    assert run(queries.source_mix, "size", "taken") == list(
        zip(WORD_COUNTS, WORD_COUNTS)
    )


def test_sharding_includes_all_bytes(run):
    expected = [(len(text) + 8, zlib.crc32(text)) for text in map(str.encode, TEXTS)]
    assert run(queries.document_shards, "size", "text_crc32") == expected
