"""Small test corpora and related helpers. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tests.comparison import assert_rows_equal
from tillbook.llm.tables import DOCUMENTS_SCHEMA

LONG_TEXT = " ".join(f"w{number * number % 9973}" for number in range(120_000))
# Covers nulls in every column, empty and very long text, duplicate rows and IDs, and delimiter and non-delimiter bytes.
EDGE_CASE_DOCUMENTS = [
    (None, None, None, None, None),
    (901, None, "en", "web", None),
    (902, "", "en", "web", 0),
    (903, " \t\n ", None, None, 4),
    (904, "12 34 -- !?", "en", "books", 11),
    (905, LONG_TEXT, "en", "books", len(LONG_TEXT)),
    (906, "Twice The Same Row of words here", "en", "web", 32),
    (906, "Twice The Same Row of words here", "en", "web", 32),
    (906, "one id but another text", "de", "web", 23),
    (None, "twice the same row of words HERE", None, "web", 32),
    (907, "Ünï cödé 語言\x00\x1fÉ 🙂 a_b", "de", "", None),
]
# Names that collide with output or temporary columns (one differing only in case), plus names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "size Score shard slot range key0 found spans n_words n_hit labels lang_pred terms chosen fingerprint copies copy "
    "target weight text_hash row count stays component digest payload header _carried_0 _salt _cut a.b c`d"
).split()


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    struct = DataType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(arrow_table, struct).coalesce(2)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame. Trailing columns omitted from a row default to null."""
    return table(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_input_columns_preserved(
    rows: Sequence, added_columns: Iterable[str] = ()
) -> None:
    """Assert that every conflicting column not listed in ``added_columns`` still has its input value."""
    preserved_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name.lower() not in added_columns
    ]
    assert all(row[name] == "own" for row in rows for name in preserved_columns)


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


@cache
def huge_text() -> str:
    """Generate over 5 MB of letters and spaces, exceeding every operator's chunk, block and shard size."""
    rng = random.Random(0)
    vocabulary = [
        "".join(rng.choices("aeiouäklmnrst", k=rng.randint(3, 12)))
        for _ in range(20_000)
    ]
    return " ".join(rng.choices(vocabulary, k=600_000))


def tokenize_words(
    text: str | None, word_pattern: bytes = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
) -> list[bytes]:
    return re.findall(word_pattern, (text or "").encode().lower())


def assert_matches_corpus_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_rows_equal(result.collect(), expected.fetchall())
