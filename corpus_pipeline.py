"""Build training shards from raw documents: identify languages, deduplicate, decontaminate, mix and shard.

Each stage consumes the full output of the previous one. Every stage except the last preserves its input schema and
row values. All stages accept an empty DataFrame, and text is never truncated.

Usage: ``spark-submit corpus_pipeline.py DATA_FOLDER SHARDS_FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.jaccard import JaccardJoin
from tillbook.llm.language import filter_known_languages, learn_profiles
from tillbook.llm.mixing import round_robin_weights, mix
from tillbook.llm.queries import SHARDS, SOURCE_WEIGHTS
from tillbook.llm.sharding import shard_documents, write_shards
from tillbook.llm.tables import read_benchmark, read_documents
from tillbook.session import build_session
from tillbook.sources.scratch import materialize


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match no corpus language, tie between two languages, or have null or letter-free text.

    A document's own language label does not decide whether it is kept, and may be null. If every label is null, no
    profiles can be learned and the result is empty. Duplicate rows are kept or dropped together.
    """
    return filter_known_languages(docs, learn_profiles(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID (nulls last) in each group.

    Identical rows also count as duplicates. Rows whose text is null or has no words are always kept.
    """
    return JaccardJoin(docs).survivors()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote the benchmark in ``sf_dir``, since text around a question may contain its answer.

    Rows with null or empty text are always kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so that every source contributes its target share of words.

    A null source is its own group, null text counts as zero words, and duplicate rows are sampled equally often.
    """
    return mix(docs, round_robin_weights(docs, SOURCE_WEIGHTS))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    Null text counts as zero bytes, and duplicate rows are assigned consecutive slots.
    """
    return shard_documents(docs, SHARDS)


STAGES = [
    ("language_id", keep_identified),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as Parquet to the shared checkpoint folder."""
    return materialize(_run_all_stages(spark, sf_dir))


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into training shards."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "shards", help="new folder, which gets one subfolder for each shard"
    )
    args = parser.parse_args(arguments)
    write_shards(_run_all_stages(build_session(), args.data), args.shards)


def _run_all_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_documents(spark, sf_dir)
    for stage_index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, materialize(docs) if stage_index else docs, sf_dir)
    return docs


if __name__ == "__main__":
    main()
