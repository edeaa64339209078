"""Queries that run the corpus operators on the tables in a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import find_leaks
from tillbook.llm.jaccard import JaccardJoin
from tillbook.llm.language import identify_language, learn_profiles
from tillbook.llm.license_rules import BASE
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.mixing import round_robin_weights, plan_mix
from tillbook.llm.sharding import shard_documents
from tillbook.llm.tables import read_benchmark, read_documents, read_labels
from tillbook.llm.texts import text_bytes
from tillbook.llm.toxicity import score_toxicity, train_toxicity
from tillbook.operators.joins import lookup

SHARDS = 24
SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.7


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and a position within it, balancing shards by byte size."""
    return shard_documents(read_documents(spark, data_dir), SHARDS).select(
        "doc_id",
        "size",
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding a third of the documents out of training for evaluation."""
    docs = read_documents(spark, data_dir)
    is_held_out = _fold_id(3) == 1
    train_labels_df = read_labels(spark, data_dir).filter(~is_held_out)
    (prior,) = train_labels_df.agg(F.avg("toxic")).first()
    toxic_df = lookup(
        docs,
        train_labels_df.filter("toxic = 1").select("doc_id"),
        ["doc_id"],
        "left_semi",
    )
    scored_df = score_toxicity(
        docs, train_toxicity(toxic_df, docs.filter(~is_held_out), prior or 0.0)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the number of overlapping words and matched benchmark items."""
    return find_leaks(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and the positions of its first and last base phrase matches."""
    scanned_df = scan_licenses(read_documents(spark, data_dir))
    base_detections = F.col("base")
    return scanned_df.withColumn(
        "base", F.filter("detections", lambda detection: detection.kind == BASE)
    ).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("bigint").alias("n_base"),
        F.array_min(base_detections["first_word"]).alias("first_word"),
        F.array_max(base_detections["first_word"]).alias("last_word"),
        _format_labels(base_detections["label"]).alias("base_labels"),
        _format_labels(F.concat(base_detections["label"], "labels")).alias("labels"),
        "score",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return JaccardJoin(read_documents(spark, data_dir)).components()


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a fifth of the documents out of training for evaluation."""
    docs = read_documents(spark, data_dir)
    is_held_out = _fold_id(5) == 0
    identified_df = identify_language(docs, learn_profiles(docs.filter(~is_held_out)))
    return identified_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    docs = read_documents(spark, data_dir)
    plan_df = plan_mix(docs, round_robin_weights(docs, SOURCE_WEIGHTS))
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")
