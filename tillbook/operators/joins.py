"""Skew-tolerant joins that stay parallel when one key holds most of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.cuts import KeySample, tasks_needed
from tillbook.sources.files import files_within_size_limit

BROADCAST_BYTES_SETTING = "spark.tillbook.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 10 * 2**20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping only the key columns of ``left``."""
    return _join(left, right, keys, how, null_safe=True)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is backed by files that are small enough to broadcast."""
    return _fits_memory(df, 1)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    sample: KeySample | None = None,
    few_per_key: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which must be a stored table or a reduction of stored tables.

    The lookup table is broadcast if its files are small enough. Otherwise both sides are shuffled, and keys too large
    for one task are salted: their rows are spread over as many tasks as needed, and the matching lookup rows are
    replicated to each. Adaptive query execution is not sufficient, as it splits skewed joins only in some plan shapes.

    For a shuffle join, keys are sampled from ``df``. Pass ``sample`` to use a table that is cheaper to scan, or to
    share one scan across several lookups.

    Set ``few_per_key`` if the lookup table has few rows per key and so partitions evenly. If each partition is within
    the broadcast threshold and the join is not null-safe, a shuffle hash join is used to avoid sorting either side.
    """
    if fits_broadcast(lookup_df):
        return _join(df, F.broadcast(lookup_df), keys, how, null_safe)

    sample = sample or KeySample(df.select(*keys), is_shared=False)
    boundaries = sample.cuts(keys)
    spark = df.sparkSession
    num_partitions = tasks_needed(spark, sample.count) or int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    use_hash_join = (
        few_per_key and not null_safe and _fits_memory(lookup_df, num_partitions)
    )
    if not boundaries.has_ties:
        return _shuffled_join(
            df, lookup_df, keys, how, null_safe, sample.count, use_hash_join
        )

    # A key gets one task per range boundary that falls on it, so the number of boundaries caps this broadcast's size.
    sampled_cols = boundaries.schema.names
    hot_keys = F.broadcast(
        boundaries.as_rows()
        .groupBy(*sampled_cols)
        .agg(F.count("*").alias("_tasks"))
        .filter("_tasks > 1")
    )
    num_salts = F.coalesce("_tasks", F.lit(1))
    # Salt by source partition ID: it separates even duplicate rows and, unlike a random salt, is stable across retries.
    salted_df = join_null_safe(df, hot_keys, sampled_cols, "left").withColumn(
        "_salt", F.spark_partition_id() % num_salts
    )
    salt_values = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated_df = join_null_safe(
        lookup_df, hot_keys, sampled_cols, "left"
    ).withColumn("_salt", salt_values)
    join_inputs = salted_df.drop("_tasks"), replicated_df.drop("_tasks")
    return _shuffled_join(
        *join_inputs, [*keys, "_salt"], how, null_safe, sample.count, use_hash_join
    ).drop("_salt")


def _fits_memory(df: DataFrame, num_partitions: int) -> bool:
    spark, files = df.sparkSession, df.inputFiles()
    threshold_bytes = int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return bool(files) and files_within_size_limit(
        spark, files, threshold_bytes * num_partitions
    )


def _shuffled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool,
    row_count: int,
    use_hash_join: bool,
) -> DataFrame:
    # A null-safe join partitions by derived key expressions, so repartitioning first would shuffle the rows twice.
    if not null_safe and (num_partitions := tasks_needed(left.sparkSession, row_count)):
        left = left.repartition(num_partitions, *keys)
        right = right.repartition(num_partitions, *keys)
    return _join(
        left,
        right.hint("shuffle_hash") if use_hash_join else right,
        keys,
        how,
        null_safe,
    )


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` {'<=>' if null_safe else '='} `{alias}`"
        for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )
