"""Approximate reports computed in a single scan using mergeable, bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.schema import PHONE

# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
SKETCH_MERGE_GROUPS = 256


def build_monthly_customer_sketches(standardized: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customer phone numbers per branch and month, with the exact row count."""
    return (
        standardized.dropna(subset=[PHONE, "branch_name", "date"])
        .groupBy("branch_name", month_start("date").alias("month_start"))
        .agg(
            F.count("*").alias("transactions"),
            F.hll_sketch_agg(F.xxhash64(PHONE), HLL_PRECISION).alias("sketch"),
        )
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per branch and year from the monthly sketches. Null keys mark rollup rows."""
    return (
        sketches.withColumn("year", F.year("month_start"))
        .cube("branch_name", "year")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
        .filter(F.col("transactions") > 0)
    )


def estimate_amount_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate amount quantiles per branch and transaction type, with the exact minimum and maximum."""
    estimates = F.percentile_approx(
        "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        ledger.filter(F.col("amount").isNotNull())
        .groupBy("branch_name", "transaction_type")
        .agg(
            F.count("*").alias("transactions"),
            F.min("amount").alias("min_amount"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("amount").alias("max_amount"),
        )
    )


def estimate_frequent_customers(
    standardized: DataFrame, share: float = 0.0005, tolerance: float = 0.0001
) -> DataFrame:
    """Return every phone number with at least ``share`` of all rows, and none with less than ``share - tolerance``.

    The frequent-items sketch never undercounts, and it overcounts by less than ``4 / capacity`` of all rows.
    """
    capacity = F.lit(math.ceil(4 / tolerance))
    max_candidates = F.lit(math.ceil(1 / (share - tolerance)))
    # Merge in two stages so the final task does not receive a sketch from every scan task.
    partial_sketches = (
        standardized.filter(F.col(PHONE).isNotNull())
        .groupBy(F.pmod(F.spark_partition_id(), SKETCH_MERGE_GROUPS))
        .agg(
            F.count("*").alias("rows"),
            F.call_function("approx_top_k_accumulate", PHONE, capacity).alias("sketch"),
        )
    )
    # Group by a constant: a global aggregate would also run the merge on empty partitions, where it fails.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("total_rows"),
        F.call_function("approx_top_k_combine", "sketch", capacity).alias("sketch"),
    )
    top_k = F.call_function("approx_top_k_estimate", "sketch", max_candidates)
    estimates = merged_sketch.select(
        F.inline(top_k).alias(PHONE, "transactions"), "total_rows"
    )
    return estimates.filter(F.col("transactions") / F.col("total_rows") >= share)
