"""Impute missing amounts that cannot be reconstructed from balances, using the customer's typical amounts.

The log-amount estimate starts at the global mean and is refined over groupings from coarse to fine. Each group mean
is shrunk towards the previous estimate, so small groups have little effect and unseen groups have none.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.cuts import KeySample
from tillbook.operators.joins import lookup
from tillbook.schema import PHONE
from tillbook.sources.scratch import materialize, materialize_observed

GROUPS = (
    ["transaction_type"],
    ["customer_name", "branch_name"],
    [PHONE],
    [PHONE, "transaction_type"],
)
FEATURES = sorted({column for group in GROUPS for column in group})
# Pseudo-count given to the previous estimate when it is blended with the next group's mean.
PRIOR_ROWS = 0.5
HOLDOUT_MODULUS = 10


def with_split_label(ledger: DataFrame) -> DataFrame:
    """Label entries as ``lost``, ``test`` or ``train``, dropping other columns that could leak the amount."""
    is_held_out = F.col("entry_id") % HOLDOUT_MODULUS == 0
    train_or_test = F.when(is_held_out, "test").otherwise("train")
    split_label = F.when(F.col("amount").isNull(), "lost").when(
        F.col("amount") > 0, train_or_test
    )
    return ledger.select("entry_id", split_label.alias("row_role"), "amount", *FEATURES)


def estimate_amounts(training: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``estimated_amount`` to ``entries``, using only the positive amounts in ``training``."""
    stats, global_stats = materialize_observed(
        training.groupBy(*FEATURES).agg(
            F.count("*").alias("rows"), F.sum(F.log("amount")).alias("logs")
        ),
        mean=F.sum("logs") / F.sum("rows"),
    )
    estimated = entries.withColumn("estimate", F.lit(global_stats["mean"] or 0.0))
    sample = KeySample(entries.select(FEATURES))
    for group in GROUPS:
        group_stats = materialize(
            stats.groupBy(*group).agg(
                F.sum("rows").alias("rows"), F.sum("logs").alias("logs")
            )
        )
        smoothed_mean = (F.col("logs") + PRIOR_ROWS * F.col("estimate")) / (
            F.col("rows") + PRIOR_ROWS
        )
        with_stats = lookup(estimated, group_stats, group, sample=sample)
        estimated = with_stats.withColumn(
            "estimate", F.coalesce(smoothed_mean, "estimate")
        ).drop("rows", "logs")
    return estimated.select(
        *entries.columns, F.round(F.exp("estimate"), 2).alias("estimated_amount")
    )


def estimate_errors(training: DataFrame) -> dict[str, Column]:
    """Return aggregates for the mean absolute log error of the model and the median baseline on known amounts."""
    median = F.lit(training.agg(F.percentile_approx("amount", 0.5)).first()[0])

    def mean_absolute_log_error(prediction: Column) -> Column:
        return F.avg(F.abs(F.log(prediction) - F.log("amount")))

    return {
        "model_error": mean_absolute_log_error(F.col("estimated_amount")),
        "baseline_error": mean_absolute_log_error(median),
    }
