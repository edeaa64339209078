"""Reconciliation of the transaction and shift fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.layers.dimensions import Dimensions
from tillbook.layers.facts import with_match_counts
from tillbook.layers.rules import transaction_fact_rules
from tillbook.layers.shifts import has_shift_key
from tillbook.operators.expectations import passes
from tillbook.policy import DEFAULT_POLICY, Policy


def reconcile_facts(
    ledger: DataFrame, dimensions: Dimensions, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each fact table's daily commission and the three amounts that explain the difference, in a single pass.

    ``transaction_commission = shift_profit + no_branch_commission - dropped_commission + multiplied_commission``
    """
    commission = F.col("commission")
    fact_row_count = F.col("fact_rows")
    return (
        with_match_counts(ledger, dimensions)
        .filter(F.col("date_key").isNotNull())
        .withColumn(
            "fact_rows",
            F.when(passes(transaction_fact_rules(policy)), F.col("weight")).otherwise(
                0
            ),
        )
        .groupBy(F.col("date").alias("full_date"))
        .agg(
            total(commission, has_shift_key()).alias("shift_profit"),
            total(commission * fact_row_count).alias("transaction_commission"),
            total(commission, ~has_shift_key()).alias("no_branch_commission"),
            total(commission, fact_row_count == 0).alias("dropped_commission"),
            total(commission * (fact_row_count - 1), fact_row_count > 1).alias(
                "multiplied_commission"
            ),
        )
    )
