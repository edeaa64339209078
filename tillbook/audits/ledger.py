"""Audits of ledger repair: the values it changed, its assumptions, and issues the quality gates cannot detect."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.money import (
    safe_divide,
    reaches_cashout_threshold,
    total,
    signed_amount,
)
from tillbook.layers.shifts import has_shift_key
from tillbook.layers.silver import (
    repair_ledger,
    standardize,
    get_transaction_order_columns,
)
from tillbook.operators.sequences import Sequences
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.schema import BALANCE, MONEY_TOTAL, PHONE, SHIFT_KEY, WALLET


def build_ledger_with_raw_values(
    raw: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build the ledger, keeping originals in ``raw_phone``, ``raw_amount``, ``raw_balance`` and ``raw_commission``."""
    source_columns = {
        "raw_phone": PHONE,
        "raw_amount": "amount",
        "raw_balance": BALANCE,
        "raw_commission": "commission",
    }
    with_raw_values = raw.withColumns(
        {alias: F.col(column) for alias, column in source_columns.items()}
    )
    return repair_ledger(standardize(with_raw_values), policy)


def summarize_repairs(ledger: DataFrame) -> DataFrame:
    """Count the rows of :func:`build_ledger_with_raw_values` changed by each repair type, per branch and year."""
    is_amount_inferred = F.col("raw_amount").isNull() & F.col("amount").isNotNull()
    return ledger.groupBy("branch_name", F.year("date").alias("year")).agg(
        F.count("*").alias("transactions"),
        F.count_if(F.col(PHONE) != F.col("raw_phone")).alias("phones_rewritten"),
        F.count_if(F.least("raw_commission", "raw_balance") < 0).alias("signs_fixed"),
        F.count_if(F.col("raw_balance").isNull() & F.col(BALANCE).isNotNull()).alias(
            "balances_filled"
        ),
        F.count_if(is_amount_inferred).alias("amounts_inferred"),
        total("amount", is_amount_inferred).alias("inferred_amount"),
        F.count_if(~F.col("commission").eqNullSafe(F.abs("raw_commission"))).alias(
            "fees_changed"
        ),
        F.count_if(
            F.isnull("amount") | F.isnull(BALANCE) | F.isnull("total_before")
        ).alias("left_incomplete"),
    )


def compute_fee_variance(ledger: DataFrame) -> DataFrame:
    """Compare the recorded fees in :func:`build_ledger_with_raw_values` with the tariff, per branch and month."""
    recorded_fee = F.abs("raw_commission")
    fee_variance = recorded_fee - F.col("commission")
    return (
        ledger.dropna(subset=["raw_commission", "amount"])
        .groupBy("branch_name", month_start("date").alias("month_start"))
        .agg(
            F.count("*").alias("transactions"),
            total(recorded_fee).alias("recorded_fees"),
            total("commission").alias("due_fees"),
            F.count_if(fee_variance < 0).alias("undercharged_rows"),
            total(-fee_variance, fee_variance < 0).alias("undercharged"),
            F.count_if(fee_variance > 0).alias("overcharged_rows"),
            total(fee_variance, fee_variance > 0).alias("overcharged"),
        )
    )


def count_rule_failures_by_month(checked_ledger: DataFrame) -> DataFrame:
    """Return the failure count, failure rate and first failing entry per branch, month and failed rule."""
    group_keys = ["branch_name", "month_start"]
    # Also count every row once under a null rule name to get the group size without a second scan.
    exploded = checked_ledger.withColumns(
        {
            "month_start": month_start("date"),
            "rule_name": F.explode(F.array_append("broken_rules", F.lit(None))),
        }
    )
    rule_counts = exploded.groupBy(*group_keys, "rule_name").agg(
        F.count("*").alias("failed"),
        F.min(F.struct("entry_id", "source_file")).alias("first"),
    )
    return (
        rule_counts.withColumn(
            "rows_checked", F.max("failed").over(Window.partitionBy(*group_keys))
        )
        .filter(F.col("rule_name").isNotNull())
        .select(
            *group_keys,
            "rule_name",
            "rows_checked",
            "failed",
            safe_divide(F.col("failed"), F.col("rows_checked")).alias("failure_rate"),
            F.col("first.entry_id").alias("first_entry_id"),
            F.col("first.source_file").alias("first_source_file"),
        )
    )


def find_out_of_order_transactions(standardized: DataFrame) -> DataFrame:
    """Return transactions dated earlier than their wallet's previous transaction in id order.

    No deduplication is needed: an exact duplicate follows its original and has the same date, so it is filtered out.
    """
    dated_transactions = standardized.select(
        "transaction_id", WALLET, "branch_name", "date"
    ).filter(F.col("date").isNotNull())
    lag_struct = F.struct(
        F.col("transaction_id").alias("previous_id"),
        F.col("date").alias("previous_date"),
    )
    return (
        Sequences.of(
            dated_transactions, [WALLET], ["transaction_id"], count=standardized.count()
        )
        .with_previous(lag_struct, "previous")
        .rows.select(*dated_transactions.columns, "previous.*")
        .withColumn("days_back", F.datediff("previous_date", "date"))
        .filter(F.col("days_back") > 0)
    )


def find_balance_mismatches(ledger: DataFrame) -> DataFrame:
    """Return ledger rows whose signed amount does not match the change in balance."""
    expected_balance = F.col("total_before") + signed_amount(
        F.col("transaction_type"), F.col("amount")
    )
    return ledger.select(
        WALLET,
        "ranked",
        "transaction_id",
        *SHIFT_KEY,
        "transaction_type",
        "amount",
        "total_before",
        BALANCE,
        expected_balance.cast(MONEY_TOTAL).alias("expected_balance"),
        (F.col(BALANCE) - expected_balance).cast(MONEY_TOTAL).alias("difference"),
    ).filter(F.col("difference") != 0)


def find_cashout_mismatches(
    ledger: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return entries whose cash-out flag is inconsistent with the balance threshold.

    Ledger repair uses the threshold. The daily fact uses the flag, but only on a wallet's last row of a shift, where
    ``closes_shift`` is true.
    """
    closing_entries = (
        ledger.filter(has_shift_key())
        .groupBy(*SHIFT_KEY, WALLET)
        .agg(F.max(F.struct(*get_transaction_order_columns(ledger))).alias("last"))
        .select("last.entry_id", F.lit(True).alias("closes_shift"))
    )
    is_cashout_expected = reaches_cashout_threshold(
        F.col("transaction_type"), F.col(BALANCE), policy
    )
    mismatch_type = F.when(is_cashout_expected, "flag_missing").otherwise(
        "flag_unexpected"
    )
    return (
        ledger.filter(is_cashout_expected != F.col("is_cashout_row").eqNullSafe(True))
        .select(
            "entry_id", WALLET, *SHIFT_KEY, BALANCE, mismatch_type.alias("mismatch")
        )
        .join(closing_entries, "entry_id", "left")
        .fillna(False, "closes_shift")
    )
