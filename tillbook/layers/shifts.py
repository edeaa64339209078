"""Opening and closing measures for wallets and shifts, computed in a single scan of the ledger.

All measures use partial aggregation before the shuffle, so skewed wallets or branches add no extra cost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import closing_balance_by_flag, total
from tillbook.layers.silver import get_transaction_order_columns
from tillbook.schema import (
    BALANCE,
    EXTERNAL,
    MONEY_TOTAL,
    RECEIVE,
    SEND,
    SHIFT_KEY,
    WALLET,
)

BALANCE_MEASURES = [
    "wallet_sum_start",
    "cash_start",
    "wallet_sum_end",
    "cash_end",
    "external_sum",
]
# Shift measures depend only on these columns and on row order.
SHIFT_INPUT_COLUMNS = [
    *SHIFT_KEY,
    WALLET,
    "transaction_type",
    "amount",
    "total_before",
    BALANCE,
    "cash_balance",
    "is_cashout_row",
]


def has_shift_key() -> Column:
    """Check that a row has a non-null branch and date, both of which are required to assign it to a shift."""
    return F.col("branch_name").isNotNull() & F.col("date").isNotNull()


def build_wallet_statements(ledger: DataFrame) -> DataFrame:
    """Return the opening balance, closing balance and transaction totals per shift and wallet."""
    transaction_type = F.col("transaction_type")
    return _aggregate_by_wallet_day(
        ledger,
        total("amount", transaction_type == RECEIVE).alias("received"),
        total("amount", transaction_type == SEND).alias("sent"),
        total("amount", transaction_type == EXTERNAL).alias("external_sum"),
        total(BALANCE, F.col("is_cashout_row")).alias("cashed_out"),
    )


def aggregate_shifts(ledger: DataFrame) -> DataFrame:
    """Return one row per shift with ``entries``, balance measures, ``profit``, ``difference`` and ``is_true_shift``.

    Only wallets active that day are included. Cash balances come from the shift's first and last rows, even if null.
    ``difference`` is the closing total plus external transfers minus the opening total, and excludes commission.
    ``is_true_shift`` is true only if the difference is non-null and exactly 0.
    """
    cash_fields = [*get_transaction_order_columns(ledger), "cash_balance"]
    wallet_days = _aggregate_by_wallet_day(
        ledger,
        # Aggregate each field separately so that this large aggregation stays hash-based.
        F.struct(
            *(F.min_by(column, "ranked").alias(column) for column in cash_fields)
        ).alias("first_row"),
        F.struct(
            *(F.max_by(column, "ranked").alias(column) for column in cash_fields)
        ).alias("last_row"),
        total("amount", F.col("transaction_type") == EXTERNAL).alias("external_sum"),
        total("commission").alias("profit"),
    )
    shifts = wallet_days.groupBy(*SHIFT_KEY).agg(
        F.sum("transactions").alias("entries"),
        F.sum("wallet_start").alias("wallet_sum_start"),
        F.min("first_row")["cash_balance"].alias("cash_start"),
        F.sum("wallet_end").alias("wallet_sum_end"),
        F.max("last_row")["cash_balance"].alias("cash_end"),
        total("external_sum").alias("external_sum"),
        total("profit").alias("profit"),
    )
    opening = F.col("wallet_sum_start") + F.col("cash_start")
    closing = F.col("wallet_sum_end") + F.col("cash_end") + F.col("external_sum")
    difference = (closing - opening).cast(MONEY_TOTAL)
    return shifts.withColumns(
        {"difference": difference, "is_true_shift": difference.eqNullSafe(0)}
    )


def imbalance_reason(difference: Column) -> Column:
    """Classify a difference as ``incomplete``, ``shortage`` or ``surplus``, or null if the shift reconciles."""
    return (
        F.when(difference.isNull(), "incomplete")
        .when(difference < 0, "shortage")
        .when(difference > 0, "surplus")
    )


def _aggregate_by_wallet_day(ledger: DataFrame, *measures: Column) -> DataFrame:
    return (
        ledger.filter(has_shift_key())
        .groupBy(*SHIFT_KEY, WALLET)
        .agg(
            F.min_by("total_before", "ranked").alias("wallet_start"),
            F.max_by(closing_balance_by_flag(), "ranked").alias("wallet_end"),
            F.count("*").alias("transactions"),
            *measures,
        )
    )
