"""Exact decimal arithmetic for wallet transactions."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from tillbook.policy import Policy
from tillbook.schema import BALANCE, EXTERNAL, MONEY, MONEY_TOTAL, RECEIVE, SEND


def is_outgoing(transaction_type: Column) -> Column:
    """Return whether this transaction type decreases the wallet balance."""
    return transaction_type.isin(SEND, EXTERNAL)


def signed_amount(transaction_type: Column, amount: Column) -> Column:
    """Return the signed change in wallet balance, or null for an unknown transaction type."""
    return F.when(transaction_type == RECEIVE, amount).when(
        is_outgoing(transaction_type), -amount
    )


def amount_from_balances(
    transaction_type: Column, opening_balance: Column, balance: Column
) -> Column:
    """Infer the amount from the change in balance. Any type other than receive is treated as outgoing."""
    return (
        (balance - opening_balance)
        * F.when(transaction_type == RECEIVE, 1).otherwise(-1)
    ).try_cast(MONEY)


def reaches_cashout_threshold(
    transaction_type: Column, balance: Column, policy: Policy
) -> Column:
    """Return whether the transaction is a receive with a balance at or above the cash-out threshold. Never null."""
    return (
        (transaction_type == RECEIVE) & (balance >= policy.cashout_threshold)
    ).eqNullSafe(True)


def closing_balance_by_threshold(
    transaction_type: Column, balance: Column, policy: Policy
) -> Column:
    """Return the balance carried forward to the next transaction, which is 0 if the cash-out threshold is reached."""
    return F.when(
        reaches_cashout_threshold(transaction_type, balance, policy), 0
    ).otherwise(balance)


def closing_balance_by_flag() -> Column:
    """Return a ledger row's closing balance, which is 0 if the clerk flagged it as a cash-out."""
    return F.when(F.col("is_cashout_row"), 0).otherwise(F.col(BALANCE))


def initial_opening_balance(transaction_type: Column, policy: Policy) -> Column:
    """Return the assumed opening balance for a wallet's first transaction."""
    return (
        F.when(is_outgoing(transaction_type), policy.first_opening_outgoing)
        .otherwise(policy.first_opening_other)
        .cast(MONEY)
    )


def tariff_fee(transaction_type: Column, amount: Column, policy: Policy) -> Column:
    """Compute the fee for a receive or send, charged per full or partial step; 0 for other types and null amounts."""
    step_size = F.when(transaction_type == RECEIVE, policy.receive_fee_step).when(
        transaction_type == SEND, policy.send_fee_step
    )
    # Step sizes are integers, so rounding the amount up first gives the same result and avoids slow decimal division.
    rounded_amount = F.ceil(amount).cast("bigint")
    step_count = F.call_function(
        "div", rounded_amount + F.pmod(-rounded_amount, step_size), step_size
    )
    return F.coalesce(
        (step_count.cast("decimal(19,0)") * policy.fee).cast(MONEY), F.lit(0)
    )


def total(column: Column | str, condition: Column | None = None) -> Column:
    """Sum a monetary column over the rows matching ``condition``, if given. Return 0 if there are no values."""
    value = F.col(column) if isinstance(column, str) else column
    return F.coalesce(
        F.sum(value if condition is None else F.when(condition, value)), F.lit(0)
    ).cast(MONEY_TOTAL)


def volume(weight: str | None = None) -> list[Column]:
    """Return the ``transactions``, ``amount`` and ``commission`` aggregates, weighted by ``weight`` if given."""
    if weight is None:
        return [
            F.count("*").alias("transactions"),
            *(total(column).alias(column) for column in ("amount", "commission")),
        ]
    weighted_sums = (
        total(F.col(column) * F.col(weight)).alias(column)
        for column in ("amount", "commission")
    )
    return [F.sum(weight).alias("transactions"), *weighted_sums]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def share_of_group_total(column: str, *group_keys: str) -> Column:
    """Return each row's share of the group total of ``column``. Uses a window, so apply it to aggregated rows only."""
    return safe_divide(
        F.col(column), F.sum(column).over(Window.partitionBy(*group_keys))
    )
