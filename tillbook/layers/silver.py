"""Silver layer: standardize each row, then repair missing values using each wallet's ordered transactions."""

from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.cleaning import parse_business_date, standard_phone
from tillbook.functions.money import (
    amount_from_balances,
    closing_balance_by_threshold,
    initial_opening_balance,
    tariff_fee,
    signed_amount,
)
from tillbook.layers.rules import ledger_rules, standardized_rules
from tillbook.operators.cuts import small_groups
from tillbook.operators.expectations import broken_rules
from tillbook.operators.key_sets import KeySet
from tillbook.operators.sequences import Sequences
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.schema import BALANCE, MONEY, PHONE, RECEIVE, SHIFT_KEY, WALLET
from tillbook.sources.scratch import materialize

LAG_COLUMNS = ["previous", "second_previous"]
RECORDED_COLUMN_MAP = {"amount": "recorded_amount", BALANCE: "recorded_balance"}


def standardize(raw: DataFrame) -> DataFrame:
    """Take absolute commissions and balances, normalize phones to national format, and parse ``timestamp_text`` as ``date``.

    No rows are dropped and other columns pass through unchanged, preserving lineage.
    """
    return raw.withColumns(_cleaned_columns()).withColumnRenamed(
        "timestamp_text", "date"
    )


def get_transaction_order_columns(rows: DataFrame) -> list[str]:
    """Return the sort columns: ``transaction_id``, then ``entry_id`` for manual entries. Timestamps are never used."""
    return [
        column for column in ("transaction_id", "entry_id") if column in rows.columns
    ]


def find_duplicate_ids(rows: DataFrame) -> KeySet:
    """Return the ``transaction_id`` values, including null, that occur more than once."""
    ids = rows.select("transaction_id")
    return KeySet(
        small_groups(ids, ids.columns, ids.count())
        .count()
        .filter("count > 1")
        .drop("count")
    )


def deduplicate_transactions(rows: DataFrame, scanned_often: bool = False) -> DataFrame:
    """Deduplicate on ``transaction_id``. Expects materialized input in which rows sharing an id are duplicates.

    For unique rows, only the id is shuffled. With ``scanned_often``, results that require a shuffle are materialized:
    one row per duplicate id, plus the unique rows if there are too many duplicate ids to broadcast.
    """
    duplicate_ids = find_duplicate_ids(rows)
    if not duplicate_ids.size:
        return rows
    unique = duplicate_ids.outside(rows)
    deduped = duplicate_ids.inside(rows).dropDuplicates(["transaction_id"])
    if not scanned_often:
        return unique.union(deduped)
    return (
        unique.union(materialize(deduped))
        if duplicate_ids.is_small
        else materialize(unique.union(deduped))
    )


def with_recorded_money(standardized: DataFrame) -> DataFrame:
    """Add ``recorded_amount`` and ``recorded_balance`` to preserve the pre-repair values."""
    return standardized.withColumns(
        {target: F.col(source) for source, target in RECORDED_COLUMN_MAP.items()}
    )


@cache
def as_recorded(policy: Policy = DEFAULT_POLICY) -> Column:
    """Build a struct of the values from a standardized row that are needed to repair it and subsequent rows."""
    transaction_type = F.col("transaction_type")
    return F.struct(
        initial_opening_balance(transaction_type, policy).alias("opening_if_first"),
        signed_amount(transaction_type, F.col("amount")).alias("move"),
        closing_balance_by_threshold(transaction_type, F.col(BALANCE), policy).alias(
            "carried"
        ),
        (transaction_type == RECEIVE).alias("is_receive"),
    )


def sequence_wallets(
    standardized: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    ids_may_clash: bool = False,
) -> DataFrame:
    """Order the transactions within each wallet using a single shuffle.

    Adds ``ranked``, a 1-based row number, and the lag columns ``previous`` and ``second_previous``, which hold
    :func:`as_recorded` structs or null if there is no such row. With ``ids_may_clash``, all columns break ties between
    distinct rows sharing an id, making the ledger deterministic. Otherwise only the transaction type, amount and
    balance break ties, so fewer columns are read.
    """
    order_by = [
        *get_transaction_order_columns(standardized),
        "transaction_type",
        "amount",
        BALANCE,
    ]
    tiebreakers = (
        [
            *SHIFT_KEY,
            "cash_balance",
            "is_cashout_row",
            PHONE,
            "customer_name",
            "source_file",
        ]
        if ids_may_clash
        else []
    )
    sequences = Sequences.of(standardized, [WALLET], order_by + tiebreakers)
    return (
        sequences.with_previous(as_recorded(policy), *LAG_COLUMNS, settled_by=order_by)
        .with_row_number("ranked")
        .rows
    )


def recorded_opening_balance(current: Column, previous: Column) -> Column:
    """Return the balance before ``current`` using recorded balances. Both arguments are :func:`as_recorded` structs."""
    return F.when(previous.isNull(), current["opening_if_first"]).otherwise(
        previous["carried"]
    )


def imputed_balance(current: Column, previous: Column) -> Column:
    """Compute the balance to impute for ``current`` when its recorded balance is null."""
    return (recorded_opening_balance(current, previous) + current["move"]).try_cast(
        MONEY
    )


def repair_sequenced(
    sequenced: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Apply the row-level repair steps: impute balances, infer amounts from them, then recompute commissions."""
    return reduce(DataFrame.withColumns, _build_repair_steps(policy), sequenced)


def repair_ledger(
    standardized: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    ids_may_clash: bool = False,
) -> DataFrame:
    """Impute missing balances and amounts, recompute all commissions, and add ``ranked`` and ``total_before``.

    A missing balance is imputed from the previous *recorded* balance, so only the first of several consecutive nulls
    is filled. Each row therefore depends only on the two preceding rows, and the repair runs in one sorted pass.
    The input must contain complete wallet histories, as each wallet's first row gets the initial opening balance.
    """
    return repair_sequenced(
        sequence_wallets(standardized, policy, ids_may_clash), policy
    ).drop(*LAG_COLUMNS)


def check_ledger(standardized: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the repaired ledger with ``broken_rules``, a sorted array of the silver rules that each row fails.

    Row-level rules are evaluated before the repair, which overwrites the commission, and ledger rules after it.
    """
    ledger = repair_ledger(
        standardized.withColumn(
            "_broken_before", broken_rules(standardized_rules(policy))
        ),
        policy,
    )
    failed_rules = F.sort_array(
        F.concat("_broken_before", broken_rules(ledger_rules(policy)))
    )
    return ledger.withColumn("broken_rules", failed_rules).drop("_broken_before")


@cache
def _cleaned_columns() -> dict[str, Column]:
    return {
        "commission": F.abs("commission"),
        BALANCE: F.abs(BALANCE),
        PHONE: standard_phone(F.col(PHONE)),
        "timestamp_text": parse_business_date(F.col("timestamp_text")),
    }


@cache
def _build_repair_steps(policy: Policy) -> tuple[dict[str, Column], ...]:
    """Build the repair expressions. Cached because this takes hundreds of JVM calls and every micro-batch needs them."""
    transaction_type = F.col("transaction_type")
    previous, second_previous = map(F.col, LAG_COLUMNS)
    previous_imputed = imputed_balance(previous, second_previous)
    total_before = (
        F.when(previous.isNull(), initial_opening_balance(transaction_type, policy))
        .when(previous["carried"].isNotNull(), previous["carried"])
        .when(
            previous["is_receive"] & (previous_imputed >= policy.cashout_threshold), 0
        )
        .otherwise(previous_imputed)
    )
    return (
        {
            BALANCE: F.coalesce(
                BALANCE, imputed_balance(as_recorded(policy), previous)
            ),
            "total_before": total_before,
        },
        {
            "amount": F.coalesce(
                "amount",
                amount_from_balances(
                    transaction_type, F.col("total_before"), F.col(BALANCE)
                ),
            )
        },
        {"commission": tariff_fee(transaction_type, F.col("amount"), policy)},
    )
