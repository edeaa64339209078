"""Builders for the transaction and daily fact tables.

Dimension lookups require an exact match. Null join keys never match, and unmatched rows get a null surrogate key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.layers.dimensions import Dimensions, with_branch_key
from tillbook.layers.rules import transaction_fact_rules
from tillbook.layers.shifts import BALANCE_MEASURES
from tillbook.operators.cuts import KeySample
from tillbook.operators.expectations import passes
from tillbook.operators.joins import lookup
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.schema import BALANCE, PHONE, SHIFT_KEY, WALLET

CUSTOMER_JOIN_KEYS = [PHONE, "customer_name"]
TRANSACTION_KEYS = ["customer_key", "wallet_key", "date_key", "transaction_type_key"]
TRANSACTION_FACT_COLUMNS = [
    "transaction_id",
    *TRANSACTION_KEYS,
    "amount",
    BALANCE,
    "commission",
]


def sample_join_keys(rows: DataFrame) -> KeySample:
    """Sample the join keys once for all of a fact's lookups.

    The standardized rows are cheaper to sample than an unmaterialized ledger.
    """
    return KeySample(
        rows.select(*CUSTOMER_JOIN_KEYS, WALLET, "date", "transaction_type")
    )


def with_customer_key(
    rows: DataFrame,
    customers: DataFrame,
    *extra_keys: str,
    sample: KeySample | None = None
) -> DataFrame:
    """Add ``customer_key`` by joining on phone and name, producing one row per matching member."""
    join_keys = [*CUSTOMER_JOIN_KEYS, *extra_keys]
    return lookup(
        rows,
        customers.select("customer_key", *join_keys),
        join_keys,
        sample=sample,
        few_per_key=True,
    )


def with_wallet_key(
    rows: DataFrame,
    wallets: DataFrame,
    *extra_keys: str,
    sample: KeySample | None = None
) -> DataFrame:
    """Add ``wallet_key`` by joining on wallet number, producing one row per matching member."""
    members = wallets.select(
        "wallet_key", F.col("wallet_number").alias(WALLET), *extra_keys
    )
    return lookup(rows, members, [WALLET, *extra_keys], sample=sample, few_per_key=True)


def with_date_key(
    rows: DataFrame, dates: DataFrame, sample: KeySample | None = None
) -> DataFrame:
    """Add ``date_key``."""
    return lookup(
        rows,
        dates.select("date_key", F.col("full_date").alias("date")),
        ["date"],
        sample=sample,
    )


def with_type_key(
    rows: DataFrame, types: DataFrame, sample: KeySample | None = None
) -> DataFrame:
    """Add ``transaction_type_key``."""
    return lookup(
        rows,
        types.select("transaction_type_key", "transaction_type"),
        ["transaction_type"],
        sample=sample,
    )


def with_dimension_keys(
    ledger: DataFrame,
    dimensions: Dimensions,
    own_branch: bool = False,
    sample: KeySample | None = None,
) -> DataFrame:
    """Add the transaction fact's four dimension keys, which are null for unmatched rows.

    Customers and wallets have one dimension member per branch. By default the join fans out to the matching members
    of every branch. With ``own_branch``, ``branch_key`` is added and used as an extra join key, preventing fan-out.
    """
    sample = sample or sample_join_keys(ledger)
    extra_keys = ["branch_key"] if own_branch else []
    rows = with_branch_key(ledger, dimensions.branch) if own_branch else ledger
    rows = with_type_key(
        with_date_key(rows, dimensions.date, sample),
        dimensions.transaction_type,
        sample,
    )
    # Join customers first so that customer names can be pruned before any second shuffle.
    with_customer = with_customer_key(
        rows, dimensions.customer, *extra_keys, sample=sample
    )
    return with_wallet_key(with_customer, dimensions.wallet, *extra_keys, sample=sample)


def transaction_fact(
    ledger: DataFrame,
    dimensions: Dimensions,
    policy: Policy = DEFAULT_POLICY,
    own_branch: bool = False,
    sample: KeySample | None = None,
) -> DataFrame:
    """Build the transaction fact from repaired rows that match all four dimensions and have valid monetary values."""
    columns = (
        [*TRANSACTION_FACT_COLUMNS, "branch_key"]
        if own_branch
        else TRANSACTION_FACT_COLUMNS
    )
    joined = with_dimension_keys(ledger, dimensions, own_branch, sample).select(
        *columns
    )
    # A single predicate keeps the filter above the joins. Pushing each rule down would re-evaluate the repair per rule.
    return joined.filter(passes(transaction_fact_rules(policy)))


def with_match_counts(
    ledger: DataFrame, dimensions: Dimensions, sample: KeySample | None = None
) -> DataFrame:
    """Add keys like :func:`with_dimension_keys`, but weight each row instead of fanning it out.

    ``customers`` and ``wallets`` hold the match counts (1 if unmatched), and ``weight`` is their product. Each key is
    the lowest matching one. Reports use this to avoid the fan-out cost of a high-volume wallet present in every branch.
    """
    customers = dimensions.customer.groupBy(*CUSTOMER_JOIN_KEYS).agg(
        F.min("customer_key").alias("customer_key"), F.count("*").alias("customers")
    )
    wallets = dimensions.wallet.groupBy(F.col("wallet_number").alias(WALLET)).agg(
        F.min("wallet_key").alias("wallet_key"), F.count("*").alias("wallets")
    )
    sample = sample or sample_join_keys(ledger)
    rows = with_type_key(
        with_date_key(ledger, dimensions.date, sample),
        dimensions.transaction_type,
        sample,
    )
    joined = lookup(
        lookup(rows, customers, CUSTOMER_JOIN_KEYS, sample=sample),
        wallets,
        [WALLET],
        sample=sample,
    )
    return joined.fillna(1, ["customers", "wallets"]).withColumn(
        "weight", F.col("customers") * F.col("wallets")
    )


def weighted_fact(
    ledger: DataFrame,
    dimensions: Dimensions,
    policy: Policy = DEFAULT_POLICY,
    sample: KeySample | None = None,
) -> DataFrame:
    """Filter :func:`with_match_counts` by the transaction fact rules. Each row represents ``weight`` fact rows."""
    return with_match_counts(ledger, dimensions, sample).filter(
        passes(transaction_fact_rules(policy))
    )


def daily_fact(shifts: DataFrame, branches: DataFrame, dates: DataFrame) -> DataFrame:
    """Build the daily fact by adding branch and date keys to the shift measures.

    The measures are aggregated from the ledger, so they include rows that the transaction fact filters out.
    """
    joined = with_date_key(with_branch_key(shifts, branches), dates)
    return joined.select(
        "branch_key",
        "date_key",
        *BALANCE_MEASURES,
        "profit",
        "is_true_shift",
        *SHIFT_KEY
    )
