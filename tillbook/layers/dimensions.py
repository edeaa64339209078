"""Builders for the five dimension tables.

Surrogate keys are assigned before invalid members are filtered out, so keys can have gaps. The repair step does not
modify any column used here, so ``rows`` can be either the standardized rows or the ledger.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.cleaning import wallet_prefix
from tillbook.functions.dates import calendar_attributes
from tillbook.layers.rules import dimension_rules
from tillbook.operators.expectations import expect_or_drop
from tillbook.operators.joins import lookup
from tillbook.operators.sequences import Sequences
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.schema import PHONE, WALLET
from tillbook.session import run_concurrently
from tillbook.table_names import DIMENSIONS

# Natural key of the customer dimension. Column order sets the sort order for surrogate key assignment.
CUSTOMER_NATURAL_KEY = ["customer_name", PHONE, "branch_name"]


class Dimensions(NamedTuple):
    """One DataFrame per dimension, in the order of ``table_names.DIMENSIONS``."""

    branch: DataFrame
    transaction_type: DataFrame
    date: DataFrame
    wallet: DataFrame
    customer: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return dict(zip(DIMENSIONS, self, strict=True))

    def valid(self, policy: Policy = DEFAULT_POLICY) -> "Dimensions":
        """Return the dimensions filtered to members that pass their data quality rules."""
        return Dimensions(
            *(
                filter_valid_members(name, members, policy)
                for name, members in self.by_name().items()
            )
        )


def filter_valid_members(
    dimension_name: str, members: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the members that pass the given dimension's data quality rules."""
    return expect_or_drop(members, dimension_rules(policy)[dimension_name])


def with_surrogate_key(
    members: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Add a 1-based surrogate key ordered by ``order_by`` (code point order, nulls first), avoiding a single-task sort."""
    return (
        Sequences.of_computed(members, [], order_by)
        .with_row_number(key)
        .rows.select(key, *members.columns)
    )


def with_branch_key(rows: DataFrame, branches: DataFrame) -> DataFrame:
    """Add ``branch_key``, which is null for rows without a branch."""
    return lookup(rows, branches.select("branch_name", "branch_key"), ["branch_name"])


def classify_segment(
    transaction_count: Column, policy: Policy = DEFAULT_POLICY
) -> Column:
    """Classify a customer as ``VIP`` or ``Normal`` by lifetime transaction count."""
    return F.when(transaction_count >= policy.vip_transactions, "VIP").otherwise(
        "Normal"
    )


def build_branch_members(rows: DataFrame) -> DataFrame:
    """Return the distinct branches with surrogate keys."""
    return with_surrogate_key(
        rows.select("branch_name").distinct(), "branch_key", ["branch_name"]
    )


def type_members(rows: DataFrame) -> DataFrame:
    """Return the distinct transaction types with surrogate keys."""
    return with_surrogate_key(
        rows.select("transaction_type").distinct(),
        "transaction_type_key",
        ["transaction_type"],
    )


def date_members(rows: DataFrame) -> DataFrame:
    """Return the distinct business dates with surrogate keys and calendar attributes."""
    dates = rows.select(F.col("date").alias("full_date")).distinct()
    return with_surrogate_key(dates, "date_key", ["full_date"]).withColumns(
        calendar_attributes(F.col("full_date"))
    )


def assign_wallet_keys(rows: DataFrame) -> DataFrame:
    """Assign a ``wallet_key`` per ``wallet_number`` and ``branch_name``; a wallet that changed branch gets several."""
    wallet_branches = rows.select(
        F.col(WALLET).alias("wallet_number"), "branch_name"
    ).distinct()
    return with_surrogate_key(wallet_branches, "wallet_key", wallet_branches.columns)


def aggregate_customer_activity(rows: DataFrame, *measures: Column) -> DataFrame:
    """Compute the ``transactions`` count and any additional ``measures`` per customer name, phone and branch."""
    return rows.groupBy(*CUSTOMER_NATURAL_KEY).agg(
        F.count("*").alias("transactions"), *measures
    )


def numbered_customers(rows: DataFrame, *measures: Column) -> DataFrame:
    """Return the output of :func:`aggregate_customer_activity` with ``customer_key`` added."""
    return with_surrogate_key(
        aggregate_customer_activity(rows, *measures),
        "customer_key",
        CUSTOMER_NATURAL_KEY,
    )


def has_phone_and_branch() -> Column:
    """Check that a customer member has a non-null phone and branch, both of which are required for publishing."""
    return F.col(PHONE).isNotNull() & F.col("branch_name").isNotNull()


def build_wallet_members(wallets: DataFrame, branches: DataFrame) -> DataFrame:
    """Convert the output of :func:`assign_wallet_keys` to the wallet dimension schema."""
    prefix = wallet_prefix(F.col("wallet_number")).alias("wallet_prefix")
    return with_branch_key(wallets, branches).select(
        "wallet_key", "wallet_number", prefix, "branch_key"
    )


def build_customer_members(
    customers: DataFrame, branches: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Convert the output of :func:`numbered_customers` to the customer dimension schema."""
    customer_segment = classify_segment(F.col("transactions"), policy).alias(
        "customer_segment"
    )
    joined = with_branch_key(customers, branches)
    return joined.select(
        "customer_key", "customer_name", PHONE, customer_segment, "branch_key"
    )


def build_all_members(rows: DataFrame, policy: Policy = DEFAULT_POLICY) -> Dimensions:
    """Build all five dimensions with surrogate keys, without filtering out invalid members."""

    def build_wallets_and_branches() -> tuple[DataFrame, DataFrame]:
        keyed_wallets = assign_wallet_keys(rows)
        return keyed_wallets, build_branch_members(keyed_wallets)

    other_jobs = (
        partial(build, rows)
        for build in (type_members, date_members, numbered_customers)
    )
    (wallets, branches), types, dates, customers = run_concurrently(
        rows.sparkSession, build_wallets_and_branches, *other_jobs
    )
    return Dimensions(
        branches,
        types,
        dates,
        build_wallet_members(wallets, branches),
        build_customer_members(customers, branches, policy),
    )
