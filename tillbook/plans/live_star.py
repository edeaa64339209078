"""A transaction fact and five dimensions maintained incrementally from the live ledger, with stable surrogate keys.

Apart from surrogate key values, the six tables always match a full rebuild. Each dimension member stores its ledger
row count, so the changed rows alone determine which members are inserted, deleted or moved to another segment.
Surrogate keys are never reused, even after a member is deleted.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import table_names as tables
from tillbook.functions.cleaning import wallet_prefix
from tillbook.functions.dates import calendar_attributes
from tillbook.layers.dimensions import (
    CUSTOMER_NATURAL_KEY,
    Dimensions,
    classify_segment,
    filter_valid_members,
    with_branch_key,
    with_surrogate_key,
)
from tillbook.layers.facts import (
    CUSTOMER_JOIN_KEYS,
    TRANSACTION_FACT_COLUMNS,
    transaction_fact,
)
from tillbook.operators.cuts import KeySample
from tillbook.operators.joins import lookup
from tillbook.operators.key_sets import KeySet
from tillbook.plans.live_ledger import LedgerRevision
from tillbook.policy import Policy
from tillbook.schema import BALANCE, WALLET
from tillbook.session import run_concurrently
from tillbook.sources.partitions import Layout, PartitionedTable, stage_partitioned
from tillbook.sources.scratch import materialize, materialize_observed
from tillbook.sources.warehouse import TableVersion, Warehouse

FACT_KEY = ["transaction_id", "customer_key", "wallet_key"]
_FACT_INPUTS = [
    "transaction_id",
    *CUSTOMER_NATURAL_KEY,
    WALLET,
    "date",
    "transaction_type",
    "amount",
    BALANCE,
]
_DIMENSION_COLUMN_RENAMES = {WALLET: "wallet_number", "date": "full_date"}


class _DimensionSpec(NamedTuple):
    """A dimension's gold table name, surrogate key, and natural key columns in the sort order used to assign keys."""

    gold_name: str
    key: str
    identity: list[str]

    @property
    def name(self) -> str:
        return tables.LIVE_DIMENSIONS[tables.DIMENSIONS.index(self.gold_name)]


_BRANCH = _DimensionSpec(tables.DIM_BRANCH, "branch_key", ["branch_name"])
_TYPE = _DimensionSpec(
    tables.DIM_TRANSACTION_TYPE, "transaction_type_key", ["transaction_type"]
)
_DATE = _DimensionSpec(tables.DIM_DATE, "date_key", ["full_date"])
_WALLET = _DimensionSpec(
    tables.DIM_WALLET, "wallet_key", ["wallet_number", "branch_name"]
)
_CUSTOMER = _DimensionSpec(tables.DIM_CUSTOMER, "customer_key", CUSTOMER_NATURAL_KEY)


def stage_star(
    warehouse: Warehouse, ledger: DataFrame, layout: Layout, policy: Policy
) -> list[TableVersion]:
    """Stage the five dimensions and the fact from a stored ledger, with the same surrogate keys as a gold build."""

    def build_members(kind: _DimensionSpec) -> tuple[DataFrame, int]:
        members = _row_counts(ledger.withColumn("rows", F.lit(1)), kind)
        return with_surrogate_key(members, kind.key, kind.identity), 0

    staged = _stage_dimensions(warehouse, build_members, policy)
    fact = transaction_fact(ledger, Dimensions(*map(warehouse.open, staged)), policy)
    return [
        *staged,
        stage_partitioned(
            warehouse, tables.LIVE_TRANSACTION_FACT, fact, layout.by_id()
        ),
    ]


def revise_star(
    warehouse: Warehouse, revision: LedgerRevision, policy: Policy
) -> tuple[list[TableVersion], DataFrame]:
    """Apply a ledger revision to the six tables and stage them. Only affected fact partitions are rewritten.

    Return the staged versions and the IDs of the transactions whose fact rows were rebuilt.
    """
    changes = materialize(revision.net_changes(*_FACT_INPUTS))
    staged = _stage_dimensions(
        warehouse, partial(_merge_members, warehouse, changes, policy), policy
    )
    dimensions = Dimensions(*map(warehouse.open, staged))
    ledger = warehouse.open(revision.ledger)

    # Adding or removing a member also changes the join fan-out for unchanged transactions of that customer or wallet.
    affected_ids = changes.select("transaction_id")
    renamed_ledger = ledger.withColumnsRenamed(_DIMENSION_COLUMN_RENAMES)
    dimension_joins = (
        (_CUSTOMER, dimensions.customer, CUSTOMER_JOIN_KEYS),
        (_WALLET, dimensions.wallet, ["wallet_number"]),
    )
    for kind, members, join_keys in dimension_joins:
        key_counts = (
            members.union(warehouse.read(kind.name))
            .groupBy(kind.key, *join_keys)
            .count()
        )
        changed_keys = materialize(key_counts.filter("count = 1").select(join_keys))
        affected_ids = affected_ids.union(
            lookup(renamed_ledger, changed_keys, join_keys, "left_semi").select(
                "transaction_id"
            )
        )
    affected_ids = materialize(affected_ids.distinct())

    rebuilt_rows = materialize(
        transaction_fact(
            KeySet(affected_ids, null_safe=False).inside(ledger), dimensions, policy
        )
    )
    fact = PartitionedTable(warehouse, tables.LIVE_TRANSACTION_FACT, None)
    return [
        *staged,
        fact.stage_merge(["transaction_id"], rebuilt_rows, affected_ids),
    ], affected_ids


def fact_changes(
    warehouse: Warehouse, old_fact: DataFrame, rekeyed_ids: Sequence[DataFrame]
) -> DataFrame:
    """Return the stored fact with each row's ``customer_segment`` and its ``change_type`` relative to ``old_fact``.

    ``rekeyed_ids`` must cover every revision since ``old_fact``. All other transactions are treated as unchanged.
    """
    published = warehouse.release().tables
    fact, customers = (
        warehouse.open(published[name])
        for name in (tables.LIVE_TRANSACTION_FACT, _CUSTOMER.name)
    )
    row_values = F.struct(*fact.drop(*FACT_KEY).columns)
    old_values = F.col("old")
    change_type = (
        F.when(old_values.isNull(), "added")
        .when(old_values == row_values, "unchanged")
        .otherwise("changed")
    )
    rekeyed = KeySet(
        reduce(DataFrame.union, rekeyed_ids, fact.select("transaction_id").limit(0)),
        null_safe=False,
    )
    old_rows = rekeyed.inside(old_fact).select(*FACT_KEY, row_values.alias("old"))
    compared = (
        rekeyed.inside(fact)
        .join(old_rows, FACT_KEY, "left")
        .withColumn("change_type", change_type)
        .drop("old")
    )
    labeled_rows = (
        rekeyed.outside(fact)
        .withColumn("change_type", F.lit("unchanged"))
        .unionByName(compared)
    )

    # The fact has no orphaned foreign keys, so only customers outside the default segment need a lookup.
    non_default_segments = materialize(
        customers.filter("customer_segment != 'Normal'").select(
            "customer_key", "customer_segment"
        )
    )
    segmented = lookup(
        labeled_rows,
        non_default_segments,
        ["customer_key"],
        sample=KeySample(fact.select("customer_key"), is_shared=False),
    )
    customer_segment = F.coalesce("customer_segment", F.lit("Normal")).alias(
        "customer_segment"
    )
    return segmented.select(*TRANSACTION_FACT_COLUMNS, customer_segment, "change_type")


def _stage_dimensions(
    warehouse: Warehouse,
    build_members: Callable[[_DimensionSpec], tuple[DataFrame, int]],
    policy: Policy,
) -> Sequence[TableVersion]:
    """Stage each dimension. ``build_members`` returns its keyed members and its previous key high-water mark."""

    def stage_dimension(
        kind: _DimensionSpec, branches: DataFrame | None = None
    ) -> TableVersion:
        members, highest_key = build_members(kind)
        members = (
            with_branch_key(members, branches)
            if kind in (_WALLET, _CUSTOMER)
            else members
        )
        return replace(
            warehouse.stage(kind.name, _build_valid_members(kind, members, policy)),
            notes={"highest_key": highest_key},
        )

    staged_branch = stage_dimension(_BRANCH)
    tasks = (
        partial(stage_dimension, kind, warehouse.open(staged_branch))
        for kind in (_TYPE, _DATE, _WALLET, _CUSTOMER)
    )
    return [staged_branch, *run_concurrently(warehouse.spark, *tasks)]


def _merge_members(
    warehouse: Warehouse, changes: DataFrame, policy: Policy, kind: _DimensionSpec
) -> tuple[DataFrame, int]:
    published = warehouse.table(kind.name)
    key = F.col(kind.key)
    columns = [kind.key, *kind.identity, "transactions"]
    combined = (
        warehouse.open(published)
        .select(columns)
        .unionByName(_row_counts(changes, kind), allowMissingColumns=True)
    )
    merged = combined.groupBy(*kind.identity).agg(
        F.max(key).alias(kind.key), F.sum("transactions").alias("transactions")
    )
    merged, metrics = materialize_observed(
        merged.select(columns), highest_key=F.max(key)
    )
    highest_key = max(metrics["highest_key"] or 0, published.notes["highest_key"])

    # Validate with placeholders so only valid members consume a key. Keys need only be non-null; named branches have one.
    placeholder_keys = {kind.key: F.lit(0)}
    if kind in (_WALLET, _CUSTOMER):
        placeholder_keys["branch_key"] = F.when(F.col("branch_name").isNotNull(), 0)
    new_members = _build_valid_members(
        kind, merged.filter(key.isNull()).withColumns(placeholder_keys), policy
    ).select(columns[1:])
    keyed_members = with_surrogate_key(new_members, kind.key, kind.identity).withColumn(
        kind.key, key + highest_key
    )
    return (
        merged.filter(key.isNotNull() & (F.col("transactions") > 0)).union(
            keyed_members
        ),
        highest_key,
    )


def _row_counts(df: DataFrame, kind: _DimensionSpec) -> DataFrame:
    return (
        df.withColumnsRenamed(_DIMENSION_COLUMN_RENAMES)
        .groupBy(*kind.identity)
        .agg(F.sum("rows").alias("transactions"))
    )


def _build_valid_members(
    kind: _DimensionSpec, members: DataFrame, policy: Policy
) -> DataFrame:
    """Derive attributes from the natural key and row count, and keep the members that pass the dimension's rules."""
    attributes = {
        _DATE.key: calendar_attributes(F.col("full_date")),
        _WALLET.key: {"wallet_prefix": wallet_prefix(F.col("wallet_number"))},
        _CUSTOMER.key: {
            "customer_segment": classify_segment(F.col("transactions"), policy)
        },
    }
    return filter_valid_members(
        kind.gold_name, members.withColumns(attributes.get(kind.key, {})), policy
    )
