"""Incrementally load the customer dimension while keeping published surrogate keys stable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.layers.dimensions import (
    CUSTOMER_NATURAL_KEY,
    aggregate_customer_activity,
    has_phone_and_branch,
    numbered_customers,
    classify_segment,
)
from tillbook.operators.sequences import Sequences
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.sources.scratch import materialize_observed
from tillbook.sources.warehouse import Warehouse
from tillbook.table_names import LIVE_CUSTOMERS


def merge_customer_load(
    warehouse: Warehouse,
    standardized_df: DataFrame,
    load_number: int,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Upsert one load's customers into the dimension. Load numbers must increase; already processed ones are skipped.

    The first load assigns the same surrogate keys as a full rebuild. New members in later loads get keys above the
    current maximum. ``change_type`` records how the latest load affected each member.
    """
    release = warehouse.release()
    if release.has_reached(LIVE_CUSTOMERS, load_number):
        return
    if LIVE_CUSTOMERS in release.tables:
        members = _merge_members(
            warehouse.read(LIVE_CUSTOMERS),
            aggregate_customer_activity(standardized_df.filter(has_phone_and_branch())),
        )
    else:
        members = (
            numbered_customers(standardized_df)
            .filter(has_phone_and_branch())
            .withColumn("change_type", F.lit("added"))
        )
    customer_segment = classify_segment(F.col("transactions"), policy).alias(
        "customer_segment"
    )
    dimension_df = members.select(
        "customer_key",
        *CUSTOMER_NATURAL_KEY,
        "transactions",
        customer_segment,
        "change_type"
    )
    warehouse.publish(
        warehouse.stage(LIVE_CUSTOMERS, dimension_df),
        progress={LIVE_CUSTOMERS: load_number},
    )


def _merge_members(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    is_new = F.col("customer_key").isNull()
    change_type = (
        F.when(F.bool_and(is_new), "added")
        .when(F.bool_or(is_new), "updated")
        .otherwise("unchanged")
    )
    members, metrics = materialize_observed(
        existing_df.select("customer_key", *incoming_df.columns)
        .unionByName(incoming_df, allowMissingColumns=True)
        .groupBy(*CUSTOMER_NATURAL_KEY)
        .agg(
            change_type.alias("change_type"),
            F.max("customer_key").alias("customer_key"),
            F.sum("transactions").alias("transactions"),
        ),
        highest_key=F.max("customer_key"),
        new_members=F.count_if(is_new),
    )
    new_members = (
        Sequences.of(
            members.filter(is_new), [], CUSTOMER_NATURAL_KEY, metrics["new_members"]
        )
        .with_row_number("place")
        .rows
    )
    keyed_members = new_members.withColumn(
        "customer_key", F.col("place") + (metrics["highest_key"] or 0)
    ).drop("place")
    return members.filter(~is_new).unionByName(keyed_members)
