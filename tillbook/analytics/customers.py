"""Customer reports. Outside the dimension, customers are keyed by standardized phone, regardless of name or branch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.cleaning import folded_name
from tillbook.functions.dates import (
    in_business_period,
    to_month_index,
    month_index_to_date,
)
from tillbook.functions.money import safe_divide, share_of_group_total, total, volume
from tillbook.layers.dimensions import (
    CUSTOMER_NATURAL_KEY,
    Dimensions,
    has_phone_and_branch,
    numbered_customers,
    classify_segment,
)
from tillbook.layers.facts import CUSTOMER_JOIN_KEYS
from tillbook.operators.graphs import connected_components, relabel, star_edges
from tillbook.operators.joins import lookup
from tillbook.operators.sequences import Sequences
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.schema import MONEY_TOTAL, PHONE
from tillbook.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_observed,
)

NUM_SCORE_BUCKETS = 5


def summarize_segments(weighted_fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Aggregate the transaction fact's customer member count, volume and commission by year and segment."""
    # Dimension members with the same phone and name match the same fact rows, so aggregate before the join fans out.
    per_customer = weighted_fact.groupBy(
        *CUSTOMER_JOIN_KEYS, F.year("date").alias("year")
    ).agg(*volume("wallets"))
    return (
        per_customer.join(dimensions.customer, CUSTOMER_JOIN_KEYS)
        .groupBy("year", "customer_segment")
        .agg(
            F.count("*").alias("customers"),
            F.sum("transactions").alias("transactions"),
            total("amount").alias("amount"),
            total("commission").alias("commission"),
        )
        .withColumn("mean_amount", safe_divide(F.col("amount"), F.col("transactions")))
        .withColumn("commission_share", share_of_group_total("commission", "year"))
    )


def compute_vip_progress(
    standardized: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each customer member's remaining transactions to VIP status, or the transaction that promoted it."""
    threshold = policy.vip_transactions
    date_bounds = (F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    members = numbered_customers(standardized, *date_bounds).filter(
        has_phone_and_branch()
    )
    vips, metrics = materialize_observed(
        members.filter(F.col("transactions") >= threshold).select(
            "customer_key", *CUSTOMER_NATURAL_KEY, "transactions"
        ),
        rows=F.zeroifnull(F.sum("transactions")),
    )
    vip_rows = lookup(
        standardized, vips, CUSTOMER_NATURAL_KEY, "inner", null_safe=True
    ).select(
        "customer_key",
        F.col("transaction_id").alias("promoted_at_id"),
        F.col("date").alias("promoted_on"),
    )
    numbered = (
        Sequences.of(vip_rows, ["customer_key"], ["promoted_at_id"], metrics["rows"])
        .with_row_number("nth")
        .rows
    )
    return members.join(
        numbered.filter(F.col("nth") == threshold), "customer_key", "left"
    ).select(
        "customer_key",
        "transactions",
        F.greatest(threshold - F.col("transactions"), F.lit(0)).alias("rows_to_vip"),
        "first_date",
        "last_date",
        "promoted_at_id",
        "promoted_on",
    )


def get_top_customers(ledger: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top ``top_n`` customers by commission per branch and year, with their share of the group total."""
    group_keys = ["branch_name", "year"]
    totals = (
        ledger.dropna(subset=["branch_name", "date", PHONE])
        .withColumn("year", F.year("date"))
        .groupingSets([[*group_keys, PHONE], group_keys], *group_keys, PHONE)
        .agg(
            F.count("*").alias("transactions"), total("commission").alias("commission")
        )
    )
    # Sort the group total first so it passes the top-N filter, which Spark applies in each task before the shuffle.
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.col(PHONE).isNotNull(), F.desc("commission"), PHONE
    )
    group_commission = F.first("commission").over(
        Window.partitionBy(*group_keys).orderBy("row")
    )
    return (
        totals.withColumn("row", F.row_number().over(rank_window))
        .filter(F.col("row") <= top_n + 1)
        .select(
            *group_keys,
            (F.col("row") - 1).alias("place"),
            PHONE,
            "transactions",
            "commission",
            safe_divide(F.col("commission"), group_commission).alias(
                "commission_share"
            ),
        )
        .filter(F.col("place") > 0)
    )


def compute_cohort_retention(
    ledger: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute monthly retention and commission per cohort, grouping customers by their first active month."""
    active_months = (
        _filter_dated_customer_rows(ledger, policy)
        .groupBy(PHONE, to_month_index("date").alias("month"))
        .agg(total("commission").alias("commission"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy(PHONE)))
    )
    return (
        active_months.groupBy("cohort", "month")
        .agg(
            F.count("*").alias("active_customers"),
            total("commission").alias("commission"),
        )
        .withColumn(
            "cohort_size",
            F.first("active_customers").over(
                Window.partitionBy("cohort").orderBy("month")
            ),
        )
        .select(
            month_index_to_date(F.col("cohort")).alias("cohort_month"),
            (F.col("month") - F.col("cohort")).alias("months_since"),
            "cohort_size",
            "active_customers",
            safe_divide(F.col("active_customers"), F.col("cohort_size")).alias(
                "retention"
            ),
            "commission",
        )
    )


def compute_rfm_scores(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and commission by exact quintile. Ties get the same score."""
    customers, count = materialize_counted(
        _filter_dated_customer_rows(ledger, policy)
        .groupBy(PHONE)
        .agg(
            F.max("date").alias("last_date"),
            F.count("*").alias("transactions"),
            total("commission").alias("commission"),
        )
    )
    metrics = {
        "recency_score": F.unix_date("last_date"),
        "frequency_score": F.col("transactions"),
        "value_score": F.col("commission"),
    }
    values = customers.select(
        *(value.cast(MONEY_TOTAL).alias(name) for name, value in metrics.items())
    )
    ordered = Sequences.of(
        values.unpivot([], [*metrics], "score", "value"),
        ["score"],
        ["value"],
        count * len(metrics),
    )
    # A score is 1 plus the number of quintile boundaries exceeded, so only 12 values need to be collected.
    boundary_ranks = [
        -(-count * bucket // NUM_SCORE_BUCKETS)
        for bucket in range(1, NUM_SCORE_BUCKETS)
    ]
    boundary_rows = (
        ordered.with_row_number("place")
        .rows.filter(F.col("place").isin(boundary_ranks))
        .collect()
    )
    boundaries = {(row["score"], row["place"]): row["value"] for row in boundary_rows}
    scores = {
        name: 1
        + sum(
            (value > F.lit(boundaries.get((name, rank)))).cast("int")
            for rank in boundary_ranks
        )
        for name, value in metrics.items()
    }
    return customers.withColumns(scores)


def resolve_identities(
    standardized: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Transitively link customer members that share a phone number, or both a branch and a normalized name."""
    members = materialize(
        numbered_customers(standardized).filter(has_phone_and_branch())
    )
    # Members with the same phone number always share an identity, so the graph only needs phones as vertices.
    names = members.select(
        PHONE, "branch_name", folded_name(F.col("customer_name")).alias("name")
    ).dropna()
    components = connected_components(star_edges(names, PHONE, ["branch_name", "name"]))
    labeled_members = materialize(
        relabel(members.withColumn("component", F.col(PHONE)), "component", components)
    )
    identities = labeled_members.groupBy("component").agg(
        F.min("customer_key").alias("identity_key"),
        F.count("*").alias("members"),
        F.count_distinct(PHONE).alias("phones"),
        F.sum("transactions").alias("transactions"),
        classify_segment(F.sum("transactions"), policy).alias("identity_segment"),
    )
    return lookup(
        labeled_members.select("customer_key", "component"), identities, ["component"]
    ).drop("component")


def _filter_dated_customer_rows(ledger: DataFrame, policy: Policy) -> DataFrame:
    return ledger.filter(
        F.col(PHONE).isNotNull() & in_business_period(F.col("date"), policy)
    )
