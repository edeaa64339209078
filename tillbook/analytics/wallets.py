"""Reports on wallets and their transactions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.cleaning import wallet_prefix
from tillbook.functions.dates import (
    in_business_period,
    to_month_index,
    month_start,
    month_index_to_date,
)
from tillbook.functions.money import (
    closing_balance_by_flag,
    safe_divide,
    reaches_cashout_threshold,
    share_of_group_total,
    total,
    volume,
)
from tillbook.layers.dimensions import Dimensions
from tillbook.operators.joins import join_null_safe
from tillbook.operators.sequences import Sequences
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.schema import BALANCE, MONEY_TOTAL, RECEIVE, WALLET
from tillbook.sources.scratch import materialize, materialize_observed


def compute_type_mix(weighted_fact: DataFrame) -> DataFrame:
    """Aggregate the transaction fact by month and type, with each type's share of the monthly total."""
    return (
        weighted_fact.groupBy(
            month_start("date").alias("month_start"), "transaction_type"
        )
        .agg(*volume("weight"))
        .withColumns(
            {
                "count_share": share_of_group_total("transactions", "month_start"),
                "amount_share": share_of_group_total("amount", "month_start"),
            }
        )
    )


def compute_prefix_mix(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Aggregate transaction volume by year and network prefix, including prefixes the wallet dimension rejects."""
    return (
        ledger.dropna(subset=[WALLET, "date"])
        .withColumn("wallet_prefix", wallet_prefix(F.col(WALLET)))
        .groupBy(F.year("date").alias("year"), "wallet_prefix")
        .agg(
            F.col("wallet_prefix").isin(*policy.wallet_prefixes).alias("is_accepted"),
            F.count_distinct(WALLET).alias("wallets"),
            *volume(),
        )
        .withColumn("commission_share", share_of_group_total("commission", "year"))
    )


def compute_wallet_usage(weighted_fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Aggregate the transaction fact per wallet member, with its share of transactions on the same network prefix."""
    # Members with the same wallet number match the same fact rows, so weight by the customer match count only.
    weight = F.col("customers")
    is_inflow = F.col("transaction_type") == RECEIVE
    by_customer_or_day = weighted_fact.groupingSets(
        [[WALLET, "customer_key"], [WALLET, "date_key"]],
        WALLET,
        "customer_key",
        "date_key",
    ).agg(
        F.sum(weight).alias("transactions"),
        F.max(weight).alias("customers"),
        total(F.col("amount") * weight, is_inflow).alias("inflow"),
        total(F.col("amount") * weight, ~is_inflow).alias("outflow"),
        total(F.col("commission") * weight).alias("commission"),
        F.max(BALANCE).alias("peak_balance"),
    )
    is_daily_row = F.col("date_key").isNotNull()
    measures = {
        "transactions": F.sum(F.when(is_daily_row, F.col("transactions"))),
        "active_days": F.count_if(is_daily_row),
        "customers": F.sum(F.when(~is_daily_row, F.col("customers"))),
        **{
            column: total(column, is_daily_row)
            for column in ("inflow", "outflow", "commission")
        },
    }
    usage = by_customer_or_day.groupBy(F.col(WALLET).alias("wallet_number")).agg(
        *(measure.alias(name) for name, measure in measures.items()),
        F.max("peak_balance").alias("peak_balance"),
    )
    members = dimensions.wallet.drop("branch_key")
    wallets = materialize(
        join_null_safe(members, usage, ["wallet_number"], "left").fillna(0, [*measures])
    )
    # Small enough to broadcast: one row per accepted prefix.
    prefix_totals = F.broadcast(
        wallets.groupBy("wallet_prefix").agg(
            F.sum("transactions").alias("prefix_transactions")
        )
    )
    prefix_share = safe_divide(
        F.col("transactions"), F.col("prefix_transactions")
    ).alias("prefix_share")
    return wallets.join(prefix_totals, "wallet_prefix").select(
        *wallets.columns, "prefix_transactions", prefix_share
    )


def compute_cashout_cycles(
    ledger: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Split each wallet's history after every cash-out and return each cycle's length and commission."""
    cashed_out = F.when(
        reaches_cashout_threshold(F.col("transaction_type"), F.col(BALANCE), policy),
        F.col(BALANCE),
    )
    df = ledger.select(
        WALLET,
        "ranked",
        "transaction_id",
        "date",
        "commission",
        cashed_out.alias("cashed_out"),
    )
    ends_cycle = F.col("cashed_out").isNotNull().cast("int")
    with_cycle_count = (
        Sequences.of_computed(df, [WALLET], ["ranked"])
        .with_running_sum("cycles_ended", ends_cycle)
        .rows
    )
    return with_cycle_count.groupBy(
        WALLET, (F.col("cycles_ended") - ends_cycle + 1).alias("cycle_no")
    ).agg(
        F.min("transaction_id").alias("first_id"),
        F.max("transaction_id").alias("last_id"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("transactions"),
        total("commission").alias("commission"),
        F.max("cashed_out").alias("cashed_out"),
    )


def build_branch_history(standardized: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each wallet's branch, valid from ``from_id`` to ``until_id`` (exclusive)."""
    df = standardized.select(WALLET, "transaction_id", "branch_name", "date").dropna(
        subset=[WALLET, "branch_name"]
    )
    branch_changed = ~F.col("branch_name").eqNullSafe(F.col("previous.branch_name"))
    is_duplicate = F.col("transaction_id").eqNullSafe(F.col("previous.transaction_id"))
    versions = materialize(
        Sequences.of(df, [WALLET], ["transaction_id"])
        .with_previous(F.struct("transaction_id", "branch_name"), "previous")
        .with_running_sum("version_no", branch_changed.cast("int"))
        .rows.groupBy(WALLET, "version_no", "branch_name")
        .agg(
            F.min("transaction_id").alias("from_id"),
            F.count_if(~is_duplicate).alias("transactions"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    end_ids = versions.select(
        WALLET,
        (F.col("version_no") - 1).alias("version_no"),
        F.col("from_id").alias("until_id"),
    )
    return versions.join(end_ids, [WALLET, "version_no"], "left").select(
        WALLET,
        "version_no",
        "branch_name",
        "from_id",
        "until_id",
        F.col("until_id").isNull().alias("is_current"),
        "transactions",
        "first_date",
        "last_date",
    )


def compute_month_end_float(
    ledger: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each branch's total wallet balance at every month end, including idle wallets.

    To avoid generating a row per idle wallet per month, each position is added to its branch's total in the month it
    is recorded and subtracted when the next one replaces it. Running sums of these deltas carry balances forward.
    """
    position = F.struct(
        "date", "ranked", "branch_name", closing_balance_by_flag().alias("held")
    )
    positions, metrics = materialize_observed(
        ledger.dropna(subset=[WALLET, "branch_name", BALANCE])
        .filter(in_business_period(F.col("date"), policy))
        .groupBy(WALLET, to_month_index("date").alias("month"))
        .agg(F.max(position).alias("position"))
        .withColumn(
            "replaced_in",
            F.lead("month").over(Window.partitionBy(WALLET).orderBy("month")),
        )
        .select("position.branch_name", "position.held", "month", "replaced_in"),
        last_month=F.max("month"),
    )
    is_addition = F.col("event") == "taken_in"
    sign = F.when(is_addition, 1).otherwise(-1)
    deltas = (
        positions.withColumnRenamed("month", "taken_in")
        .unpivot(["branch_name", "held"], ["taken_in", "replaced_in"], "event", "month")
        .dropna(subset="month")
        .groupBy("branch_name", "month")
        .agg(
            F.sum(sign).alias("wallets_gained"),
            total(F.col("held") * sign).alias("float_gained"),
            F.count_if(is_addition).alias("used_wallets"),
            total("held", is_addition).alias("used_float"),
        )
    )
    branch_window = Window.partitionBy("branch_name").orderBy("month")
    valid_through = F.coalesce(
        F.lead("month").over(branch_window) - 1, F.lit(metrics["last_month"])
    )
    running_totals = deltas.withColumns(
        {
            "wallets": F.sum("wallets_gained").over(branch_window),
            "wallet_float": F.sum("float_gained").over(branch_window).cast(MONEY_TOTAL),
            "months": F.sequence("month", valid_through),
        }
    ).filter(F.col("wallets") > 0)

    def compute_idle(total_col: str, active_col: str) -> Column:
        return F.col(total_col) - F.when(
            F.col("reported") == F.col("month"), F.col(active_col)
        ).otherwise(0)

    return running_totals.withColumn("reported", F.explode("months")).select(
        "branch_name",
        F.last_day(month_index_to_date(F.col("reported"))).alias("month_end"),
        "wallets",
        "wallet_float",
        compute_idle("wallets", "used_wallets").alias("idle_wallets"),
        compute_idle("wallet_float", "used_float")
        .cast(MONEY_TOTAL)
        .alias("idle_float"),
    )
