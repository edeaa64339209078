"""Audits of shifts and tills.

A branch has one shift per day, so its window partition is bounded by the number of days, whatever its volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.dates import in_business_period
from tillbook.functions.money import safe_divide, total
from tillbook.layers.shifts import BALANCE_MEASURES, imbalance_reason, has_shift_key
from tillbook.operators.sequences import Sequences
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.schema import BALANCE, MONEY_TOTAL, RECEIVE, SEND, SHIFT_KEY


def unbalanced_shifts(shifts: DataFrame) -> DataFrame:
    """Return the unbalanced shifts with their ``difference`` and its ``reason``."""
    reason = imbalance_reason(F.col("difference")).alias("reason")
    return shifts.filter(~F.col("is_true_shift")).select(
        *SHIFT_KEY, "entries", *BALANCE_MEASURES, "difference", reason
    )


def find_unbalanced_streaks(shifts: DataFrame) -> DataFrame:
    """Return streaks of two or more consecutive unbalanced shifts per branch. Inactive days do not end a streak."""
    return (
        shifts.withColumn(
            "balanced_so_far", F.count_if("is_true_shift").over(_branch_date_window())
        )
        .filter(~F.col("is_true_shift"))
        .groupBy("branch_name", "balanced_so_far")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("shifts"),
            F.count_if(F.col("difference").isNull()).alias("incomplete_shifts"),
            F.sum("difference").cast(MONEY_TOTAL).alias("net_difference"),
        )
        .filter(F.col("shifts") > 1)
        .drop("balanced_so_far")
    )


def find_overnight_cash_changes(shifts: DataFrame) -> DataFrame:
    """Return shifts whose opening cash differs from the closing cash of the branch's previous shift."""
    return (
        shifts.select(
            *SHIFT_KEY,
            F.lag("date").over(_branch_date_window()).alias("previous_date"),
            F.lag("cash_end").over(_branch_date_window()).alias("previous_cash_end"),
            "cash_start",
        )
        .withColumn(
            "cash_change",
            (F.col("cash_start") - F.col("previous_cash_end")).cast(MONEY_TOTAL),
        )
        .filter(F.col("cash_change") != 0)
    )


def find_activity_gaps(
    standardized: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the gaps between each branch's active days, counting the gap days on which other branches were active."""
    active_days = (
        standardized.select(SHIFT_KEY)
        .filter(has_shift_key() & in_business_period(F.col("date"), policy))
        .distinct()
    )
    # At most one row per day of the business period, so the unpartitioned window and the broadcast are safe.
    calendar = (
        active_days.select("date")
        .distinct()
        .withColumn("trading_day", F.row_number().over(Window.orderBy("date")))
    )
    previous_date, previous_trading_day = (
        F.lag(column).over(_branch_date_window()) for column in ("date", "trading_day")
    )
    return (
        active_days.join(F.broadcast(calendar), "date")
        .select(
            "branch_name",
            F.date_add(previous_date, 1).alias("first_missing"),
            F.date_sub("date", 1).alias("last_missing"),
            (F.datediff("date", previous_date) - 1).alias("missing_days"),
            (F.col("trading_day") - previous_trading_day - 1).alias(
                "days_others_active"
            ),
        )
        .filter(F.col("missing_days") > 0)
    )


def cash_needed(ledger: DataFrame) -> DataFrame:
    """Return each shift's net cash flow, its largest drop below opening cash, and the transaction at that minimum."""
    transaction_type = F.col("transaction_type")
    amount = F.col("amount")
    customer_cash_flow = F.when(transaction_type == SEND, amount).when(
        transaction_type == RECEIVE, -amount
    )
    cash_flow = F.zeroifnull(customer_cash_flow) + F.zeroifnull(
        F.when(F.col("is_cashout_row"), F.col(BALANCE))
    )
    cash_flows = ledger.filter(has_shift_key()).select(
        *SHIFT_KEY, "transaction_id", "ranked", cash_flow.alias("move")
    )
    running_totals = Sequences.of_computed(
        cash_flows, SHIFT_KEY, ["transaction_id", "ranked"]
    ).with_running_sum("till", F.col("move"))
    lowest_point = F.min(F.when(F.col("till") < 0, F.struct("till", "transaction_id")))
    return running_totals.rows.groupBy(*SHIFT_KEY).agg(
        total("move").alias("net_cash_move"),
        F.zeroifnull(-lowest_point["till"]).cast(MONEY_TOTAL).alias("cash_needed"),
        lowest_point["transaction_id"].alias("lowest_at_id"),
    )


def find_profit_outliers(shifts: DataFrame, mad_threshold: int = 5) -> DataFrame:
    """Return shifts whose profit is over ``mad_threshold`` median absolute deviations from the branch-year median."""
    branch_years = shifts.groupBy("branch_name", F.year("date")).agg(
        F.collect_list(F.struct("date", "profit")).alias("days")
    )
    absolute_deviations = F.transform(
        "days.profit", lambda profit: F.abs(profit - F.col("median_profit"))
    )
    deviation = F.col("profit") - F.col("median_profit")
    return (
        branch_years.withColumn("median_profit", _lower_median(F.col("days.profit")))
        .withColumn(
            "median_deviation", _lower_median(absolute_deviations).cast(MONEY_TOTAL)
        )
        .select("branch_name", F.inline("days"), "median_profit", "median_deviation")
        .filter(F.abs(deviation) > F.nullifzero("median_deviation") * mad_threshold)
        .withColumn("score", safe_divide(deviation, F.col("median_deviation")))
    )


def _branch_date_window() -> WindowSpec:
    return Window.partitionBy("branch_name").orderBy("date")


def _lower_median(values: Column) -> Column:
    return F.element_at(F.sort_array(values), F.ceil(F.size(values) / 2).cast("int"))
