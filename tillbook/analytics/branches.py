"""Branch reports. Per-branch windows are bounded by the date range; cross-branch rankings are computed in slices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.cleaning import local_time
from tillbook.functions.dates import to_month_index, month_start, month_index_to_date
from tillbook.functions.money import safe_divide, total
from tillbook.layers.silver import deduplicate_transactions
from tillbook.operators.joins import join_null_safe
from tillbook.operators.sequences import Sequences
from tillbook.schema import MONEY_TOTAL, PHONE, SHIFT_KEY
from tillbook.sources.scratch import materialize, materialize_counted

BRANCHES_PER_BLOCK = 256


def compute_profit_to_date(shifts: DataFrame) -> DataFrame:
    """Return each shift's profit with its branch's month-to-date, year-to-date, running and trailing 30-day metrics."""
    branch_window = Window.partitionBy("branch_name").orderBy(F.unix_date("date"))
    window_30d = branch_window.rangeBetween(-29, 0)

    def sum_period_to_date(period: str) -> Column:
        return F.sum("profit").over(
            Window.partitionBy("branch_name", F.trunc("date", period)).orderBy("date")
        )

    # Apply the window with the coarsest partitioning first so the others can reuse its shuffle.
    running_totals = shifts.withColumns(
        {
            "running_profit": F.sum("profit").over(branch_window).cast(MONEY_TOTAL),
            "shifts_30d": F.count("*").over(window_30d),
            "profit_30d": F.sum("profit").over(window_30d),
        }
    )
    return running_totals.select(
        *SHIFT_KEY,
        "profit",
        sum_period_to_date("month").cast(MONEY_TOTAL).alias("month_to_date"),
        sum_period_to_date("year").cast(MONEY_TOTAL).alias("year_to_date"),
        "running_profit",
        "shifts_30d",
        safe_divide(F.col("profit_30d"), F.col("shifts_30d")).alias("mean_profit_30d"),
    )


def rank_branches_by_year(shifts: DataFrame) -> DataFrame:
    """Rank branches by yearly profit and add their share of company profit. Ties share a rank and leave a gap."""
    yearly_totals, row_count = materialize_counted(
        shifts.groupBy(F.year("date").alias("year"), "branch_name").agg(
            F.count("*").alias("shifts"),
            total("profit").alias("profit"),
            total("external_sum").alias("external_sum"),
        )
    )
    # Small enough to broadcast: one row per calendar year.
    company_totals = F.broadcast(
        yearly_totals.groupBy("year").agg(F.sum("profit").alias("company_profit"))
    )
    starts_new_rank = ~F.col("profit").eqNullSafe(F.col("profit_above"))
    ranked = (
        Sequences.of(
            yearly_totals.withColumn("highest_first", -F.col("profit")),
            ["year"],
            ["highest_first"],
            row_count,
        )
        .with_row_number("place")
        .with_previous(F.col("profit"), "profit_above")
        .with_running_max("profit_rank", F.when(starts_new_rank, F.col("place")))
    )
    return ranked.rows.join(company_totals, "year").select(
        *yearly_totals.columns,
        safe_divide(F.col("profit"), F.col("shifts")).alias("profit_per_shift"),
        safe_divide(F.col("profit"), F.col("company_profit")).alias("profit_share"),
        "profit_rank",
    )


def compute_monthly_profit(
    shifts: DataFrame, through: Column | None = None
) -> DataFrame:
    """Compute monthly profit per branch, filling inactive months with 0.

    Each series runs from the branch's first month to its last, or to the month of ``through`` if given.
    """
    monthly = shifts.groupBy("branch_name", to_month_index("date").alias("month")).agg(
        total("profit").alias("profit")
    )
    last_month = F.max("month") if through is None else to_month_index(through)
    branches = monthly.groupBy("branch_name").agg(
        F.sequence(F.min("month"), last_month).alias("months"),
        F.map_from_entries(F.collect_list(F.struct("month", "profit"))).alias(
            "profits"
        ),
    )
    return branches.withColumn("month", F.explode("months")).select(
        "branch_name",
        month_index_to_date(F.col("month")).alias("month_start"),
        F.zeroifnull(F.try_element_at("profits", "month")).alias("profit"),
    )


def compute_yoy_growth(monthly_profit: DataFrame) -> DataFrame:
    """Add year-over-year growth and trailing 12-month profit to the output of :func:`compute_monthly_profit`."""
    branch_window = Window.partitionBy("branch_name").orderBy("month_start")
    profit_year_ago = F.lag("profit", 12).over(branch_window)
    return monthly_profit.withColumns(
        {
            "profit_year_ago": profit_year_ago,
            "growth": safe_divide(F.col("profit") - profit_year_ago, profit_year_ago),
            "profit_12m": F.sum("profit")
            .over(branch_window.rowsBetween(-11, 0))
            .cast(MONEY_TOTAL),
        }
    )


def compute_ramp_up(monthly_profit: DataFrame) -> DataFrame:
    """Compute mean, median and median cumulative profit by months since opening.

    Expects the output of :func:`compute_monthly_profit`. Medians are exact.
    """
    branch_window = Window.partitionBy("branch_name").orderBy("month_start")
    metrics = monthly_profit.select(
        (F.row_number().over(branch_window) - 1).alias("age_months"),
        F.col("profit").alias("monthly"),
        F.sum("profit").over(branch_window).cast(MONEY_TOTAL).alias("cumulative"),
    ).unpivot("age_months", ["monthly", "cumulative"], "figure", "profit")
    metrics, row_count = materialize_counted(metrics)
    is_monthly = F.col("figure") == "monthly"
    # Small enough to broadcast: one row per month since opening.
    branch_counts = F.broadcast(
        metrics.groupBy("age_months").agg(F.count_if(is_monthly).alias("branches"))
    )
    ranked = (
        Sequences.of(metrics, ["age_months", "figure"], ["profit"], row_count)
        .with_row_number("place")
        .rows
    )
    is_median_row = F.abs(F.col("place") * 2 - F.col("branches") - 1) <= 1

    def average_profit(condition: Column) -> Column:
        return safe_divide(total("profit", condition), F.count_if(condition))

    return (
        ranked.join(branch_counts, "age_months")
        .groupBy("age_months", "branches")
        .agg(
            average_profit(is_monthly).alias("mean_profit"),
            average_profit(is_monthly & is_median_row).alias("median_profit"),
            average_profit(~is_monthly & is_median_row).alias(
                "median_cumulative_profit"
            ),
        )
    )


def compute_period_subtotals(shifts: DataFrame) -> DataFrame:
    """Roll up shifts per branch by month, quarter, year and all time. Company-wide rows have a null branch name."""
    monthly_totals = materialize(
        shifts.groupBy("branch_name", month_start("date").alias("month")).agg(
            F.count("*").alias("shifts"),
            F.count_if(~F.col("is_true_shift")).alias("unbalanced_shifts"),
            # Use a day-of-month bitmask so distinct days can be counted from the monthly aggregates.
            F.expr("bit_or(shiftleft(1L, day(date)))").alias("days"),
            total("profit").alias("profit"),
            total("external_sum").alias("external_sum"),
        )
    )
    period_keys = ["period_level", "period_start"]
    counts = [F.sum(column).alias(column) for column in ("shifts", "unbalanced_shifts")]
    amounts = [total(column).alias(column) for column in ("profit", "external_sum")]
    grouped = _explode_periods(monthly_totals).groupBy(*period_keys, "branch_name")
    per_branch = grouped.agg(
        *counts,
        F.lit(1).alias("branches"),
        F.sum("shifts").alias("trading_days"),
        *amounts,
    )

    company_months = monthly_totals.groupBy("month").agg(
        F.bit_count(F.bit_or("days")).alias("days")
    )
    company_days = (
        _explode_periods(company_months)
        .groupBy(*period_keys)
        .agg(F.sum("days").alias("trading_days"))
    )
    company_totals = per_branch.groupBy(*period_keys).agg(
        *counts, F.count("*").alias("branches"), *amounts
    )
    return per_branch.unionByName(
        join_null_safe(company_totals, company_days, period_keys),
        allowMissingColumns=True,
    )


def compute_hourly_load(history: DataFrame) -> DataFrame:
    """Count transactions per branch, weekday and hour, and find the peak date for each group."""
    transactions = history.select(
        "transaction_id",
        "branch_name",
        local_time(F.col("timestamp_text")).alias("time"),
    )
    hourly_counts = (
        deduplicate_transactions(transactions)
        .dropna(subset=["branch_name", "time"])
        .groupBy(
            "branch_name",
            F.to_date("time").alias("date"),
            F.hour("time").alias("hour_of_day"),
        )
        .count()
    )
    return hourly_counts.groupBy(
        "branch_name", F.dayofweek("date").alias("day_of_week"), "hour_of_day"
    ).agg(
        F.sum("count").alias("transactions"),
        safe_divide(
            F.sum("count"),
            F.sum(F.sum("count")).over(Window.partitionBy("branch_name")),
        ).alias("branch_share"),
        F.max("count").alias("peak_transactions"),
        F.min(F.struct(-F.col("count"), "date"))["date"].alias("peak_date"),
    )


def shared_customers(
    standardized: DataFrame, branches_per_block: int = BRANCHES_PER_BLOCK
) -> DataFrame:
    """Compute the shared customer count and Jaccard similarity for each pair of branches with customers in common.

    To avoid enumerating pairs per customer, branches are hashed into blocks and each customer's branches are collected
    into one set per block. Customers with identical sets are aggregated before the sets are exploded into branch
    pairs. This limits skew: a customer of every branch is split across many small block pairs instead of one task.
    """
    visits = materialize(standardized.select(PHONE, "branch_name").dropna().distinct())
    branches, branch_count = materialize_counted(
        visits.groupBy("branch_name").agg(F.count("*").alias("customers"))
    )
    block_id = F.pmod(F.xxhash64("branch_name"), branch_count // branches_per_block + 1)
    sets = visits.groupBy(PHONE, block_id.alias("block")).agg(
        F.sort_array(F.collect_list("branch_name")).alias("set")
    )
    # A customer has at most one set per block. Spread the sets across tasks, then pair each with all of them.
    per_customer = sets.groupBy(PHONE).agg(F.collect_list("set").alias("sets"))
    set_pairs = (
        per_customer.withColumn("set_a", F.explode("sets"))
        .repartition(PHONE, "set_a")
        .select("set_a", F.explode("sets").alias("set_b"))
        .filter(F.array_min("set_a") < F.array_max("set_b"))
        .groupBy("set_a", "set_b")
        .count()
    )
    branch_pairs = (
        set_pairs.select(F.explode("set_a").alias("branch_a"), "set_b", "count")
        .select("branch_a", F.explode("set_b").alias("branch_b"), "count")
        .filter(F.col("branch_a") < F.col("branch_b"))
        .groupBy("branch_a", "branch_b")
        .agg(F.sum("count").alias("shared_customers"))
    )
    shared_count = F.col("shared_customers")
    return (
        branch_pairs.join(branches.toDF("branch_a", "customers_a"), "branch_a")
        .join(branches.toDF("branch_b", "customers_b"), "branch_b")
        .select(*branch_pairs.columns, "customers_a", "customers_b")
        .withColumn(
            "overlap",
            safe_divide(
                shared_count, F.col("customers_a") + F.col("customers_b") - shared_count
            ),
        )
    )


def _explode_periods(monthly: DataFrame) -> DataFrame:
    """Explode each row into one row per period containing its ``month``: month, quarter, year and all time."""
    starts = {
        level: F.trunc("month", level) for level in ("month", "quarter", "year")
    } | {"all": F.lit(None)}
    periods = (
        F.struct(F.lit(level).alias("period_level"), day.alias("period_start"))
        for level, day in starts.items()
    )
    return monthly.select("*", F.inline(F.array(*periods)))
