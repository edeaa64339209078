"""Entry points that run the management reports on the history table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import branches, customers, sketches, wallets
from tillbook.layers.books import Books
from tillbook.layers.shifts import build_wallet_statements
from tillbook.sources.tables import read_history
from tillbook.sources.warehouse import Warehouse


def daily_profit_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's daily profit with month-to-date, year-to-date and trailing metrics."""
    return branches.compute_profit_to_date(
        Books.of_history(spark, data_dir).dated_shifts
    )


def branch_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank branches by profit within each year."""
    return branches.rank_branches_by_year(
        Books.of_history(spark, data_dir).dated_shifts
    )


def branch_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's monthly profit and year-over-year growth."""
    return branches.compute_yoy_growth(
        branches.compute_monthly_profit(Books.of_history(spark, data_dir).dated_shifts)
    )


def branch_ramp_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected profit of a new branch by months since opening."""
    return branches.compute_ramp_up(
        branches.compute_monthly_profit(Books.of_history(spark, data_dir).dated_shifts)
    )


def profit_rollup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the dashboard table of profit by branch and period with all subtotals."""
    subtotals = branches.compute_period_subtotals(
        Books.of_history(spark, data_dir).dated_shifts
    )
    return (warehouse or Warehouse.temporary(spark)).store(
        "reports.profit_rollup", subtotals
    )


def branch_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's transaction counts by weekday and hour, for staff planning."""
    return branches.compute_hourly_load(read_history(spark, data_dir))


def branch_customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared customers per branch pair to identify competing branches."""
    return branches.shared_customers(Books.of_history(spark, data_dir).standardized)


def wallet_day_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily wallet statements that make up each shift's wallet totals."""
    return build_wallet_statements(Books.of_history(spark, data_dir).ledger)


def branch_month_end_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's total wallet balance at every month end."""
    return wallets.compute_month_end_float(Books.of_history(spark, data_dir).ledger)


def cashout_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each wallet's activity between cash-outs."""
    return wallets.compute_cashout_cycles(Books.of_history(spark, data_dir).ledger)


def wallet_branch_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the SCD Type 2 history of wallet-to-branch assignments."""
    history = wallets.build_branch_history(
        Books.of_history(spark, data_dir).standardized
    )
    return (warehouse or Warehouse.temporary(spark)).store(
        "reports.wallet_branch_history", history
    )


def transaction_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly breakdown of transactions by type."""
    return wallets.compute_type_mix(Books.of_history(spark, data_dir).weighted_fact)


def wallet_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's usage relative to other wallets on the same network."""
    books = Books.of_history(spark, data_dir)
    return wallets.compute_wallet_usage(books.weighted_fact, books.dimensions)


def wallet_prefix_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction volume by network prefix and year."""
    return wallets.compute_prefix_mix(Books.of_history(spark, data_dir).ledger)


def customer_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the VIP and Normal customer segments by year."""
    books = Books.of_history(spark, data_dir)
    return customers.summarize_segments(books.weighted_fact, books.dimensions)


def vip_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each VIP reached the threshold and how many transactions other customers still need."""
    return customers.compute_vip_progress(
        Books.of_history(spark, data_dir).standardized
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by commission per branch and year."""
    return customers.get_top_customers(Books.of_history(spark, data_dir).ledger)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and commission for each monthly cohort of new customers."""
    return customers.compute_cohort_retention(Books.of_history(spark, data_dir).ledger)


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer on recency, frequency and commission (RFM)."""
    return customers.compute_rfm_scores(Books.of_history(spark, data_dir).ledger)


def customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer members into identities and find VIPs whose transactions are split across members."""
    return customers.resolve_identities(Books.of_history(spark, data_dir).standardized)


def approx_active_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store monthly customer sketches and estimate distinct customers by branch and year using only the sketches."""
    monthly_sketches = sketches.build_monthly_customer_sketches(
        Books.of_history(spark, data_dir).standardized
    )
    stored_sketches = (warehouse or Warehouse.temporary(spark)).store(
        "reports.customer_sketches", monthly_sketches
    )
    return sketches.active_customers(stored_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transaction amount quantiles per branch and transaction type."""
    return sketches.estimate_amount_quantiles(Books.of_history(spark, data_dir).ledger)


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: phone numbers that account for a significant share of all transactions."""
    return sketches.estimate_frequent_customers(
        Books.of_history(spark, data_dir).standardized
    )
