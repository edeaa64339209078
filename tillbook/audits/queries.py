"""Named audit queries that run on the input tables in a data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.audits import facts, inputs, ledger, shifts
from tillbook.layers import rules
from tillbook.layers.books import Books
from tillbook.layers.facts import with_match_counts
from tillbook.operators.expectations import expectation_report
from tillbook.sources.tables import read_backlog, read_export_lines, read_history
from tillbook.sources.warehouse import Warehouse
from tillbook.table_names import get_unqualified_name


def rules_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passes and failures for each row-level rule on the manually entered backlog."""
    return expectation_report(
        Books.of_backlog(spark, data_dir).standardized, rules.standardized_rules()
    )


def rules_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passes and failures for each ledger rule on the repaired backlog."""
    return expectation_report(
        Books.of_backlog(spark, data_dir).ledger, rules.ledger_rules()
    )


def rules_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members each rule would drop from the backlog's five dimensions."""
    members = Books.of_backlog(spark, data_dir).members.by_name()
    reports = (
        expectation_report(members[name], table_rules).select(
            F.lit(get_unqualified_name(name)).alias("table_name"), "*"
        )
        for name, table_rules in rules.dimension_rules().items()
    )
    return reduce(DataFrame.union, reports)


def rules_fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each rule would drop from the backlog's transaction fact."""
    books = Books.of_backlog(spark, data_dir)
    ledger_with_counts = with_match_counts(books.ledger, books.dimensions)
    return expectation_report(
        ledger_with_counts, rules.transaction_fact_rules(), weight="weight"
    )


def rules_branch_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passes and failures for each rule in the daily fact's quality gate on the backlog's shifts."""
    return expectation_report(
        Books.of_backlog(spark, data_dir).daily_fact, rules.daily_fact_rules()
    )


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures of each silver rule in the backlog by branch and month."""
    return ledger.count_rule_failures_by_month(
        Books.of_backlog(spark, data_dir).checked_ledger
    )


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data that ingestion skips or silently converts to null in each archived file."""
    return inputs.audit_files(read_export_lines(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column of the history and the backlog."""
    tables = {
        "wallet_transactions": read_history(spark, data_dir),
        "paper_entries": read_backlog(spark, data_dir),
    }
    return inputs.profile_columns(tables)


def repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the history rows changed by cleaning, by branch, year and repair type."""
    return ledger.summarize_repairs(
        ledger.build_ledger_with_raw_values(read_history(spark, data_dir))
    )


def commission_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report undercharging and overcharging against the tariff, by branch and month."""
    return ledger.compute_fee_variance(
        ledger.build_ledger_with_raw_values(read_history(spark, data_dir))
    )


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in the backlog, distinguishing exact duplicates from conflicting versions."""
    return inputs.summarize_duplicate_ids(
        Books.of_backlog(spark, data_dir).standardized
    )


def transaction_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of transaction ids missing from the history."""
    return inputs.find_id_gaps(read_history(spark, data_dir))


def out_of_order_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose dates contradict their wallet's id order, which ledger repair relies on."""
    return ledger.find_out_of_order_transactions(
        Books.of_history(spark, data_dir).standardized
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late each branch's transactions arrive in the daily files, to decide when to close a month."""
    return inputs.summarize_late_arrivals(Books.of_history(spark, data_dir).ledger)


def ledger_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions in the history whose amount does not match the change in balance."""
    return ledger.find_balance_mismatches(Books.of_history(spark, data_dir).ledger)


def cashout_flag_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find backlog entries whose cash-out flag is inconsistent with their balance."""
    return ledger.find_cashout_mismatches(Books.of_backlog(spark, data_dir).ledger)


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile commission in the transaction fact with profit in the daily fact, by day."""
    books = Books.of_history(spark, data_dir)
    return facts.reconcile_facts(books.ledger, books.dimensions)


def shift_exceptions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store and return a report of the unbalanced shifts in the backlog."""
    report = shifts.unbalanced_shifts(Books.of_backlog(spark, data_dir).shifts)
    return (warehouse or Warehouse.temporary(spark)).store(
        "reports.shift_exceptions", report
    )


def unbalanced_shift_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive unbalanced shifts in the backlog, which suggest a persistent problem, not a one-off error."""
    return shifts.find_unbalanced_streaks(Books.of_backlog(spark, data_dir).shifts)


def overnight_cash_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes in till cash between shifts, which the daily balance check cannot detect."""
    return shifts.find_overnight_cash_changes(Books.of_history(spark, data_dir).shifts)


def missing_branch_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no records for a branch, which indicate closures or missing files."""
    return shifts.find_activity_gaps(Books.of_history(spark, data_dir).standardized)


def shift_cash_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum opening cash each shift required."""
    return shifts.cash_needed(Books.of_history(spark, data_dir).ledger)


def unusual_shift_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shifts whose profit is an outlier for their branch and year."""
    return shifts.find_profit_outliers(Books.of_history(spark, data_dir).dated_shifts)
