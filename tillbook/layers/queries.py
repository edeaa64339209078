"""Standalone queries that run each pipeline step on a data directory's input tables, for tracing values to their source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import table_names as tables
from tillbook.functions import cleaning, dates
from tillbook.layers import dimensions, facts, rules, silver
from tillbook.layers.books import Books
from tillbook.layers.shifts import BALANCE_MEASURES, build_wallet_statements
from tillbook.operators import expectations
from tillbook.schema import BALANCE, EXTERNAL, PHONE, RAW_COLUMNS, SHIFT_KEY, WALLET
from tillbook.sources.archive import restore_exports
from tillbook.sources.exports import read_exports, with_lineage
from tillbook.sources.tables import (
    create_literal_table,
    read_backlog,
    read_export_lines,
    read_history,
)
from tillbook.sources.warehouse import Warehouse

LEDGER_ROW_KEY = [WALLET, "ranked", "transaction_id"]


# Files and tables


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data rows of the archived CSV exports, applying the schema by column position."""
    return _load_exports(spark, data_dir).select(RAW_COLUMNS)


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file of each exported transaction."""
    return _load_exports(spark, data_dir).select("transaction_id", "source_file")


def file_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date parsed from each transaction's source file name."""
    return with_lineage(read_history(spark, data_dir)).select(
        "transaction_id", "source_file", "file_date"
    )


def file_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, month and day of each transaction's file date."""
    return with_lineage(read_history(spark, data_dir)).select(
        "transaction_id", "file_date", "year", "month", "day"
    )


def ingest_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's ingestion timestamp, which is constant within a load."""
    return with_lineage(read_history(spark, data_dir)).select(
        "transaction_id", "ingestion_timestamp"
    )


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the backlog to the bronze table, then overwrite it with the history. Readers see only the history."""
    warehouse = Warehouse.temporary(spark)
    warehouse.store(tables.BRONZE, read_backlog(spark, data_dir))
    return warehouse.store(tables.BRONZE, read_history(spark, data_dir))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history to the bronze table and read it back by name, using only the warehouse location."""
    warehouse = Warehouse.temporary(spark)
    warehouse.store(tables.BRONZE, read_history(spark, data_dir))
    return Warehouse(spark, warehouse.folder.location).read(tables.BRONZE)


# Cleaning and repair


def fix_negative_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monetary columns with the balance and commission converted to absolute values."""
    standardized = Books.of_history(spark, data_dir).standardized
    return standardized.select(
        "transaction_id", "amount", BALANCE, "commission", "cash_balance"
    )


def normalize_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer phone number, both raw and normalized to national format."""
    normalized_phone = cleaning.standard_phone(F.col(PHONE)).alias(PHONE)
    return read_history(spark, data_dir).select(
        "transaction_id", F.col(PHONE).alias("raw_phone"), normalized_phone
    )


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw timestamp string and the business date parsed from it."""
    date = cleaning.parse_business_date(F.col("timestamp_text")).alias("date")
    return read_history(spark, data_dir).select(
        "transaction_id", "timestamp_text", date
    )


def wallet_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's row number within its wallet."""
    return _sequenced(spark, data_dir).select(LEDGER_ROW_KEY)


def opening_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wallet balance before each transaction, using recorded balances only."""
    opening = silver.recorded_opening_balance(silver.as_recorded(), F.col("previous"))
    return _sequenced(spark, data_dir).select(
        *LEDGER_ROW_KEY, opening.alias("total_before")
    )


def fill_missing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each balance before and after imputation."""
    return _load_repaired_ledger(spark, data_dir).select(
        *LEDGER_ROW_KEY, "recorded_balance", BALANCE
    )


def repair_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balances before and after each transaction, with missing values imputed."""
    return _load_repaired_ledger(spark, data_dir).select(
        *LEDGER_ROW_KEY, "total_before", BALANCE
    )


def infer_missing_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amount before and after inferring missing values from the balances."""
    return _load_repaired_ledger(spark, data_dir).select(
        *LEDGER_ROW_KEY, "recorded_amount", "amount"
    )


def recompute_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repaired transaction's commission, recomputed from the tariff."""
    return _load_repaired_ledger(spark, data_dir).select(
        *LEDGER_ROW_KEY, "transaction_type", "amount", "commission"
    )


# Dimensions and surrogate keys


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct branches, types, dates and wallet-branch pairs, including nulls, labeled by ``dimension``."""
    columns = ["branch_name", "transaction_type", "date", WALLET]
    grouping_sets = [
        ["branch_name"],
        ["transaction_type"],
        ["date"],
        ["branch_name", WALLET],
    ]
    dimension = (
        F.when(F.grouping(WALLET) == 0, "wallet")
        .when(F.grouping("branch_name") == 0, "branch")
        .when(F.grouping("date") == 0, "date")
        .otherwise("transaction_type")
    )
    return (
        Books.of_history(spark, data_dir)
        .standardized.groupingSets(grouping_sets, *columns)
        .agg(dimension.alias("dimension"))
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate keys for customers, the largest dimension, before invalid members are filtered out."""
    return dimensions.numbered_customers(
        Books.of_history(spark, data_dir).standardized
    ).drop("transactions")


def customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer member's transaction count and resulting segment."""
    activity = dimensions.aggregate_customer_activity(
        Books.of_history(spark, data_dir).standardized
    )
    return activity.withColumn(
        "customer_segment", dimensions.classify_segment(F.col("transactions"))
    )


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar attributes of each business date."""
    business_dates = (
        Books.of_history(spark, data_dir).standardized.select("date").distinct()
    )
    return business_dates.withColumns(dates.calendar_attributes(F.col("date")))


def wallet_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network prefix of each wallet."""
    wallets = read_history(spark, data_dir).select(WALLET).distinct()
    return wallets.withColumn("wallet_prefix", cleaning.wallet_prefix(F.col(WALLET)))


def lookup_branch_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each transaction's branch key."""
    rows = read_history(spark, data_dir)
    return dimensions.with_branch_key(
        rows, dimensions.build_branch_members(rows)
    ).select("transaction_id", "branch_key")


def lookup_customer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each transaction's customer keys, one per branch where the customer appears."""
    rows = Books.of_history(spark, data_dir).standardized
    customers = dimensions.numbered_customers(rows).filter(
        dimensions.has_phone_and_branch()
    )
    return facts.with_customer_key(rows, customers).select(
        "transaction_id", "customer_key"
    )


def lookup_wallet_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each transaction's wallet keys, one per branch where the wallet appears."""
    rows = read_history(spark, data_dir)
    keyed_wallets = dimensions.assign_wallet_keys(rows)
    members = dimensions.build_wallet_members(
        keyed_wallets, dimensions.build_branch_members(keyed_wallets)
    )
    valid_wallets = dimensions.filter_valid_members(tables.DIM_WALLET, members)
    return facts.with_wallet_key(rows, valid_wallets).select(
        "transaction_id", "wallet_key"
    )


def lookup_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each transaction's date key."""
    rows = Books.of_history(spark, data_dir).standardized
    valid_dates = dimensions.filter_valid_members(
        tables.DIM_DATE, dimensions.date_members(rows)
    )
    return facts.with_date_key(rows, valid_dates).select("transaction_id", "date_key")


def lookup_type_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each transaction's type key."""
    rows = read_history(spark, data_dir)
    valid_types = dimensions.filter_valid_members(
        tables.DIM_TRANSACTION_TYPE, dimensions.type_members(rows)
    )
    return facts.with_type_key(rows, valid_types).select(
        "transaction_id", "transaction_type_key"
    )


# Shift measures


def wallet_day_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's opening balance per shift."""
    return build_wallet_statements(Books.of_history(spark, data_dir).ledger).select(
        *SHIFT_KEY, WALLET, "wallet_start"
    )


def wallet_day_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's closing balance per shift."""
    return build_wallet_statements(Books.of_history(spark, data_dir).ledger).select(
        *SHIFT_KEY, WALLET, "wallet_end"
    )


def branch_wallet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total opening and closing balances of the wallets active in each shift."""
    return _shifts(spark, data_dir, "wallet_sum_start", "wallet_sum_end")


def branch_cash_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cash balance on each shift's first row."""
    return _shifts(spark, data_dir, "cash_start")


def branch_cash_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cash balance on each shift's last row."""
    return _shifts(spark, data_dir, "cash_end")


def branch_cash_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shift's opening and closing cash balances."""
    return _shifts(spark, data_dir, "cash_start", "cash_end")


def external_outflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum external transfers by branch and date, omitting shifts that have none."""
    transfers = Books.of_history(spark, data_dir).ledger.filter(
        F.col("transaction_type") == EXTERNAL
    )
    return transfers.groupBy(*SHIFT_KEY).agg(F.sum("amount").alias("external_sum"))


def external_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shift's external transfer total, defaulting to 0."""
    return _shifts(spark, data_dir, "external_sum")


def daily_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total recomputed commission per shift."""
    return _shifts(spark, data_dir, "profit")


def combine_daily_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wallet, cash, transfer and profit measures in one row per shift."""
    return _shifts(spark, data_dir, *BALANCE_MEASURES, "profit")


def shift_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each shift in the manually entered backlog reconciles exactly."""
    return Books.of_backlog(spark, data_dir).shifts.select(
        *SHIFT_KEY, *BALANCE_MEASURES, "is_true_shift"
    )


# Data quality rules


def expect_or_fail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the row-level quality gate on the history and backlog, returning each table's status and failed rules."""

    def validate_table(name: str, raw: DataFrame) -> dict:
        try:
            expectations.expect_or_fail(
                silver.standardize(raw), rules.standardized_rules(), name
            )
        except expectations.GateError as error:
            return {
                "table_name": name,
                "passes": False,
                "broken_rules": ",".join(error.failures),
            }
        return {"table_name": name, "passes": True, "broken_rules": ""}

    inputs = {
        "wallet_transactions": read_history(spark, data_dir),
        "paper_entries": read_backlog(spark, data_dir),
    }
    results = [validate_table(name, raw) for name, raw in inputs.items()]
    return create_literal_table(
        spark, results, "table_name string, passes boolean, broken_rules string"
    )


def expect_or_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized backlog rows that pass all row-level rules."""
    return expectations.expect_or_drop(
        Books.of_backlog(spark, data_dir).standardized, rules.standardized_rules()
    )


def expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass and fail counts for each daily fact rule, evaluated on the history."""
    return expectations.expectation_report(
        Books.of_history(spark, data_dir).daily_fact, rules.daily_fact_rules()
    )


def rules_dim_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality report for the backlog's branch dimension."""
    return _build_dimension_report(
        tables.DIM_BRANCH,
        dimensions.build_branch_members(read_backlog(spark, data_dir)),
    )


def rules_dim_transaction_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality report for the backlog's transaction type dimension."""
    return _build_dimension_report(
        tables.DIM_TRANSACTION_TYPE,
        dimensions.type_members(read_backlog(spark, data_dir)),
    )


def rules_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality report for the backlog's date dimension."""
    return _build_dimension_report(
        tables.DIM_DATE,
        dimensions.date_members(Books.of_backlog(spark, data_dir).standardized),
    )


def rules_dim_wallet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality report for the backlog's wallet dimension."""
    wallets = dimensions.assign_wallet_keys(read_backlog(spark, data_dir))
    return _build_dimension_report(
        tables.DIM_WALLET,
        dimensions.build_wallet_members(
            wallets, dimensions.build_branch_members(wallets)
        ),
    )


def rules_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality report for the backlog's customer dimension."""
    customers = dimensions.numbered_customers(
        Books.of_backlog(spark, data_dir).standardized
    )
    members = dimensions.build_customer_members(
        customers, dimensions.build_branch_members(customers)
    )
    return _build_dimension_report(tables.DIM_CUSTOMER, members)


def rules_fact_branch_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the backlog's shifts have non-null dimension keys and complete, valid measures."""
    return expectations.expectation_report(
        Books.of_backlog(spark, data_dir).daily_fact, rules.daily_figure_rules()
    )


def rules_shift_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of the backlog's shifts pass the critical reconciliation rule."""
    return expectations.expectation_report(
        Books.of_backlog(spark, data_dir).shifts, rules.shift_balance_rules()
    )


def _load_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_exports(spark, restore_exports(read_export_lines(spark, data_dir)))


def _sequenced(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.sequence_wallets(
        silver.with_recorded_money(Books.of_history(spark, data_dir).standardized)
    )


def _load_repaired_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.repair_sequenced(_sequenced(spark, data_dir))


def _shifts(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    return Books.of_history(spark, data_dir).shifts.select(*SHIFT_KEY, *measures)


def _build_dimension_report(dimension_name: str, members: DataFrame) -> DataFrame:
    return expectations.expectation_report(
        members, rules.dimension_rules()[dimension_name]
    )
