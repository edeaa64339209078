"""Entry points for the recovery jobs, which run on the manually entered backlog in a data directory."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tillbook.layers.books import Books
from tillbook.recovery.balance_runs import fill_balance_runs
from tillbook.recovery.customer_matching import match_customers
from tillbook.recovery.shift_fixes import propose_fixes
from tillbook.recovery.stray_slips import place_unmatched_slips
from tillbook.sources.tables import create_literal_table, read_backlog
from tillbook.sources.warehouse import Warehouse


def repair_balance_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill runs of consecutive missing balances of any length, which the standard single-step fill cannot repair."""
    return fill_balance_runs(Books.of_backlog(spark, data_dir).standardized)


def rebuild_broken_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the wallet and adjacent transactions for each slip whose ID or wallet number is missing or mistyped."""
    return place_unmatched_slips(read_backlog(spark, data_dir))


def explain_unbalanced_shifts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Propose the fewest changes to dates, flags, amounts or cash counts that reconcile each unbalanced shift."""
    fixes_df = propose_fixes(Books.of_backlog(spark, data_dir).ledger)
    return (warehouse or Warehouse.temporary(spark)).store(
        "backlog.proposed_fixes", fixes_df
    )


def match_misspelled_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cluster customer records by person and persist the estimated reliability of each match rule."""
    matches = match_customers(Books.of_backlog(spark, data_dir).standardized)
    schema = "clue string, links bigint, precision double, precision_in_branch double"
    reliabilities_df = create_literal_table(spark, map(asdict, matches.clues), schema)
    (warehouse or Warehouse.temporary(spark)).store(
        "models.match_clues", reliabilities_df
    )
    return matches.records
