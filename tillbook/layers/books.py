"""A facade that gives reports access to all tables derived from one raw input. Quality gates are not enforced."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import table_names as tables
from tillbook.functions.dates import in_business_period
from tillbook.layers.dimensions import (
    Dimensions,
    build_all_members,
    build_branch_members,
    date_members,
    filter_valid_members,
)
from tillbook.layers.facts import (
    daily_fact,
    sample_join_keys,
    transaction_fact,
    weighted_fact,
)
from tillbook.layers.shifts import aggregate_shifts
from tillbook.layers.silver import check_ledger, repair_ledger, standardize
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.session import run_concurrently
from tillbook.sources.tables import read_backlog, read_history
from tillbook.sources.warehouse import Warehouse


class Books:
    """The silver and gold tables derived from ``raw``, each computed lazily on first access."""

    def __init__(self, raw: DataFrame, policy: Policy = DEFAULT_POLICY):
        self.raw = raw
        self.policy = policy
        self.standardized = standardize(raw)

    @classmethod
    def of_history(cls, spark: SparkSession, data_dir: str) -> "Books":
        return cls(read_history(spark, data_dir))

    @classmethod
    def of_backlog(cls, spark: SparkSession, data_dir: str) -> "Books":
        return cls(read_backlog(spark, data_dir))

    @classmethod
    def of_warehouse(
        cls, warehouse: Warehouse, policy: Policy = DEFAULT_POLICY
    ) -> "Books":
        """Load the tables from a refreshed warehouse's latest release instead of recomputing them."""
        published_tables = warehouse.release().tables

        def read_table(name: str) -> DataFrame:
            return warehouse.open(published_tables[name])

        books = cls(read_table(tables.BRONZE), policy)
        books.standardized, books.ledger = read_table(tables.STANDARDIZED), read_table(
            tables.LEDGER
        )
        books.dimensions = Dimensions(*map(read_table, tables.DIMENSIONS))
        books.transaction_fact, books.daily_fact = read_table(
            tables.TRANSACTION_FACT
        ), read_table(tables.DAILY_FACT)
        books.dated_shifts = books.daily_fact
        return books

    @cached_property
    def ledger(self) -> DataFrame:
        return repair_ledger(self.standardized, self.policy)

    @cached_property
    def checked_ledger(self) -> DataFrame:
        """The ledger annotated with the rules that each row fails."""
        return check_ledger(self.standardized, self.policy)

    @cached_property
    def shifts(self) -> DataFrame:
        return aggregate_shifts(self.ledger)

    @cached_property
    def dated_shifts(self) -> DataFrame:
        """The shifts that have a date key in the daily fact, filtered without building the date dimension."""
        return self.shifts.filter(in_business_period(F.col("date"), self.policy))

    @cached_property
    def members(self) -> Dimensions:
        """All dimension members with their surrogate keys, including those that fail validation."""
        return build_all_members(self.standardized, self.policy)

    @cached_property
    def dimensions(self) -> Dimensions:
        return self.members.valid(self.policy)

    @cached_property
    def transaction_fact(self) -> DataFrame:
        return transaction_fact(
            self.ledger,
            self.dimensions,
            self.policy,
            sample=sample_join_keys(self.standardized),
        )

    @cached_property
    def weighted_fact(self) -> DataFrame:
        """The transaction fact with join fan-out represented as weights instead of repeated rows."""
        ledger, dimensions = run_concurrently(
            self.raw.sparkSession, lambda: self.ledger, lambda: self.dimensions
        )
        return weighted_fact(
            ledger, dimensions, self.policy, sample_join_keys(self.standardized)
        )

    @cached_property
    def daily_fact(self) -> DataFrame:
        shifts, branches, dates = run_concurrently(
            self.raw.sparkSession,
            lambda: self.shifts,
            lambda: build_branch_members(self.standardized),
            lambda: filter_valid_members(
                tables.DIM_DATE, date_members(self.standardized), self.policy
            ),
        )
        return daily_fact(shifts, branches, dates)
