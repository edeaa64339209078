"""Write-audit-publish helpers that keep readers from seeing a table that failed its quality gate."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.expectations import (
    RuleObserver,
    GateError,
    Rules,
    ValidationResult,
    expect_or_drop,
)
from tillbook.schema import PHONE
from tillbook.sources.warehouse import TableVersion, Warehouse
from tillbook.table_names import (
    DAILY_FACT,
    DIM_BRANCH,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_TRANSACTION_TYPE,
    DIM_WALLET,
    TRANSACTION_FACT,
)

log = logging.getLogger(__name__)

# Each dimension's surrogate key, followed by its natural key columns.
MEMBER_COLUMNS = {
    DIM_BRANCH: ["branch_key", "branch_name"],
    DIM_TRANSACTION_TYPE: ["transaction_type_key", "transaction_type"],
    DIM_DATE: ["date_key", "full_date"],
    DIM_WALLET: ["wallet_key", "wallet_number", "branch_key"],
    DIM_CUSTOMER: ["customer_key", "customer_name", PHONE, "branch_key"],
}


def stage_validated(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    rules: Rules,
    *,
    drop: bool = False,
    **notes: str,
) -> TableVersion:
    """Stage ``rows`` and record the validation result on the staged version. If ``drop`` is set, omit invalid rows."""
    observer = RuleObserver(rows, rules)
    table = warehouse.stage(
        name, expect_or_drop(observer.rows, rules) if drop else observer.rows
    )
    return replace(table, notes={**notes, "verdict": vars(observer.verdict())})


def get_validation_result(table: TableVersion) -> ValidationResult:
    """Return the validation result that :func:`stage_validated` recorded for this version."""
    return ValidationResult(**table.notes["verdict"])


def publish_if_valid(
    warehouse: Warehouse, name: str, rows: DataFrame, rules: Rules
) -> DataFrame:
    """Publish ``rows`` if they all pass the rules; otherwise keep the previous version and log the failed rules.

    The staged rows are returned either way, so that a rejected table can be inspected.
    """
    table = stage_validated(warehouse, name, rows, rules)
    if failures := get_validation_result(table).failures:
        log.warning("not published: %s", GateError(name, failures))
    else:
        publish_consistent(warehouse, table)
    return warehouse.open(table)


def publish_consistent(warehouse: Warehouse, *staged: TableVersion) -> None:
    """Publish a subset of gold tables, or raise ValueError if fact foreign keys would no longer match their members."""
    published = warehouse.release().tables
    updates = {table.name: table for table in staged}
    next_tables = published | updates

    def validate_key_mapping(reference: TableVersion, dimension: str) -> None:
        columns = MEMBER_COLUMNS[dimension]
        expected_df = (
            warehouse.open(reference)
            .withColumnRenamed("date", "full_date")
            .select(columns)
            .dropna(subset=columns[0])
        )
        if not expected_df.subtract(
            warehouse.open(next_tables[dimension]).select(columns)
        ).isEmpty():
            raise ValueError(
                f"{dimension} would be numbered differently from a published fact; rebuild gold instead"
            )

    if TRANSACTION_FACT in published.keys() - updates.keys():
        for dimension in sorted(
            MEMBER_COLUMNS.keys() & published.keys() & updates.keys()
        ):
            validate_key_mapping(published[dimension], dimension)
    for dimension in (DIM_BRANCH, DIM_DATE):
        if {DAILY_FACT, dimension} <= next_tables.keys() and {
            DAILY_FACT,
            dimension,
        } & updates.keys():
            validate_key_mapping(next_tables[DAILY_FACT], dimension)
    warehouse.publish(*staged)


def stage_with_quarantine(
    warehouse: Warehouse, rows: DataFrame, name: str, quarantine_name: str
) -> list[TableVersion]:
    """Stage valid rows as ``name`` and the rest as ``quarantine_name``, with ``broken_rules`` joined into a string."""
    serialized_df = rows.withColumn("broken_rules", F.array_join("broken_rules", ","))
    return warehouse.stage_split(
        serialized_df, F.col("broken_rules") == "", name, quarantine_name
    )
