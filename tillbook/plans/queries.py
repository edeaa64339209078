"""Job entry points that run the pipeline and its variants on the input tables in a data directory.

Each job returns the data it stored. Jobs publish to ``warehouse`` if given one, and otherwise to a temporary warehouse.
"""

from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook import table_names as tables
from tillbook.functions.dates import file_date
from tillbook.layers import dimensions, rules
from tillbook.layers.books import Books
from tillbook.layers.facts import sample_join_keys, transaction_fact
from tillbook.layers.silver import deduplicate_transactions, standardize
from tillbook.operators.expectations import expect_or_drop, passes
from tillbook.operators.joins import lookup
from tillbook.plans.consolidation import consolidate
from tillbook.plans.corrections import (
    apply_corrections,
    corrected_history,
    stage_history,
)
from tillbook.plans.customer_keys import merge_customer_load
from tillbook.plans.gates import (
    publish_if_valid,
    publish_consistent,
    stage_with_quarantine,
)
from tillbook.plans.live_star import fact_changes
from tillbook.plans.refresh import (
    Refresh,
    try_refresh,
    catalog_report,
    gold_report,
    refresh_from_landing,
    refresh_report,
)
from tillbook.plans.restatement import Restatement, open_books, restate
from tillbook.schema import WALLET
from tillbook.session import run_concurrently
from tillbook.sources.archive import restore_exports
from tillbook.sources.exports import read_exports, with_lineage
from tillbook.sources.partitions import Layout
from tillbook.sources.scratch import materialize, new_scratch_location
from tillbook.sources.tables import (
    read_backlog,
    read_corrections,
    read_export_lines,
    read_history,
)
from tillbook.sources.warehouse import Warehouse


def bronze_transactions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Restore the archived exports to files and ingest every data row into bronze with lineage columns."""
    landing_dir = restore_exports(read_export_lines(spark, data_dir))
    return _resolve_warehouse(spark, warehouse).store(
        tables.BRONZE, with_lineage(read_exports(spark, landing_dir))
    )


def silver_standardized(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Standardize the history, publish it if all rows pass validation, and return it with an ``is_valid`` flag."""
    quality_rules = rules.standardized_rules()
    standardized = Books.of_history(spark, data_dir).standardized
    published = publish_if_valid(
        _resolve_warehouse(spark, warehouse),
        tables.STANDARDIZED,
        standardized,
        quality_rules,
    )
    return published.withColumn("is_valid", passes(quality_rules))


def silver_ledger(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Repair the history per wallet and publish it if it passes the ledger quality gate."""
    ledger = Books.of_history(spark, data_dir).ledger
    return publish_if_valid(
        _resolve_warehouse(spark, warehouse),
        tables.LEDGER,
        ledger,
        rules.ledger_rules(),
    )


def dim_branch(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the branch dimension."""
    members = dimensions.build_branch_members(read_history(spark, data_dir))
    return _publish_dimension(
        _resolve_warehouse(spark, warehouse), tables.DIM_BRANCH, members
    )


def dim_transaction_type(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the transaction type dimension from the known types present in the history."""
    members = dimensions.type_members(read_history(spark, data_dir))
    return _publish_dimension(
        _resolve_warehouse(spark, warehouse), tables.DIM_TRANSACTION_TYPE, members
    )


def dim_date(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the date dimension from the business dates present in the history."""
    members = dimensions.date_members(Books.of_history(spark, data_dir).standardized)
    return _publish_dimension(
        _resolve_warehouse(spark, warehouse), tables.DIM_DATE, members
    )


def dim_wallet(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the wallet dimension for the accepted networks, with one row per wallet and branch."""
    wallets = dimensions.assign_wallet_keys(read_history(spark, data_dir))
    members = dimensions.build_wallet_members(
        wallets, dimensions.build_branch_members(wallets)
    )
    return _publish_dimension(
        _resolve_warehouse(spark, warehouse), tables.DIM_WALLET, members
    )


def dim_customer(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the customer dimension, including segments, with one row per customer and branch."""
    customers = dimensions.numbered_customers(
        Books.of_history(spark, data_dir).standardized
    )
    members = dimensions.build_customer_members(
        customers, dimensions.build_branch_members(customers)
    )
    return _publish_dimension(
        _resolve_warehouse(spark, warehouse), tables.DIM_CUSTOMER, members
    )


def fact_transactions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the transaction fact together with the dimensions it references."""
    books = Books.of_history(spark, data_dir)
    return _publish_star(_resolve_warehouse(spark, warehouse), books, own_branch=False)


def fact_transactions_own_branch(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a fact with at most one row per transaction by deduplicating and joining only same-branch members."""
    books = Books(
        deduplicate_transactions(read_history(spark, data_dir), scanned_often=True)
    )
    return _publish_star(_resolve_warehouse(spark, warehouse), books, own_branch=True)


def fact_branch_daily_profit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute each branch's daily profit and publish it if every shift reconciles."""
    daily_fact = Books.of_history(spark, data_dir).daily_fact
    return publish_if_valid(
        _resolve_warehouse(spark, warehouse),
        tables.DAILY_FACT,
        daily_fact,
        rules.daily_fact_rules(),
    )


def paper_ledger(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Repair and store the manually entered backlog, quarantining invalid rows instead of failing the load."""
    warehouse = _resolve_warehouse(spark, warehouse)
    checked_ledger = Books.of_backlog(spark, data_dir).checked_ledger
    staged = stage_with_quarantine(
        warehouse, checked_ledger, tables.ACCEPTED_LEDGER, tables.QUARANTINED_LEDGER
    )
    warehouse.publish(*staged)
    return warehouse.read(tables.ACCEPTED_LEDGER).union(
        warehouse.read(tables.QUARANTINED_LEDGER)
    )


def refresh_warehouse(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run a full refresh from the archived exports and report each table's row count and control total."""
    warehouse = _resolve_warehouse(spark, warehouse)
    landing_dir = restore_exports(read_export_lines(spark, data_dir))
    refresh = partial(refresh_from_landing, serves_names=warehouse.serves_names)
    failure = try_refresh(refresh, spark, landing_dir, warehouse.folder.location)
    return refresh_report(warehouse, failure).select(
        "table_name", "status", "row_count", "control_total"
    )


def refresh_gold_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history's ledger without validation, build gold from it alone, and report what the rules dropped."""
    warehouse = Warehouse.temporary(spark)
    warehouse.store(tables.LEDGER, Books.of_history(spark, data_dir).ledger)
    try_refresh(Refresh(warehouse).rebuild_gold)
    return gold_report(warehouse)


def refresh_stops_at_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate loading the backlog into a live warehouse, and report where each run stops and what readers see.

    The exports are loaded first, followed by the full backlog, the backlog rows that pass row-level validation, and
    the backlog wallets with no invalid rows.
    """
    backlog = Books.of_backlog(spark, data_dir)
    exports, invalid_wallets = run_concurrently(
        spark,
        lambda: read_exports(
            spark, restore_exports(read_export_lines(spark, data_dir))
        ),
        lambda: materialize(_invalid_wallets(backlog.checked_ledger)),
    )
    standardized = standardize(
        backlog.raw.withColumn("as_keyed", F.struct(*backlog.raw.columns))
    )
    batches = (
        exports,
        backlog.raw,
        expect_or_drop(standardized, rules.standardized_rules()).select("as_keyed.*"),
        lookup(backlog.raw, invalid_wallets, [WALLET], "left_anti", null_safe=True),
    )
    warehouse = Warehouse.temporary(spark)
    reports = []
    for run_no, raw in enumerate(batches, 1):
        failure = try_refresh(Refresh(warehouse).load, raw)
        reports.append(
            refresh_report(warehouse, failure).withColumn("run_no", F.lit(run_no))
        )
    return reduce(DataFrame.union, reports).select(
        "run_no", "table_name", "status", "stored_rows", "broken_rules"
    )


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: interrupt a history refresh in gold, resume it, and report which run published each table."""

    def interrupt_gold_build(name: str) -> None:
        if name == tables.DIM_CUSTOMER:
            raise InterruptedError(f"stopped after {name}")

    warehouse = Warehouse.temporary(spark)
    with suppress(InterruptedError):
        try_refresh(
            Refresh(warehouse, on_built=interrupt_gold_build).load,
            read_history(spark, data_dir),
        )
    tables_at_interrupt = warehouse.release().tables

    reopened = Warehouse(spark, warehouse.folder.location, serves_names=False)
    failure = try_refresh(Refresh(reopened).resume)
    visible_tables = [tables.get_unqualified_name(name) for name in tables_at_interrupt]
    unchanged_tables = [
        tables.get_unqualified_name(name)
        for name, version in tables_at_interrupt.items()
        if reopened.table(name) == version
    ]
    table_name = F.col("table_name")
    return refresh_report(reopened, failure).select(
        "table_name",
        "status",
        "row_count",
        "control_total",
        F.when(table_name.isin(unchanged_tables), 1)
        .when(F.col("status") == "published", 2)
        .alias("published_by"),
        table_name.isin(visible_tables).alias("visible_at_stop"),
    )


def catalog_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from the exports and then from the history, and report what the catalog exposes after each run."""
    refresh = Refresh(Warehouse(spark, new_scratch_location(spark, "warehouse")))
    exports = read_exports(spark, restore_exports(read_export_lines(spark, data_dir)))
    reports = []
    for run_no, raw in enumerate((exports, read_history(spark, data_dir)), 1):
        try_refresh(refresh.load, raw)
        reports.append(
            materialize(catalog_report(spark)).withColumn("run_no", F.lit(run_no))
        )
    first_seen = F.min("run_no").over(Window.partitionBy("qualified_name", "file"))
    shown_run = F.when(F.col("file").isNotNull(), first_seen).alias("shown_run")
    return reduce(DataFrame.union, reports).select(
        "run_no", "qualified_name", shown_run, "row_count", "control_total"
    )


def consolidate_sources(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Consolidate the corrected history, exports and backlog into one ledger, and publish the valid shifts."""
    sources = {
        "history": corrected_history(
            read_history(spark, data_dir), read_corrections(spark, data_dir)
        ),
        "export": read_exports(
            spark, restore_exports(read_export_lines(spark, data_dir))
        ),
        "paper": read_backlog(spark, data_dir),
    }
    warehouse = _resolve_warehouse(spark, warehouse)
    consolidate(warehouse, sources)
    shifts = warehouse.read(tables.COMPANY_SHIFTS).union(
        warehouse.read(tables.WITHHELD_SHIFTS)
    )
    return shifts.withColumn("is_published", F.col("broken_rules") == "").drop(
        "broken_rules"
    )


def merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history and merge all corrections in three batches: deletes, upserts, then a replay of the deletes."""
    warehouse = Warehouse.temporary(spark)
    history = read_history(spark, data_dir)
    corrections = read_corrections(spark, data_dir)
    warehouse.publish(
        stage_history(warehouse, history, Layout.for_rows(history.count()))
    )
    is_deletion = F.col("is_deletion").eqNullSafe(True)
    for batch_filter in (is_deletion, ~is_deletion, is_deletion):
        apply_corrections(warehouse, corrections.filter(batch_filter))
    return warehouse.read(tables.LIVE_HISTORY)


def ledger_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the corrections to the stored ledger and return the transactions whose monetary values changed."""
    return _restate_history(spark, data_dir, with_shifts=False).transaction_changes()


def daily_profit_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the corrections to the stored shift aggregates and return the shifts that changed."""
    return _restate_history(spark, data_dir, with_shifts=True).shift_changes()


def upsert_transaction_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the transaction fact and its dimensions, apply the corrections twice, and return the fact."""
    warehouse = Warehouse.temporary(spark)
    history = read_history(spark, data_dir)
    open_books(
        warehouse,
        history,
        Layout.for_rows(history.count()),
        with_shifts=False,
        with_star=True,
    )
    old_fact = warehouse.read(tables.LIVE_TRANSACTION_FACT)
    rekeyed_ids = [
        restate(warehouse, read_corrections(spark, data_dir)).rekeyed_ids
        for _ in range(2)
    ]
    return fact_changes(
        warehouse, old_fact, [ids for ids in rekeyed_ids if ids is not None]
    )


def dim_customer_stable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from files dated before the last business year, then merge the rest twice."""
    books = Books.of_history(spark, data_dir)
    is_initial_load = (
        F.year(file_date(F.col("source_file"))) < books.policy.last_date.year
    ).eqNullSafe(True)
    warehouse = Warehouse.temporary(spark)
    for load_no, load_filter in (
        (1, is_initial_load),
        (2, ~is_initial_load),
        (2, ~is_initial_load),
    ):
        merge_customer_load(warehouse, books.standardized.filter(load_filter), load_no)
    return warehouse.read(tables.LIVE_CUSTOMERS)


def _resolve_warehouse(spark: SparkSession, warehouse: Warehouse | None) -> Warehouse:
    return warehouse or Warehouse.temporary(spark)


def _invalid_wallets(checked_ledger: DataFrame) -> DataFrame:
    # Aggregate first: a row-level filter would be pushed down into the repair, re-evaluating it for every rule.
    wallets = checked_ledger.groupBy(WALLET).agg(
        F.max(F.size("broken_rules")).alias("most_broken")
    )
    return wallets.filter("most_broken > 0").select(WALLET)


def _publish_dimension(
    warehouse: Warehouse, name: str, members: DataFrame
) -> DataFrame:
    staged = warehouse.stage(name, dimensions.filter_valid_members(name, members))
    publish_consistent(warehouse, staged)
    return warehouse.open(staged)


def _publish_star(warehouse: Warehouse, books: Books, own_branch: bool) -> DataFrame:
    table_names = tables.OWN_BRANCH_DIMENSIONS if own_branch else tables.DIMENSIONS
    write_tasks = (
        partial(warehouse.stage, *dimension)
        for dimension in zip(table_names, books.dimensions, strict=True)
    )
    ledger, *staged_dimensions = run_concurrently(
        warehouse.spark, lambda: books.ledger, *write_tasks
    )
    stored_dimensions = dimensions.Dimensions(*map(warehouse.open, staged_dimensions))
    fact = transaction_fact(
        ledger,
        stored_dimensions,
        books.policy,
        own_branch,
        sample_join_keys(books.standardized),
    )
    staged_fact = warehouse.stage(
        tables.OWN_BRANCH_FACT if own_branch else tables.TRANSACTION_FACT, fact
    )
    publish_consistent(warehouse, *staged_dimensions, staged_fact)
    return warehouse.open(staged_fact)


def _restate_history(
    spark: SparkSession, data_dir: str, with_shifts: bool
) -> Restatement:
    warehouse = Warehouse.temporary(spark)
    history = read_history(spark, data_dir)
    open_books(
        warehouse, history, Layout.for_rows(history.count()), with_shifts=with_shifts
    )
    return restate(warehouse, read_corrections(spark, data_dir))
