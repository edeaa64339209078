"""Full refresh pipeline: load exports into bronze, then build two silver tables, five dimensions and two facts.

Each layer is built from its persisted upstream layer and records the upstream version. A table is up to date if that
version is still the published one, so a restart needs no other state.
"""

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.layers import rules
from tillbook.layers.dimensions import Dimensions, build_all_members
from tillbook.layers.facts import (
    TRANSACTION_FACT_COLUMNS,
    daily_fact,
    with_dimension_keys,
)
from tillbook.layers.shifts import aggregate_shifts
from tillbook.layers.silver import repair_ledger, standardize
from tillbook.operators.expectations import GateError, Rules
from tillbook.plans.gates import stage_validated, get_validation_result
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.schema import MONEY_TOTAL
from tillbook.session import run_concurrently
from tillbook.sources.exports import read_exports, with_lineage
from tillbook.sources.scratch import scratch_scope
from tillbook.sources.warehouse import Release, TableVersion, Warehouse
from tillbook.table_names import (
    BRONZE,
    DAILY_FACT,
    DIMENSIONS,
    GOLD,
    LEDGER,
    STANDARDIZED,
    TRANSACTION_FACT,
    get_unqualified_name,
)

log = logging.getLogger(__name__)

UPSTREAM_TABLES = {
    STANDARDIZED: BRONZE,
    LEDGER: STANDARDIZED,
    **dict.fromkeys(GOLD, LEDGER),
}
CONTROL_COLUMNS = {
    **dict.fromkeys((BRONZE, STANDARDIZED, LEDGER, TRANSACTION_FACT), "amount"),
    DAILY_FACT: "profit",
}


class Refresh:
    """Refreshes one warehouse. Every method raises :class:`GateError` at the first failed quality gate.

    ``on_built`` is called with the name of each table once it has been persisted.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        policy: Policy = DEFAULT_POLICY,
        on_built: Callable[[str], None] = partial(log.info, "built %s"),
    ):
        self._warehouse = warehouse
        self._policy = policy
        self._on_built = on_built

    def load(self, raw_df: DataFrame) -> None:
        """Overwrite bronze with ``raw_df`` (the raw columns plus ``source_file``) and rebuild all downstream tables."""
        self._warehouse.publish(self._warehouse.stage(BRONZE, with_lineage(raw_df)))
        self._on_built(BRONZE)
        self.resume()

    def resume(self) -> None:
        """Build the tables that are missing or stale relative to bronze and the policy, skipping up-to-date ones."""
        release = self._warehouse.release()
        policy = repr(self._policy)
        current = {
            name
            for name in current_tables(release)
            if release.tables[name].notes.get("policy") == policy
        }
        if STANDARDIZED not in current:
            self._publish_silver(
                STANDARDIZED, standardize, rules.standardized_rules(self._policy)
            )
        if LEDGER not in current:
            repair = partial(repair_ledger, policy=self._policy, ids_may_clash=True)
            self._publish_silver(LEDGER, repair, rules.ledger_rules(self._policy))
        if not current.issuperset(GOLD):
            self.rebuild_gold()

    def rebuild_gold(self) -> None:
        """Build the seven gold tables from the persisted ledger and publish them atomically.

        Surrogate keys change between builds, so new dimensions would be inconsistent with old facts. Completed tables
        are saved as drafts, which a retry reuses after an interrupted build.
        """
        source = self._warehouse.table(LEDGER)
        ledger_df = self._warehouse.open(source)
        with scratch_scope(self._warehouse.spark):
            dimensions = self._draft_dimensions(source, ledger_df)

        def draft_transaction_fact() -> None:
            fact_df = with_dimension_keys(ledger_df, dimensions).select(
                *TRANSACTION_FACT_COLUMNS
            )
            self._draft(
                source,
                TRANSACTION_FACT,
                fact_df,
                rules.transaction_fact_rules(self._policy),
                drop=True,
            )

        def draft_daily_fact() -> None:
            fact_df = daily_fact(
                aggregate_shifts(ledger_df), dimensions.branch, dimensions.date
            )
            self._draft(
                source, DAILY_FACT, fact_df, rules.daily_fact_rules(), drop=False
            )

        run_concurrently(
            self._warehouse.spark, draft_transaction_fact, draft_daily_fact
        )
        drafts = self._drafts(source)
        get_validation_result(drafts[DAILY_FACT]).enforce(DAILY_FACT)
        self._warehouse.publish(*(drafts[name] for name in GOLD))

    def _publish_silver(
        self, name: str, transform: Callable[[DataFrame], DataFrame], checks: Rules
    ) -> None:
        source = self._warehouse.table(UPSTREAM_TABLES[name])
        with scratch_scope(self._warehouse.spark):
            df = transform(self._warehouse.open(source))
            table = stage_validated(
                self._warehouse, name, df, checks, **self._origin(source)
            )
        get_validation_result(table).enforce(name)
        self._warehouse.publish(table)
        self._on_built(name)

    def _draft_dimensions(
        self, source: TableVersion, ledger_df: DataFrame
    ) -> Dimensions:
        if not self._drafts(source).keys() >= set(DIMENSIONS):
            members = build_all_members(ledger_df, self._policy).by_name()
            checks = rules.dimension_rules(self._policy)
            jobs = (
                partial(
                    self._draft, source, name, members[name], checks[name], drop=True
                )
                for name in DIMENSIONS
            )
            run_concurrently(self._warehouse.spark, *jobs)
        drafts = self._drafts(source)
        return Dimensions(*(self._warehouse.open(drafts[name]) for name in DIMENSIONS))

    def _draft(
        self,
        source: TableVersion,
        name: str,
        df: DataFrame,
        checks: Rules,
        *,
        drop: bool
    ) -> None:
        if name not in self._drafts(source):
            table = stage_validated(
                self._warehouse, name, df, checks, drop=drop, **self._origin(source)
            )
            self._warehouse.keep_draft(table)
            self._on_built(name)

    def _drafts(self, source: TableVersion) -> dict[str, TableVersion]:
        lineage = self._origin(source).items()
        drafts = self._warehouse.release().drafts
        return {
            name: draft
            for name, draft in drafts.items()
            if lineage <= draft.notes.items()
        }

    def _origin(self, source: TableVersion) -> dict[str, str]:
        return {"built_from": source.version, "policy": repr(self._policy)}


def refresh_from_landing(
    spark: SparkSession,
    landing: str,
    location: str,
    policy: Policy = DEFAULT_POLICY,
    serves_names: bool = True,
) -> None:
    """Run a full refresh from the exports in ``landing`` into the :class:`Warehouse` at ``location``."""
    Refresh(Warehouse(spark, location, serves_names), policy).load(
        read_exports(spark, landing)
    )


def try_refresh(job: Callable[..., None], *args: object) -> GateError | None:
    """Run a refresh and return its quality gate error, if any, for callers that report failures instead of raising."""
    try:
        job(*args)
    except GateError as error:
        log.warning("refresh stopped: %s", error)
        return error
    return None


def current_tables(release: Release) -> set[str]:
    """Return the names of bronze and the published tables derived from its current version."""
    current = {BRONZE} & release.tables.keys()
    for name, upstream in UPSTREAM_TABLES.items():
        table = release.tables.get(name)
        if (
            table
            and upstream in current
            and table.notes.get("built_from") == release.tables[upstream].version
        ):
            current.add(name)
    return current


def refresh_report(warehouse: Warehouse, error: GateError | None = None) -> DataFrame:
    """Summarize the latest refresh with one row per table. ``error`` is the failure that stopped it, if any.

    ``status`` is ``published``, ``failed`` or ``skipped``. ``stored_rows`` counts the rows visible to readers, possibly
    from an earlier version. ``row_count`` and ``control_total`` are read back from the tables this refresh published.
    """
    release = warehouse.release()
    current = current_tables(release)

    def summarize_table(name: str) -> DataFrame:
        if name in release.tables:
            control_total = (
                F.sum(CONTROL_COLUMNS[name])
                if name in current & CONTROL_COLUMNS.keys()
                else F.lit(None)
            )
            table_df = warehouse.open(release.tables[name])
            stored_rows = F.count("*")
        else:
            table_df = warehouse.spark.range(1, numPartitions=1)
            stored_rows = F.lit(None)
            control_total = F.lit(None)
        failed_rules = error.failures if error and error.table == name else {}
        return table_df.select(
            F.lit(get_unqualified_name(name)).alias("table_name"),
            F.lit(
                "published"
                if name in current
                else "failed" if failed_rules else "skipped"
            ).alias("status"),
            stored_rows.cast("bigint").alias("stored_rows"),
            control_total.cast(MONEY_TOTAL).alias("control_total"),
            F.lit(",".join(failed_rules)).alias("broken_rules"),
        )

    report_df = reduce(
        DataFrame.union, map(summarize_table, (BRONZE, *UPSTREAM_TABLES))
    )
    return report_df.withColumn(
        "row_count", F.when(F.col("status") == "published", F.col("stored_rows"))
    )


def catalog_report(spark: SparkSession) -> DataFrame:
    """Look up the ten tables in the catalog and report each one's row count, control total and one data file."""

    def summarize_table(name: str) -> DataFrame:
        table_df = spark.range(1, numPartitions=1)
        row_count = F.lit(None)
        control_total = F.lit(None)
        file = None
        if spark.catalog.tableExists(name):
            table_df = spark.table(name)
            row_count = F.count("*")
            control_total = (
                F.sum(CONTROL_COLUMNS[name])
                if name in CONTROL_COLUMNS
                else control_total
            )
            file = min(table_df.inputFiles(), default="")
        return table_df.select(
            F.lit(name).alias("qualified_name"),
            F.lit(file).cast("string").alias("file"),
            row_count.cast("bigint").alias("row_count"),
            control_total.cast(MONEY_TOTAL).alias("control_total"),
        )

    return reduce(DataFrame.union, map(summarize_table, (BRONZE, *UPSTREAM_TABLES)))


def gold_report(warehouse: Warehouse) -> DataFrame:
    """Report how many rows were built, kept and dropped by validation for each table of the latest gold build."""
    release = warehouse.release()

    def summarize_table(name: str) -> DataFrame:
        table = release.drafts.get(name) or release.tables[name]
        built_rows = F.lit(get_validation_result(table).checked).cast("bigint")
        return warehouse.open(table).select(
            F.lit(get_unqualified_name(name)).alias("table_name"),
            built_rows.alias("built_rows"),
            F.count("*").alias("kept_rows"),
            (built_rows - F.count("*")).alias("dropped_rows"),
            F.lit(name not in release.drafts).alias("is_published"),
        )

    return reduce(DataFrame.union, map(summarize_table, GOLD))
