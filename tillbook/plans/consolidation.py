"""Consolidate multiple raw sources into one ledger and publish only the shifts that pass validation."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.layers.dimensions import (
    build_branch_members,
    date_members,
    filter_valid_members,
)
from tillbook.layers.facts import daily_fact
from tillbook.layers.rules import daily_fact_rules
from tillbook.layers.shifts import aggregate_shifts
from tillbook.layers.silver import check_ledger, find_duplicate_ids, standardize
from tillbook.operators.expectations import broken_rules
from tillbook.operators.sequences import Sequences
from tillbook.plans.gates import stage_with_quarantine
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.schema import MONEY_TOTAL, RAW_COLUMNS, SHIFT_KEY
from tillbook.sources.scratch import materialize, scratch_scope
from tillbook.sources.warehouse import Warehouse
from tillbook.table_names import (
    COMPANY_LEDGER,
    COMPANY_SHIFTS,
    DIM_DATE,
    WITHHELD_SHIFTS,
)


def consolidate(
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame],
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Atomically replace the company ledger and its published and quarantined shifts. Gold tables are not modified.

    A branch and date group, including one with null keys, is quarantined with its ``broken_rules`` if any of its rows
    fails a silver rule or the group fails a daily fact rule. Together, the two shift tables cover every source row.
    """
    with scratch_scope(warehouse.spark):
        ledger = warehouse.stage(
            COMPANY_LEDGER, check_ledger(standardize(merge_sources(sources)), policy)
        )
        groups = _validate_groups(
            warehouse.open(ledger), [f"{name}_rows" for name in sources], policy
        )
        warehouse.publish(
            ledger,
            *stage_with_quarantine(warehouse, groups, COMPANY_SHIFTS, WITHHELD_SHIFTS),
        )


def merge_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union and deduplicate the raw rows, adding lineage columns for each source.

    ``<source>_rows`` counts a row's occurrences in that source, and ``<source>_file`` is the first file containing it.
    Distinct rows that share a ``transaction_id`` are all kept, and ``entry_id`` numbers them in raw column sort order.
    Rows with a unique ID skip both deduplication and numbering, so they are not shuffled.
    """
    tagged_dfs = (
        df.select(*RAW_COLUMNS, "source_file", F.lit(name).alias("source"))
        for name, df in sources.items()
    )
    combined_df = materialize(reduce(DataFrame.union, tagged_dfs))
    lineage_cols, lineage_aggs = {}, []
    for name in sources:
        is_from_source = F.col("source") == name
        count_col = f"{name}_rows"
        file_col = f"{name}_file"
        lineage_cols |= {
            count_col: is_from_source.cast("bigint"),
            file_col: F.when(is_from_source, F.col("source_file")),
        }
        lineage_aggs += [
            F.sum(count_col).alias(count_col),
            F.min(file_col).alias(file_col),
        ]
    lineage_df = combined_df.withColumns(lineage_cols).select(
        *RAW_COLUMNS, *lineage_cols
    )
    duplicate_ids = find_duplicate_ids(combined_df)
    deduplicated_df = (
        duplicate_ids.inside(lineage_df).groupBy(*RAW_COLUMNS).agg(*lineage_aggs)
    )
    id_sequences = Sequences.of_computed(
        deduplicated_df, RAW_COLUMNS[:1], RAW_COLUMNS[1:]
    )
    numbered_df = materialize(id_sequences.with_row_number("entry_id").rows)
    return (
        duplicate_ids.outside(lineage_df)
        .withColumn("entry_id", F.lit(1).cast("bigint"))
        .unionByName(numbered_df)
    )


def _validate_groups(
    ledger: DataFrame, source_count_cols: list[str], policy: Policy
) -> DataFrame:
    groups = materialize(
        ledger.groupBy(*SHIFT_KEY).agg(
            *(F.sum(count_col).alias(count_col) for count_col in source_count_cols),
            F.count("*").alias("transactions"),
            F.count_if(F.size("broken_rules") > 0).alias("broken_rows"),
            F.sum("commission").cast(MONEY_TOTAL).alias("profit"),
            F.flatten(F.collect_set("broken_rules")).alias("row_rules"),
        )
    )
    dates = filter_valid_members(DIM_DATE, date_members(groups), policy)
    shifts = daily_fact(
        aggregate_shifts(ledger), build_branch_members(groups), dates
    ).drop("profit")
    return groups.join(shifts, SHIFT_KEY, "left").select(
        *groups.drop("row_rules").columns,
        F.col("is_true_shift").eqNullSafe(True).alias("is_true_shift"),
        F.sort_array(
            F.array_union("row_rules", broken_rules(daily_fact_rules()))
        ).alias("broken_rules"),
    )
