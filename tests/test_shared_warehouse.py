"""Tests that jobs publishing to a shared warehouse keep each other's tables consistent."""

import pytest

from tests.rows import history, slip, write_tables
from tillbook import table_names as tables
from tillbook.layers.silver import repair_ledger, standardize
from tillbook.plans import queries
from tillbook.plans.consolidation import consolidate


def create_data_dir(tmp_path_factory, rows: list[dict]) -> str:
    data_dir = tmp_path_factory.mktemp("data")
    write_tables(data_dir, wallet_transactions=rows)
    return str(data_dir)


def test_jobs_do_not_change_dimensions_referenced_by_published_fact(
    spark, warehouse, tmp_path_factory
):
    duplicates_dir = create_data_dir(tmp_path_factory, [slip(1)] * 2880)
    queries.fact_transactions(spark, duplicates_dir, warehouse)
    queries.fact_transactions_own_branch(spark, duplicates_dir, warehouse)
    assert warehouse.read(tables.DIM_CUSTOMER).first().customer_segment == "VIP"

    stable_keys_dir, changed_keys_dir = (
        create_data_dir(tmp_path_factory, [slip(1), slip(2, customer_name=name)])
        for name in ("Zaki", "Adel")
    )
    queries.dim_customer(spark, stable_keys_dir, warehouse)
    with pytest.raises(ValueError, match="dim_customer would be numbered differently"):
        queries.dim_customer(spark, changed_keys_dir, warehouse)
    assert sorted(
        row.customer_name for row in spark.table(tables.DIM_CUSTOMER).collect()
    ) == ["Amal", "Zaki"]


def test_daily_fact_is_not_published_with_conflicting_dimension_keys(
    spark, warehouse, tmp_path_factory
):
    shift_rows = [slip(1, cash=1000), slip(2, balance=200, cash=800)]
    queries.dim_branch(
        spark,
        create_data_dir(tmp_path_factory, [*shift_rows, slip(3, branch_name="Abbey")]),
        warehouse,
    )
    with pytest.raises(ValueError, match="dim_branch"):
        queries.fact_branch_daily_profit(
            spark, create_data_dir(tmp_path_factory, shift_rows), warehouse
        )


def test_ranking_is_deterministic_for_rows_tied_on_id_and_amounts(spark):
    rows = [
        slip(1, cash=5),
        slip(1, cash=7),
        slip(1, cash=5, customer_name="Badr"),
        slip(1, branch_name="Abbey"),
    ]
    ledgers = (
        repair_ledger(standardize(history(spark, ordering)), ids_may_clash=True)
        for ordering in (rows, rows[::-1])
    )
    assert len({frozenset(ledger.collect()) for ledger in ledgers}) == 1


def test_consolidation_records_lineage_and_withheld_shift_reasons(spark, warehouse):
    opening = slip(1, cash=1000)
    closing = slip(2, balance=200, cash=800)
    invalid = slip(3, balance=300, customer_phone_number="?", branch_name="Abbey")
    sources = {
        "old": [opening, opening],
        "new": [opening | {"source_file": "again.csv"}, closing, invalid],
    }
    consolidate(
        warehouse, {name: history(spark, rows) for name, rows in sources.items()}
    )

    lineage_df = (
        warehouse.read(tables.COMPANY_LEDGER)
        .filter("transaction_id = 1")
        .select("old_rows", "new_file")
    )
    assert lineage_df.collect() == [(2, "again.csv")]
    assert warehouse.read(tables.COMPANY_SHIFTS).select(
        "old_rows", "new_rows", "transactions"
    ).collect() == [(2, 2, 2)]
    (withheld,) = warehouse.read(tables.WITHHELD_SHIFTS).collect()
    assert withheld.broken_rules.endswith(
        "cash_start_not_null,shift_always_balanced,valid_phone"
    )
    assert not warehouse.release().tables.keys() & tables.GOLD
