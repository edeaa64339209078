"""End-to-end refresh tests on eight synthetic transactions with hand-computed expected results."""

from pathlib import Path

import pytest

from tests.comparison import assert_dataframes_equal
from tests.rows import money
from tillbook import table_names as tables
from tillbook.analytics.branches import rank_branches_by_year
from tillbook.audits.inputs import EXPECTED_HEADER
from tillbook.cli import main
from tillbook.layers.books import Books
from tillbook.operators.expectations import GateError
from tillbook.plans.refresh import (
    Refresh,
    current_tables,
    refresh_from_landing,
    refresh_report,
)
from tillbook.schema import BALANCE
from tillbook.sources.exports import read_exports
from tillbook.sources.warehouse import Warehouse

BRONZE_AND_SILVER_TABLES = [tables.BRONZE, tables.STANDARDIZED, tables.LEDGER]
FIRST_DAY_CSV = """\
1,receive,500.00,+201011111111,Amal,500.00,2024-03-01 09:00:00,-5.00,01000000001,Harbor,1000000.00,false
2,send,1000.01,201222222222,Badr,,01/03/2024 10:00:00,5.00,01200000002,Harbor,,false
3,external,,1011111111,Amal,-96999.99,2024-03-01 11:00:00,7.00,01200000002,Harbor,,false
4,receive,189500.00,01222222222,Badr,,2024-03-01 12:00:00,0.00,01000000001,Harbor,1001000.01,true
5,external,250.00,01533333333,Dina,99750.00,2024-03-01 13:00:00,0.00,01000000003,Market,500000.00,false
6,receive,,01533333333,Dina,500.01,01/03/2024 14:00:00,5.00,01100000004,Market,499499.99,false
"""
SECOND_DAY_CSV = """\
7,receive,3000.00,01011111111,Amal,3000.00,02/03/2024 09:00:00,30.00,01000000001,Harbor,1001000.01,false
8,send,49.99,01222222222,Badr,2950.01,2024-03-02 10:00:00,5.00,01000000001,Harbor,998050.00,false
"""


def land(landing_dir: Path, second_day_csv: str = SECOND_DAY_CSV) -> str:
    (landing_dir / "2024/03").mkdir(parents=True)
    for day, lines in (("2024-03-01", FIRST_DAY_CSV), ("2024-03-02", second_day_csv)):
        (landing_dir / f"2024/03/{day}.csv").write_text(f"{EXPECTED_HEADER}\n{lines}")
    return str(landing_dir)


def read_sorted_rows(
    warehouse: Warehouse, table_name: str, *columns: str
) -> list[tuple]:
    return sorted(map(tuple, warehouse.read(table_name).select(*columns).collect()))


def to_money_rows(*rows: tuple) -> list[tuple]:
    return [tuple(map(money, row)) for row in rows]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Warehouse:
    base_dir = tmp_path_factory.mktemp("loaded")
    assert (
        main(
            [
                "refresh",
                "--landing",
                land(base_dir / "landing"),
                "--warehouse",
                str(base_dir / "warehouse"),
            ]
        )
        == 0
    )
    return Warehouse(spark, str(base_dir / "warehouse"))


def test_ledger_is_repaired_and_preserves_lineage(loaded):
    columns = (
        "transaction_id",
        "ranked",
        "total_before",
        "amount",
        BALANCE,
        "commission",
        "day",
    )
    assert read_sorted_rows(loaded, tables.LEDGER, *columns) == to_money_rows(
        (1, 1, 0, 500, 500, 5, 1),
        (2, 1, 100_000, "1000.01", "98999.99", 10, 1),
        (3, 2, "98999.99", 2000, "96999.99", 0, 1),
        (4, 2, 500, 189_500, 190_000, 1895, 1),
        (5, 1, 100_000, 250, 99_750, 0, 1),
        (6, 1, 0, "500.01", "500.01", 10, 1),
        (7, 3, 0, 3000, 3000, 30, 2),
        (8, 4, 3000, "49.99", "2950.01", 5, 2),
    )
    assert {"source_file", "file_date", "ingestion_timestamp"} < set(
        loaded.read(tables.LEDGER).columns
    )


def test_dimension_surrogate_keys_are_assigned_before_filtering(loaded):
    assert read_sorted_rows(loaded, tables.DIM_BRANCH, "*") == [
        (1, "Harbor"),
        (2, "Market"),
    ]
    assert read_sorted_rows(loaded, tables.DIM_TRANSACTION_TYPE, "*") == [
        (1, "external"),
        (2, "receive"),
        (3, "send"),
    ]
    dates = read_sorted_rows(
        loaded,
        tables.DIM_DATE,
        "date_key",
        "month_name",
        "quarter",
        "day_of_week",
        "day_of_week_name",
    )
    assert dates == [(1, "March", 1, 6, "Friday"), (2, "March", 1, 7, "Saturday")]
    wallets = [
        (1, "01000000001", "010", 1),
        (2, "01000000003", "010", 2),
        (4, "01200000002", "012", 1),
    ]
    assert read_sorted_rows(loaded, tables.DIM_WALLET, "*") == wallets
    customers = read_sorted_rows(
        loaded, tables.DIM_CUSTOMER, "customer_key", "customer_name", "branch_key"
    )
    assert customers == [(1, "Amal", 1), (2, "Badr", 1), (3, "Dina", 2)]


def test_fact_tables_contain_expected_rows(loaded):
    keys = (
        "transaction_id",
        "customer_key",
        "wallet_key",
        "date_key",
        "transaction_type_key",
    )
    assert read_sorted_rows(loaded, tables.TRANSACTION_FACT, *keys) == [
        (1, 1, 1, 1, 2),
        (2, 2, 4, 1, 3),
        (3, 1, 4, 1, 1),
        (4, 2, 1, 1, 2),
        (5, 3, 2, 1, 1),
        (7, 1, 1, 2, 2),
        (8, 2, 1, 2, 3),
    ]
    assert [
        row[:8] for row in read_sorted_rows(loaded, tables.DAILY_FACT, "*")
    ] == to_money_rows(
        (1, 1, 100_000, 1_000_000, "96999.99", "1001000.01", 2000, 1910),
        (1, 2, 0, "1001000.01", "2950.01", 998_050, 0, 35),
        (2, 1, 100_000, 500_000, "100250.01", "499499.99", 250, 10),
    )


def test_reports_read_stored_tables(loaded):
    books = Books.of_warehouse(loaded)
    assert all(
        "fact_branch_daily_profit" in file for file in books.dated_shifts.inputFiles()
    )
    assert_dataframes_equal(
        rank_branches_by_year(books.dated_shifts),
        rank_branches_by_year(Books(books.raw).dated_shifts),
    )


def test_quality_gate_failure_stops_refresh_and_skips_downstream_tables(
    spark, warehouse, tmp_path
):
    refresh_from_landing(spark, land(tmp_path / "sound"), warehouse.folder.location)
    cases = (
        (
            "01222222222",
            "01322222222",
            tables.STANDARDIZED,
            "valid_phone",
            [tables.BRONZE],
        ),
        (
            "2950.01",
            "3000.01",
            tables.LEDGER,
            "send_balance",
            [tables.BRONZE, tables.STANDARDIZED],
        ),
        (
            "998050.00",
            "998050.01",
            tables.DAILY_FACT,
            "shift_always_balanced",
            BRONZE_AND_SILVER_TABLES,
        ),
    )
    for valid_value, invalid_value, table, rule, rebuilt in cases:
        before = warehouse.release().tables
        landing_dir = land(
            tmp_path / rule, SECOND_DAY_CSV.replace(valid_value, invalid_value)
        )
        with pytest.raises(GateError) as exc_info:
            refresh_from_landing(spark, landing_dir, warehouse.folder.location)
        assert (exc_info.value.table, exc_info.value.failures) == (table, {rule: 1})
        assert [
            name
            for name, version in warehouse.release().tables.items()
            if version != before[name]
        ] == rebuilt

    report = {
        row.table_name: row
        for row in refresh_report(warehouse, exc_info.value).collect()
    }
    assert report["fact_branch_daily_profit"][1:] == (
        "failed",
        3,
        None,
        "shift_always_balanced",
        None,
    )
    assert report["dim_branch"][1:] == ("skipped", 2, None, "", None)


def test_resume_reuses_completed_tables(spark, warehouse, tmp_path):
    def interrupt(table_name: str) -> None:
        if table_name == tables.DIM_WALLET:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        Refresh(warehouse, on_built=interrupt).load(
            read_exports(spark, land(tmp_path / "landing"))
        )
    assert list(warehouse.release().tables) == BRONZE_AND_SILVER_TABLES

    built_tables = []
    for _ in range(2):
        Refresh(
            Warehouse(spark, warehouse.folder.location), on_built=built_tables.append
        ).resume()
    assert sorted(built_tables) == [tables.DAILY_FACT, tables.TRANSACTION_FACT]
    assert len(current_tables(warehouse.release())) == 10
