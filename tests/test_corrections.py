import random
from dataclasses import replace
from datetime import datetime, timezone

import pytest

from tests.comparison import assert_dataframes_equal, assert_rows_equal
from tests.rows import (
    generate_edge_case_corrections,
    generate_edge_case_history,
    create_corrections_df,
    history,
    money,
    slip,
)
from tillbook.layers.books import Books
from tillbook.layers.silver import standardize
from tillbook.plans.corrections import HISTORY_COLUMNS, apply_corrections, stage_history
from tillbook.plans.customer_keys import merge_customer_load
from tillbook.plans.live_ledger import read_live_ledger
from tillbook.plans.restatement import open_books, restate
from tillbook.schema import BALANCE
from tillbook.sources.partitions import Layout
from tillbook.sources.warehouse import Warehouse
from tillbook.table_names import (
    LIVE_CUSTOMERS,
    LIVE_HISTORY,
    LIVE_LEDGER,
    LIVE_SHIFTS,
    LIVE_TRANSACTION_FACT,
)

LAYOUT = Layout(partitions=4, ids_per_partition=30, days_per_partition=200)
MIN_TIMESTAMP = datetime.min.replace(tzinfo=timezone.utc)


def make_correction(
    correction_id: int, row: dict, day: int | None = 1, is_deletion: bool = False
) -> dict:
    corrected_at = day and datetime(2026, 1, day, tzinfo=timezone.utc)
    return {
        "correction_id": correction_id,
        "corrected_at": corrected_at,
        "is_deletion": is_deletion,
        **row,
    }


def assert_matches_full_rebuild(warehouse) -> None:
    rebuilt = Books(warehouse.read(LIVE_HISTORY).drop("correction_id"))
    assert_dataframes_equal(read_live_ledger(warehouse), rebuilt.ledger)
    assert_dataframes_equal(warehouse.read(LIVE_SHIFTS), rebuilt.shifts)


def test_stale_corrections_do_not_override_newer_updates_or_deletes(spark, warehouse):
    warehouse.publish(
        stage_history(warehouse, history(spark, [slip(1), slip(2), slip(2)]), LAYOUT)
    )
    newer = [
        make_correction(1, slip(1), day=5, is_deletion=True),
        make_correction(2, slip(2, amount=None), day=5),
    ]
    older = [
        make_correction(3, slip(1), day=4),
        make_correction(4, slip(2, amount=7), day=None),
    ]
    assert [
        apply_corrections(warehouse, create_corrections_df(spark, batch))
        for batch in (newer, older, newer)
    ] == [2, 0, 0]
    assert warehouse.read(LIVE_HISTORY).select(
        "transaction_id", "amount", "correction_id"
    ).collect() == [(2, None, 2)]


def test_out_of_order_batches_match_full_rebuild(spark, warehouse):
    original = generate_edge_case_history(seed=5, size=80)
    corrections = generate_edge_case_corrections(seed=5, size=70, ids=range(-20, 60))
    open_books(warehouse, history(spark, original), LAYOUT)
    shuffled = random.Random(5).sample(corrections, len(corrections))
    for batch in (shuffled[:45], shuffled[35:]):
        restate(warehouse, create_corrections_df(spark, batch))

    latest_by_id = {row["transaction_id"]: row for row in original}
    sorted_corrections = sorted(
        corrections,
        key=lambda row: (row["corrected_at"] or MIN_TIMESTAMP, row["correction_id"]),
    )
    for correction in sorted_corrections:
        latest_by_id[correction["transaction_id"]] = correction
    expected_rows = (
        row
        for txn_id, row in latest_by_id.items()
        if txn_id is not None and not row.get("is_deletion")
    )
    columns = [*HISTORY_COLUMNS, "correction_id"]
    assert_rows_equal(
        warehouse.read(LIVE_HISTORY).collect(),
        ([row.get(column) for column in columns] for row in expected_rows),
    )
    assert_matches_full_rebuild(warehouse)


def test_running_balance_is_correct_after_deleting_latest_wallet_rows(spark, warehouse):
    other_wallet = {"myphone": "01200000002", "timestamp_text": "2024-03-02 09:00:00"}
    original = [
        slip(1),
        slip(2, balance=None),
        slip(3, balance=900),
        slip(4, **other_wallet),
    ]
    open_books(warehouse, history(spark, original), LAYOUT)
    restatement = restate(
        warehouse,
        create_corrections_df(
            spark, [make_correction(n, slip(n), is_deletion=True) for n in (3, 4)]
        ),
    )
    shift_changes_df = restatement.shift_changes().select(
        "change_type", "profit_change"
    )
    assert sorted(shift_changes_df.collect()) == [("changed", -5), ("removed", -5)]

    inserts = [
        make_correction(5, slip(5, amount=None, balance=260)),
        make_correction(6, slip(6, "send", balance=None, **other_wallet)),
    ]
    txn_changes_df = restate(
        warehouse, create_corrections_df(spark, inserts)
    ).transaction_changes()
    assert sorted(txn_changes_df.select("new_before", "new_amount").collect()) == [
        (200, 60),
        (100_000, 100),
    ]
    assert_matches_full_rebuild(warehouse)


def apply_and_get_rewritten_rows(warehouse, corrections: list[dict]):
    """Apply corrections; return the restatement and each (wallet, transaction ID) in the replaced ledger partitions."""
    previous_table = warehouse.table(LIVE_LEDGER)
    restatement = restate(
        warehouse, create_corrections_df(warehouse.spark, corrections)
    )
    replaced = replace(
        previous_table,
        folders=sorted(
            set(previous_table.folders) - set(warehouse.table(LIVE_LEDGER).folders)
        ),
    )
    return (
        restatement,
        warehouse.open(replaced).select("myphone", "transaction_id").collect(),
    )


def test_correction_rewrites_only_affected_partitions(spark):
    warehouse = Warehouse.temporary(spark)
    wallets = [f"0100000000{i}" for i in range(8)]
    rows = {
        txn_id: slip(
            txn_id, amount=None, balance=txn_id, myphone=wallets[txn_id // 2 % 8]
        )
        | {"timestamp_text": f"2024-03-{txn_id // 16 + 1:02} 09:00:00"}
        for txn_id in range(0, 320, 2)
    }
    layout = Layout(partitions=16, ids_per_partition=20)
    open_books(warehouse, history(spark, rows.values()), layout)
    bucket_by_wallet = dict(
        history(spark, rows.values())
        .selectExpr("myphone", layout.by_wallet())
        .collect()
    )
    bucket_wallets = {
        wallet
        for wallet in wallets
        if bucket_by_wallet[wallet] == bucket_by_wallet[wallets[0]]
    }

    restatement, rewritten = apply_and_get_rewritten_rows(
        warehouse, [make_correction(1, rows[64] | {BALANCE: money(70)})]
    )
    assert sorted(
        row.transaction_id for row in restatement.ledger.revised.collect()
    ) == [64, 80, 96]
    assert sorted(shift.date.day for shift in restatement.shifts.after.collect()) == [
        5,
        6,
    ]
    assert {wallet for wallet, _ in rewritten} == bucket_wallets < set(wallets)
    assert {txn_id // 80 for _, txn_id in rewritten} == {0, 1}

    restatement, rewritten = apply_and_get_rewritten_rows(
        warehouse, [make_correction(2, rows[160] | {"transaction_id": 161})]
    )
    assert {wallet for wallet, _ in rewritten} == bucket_wallets and {
        txn_id // 80 for _, txn_id in rewritten
    } == {2, 3}
    assert [shift.date.day for shift in restatement.shifts.after.collect()] == [11]

    restate(
        warehouse,
        create_corrections_df(
            spark, [make_correction(3, rows[304] | {BALANCE: money(999)})]
        ),
    )
    assert (
        apply_and_get_rewritten_rows(
            warehouse, [make_correction(4, rows[304] | {"transaction_id": 400})]
        )[1]
        == []
    )
    assert_matches_full_rebuild(warehouse)


def test_star_schema_surrogate_keys_are_stable_and_never_reused(spark):
    warehouse = Warehouse.temporary(spark)
    open_books(
        warehouse,
        history(spark, [slip(1), slip(2, customer_name="Zaki")]),
        LAYOUT,
        with_star=True,
    )
    restate(
        warehouse,
        create_corrections_df(spark, [make_correction(1, slip(2), is_deletion=True)]),
    )
    new_branch_df = create_corrections_df(
        spark, [make_correction(2, slip(3, branch_name="Abbey", myphone="01200000002"))]
    )
    restate(warehouse, new_branch_df)
    fact_df = warehouse.read(LIVE_TRANSACTION_FACT).select(
        "transaction_id", "customer_key", "wallet_key"
    )
    assert sorted(fact_df.collect()) == [(1, 1, 1), (1, 3, 1), (3, 1, 2), (3, 3, 2)]
    release = warehouse.release()
    assert (
        restate(warehouse, new_branch_df).shift_changes().isEmpty()
        and warehouse.release() == release
    )


def test_open_books_raises_if_already_initialized(spark, warehouse):
    open_books(warehouse, history(spark, [slip(1)]), LAYOUT)
    with pytest.raises(ValueError, match="already holds live books"):
        open_books(warehouse, history(spark, [slip(2)]), LAYOUT)


def test_published_customer_keys_are_stable_when_new_customers_sort_earlier(
    spark, warehouse
):
    loads = {1: ["Mona", "Zaki"], 2: ["Zaki", "Badr", None], 3: [None, "Amal"]}
    for load_no in (1, 2, 2, 3, 1):
        load_df = history(
            spark, [slip(1, customer_name=name) for name in loads[load_no]]
        )
        merge_customer_load(warehouse, standardize(load_df), load_no)
    customers_df = warehouse.read(LIVE_CUSTOMERS).select(
        "customer_key", "customer_name", "transactions", "change_type"
    )
    assert sorted(customers_df.collect()) == [
        (1, "Mona", 1, "unchanged"),
        (2, "Zaki", 2, "unchanged"),
        (3, None, 2, "updated"),
        (4, "Badr", 1, "unchanged"),
        (5, "Amal", 1, "added"),
    ]
