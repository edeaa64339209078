import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.comparison import assert_dataframes_equal, assert_rows_equal
from tests.rows import generate_edge_case_backlog, backlog, history, money, slip
from tillbook.layers.books import Books
from tillbook.operators.cuts import ROWS_PER_SLICE_SETTING
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.schema import BALANCE

BALANCE_DELTAS = st.integers(-60_000, 90_000)
CORRUPTION_TYPES = st.sampled_from(["none", "amount", "balance", "sign"])


def collect_repaired_rows(spark, rows, policy=DEFAULT_POLICY) -> list[tuple]:
    """Return the opening balance, amount and closing balance of each repaired row, ordered by transaction ID."""
    ledger_df = Books(history(spark, rows), policy).ledger
    return (
        ledger_df.orderBy("transaction_id")
        .select("total_before", "amount", BALANCE)
        .collect()
    )


def test_initial_opening_balance_depends_on_transaction_type(spark):
    transaction_types = ["send", "external", "receive", "refund", None]
    rows = [
        slip(i, transaction_type, 10, None, myphone=str(i))
        for i, transaction_type in enumerate(transaction_types)
    ]
    assert collect_repaired_rows(spark, rows) == [(100_000, 10, 99_990)] * 2 + [
        (0, 10, 10),
        (0, 10, None),
        (0, 10, None),
    ]


def test_only_receive_reaching_cashout_threshold_resets_balance(spark):
    balances = [
        ("receive", "189999.99"),
        ("receive", 190_000),
        ("send", 195_000),
        ("send", 1),
    ]
    rows = [
        slip(i, transaction_type, balance=balance)
        for i, (transaction_type, balance) in enumerate(balances)
    ]
    assert [opening for opening, _, _ in collect_repaired_rows(spark, rows)] == [
        0,
        money("189999.99"),
        0,
        195_000,
    ]


def test_only_first_of_two_consecutive_null_balances_is_filled(spark):
    rows = [
        slip(i, balance=balance) for i, balance in enumerate([100, None, None, 400])
    ]
    assert collect_repaired_rows(spark, rows) == [
        (0, 100, 100),
        (100, 100, 200),
        (200, 100, None),
        (None, 100, 400),
    ]


def test_policy_sets_opening_balance_and_cashout_threshold(spark):
    policy = Policy(first_opening_outgoing=50, cashout_threshold=100)
    rows = [
        slip(1, "send", 10, None),
        slip(2, "receive", None, 100),
        slip(3, "receive", 5, None),
    ]
    assert collect_repaired_rows(spark, rows, policy) == [
        (50, 10, 40),
        (40, 60, 100),
        (0, 5, 5),
    ]


def test_balance_stays_null_on_decimal_overflow(spark):
    max_amount = money("9999999999999999.99")
    assert collect_repaired_rows(
        spark, [slip(1, "receive", 1, 1), slip(2, "receive", max_amount, None)]
    )[1] == (1, max_amount, None)


@pytest.mark.parametrize("rows_per_slice", [2, 100_000])
def test_repair_matches_brute_force(spark, configure, rows_per_slice):
    configure(ROWS_PER_SLICE_SETTING, rows_per_slice)
    entries = generate_edge_case_backlog(seed=rows_per_slice, size=500)
    ledger_df = Books(backlog(spark, entries)).ledger.select(
        brute_force.REPAIR_COLUMNS[:-1]
    )
    assert_rows_equal(
        ledger_df.collect(),
        (
            row[:-1]
            for row in brute_force.compute_expected_repairs(
                entries, fill_whole_runs=False
            )
        ),
    )


def test_repair_of_conflicting_ids_is_independent_of_input_order(spark):
    rows = [
        slip(1, amount=amount, balance=balance)
        for amount, balance in ((5, None), (None, 70), (9, 20), (1, None))
    ]
    assert_dataframes_equal(
        Books(history(spark, rows)).ledger,
        Books(history(spark, rows[::-1]).repartition(3)).ledger,
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(BALANCE_DELTAS, CORRUPTION_TYPES), max_size=40))
def test_isolated_corruption_is_repaired(spark, steps):
    expected = []
    rows = []
    opening_balance = 0
    previous_corruption = None
    for i, (delta, corruption) in enumerate(steps):
        transaction_type, amount = (
            ("send", -delta)
            if -opening_balance <= delta < 0
            else ("receive", abs(delta))
        )
        balance = (
            opening_balance + amount
            if transaction_type == "receive"
            else opening_balance - amount
        )
        expected.append((opening_balance, amount, balance))
        corruption = (
            "none" if corruption == previous_corruption == "balance" else corruption
        )
        recorded_balance = {"balance": None, "sign": -balance}.get(corruption, balance)
        rows.append(
            slip(
                i,
                transaction_type,
                None if corruption == "amount" else amount,
                recorded_balance,
            )
        )
        opening_balance = 0 if balance >= 190_000 else balance
        previous_corruption = corruption
    assert collect_repaired_rows(spark, rows) == expected
