"""Tests for the recovery jobs, using synthetic and deliberately corrupted rows."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparison import assert_rows_equal
from tests.rows import generate_edge_case_backlog, backlog, money, add_row_numbers, slip
from tests.shift_trials import CHANGED_COLUMNS, BruteForceShiftSolver
from tillbook.functions.money import signed_amount
from tillbook.layers.books import Books
from tillbook.operators.cuts import ROWS_PER_SLICE_SETTING
from tillbook.recovery import queries, shift_search
from tillbook.recovery.balance_runs import fill_balance_runs
from tillbook.recovery.customer_matching import match_customers
from tillbook.recovery.shift_fixes import propose_fixes
from tillbook.recovery.stray_slips import place_unmatched_slips, apply_placements
from tillbook.schema import BALANCE, PHONE
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_backlog


def read_sample_entries(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/paper_entries.parquet").to_pylist()


def generate_balanced_entries(
    days: int, rows_per_day: int, seed: int = 0
) -> list[dict]:
    """Generate entries for one branch and three wallets, with consistent running balances and balanced shifts."""
    rng = random.Random(seed)
    till_cash = 1_000_000
    rows = []
    balances = dict.fromkeys(["01000000001", "01200000002", "01000000003"], 0)
    for day in range(days):
        for position in range(rows_per_day):
            wallet = rng.choice([*balances])
            amount = rng.randrange(100, 3000)
            cash_before = till_cash
            txn_type = (
                rng.choice(["receive", "send", "external"])
                if balances[wallet] > amount
                else "receive"
            )
            balances[wallet] += brute_force.SIGN_BY_TYPE[txn_type] * amount
            till_cash += {"receive": -amount, "send": amount, "external": 0}[txn_type]
            cash = {0: cash_before, rows_per_day - 1: till_cash}.get(position)
            timestamp = datetime(2024, 3, 1, 9) + timedelta(days=day, minutes=position)
            fields = {
                "myphone": wallet,
                "timestamp_text": str(timestamp),
                "source_file": f"day_{timestamp.date()}.csv",
            }
            rows.append(
                slip(len(rows) + 1, txn_type, amount, balances[wallet], cash, **fields)
            )
    return add_row_numbers(rows, "entry_id")


@pytest.mark.parametrize("rows_per_slice", [40, 100_000])
def test_balance_fill_matches_brute_force_with_many_cashouts(
    spark, configure, rows_per_slice
):
    configure(ROWS_PER_SLICE_SETTING, rows_per_slice)
    rng = random.Random(rows_per_slice)
    txn_types = ["receive", "receive", "receive", "send"]
    amounts = [0, 10_000, 95_000, 95_000, 190_000, 400_000, -20_000]
    long_run = [
        slip(
            txn_id,
            rng.choice(txn_types),
            rng.choice(amounts),
            None,
            myphone="run",
            entry_id=-txn_id,
        )
        for txn_id in range(400)
    ]
    entries = generate_edge_case_backlog(seed=rows_per_slice, size=400) + long_run
    filled_df = fill_balance_runs(Books(backlog(spark, entries)).standardized)
    assert filled_df.columns == brute_force.REPAIR_COLUMNS
    assert_rows_equal(
        filled_df.collect(),
        brute_force.compute_expected_repairs(entries, fill_whole_runs=True),
    )


def test_balance_fill_matches_brute_force_on_sample_backlog(spark, medium_data):
    expected = brute_force.compute_expected_repairs(
        read_sample_entries(medium_data), fill_whole_runs=True
    )
    assert_rows_equal(
        queries.repair_balance_runs(spark, medium_data).collect(), expected
    )


def test_unmatched_slips_are_placed_between_original_neighbours(spark):
    ground_truth = generate_balanced_entries(days=10, rows_per_day=40)
    corruptions = [
        ("id_lost", lambda row: {"transaction_id": None}),
        ("id_lost", lambda row: {"transaction_id": None, BALANCE: None}),
        (
            "id_lost",
            lambda row: {
                "transaction_id": None,
                "myphone": None,
                "timestamp_text": None,
            },
        ),
        ("wallet_lost", lambda row: {"myphone": None, "amount": None}),
        ("id_mistyped", lambda row: {"transaction_id": row["transaction_id"] + 9_000}),
        ("id_mistyped", lambda row: {"transaction_id": row["transaction_id"] - 100}),
        ("wallet_mistyped", lambda row: {"myphone": "+2" + row["myphone"]}),
        ("wallet_mistyped", lambda row: {"myphone": "01099999999"}),
    ]
    entries = [dict(row) for row in ground_truth]
    expected = []
    for index, (problem, corrupt) in zip(range(30, 400, 45), corruptions, strict=False):
        row = ground_truth[index]
        entries[index].update(corrupt(row))
        entry_ids = [
            other["entry_id"]
            for other in ground_truth
            if other["myphone"] == row["myphone"]
        ]
        position = entry_ids.index(row["entry_id"])
        expected.append(
            (
                row["entry_id"],
                problem,
                row["myphone"],
                entry_ids[position - 1],
                entry_ids[position + 1],
            )
        )
    entries.append({**ground_truth[5], "entry_id": 900})
    entries.append(slip(None, amount=1, balance=7, myphone=None, entry_id=901))

    placements = place_unmatched_slips(backlog(spark, entries))
    actual = placements.select(
        "entry_id", "problem", "placed_wallet", "after_entry_id", "before_entry_id"
    ).collect()
    assert_rows_equal(actual, [*expected, (901, "id_lost", None, None, None)])


def test_placements_fix_sample_balance_mismatches_without_adding_any(
    spark, medium_data
):
    raw = read_backlog(spark, medium_data)
    repaired = apply_placements(
        raw, materialize(queries.rebuild_broken_sequences(spark, medium_data))
    )

    def find_balance_mismatches(entries_df) -> set:
        delta = signed_amount(F.col("transaction_type"), F.col("amount"))
        mismatches = Books(entries_df).ledger.filter(
            F.col("total_before") + delta != F.col(BALANCE)
        )
        return set(mismatches.select("entry_id").collect())

    assert find_balance_mismatches(repaired) < find_balance_mismatches(raw)


def test_consecutive_and_undated_unmatched_slips_are_placed_in_order(spark):
    ground_truth = generate_balanced_entries(days=15, rows_per_day=40, seed=3)
    entries = {row["entry_id"]: dict(row) for row in ground_truth}
    entry_ids = [
        row["entry_id"] for row in ground_truth if row["myphone"] == "01000000001"
    ]
    corruptions = [
        {"transaction_id": None},
        {"transaction_id": None, "timestamp_text": None},
        {"myphone": None},
    ]
    expected, start = [], 2
    for run_index, length in enumerate([1, 1, *range(2, 11), 6]):
        for position in range(start, start + length):
            entries[entry_ids[position]].update(
                corruptions[(position if run_index == 11 else run_index) % 3]
            )
            expected.append(
                (
                    entry_ids[position],
                    "01000000001",
                    entry_ids[position - 1],
                    entry_ids[position + 1],
                )
            )
        start += length + 1 + run_index % 2
    # Add near matches: later gaps in another wallet that share one balance or the amount with the first undated slip.
    undated = ground_truth[entry_ids[4] - 1]
    balance_after = undated[BALANCE]
    delta = brute_force.SIGN_BY_TYPE[undated["transaction_type"]] * undated["amount"]
    for entry_id, balance in enumerate(
        [balance_after - delta, 777_777, balance_after, 90_000, 90_000 + delta], 1000
    ):
        fields = {
            "myphone": "01200000009",
            "timestamp_text": "2024-04-01 09:00:00",
            "entry_id": entry_id,
        }
        entries[entry_id] = slip(entry_id, "send", 0, balance, **fields)

    raw = backlog(spark, entries.values())
    placements = materialize(place_unmatched_slips(raw).filter("entry_id < 1000"))
    actual = placements.select(
        "entry_id", "placed_wallet", "after_entry_id", "before_entry_id"
    )
    assert_rows_equal(actual.collect(), expected)
    repaired = (
        apply_placements(raw, placements)
        .filter("myphone = '01000000001'")
        .orderBy("transaction_id", F.desc("entry_id"))
    )
    assert [row.entry_id for row in repaired.collect()] == entry_ids


def test_proposed_fixes_match_injected_errors(spark):
    entries = generate_balanced_entries(days=14, rows_per_day=12)
    entries_by_day = [
        entries[start : start + 12] for start in range(0, len(entries), 12)
    ]
    expected = []

    def inject_error(
        row: dict, column: str, bad_value: object, is_supported: bool = True
    ) -> None:
        expected.append((row["entry_id"], is_supported, row[column]))
        row[column] = bad_value

    transfer = next(
        row for row in entries_by_day[5] if row["transaction_type"] == "external"
    )
    inject_error(entries_by_day[1][0], "cash_balance", money(5))
    inject_error(entries_by_day[3][-1], "cash_balance", None)
    inject_error(transfer, "amount", transfer["amount"] * 10)
    inject_error(entries_by_day[9][-1], "is_cashout_row", True)
    inject_error(entries_by_day[9][0], "cash_balance", money(5))
    inject_error(entries_by_day[13][-1], "cash_balance", money(5), is_supported=False)

    fixes = propose_fixes(Books(backlog(spark, entries)).ledger).collect()
    actual = [
        (
            fix.entry_id,
            fix.is_supported,
            *(value for value in fix[-4:] if value is not None),
        )
        for fix in fixes
    ]
    assert sorted(actual) == sorted(expected)


@pytest.fixture(params=["in_tasks", "by_joins"])
def either_search(request, monkeypatch) -> None:
    """Run a test with both search strategies. A zero partial-sum limit makes every shift too large for one task."""
    if request.param == "by_joins":
        monkeypatch.setattr(shift_search, "MAX_PARTIAL_SUMS", 0)


def test_finds_three_fixes_among_hundreds_of_candidates(spark, either_search):
    rng = random.Random(1)
    entries = generate_balanced_entries(days=1, rows_per_day=900)
    transfers = [row for row in entries if row["transaction_type"] == "external"]
    errors = [money(rng.randrange(10**12) / 100) for _ in transfers]
    for row, error in zip(transfers, errors):
        row["amount"] += error
    entries[0]["cash_balance"] += sum(errors[3:])
    fixes = propose_fixes(Books(backlog(spark, entries)).ledger).collect()
    assert len(transfers) > 200 and [fix.entry_id for fix in fixes] == [
        row["entry_id"] for row in transfers[:3]
    ]


def heavily_spoiled_books() -> list[dict]:
    """Generate shifts with up to a dozen candidate errors each, including legitimate overnight till top-ups."""
    rng = random.Random(2)
    entries = generate_balanced_entries(days=28, rows_per_day=24, seed=2)
    for index, row in enumerate(entries):
        if row["cash_balance"] is not None:
            row["cash_balance"] = (
                None if rng.random() < 0.1 else row["cash_balance"] + index // 48 * 5000
            )
        if row["transaction_type"] == "external" and rng.random() < 0.7:
            row["amount"] += rng.choice([-100, 100, 200, 300, 777])
        row["is_cashout_row"] = rng.random() < 0.2
        if rng.random() < 0.06:
            row["timestamp_text"] = rng.choice(
                [None, "2024-03-05 09:00:00", "2023-01-01 09:00:00"]
            )
    return entries


@pytest.mark.parametrize("source", ["sample", "awkward", "spoiled"])
def test_fixes_balance_each_shift_with_minimal_changes(
    spark, medium_data, source, either_search
):
    sources = {
        "sample": lambda: read_sample_entries(medium_data),
        "awkward": lambda: generate_edge_case_backlog(seed=4, size=1500),
        "spoiled": heavily_spoiled_books,
    }
    ledger = Books(backlog(spark, sources[source]())).ledger
    solver = BruteForceShiftSolver([row.asDict() for row in ledger.collect()])
    fixes_by_shift = defaultdict(list)
    for fix in propose_fixes(ledger).orderBy("change_no").collect():
        fixes_by_shift[fix.branch_name, fix.date].append(fix)

    assert fixes_by_shift.keys() == solver.unbalanced()
    for shift, fixes in fixes_by_shift.items():
        if (min_changes := solver.fewest(shift)) is None:
            assert [fix[2:] for fix in fixes] == [(0, *[None] * 7)]
            continue
        cells = (
            (fix.entry_id, *cell)
            for fix in fixes
            for cell in zip(CHANGED_COLUMNS, fix[-4:])
        )
        changes = [cell for cell in cells if cell[2] is not None]
        assert [fix.change_no for fix in fixes] == list(range(1, len(changes) + 1))
        assert [fix.is_supported for fix in fixes] == [
            change in solver.supported(shift) for change in changes
        ]
        assert solver.is_settled(shift, changes) and all(
            fix.new_cash is None or fix.new_cash >= 0 for fix in fixes
        )
        assert {(fix.arithmetic_changes, len(fixes)) for fix in fixes} == {min_changes}


def get_person_ids(spark, entries: list[dict]) -> dict[tuple, int]:
    records = match_customers(
        Books(backlog(spark, entries)).standardized
    ).records.collect()
    return {(row[PHONE], row.customer_name): row.person_id for row in records}


def test_matches_name_variants_but_not_distinct_phones_with_shared_prefix(spark):
    expected = {
        ("01011112222", "Mohamed Hassan"): 1,
        ("01011112222", "Mohammed Hasan"): 1,
        ("01011112222", "Muhammad Hassan"): 1,
        ("01233334444", "Ahmed Saleh"): 2,
        ("01233339876", "Ahmed Farouk"): 3,
        ("0123333", "Ahmed"): 4,
    }
    actual = get_person_ids(
        spark,
        [
            slip(1, customer_phone_number=phone, customer_name=name)
            for phone, name in expected
        ],
    )
    assert brute_force.group_by_label(actual.items()) == brute_force.group_by_label(
        expected.items()
    )


def test_precision_and_recall_with_both_names_misspelled_and_branch_skew(spark):
    rng = random.Random(11)

    def generate_name() -> str:
        return "".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(3))

    def add_typo(text: str, alphabet: str) -> str:
        index = rng.randrange(3 if text.isdigit() else 0, len(text))
        return (
            text[:index]
            + rng.choice(["", rng.choice(alphabet), 2 * text[index]])
            + text[index + 1 :]
        )

    first_names = [generate_name() for _ in range(20)]
    surnames = [generate_name() for _ in range(60)]
    entries = []
    labels = {}
    for person_id in range(400):
        names, phone = [
            rng.choice(first_names),
            rng.choice(surnames),
        ], f"010{rng.randrange(10**8):08d}"
        records = [(phone, " ".join(names))]
        for number in (phone, add_typo(phone, "0123456789").zfill(len(phone))):
            records.append(
                (number, " ".join(add_typo(name, "bdklmnrstaeiou") for name in names))
            )
        labels |= dict.fromkeys(records, person_id)
        branch = "Head office" if person_id % 10 < 7 else str(person_id % 10)
        entries += [
            slip(
                1, customer_phone_number=number, customer_name=name, branch_name=branch
            )
            for number, name in records
        ]

    def get_matched_pairs(person_ids: dict) -> set:
        return {
            frozenset(pair)
            for group in brute_force.group_by_label(person_ids.items())
            for pair in combinations(group, 2)
        }

    actual = get_matched_pairs(get_person_ids(spark, entries))
    expected = get_matched_pairs(labels)
    assert len(actual & expected) >= 0.98 * len(actual) and len(
        actual & expected
    ) >= 0.97 * len(expected)


def test_matches_misspelled_records_without_merging_similar_customers(spark):
    rng = random.Random(7)

    def generate_name() -> str:
        return "".join(
            rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(3)
        ).title()

    first_names = [generate_name() for _ in range(25)]
    surnames = [generate_name() for _ in range(300)]
    entries, labels = [], {}
    for person_id, surname in enumerate(surnames):
        first_name = rng.choice(first_names)
        phone = f"010{rng.randrange(10**8):08d}"
        name = f"{first_name} {surname}"
        variants = [
            (phone, f" {name.upper()}"),
            (phone, f"{first_name[0]}. {surname}"),
            (phone, first_name),
            (phone, f"{first_name} {surname[:-2]}x"),
            (phone, None),
            (None, name),
            (phone[:8], name),
            (phone[:-2] + phone[-1] + phone[-2], name),
            (f"013{phone[3:]}", f"{surname} {first_name}"),
        ]
        records = dict.fromkeys([(phone, name), *rng.sample(variants, 2)], person_id)
        if person_id % 20 == 0:
            records[phone, f"Zuzu {surname}"] = f"relative of {person_id}"
        labels |= records
        for number, spelling in [(phone, name)] * 2 + [*records]:
            entries.append(
                slip(
                    1,
                    customer_phone_number=number,
                    customer_name=spelling,
                    branch_name=str(person_id % 6),
                )
            )

    matches = match_customers(Books(backlog(spark, entries)).standardized)
    actual = matches.records.collect()
    clusters = brute_force.group_by_label(
        ((row[PHONE], row.customer_name), row.person_id) for row in actual
    )
    assert clusters == brute_force.group_by_label(labels.items())
    assert all(
        labels[row.person_phone, row.person_name]
        == labels[row[PHONE], row.customer_name]
        for row in actual
    )
    precision = {rule.clue: rule.precision for rule in matches.clues}
    assert precision["first_name"] < 0.2 < 0.95 < precision["similar_phone+whole_name"]


def test_each_sample_backlog_record_maps_to_one_person(spark, small_data, warehouse):
    matched_df = queries.match_misspelled_customers(spark, small_data, warehouse)
    identifiable_df = Books.of_backlog(spark, small_data).standardized.dropna(
        how="all", subset=[PHONE, "customer_name"]
    )
    expected = identifiable_df.groupBy(PHONE, "customer_name").count()
    assert_rows_equal(
        matched_df.select(PHONE, "customer_name", "entries").collect(),
        expected.collect(),
    )
    assert warehouse.read("models.match_clues").count() > 0
