"""Row-by-row reference implementations of the repairs and graph search, used to verify the distributed versions."""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable
from decimal import Decimal

from tillbook.schema import BALANCE

SIGN_BY_TYPE = {"receive": 1, "send": -1, "external": -1}
FEE_STEP = {"receive": 500, "send": 1000}
REPAIR_COLUMNS = [
    "entry_id",
    "myphone",
    "ranked",
    "total_before",
    "amount",
    BALANCE,
    "commission",
    "fill_depth",
]


def compute_expected_repairs(
    entries: Iterable[dict], fill_whole_runs: bool
) -> list[tuple]:
    """Compute the ``REPAIR_COLUMNS`` values by processing each wallet's raw entries in order."""
    rows_by_wallet = defaultdict(list)
    for row in sorted(entries, key=_nulls_first_sort_key):
        rows_by_wallet[row["myphone"]].append(row)

    result = []
    for wallet, rows in rows_by_wallet.items():
        prev_balance = prev_recorded = Decimal(
            100_000 if SIGN_BY_TYPE.get(rows[0]["transaction_type"]) == -1 else 0
        )
        depth = 0
        for rank, row in enumerate(rows, 1):
            txn_type = row["transaction_type"]
            amount = row["amount"]
            balance = recorded = None if row[BALANCE] is None else abs(row[BALANCE])
            start_balance = prev_balance if fill_whole_runs else prev_recorded
            if (
                balance is None
                and None not in (start_balance, amount)
                and txn_type in SIGN_BY_TYPE
            ):
                balance = start_balance + SIGN_BY_TYPE[txn_type] * amount
            if amount is None and None not in (prev_balance, balance):
                amount = (
                    balance - prev_balance
                    if txn_type == "receive"
                    else prev_balance - balance
                )
            fee = (
                5 * math.ceil(amount / FEE_STEP[txn_type])
                if txn_type in FEE_STEP and amount is not None
                else 0
            )
            depth = 0 if recorded is not None else depth + 1
            fill_depth = None if balance is None else depth
            result.append(
                (
                    row["entry_id"],
                    wallet,
                    rank,
                    prev_balance,
                    amount,
                    balance,
                    fee,
                    fill_depth,
                )
            )
            prev_balance = _balance_after_cashout(txn_type, balance)
            prev_recorded = _balance_after_cashout(txn_type, recorded)
    return result


def group_by_label(pairs: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    """Group ``(member, label)`` pairs into one set of members per label."""
    members_by_label = defaultdict(set)
    for member, label in pairs:
        members_by_label[label].add(member)
    return set(map(frozenset, members_by_label.values()))


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    result: set[frozenset] = set()
    for edge in map(frozenset, edges):
        overlapping = {component for component in result if component & edge}
        result = (result - overlapping) | {edge.union(*overlapping)}
    return result


def _nulls_first_sort_key(row: dict) -> tuple:
    return row["transaction_id"] is not None, row["transaction_id"], row["entry_id"]


def _balance_after_cashout(
    txn_type: str | None, balance: Decimal | None
) -> Decimal | None:
    return (
        Decimal(0)
        if txn_type == "receive" and balance is not None and balance >= 190_000
        else balance
    )
