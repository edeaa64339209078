"""Brute-force solver for reconciling the shifts of a small ledger. A change is an (entry_id, column, value) tuple."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

from tillbook.schema import BALANCE

CHANGED_COLUMNS = ("amount", "is_cashout_row", "date", "cash_balance")


class BruteForceShiftSolver:
    def __init__(self, ledger: list[dict]):
        ledger.sort(
            key=lambda row: (
                row["transaction_id"] is not None,
                row["transaction_id"],
                row["entry_id"],
            )
        )
        dates = {(row["myphone"], row["ranked"]): row["date"] for row in ledger}
        self._members = defaultdict(list)
        self._nearby = defaultdict(list)
        for row in ledger:
            prev_date, next_date = (
                dates.get((row["myphone"], row["ranked"] + offset))
                for offset in (-1, 1)
            )
            row["new_date"] = (
                prev_date if prev_date == next_date != row["date"] else None
            )
            for date in {row["date"], row["new_date"]}:
                self._nearby[row["branch_name"], date].append(row)
            if row["branch_name"] is not None and row["date"]:
                self._members[row["branch_name"], row["date"]].append(row)
        self._shifts = sorted(self._members)

    def unbalanced(self) -> set[tuple]:
        return {shift for shift in self._shifts if not self.is_settled(shift, [])}

    def supported(self, shift: tuple) -> list[tuple]:
        changes = []
        for row in self._nearby[shift]:
            entry_id = row["entry_id"]
            txn_type = row["transaction_type"]
            balance = row[BALANCE]
            if txn_type == "external" and None not in (row["total_before"], balance):
                balance_decrease = row["total_before"] - balance
                changes += (
                    [(entry_id, "amount", balance_decrease)]
                    if 0 <= balance_decrease != row["amount"]
                    else []
                )
            if (
                is_cashout_due := txn_type == "receive" and (balance or 0) >= 190_000
            ) != bool(row["is_cashout_row"]):
                changes.append((entry_id, "is_cashout_row", is_cashout_due))
            if row["new_date"]:
                changes.append((entry_id, "date", row["new_date"]))
        shift_index = self._shifts.index(shift)
        for adjacent_shifts, boundary_index in (
            (self._shifts[:shift_index][-1:], 0),
            (self._shifts[shift_index + 1 :][:1], -1),
        ):
            for adjacent_shift in adjacent_shifts:
                cash = self._members[adjacent_shift][~boundary_index]["cash_balance"]
                if adjacent_shift[0] == shift[0] and cash is not None and cash >= 0:
                    changes.append(
                        (
                            self._members[shift][boundary_index]["entry_id"],
                            "cash_balance",
                            cash,
                        )
                    )
        return changes

    def is_settled(self, shift: tuple, changes: Sequence[tuple]) -> bool:
        return self._recounts(shift, changes) == 0

    def fewest(self, shift: tuple) -> tuple[int, int] | None:
        """Return the lexicographically smallest (imputed cash balances, total changes) that reconciles a shift."""
        last_fixed_rank = {
            row["myphone"]: row["ranked"]
            for row in self._members[shift]
            if not row["new_date"]
        }
        non_final_ids = {
            row["entry_id"]
            for row in self._nearby[shift]
            if row["ranked"] < last_fixed_rank.get(row["myphone"], 0)
        }
        # The cash-out flag only affects the result on a wallet's last row in the shift.
        candidates = [
            change
            for change in self.supported(shift)
            if change[1] != "is_cashout_row" or change[0] not in non_final_ids
        ]
        subsets = (
            subset
            for size in range(len(candidates) + 1)
            for subset in combinations(candidates, size)
        )
        costs = ((self._recounts(shift, subset), len(subset)) for subset in subsets)
        return min(
            (
                (num_imputed, num_imputed + size)
                for num_imputed, size in costs
                if num_imputed is not None
            ),
            default=None,
        )

    def _recounts(self, shift: tuple, changes: Sequence[tuple]) -> int | None:
        """Count the cash balances left to impute after ``changes``. Return None if that cannot reconcile the shift."""
        rows = {row["entry_id"]: row for row in self._nearby[shift]}
        for entry_id, column, value in changes:
            rows[entry_id] = rows[entry_id] | {column: value}
        if not (rows := [row for row in rows.values() if row["date"] == shift[1]]):
            return 0
        opening_balances = {
            row["myphone"]: row["total_before"] for row in reversed(rows)
        }.values()
        closing_balances = {
            row["myphone"]: 0 if row["is_cashout_row"] else row[BALANCE] for row in rows
        }.values()
        if {None} in (set(opening_balances), set(closing_balances)):
            return None
        transfers = (
            row["amount"] for row in rows if row["transaction_type"] == "external"
        )
        net_inflow = sum(filter(None, [*closing_balances, *transfers])) - sum(
            filter(None, opening_balances)
        )
        opening_cash = rows[0]["cash_balance"]
        closing_cash = rows[-1]["cash_balance"]
        if len(rows) == 1:
            return None if net_inflow else int(opening_cash is None)
        if (
            None not in (opening_cash, closing_cash)
            and opening_cash - closing_cash == net_inflow
        ):
            return 0
        return (
            1
            if (opening_cash is not None and opening_cash >= net_inflow)
            or (closing_cash is not None and closing_cash >= -net_inflow)
            else 2
        )
