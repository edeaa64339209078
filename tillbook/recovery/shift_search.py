"""Exact search for the fewest changes that balance one shift, over the candidate corrections prepared by Spark.

Once the first and last slips are fixed, each uncertain wallet, transfer and cash count is an independent choice, and
the shift balances if the chosen options' contributions to its difference sum to zero. This subset-sum problem is solved
by meet-in-the-middle search with an increasing number of changes. A search that exceeds a task's memory limit is
deferred to ``partial_sums``, which runs it on Spark.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from decimal import Decimal
from itertools import accumulate, product
from typing import NamedTuple

# Bit flags. A difference is defined only if at least one opening and one closing wallet balance are known.
OPENING_KNOWN, CLOSING_KNOWN, BOTH_KNOWN = 1, 2, 3
# About a gigabyte. A search that needs more is deferred to Spark.
MAX_PARTIAL_SUMS = 3_000_000


class Change(NamedTuple):
    entry_id: int
    is_supported: bool = True
    new_amount: Decimal | None = None
    new_flag: bool | None = None
    new_date: date | None = None
    new_cash: Decimal | None = None


Changes = tuple[Change, ...]
# Maps (contribution to the difference, known-balance flags) to the fewest changes that produce it.
Options = dict[tuple[Decimal, int], Changes]


def fewest_changes(shift: dict) -> tuple[list[Change], list[list]]:
    """Return the best changes found for a shift, sorted by entry id, and the choices of each deferred search.

    A deferred search may find a better plan. If both lists are empty, the shift cannot be balanced.

    In ``shift``, ``opening``, ``closing`` and ``transferred`` are the fixed totals, and ``first`` and ``last`` are the
    outermost slips that cannot move. ``transfers`` lists slips with an uncertain amount, and ``wallets`` lists the
    movable and boundary slips of each uncertain wallet.
    """
    slips = [
        shift["first"],
        shift["last"],
        *(slip for wallet in shift["wallets"] for slip in wallet),
    ]
    slips = sorted(
        {slip["entry_id"]: slip for slip in slips if slip}.values(), key=_position
    )
    members = [slip for slip in slips if slip["is_member"]]
    plans = [] if shift["first"] else [tuple(map(_date_change, members))]

    def get_cash_options(slip: dict, sign: int) -> Options:
        adjacent_cash = (
            (members[0], shift["previous_close"]),
            (members[-1], shift["next_open"]),
        )
        supported = [
            cash
            for boundary_slip, cash in adjacent_cash
            if boundary_slip is slip and cash is not None and cash >= 0
        ]
        values = [
            (slip["cash"], ()),
            *((cash, (Change(slip["entry_id"], new_cash=cash),)) for cash in supported),
        ]
        return _keep_fewest_changes(
            ((sign * cash, 0), changes) for cash, changes in values if cash is not None
        )

    base_choices = [
        {_balance_effect(shift["opening"], shift["closing"], shift["transferred"]): ()}
    ]
    for slip in shift["transfers"]:
        base_choices.append(
            {
                (amount - slip["transferred"], 0): changes
                for amount, changes in _amount_options(slip)
            }
        )
    wallets = []
    for wallet in shift["wallets"]:
        # A slip between two fixed slips only affects the transfer total.
        leading, inner, trailing = _split_at_fixed(wallet)
        wallets.append(leading + [slip for slip in trailing if slip not in leading])
        base_choices += map(_inner_options, inner)

    first_candidates, _, last_candidates = _split_at_fixed(slips)
    deferred = []
    for first, last in product(first_candidates, last_candidates):
        choices = base_choices + [
            _wallet_options(wallet, first, last) for wallet in wallets
        ]
        if first is last:
            plans += _one_row_plans(
                choices, first, get_cash_options(first, 0), deferred
            )
        elif _position(first) < _position(last):
            plans += _generate_plans(
                choices,
                first,
                get_cash_options(first, -1),
                last,
                get_cash_options(last, 1),
                deferred,
            )
    best_plan = min(
        plans,
        key=lambda plan: (sum(not change.is_supported for change in plan), len(plan)),
        default=(),
    )
    return sorted(best_plan, key=lambda change: change.entry_id), [
        [*map(_sort_by_cost, choices)] for choices in deferred
    ]


def _sort_by_cost(options: Options) -> list[tuple[Decimal, int, Changes]]:
    rows = [
        (Decimal(difference), known, changes)
        for (difference, known), changes in options.items()
    ]
    return sorted(rows, key=lambda option: len(option[2]))


def _split_at_fixed(slips: list[dict]) -> tuple[list[dict], ...]:
    """Split slips into candidates for first position, interior slips, and candidates for last position."""
    fixed_indices = [index for index, slip in enumerate(slips) if not slip["new_date"]]
    first, last = (
        (fixed_indices[0], fixed_indices[-1]) if fixed_indices else (len(slips), 0)
    )
    return slips[: first + 1], slips[first + 1 : last], slips[last:]


def _inner_options(slip: dict) -> Options:
    move_in, move_out = _move_options(slip)
    return _keep_fewest_changes(
        [
            ((0, 0), move_out),
            *(
                ((amount, 0), move_in + changes)
                for amount, changes in _amount_options(slip)
            ),
        ]
    )


def _one_row_plans(
    choices: list[Options], slip: dict, counts: Options, deferred: list
) -> Iterator[Changes]:
    """Yield plans for a single-row shift. One cash count opens and closes it, so the count only has to be non-null."""
    cash_changes = min(counts.values(), key=len, default=(_cash_count_change(slip, 0),))
    yield from _solve_zero_sum(choices, deferred, cash_changes)


def _generate_plans(
    choices: list[Options],
    first: dict,
    opening: Options,
    last: dict,
    closing: Options,
    deferred: list,
) -> Iterator[Changes]:
    """Yield the best plans with arithmetic changes to neither, one or both of the cash counts."""
    yield from _solve_zero_sum([*choices, opening, closing], deferred)
    for difference, changes in _extreme_sums([*choices, opening], -1):
        yield from (
            [(*changes, _cash_count_change(last, -difference))]
            if difference <= 0
            else []
        )
    for difference, changes in _extreme_sums([*choices, closing], 1):
        yield from (
            [(*changes, _cash_count_change(first, difference))]
            if difference >= 0
            else []
        )
    for difference, changes in _extreme_sums(choices, 1):
        yield (
            *changes,
            _cash_count_change(first, max(difference, 0)),
            _cash_count_change(last, max(-difference, 0)),
        )


def _wallet_options(slips: Sequence[dict], first: dict, last: dict) -> Options:
    """Return a wallet's possible contributions to the difference of a shift spanning ``first`` to ``last``."""
    states = {((), 0): ()}
    for slip in slips:
        move_in, move_out = _move_options(slip)
        closings = [(slip["closing"], ())]
        if slip["new_flag"] is not None:
            closings.append(
                (
                    slip["closing_by_threshold"],
                    (Change(slip["entry_id"], new_flag=slip["new_flag"]),),
                )
            )
        # Transfers on fixed slips are already included in the shift total.
        amounts = _amount_options(slip) if slip["new_date"] else [(0, ())]

        outcomes = []
        if slip["new_date"] and slip not in (first, last):
            outcomes += [
                (state, changes + move_out) for state, changes in states.items()
            ]
        if _position(first) <= _position(slip) <= _position(last):
            outcomes += [
                (
                    (
                        (balances[0] if balances else slip["opening"], closing),
                        transferred + amount,
                    ),
                    changes + move_in + flag_changes + amount_changes,
                )
                for (balances, transferred), changes in states.items()
                for closing, flag_changes in closings
                for amount, amount_changes in amounts
            ]
        states = _keep_fewest_changes(outcomes)
    return _keep_fewest_changes(
        (_balance_effect(*balances or (None, None), transferred), changes)
        for (balances, transferred), changes in states.items()
    )


def _solve_zero_sum(
    choices: list[Options], deferred: list, extra_changes: Changes = ()
) -> list[Changes]:
    """Return the smallest zero-sum plan with ``extra_changes`` appended, as a one-item list, or an empty list if none.

    A search that is too large for one task returns no plan and is appended to ``deferred``.
    """
    if not all(choices):
        return []
    cents = [
        [int(100 * difference) for difference, _ in options] for options in choices
    ]
    step = math.gcd(*(value - values[0] for values in cents for value in values))
    if step and sum(values[0] for values in cents) % step:
        return []

    choices = sorted(choices, key=len)
    halves, plans = (choices[::2], choices[1::2]), []
    min_changes = sum(min(map(len, options.values())) for options in choices)
    for budget in range(
        max(sum(max(map(len, options.values())) for options in half) for half in halves)
        + 1
    ):
        if (left_sums := _partial_sums(*halves, budget)) is None or (
            right_sums := _partial_sums(*reversed(halves), budget)
        ) is None:
            deferred.append([*choices, {(0, 0): extra_changes}])
            return []
        plans = [
            changes + right_sums[-difference, right_known] + extra_changes
            for (difference, left_known), changes in left_sums.items()
            for right_known in range(BOTH_KNOWN + 1)
            if left_known | right_known == BOTH_KNOWN
            and (-difference, right_known) in right_sums
        ]
        # Safe to stop early: any unexplored plan exceeds the budget in one half alone.
        if any(len(plan) <= min_changes + budget + 1 for plan in plans):
            break
    return sorted(plans, key=len)[:1]


def _partial_sums(
    choices: list[Options], other_choices: list[Options], budget: int
) -> Options | None:
    """Return sums of ``choices`` within ``budget`` optional changes, pruning those ``other_choices`` cannot offset.

    Returns None if the number of sums exceeds ``MAX_PARTIAL_SUMS``.
    """
    min_remaining, max_remaining = (
        sum(bound_fn(options)[0] for options in choices + other_choices)
        for bound_fn in (min, max)
    )
    cheapest = [
        min(options.items(), key=lambda option: len(option[1])) for options in choices
    ]
    suffix_sums = accumulate(
        reversed(cheapest),
        lambda acc, option: dict(_combine_options([option], acc)),
        initial={(0, 0): ()},
    )
    frontier, completed = {(0, 0): ()}, []
    for options, (_, required_changes), suffix_sum in zip(
        choices, cheapest, [*suffix_sums][-2::-1]
    ):
        min_remaining, max_remaining, budget = (
            min_remaining - min(options)[0],
            max_remaining - max(options)[0],
            budget + len(required_changes),
        )
        sums = _keep_fewest_changes(
            option
            for option in _combine_options(frontier.items(), options)
            if min_remaining <= -option[0][0] <= max_remaining
        )
        frontier = {
            key: changes for key, changes in sums.items() if len(changes) < budget
        }
        completed += _combine_options(
            (option for option in sums.items() if len(option[1]) == budget), suffix_sum
        )
        if len(frontier) + len(completed) > MAX_PARTIAL_SUMS:
            return None
    return _keep_fewest_changes([*frontier.items(), *completed])


def _extreme_sums(choices: list[Options], sign: int) -> list[tuple[Decimal, Changes]]:
    """Return the maximum (positive ``sign``) or minimum (negative ``sign``) known sum for each number of changes."""
    best = [((0, 0), ())]
    for options in choices:
        sorted_sums = sorted(
            _combine_options(best, options), key=lambda option: sign * option[0][0]
        )
        best = {
            (len(changes), key[1]): (key, changes) for key, changes in sorted_sums
        }.values()
    return [
        (difference, changes)
        for (difference, known), changes in best
        if known == BOTH_KNOWN
    ]


def _combine_options(
    partial_sums: Iterable[tuple], options: Options
) -> Iterator[tuple]:
    for (difference, known), changes in partial_sums:
        for (delta, option_known), option_changes in options.items():
            yield (difference + delta, known | option_known), changes + option_changes


def _keep_fewest_changes(outcomes: Iterable[tuple]) -> dict:
    best = {}
    for outcome, changes in outcomes:
        if outcome not in best or len(changes) < len(best[outcome]):
            best[outcome] = changes
    return best


def _balance_effect(
    opening: Decimal | None, closing: Decimal | None, transferred: Decimal
) -> tuple[Decimal, int]:
    known = OPENING_KNOWN * (opening is not None) | CLOSING_KNOWN * (
        closing is not None
    )
    return (closing or 0) - (opening or 0) + transferred, known


def _amount_options(slip: dict) -> list[tuple[Decimal, Changes]]:
    new_amount = slip["new_amount"]
    return [
        (slip["transferred"], ()),
        *(
            []
            if new_amount is None
            else [(new_amount, (Change(slip["entry_id"], new_amount=new_amount),))]
        ),
    ]


def _move_options(slip: dict) -> tuple[Changes, Changes]:
    """Return the changes needed to include the slip in the shift, and those needed to exclude it."""
    return (
        ((), (_date_change(slip),))
        if slip["is_member"]
        else ((_date_change(slip),), ())
    )


def _date_change(slip: dict) -> Change:
    return Change(slip["entry_id"], new_date=slip["new_date"])


def _cash_count_change(slip: dict, cash: Decimal | int) -> Change:
    return Change(slip["entry_id"], is_supported=False, new_cash=Decimal(cash))


def _position(slip: dict) -> tuple:
    return (
        slip["transaction_id"] is not None,
        slip["transaction_id"] or 0,
        slip["entry_id"],
    )
