"""Propose the minimal set of changes that balances each unbalanced shift.

Overwriting the closing cash would balance almost any shift in one change without identifying the cause, so changes
supported by the surrounding records are preferred:

* set the **amount** of an external transfer to the decrease in its wallet's balance;
* set a **cash-out flag** to whether the balance reaches the threshold;
* set the **date** of a slip to the date shared by both its wallet neighbours, moving it out of or into the shift;
* set the first or last **cash count** to the adjacent count of the previous or next shift.

Any other change to a cash count is unsupported, or *arithmetic*. Spark aggregates each shift into fixed totals and a
few candidate slips, and ``shift_search`` selects changes from those candidates. Searches too large for one task run as
distributed joins in ``partial_sums``.
"""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillbook.functions.money import (
    closing_balance_by_flag,
    reaches_cashout_threshold,
    total,
)
from tillbook.layers.shifts import aggregate_shifts
from tillbook.operators.joins import join_null_safe, lookup
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.recovery import shift_search
from tillbook.recovery.partial_sums import solve_zero_sum
from tillbook.schema import BALANCE, EXTERNAL, MONEY, PHONE, SHIFT_KEY, WALLET
from tillbook.sources.scratch import materialize, materialize_observed

# Pickle the search module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(shift_search)

_CHANGES_TYPE = (
    "array<struct<entry_id bigint, is_supported boolean, "
    f"new_amount {MONEY}, new_flag boolean, new_date date, new_cash {MONEY}>>"
)
_OPTIONS_TYPE = (
    f"array<struct<difference decimal(38,2), known int, changes {_CHANGES_TYPE}>>"
)
_SEARCH_RESULT_SCHEMA = (
    f"changes {_CHANGES_TYPE}, deferred array<array<{_OPTIONS_TYPE}>>"
)


def propose_fixes(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the changes, numbered by ``change_no``, that balance or empty each unbalanced shift in a backlog.

    Minimizes ``arithmetic_changes`` first, then the total number of changes. Each change has an ``entry_id`` and one
    new value, and monetary values are never set to null or below 0. Each shift is evaluated independently against the
    unmodified ledger. A shift that cannot be balanced gets a single row with ``change_no`` 0.
    """
    entries = materialize(ledger.drop(PHONE, "customer_name", "source_file"))
    branch_window = Window.partitionBy("branch_name").orderBy("date")
    adjacent_cash = {
        "previous_close": F.lag("cash_end").over(branch_window),
        "next_open": F.lead("cash_start").over(branch_window),
    }
    shifts = materialize(
        aggregate_shifts(entries)
        .withColumns(adjacent_cash)
        .where("NOT is_true_shift")
        .select(*SHIFT_KEY, *adjacent_cash)
    )
    search_inputs = _build_search_inputs(
        lookup(_build_candidate_slips(entries, policy), shifts, SHIFT_KEY, "left_semi")
    ).join(shifts, SHIFT_KEY)

    result_type = DataType.fromDDL(_SEARCH_RESULT_SCHEMA)
    fewest_changes = shift_search.fewest_changes

    @F.arrow_udf(result_type)
    def search(batch: pa.Array) -> pa.Array:
        return pa.array(
            [fewest_changes(shift.as_py()) for shift in batch],
            to_arrow_type(result_type),
        )

    results = search_inputs.select(
        *SHIFT_KEY,
        search(F.struct(*search_inputs.drop(*SHIFT_KEY).columns)).alias("found"),
    )
    results, metrics = materialize_observed(
        results, deferred=F.count_if(F.size("found.deferred") > 0)
    )
    solutions = results.select(*SHIFT_KEY, "found.changes")
    arithmetic_count = F.size(F.filter("changes", lambda change: ~change.is_supported))
    if metrics["deferred"]:
        problems = results.select(
            *SHIFT_KEY, F.explode("found.deferred").alias("choices")
        )
        deferred_solutions = solve_zero_sum(
            materialize(problems.withColumn("problem", F.monotonically_increasing_id()))
        )
        rank = F.struct(
            F.size("changes") == 0, arithmetic_count, F.size("changes"), "changes"
        )
        plans = solutions.union(deferred_solutions.select(*solutions.columns))
        solutions = plans.groupBy(*SHIFT_KEY).agg(
            F.min(rank)["changes"].alias("changes")
        )
    return solutions.select(
        "*", F.posexplode_outer("changes").alias("place", "change")
    ).select(
        *SHIFT_KEY,
        F.zeroifnull(F.col("place") + 1).alias("change_no"),
        F.when(F.col("place").isNotNull(), arithmetic_count).alias(
            "arithmetic_changes"
        ),
        "change.*",
    )


def _build_candidate_slips(entries: DataFrame, policy: Policy) -> DataFrame:
    """Return each entry as a ``slip`` struct with its supported corrections, in its shift and any it could move to."""
    adjacent_rank = F.explode(F.array(F.col("ranked") - 1, F.col("ranked") + 1)).alias(
        "ranked"
    )
    neighbour_dates = entries.select(
        WALLET, adjacent_rank, F.col("date").alias("shared_date")
    )
    shared_dates = (
        neighbour_dates.groupBy(*neighbour_dates.columns).count().where("count = 2")
    )

    def null_if_unchanged(value: Column, recorded: Column) -> Column:
        return F.when(~value.eqNullSafe(recorded), value)

    transaction_type = F.col("transaction_type")
    balance = F.col(BALANCE)
    balance_decrease = F.col("total_before") - balance
    is_cashout_due = reaches_cashout_threshold(transaction_type, balance, policy)
    transferred = F.zeroifnull(F.when(transaction_type == EXTERNAL, F.col("amount")))
    new_date = null_if_unchanged(F.col("shared_date"), F.col("date"))
    slip = F.struct(
        "transaction_id",
        "entry_id",
        (F.col("in_shift_of") == F.col("date")).eqNullSafe(True).alias("is_member"),
        F.col("cash_balance").alias("cash"),
        F.col("total_before").alias("opening"),
        closing_balance_by_flag().alias("closing"),
        F.when(is_cashout_due, 0).otherwise(balance).alias("closing_by_threshold"),
        transferred.alias("transferred"),
        null_if_unchanged(
            F.when(
                (transaction_type == EXTERNAL) & (balance_decrease >= 0),
                balance_decrease,
            ),
            transferred,
        ).alias("new_amount"),
        null_if_unchanged(
            is_cashout_due, F.col("is_cashout_row").eqNullSafe(True)
        ).alias("new_flag"),
        new_date.alias("new_date"),
    )
    return (
        join_null_safe(entries, shared_dates, [WALLET, "ranked"], "left")
        .withColumn(
            "in_shift_of", F.explode(F.array_compact(F.array("date", new_date)))
        )
        .select(
            "branch_name",
            F.col("in_shift_of").alias("date"),
            WALLET,
            slip.alias("slip"),
        )
    )


def _build_search_inputs(slips: DataFrame) -> DataFrame:
    """Aggregate slips into one ``shift_search`` input row per shift, listing only slips that a change can affect."""
    slip = F.col("slip")
    is_fixed = F.col("slip.new_date").isNull()
    wallets = slips.groupBy(*SHIFT_KEY, WALLET).agg(
        F.min(F.when(is_fixed, slip)).alias("first"),
        F.max(F.when(is_fixed, slip)).alias("last"),
        total(slip["transferred"], is_fixed).alias("transferred"),
        F.collect_list(F.when(is_fixed & slip["new_amount"].isNotNull(), slip)).alias(
            "transfers"
        ),
        F.collect_list(F.when(~is_fixed, slip)).alias("movable"),
    )
    has_fixed_balances = (F.size("movable") == 0) & F.col("last.new_flag").isNull()
    candidate_slips = F.sort_array(
        F.array_union("movable", F.array_compact(F.array("first", "last")))
    )
    return wallets.groupBy(*SHIFT_KEY).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum(F.when(has_fixed_balances, F.col("first.opening"))).alias("opening"),
        F.sum(F.when(has_fixed_balances, F.col("last.closing"))).alias("closing"),
        total("transferred").alias("transferred"),
        F.sort_array(
            F.flatten(
                F.collect_list(F.when(F.size("transfers") > 0, F.col("transfers")))
            )
        ).alias("transfers"),
        F.sort_array(
            F.collect_list(F.when(~has_fixed_balances, candidate_slips))
        ).alias("wallets"),
    )
