"""Fill runs of consecutive missing balances of any length.

Without cash-outs, a run's balances would be a running sum from the last recorded balance. That sum is the row's
``level``. A cash-out within the run resets the balance to zero, so a row's actual balance is its level minus the level
of the latest cash-out. The next cash-out is the first receive whose level is higher by at least the threshold. These
links form a path, which is traversed by pointer doubling so that no task has to hold an entire run.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import (
    amount_from_balances,
    closing_balance_by_threshold,
    initial_opening_balance,
    reaches_cashout_threshold,
    tariff_fee,
    signed_amount,
)
from tillbook.layers.silver import get_transaction_order_columns
from tillbook.operators.graphs import follow_pointers
from tillbook.operators.joins import join_null_safe
from tillbook.operators.sequences import Sequences
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.schema import BALANCE, MONEY, MONEY_TOTAL, WALLET
from tillbook.sources.scratch import materialize, materialize_observed

RUN = [WALLET, "run"]


def fill_balance_runs(
    standardized_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Apply the ledger repair logic to manually entered rows, also filling forward from imputed balances.

    ``fill_depth`` is 0 for a recorded balance, n for the nth consecutive imputed balance, and null if still missing.
    """
    transaction_type = F.col("transaction_type")
    balance = F.col(BALANCE)
    delta = F.col("move")
    is_cashout_candidate = delta.isNotNull() & reaches_cashout_threshold(
        transaction_type, F.col("level"), policy
    )
    df, metrics = materialize_observed(
        _with_levels(standardized_df, policy),
        rows=F.count("*"),
        candidates=F.count_if(is_cashout_candidate),
    )
    if metrics["candidates"]:
        cashouts_df = _confirm_cashouts(
            df.filter(is_cashout_candidate), metrics["candidates"], policy
        )
        df = join_null_safe(df, cashouts_df, [WALLET, "ranked"], "left")
    else:
        df = df.withColumn("emptied", F.lit(None).cast(MONEY_TOTAL))

    opening_balances_df = (
        Sequences.of(df, [WALLET], ["ranked"], metrics["rows"])
        .with_running_max(
            "latest", F.struct("run", F.zeroifnull("emptied").alias("emptied"))
        )
        .with_previous(F.col("level") - F.col("latest.emptied"), "carried")
        .rows.withColumn(
            "total_before",
            F.when(
                F.col("ranked") == 1, initial_opening_balance(transaction_type, policy)
            ).otherwise(F.col("carried").try_cast(MONEY)),
        )
    )
    amount = F.coalesce(
        "amount", amount_from_balances(transaction_type, F.col("total_before"), balance)
    )
    filled_balance = F.coalesce(
        balance, (F.col("total_before") + delta).try_cast(MONEY)
    )
    return opening_balances_df.select(
        "entry_id",
        WALLET,
        "ranked",
        "total_before",
        amount.alias("amount"),
        filled_balance.alias(BALANCE),
        tariff_fee(transaction_type, amount, policy).alias("commission"),
        F.when(filled_balance.isNotNull(), F.col("ranked") - F.col("run")).alias(
            "fill_depth"
        ),
    )


def _with_levels(standardized_df: DataFrame, policy: Policy) -> DataFrame:
    """Add ``move`` (the signed amount) to rows whose balance can be imputed, and ``level`` and ``run`` to all rows.

    Each row without a ``move`` starts a run, identified by the row's rank. Its level is its closing balance; if that
    is null, all levels in the run are null.
    """
    order_columns = get_transaction_order_columns(standardized_df)
    transaction_type = F.col("transaction_type")
    balance = F.col(BALANCE)
    delta = F.col("move")
    df = standardized_df.select(
        WALLET, *order_columns, transaction_type, "amount", balance
    ).withColumn(
        "move",
        F.when(balance.isNull(), signed_amount(transaction_type, F.col("amount"))),
    )
    base = closing_balance_by_threshold(transaction_type, balance, policy) - F.col(
        "moved"
    )
    run_start = F.struct(F.col("ranked").alias("run"), base.alias("base"))
    initial_run_start = F.struct(
        F.lit(0).alias("run"),
        initial_opening_balance(transaction_type, policy).alias("base"),
    )
    return (
        Sequences.of(df, [WALLET], order_columns)
        .with_row_number("ranked")
        .with_running_sum("moved", F.zeroifnull(delta))
        .with_running_max(
            "start",
            F.when(delta.isNull(), run_start).when(
                F.col("ranked") == 1, initial_run_start
            ),
        )
        .rows.withColumn(
            "level", (F.col("start.base") + F.col("moved")).cast(MONEY_TOTAL)
        )
        .select(*df.columns, "ranked", "start.run", "level")
    )


def _confirm_cashouts(
    candidates_df: DataFrame, candidate_count: int, policy: Policy
) -> DataFrame:
    """Return the candidates that are actual cash-outs, with their level as ``emptied``."""
    # A cash-out's level exceeds that of every earlier receive in the run, so only new running maxima can qualify.
    maxima_df = (
        Sequences.of(candidates_df, RUN, ["ranked"], candidate_count)
        .with_running_max("high", F.col("level"))
        .rows.groupingSets([[*RUN, "high"], RUN], *RUN, "high")
        .agg(F.min("ranked").alias("ranked"))
        .select(*RUN, F.zeroifnull("high").alias("level"), "ranked")
    )
    # Each run's path starts at its subtotal row (level 0). An as-of lookup in descending level order points each node
    # to the lowest running maximum that is at least one threshold above it.
    node = F.struct(*maxima_df.columns)
    events_df = maxima_df.select(
        *RUN,
        node.alias("node"),
        F.explode(F.array(F.lit(False), F.lit(True))).alias("is_lookup")
    )
    event_level = F.col("node.level") + F.when(
        F.col("is_lookup"), policy.cashout_threshold
    ).otherwise(0)
    pointers_df = (
        Sequences.of_computed(
            events_df.withColumn("depth", -event_level), RUN, ["depth", "is_lookup"]
        )
        .with_running_max(
            "passed", F.when(~F.col("is_lookup"), F.struct("depth", "node"))
        )
        .rows.filter("is_lookup")
        .select(
            "node",
            F.col("passed.node").alias("next"),
            (F.col("node.level") == 0).alias("is_start"),
        )
    )
    reachable_df = (
        follow_pointers(pointers_df).select("node.*").filter(F.col("level") > 0)
    )
    return materialize(
        reachable_df.select(WALLET, "ranked", F.col("level").alias("emptied"))
    )
