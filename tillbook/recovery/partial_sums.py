"""Exact meet-in-the-middle search for subset-sum problems too large for one task, using joins on partial sums.

Each choice defaults to its lowest-cost option and is assigned to one of two halves. Each iteration extends every
partial sum with an alternative option for a later choice in the same half, and the halves are joined where their sums
add up to zero. The search ends when no remaining step could improve on the best solution found.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup
from tillbook.recovery.shift_search import CLOSING_KNOWN, OPENING_KNOWN
from tillbook.sources.scratch import materialize, materialize_counted

_MEASURES = ("difference", "openings", "closings", "cost")
_SUM_KEY = ("problem", "half", "difference", "openings", "closings")


def solve_zero_sum(problems_df: DataFrame) -> DataFrame:
    """Return the solvable problems in the materialized ``problems_df``, with the fewest ``changes`` giving a zero sum.

    A ``problem`` has ``choices``, each an array of options starting with the one with the fewest changes. An option is
    a struct of ``difference``, ``known`` and ``changes``. A solution needs both a known opening and a known closing.
    """
    choices_df = problems_df.select(
        "problem", F.posexplode("choices").alias("choice", "options")
    )
    steps_df = materialize(_build_steps(choices_df))
    frontier_df = materialize(_initial_sums(choices_df))
    visited_df = frontier_df.drop("last")
    while True:
        best_df = materialize(_match_halves(visited_df))
        frontier_df, frontier_size = materialize_counted(
            _extend_sums(frontier_df, steps_df, best_df)
        )
        if not frontier_size:
            break
        min_cost_df = (
            visited_df.unionByName(frontier_df.drop("last"))
            .groupBy(*_SUM_KEY)
            .agg(_min_struct("cost", "picks"))
        )
        visited_df = materialize(min_cost_df.select(*_SUM_KEY, "least.*"))

    def get_selected_changes(options: Column, choice_index: Column) -> Column:
        return F.get(
            options,
            F.coalesce(
                F.try_element_at(F.map_from_entries("picks"), choice_index), F.lit(0)
            ),
        )["changes"]

    changes = F.sort_array(F.flatten(F.transform("choices", get_selected_changes)))
    return problems_df.join(best_df, "problem").select(
        *problems_df.columns, changes.alias("changes")
    )


def _measures(option: Column) -> dict[str, Column]:
    """Return an option's additive measures. Known openings and closings are counts so that a step can subtract them."""
    known_counts = (
        (option["known"].bitwiseAND(flag) > 0).cast("bigint")
        for flag in (OPENING_KNOWN, CLOSING_KNOWN)
    )
    return dict(
        zip(_MEASURES, (option["difference"], *known_counts, F.size(option["changes"])))
    )


def _initial_sums(choices_df: DataFrame) -> DataFrame:
    """Initialize half 0 to the total of all lowest-cost options and half 1 to zero."""
    baseline = _measures(F.col("options")[0])
    totals_df = choices_df.groupBy("problem").agg(
        *(F.sum(value).alias(name) for name, value in baseline.items())
    )
    return (
        totals_df.withColumn("half", F.explode(F.lit([0, 1])))
        .withColumns(
            {
                name: F.when(F.col("half") == 0, F.col(name)).otherwise(0)
                for name in _MEASURES
            }
        )
        .withColumns(
            {
                "last": F.lit(-1),
                "picks": F.array().cast("array<struct<choice int, option int>>"),
            }
        )
    )


def _build_steps(choices_df: DataFrame) -> DataFrame:
    """Compute each option's deltas from the lowest-cost option, with bounds on what the remaining choices can add."""
    baseline = _measures(F.col("options")[0])
    differences = F.col("options.difference")
    problem_window = Window.partitionBy("problem")
    running_window = Window.partitionBy("problem", "half").orderBy("choice")
    other_half_offset = F.when(
        F.col("half") == 1, F.sum(baseline["difference"]).over(problem_window)
    ).otherwise(0)

    def compute_bound(extreme_difference: Column) -> Column:
        delta = extreme_difference - baseline["difference"]
        return (
            other_half_offset
            + F.sum(delta).over(problem_window)
            - F.sum(delta).over(running_window)
        )

    deltas = (
        (value - baseline[name]).alias(f"added_{name}")
        for name, value in _measures(F.col("taken")).items()
    )
    return (
        choices_df.withColumn("half", F.col("choice") % 2)
        .withColumns(
            {
                "lowest": compute_bound(F.array_min(differences)),
                "highest": compute_bound(F.array_max(differences)),
            }
        )
        .select("*", F.posexplode("options").alias("option", "taken"))
        .filter("option > 0")
        .select("problem", "half", "choice", "option", "lowest", "highest", *deltas)
    )


def _extend_sums(
    sums_df: DataFrame, steps_df: DataFrame, best_df: DataFrame
) -> DataFrame:
    """Extend partial sums by one step, pruning those that cannot reach zero with fewer changes than ``best_df``."""
    # The join fans out a small input into many rows, so repartition first to distribute the work.
    num_partitions = int(sums_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sums_df = lookup(
        sums_df.repartition(num_partitions, *_SUM_KEY),
        best_df.select("problem", F.col("cost").alias("to_beat")),
        ["problem"],
    )
    picks = F.array_append("picks", F.struct("choice", "option"))
    return (
        lookup(sums_df, steps_df, ["problem", "half"], "inner")
        .filter(F.col("choice") > F.col("last"))
        .withColumns({name: F.col(name) + F.col(f"added_{name}") for name in _MEASURES})
        .filter(
            "(to_beat IS NULL OR cost < to_beat) AND -difference BETWEEN lowest AND highest"
        )
        .groupBy(*_SUM_KEY, "cost")
        .agg(_min_struct(F.col("choice").alias("last"), picks.alias("picks")))
        .select(*_SUM_KEY, "cost", "least.*")
    )


def _match_halves(sums_df: DataFrame) -> DataFrame:
    """Return the ``cost`` and ``picks`` of each problem's lowest-cost pair of partial sums that add up to zero."""
    left_df = sums_df.filter("half = 0")
    right_struct = F.struct("openings", "closings", "cost", "picks").alias("other")
    right_df = sums_df.filter("half = 1").select(
        "problem", (-F.col("difference")).alias("difference"), right_struct
    )
    cost = F.col("cost") + F.col("other.cost")
    picks = F.concat("picks", "other.picks")
    return (
        left_df.join(right_df, ["problem", "difference"])
        .filter("openings + other.openings > 0 AND closings + other.closings > 0")
        .groupBy("problem")
        .agg(_min_struct(cost.alias("cost"), picks.alias("picks")))
        .select("problem", "least.*")
    )


def _min_struct(*fields: Column | str) -> Column:
    return F.min(F.struct(*fields)).alias("least")
