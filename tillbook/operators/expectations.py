"""Named data quality rules, with helpers to report violations, drop invalid rows, or fail.

A rule is a SQL predicate. A row passes only if the predicate is true, so a null result counts as a failure.
Rule sets are plain mappings and can be merged with ``|``.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

Rules = Mapping[str, str]


class GateError(Exception):
    """Raised when rows of ``table`` violate mandatory rules. ``failures`` maps each failed rule to its row count."""

    def __init__(self, table: str, failures: Mapping[str, int]):
        self.table = table
        self.failures = dict(sorted(failures.items()))
        summary = ", ".join(
            f"{rule} ({count} rows)" for rule, count in self.failures.items()
        )
        super().__init__(f"{table} breaks {summary}")


@dataclass(frozen=True)
class ValidationResult:
    """Row counts from a validation: total checked, total passing all rules, and failures per violated rule."""

    checked: int
    passed: int
    failures: dict[str, int]

    def enforce(self, table: str) -> None:
        if self.failures:
            raise GateError(table, self.failures)


class RuleObserver:
    """Collects rule metrics during an action on ``rows``, such as a write, to avoid a second scan."""

    def __init__(self, rows: DataFrame, rules: Rules):
        self._rules = rules
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *_count_expressions(rules))

    def verdict(self) -> ValidationResult:
        """Return the validation result. Call this only after an action has consumed all of ``rows``."""
        return _build_validation_result(self._observation.get, self._rules)


def passes(rules: Rules) -> Column:
    """Return a non-null boolean column that is true when a row passes all rules."""
    return _conjunction(rules).eqNullSafe(True)


def broken_rules(rules: Rules) -> Column:
    """Return an array column with the sorted names of the rules each row fails."""
    failed_names = (F.when(~_passes_rule(rules[name]), name) for name in sorted(rules))
    return F.array_compact(F.array(*failed_names).cast("array<string>"))


def expect_or_drop(rows: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass all rules. This is a plain filter, so Spark pushes it down into scans and joins."""
    return rows.filter(_conjunction(rules))


def expect_or_fail(rows: DataFrame, rules: Rules, table: str) -> DataFrame:
    """Eagerly validate and return ``rows``, raising :class:`GateError` for ``table`` if any rule fails."""
    _build_validation_result(
        rows.agg(*_count_expressions(rules)).first().asDict(), rules
    ).enforce(table)
    return rows


def expectation_report(
    rows: DataFrame, rules: Rules, weight: str | None = None
) -> DataFrame:
    """Return ``passed`` and ``failed`` row counts per ``rule_name``, computed in a single pass.

    If ``weight`` names a column, the counts are weighted by it.
    """

    def count_matching(condition: Column) -> Column:
        return (
            F.zeroifnull(F.sum(F.when(condition, F.col(weight))))
            if weight
            else F.count_if(condition)
        )

    outcomes = (
        F.struct(
            F.lit(name).alias("rule_name"),
            count_matching(_passes_rule(rule)).alias("passed"),
        )
        for name, rule in rules.items()
    )
    counts_df = rows.agg(
        count_matching(F.lit(True)).alias("checked"),
        F.array(*outcomes).alias("outcomes"),
    )
    return counts_df.select("checked", F.inline("outcomes")).select(
        "rule_name", "passed", (F.col("checked") - F.col("passed")).alias("failed")
    )


def _passes_rule(rule: str) -> Column:
    return F.expr(rule).eqNullSafe(True)


def _conjunction(rules: Rules) -> Column:
    return reduce(and_, map(F.expr, rules.values()), F.lit(True))


def _count_expressions(rules: Rules) -> list[Column]:
    failure_counts = (
        F.count_if(~_passes_rule(rule)).alias(f"failed_{index}")
        for index, rule in enumerate(rules.values())
    )
    return [
        F.count("*").alias("checked"),
        F.count_if(passes(rules)).alias("passed"),
        *failure_counts,
    ]


def _build_validation_result(
    counts: Mapping[str, int], rules: Rules
) -> ValidationResult:
    failures = {name: counts[f"failed_{index}"] for index, name in enumerate(rules)}
    return ValidationResult(
        counts["checked"],
        counts["passed"],
        {name: count for name, count in failures.items() if count},
    )
