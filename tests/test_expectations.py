from datetime import date

import pyarrow as pa
import pytest

from tillbook import table_names as tables
from tillbook.layers import rules
from tillbook.operators.expectations import (
    RuleObserver,
    GateError,
    ValidationResult,
    broken_rules,
    expect_or_drop,
    expect_or_fail,
    expectation_report,
)
from tillbook.plans.gates import publish_if_valid
from tillbook.schema import BALANCE, PHONE

RULES = {"small": "value < 3", "odd": "value % 2 = 1", "anything": "true"}
KEYS = dict.fromkeys(
    ["branch_key", "transaction_type_key", "date_key", "wallet_key", "customer_key"], 1
)
VALID_ROW = {
    **KEYS,
    **dict.fromkeys(
        [
            "transaction_id",
            "amount",
            "commission",
            "total_before",
            "external_sum",
            "profit",
        ],
        1,
    ),
    **dict.fromkeys(
        ["wallet_sum_start", "cash_start", "wallet_sum_end", "cash_end"], 0
    ),
    BALANCE: 200_000,
    PHONE: "01511111111",
    "date": date(2015, 1, 1),
    "full_date": date(2026, 12, 31),
    "branch_name": "Harbor",
    "transaction_type": "receive",
    "wallet_number": "01200000002",
    "wallet_prefix": "012",
    "customer_segment": "VIP",
    "is_true_shift": True,
}
# Maps each rule to the VALID_ROW overrides that violate it.
RULE_VIOLATIONS = {
    **{f"valid_{key}": {key: None} for key in KEYS},
    "valid_phone": {PHONE: "01311111111"},
    "commission_positive": {"commission": None},
    "balance_positive": {BALANCE: -1},
    "valid_date": {"date": None},
    "date_in_range": {"date": date(2014, 12, 31)},
    "amount_not_null": {"amount": None},
    "balance_not_null": {BALANCE: None},
    "before_not_null": {"total_before": None},
    "amount_positive": {"amount": -1},
    "commission_non_negative": {"commission": -1},
    "balance_non_negative": {BALANCE: -1},
    "before_non_negative": {"total_before": -1},
    "receive_send_commission_positive": {"commission": 0},
    "external_zero_commission": {"transaction_type": "external"},
    "receive_balance": {BALANCE: 1},
    "send_balance": {"transaction_type": "send"},
    "balance_max_cap": {BALANCE: 200_001},
    "transaction_type_valid": {"transaction_type": "Receive"},
    "valid_branch_name": {"branch_name": None},
    "valid_transaction_type_domain": {"transaction_type": "refund"},
    "valid_full_date": {"full_date": None},
    "valid_year_range": {"full_date": date(2027, 1, 1)},
    "valid_wallet_number": {"wallet_number": None},
    "valid_wallet_prefix": {"wallet_prefix": "011"},
    "valid_customer_phone_number": {PHONE: None},
    "valid_customer_segment": {"customer_segment": "vip"},
    "valid_transaction_id": {"transaction_id": None},
    "amount_non_negative": {"amount": -1},
    "balance_range": {BALANCE: 200_001},
    "wallet_sum_start_not_null": {"wallet_sum_start": None},
    "cash_start_not_null": {"cash_start": None},
    "wallet_sum_end_not_null": {"wallet_sum_end": None},
    "cash_end_not_null": {"cash_end": None},
    "wallet_sum_end_non_negative": {"wallet_sum_end": -1},
    "cash_end_non_negative": {"cash_end": -1},
    "external_sum_non_negative": {"external_sum": -1},
    "profit_non_negative": {"profit": -1},
    "shift_always_balanced": {"is_true_shift": False},
}
RULE_SETS = {
    tables.STANDARDIZED: rules.standardized_rules(),
    tables.LEDGER: rules.ledger_rules(),
    **rules.dimension_rules(),
    tables.TRANSACTION_FACT: rules.transaction_fact_rules(),
    tables.DAILY_FACT: rules.daily_fact_rules(),
}


@pytest.fixture
def values(spark):
    return spark.range(4).selectExpr("nullif(id, 0) AS value")


@pytest.mark.parametrize("table", RULE_SETS)
def test_each_rule_accepts_valid_row_and_detects_violation(spark, table):
    rule_set = RULE_SETS[table]
    rows = [
        {"breach": name, **VALID_ROW, **RULE_VIOLATIONS.get(name, {})}
        for name in ("none", *rule_set)
    ]
    actual = dict(
        spark.createDataFrame(pa.Table.from_pylist(rows))
        .select("breach", broken_rules(rule_set))
        .collect()
    )
    assert actual.pop("none") == []
    assert [
        name for name, failed_rules in actual.items() if name not in failed_rules
    ] == []


def test_rule_sets_are_complete():
    assert sum(map(len, RULE_SETS.values())) == 54
    assert {
        name for rule_set in RULE_SETS.values() for name in rule_set
    } == RULE_VIOLATIONS.keys()


def test_rule_evaluating_to_null_fails_in_every_mode(values):
    assert expect_or_drop(values, RULES).collect() == [(1,)]
    assert expectation_report(values, RULES).collect() == [
        ("small", 2, 2),
        ("odd", 2, 2),
        ("anything", 4, 0),
    ]
    failed_rules = dict(values.select("value", broken_rules(RULES)).collect())
    assert failed_rules == {None: ["odd", "small"], 1: [], 2: ["odd"], 3: ["small"]}
    with pytest.raises(
        GateError, match=r"numbers breaks odd \(2 rows\), small \(2 rows\)"
    ):
        expect_or_fail(values, RULES, "numbers")


def test_rule_observer_collects_metrics_during_another_action(values):
    observer = RuleObserver(values, RULES)
    expect_or_drop(observer.rows, RULES).collect()
    assert observer.verdict() == ValidationResult(
        checked=4, passed=1, failures={"small": 2, "odd": 2}
    )


def test_empty_input_or_empty_rule_set_passes_validation(values):
    assert expectation_report(values.limit(0), RULES).collect() == [
        (name, 0, 0) for name in RULES
    ]
    assert expect_or_fail(values.limit(0), RULES, "numbers").count() == 0
    assert expect_or_fail(values, {}, "numbers").count() == 4


def test_failed_quality_gate_keeps_previous_table_and_returns_blocked_rows(
    warehouse, values, caplog
):
    publish_if_valid(warehouse, "silver.numbers", values.filter("value = 1"), RULES)
    blocked_df = publish_if_valid(warehouse, "silver.numbers", values, RULES)
    assert blocked_df.count() == 4
    assert warehouse.read("silver.numbers").collect() == [(1,)]
    assert "silver.numbers breaks odd" in caplog.text
