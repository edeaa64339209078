"""Data quality rules for each table, as mappings from rule name to SQL predicate.

Rule names appear in reports and quarantine tables, so they are part of the public interface. The rules for the two
silver tables and the daily fact are quality gates: one failing row blocks the table. The others only drop failing rows.
"""

from collections.abc import Iterable

from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.schema import BALANCE, PHONE, TRANSACTION_TYPES
from tillbook.table_names import (
    DIM_BRANCH,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_TRANSACTION_TYPE,
    DIM_WALLET,
)


def standardized_rules(policy: Policy = DEFAULT_POLICY) -> dict[str, str]:
    """Return the row-level rules applied to standardized data before repair."""
    return {
        "valid_phone": rf"{PHONE} RLIKE r'\A({'|'.join(policy.customer_prefixes)})[0-9]{{8}}\z'",
        "commission_positive": "commission >= 0",
        "balance_positive": f"coalesce({BALANCE}, 0) >= 0",
        "valid_date": "date IS NOT NULL",
        "date_in_range": f"date BETWEEN DATE '{policy.first_date}' AND DATE '{policy.last_date}'",
    }


def ledger_rules(policy: Policy = DEFAULT_POLICY) -> dict[str, str]:
    """Return the rules for repaired rows. They check the direction of a balance change, but not its magnitude."""
    return {
        "amount_not_null": "amount IS NOT NULL",
        "balance_not_null": f"{BALANCE} IS NOT NULL",
        "before_not_null": "total_before IS NOT NULL",
        "amount_positive": "amount >= 0",
        "commission_non_negative": "commission >= 0",
        "balance_non_negative": f"{BALANCE} >= 0",
        "before_non_negative": "total_before >= 0",
        "receive_send_commission_positive": "transaction_type = 'external' OR commission > 0",
        "external_zero_commission": "transaction_type != 'external' OR commission = 0",
        "receive_balance": f"transaction_type != 'receive' OR {BALANCE} > total_before",
        "send_balance": f"transaction_type NOT IN ('send', 'external') OR {BALANCE} <= total_before",
        "balance_max_cap": f"{BALANCE} <= {policy.wallet_cap}",
        "transaction_type_valid": _in_list_sql("transaction_type", TRANSACTION_TYPES),
    }


def dimension_rules(policy: Policy = DEFAULT_POLICY) -> dict[str, dict[str, str]]:
    """Return the rules, by dimension, that a member must pass after key assignment to be published."""
    return {
        DIM_BRANCH: _not_null_rules("branch_key", "branch_name"),
        DIM_TRANSACTION_TYPE: {
            **_not_null_rules("transaction_type_key"),
            "valid_transaction_type_domain": _in_list_sql(
                "transaction_type", TRANSACTION_TYPES
            ),
        },
        DIM_DATE: {
            **_not_null_rules("date_key", "full_date"),
            "valid_year_range": f"full_date BETWEEN DATE '{policy.first_date}' AND DATE '{policy.last_date}'",
        },
        DIM_WALLET: {
            **_not_null_rules("wallet_key", "wallet_number", "branch_key"),
            "valid_wallet_prefix": _in_list_sql(
                "wallet_prefix", policy.wallet_prefixes
            ),
        },
        DIM_CUSTOMER: {
            **_not_null_rules("customer_key", PHONE, "branch_key"),
            "valid_customer_segment": _in_list_sql(
                "customer_segment", ("VIP", "Normal")
            ),
        },
    }


def transaction_fact_rules(policy: Policy = DEFAULT_POLICY) -> dict[str, str]:
    """Return the rules a row must pass to be included in the transaction fact."""
    return {
        **_not_null_rules(
            "transaction_id",
            "customer_key",
            "wallet_key",
            "date_key",
            "transaction_type_key",
        ),
        "amount_not_null": "amount IS NOT NULL",
        "balance_not_null": f"{BALANCE} IS NOT NULL",
        **_non_negative("amount", "commission"),
        "balance_range": f"{BALANCE} BETWEEN 0 AND {policy.wallet_cap}",
    }


def daily_figure_rules() -> dict[str, str]:
    """Return the not-null and non-negative rules for a shift's dimension keys and measures."""
    balance_columns = ("wallet_sum_start", "cash_start", "wallet_sum_end", "cash_end")
    return {
        **_not_null_rules("branch_key", "date_key"),
        **{f"{column}_not_null": f"{column} IS NOT NULL" for column in balance_columns},
        **_non_negative("wallet_sum_end", "cash_end", "external_sum", "profit"),
    }


def shift_balance_rules() -> dict[str, str]:
    """Return the critical reconciliation rule: a shift must have no shortage or surplus."""
    return {"shift_always_balanced": "is_true_shift"}


def daily_fact_rules() -> dict[str, str]:
    """Return all rules in the daily fact's quality gate."""
    return daily_figure_rules() | shift_balance_rules()


def _not_null_rules(*columns: str) -> dict[str, str]:
    return {f"valid_{column}": f"{column} IS NOT NULL" for column in columns}


def _non_negative(*columns: str) -> dict[str, str]:
    return {f"{column}_non_negative": f"{column} >= 0" for column in columns}


def _in_list_sql(column: str, values: Iterable[str]) -> str:
    return f"{column} IN ({', '.join(map(repr, values))})"
