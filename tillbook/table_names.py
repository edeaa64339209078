"""Warehouse table names in ``layer.table`` format."""

BRONZE = "bronze.bronze_transactions"
FILE_LOADS = "bronze.file_loads"
STANDARDIZED = "silver.silver_standardized"
LEDGER = "silver.silver_ledger"

DIM_BRANCH = "gold.dim_branch"
DIM_TRANSACTION_TYPE = "gold.dim_transaction_type"
DIM_DATE = "gold.dim_date"
DIM_WALLET = "gold.dim_wallet"
DIM_CUSTOMER = "gold.dim_customer"
TRANSACTION_FACT = "gold.fact_transactions"
DAILY_FACT = "gold.fact_branch_daily_profit"

DIMENSIONS = (DIM_BRANCH, DIM_TRANSACTION_TYPE, DIM_DATE, DIM_WALLET, DIM_CUSTOMER)
GOLD = (*DIMENSIONS, TRANSACTION_FACT, DAILY_FACT)

# Tables updated in place by corrections, incremental loads and streaming jobs.
LIVE_TRANSACTIONS = "live.transactions"
LIVE_HISTORY = "live.corrected_history"
LIVE_CORRECTIONS = "live.applied_corrections"
LIVE_LEDGER = "live.ledger"
LIVE_WALLET_ENDS = "live.wallet_ends"
LIVE_SHIFTS = "live.shifts"
LIVE_ALERT_LOG = "live.shift_alert_log"
LIVE_CUSTOMERS = "live.customers"
LIVE_WALLET_BALANCES = "live.wallet_balances"
LIVE_HOURLY_REVENUE = "live.hourly_takings"
LIVE_VISITS = "live.customer_visits"
LIVE_DIMENSIONS = tuple(name.replace("gold.", "live.") for name in DIMENSIONS)
LIVE_TRANSACTION_FACT = "live.fact_transactions"

# Star schema with one fact row per transaction. Its dimensions count duplicates once, so they differ from DIMENSIONS.
OWN_BRANCH_DIMENSIONS = tuple(f"{name}_own_branch" for name in DIMENSIONS)
OWN_BRANCH_FACT = "gold.fact_transactions_own_branch"

# History, exports and backlog consolidated into a single ledger.
COMPANY_LEDGER = "company.ledger"
COMPANY_SHIFTS = "company.daily_profit"
WITHHELD_SHIFTS = "company.withheld_shifts"

# The manually entered backlog is split into accepted and quarantined rows instead of going through a quality gate.
ACCEPTED_SLIPS = "backlog.accepted_slips"
QUARANTINED_SLIPS = "backlog.quarantined_slips"
ACCEPTED_LEDGER = "backlog.accepted_ledger"
QUARANTINED_LEDGER = "backlog.quarantined_ledger"


def get_unqualified_name(table_name: str) -> str:
    """Return the table name without its layer prefix."""
    return table_name.partition(".")[2]
