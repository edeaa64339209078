"""Column names and types shared across the library."""

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

BALANCE = "total_balance_after_transaction"
PHONE = "customer_phone_number"
WALLET = "myphone"

# A shift is identified by branch and date.
SHIFT_KEY = ["branch_name", "date"]

# Transaction columns with too many distinct values to benefit from Parquet dictionary encoding.
HIGH_CARDINALITY_COLUMNS = [
    "transaction_id",
    "entry_id",
    "timestamp_text",
    PHONE,
    "customer_name",
    "customer_key",
    BALANCE,
    "total_before",
    "cash_balance",
    "ranked",
]

RECEIVE, SEND, EXTERNAL = TRANSACTION_TYPES = ("receive", "send", "external")

# CSV export columns and their types, in file order.
RAW_TYPES = {
    "transaction_id": "bigint",
    "transaction_type": "string",
    "amount": MONEY,
    "customer_phone_number": "string",
    "customer_name": "string",
    "total_balance_after_transaction": MONEY,
    "timestamp_text": "string",
    "commission": MONEY,
    "myphone": "string",
    "branch_name": "string",
    "cash_balance": MONEY,
    "is_cashout_row": "boolean",
}
RAW_COLUMNS = list(RAW_TYPES)
RAW_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in RAW_TYPES.items())

HISTORY_SCHEMA = f"{RAW_SCHEMA}, source_file string"
BACKLOG_SCHEMA = f"entry_id bigint, {HISTORY_SCHEMA}"
CORRECTIONS_SCHEMA = f"correction_id bigint, corrected_at timestamp, is_deletion boolean, {HISTORY_SCHEMA}"
EXPORT_LINES_SCHEMA = "file_path string, line_no bigint, line_text string"
