"""Test data builders. All names, phone numbers and malformed values are synthetic."""

import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillbook.audits.inputs import EXPECTED_HEADER
from tillbook.schema import (
    BACKLOG_SCHEMA,
    BALANCE,
    CORRECTIONS_SCHEMA,
    EXPORT_LINES_SCHEMA,
    HISTORY_SCHEMA,
    MONEY,
    PHONE,
    RAW_COLUMNS,
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY: pa.decimal128(18, 2),
}
SCHEMAS = {
    "wallet_transactions": HISTORY_SCHEMA,
    "paper_entries": BACKLOG_SCHEMA,
    "transaction_corrections": CORRECTIONS_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
}


def money(value: object) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def slip(
    transaction_id: int | None,
    kind="receive",
    amount=100,
    balance=100,
    cash=None,
    **others,
) -> dict:
    """Build a raw transaction row with valid defaults for unspecified columns."""
    return {
        "transaction_id": transaction_id,
        "transaction_type": kind,
        "amount": money(amount),
        PHONE: "01011111111",
        "customer_name": "Amal",
        BALANCE: money(balance),
        "timestamp_text": "2024-03-01 09:00:00",
        "commission": money(5),
        "myphone": "01000000001",
        "branch_name": "Harbor",
        "cash_balance": money(cash),
        "is_cashout_row": False,
        "source_file": "2024/03/day_2024-03-01.csv",
        **others,
    }


def to_arrow_table(rows: Iterable[Mapping], schema: str) -> pa.Table:
    fields = [
        (name, ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema.split(", "))
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def add_row_numbers(rows: Iterable[Mapping], column: str) -> list[dict]:
    return [{column: row_number, **row} for row_number, row in enumerate(rows, 1)]


def history(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, HISTORY_SCHEMA))


def backlog(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame of manually entered rows, defaulting ``entry_id`` to the row number."""
    return spark.createDataFrame(
        to_arrow_table(add_row_numbers(rows, "entry_id"), BACKLOG_SCHEMA)
    )


def create_corrections_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, CORRECTIONS_SCHEMA))


def generate_edge_case_row(rng: random.Random, transaction_id: int | None) -> dict:
    """Generate a row whose columns occasionally hold null, malformed or boundary values."""

    def sample_value(typical_values: list, edge_cases: list) -> object:
        return rng.choice(typical_values if rng.random() < 0.85 else edge_cases)

    timestamp = datetime(
        rng.choice([2015, 2024, 2025, 2025, 2026]),
        rng.choice([1, 2, 12]),
        rng.choice([1, 2, 28]),
        rng.choice([0, 0, 23]),
        rng.choice([0, 30, 31, 59]),
    )
    malformed_timestamps = [
        "",
        "smudged",
        "31/02/2024 09:00:00",
        "5/1/2024 09:00:00",
        "2024-01-05T09:00:00",
        "2024-01-05 24:00:00",
    ]
    out_of_range_timestamps = [
        "1500-06-01 09:00:00",
        "2014-12-31 23:59:59",
        "2027-01-01 00:00:00",
        "9999-12-31 23:59:59",
    ]
    return slip(
        transaction_id,
        sample_value(
            ["receive", "receive", "send", "external"],
            [None, "", "Send", "receive ", "refund"],
        ),
        sample_value(
            [100, 500, "500.01", "1000.01", 95_000, None], [0, "0.01", -700, 250_000]
        ),
        sample_value(
            [0, 100, "189999.99", 190_000, 200_000, 95_000, None, None],
            [-195_000, "200000.01"],
        ),
        sample_value([None, 1000, 1100], [-5, 0]),
        customer_phone_number=sample_value(
            [
                "01011111111",
                "+201011111111",
                "201222222222",
                "1533333333",
                f"0114444444{rng.randrange(10)}",
            ],
            [
                None,
                "",
                "+20",
                "unknown",
                "٠١٠١١١١١١١١",
                "01011111111\n",
                "+20101111111199",
                "😀" * 10,
            ],
        ),
        customer_name=sample_value(
            ["Amal", "Badr", " amal  ", "AMAL"],
            [None, "", " ", "Émile", "Émile", "～", "😀"],
        ),
        timestamp_text=sample_value(
            [f"{timestamp:%Y-%m-%d %H:%M:%S}", f"{timestamp:%d/%m/%Y %H:%M:%S}"],
            [None, *malformed_timestamps, *out_of_range_timestamps],
        ),
        commission=money(sample_value([5, -5, 10], [None, 0])),
        myphone=sample_value(
            ["01000000001", "01000000001", "01200000002", "01100000003"],
            [None, "", "01", " 01000000001"],
        ),
        branch_name=sample_value(
            ["Harbor", "Harbor", "Market"], [None, "", "harbor", "Harbor ", "Étoile"]
        ),
        is_cashout_row=sample_value([False], [True, None]),
        source_file=sample_value(
            [f"{timestamp:%Y/%m/day_%Y-%m-%d}.csv"],
            ["extra.csv", "a_2026-02-30.csv", "a_2026-03-01.csv.tmp"],
        ),
    )


def generate_edge_case_history(seed: int, size: int) -> list[dict]:
    """Generate edge-case rows with sparse IDs, skewed so that duplicates of one row make up a third of the table."""
    rng = random.Random(seed)
    rows = [
        generate_edge_case_row(rng, txn_id)
        for txn_id in [*rng.sample(range(-20, 2 * size), size - 1), 2**53 + 1]
    ]
    rows += rng.choices(rows, k=size // 10)
    rows += [slip(2 * size + 5, balance=None)] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def generate_edge_case_backlog(seed: int, size: int) -> list[dict]:
    """Generate edge-case backlog entries whose transaction IDs are often null or duplicated."""
    rng = random.Random(seed)
    ids = (rng.randrange(size) if rng.random() < 0.9 else None for _ in range(size))
    return add_row_numbers(
        (generate_edge_case_row(rng, transaction_id) for transaction_id in ids),
        "entry_id",
    )


def generate_edge_case_corrections(seed: int, size: int, ids: range) -> list[dict]:
    """Generate corrections with key conflicts, timestamp ties, duplicates and unknown or null transaction IDs."""
    rng = random.Random(seed)
    timestamps = [
        None,
        *(datetime(2026, 1, day, tzinfo=timezone.utc) for day in (1, 2, 3)),
    ]
    rows = (
        {
            "corrected_at": rng.choice(timestamps),
            "is_deletion": rng.choice([True, False, False, None]),
            **generate_edge_case_row(
                rng, rng.choice(ids) if rng.random() < 0.95 else None
            ),
        }
        for _ in range(size)
    )
    rows = add_row_numbers(rows, "correction_id")
    return rows + rng.choices(rows, k=size // 10)


def format_export_line(row: Mapping) -> str:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value).replace("\n", "")
        return (
            '"' + text.replace('"', '\\"') + '"' if "," in text or '"' in text else text
        )

    return ",".join(format_field(row[column]) for column in RAW_COLUMNS)


def export_lines(files: Mapping[str, list[str]]) -> list[dict]:
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def write_tables(data_dir: Path, **tables: list[dict]) -> None:
    """Write the input tables to ``data_dir`` as Parquet. Omitted tables are written with no rows."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    lines = [format_export_line(row) for row in generate_edge_case_history(seed, 40)]
    files = {
        "2024/03/day_2024-03-01.csv": [
            EXPECTED_HEADER,
            *lines[:30],
            "",
            " \t",
            "900,send",
            lines[0] + ",extra",
        ],
        "2024/03/a b+c%20_2024-02-30.csv": [
            "",
            "Other,Labels",
            *lines[30:],
            '?,send,n/a,,"Al, \\"B\\"",1.005,,,,,,no',
        ],
        "2024/03/_hidden.csv": [EXPECTED_HEADER, "901,receive,-1.005,,,,,,,,,TRUE"],
        "2024/03/header_only.csv": [EXPECTED_HEADER],
        "2024/03/blank.csv": ["", "  "],
        "2024/03/old/day_2024-03-01.csv": [EXPECTED_HEADER, *lines[:3]],
        "2024/03/day.CSV": [EXPECTED_HEADER, *lines[:3]],
        "2024/day.csv": [EXPECTED_HEADER, *lines[:3]],
    }
    write_tables(
        data_dir,
        wallet_transactions=generate_edge_case_history(seed, 300),
        paper_entries=generate_edge_case_backlog(seed, 400),
        transaction_corrections=generate_edge_case_corrections(
            seed, 80, range(-25, 90)
        ),
        export_lines=export_lines(files),
    )
