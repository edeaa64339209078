import os
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_matches_sql, assert_dataframes_equal
from tests.rows import (
    to_arrow_table,
    generate_edge_case_history,
    backlog,
    export_lines,
    history,
    slip,
)
from tillbook.layers.books import Books
from tillbook.schema import EXPORT_LINES_SCHEMA, HISTORY_SCHEMA
from tillbook.sources.archive import RestoredExports
from tillbook.sources.exports import stream_exports
from tillbook.sources.partitions import Layout
from tillbook.sql_checks import statement
from tillbook.streaming.activity import CustomerVisits, HourlyTakings
from tillbook.streaming.intake import BronzeIngest, Deduplication
from tillbook.streaming.ledger import LedgerRepair, ShiftAlerts, WalletBalances
from tillbook.streaming.runner import FILE_SOURCE_OPTIONS
from tillbook.table_names import BRONZE, LIVE_ALERT_LOG, LIVE_LEDGER

LAYOUT = Layout(partitions=16, ids_per_partition=10, days_per_partition=1)


def at(transaction_id: int, minutes: float) -> dict:
    """Build a transaction timestamped ``minutes`` after 2024-03-01 23:00."""
    return slip(
        transaction_id,
        timestamp_text=str(datetime(2024, 3, 1, 23) + timedelta(minutes=minutes)),
    )


def feed(job, *batches: list[dict], frame=history):
    for batch_id, rows in enumerate(batches):
        job.apply(frame(job.warehouse.spark, rows), batch_id)
    return job.result()


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_failed_batch_is_applied_exactly_once_after_restart(
    spark, warehouse, tmp_path, published
):
    class FailingLedgerRepair(LedgerRepair):
        def apply(self, batch_df, batch_id):
            if published:
                super().apply(batch_df, batch_id)
            else:
                self.stage(batch_df)
            raise ConnectionError("lost")

    rows = [slip(1), slip(2, balance=None)]
    (tmp_path / "feed").mkdir()
    pq.write_table(
        to_arrow_table(rows, HISTORY_SCHEMA), tmp_path / "feed/first.parquet"
    )
    stream = spark.readStream.schema(HISTORY_SCHEMA).parquet(str(tmp_path / "feed"))
    with pytest.raises(StreamingQueryException, match="lost"):
        FailingLedgerRepair(warehouse, LAYOUT).catch_up(stream)
    restarted_job = LedgerRepair(warehouse, LAYOUT)
    restarted_job.catch_up(stream)
    assert_dataframes_equal(restarted_job.result(), Books(history(spark, rows)).ledger)


def test_ingests_export_with_old_modification_time(spark, warehouse, tmp_path):
    job = BronzeIngest(warehouse)
    landing_dir = tmp_path / "landing"
    for transaction_id, year in enumerate((2026, 2016)):
        file = landing_dir / f"{year}/01/day_{year}-01-01.csv"
        file.parent.mkdir(parents=True)
        file.write_text(f"header\n{transaction_id},send\n")
        os.utime(file, (datetime(year, 1, 1).timestamp(),) * 2)
        job.catch_up(stream_exports(spark, str(landing_dir), FILE_SOURCE_OPTIONS))
    assert sorted(job.result().select("transaction_id", "year").collect()) == [
        (0, 2026),
        (1, 2016),
    ]


def test_multi_volume_export_lands_in_one_wave_with_one_ingestion_timestamp(
    spark, warehouse, tmp_path
):
    lines = to_arrow_table(
        export_lines({"2024/03/long.csv": ["header", *map(str, range(10))]}),
        EXPORT_LINES_SCHEMA,
    )
    exports = RestoredExports(
        spark.createDataFrame(lines),
        str(tmp_path / "exports"),
        waves=3,
        lines_per_volume=4,
    )
    job, row_counts = BronzeIngest(warehouse), set()
    for wave in range(3):
        exports.land(wave)
        job.catch_up(
            stream_exports(
                spark,
                exports.landing,
                FILE_SOURCE_OPTIONS | {"maxBytesPerTrigger": "1"},
            )
        )
        row_counts.add(job.result().count() if BRONZE in warehouse else 0)
    assert row_counts - {0} == {10} and warehouse.release().progress[job.name] == 2
    assert (
        job.result().select("source_file", "ingestion_timestamp").distinct().count()
        == 1
    )


@pytest.mark.parametrize(
    "job_type",
    [LedgerRepair, ShiftAlerts, WalletBalances, HourlyTakings, CustomerVisits],
)
def test_empty_batches_are_no_ops(warehouse, job_type):
    assert feed(job_type(warehouse, LAYOUT), [], [slip(1)], []).count() == 1


@pytest.mark.parametrize(
    ("job_type", "name"),
    [
        (LedgerRepair, "stream_ledger_repair"),
        (WalletBalances, "stream_wallet_balances"),
        (HourlyTakings, "stream_hourly_takings"),
        (CustomerVisits, "stream_customer_visits"),
    ],
)
def test_edge_cases_match_sql_across_many_partitions(
    warehouse, awkward_data, job_type, name
):
    rows = pq.read_table(f"{awkward_data}/wallet_transactions.parquet").to_pylist()
    result = feed(job_type(warehouse, LAYOUT), rows[:200], rows[200:205], rows[205:])
    assert_matches_sql(result, statement(name), awkward_data)


def test_stream_rejects_table_written_by_another_job(spark, warehouse):
    warehouse.store(BRONZE, history(spark, [slip(1)]))
    with pytest.raises(ValueError, match="written by another job"):
        feed(BronzeIngest(warehouse), [slip(1)])
    assert warehouse.read(BRONZE).count() == 1


def test_removes_duplicates_within_and_across_batches(spark, warehouse):
    rows = generate_edge_case_history(seed=2, size=40)
    result = feed(Deduplication(warehouse, LAYOUT), rows[:30], rows[20:], [], rows[:30])
    assert_dataframes_equal(result, history(spark, rows).distinct())


def test_in_order_rows_append_and_late_row_rewrites_only_subsequent_rows(
    spark, warehouse
):
    job = LedgerRepair(warehouse, LAYOUT)
    in_order_row = slip(85, amount=None, balance=500)
    late_row = slip(81, amount=7, balance=None)
    batches = [[slip(1), slip(42, balance=None)], [in_order_row], [late_row]]
    folders = []
    for batch_id, rows in enumerate(batches):
        job.apply(history(spark, rows), batch_id)
        folders.append(set(warehouse.table(LIVE_LEDGER).folders))
    assert folders[0] < folders[1]
    assert folders[1] & folders[2] == folders[0]
    assert_dataframes_equal(
        job.result(), Books(history(spark, sum(batches, []))).ledger
    )


def test_late_transaction_clears_next_shift_alert(warehouse):
    next_day = {"timestamp_text": "2024-03-02 09:00:00"}
    on_time_rows = [
        slip(3, balance=300, cash=800, entry_id=1, **next_day),
        slip(4, balance=400, cash=600, entry_id=2, **next_day),
    ]
    late_rows = [
        slip(1, balance=100, cash=1000, entry_id=3),
        slip(2, balance=200, cash=800, entry_id=4),
    ]
    shifts = feed(
        ShiftAlerts(warehouse, LAYOUT), on_time_rows, late_rows, frame=backlog
    )
    assert (
        shifts.select("entries", "difference", "alert").collect() == [(2, 0, None)] * 2
    )
    events = (
        warehouse.read(LIVE_ALERT_LOG)
        .orderBy("logged_at")
        .select("event", "alert", "difference")
    )
    assert events.collect() == [("raised", "surplus", 200), ("cleared", "surplus", 0)]


def test_late_row_backfills_balance_without_replacing_latest_row(warehouse):
    latest = slip(9, amount=500, balance=None)
    wallets = feed(
        WalletBalances(warehouse, LAYOUT),
        [latest, slip(1)],
        [slip(8, balance=189_500)],
        [latest, slip(2)],
    )
    assert wallets.select(
        "last_id", "last_balance", "available", "headroom"
    ).collect() == [(9, 190_000, 0, 200_000)]


def test_late_row_is_counted_once_in_its_event_time_hour(warehouse):
    revenue = feed(
        HourlyTakings(warehouse, LAYOUT),
        [at(1, 0), at(2, 99_999)],
        [at(1, 0), at(3, 59.5)],
    )
    assert revenue.orderBy("hour_start").select(
        "transactions", "commission"
    ).collect() == [(2, 10), (1, 5)]


def test_late_row_merges_visits_across_midnight_within_session_gap(warehouse):
    visits = feed(
        CustomerVisits(warehouse, LAYOUT),
        [at(1, 20), at(2, 80), at(3, 110.5)],
        [at(4, 50), at(1, 20)],
    )
    assert [visit.transactions for visit in visits.orderBy("started_at").collect()] == [
        3,
        1,
    ]


def test_late_row_merges_into_multi_day_visit(warehouse):
    long_visit = [at(i, i * 30) for i in range(1, 200)]
    visits = feed(CustomerVisits(warehouse, LAYOUT), long_visit, [at(0, 0)])
    assert visits.select("started_at", "transactions").collect() == [
        (datetime(2024, 3, 1, 23), 200)
    ]
