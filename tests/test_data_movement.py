"""Tests that jobs shuffle, sort and write only what they need, and that per-task data stays bounded as input grows."""

import re
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.rows import (
    to_arrow_table,
    backlog,
    create_corrections_df,
    history,
    add_row_numbers,
    slip,
)
from tillbook.layers.facts import with_customer_key
from tillbook.layers.silver import deduplicate_transactions, repair_ledger, standardize
from tillbook.models.churn import customer_snapshots
from tillbook.operators.cuts import ROWS_PER_SLICE_SETTING, ROWS_PER_TASK_SETTING
from tillbook.operators.joins import BROADCAST_BYTES_SETTING
from tillbook.operators.key_sets import KeySet
from tillbook.operators.sequences import Sequences
from tillbook.plans.consolidation import merge_sources
from tillbook.plans.corrections import apply_corrections, stage_history
from tillbook.plans.live_ledger import LiveLedger
from tillbook.plans.queries import fact_transactions_own_branch, refresh_stops_at_gate
from tillbook.plans.restatement import Restatement, open_books, restate
from tillbook.recovery.customer_matching import match_customers
from tillbook.schema import BACKLOG_SCHEMA, EXPORT_LINES_SCHEMA, PHONE
from tillbook.sources.partitions import Layout, PartitionedTable
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.activity import CustomerVisits, HourlyTakings
from tillbook.streaming.intake import Deduplication
from tillbook.streaming.ledger import ShiftAlerts, WalletBalances
from tillbook.streaming.replay import assign_replay_batches, replay
from tillbook.table_names import LIVE_HISTORY


class CapturedWrite(NamedTuple):
    path: str
    columns: list[str]
    plan: str


def get_shuffled_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\s+Input (.*)", plan)))
    )


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def writes(monkeypatch, plan_of) -> list[CapturedWrite]:
    """Capture the path, columns and physical plan of every Parquet write during the test."""
    captured_writes = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer: DataFrameWriter, path: str, **options) -> None:
        captured_writes.append(
            CapturedWrite(path, writer._df.columns, plan_of(writer._df))
        )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return captured_writes


@pytest.mark.parametrize("limit", [0, 1_000_000], ids=["screened", "broadcast"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_key_set_splits_rows_exactly_despite_bitmask_collisions(
    spark, configure, monkeypatch, limit, null_safe
):
    configure(BROADCAST_BYTES_SETTING, limit)
    monkeypatch.setattr("tillbook.operators.key_sets.MAX_MASKS", 4)
    df = spark.range(600, numPartitions=2).selectExpr(
        "id", "nullif(id div 2, 0) AS key"
    )
    key_set = KeySet(
        spark.range(0, 300, 3, 1).selectExpr("int(nullif(id, 0)) AS key"), null_safe
    )
    matching_ids = {i for i in range(0 if null_safe else 2, 600) if i // 2 % 3 == 0}
    assert sorted(row.id for row in key_set.inside(df).collect()) == sorted(
        matching_ids
    )
    assert sorted(row.id for row in key_set.outside(df).collect()) == sorted(
        set(range(600)) - matching_ids
    )


def test_long_sequence_is_sorted_across_multiple_tasks(spark, configure):
    configure(ROWS_PER_SLICE_SETTING, 50)
    configure(ROWS_PER_TASK_SETTING, 50)
    numbered_df = (
        Sequences.of(spark.range(1000), [], ["id"]).with_row_number("place").rows
    )
    assert numbered_df.filter("place = id + 1").count() == 1000
    assert (
        numbered_df.filter("place > 0")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 15
    )


@pytest.mark.parametrize(("partitions", "is_shuffled"), [(16, False), (1024, True)])
def test_table_write_shuffles_only_with_many_partitions(
    warehouse, writes, partitions, is_shuffled
):
    spark = warehouse.spark
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    df = history(spark, map(slip, range(20)))
    original_max_writers = spark.conf.get(max_writers_key)
    table = PartitionedTable(
        warehouse, "live.rows", Layout(partitions, 1).by_wallet_and_id()
    ).stage_whole(df)
    assert bool(get_shuffled_columns(writes[0].plan)) == is_shuffled
    assert_rows_equal(warehouse.open(table).collect(), df.collect())
    assert spark.conf.get(max_writers_key) == original_max_writers


@pytest.fixture(scope="module")
def voided_and_added(spark) -> Restatement:
    """Restate one wallet with even transaction IDs from 2 to 30, deleting ID 4 and inserting ID 17."""
    warehouse = Warehouse.temporary(spark)
    rows = [slip(i, amount=None, balance=i) for i in range(2, 31, 2)]
    open_books(warehouse, history(spark, rows), Layout(1), with_shifts=False)
    corrections = [
        slip(4, correction_id=1, is_deletion=True),
        slip(17, amount=None, balance=17, correction_id=2),
    ]
    return restate(warehouse, create_corrections_df(spark, corrections))


def test_diff_excludes_rows_that_are_only_renumbered(voided_and_added):
    old_ids, new_ids = (
        [row.transaction_id for row in df.collect()]
        for df in voided_and_added.ledger.altered
    )
    assert sorted(old_ids) == [4, 6, 8, 18, 20] and sorted(new_ids) == [
        6,
        8,
        17,
        18,
        20,
    ]
    assert voided_and_added.ledger.revised.count() == 14


def test_transaction_changes_compares_only_altered_rows(voided_and_added, plan_of):
    changes_df = voided_and_added.transaction_changes().select(
        "transaction_id", "change_type", "is_knock_on"
    )
    assert "BroadcastHashJoin LeftSemi" in plan_of(changes_df)
    expected = [
        (4, "removed", False),
        (6, "changed", True),
        (17, "added", False),
        (18, "changed", True),
    ]
    assert sorted(changes_df.collect()) == expected


def test_history_is_written_and_corrected_without_shuffle(spark, warehouse, writes):
    warehouse.publish(
        stage_history(warehouse, history(spark, map(slip, range(4))), Layout(2, 2))
    )
    apply_corrections(
        warehouse, create_corrections_df(spark, [slip(1, amount=7, correction_id=1)])
    )
    history_writes = [
        write for write in writes if LIVE_HISTORY.replace(".", "/") in write.path
    ]
    assert [get_shuffled_columns(write.plan) for write in history_writes] == [
        set(),
        set(),
    ]
    assert sorted(row.amount for row in warehouse.read(LIVE_HISTORY).collect()) == [
        7,
        100,
        100,
        100,
    ]


@pytest.mark.parametrize("copies", [1, 500])
def test_deduplication_handles_null_and_skewed_ids(spark, sliced, configure, copies):
    configure(ROWS_PER_TASK_SETTING, 100)
    df = history(spark, map(slip, [*range(1000), None, *[7, None] * copies]))
    assert_rows_equal(deduplicate_transactions(df).collect(), set(df.collect()))


def test_wallet_end_state_is_computed_without_sorting_ledger(spark, warehouse, writes):
    revision = LiveLedger(warehouse, Layout(1)).revise(
        standardize(history(spark, [slip(5), slip(2, myphone=None)]))
    )
    (end_state_write,) = (write for write in writes if "resume" in write.columns)
    assert "Sort" not in end_state_write.plan
    end_state_df = warehouse.open(revision.wallet_ends).select(
        "position.*", "resume.ranked", "resume.second_previous"
    )
    assert sorted(end_state_df.collect()) == [(2, 2, None), (5, 2, None)]


def test_only_rows_with_duplicate_ids_are_merged_and_numbered(spark, writes):
    sources = {
        "till": history(spark, map(slip, (1, 2, 3))),
        "paper": history(spark, [slip(2), slip(3, amount=7)]),
    }
    merged_df = merge_sources(sources).select(
        "transaction_id", "entry_id", "amount", "till_rows", "paper_rows"
    )
    assert sorted(merged_df.collect()) == [
        (1, 1, 100, 1, 0),
        (2, 1, 100, 1, 1),
        (3, 1, 7, 0, 1),
        (3, 2, 100, 1, 0),
    ]
    assert [
        spark.read.parquet(write.path).count()
        for write in writes
        if "entry_id" in write.columns
    ] == [3]


def test_snapshot_task_count_scales_with_history_size(spark, configure):
    configure(ROWS_PER_TASK_SETTING, 20)
    df = history(spark, (slip(i, **{PHONE: f"010{i:08}"}) for i in range(400)))
    partition_counts = (
        customer_snapshots(standardize(df))
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_counts) == 20
        and sum(row["count"] for row in partition_counts) == 400 * 12
    )


def test_streaming_deduplication_shuffles_only_ids_and_counts(spark, warehouse, writes):
    job = Deduplication(warehouse, Layout(2, 2))
    for batch_id, ids in enumerate(([1, 2], [2, 3])):
        job.apply(history(spark, map(slip, ids)), batch_id)
    assert set().union(*(get_shuffled_columns(write.plan) for write in writes)) <= {
        "transaction_id",
        "count",
    }
    assert sorted(row.transaction_id for row in job.result().collect()) == [1, 2, 3]


def test_match_keys_unique_to_one_person_are_not_written(spark, writes):
    unrelated_customers = [
        slip(1),
        slip(2, customer_name="Zaki Noor", **{PHONE: "01298765432"}),
    ]
    records_df = match_customers(
        standardize(backlog(spark, unrelated_customers))
    ).records
    assert sorted(row.person_id for row in records_df.collect()) == [1, 2]
    key_paths = [
        write.path
        for write in writes
        if write.columns == ["person", "home", "clue", "key"]
    ]
    assert spark.read.parquet(*key_paths).isEmpty()


def test_visit_merge_task_count_scales_with_input_size(
    spark, warehouse, configure, writes
):
    configure(ROWS_PER_TASK_SETTING, 2)
    job = CustomerVisits(warehouse, Layout(1))
    for batch_id in (0, 1):
        job.apply(history(spark, map(slip, range(batch_id, 40, 2))), batch_id)
    plans = " ".join(write.plan for write in writes if "started_at" in write.columns)
    assert re.findall(r"branch_name#\d+, (\d+)\), REPARTITION", plans) == ["10", "11"]
    assert job.result().select("transactions").collect() == [(40,)]


def test_late_transaction_updates_later_shifts_without_ledger_diff(
    spark, warehouse, writes
):
    job = ShiftAlerts(warehouse, Layout(1))
    next_day = "2024-03-02 09:00:00"
    job.apply(
        backlog(spark, [slip(2, amount=None, balance=1000, timestamp_text=next_day)]), 0
    )
    job.apply(backlog(spark, [slip(1, amount=900, balance=900, entry_id=2)]), 1)
    (affected_shifts_write,) = (
        write for write in writes if write.columns == ["branch_name", "date"]
    )
    assert get_shuffled_columns(affected_shifts_write.plan) == {"branch_name", "date"}
    assert sorted(
        (shift.date.day, shift.profit) for shift in job.result().collect()
    ) == [(1, 10), (2, 5)]


def test_own_branch_customer_lookup_task_count_scales_with_ledger_size(
    spark, configure, plan_of
):
    configure(ROWS_PER_TASK_SETTING, 50)
    df = spark.range(1000).selectExpr(
        f"string(id) AS {PHONE}", "string(-id) AS customer_name", "id AS branch_key"
    )
    joined_df = with_customer_key(
        df, df.withColumn("customer_key", F.col("branch_key") + 1), "branch_key"
    )
    assert re.findall(r"hashpartitioning\(.*, (\d+)\)", plan_of(joined_df)) == [
        "20",
        "20",
    ]
    assert joined_df.filter("customer_key = branch_key + 1").count() == 1000


def test_replay_writes_each_batch_separately_without_sorting(spark, writes):
    df = history(spark, map(slip, range(20)))
    job = replay(HourlyTakings, assign_replay_batches(df, "transaction_id", 2))
    assert [
        "Sort" in write.plan for write in writes if write.columns == df.columns
    ] == [False, False]
    assert job.result().select("transactions").collect() == [(20,)]


def test_only_two_highest_ids_per_wallet_are_ranked(spark, warehouse, monkeypatch):
    ranked_rows = []
    monkeypatch.setattr(
        "tillbook.streaming.ledger.standardize",
        lambda df: ranked_rows.extend(df.collect()) or standardize(df),
    )
    last = slip(9, balance=None)
    other = {"myphone": "01200000002"}
    rows = [
        slip(1),
        slip(2),
        slip(8, balance=500),
        last,
        last,
        slip(None, **other),
        slip(4, balance=None, **other),
    ]
    job = WalletBalances(warehouse, Layout(1))
    job.apply(history(spark, rows), 0)
    assert {row.transaction_id for row in ranked_rows} == {8, 9, None, 4}
    assert sorted(job.result().select("last_id", "last_balance").collect()) == [
        (4, 200),
        (9, 600),
    ]


def test_groups_that_fit_in_one_task_shuffle_once_without_writing_summaries(
    spark, configure, writes, plan_of
):
    configure(ROWS_PER_SLICE_SETTING, 200)
    configure(ROWS_PER_TASK_SETTING, 100)
    df = spark.range(1000).selectExpr("id", "id % 25 AS key")
    numbered_df = (
        Sequences.of(df, ["key"], ["id"])
        .with_previous(F.col("id"), "before")
        .with_row_number("place")
        .rows
    )
    assert writes == []
    assert re.findall(r"hashpartitioning\(.*, (\d+)\)", plan_of(numbered_df)) == ["10"]
    assert (
        numbered_df.filter(
            "place = id div 25 + 1 AND before <=> if(id < 25, NULL, id - 25)"
        ).count()
        == 1000
    )


@pytest.mark.parametrize("busy_wallet", ["01000000001", None])
def test_skewed_wallet_summaries_exclude_tiebreaker_columns(
    spark, configure, writes, busy_wallet
):
    wallets = [busy_wallet, busy_wallet, "01200000002"] * 10 + [busy_wallet] * 270
    rows = (
        slip(i, amount=None, balance=i**2, myphone=wallet)
        for i, wallet in enumerate(wallets)
    )
    df = Warehouse.temporary(spark).store(
        "silver.rows", standardize(history(spark, rows))
    )
    expected = repair_ledger(df, ids_may_clash=True).collect()
    configure(ROWS_PER_SLICE_SETTING, 100)
    assert_rows_equal(repair_ledger(df, ids_may_clash=True).collect(), expected)
    assert [
        "customer_name" in write.plan for write in writes if "_carry" in write.columns
    ] == [False, False]


def test_transactions_use_dictionary_encoding_only_for_low_cardinality_columns(
    spark, warehouse, tmp_path
):
    warehouse.stage("bronze.rows", history(spark, map(slip, range(100))).coalesce(1))
    (file,) = tmp_path.rglob("part-*.parquet")
    columns = {
        column["path_in_schema"]: column
        for column in pq.read_metadata(file).row_group(0).to_dict()["columns"]
    }
    assert (
        columns["branch_name"]["has_dictionary_page"]
        and not columns["timestamp_text"]["has_dictionary_page"]
    )
    assert {column["compression"] for column in columns.values()} == {"ZSTD"}


def test_quality_gate_simulation_loads_bronze_without_shuffle(spark, tmp_path, writes):
    entries = add_row_numbers(
        [slip(1), slip(2, myphone="01200000002", **{PHONE: "unknown"})], "entry_id"
    )
    lines = [
        {"file_path": "2024/03/day.csv", "line_no": line_no, "line_text": "1,receive"}
        for line_no in (1, 2)
    ]
    pq.write_table(
        to_arrow_table(entries, BACKLOG_SCHEMA), tmp_path / "paper_entries.parquet"
    )
    pq.write_table(
        to_arrow_table(lines, EXPORT_LINES_SCHEMA), tmp_path / "export_lines.parquet"
    )
    bronze_df = refresh_stops_at_gate(spark, str(tmp_path)).filter(
        "table_name = 'bronze_transactions'"
    )
    assert sorted(bronze_df.select("run_no", "stored_rows").collect()) == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 1),
    ]
    assert [
        get_shuffled_columns(write.plan) for write in writes if "/bronze/" in write.path
    ] == [set()] * 4


@pytest.mark.parametrize(("share", "is_sorted"), [(1 / 4, False), (1 / 40, True)])
def test_customer_lookup_sorts_only_when_build_side_is_too_large_per_task(
    spark, configure, plan_of, tmp_path, share, is_sorted
):
    df = spark.range(1000).selectExpr(
        "id", f"string(id) AS {PHONE}", "string(-id) AS customer_name"
    )
    df.filter("id < 900").withColumnRenamed("id", "customer_key").write.parquet(
        str(tmp_path / "members")
    )
    configure(ROWS_PER_TASK_SETTING, 50)
    configure(
        BROADCAST_BYTES_SETTING,
        int(share * sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))),
    )
    joined_df = with_customer_key(df, spark.read.parquet(str(tmp_path / "members")))
    plan = plan_of(joined_df)
    assert ("Sort" in plan) == is_sorted and "Broadcast" not in plan
    assert joined_df.filter("customer_key <=> if(id < 900, id, NULL)").count() == 1000


@pytest.mark.parametrize(
    ("limit", "stored_rows"),
    [(1_000_000, 1), (0, 20)],
    ids=["few copies", "many copies"],
)
def test_own_branch_fact_rewrites_history_only_with_many_duplicate_ids(
    spark, configure, tmp_path, writes, limit, stored_rows
):
    configure(BROADCAST_BYTES_SETTING, limit)
    df = history(spark, map(slip, [*range(20), 7, 7]))
    pq.write_table(df.toArrow(), tmp_path / "wallet_transactions.parquet")
    fact_df = fact_transactions_own_branch(spark, str(tmp_path))
    assert sorted(row.transaction_id for row in fact_df.collect()) == list(range(20))
    history_paths = [write.path for write in writes if write.columns == df.columns]
    assert spark.read.parquet(*history_paths).count() == stored_rows
