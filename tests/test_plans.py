"""Tests for the query plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from tillbook.analytics.customers import get_top_customers
from tillbook.layers.books import Books
from tillbook.layers.facts import transaction_fact
from tillbook.operators.sequences import Sequences
from tillbook.sources.scratch import materialize


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_sliced_repair_uses_single_shuffle_sort_and_window(
    spark, small_data, sliced, plan_of
):
    plan = plan_of(Books.of_history(spark, small_data).ledger)
    assert [
        len(re.findall(rf"- {operator} ", plan))
        for operator in ("Exchange", "Sort", "Window")
    ] == [1, 1, 1]
    assert "Python" not in plan


def test_shift_metrics_scan_history_once_and_prune_customer_columns(
    spark, small_data, plan_of
):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)",
        plan_of(Books.of_history(spark, small_data).shifts, "formatted"),
    )
    assert "customer" not in read_schema and "source_file" not in read_schema


def test_top_customers_limit_is_applied_before_shuffle(spark, small_data, plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan_of(get_top_customers(Books.of_history(spark, small_data).ledger)),
    )


def test_selective_filter_does_not_collapse_scan_to_single_task(spark, plan_of):
    filtered_df = materialize(spark.range(100_000, numPartitions=8)).filter(
        "id % 20000 = 0"
    )
    plan = plan_of(
        Sequences.of(filtered_df, [], ["id"], 5).with_row_number("place").rows
    )
    assert "Coalesce" not in plan and re.search(
        "Exchange SinglePartition.*Filter.*Scan", plan, re.DOTALL
    )


def test_fact_dimension_lookups_share_one_sample(
    spark, small_data, sliced, monkeypatch
):
    books = Books.of_history(spark, small_data)
    ledger = materialize(books.ledger)
    dimensions = books.dimensions
    calls, sample = [], type(ledger).sample
    monkeypatch.setattr(
        type(ledger),
        "sample",
        lambda *args, seed: calls.append(seed) or sample(*args, seed=seed),
    )
    transaction_fact(ledger, dimensions)
    assert len(calls) == 1
