"""Tests that every query with a reference SQL statement returns exactly the same result as that statement."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from threading import Lock

import pytest

from tests.comparison import assert_matches_sql
from tillbook.cli import discover_queries
from tillbook.sql_checks import statement, list_statement_names

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_statement_names()]
CASES = [
    (dataset, name) for dataset in ("sample", "awkward") for name in QUERIES_WITH_SQL
]


@pytest.fixture(scope="module")
def comparisons(
    request, spark, sliced_spark, small_data, awkward_data
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since each is too small to use more than one core."""
    setups = {"sample": (spark, small_data), "awkward": (sliced_spark, awkward_data)}
    locks = {name: Lock() for name in QUERIES_WITH_SQL}

    def compare(rows: str, name: str) -> None:
        session, data_dir = setups[rows]
        # Concurrent runs of the same query could collide on catalog names.
        with locks[name]:
            assert_matches_sql(
                QUERIES[name](session, data_dir), statement(name), data_dir
            )

    selected_cases = (
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    )
    pool = ThreadPoolExecutor(5)
    yield {
        (case["rows"], case["name"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("rows", "name"), CASES)
def test_query_matches_reference_sql(comparisons, rows, name):
    comparisons[rows, name].result()


@pytest.mark.parametrize("name", ["bronze_transactions", "stream_bronze_ingest"])
@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_bronze_has_all_rows_and_one_ingestion_timestamp_per_file(
    spark, request, name, data
):
    data_dir = request.getfixturevalue(data)
    bronze_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(
        bronze_df.drop("ingestion_timestamp"),
        statement("bronze_without_load_time"),
        data_dir,
    )
    load_times = (
        bronze_df.select("source_file", "ingestion_timestamp").distinct().collect()
    )
    assert all(loaded_at is not None for _, loaded_at in load_times)
    assert len(load_times) == len({file for file, _ in load_times})
    assert (len({loaded_at for _, loaded_at in load_times}) == 1) == (
        name == "bronze_transactions"
    )
