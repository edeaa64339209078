"""Check that large-input plans, which salt joins and slice sequences, return the same rows as the default plans."""

from functools import partial

import pytest

from tests.comparison import assert_rows_equal
from tillbook.llm import queries
from tillbook.session import run_concurrently


@pytest.mark.parametrize(
    "query", [queries.toxicity_scores, queries.near_copy_groups, queries.source_mix]
)
def test_large_input_plan_matches_default_plan(spark, sliced_spark, small_data, query):
    def collect_rows(session):
        return query(session, small_data).collect()

    assert_rows_equal(
        *run_concurrently(
            spark, partial(collect_rows, spark), partial(collect_rows, sliced_spark)
        )
    )
