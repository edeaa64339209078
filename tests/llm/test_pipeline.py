from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_input_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tillbook.llm.queries import benchmark_leaks, near_copy_groups
from tillbook.llm.tables import read_documents
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize


def test_each_stage_consumes_previous_stage_output(spark, small_data, tmp_path):
    corpus = read_documents(spark, small_data)
    shards_dir = str(tmp_path / "shards")
    docs, ids = (
        corpus.union(documents(spark, [(-1, "4711 0815"), (-2, "ξένο κείμενο")])),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == corpus.dtypes
        docs = materialize(stage(spark, docs, small_data))
        ids[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())

    contaminated_ids = Counter(
        row.doc_id
        for row in benchmark_leaks(spark, small_data).filter("contaminated").collect()
    )
    assert ids["language_id"] == Counter(row.doc_id for row in corpus.collect())
    assert ids["jaccard_join"] == Counter(
        {row.component_id for row in near_copy_groups(spark, small_data).collect()}
    )
    assert (
        ids["decontamination"]
        == ids["jaccard_join"] - contaminated_ids
        != ids["jaccard_join"]
        != ids["language_id"]
    )
    assert (
        ids["mixing"].keys() < ids["decontamination"].keys()
        and 1 < max(ids["mixing"].values()) <= 3
    )
    assert ids["sharding"] == ids["mixing"]

    pipeline_df, _ = run_concurrently(
        spark,
        partial(corpus_pipeline.run, spark, small_data),
        partial(corpus_pipeline.main, [small_data, shards_dir]),
    )
    written_df = spark.read.parquet(shards_dir).select(docs.columns)
    assert (
        Counter(pipeline_df.collect())
        == Counter(written_df.collect())
        == Counter(docs.collect())
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, small_data, name, stage):
    rows = stage(
        spark,
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS)),
        small_data,
    ).collect()
    expected_counts = {
        "language_id": 6,
        "jaccard_join": 9,
        "decontamination": 11,
        "mixing": 23,
        "sharding": 11,
    }
    assert len(rows) == expected_counts[name] and {row[:5] for row in rows} <= set(
        EDGE_CASE_DOCUMENTS
    )
    assert_input_columns_preserved(
        rows, {"size", "shard", "slot"} if name == "sharding" else ()
    )
    assert stage(spark, documents(spark, []), small_data).collect() == []
