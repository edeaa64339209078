import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_input_columns_preserved,
    documents,
    table,
    with_conflicting_columns,
)
from tillbook.llm.queries import document_shards
from tillbook.llm.sharding import assign_shards, shard_documents, write_shards
from tillbook.llm.tables import read_documents


def assert_shards_balanced_and_contiguous(rows, num_shards, tolerance=0.01):
    sizes, slots = Counter(), defaultdict(list)
    for row in rows:
        sizes[row.shard] += row["size"]
        slots[row.shard].append(row.slot)
    mean = sizes.total() / num_shards
    max_deviation = max(tolerance * mean, *(row["size"] for row in rows))
    assert set(sizes) <= set(range(num_shards))
    assert all(abs(sizes[shard] - mean) <= max_deviation for shard in range(num_shards))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


def test_shards_are_ordered_by_key_and_split_skewed_key_across_tasks(spark, tmp_path):
    rng = random.Random(1)
    hosts = [None, "é", *(f"host{i}" for i in range(300))]
    pages = [
        ("hot" if i % 3 else rng.choice(hosts), i, rng.randrange(200))
        for i in range(30_000)
    ]
    pages_df = table(spark, pages, "host string, id int, bytes int")
    sharded_df = assign_shards(
        pages_df,
        7,
        [F.col("host"), F.col("id")],
        F.col("bytes"),
        0.001,
        task_bytes=150_000,
    )
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )

    result = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert [row[:3] for row in result] == sorted(
        pages, key=lambda page: (page[0] or "", page[1])
    )
    assert_shards_balanced_and_contiguous(result, 7, 0.001)
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=3").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) == 3 and slots == list(range(len(slots)))


def test_all_edge_case_rows_are_assigned_a_shard(spark):
    rows = shard_documents(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS)), 24
    ).collect()
    assert Counter(row[:5] for row in rows) == Counter(EDGE_CASE_DOCUMENTS)
    assert all(row["size"] == len((row.text or "").encode()) + 8 for row in rows)
    assert_shards_balanced_and_contiguous(rows, 24)
    assert_input_columns_preserved(rows, {"size", "shard", "slot"})


def test_empty_input_produces_no_shards(spark):
    assert shard_documents(documents(spark, []), 24).collect() == []


def test_document_shards_colocates_small_duplicate_groups(spark, medium_data):
    texts = dict(read_documents(spark, medium_data).select("doc_id", "text").collect())
    rows = document_shards(spark, medium_data).collect()
    assert {row.doc_id: row.text_crc32 for row in rows} == {
        i: zlib.crc32(text.encode()) for i, text in texts.items()
    }
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert_shards_balanced_and_contiguous(rows, 24)
