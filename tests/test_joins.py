import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tillbook.operators.cuts import ROWS_PER_SLICE_SETTING
from tillbook.operators.joins import BROADCAST_BYTES_SETTING, lookup
from tillbook.sources.scratch import materialize


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_lookup_matches_plain_join(spark, sliced, how, null_safe):
    key_sql = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    df = spark.range(600, numPartitions=12).selectExpr("id", key_sql)
    lookup_df = materialize(
        spark.range(200).selectExpr("nullif(id div 2, 0) AS key", "id AS value")
    )
    expected_df = df.join(
        lookup_df,
        df.key.eqNullSafe(lookup_df.key) if null_safe else df.key == lookup_df.key,
        how,
    )
    assert_rows_equal(
        lookup(df, lookup_df, ["key"], how, null_safe=null_safe).collect(),
        expected_df.drop(lookup_df.key).collect(),
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1_000_000, True), (1_000, False)])
def test_lookup_avoids_partition_skew_with_or_without_broadcast(
    spark, configure, capsys, limit, is_broadcast
):
    configure(BROADCAST_BYTES_SETTING, limit)
    configure(ROWS_PER_SLICE_SETTING, 500)
    configure("spark.sql.shuffle.partitions", 40)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(30_000, numPartitions=60).selectExpr(
        "if(id < 15000, 0, id) AS key"
    )
    joined_df = lookup(
        skewed_df,
        materialize(spark.range(30_000).selectExpr("id AS key", "id AS value")),
        ["key"],
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("value").alias("rows"))
        .collect()
    )
    assert sum(row["rows"] for row in partition_counts) == 30_000
    assert max(row["rows"] for row in partition_counts) < 4_000
    joined_df.explain()
    assert ("SortMergeJoin" not in capsys.readouterr().out) == is_broadcast
