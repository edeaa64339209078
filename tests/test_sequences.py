import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import assert_dataframes_equal
from tests.rows import to_arrow_table
from tillbook.operators.cuts import ROWS_PER_SLICE_SETTING, Cuts
from tillbook.operators.sequences import Sequences


@pytest.mark.parametrize("rows_per_slice", [1, 7, 10_000])
@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_windows_match_native_windows(spark, configure, keys, rows_per_slice):
    configure(ROWS_PER_SLICE_SETTING, rows_per_slice)
    rng = random.Random(rows_per_slice)
    rows = [
        {
            "key": rng.choice(["hot", "hot", None, "", '"\\😀', str(step)]),
            "step": step,
            "value": rng.choice([None, -3, 8]),
        }
        for step in [None, -(2**63), 2**63 - 1, *range(120)]
    ]
    df = spark.createDataFrame(
        to_arrow_table(rows, "key string, step bigint, value bigint")
    )
    value_col = F.col("value")
    actual = (
        Sequences.of(df, keys, ["step"])
        .with_row_number("place")
        .with_previous(value_col, "back_1", "back_2", "back_3")
        .with_running_sum("so_far", value_col)
        .with_running_max("peak", F.col("so_far"))
    )
    window = Window.partitionBy(*keys).orderBy("step")
    expected = (
        df.withColumn("place", F.row_number().over(window).cast("bigint"))
        .withColumns(
            {
                f"back_{offset}": F.lag(value_col, offset).over(window)
                for offset in (1, 2, 3)
            }
        )
        .withColumn("so_far", F.sum(value_col).over(window))
        .withColumn("peak", F.max("so_far").over(window))
    )
    assert_dataframes_equal(actual.rows, expected)


@pytest.mark.parametrize(
    "hot_step", ["id", "0"], ids=["one key", "one group of copies"]
)
def test_skewed_key_is_split_across_partitions(spark, configure, hot_step):
    configure(ROWS_PER_SLICE_SETTING, 500)
    configure("spark.sql.shuffle.partitions", 40)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    key_expr = "if(id < 15000, -1, id % 500) AS key"
    step_expr = f"if(id < 15000, {hot_step}, id) AS step"
    df = spark.range(30_000).selectExpr(key_expr, step_expr)
    numbered_df = Sequences.of(df, ["key"], ["step"]).with_row_number("place").rows
    partitions = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.max("place"))
        .collect()
    )
    assert max(partition["rows"] for partition in partitions) < 4_000
    assert sorted(
        row["place"] for row in numbered_df.filter("key = -1").collect()
    ) == list(range(1, 15_001))


def test_assigns_correct_slice_with_thousands_of_boundaries(spark, configure):
    configure(ROWS_PER_SLICE_SETTING, 1)
    df = spark.range(5_000)
    sliced_df = Cuts.sample(df, ["id"], 5_000).with_slice(df, "slice")
    assert sliced_df.filter("slice = id").count() == 5_000


def test_empty_input_returns_no_rows(spark, sliced):
    assert (
        Sequences.of_computed(spark.range(0), [], ["id"])
        .with_row_number("place")
        .rows.collect()
        == []
    )
