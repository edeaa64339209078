import random

from pyspark.sql import functions as F

from tests import brute_force
from tests.rows import to_arrow_table
from tillbook.operators.graphs import connected_components, follow_pointers, star_edges


def test_connected_components_match_brute_force_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(300)] + [
        (1000, leaf) for leaf in range(1001, 1100)
    ]
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(120)]
    edges_df = spark.createDataFrame(
        to_arrow_table(({"a": a, "b": b} for a, b in edges * 2), "a bigint, b bigint")
    )
    assert brute_force.group_by_label(
        connected_components(edges_df).collect()
    ) == brute_force.components(edges)


def test_connected_components_ignores_self_loops(spark):
    assert (
        connected_components(spark.range(3).selectExpr("id AS a", "id AS b")).collect()
        == []
    )


def test_star_edges_emits_one_edge_per_group_member(spark):
    df = spark.range(1001).withColumn("group", F.col("id") < 1000)
    assert sorted(star_edges(df, "id", ["group"]).collect()) == [
        (0, node) for node in range(1000)
    ]


def test_follow_pointers_returns_only_nodes_reachable_from_start_nodes(spark):
    pointer_sql = "if(id < 197, id + 3, NULL) AS next"
    nodes_df = spark.range(200).selectExpr(
        "id AS node", pointer_sql, "id IN (1, 150) AS is_start"
    )
    assert {node for (node,) in follow_pointers(nodes_df).collect()} == {
        *range(1, 200, 3),
        *range(150, 200, 3),
    }
