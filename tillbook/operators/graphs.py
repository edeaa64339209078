"""Graph algorithms as iterative joins. Each runs O(log n) iterations and materializes its state after every one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.cuts import KeySample
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_observed,
)


def star_edges(df: DataFrame, node_col: str, group_cols: Sequence[str]) -> DataFrame:
    """Return edges ``(a, b)`` from each group's minimum node to its members: one per row instead of O(n^2) pairs."""
    hubs = df.groupBy(*group_cols).agg(
        F.min(node_col).alias("a"), F.max(node_col).alias("highest")
    )
    hubs = materialize(hubs.filter(F.col("a") < F.col("highest")).drop("highest"))
    return lookup(df, hubs, group_cols, "inner").select("a", F.col(node_col).alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge ``(a, b)`` to another node with ``component``, a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Every node merges into the node with the lowest hash
    among itself and its neighbours. The hash changes each iteration, so even a chain shrinks by a constant factor.
    """
    mappings = []
    edges, edge_count = materialize_counted(_normalize_edges(edges))
    while edge_count:
        symmetric_edges = edges.union(edges.select("b", "a"))
        node, neighbour = (
            F.struct(
                F.xxhash64(F.lit(len(mappings)), endpoint),
                F.col(endpoint).alias("node"),
            )
            for endpoint in "ab"
        )
        representative = F.min(F.least(node, neighbour))["node"]
        mapping = materialize(
            symmetric_edges.groupBy(F.col("a").alias("node")).agg(
                representative.alias("component")
            )
        )
        mappings.append(mapping)
        edge_sample = KeySample(edges, edge_count)
        contracted_edges = relabel(
            relabel(edges, "a", mapping, edge_sample), "b", mapping, edge_sample
        )
        edges, edge_count = materialize_counted(_normalize_edges(contracted_edges))

    if not mappings:
        return edges.toDF("node", "component")
    # Compose the mappings in reverse, starting from the smallest, so each is joined only once.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = relabel(mapping, "component", labels)
    return labels


def relabel(
    df: DataFrame, node_col: str, labels: DataFrame, sample: KeySample | None = None
) -> DataFrame:
    """Replace each node in ``node_col`` with its ``component`` in ``labels``, leaving unmatched nodes unchanged."""
    labelled_df = lookup(df, labels.toDF(node_col, "_label"), [node_col], sample=sample)
    return labelled_df.withColumn(node_col, F.coalesce("_label", node_col)).drop(
        "_label"
    )


def follow_pointers(nodes: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from an ``is_start`` node, inclusive, by following ``next`` until it is null.

    Uses pointer jumping, so a path of n nodes takes log n iterations. The graph must be acyclic.
    """
    state = nodes.select("node", "next", F.col("is_start").alias("is_reached"))
    is_frontier = F.col("is_reached") & F.col("next").isNotNull()
    while True:
        state, metrics = materialize_observed(state, open_ends=F.count_if(is_frontier))
        if not metrics["open_ends"]:
            return state.filter("is_reached").select("node")
        targets = (
            state.filter(is_frontier)
            .select(F.col("next").alias("node"), F.lit(True).alias("is_target"))
            .distinct()
        )
        next_hops = state.select(
            F.col("node").alias("next"), F.col("next").alias("after_next")
        )
        is_reached = F.col("is_reached") | F.col("is_target").isNotNull()
        state = (
            lookup(state, next_hops, ["next"])
            .join(targets, "node", "left")
            .select(
                "node",
                F.col("after_next").alias("next"),
                is_reached.alias("is_reached"),
            )
        )


def rank_paths(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``head`` of its path and ``place``, its zero-based position in that path.

    Uses pointer jumping along ``previous``. No two nodes may share a predecessor, and nodes on a cycle are excluded.
    """
    is_head = F.col("previous").isNull()
    state = nodes.select(
        "node", F.coalesce("previous", "node"), (~is_head).cast("bigint"), is_head
    )
    state = state.toDF("node", "head", "place", "has_arrived")
    prev_pending_count = None
    while True:
        state, metrics = materialize_observed(
            state, waiting=F.count_if(~F.col("has_arrived"))
        )
        if metrics["waiting"] in (0, prev_pending_count):
            return state.filter("has_arrived").drop("has_arrived")
        next_hops = state.toDF("head", "next_head", "further", "has_arrived")
        jump_updates = {
            "head": F.col("next_head"),
            "place": F.col("place") + F.col("further"),
        }
        state = (
            lookup(state.drop("has_arrived"), next_hops, ["head"])
            .withColumns(jump_updates)
            .select(state.columns)
        )
        prev_pending_count = metrics["waiting"]


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(F.col("a") != F.col("b")).distinct()
