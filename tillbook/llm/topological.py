"""Stable topological sort within groups of any size. Rows that are already in order keep their positions.

A node's ``ready`` value is the maximum position over itself and all its dependencies, and its ``depth`` is the length
of its longest dependency chain. Sorting by both places it after its parents. Kahn's algorithm computes them within
slices of consecutive nodes, so a typical group takes one pass. A group that spans several slices takes an extra pass
each time its longest chain crosses a slice boundary.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.operators.joins import lookup
from tillbook.operators.sequences import Sequences
from tillbook.sources.scratch import materialize_observed

_STATE_SCHEMA = pa.schema(
    {
        "node": pa.string(),
        "group": pa.string(),
        "parents": pa.list_(pa.string()),
        **dict.fromkeys(("position", "task", "ready", "depth"), pa.int64()),
    }
)


def topological_steps(
    nodes: DataFrame, order_by: Sequence[str], slice_size: int = 20_000
) -> DataFrame:
    """Assign each ``node`` a zero-based ``step`` in its ``group``: after its ``parents``, otherwise by ``order_by``.

    Node and group IDs are strings, and ``nodes`` must be materialized and distinct. Nodes that depend on a cycle or an
    unknown node, directly or transitively, are omitted.
    """
    num_nodes = nodes.count()
    num_tasks = max(
        math.ceil(num_nodes / slice_size),
        int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    numbered_df = (
        Sequences.of(nodes, ["group"], [*order_by, "node"], num_nodes)
        .with_row_number("position")
        .rows
    )
    task = F.pmod(F.hash("group") + F.floor(F.col("position") / slice_size), num_tasks)
    pending_df = numbered_df.withColumns(
        {"task": task, "ready": F.col("position"), "depth": F.lit(0)}
    ).select(*_STATE_SCHEMA.names)

    is_resolved = F.size("parents") == 0
    resolved_dfs = []
    while True:
        updated_df = pending_df.groupBy("task").applyInArrow(
            _resolve_local_dependencies, from_arrow_schema(_STATE_SCHEMA)
        )
        state_df, metrics = materialize_observed(
            updated_df, settled=F.count_if(is_resolved), nodes=F.count("*")
        )
        resolved_dfs.append(state_df.where(is_resolved).drop("parents"))
        if metrics["settled"] in (0, metrics["nodes"]):
            break
        pending_df = _propagate_resolved(state_df.where(~is_resolved), resolved_dfs[-1])

    ordered = Sequences.of(
        reduce(DataFrame.unionByName, resolved_dfs),
        ["group"],
        ["ready", "depth", "position"],
    )
    return ordered.with_row_number("step").rows.select(
        "node", (F.col("step") - 1).alias("step")
    )


def _resolve_local_dependencies(table: pa.Table) -> pa.Table:
    """Run Kahn's algorithm to remove every dependency that can be resolved within this table."""
    nodes = table.to_pylist()
    children = defaultdict(list)
    for node in nodes:
        node["parents"] = set(node["parents"])
        for parent in node["parents"]:
            children[parent].append(node)
    stack = [node for node in nodes if not node["parents"]]
    while stack:
        parent = stack.pop()
        for child in children[parent["node"]]:
            child.update(
                ready=max(child["ready"], parent["ready"]),
                depth=max(child["depth"], parent["depth"] + 1),
            )
            child["parents"].remove(parent["node"])
            if not child["parents"]:
                stack.append(child)
    return pa.Table.from_pylist(nodes, _STATE_SCHEMA)


def _propagate_resolved(pending_df: DataFrame, resolved_df: DataFrame) -> DataFrame:
    """Remove dependencies that other tasks just resolved, propagating their ``ready`` and ``depth`` values."""
    parents_df = resolved_df.select("node", "ready", "depth").toDF(
        "parent", "parent_ready", "parent_depth"
    )
    edges_df = lookup(
        pending_df.withColumn("parent", F.explode("parents")).drop("parents"),
        parents_df,
        ["parent"],
    )
    return edges_df.groupBy("node", "group", "position", "task").agg(
        F.collect_list(F.when(F.col("parent_ready").isNull(), F.col("parent"))).alias(
            "parents"
        ),
        F.max(F.greatest("ready", "parent_ready")).alias("ready"),
        F.max(F.greatest("depth", F.col("parent_depth") + 1)).alias("depth"),
    )
