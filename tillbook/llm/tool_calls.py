"""Convert logged tool calls and their results into ordered, validated training records."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillbook.llm.json_values import (
    Schema,
    canonical,
    check_schema,
    parse,
    iter_violations,
)
from tillbook.llm.topological import topological_steps
from tillbook.sources.scratch import materialize


def link_tool_calls(
    calls: DataFrame,
    results: DataFrame,
    schemas: Mapping[str, Schema],
    slice_calls: int = 20_000,
) -> DataFrame:
    """Join calls to results on ``conv_id`` and ``call_id``, and topologically sort each conversation's calls.

    Calls also have ``turn``, ``tool``, JSON ``arguments`` and ``depends_on``, the IDs of the calls whose results they
    use. Results have ``turn`` and ``content``. ``schemas`` maps each tool to its JSON Schema.

    The output has one row per ID, with ``conv_id``, ``call_id``, ``tool`` and:

    - ``step``: the zero-based position, ordered by turn and ID but after all dependencies; null for a result without
      a call, and for a call that depends on a cycle or an unknown ID;
    - ``record``: the call and its result as canonical JSON; unparseable values are kept as strings;
    - ``problems``: the sorted validation errors; an empty list means the row is valid for training.

    Exact duplicates are dropped. If different rows share an ID, the first by turn and then by content is kept, and the
    conflict is reported. Rows without an ID are never matched. A null ``conv_id`` is a regular conversation, null turns
    sort first, and null dependencies are ignored. Either table may be empty, and other columns are ignored. A
    conversation never has to fit in one task: at most ``slice_calls`` of its calls are sorted together.
    """
    for schema in schemas.values():
        check_schema(schema)
    depends_on = F.array_sort(
        F.array_distinct(F.array_compact(F.coalesce("depends_on", F.array())))
    )
    calls = _deduplicate_by_id(
        calls,
        "call",
        "tool",
        "arguments",
        depends_on.cast("array<string>").alias("depends_on"),
    )
    calls = materialize(calls)
    results = _deduplicate_by_id(results, "result", "content")

    parents = F.transform(
        "call.depends_on", lambda parent: _node_id(F.col("call.conv_id"), parent)
    )
    group = F.col("call.conv_id").cast("string")
    graph_df = calls.select(
        "node", group.alias("group"), "call.turn", parents.alias("parents")
    )
    steps_df = topological_steps(graph_df, ["turn"], slice_calls)
    joined_df = calls.join(steps_df, "node", "left").join(
        results.hint("shuffle_hash"), "node", "full"
    )

    has_call = F.col("call").isNotNull()
    has_result = F.col("result").isNotNull()
    conv_id, call_id = (
        F.coalesce(f"call.{name}", f"result.{name}").alias(name)
        for name in ("conv_id", "call_id")
    )
    error_conditions = {
        "missing id": call_id.isNull(),
        "missing call": ~has_call,
        "missing result": ~has_result,
        "conflicting calls": F.col("call_conflicts"),
        "conflicting results": F.col("result_conflicts"),
        "result before call": F.col("result.turn") < F.col("call.turn"),
        "unmet dependency": has_call & F.col("step").isNull(),
    }
    errors = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in error_conditions.items())
        )
    )
    formatted_df = joined_df.withColumn(
        "formatted", _make_formatter(schemas)(F.struct(call_id, "call", "result"))
    )
    problems = F.array_sort(F.concat(errors, "formatted.problems")).alias("problems")
    return formatted_df.select(
        conv_id, call_id, "call.tool", "step", "formatted.record", problems
    )


def _node_id(conv_id: Column, call_id: Column) -> Column:
    return F.to_json(F.array(conv_id.cast("string"), call_id.cast("string")))


def _deduplicate_by_id(
    df: DataFrame, kind: str, *payload_cols: Column | str
) -> DataFrame:
    """Deduplicate to one struct named ``kind`` per ``node``. Rows without an ID are keyed by a content hash."""
    row = F.struct(
        "turn",
        "conv_id",
        F.col("call_id").cast("string").alias("call_id"),
        *payload_cols,
    )
    surrogate_key = F.concat(F.lit(kind), F.sha2(F.to_json(row), 256))
    node = F.when(F.col("call_id").isNull(), surrogate_key).otherwise(
        _node_id(F.col("conv_id"), F.col("call_id"))
    )
    keyed_df = df.select(
        node.alias("node"),
        row.alias("row"),
        F.xxhash64(F.to_json(row)).alias("version"),
    )
    has_conflicts = F.min("version") != F.max("version")
    return keyed_df.groupBy("node").agg(
        F.min("row").alias(kind), has_conflicts.alias(f"{kind}_conflicts")
    )


def _make_formatter(schemas: Mapping[str, Schema]):
    result_type = DataType.fromDDL("record string, problems array<string>")

    @F.arrow_udf(result_type)
    def format_calls(rows: pa.Array) -> pa.Array:
        return pa.array(
            [_format_call(schemas, **row.as_py()) for row in rows],
            to_arrow_type(result_type),
        )

    return format_calls


def _format_call(
    schemas: Mapping[str, Schema],
    call_id: str | None,
    call: dict | None,
    result: dict | None,
) -> dict:
    record, problems = {"id": call_id}, []
    if call:
        arguments, is_json = _try_parse_json(call["arguments"])
        record.update(
            tool=call["tool"], arguments=arguments, depends_on=call["depends_on"]
        )
        if not is_json:
            problems.append("arguments are not JSON")
        if call["tool"] not in schemas:
            problems.append("unknown tool")
        elif is_json:
            problems.extend(iter_violations(arguments, schemas[call["tool"]]))
    if result:
        record["result"], _ = _try_parse_json(result["content"])
    return {"record": canonical(record), "problems": problems}


def _try_parse_json(text: str | None) -> tuple[object, bool]:
    try:
        return parse(text or ""), True
    except ValueError:
        return text, False
