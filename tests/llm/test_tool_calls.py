import random
from functools import cache

import pytest

from tests.llm.corpus import LONG_TEXT, table, with_conflicting_columns
from tillbook.llm.json_values import (
    MAX_DEPTH,
    canonical,
    check_schema,
    parse,
    iter_violations,
)
from tillbook.llm.tool_calls import link_tool_calls

# All tools, calls and results in this module are synthetic.
WEATHER_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 1, "pattern": "^[A-Z]"},
        "days": {"type": "integer", "minimum": 1, "exclusiveMaximum": 8},
        "units": {"enum": ["C", "F", 1.0]},
        "hours": {
            "type": "array",
            "maxItems": 2,
            "items": {"anyOf": [{"type": "number"}, {"const": "all"}]},
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
ROUTE_SCHEMA = {
    "$defs": {
        "point": {
            "type": "array",
            "prefixItems": [{"maximum": 90}, {"maximum": 180}],
            "items": False,
        },
        "fare": {"allOf": [{"multipleOf": 0.01}, {"not": {"const": 0}}]},
    },
    "properties": {
        "stops": {"items": {"$ref": "#/$defs/point"}, "uniqueItems": True},
        "fare": {"$ref": "#/$defs/fare"},
        "seat": {"oneOf": [{"type": "integer"}, {"type": "number", "minimum": 10}]},
        "onward": {"anyOf": [{"type": "null"}, {"$ref": "#"}]},
    },
    "minProperties": 1,
    "maxProperties": 3,
}
TOOL_SCHEMAS = {"weather": WEATHER_SCHEMA, "echo": True}


def collect_linked_calls(spark, calls, results, **options):
    key_schema = "conv_id bigint, turn bigint, call_id string"
    calls = table(
        spark,
        calls,
        f"{key_schema}, tool string, arguments string, depends_on array<string>",
    )
    results = table(spark, results, f"{key_schema}, content string")
    return link_tool_calls(
        with_conflicting_columns(calls),
        with_conflicting_columns(results),
        TOOL_SCHEMAS,
        **options,
    ).collect()


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ('{"city": "Oslo", "days": 7.0, "units": 1, "hours": [1.5, "all"]}', []),
        (
            '{"days": true, "units": true}',
            ["$.city: required", "$.days: type", "$.units: enum"],
        ),
        (
            '{"city": "", "days": 8}',
            ["$.city: minLength", "$.city: pattern", "$.days: exclusiveMaximum"],
        ),
        (
            '{"city": "A", "hours": [1, 2, null]}',
            ["$.hours: maxItems", "$.hours[2]: anyOf"],
        ),
        ('{"city": "A", "x": 0}', ["$.x: not allowed"]),
        ("[]", ["$: type"]),
    ],
)
def test_arguments_are_validated_against_schema(arguments, expected):
    assert list(iter_violations(parse(arguments), WEATHER_SCHEMA)) == expected


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        (
            '{"stops": [[60, 170], [1, 2]], "fare": 19.99, "onward": {"seat": 3, "onward": null}}',
            [],
        ),
        (
            '{"stops": [[91, 91, 0]]}',
            ["$.stops[0][0]: maximum", "$.stops[0][2]: not allowed"],
        ),
        (
            '{"stops": [[1, 2], [1.0, 2]], "fare": 0.005}',
            ["$.stops: uniqueItems", "$.fare: multipleOf"],
        ),
        (
            '{"fare": 0, "seat": 12, "onward": {}}',
            ["$.fare: not", "$.seat: oneOf", "$.onward: anyOf"],
        ),
        (
            '{"a": 1, "b": 2, "c": 3, "seat": 2.5}',
            ["$: maxProperties", "$.seat: oneOf"],
        ),
        pytest.param(
            '{"onward":' * MAX_DEPTH + "null" + "}" * MAX_DEPTH, [], id="deepest"
        ),
    ],
)
def test_supports_schema_composition_and_recursive_refs(arguments, expected):
    check_schema(ROUTE_SCHEMA)
    assert list(iter_violations(parse(arguments), ROUTE_SCHEMA)) == expected


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        ({"properties": {"a": {"contains": {}}}}, "keywords: contains"),
        ({"$defs": {"a": {"oneOf": [{"not": {"if": True}}]}}}, "keywords: if"),
        ({"items": {"$ref": "#/$defs/missing"}}, "unsupported schema reference"),
        ({"$ref": "other.json"}, "unsupported schema reference"),
        ({"$defs": {"a": {"anyOf": [{"$ref": "#/$defs/a"}]}}}, "circular"),
    ],
)
def test_rejects_unsupported_schemas(schema, complaint):
    with pytest.raises(ValueError, match=complaint):
        check_schema(schema)


def test_canonicalizes_json_and_rejects_invalid_or_ambiguous_input():
    assert (
        canonical(parse('{ "b": [1.0, 1e2, -0.0, 0.5], "a": "\\u00e9\\n" }'))
        == '{"a":"é\\n","b":[1,100,0,0.5]}'
    )
    for text in ("", '{"a": 1, "a": 2}', "NaN", "1e999", '"\\ud800"', "[" * 100_000):
        with pytest.raises(ValueError):
            parse(text)
    with pytest.raises(ValueError, match="too deeply"):
        parse("[" * (MAX_DEPTH + 1) + "]" * (MAX_DEPTH + 1))


def test_reports_all_validation_errors_in_call_log(spark):
    calls = [
        (
            1,
            0,
            "late",
            "weather",
            '{"days": 2.0, "city": "Oslo"}',
            ["early", None, "early"],
        ),
        (1, 0, "late", "weather", '{"days": 2.0, "city": "Oslo"}', ["early"]),
        (1, 1, "early", "echo", f'"{LONG_TEXT}"', None),
        (1, 2, "loop", "echo", "1", ["loop"]),
        (1, 3, "twice", "weather", "{}", []),
        (1, 4, "twice", "echo", "{}", []),
        (2, 0, "late", "unheard", "{oops", ["early"]),
        (None, None, None, None, None, None),
    ]
    results = [
        (1, 5, "late", '{"b": 1, "a": 2}'),
        (1, 0, "early", ""),
        (1, 4, "twice", "x"),
        (1, 4, "twice", None),
    ]
    results += [(3, 0, "late", "stray"), (4, None, None, None)]
    rows = {row[:2]: row for row in collect_linked_calls(spark, calls, results)}
    assert {key: (row.step, row.problems) for key, row in rows.items()} == {
        (1, "early"): (0, ["result before call"]),
        (1, "late"): (1, []),
        (1, "twice"): (
            2,
            ["$.city: required", "conflicting calls", "conflicting results"],
        ),
        (1, "loop"): (None, ["missing result", "unmet dependency"]),
        (2, "late"): (
            None,
            [
                "arguments are not JSON",
                "missing result",
                "unknown tool",
                "unmet dependency",
            ],
        ),
        (3, "late"): (None, ["missing call"]),
        (4, None): (None, ["missing call", "missing id"]),
        (None, None): (
            0,
            ["arguments are not JSON", "missing id", "missing result", "unknown tool"],
        ),
    }
    assert rows[1, "late"].record == (
        '{"arguments":{"city":"Oslo","days":2},"depends_on":["early"],"id":"late","result":{"a":2,"b":1},'
        '"tool":"weather"}'
    )
    assert parse(rows[1, "early"].record)["arguments"] == LONG_TEXT


@pytest.mark.parametrize("slice_calls", [20_000, 100])
def test_steps_match_brute_force_topological_order_for_any_slice_size(
    spark, slice_calls
):
    rng = random.Random(3)
    parents = {i: [i - 1] if 0 < i < 250 else [] for i in range(300)}
    parents |= {i: rng.sample(range(300), 2) for i in range(-60, 0)} | {
        -61: [400],
        400: [-61],
        401: [400, 3],
    }

    @cache
    def sort_key(call):
        parent_keys = [sort_key(parent) for parent in parents[call]]
        return (
            max([call, *(ready_turn for ready_turn, _, _ in parent_keys)]),
            max([0, *(depth + 1 for _, depth, _ in parent_keys)]),
            call,
        )

    order = [
        call for _, _, call in sorted(map(sort_key, [*range(300), *range(-60, 0)]))
    ]
    calls = [
        (7, call, str(call), "echo", "{}", list(map(str, parent_ids)))
        for call, parent_ids in parents.items()
    ]
    steps = {
        int(row.call_id): row.step
        for row in collect_linked_calls(spark, calls, [], slice_calls=slice_calls)
    }
    assert steps == {
        -61: None,
        400: None,
        401: None,
        **{call: step for step, call in enumerate(order)},
    }


def test_empty_log_produces_no_rows(spark):
    assert collect_linked_calls(spark, [], []) == []
