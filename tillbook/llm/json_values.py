"""Strict JSON parsing, canonical serialization, and validation against common JSON Schema keywords."""

import json
import operator
import re
from collections.abc import Iterator, Mapping
from fractions import Fraction
from typing import Any

Schema = Mapping[str, Any] | bool

MAX_DEPTH = 64
_JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each constraint keyword to the JSON type it applies to and its validation predicate.
_CONSTRAINT_CHECKS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "multipleOf": (
        "number",
        lambda value, divisor: Fraction(str(value)) % Fraction(str(divisor)) == 0,
    ),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
    "uniqueItems": (
        "array",
        lambda value, enabled: not enabled
        or len(set(map(canonical, value))) == len(value),
    ),
    "minProperties": ("object", lambda value, limit: len(value) >= limit),
    "maxProperties": ("object", lambda value, limit: len(value) <= limit),
}
_STRUCTURE_KEYWORDS = {
    "type",
    "enum",
    "const",
    "prefixItems",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_COMPOSITION_KEYWORDS = {
    "allOf",
    "anyOf",
    "oneOf",
    "not",
    "$ref",
    "$defs",
    "definitions",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "$id",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
    "deprecated",
}


def parse(text: str) -> Any:
    """Parse a JSON string, converting whole numbers to integers.

    Raises ValueError for malformed JSON and for input that parsers handle inconsistently: duplicate keys, NaN,
    infinity, lone surrogates and nesting deeper than ``MAX_DEPTH``.
    """
    try:
        value = json.loads(
            text, object_pairs_hook=_reject_duplicate_keys, parse_float=_parse_number
        )
    except RecursionError as error:
        raise ValueError("the value is nested too deeply") from error
    if (
        text.count("[") + text.count("{") > MAX_DEPTH
        and _nesting_depth(value) > MAX_DEPTH
    ):
        raise ValueError("the value is nested too deeply")
    canonical(value).encode()
    return value


def canonical(value: Any) -> str:
    """Serialize to canonical JSON: keys sorted by code point, no extra whitespace, and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def check_schema(schema: Schema, root: Schema | None = None) -> None:
    """Raise ValueError if the schema has a keyword or reference that ``iter_violations`` does not support.

    References may point to ``root``, which defaults to the schema itself, or to one of its definitions.
    """
    if isinstance(schema, bool):
        return
    root = root or schema
    if (
        unknown := schema.keys()
        - _CONSTRAINT_CHECKS.keys()
        - _STRUCTURE_KEYWORDS
        - _COMPOSITION_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(f"unsupported schema keywords: {', '.join(sorted(unknown))}")
    _check_reference_cycles(schema, root)
    named_schemas = [
        subschema
        for keyword in ("properties", "$defs", "definitions")
        for subschema in schema.get(keyword, {}).values()
    ]
    child_schemas = [
        schema.get("items", True),
        schema.get("additionalProperties", True),
        *schema.get("prefixItems", ()),
    ]
    for subschema in [*named_schemas, *child_schemas, *_in_place_subschemas(schema)]:
        check_schema(subschema, root)


def iter_violations(
    value: Any, schema: Schema, path: str = "$", root: Schema | None = None
) -> Iterator[str]:
    """Yield the JSON path and failing keyword of each schema violation in a parsed value."""
    if isinstance(schema, bool):
        yield from [] if schema else [f"{path}: not allowed"]
        return
    root = root or schema
    yield from (
        f"{path}: {keyword}"
        for keyword, constraint in schema.items()
        if not _satisfies_keyword(value, keyword, constraint, root)
    )
    if "$ref" in schema:
        yield from iter_violations(
            value, _resolve_reference(schema["$ref"], root), path, root
        )
    for subschema in schema.get("allOf", ()):
        yield from iter_violations(value, subschema, path, root)
    if isinstance(value, list):
        prefix_schemas = dict(enumerate(schema.get("prefixItems", ())))
        for index, item in enumerate(value):
            yield from iter_violations(
                item,
                prefix_schemas.get(index, schema.get("items", True)),
                f"{path}[{index}]",
                root,
            )
    if isinstance(value, dict):
        yield from (
            f"{path}.{name}: required"
            for name in schema.get("required", ())
            if name not in value
        )
        for name, item in value.items():
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from iter_violations(item, subschema, f"{path}.{name}", root)


def _satisfies_keyword(value: Any, keyword: str, constraint: Any, root: Schema) -> bool:
    if keyword == "type":
        return any(
            type(value) in _JSON_TYPES[name]
            for name in ([constraint] if isinstance(constraint, str) else constraint)
        )
    if keyword in ("enum", "const"):
        return canonical(value) in map(
            canonical,
            parse(json.dumps(constraint if keyword == "enum" else [constraint])),
        )
    if keyword in ("anyOf", "oneOf"):
        matches = (
            not any(iter_violations(value, subschema, root=root))
            for subschema in constraint
        )
        return any(matches) if keyword == "anyOf" else sum(matches) == 1
    if keyword == "not":
        return any(iter_violations(value, constraint, root=root))
    json_type, predicate = _CONSTRAINT_CHECKS.get(keyword, (None, None))
    return (
        json_type is None
        or type(value) not in _JSON_TYPES[json_type]
        or bool(predicate(value, constraint))
    )


def _in_place_subschemas(schema: Schema) -> list[Schema]:
    """Return the subschemas that apply to the same value as their parent schema."""
    return [
        *schema.get("allOf", ()),
        *schema.get("anyOf", ()),
        *schema.get("oneOf", ()),
        schema.get("not", False),
    ]


def _resolve_reference(reference: str, root: Schema) -> Schema:
    match reference.split("/"):
        case ["#"]:
            return root
        case ["#", "$defs" | "definitions" as keyword, name] if name in root.get(
            keyword, {}
        ):
            return root[keyword][name]
    raise ValueError(f"unsupported schema reference: {reference}")


def _check_reference_cycles(
    schema: Schema, root: Schema, visited_refs: tuple[str, ...] = ()
) -> None:
    """Reject reference cycles that never descend into the value, as they would cause infinite recursion."""
    if isinstance(schema, bool):
        return
    if (reference := schema.get("$ref")) in visited_refs:
        raise ValueError(f"circular schema reference: {reference}")
    if reference is not None:
        _check_reference_cycles(
            _resolve_reference(reference, root), root, (*visited_refs, reference)
        )
    for subschema in _in_place_subschemas(schema):
        _check_reference_cycles(subschema, root, visited_refs)


def _nesting_depth(value: Any) -> int:
    depth, level = 0, [value]
    while containers := [item for item in level if isinstance(item, list | dict)]:
        depth += 1
        level = [
            item
            for container in containers
            for item in (
                container.values() if isinstance(container, dict) else container
            )
        ]
    return depth


def _reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("an object repeats a key")
    return members


def _parse_number(text: str) -> int | float:
    number = float(text)
    return int(number) if number.is_integer() and abs(number) <= 2**53 else number
