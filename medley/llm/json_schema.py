"""Validate JSON values against a JSON Schema using column expressions."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    flatten,
    length,
    lit,
    map_contains_key,
    map_keys,
    parse_json,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

# Regular expressions that match the serialised form of each JSON type.
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "number": r"^-?\d",
    "integer": r"^-?\d+(\.0)?$",
    "boolean": "^(true|false)$",
    "null": "^null$",
}

_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}
_SUPPORTED_KEYWORDS = {
    *("type", "enum", "minimum", "maximum", "minLength", "maxLength", "pattern"),
    *(
        "items",
        "minItems",
        "maxItems",
        "properties",
        "required",
        "additionalProperties",
    ),
}


def find_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return a variant's schema violations as an array of strings like ``$.limit: maximum``.

    Unsupported keywords raise ``ValueError``, so that no constraint is silently skipped.
    """
    if unsupported := set(schema) - _SUPPORTED_KEYWORDS - _ANNOTATIONS:
        raise ValueError(
            f"unsupported keywords at {path}: {', '.join(sorted(unsupported))}"
        )
    if not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(f"additionalProperties at {path} must be true or false")
    json_text = coalesce(to_json(value), lit("null"))

    def extract_as(json_type: str, spark_type: str) -> Column:
        """Cast the value if it has ``json_type``; otherwise return null, which skips its checks."""
        has_type = json_text.rlike(_TYPE_PATTERNS[json_type])
        return when(has_type, try_variant_get(value, "$", spark_type))

    number = extract_as("number", "double")
    string = extract_as("string", "string")
    items = extract_as("array", "array<variant>")
    members = extract_as("object", "map<string, variant>")
    properties = schema.get("properties", {})
    extra_keys = array_except(
        map_keys(members), lit(list(properties)).cast("array<string>")
    )
    violation_checks = {
        "type": lambda types: ~json_text.rlike(_build_type_pattern(types)),
        "enum": lambda options: ~json_text.isin(
            [_to_canonical_json(option) for option in options]
        ),
        "minimum": lambda bound: number < bound,
        "maximum": lambda bound: number > bound,
        "minLength": lambda bound: length(string) < bound,
        "maxLength": lambda bound: length(string) > bound,
        "pattern": lambda pattern: ~string.rlike(pattern),
        "minItems": lambda bound: array_size(items) < bound,
        "maxItems": lambda bound: array_size(items) > bound,
        "additionalProperties": lambda allowed: lit(not allowed)
        & (array_size(extra_keys) > 0),
    }

    def report_if(is_violated: Column, json_path: str, keyword: str) -> Column:
        return when(is_violated, array(lit(f"{json_path}: {keyword}")))

    violations = [
        report_if(violation_checks[key](schema[key]), path, key)
        for key in violation_checks
        if key in schema
    ]
    for name in schema.get("required", ()):
        violations.append(
            report_if(~map_contains_key(members, name), f"{path}.{name}", "required")
        )
    for name, subschema in properties.items():
        property_violations = find_violations(
            try_element_at(members, lit(name)), subschema, f"{path}.{name}"
        )
        violations.append(when(map_contains_key(members, name), property_violations))
    if "items" in schema:
        item_violations = transform(
            items, lambda item: find_violations(item, schema["items"], f"{path}[]")
        )
        violations.append(array_distinct(flatten(item_violations)))
    return flatten(array_compact(array(*violations).cast("array<array<string>>")))


def _build_type_pattern(types: str | list[str]) -> str:
    return "|".join(
        _TYPE_PATTERNS[name] for name in ([types] if isinstance(types, str) else types)
    )


def _to_canonical_json(value: object) -> Column:
    return to_json(parse_json(lit(json.dumps(value))))
