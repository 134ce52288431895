"""JSON helpers for tool calls: strict parsing, canonical serialisation and schema validation."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from typing import Any

_JSON_TYPES = {
    "object": dict,
    "array": list,
    "string": str,
    "integer": int,
    "number": float,
    "boolean": bool,
    "null": type(None),
}

# Maps each JSON Schema constraint keyword to its applicable types and validation predicate.
_CONSTRAINT_CHECKS = {
    "minimum": ((int, float), lambda value, limit: value >= limit),
    "maximum": ((int, float), lambda value, limit: value <= limit),
    "minLength": ((str,), lambda value, limit: len(value) >= limit),
    "maxLength": ((str,), lambda value, limit: len(value) <= limit),
    "pattern": ((str,), lambda value, pattern: re.search(pattern, value)),
    "minItems": ((list,), lambda value, limit: len(value) >= limit),
    "maxItems": ((list,), lambda value, limit: len(value) <= limit),
    "required": ((dict,), lambda value, names: value.keys() >= set(names)),
}
_OTHER_KEYWORDS = ("type", "enum", "properties", "additionalProperties", "items")
_ANNOTATIONS = ("title", "description", "default")


def _parse_json_number(digits: str) -> float | int:
    number = float(digits)
    return int(number) if number.is_integer() and abs(number) < 2**53 else number


def canonical(value: Any) -> str:
    """Serialise a value as compact JSON with sorted keys and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def parse_json_object(text: str) -> dict[str, Any] | None:
    """Parse a JSON object, reading ``1.0`` as ``1``. Return None if invalid or not serialisable."""
    try:
        value = json.loads(text, parse_float=_parse_json_number)
        canonical([value]).encode()
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def check_schema(schema: Mapping[str, Any] | bool) -> None:
    """Raise ValueError for unsupported keywords, which ``violations`` would silently ignore."""
    if isinstance(schema, bool):
        return
    if unsupported := schema.keys() - {
        *_CONSTRAINT_CHECKS,
        *_OTHER_KEYWORDS,
        *_ANNOTATIONS,
    }:
        raise ValueError(
            f"These schema keywords are not supported: {sorted(unsupported)}"
        )
    nested_schemas = [
        schema.get("items", True),
        schema.get("additionalProperties", True),
    ]
    for subschema in (*schema.get("properties", {}).values(), *nested_schemas):
        check_schema(subschema)


def violations(
    value: Any, schema: Mapping[str, Any] | bool, path: str = "$"
) -> Iterator[str]:
    """Yield ``path:keyword`` for each schema violation in a parsed value."""
    if isinstance(schema, bool):
        yield from () if schema else (f"{path}:unexpected",)
        return
    type_names = schema.get("type", list(_JSON_TYPES))
    allowed_types = {
        _JSON_TYPES[name]
        for name in ([type_names] if isinstance(type_names, str) else type_names)
    }
    if type(value) not in allowed_types and not (
        type(value) is int and float in allowed_types
    ):
        yield f"{path}:type"
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield f"{path}:enum"
    for keyword, (types, is_valid) in _CONSTRAINT_CHECKS.items():
        if (
            keyword in schema
            and type(value) in types
            and not is_valid(value, schema[keyword])
        ):
            yield f"{path}:{keyword}"
    if isinstance(value, dict):
        for name, child in value.items():
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from violations(child, subschema, f"{path}.{name}")
    elif isinstance(value, list):
        for child in value:
            yield from violations(child, schema.get("items", True), f"{path}[]")
