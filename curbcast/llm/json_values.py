"""Strict JSON parsing, canonical serialization and schema validation."""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import Any

_MAX_DEPTH = 64
_ENCODER = json.JSONEncoder(sort_keys=True, separators=(",", ":"), ensure_ascii=False)
_SCHEMA_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each JSON Schema min/max keyword to (applicable type, measure function, comparison).
_SCHEMA_CONSTRAINTS = {
    "minimum": ("number", operator.pos, operator.ge),
    "maximum": ("number", operator.pos, operator.le),
    "minLength": ("string", len, operator.ge),
    "maxLength": ("string", len, operator.le),
    "minItems": ("array", len, operator.ge),
    "maxItems": ("array", len, operator.le),
}


def parse(text: str) -> Any:
    """Parse JSON text, normalizing whole numbers to integers regardless of notation.

    Raises ValueError for invalid JSON, non-finite numbers or excessive nesting.
    """
    try:
        value = json.loads(
            text, parse_float=_parse_number, parse_constant=_parse_number
        )
    except RecursionError as error:
        raise ValueError("The value is nested too deeply") from error
    level = [value]
    for _ in range(_MAX_DEPTH):
        if not (level := [child for parent in level for child in get_children(parent)]):
            return value
    raise ValueError("The value is nested too deeply")


def _parse_number(text: str) -> float | int:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError(f"{text} is not a JSON number")
    return int(number) if number.is_integer() and abs(number) < 2**53 else number


def get_children(value: Any) -> list:
    """Return an object's values, an array's elements, or an empty list for a scalar."""
    if isinstance(value, dict):
        return list(value.values())
    return value if isinstance(value, list) else []


def to_canonical_json(value: Any) -> str:
    """Serialize to compact JSON with sorted keys and minimal escaping, so equal values match."""
    return escape_surrogates(_ENCODER.encode(value))


def join_json_array(items: Iterable[str]) -> str:
    """Build a canonical JSON array from items already serialized as canonical JSON."""
    return "[" + ",".join(items) + "]"


def join_json_object(members: Mapping[str, str]) -> str:
    """Build a canonical JSON object from canonical JSON values. Keys must not need escaping."""
    return "{" + ",".join(f'"{key}":{members[key]}' for key in sorted(members)) + "}"


def escape_surrogates(text: str) -> str:
    """Escape unpaired surrogates, which are valid in JSON but not in UTF-8."""
    return text.encode(errors="backslashreplace").decode()


def is_reference(value: Any) -> bool:
    """Return whether the value is `{"$ref": id}`, a reference to another call's result."""
    return (
        isinstance(value, dict)
        and list(value) == ["$ref"]
        and isinstance(value["$ref"], str)
    )


def iter_schema_violations(
    value: Any, schema: Mapping[str, Any], path: str = "$"
) -> Iterator[str]:
    """Yield `path:keyword` for each JSON Schema violation. References always pass validation.

    Supports type, enum, pattern, items, properties, required, additionalProperties and the
    keywords in `_SCHEMA_CONSTRAINTS`. Other keywords are ignored.
    """
    if is_reference(value):
        return
    allowed_types = schema.get("type", list(_SCHEMA_TYPES))
    if not any(
        type(value) in _SCHEMA_TYPES[name]
        for name in get_children(allowed_types) or [allowed_types]
    ):
        yield f"{path}:type"
        return
    if "enum" in schema and to_canonical_json(value) not in map(
        to_canonical_json, schema["enum"]
    ):
        yield f"{path}:enum"
    if isinstance(value, str) and not re.search(schema.get("pattern", ""), value):
        yield f"{path}:pattern"
    for keyword, (type_name, measure, compare) in _SCHEMA_CONSTRAINTS.items():
        if keyword in schema and type(value) in _SCHEMA_TYPES[type_name]:
            if not compare(measure(value), schema[keyword]):
                yield f"{path}:{keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_schema_violations(
                item, schema.get("items", {}), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        missing_keys = (key for key in schema.get("required", ()) if key not in value)
        yield from (f"{path}.{key}:required" for key in missing_keys)
        for key in sorted(value):
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            if subschema is False:
                yield f"{path}.{key}:additionalProperties"
            elif subschema is not True:
                yield from iter_schema_violations(
                    value[key], subschema, f"{path}.{key}"
                )
