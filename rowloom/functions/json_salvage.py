"""Fallback parser for truncated, array-wrapped, concatenated or very deeply nested JSON lines.

No built-in function reports how much of a line is valid, so only these lines use a Python UDF.
This module has no imports from the package and is pickled by value, so executors do not need
the package installed.
"""

import json
import re
import sys
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_SPACE = re.compile(r"[ \t\r\n]*")
_LEADING_ZERO = re.compile(r"-?0[0-9]")
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]|\\.)*+"?|[][{}]')
_DEPTH_CHANGE = {"[": 1, ",": 0, "]": -1}
_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}


def _parse_integer(token: str) -> int | float:
    """Parse an integer token, falling back to a float if it overflows int64."""
    return (
        int(token)
        if len(token) <= 20 and -(2**63) <= int(token) < 2**63
        else float(token)
    )


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _decode_iteratively(
    line: str, pos: int, decoder: json.JSONDecoder
) -> tuple[object, int]:
    """Decode like ``raw_decode`` at any depth, validating then emptying nested objects and arrays."""
    stack: list[list[str]] = [[]]
    for token in _STRING_OR_BRACKET.finditer(line, pos):
        if token[0] in ("[", "{"):
            stack[-1].append(line[pos : token.start()])
            stack.append([])
            pos = token.start()
        elif token[0] in ("]", "}"):
            value = decoder.decode("".join(stack.pop()) + line[pos : token.end()])
            pos = token.end()
            if len(stack) == 1:
                return value, pos
            stack[-1].append(_serialize_value(value))
    raise ValueError("the line ends inside a value")


def _decode(line: str, pos: int, decoder: json.JSONDecoder) -> tuple[object, int]:
    try:
        return decoder.raw_decode(line, pos)
    except RecursionError:
        return _decode_iteratively(line, pos, decoder)


def _complete_objects(line: str, decoder: json.JSONDecoder) -> tuple[list[dict], bool]:
    """Return the outermost objects completed before any error, and whether the line is valid."""
    objects, depth, pos, prev_char = [], 0, 0, ""
    while (pos := _SPACE.match(line, pos).end()) < len(line):
        char = line[pos]
        after_element = depth > 0 and prev_char not in "[,"
        allowed = {",": after_element, "]": depth > 0 and prev_char != ","}
        if not allowed.get(char, not after_element) or _LEADING_ZERO.match(line, pos):
            return objects, False
        prev_char = char
        if char in _DEPTH_CHANGE:
            depth += _DEPTH_CHANGE[char]
            pos += 1
            continue
        try:
            value, pos = _decode(line, pos, decoder)
        except ValueError:
            return objects, False
        if char == "{":
            objects.append(value)
    return objects, depth == 0


def _merge_objects(objects: list[dict]) -> dict:
    """Merge objects into one record, keeping the last scalar value of each field."""
    scalar_types = (str, int, float)
    return {
        name: v
        for fields in objects
        for name, v in fields.items()
        if isinstance(v, scalar_types)
    }


def _serialize_value(value: object) -> str:
    """Serialize a value to JSON, replacing objects and arrays with empty ones."""
    if isinstance(value, float):
        return repr(value).replace("inf", "1e999")
    return json.dumps(type(value)() if isinstance(value, (dict, list)) else value)


def _serialize_object(fields: dict) -> str:
    return (
        "{"
        + ",".join(
            f"{_serialize_value(name)}:{_serialize_value(value)}"
            for name, value in fields.items()
        )
        + "}"
    )


def _coerce_value(value: object, column_type: str) -> object:
    match column_type, value:
        case "variant", _ if value is not None:
            return _serialize_value(value)
        case _, bool():
            return value if column_type == "boolean" else None
        case "string", str():
            return value.encode(errors="replace")
        case "bigint", int():
            return value
        case "double", int() | float():
            return float(value)
    return None


def _apply_salvage_udf(
    line: Column, build_result: Callable, result_type: pa.DataType
) -> Column:
    """Apply ``build_result(text, objects, is_valid)`` to each non-null line in an Arrow UDF."""

    def salvage(lines: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(
            parse_int=_parse_integer, parse_constant=_reject_constant
        )
        results = [
            (
                None
                if text is None
                else build_result(text, *_complete_objects(text, decoder))
            )
            for text in lines.to_pylist()
        ]
        return pa.array(results, result_type)

    return F.arrow_udf(salvage, from_arrow_type(result_type))(line)


def salvage_fields(line: Column, fields: Mapping[str, str]) -> Column:
    """Recover a struct of ``status``, ``object_count`` and per-field ``value<i>`` and ``has<i>``.

    ``has<i>`` is true if the record has the field, regardless of type. Variants are JSON strings.
    """
    fields = dict(fields)

    def build_result(text: str, objects: list[dict], is_valid: bool) -> tuple:
        if is_valid:
            status = "blank" if _SPACE.fullmatch(text) else "valid"
        else:
            status = "salvaged" if objects else "broken"
        record = _merge_objects(objects)
        values = (
            _coerce_value(record.get(name), column_type)
            for name, column_type in fields.items()
        )
        return status, len(objects), *values, *(name in record for name in fields)

    arrow_types = [
        _ARROW_TYPES.get(column_type, pa.string()) for column_type in fields.values()
    ]
    struct_fields = [
        ("status", pa.string()),
        ("object_count", pa.int64()),
        *(
            (f"value{index}", arrow_type)
            for index, arrow_type in enumerate(arrow_types)
        ),
        *((f"has{index}", pa.bool_()) for index in range(len(fields))),
    ]
    return _apply_salvage_udf(line, build_result, pa.struct(struct_fields))


def salvage_objects(line: Column, *, fold: bool) -> Column:
    """Recover complete objects as an array of JSON strings. ``fold`` merges them into one record."""

    def build_result(_text: str, objects: list[dict], _is_valid: bool) -> list[str]:
        return [
            _serialize_object(fields)
            for fields in ([_merge_objects(objects)] if fold else objects)
        ]

    return _apply_salvage_udf(line, build_result, pa.list_(pa.string()))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
