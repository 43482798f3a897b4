"""Parse well-formed lines (exactly one strict JSON object) with Spark's built-in parsers.

These parsers stop after the first value and ignore trailing content. To detect it, an end marker
field is inserted before the line's closing brace. The marker appears in the first parsed value
only if that value spans the entire line.
"""

from collections.abc import Mapping
from secrets import token_hex

from pyspark.sql.types import StructType, VariantType

from rowloom.functions.sql import literal

# Randomized on every run to avoid collisions with field names in the input.
END_MARKER = f"end {token_hex(8)}"
_ERROR_FIELD = f"error {token_hex(8)}"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _ERROR_FIELD,
}
_COLUMN_TYPES = ("bigint", "double", "boolean", "string", "variant")
_UP_TO_NEGATIVE_ZERO = r'\G((?:"(?:[^"\\]|\\.)*+"|(?!-0\.0++[^0-9eE])[^"])*+-0\.0++)'


def normalize_json_line(line: str) -> str:
    """Normalize a JSON line for Spark's parsers without changing its meaning.

    Strips whitespace after the closing brace and adds an exponent to negative zero, which would
    otherwise be parsed as a decimal and lose its sign.
    """
    trim_expr = rf"regexp_replace({line}, r'\}}[ \t\r\n]++\z', '}}')"
    trimmed_line = f"if(endswith({line}, '}}'), {line}, {trim_expr})"
    signed_zero_expr = (
        f"regexp_replace({trimmed_line}, {literal(_UP_TO_NEGATIVE_ZERO)}, '$1e0')"
    )
    return f"if(contains({line}, '-0.0'), {signed_zero_expr}, {trimmed_line})"


def _append_end_marker(line: str) -> str:
    body = f"string(substr(binary({line}), 1, octet_length({line}) - 1))"
    return f"""if(endswith({line}, '}}'), concat({body}, ',"{END_MARKER}":true}}'), NULL)"""


def parse_declared(line: str, fields: Mapping[str, str]) -> str:
    """Parse the declared fields into a ``value<i>`` struct, valid only if :func:`is_well_formed`.

    Values are parsed as variants so that a type mismatch does not cause a parse error.
    """
    unsupported_types = set(fields.values()) - set(_COLUMN_TYPES)
    if unsupported_types:
        raise ValueError(
            f"a JSON field is one of {', '.join(_COLUMN_TYPES)}, not {min(unsupported_types)}"
        )
    json_schema = StructType()
    positional_schema = StructType()
    for index, name in enumerate(fields):
        json_schema.add(name, VariantType())
        positional_schema.add(f"value{index}", VariantType())
    json_schema.add(END_MARKER, "boolean").add(_ERROR_FIELD, "string")
    positional_schema.add("ended", "boolean").add("error", "string")
    options = ", ".join(literal(text) for pair in _OPTIONS.items() for text in pair)
    parsed = f"from_json({_append_end_marker(line)}, {literal(json_schema.json())}, map({options}))"
    return f"CAST({parsed} AS {positional_schema.simpleString()})"


def is_well_formed(parsed: str) -> str:
    """Check whether :func:`parse_declared` consumed the entire line without a syntax error."""
    return f"({parsed}.ended IS NOT NULL AND {parsed}.error IS NULL)"


def is_scalar(value: str) -> str:
    """Check whether a variant is a number, string or boolean."""
    return f"schema_of_variant({value}) NOT RLIKE '^(VOID|OBJECT|ARRAY)'"


def extract_typed_value(value: str, column_type: str) -> str:
    """Cast a :func:`parse_declared` value to ``column_type``, or return null on a type mismatch."""
    if column_type == "string":
        # Only string variants can be cast to binary.
        return f"string(try_cast({value} AS BINARY))"
    type_checks = {
        "bigint": f"schema_of_variant({value}) = 'BIGINT'",
        "double": f"substr(schema_of_variant({value}), 1, 3) IN ('BIG', 'DEC', 'DOU')",
        "boolean": f"schema_of_variant({value}) = 'BOOLEAN'",
        "variant": is_scalar(value),
    }
    return f"if({type_checks[column_type]}, CAST({value} AS {column_type}), NULL)"


def parse_undeclared(line: str) -> str:
    """Parse a line into a map of field name to variant, valid only if it has the end marker key."""
    return (
        f"try_cast(try_parse_json({_append_end_marker(line)}) AS MAP<STRING, VARIANT>)"
    )


def token_kind(variant_type: str) -> str:
    """Map ``schema_of_variant`` output to long, double, string, boolean, null, object or array."""
    return f"""CASE WHEN {variant_type} = 'BIGINT' THEN 'long'
                    WHEN {variant_type} = 'STRING' THEN 'string'
                    WHEN {variant_type} = 'BOOLEAN' THEN 'boolean'
                    WHEN {variant_type} = 'VOID' THEN 'null'
                    WHEN startswith({variant_type}, 'OBJECT') THEN 'object'
                    WHEN startswith({variant_type}, 'ARRAY') THEN 'array'
                    ELSE 'double' END"""
