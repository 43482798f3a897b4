"""Parse JSON lines into exactly one record per line, regardless of the line's content.

Each line is parsed as strict JSON up to its first error. All objects completed by that point, at
the top level or inside arrays, are merged into the record. Null, object and array values are
dropped, and the last remaining value of each field is kept.

The operators take a DataFrame with a ``line`` column, pass its other columns through, do not
shuffle, and support streaming. They scan the input once: well-formed lines are parsed in the JVM,
and the Python fallback receives null for them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowloom.functions import json_lines
from rowloom.functions.json_salvage import salvage_fields, salvage_objects
from rowloom.functions.sql import (
    fail_if,
    literal,
    prefix_name,
    quoted,
    require_distinct,
)

LINE_STATUSES = ("blank", "valid", "salvaged", "broken")
KEY_STATUSES = ("ok", "bad", "missing")
VALUE_TYPES = ("long", "double", "string", "boolean")
_IS_DROPPED = "kind IN ('null', 'object', 'array')"
_TYPED_VALUE_EXPRS = [
    f"if(kind = '{t}', CAST(_value AS {t}), NULL) AS {t}_value" for t in VALUE_TYPES
]


def _passthrough_columns(lines: DataFrame) -> list[str]:
    return [quoted(name) for name in lines.columns if name != "line"]


def _with_parsed(lines: DataFrame, parse_expr: str) -> DataFrame:
    """Add ``_parsed`` by evaluating ``parse_expr`` over the normalized line, ``_tidied``."""
    normalized = lines.selectExpr(
        "*", f"{json_lines.normalize_json_line('line')} AS _tidied"
    )
    return normalized.selectExpr("* EXCEPT (_tidied)", f"{parse_expr} AS _parsed")


def _fallback_line(is_well_formed: str) -> Column:
    return F.expr(f"if({is_well_formed}, NULL, make_valid_utf8(coalesce(line, '')))")


def _typed_value_expr(index: int, column_type: str) -> str:
    parsed = json_lines.extract_typed_value(f"_parsed.value{index}", column_type)
    salvaged = f"_salvaged.value{index}"
    if column_type == "variant":
        salvaged = f"parse_json({salvaged})"
    return f"if(_salvaged IS NULL, {parsed}, {salvaged})"


def parse_records(
    lines: DataFrame,
    fields: Mapping[str, str],
    namespace: str | None = None,
    *,
    key: str | None = None,
    ids: Sequence[str] = (),
    strict: bool = False,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a typed column for each declared field, named ``<namespace>_<field>`` or by ``columns``.

    ``fields`` maps case-sensitive field names to ``bigint``, ``double``, ``string``, ``boolean``
    or ``variant``. Missing values and type mismatches become null. ``line_status`` and
    ``object_count`` describe the line.

    Passing a ``key`` field adds ``key_status``: ``ok`` for a 64-bit integer, ``bad`` for any other
    scalar, and ``missing`` otherwise. Fields in ``ids`` get the same check as ``<field>_status``.
    With ``strict``, a bad value in any of them fails the job.
    """
    salvaged = salvage_fields(
        _fallback_line(json_lines.is_well_formed("_parsed")), fields
    )
    records = _with_parsed(lines, json_lines.parse_declared("_tidied", fields))
    # A single-row generator stops Spark from inlining the parsing into downstream filters.
    records = records.withColumn("_salvaged", F.explode_outer(F.array(salvaged)))

    columns = columns or {name: prefix_name(namespace, name) for name in fields}
    value_exprs = {
        name: _typed_value_expr(index, fields[name])
        for index, name in enumerate(fields)
    }
    metadata_exprs = {
        "line_status": "coalesce(_salvaged.status, 'valid')",
        "object_count": "coalesce(_salvaged.object_count, 1)",
    }
    checked_fields = {f"{name}_status": name for name in ids} | (
        {"key_status": key} if key else {}
    )
    for status_col, name in checked_fields.items():
        if fields.get(name) != "bigint":
            raise ValueError(
                f"{name} serves as a key or id and must be a declared bigint field"
            )
        index = list(fields).index(name)
        is_scalar = json_lines.is_scalar(f"_parsed.value{index}")
        is_present = f"if(_salvaged IS NULL, {is_scalar}, _salvaged.has{index})"
        is_invalid = f"{value_exprs[name]} IS NULL AND {is_present}"
        metadata_exprs[status_col] = (
            f"if({value_exprs[name]} IS NOT NULL, 'ok', if({is_present}, 'bad', 'missing'))"
        )
        if strict:
            message = literal(f"{columns[name]} is not a 64-bit integer in: ")
            records = records.filter(fail_if(is_invalid, f"concat({message}, line)"))
    output_cols = [*lines.columns, *metadata_exprs, *(columns[name] for name in fields)]
    require_distinct(output_cols)
    new_exprs = [*metadata_exprs.values(), *value_exprs.values()]
    aliased = (f"{expr} AS _column{index}" for index, expr in enumerate(new_exprs))
    return records.selectExpr("* EXCEPT (_parsed, _salvaged)", *aliased).toDF(
        *output_cols
    )


def _explode_fields(lines: DataFrame, *, fold: bool) -> DataFrame:
    """Explode each record or object into rows of ``field``, ``kind`` and variant ``_value``."""
    passthrough = _passthrough_columns(lines)
    marker = literal(json_lines.END_MARKER)
    is_well_formed = f"try_element_at(_parsed, {marker}) IS NOT NULL"
    fields = "if(_objects IS NULL, _parsed, CAST(parse_json(_object) AS MAP<STRING, VARIANT>))"
    return (
        _with_parsed(lines, json_lines.parse_undeclared("_tidied"))
        .withColumn(
            "_objects", salvage_objects(_fallback_line(is_well_formed), fold=fold)
        )
        .selectExpr("*", "explode_outer(_objects) AS _object")
        .selectExpr(
            *passthrough,
            "coalesce(array_size(_objects), 1) AS object_count",
            f"explode_outer({fields}) AS (field, _value)",
        )
        .filter(f"field != {marker}")
        # Use a generator so that the type is computed once, however often it is referenced.
        .selectExpr("*", "stack(1, schema_of_variant(_value)) AS _type")
        .selectExpr("*", f"{json_lines.token_kind('_type')} AS kind")
    )


def extract_scalar_fields(lines: DataFrame) -> DataFrame:
    """Parse lines without a schema into one row per scalar field, typed by its JSON token.

    ``value_type`` is ``long``, ``double``, ``string`` or ``boolean`` and indicates which of the
    four ``*_value`` columns is populated.
    """
    return (
        _explode_fields(lines, fold=True)
        .filter(f"NOT {_IS_DROPPED}")
        .selectExpr(
            *_passthrough_columns(lines),
            "field",
            "kind AS value_type",
            *_TYPED_VALUE_EXPRS,
        )
    )


def unpivot_typed_columns(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Unpivot non-null values into rows of ``field``, ``column_type`` and ``*_value``.

    ``columns`` maps field names to column names. A row whose values are all null yields one row
    with only its ``keys`` populated.
    """
    key_cols = list(map(quoted, keys))
    dtypes = dict(df.dtypes)
    structs = ", ".join(
        f"struct({literal(field)}, {literal(dtypes[name])}, CAST({quoted(name)} AS VARIANT))"
        for field, name in columns.items()
    )
    schema = "STRUCT<field: STRING, column_type: STRING, _value: VARIANT>"
    non_null = f"filter(CAST(array({structs}) AS ARRAY<{schema}>), cell -> cell._value IS NOT NULL)"
    return (
        df.selectExpr(*key_cols, f"inline_outer({non_null})")
        .selectExpr("*", "schema_of_variant(_value) AS _type")
        .selectExpr("*", f"{json_lines.token_kind('_type')} AS kind")
        .selectExpr(*key_cols, "field", "column_type", *_TYPED_VALUE_EXPRS)
    )


def find_dropped_fields(lines: DataFrame) -> DataFrame:
    """Return ``field`` and ``kind`` for each null, object or array value dropped during a load."""
    # A substring check rules out most lines without parsing them.
    prefilter = (
        "contains(line, 'null') OR contains(line, '[') OR locate('{', line, 2) > 0"
    )
    dropped = _explode_fields(lines.filter(prefilter), fold=False).filter(_IS_DROPPED)
    return dropped.selectExpr(
        *_passthrough_columns(lines), "object_count", "field", "kind"
    )


def quality_count_exprs(ids: Sequence[str] = ()) -> list[str]:
    """Return aggregate expressions counting all lines, lines and keys by status, and bad ids."""
    return [
        "count(*) AS line_count",
        *(
            f"count_if(line_status = '{status}') AS {status}_lines"
            for status in LINE_STATUSES
        ),
        *(
            f"count_if(key_status = '{status}') AS {status}_keys"
            for status in KEY_STATUSES
        ),
        *(
            f"count_if({quoted(f'{f}_status')} = 'bad') AS {quoted(f'bad_{f}')}"
            for f in ids
        ),
    ]


def find_invalid_lines(lines: DataFrame, key: str) -> DataFrame:
    """Return lines with a syntax error or no valid key, along with their line and key statuses."""
    return (
        parse_records(lines, {key: "bigint"}, "", key=key)
        .filter("line_status != 'valid' OR key_status != 'ok'")
        .selectExpr(*_passthrough_columns(lines), "line_status", "key_status", "line")
    )
