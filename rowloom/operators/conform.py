"""Conform a DataFrame to a target schema. All transformations are row-level, with no shuffle."""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from rowloom.functions.schemas import (
    Schema,
    as_struct,
    conform_value,
    validation_error,
    resolve_field,
)
from rowloom.functions.sql import (
    join_non_null,
    fail_if,
    join_matching_labels,
    literal,
    join_quoted_names,
    quoted,
    require_distinct,
)
from rowloom.operators.columns import VALUE_COLUMNS, typed_value_exprs

# Type names used in the published data dictionary, where they differ from Spark's.
_PUBLISHED_TYPES = {"long": "INTEGER", "double": "FLOAT", "struct": "RECORD"}


def _with_conformed_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Append a ``_result<i>`` column with the conformed value of each field in ``schema``."""
    require_distinct(schema.names)
    return df.selectExpr(
        "*",
        *(
            f"{conform_value(*resolve_field(None, df.schema, field.name), field.dataType)} AS _result{index}"
            for index, field in enumerate(schema)
        ),
    )


def _column_error_exprs(
    source_schema: StructType, schema: StructType
) -> dict[str, str]:
    errors = {}
    for index, field in enumerate(schema):
        value, source_type = resolve_field(None, source_schema, field.name)
        result = f"_result{index}"
        errors[field.name] = validation_error(
            value, result, source_type, field.dataType, not field.nullable
        )
    return errors


def _result_exprs(schema: StructType) -> list[str]:
    return [
        f"_result{index} AS {quoted(name)}" for index, name in enumerate(schema.names)
    ]


def _error_reasons_expr(errors: dict[str, str]) -> str:
    return join_non_null(
        f"concat({literal(name + ':')}, {expr})" for name, expr in errors.items()
    )


def _error_columns_expr(error_type: str, errors: dict[str, str]) -> str:
    return join_matching_labels(
        {name: f"{expr} = '{error_type}'" for name, expr in errors.items()}
    )


def validate_rows(df: DataFrame, schema: Schema) -> DataFrame:
    """Conform rows to ``schema`` and append their validation results.

    ``reasons`` lists the errors as ``column:invalid`` or ``column:missing``; ``invalid_columns``
    and ``missing_columns`` list only the column names. All three are null for a valid row.
    ``given`` holds the original input row.
    """
    schema = as_struct(schema)
    errors = _column_error_exprs(df.schema, schema)
    validation_exprs = {
        "reasons": _error_reasons_expr(errors),
        "invalid_columns": _error_columns_expr("invalid", errors),
        "missing_columns": _error_columns_expr("missing", errors),
        "given": f"struct({join_quoted_names(df.columns)})",
    }
    require_distinct([*schema.names, *validation_exprs])
    return _with_conformed_columns(df, schema).selectExpr(
        *_result_exprs(schema),
        *(f"{expr} AS {name}" for name, expr in validation_exprs.items()),
    )


def conform_to_schema(
    df: DataFrame, schema: Schema, *, strict: bool = False
) -> DataFrame:
    """Select exactly the columns in ``schema`` and cast them, including nested fields.

    Missing columns and values that cannot be cast losslessly become null. With ``strict``, such a
    value or a null in a required field fails the job.
    """
    schema = as_struct(schema)
    conformed_df = _with_conformed_columns(df, schema)
    if strict:
        reasons = _error_reasons_expr(_column_error_exprs(df.schema, schema))
        message = f"concat('a row breaks the declared schema: ', {reasons})"
        conformed_df = conformed_df.filter(fail_if(f"{reasons} IS NOT NULL", message))
    return conformed_df.selectExpr(*_result_exprs(schema))


class _Part(NamedTuple):
    """The source and conformed expressions and types of a column, struct field or array element."""

    path: str
    value: str
    result: str
    source: DataType
    declared: DataType
    required: bool

    def fields(self) -> Iterator["_Part"]:
        for field in self.declared:
            value, source_type = resolve_field(self.value, self.source, field.name)
            path = f"{self.path}.{field.name}"
            result = f"{self.result}.{quoted(field.name)}"
            yield _Part(
                path, value, result, source_type, field.dataType, not field.nullable
            )

    def status(self) -> str:
        error = validation_error(
            self.value, self.result, self.source, self.declared, self.required
        )
        return f"coalesce({error}, if({self.value} IS NULL, 'null', 'ok'))"


def _flatten_leaves(
    df: DataFrame, keys: list[str], parts: list[_Part]
) -> Iterator[DataFrame]:
    scalars = []
    for part in parts:
        if isinstance(part.declared, StructType):
            yield from _flatten_leaves(
                df.filter(f"{part.value} IS NOT NULL"), keys, list(part.fields())
            )
        elif not isinstance(part.declared, ArrayType):
            value_exprs = typed_value_exprs(part.result, part.declared)
            scalars.append(f"{literal(part.path)}, pos, {part.status()}, {value_exprs}")
        elif isinstance(part.source, ArrayType):
            yield from _flatten_array_leaves(df, keys, part)
    if scalars:
        names = ", ".join(["leaf", "pos", "status", *VALUE_COLUMNS])
        yield df.selectExpr(
            *keys, f"stack({len(scalars)}, {', '.join(scalars)}) AS ({names})"
        )


def _flatten_array_leaves(
    df: DataFrame, keys: list[str], part: _Part
) -> Iterator[DataFrame]:
    exploded_df = (
        df.selectExpr(*keys, f"{part.value} AS given", f"{part.result} AS result")
        .selectExpr(*keys, "posexplode(arrays_zip(given, result)) AS (pos, pair)")
        .selectExpr(*keys, "pos + 1L AS pos", "pair")
    )
    source_type = part.source.elementType
    target_type = part.declared.elementType
    required = not part.declared.containsNull
    element = _Part(
        part.path, "pair.given", "pair.result", source_type, target_type, required
    )
    parts = list(element.fields()) if isinstance(target_type, StructType) else [element]
    return _flatten_leaves(exploded_df, keys, parts)


def flatten_conformed(df: DataFrame, schema: Schema, keys: Sequence[str]) -> DataFrame:
    """Flatten the conformed data to one row per scalar value, to pinpoint errors in nested fields.

    ``leaf`` is the dotted path and ``pos`` the 1-based index in the innermost array, or 0 outside
    arrays. ``status`` is ``ok``, ``null``, ``missing`` or ``invalid``. Each column is read once.
    """
    schema = as_struct(schema)
    parts = []
    for index, field in enumerate(schema):
        if field.name not in keys:
            value, source_type = resolve_field(None, df.schema, field.name)
            result = f"_result{index}"
            required = not field.nullable
            parts.append(
                _Part(field.name, value, result, source_type, field.dataType, required)
            )
    conformed_df = _with_conformed_columns(df, schema).selectExpr("*", "0L AS pos")
    return reduce(
        DataFrame.union,
        _flatten_leaves(conformed_df, [quoted(key) for key in keys], parts),
    )


def _type_and_mode(field: StructField) -> tuple[str, str]:
    data_type = field.dataType
    mode = "NULLABLE" if field.nullable else "REQUIRED"
    if isinstance(data_type, ArrayType):
        data_type = data_type.elementType
        mode = "REPEATED"
    name = data_type.typeName()
    return _PUBLISHED_TYPES.get(name, name.upper()), mode


def describe_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Build a data dictionary with each column's type, mode, description and non-null count."""
    counts = (
        f"count({quoted(name)}) AS _filled{index}"
        for index, name in enumerate(schema.names)
    )
    entries = []
    for index, field in enumerate(schema):
        attrs = map(
            literal, [*_type_and_mode(field), field.metadata.get("comment", "")]
        )
        entries.append(
            f"{literal(field.name)}, {index + 1}L, {', '.join(attrs)}, _filled{index}"
        )
    names = "column_name, ordinal, field_type, field_mode, description, filled_rows"
    return df.selectExpr(*counts, "count(*) AS total_rows").selectExpr(
        f"stack({len(entries)}, {', '.join(entries)}) AS ({names})", "total_rows"
    )
