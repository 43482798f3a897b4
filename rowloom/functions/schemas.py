"""SQL expressions that conform arbitrarily nested values to a target schema and validate them.

A schema is a ``StructType`` or DDL string. ``NOT NULL`` marks a column as required and
``COMMENT`` describes it. Field names must match exactly, and empty arrays are treated as null.
"""

from pyspark.sql.types import ArrayType, DataType, NullType, StructType

from rowloom.functions.conversions import convert
from rowloom.functions.sql import literal, quoted

Schema = StructType | str
NO_ERROR = "string(NULL)"


def as_struct(schema: Schema) -> StructType:
    """Return the schema as a ``StructType``, parsing it from DDL if needed."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _to_ddl(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return f"STRUCT<{', '.join(f'{quoted(f.name)}: {_to_ddl(f.dataType)}' for f in data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"ARRAY<{_to_ddl(data_type.elementType)}>"
    return data_type.simpleString()


def resolve_field(
    parent: str | None, source_type: DataType, name: str
) -> tuple[str, DataType]:
    """Return a field's expression and type (null if missing). No ``parent`` means a top-level column."""
    if not isinstance(source_type, StructType) or name not in source_type.names:
        return "NULL", NullType()
    return (f"{parent}.{quoted(name)}" if parent else quoted(name)), source_type[
        name
    ].dataType


def _conform_struct(value: str, source_type: DataType, target_type: StructType) -> str:
    field_exprs = (
        f"{literal(field.name)}, {conform_value(*resolve_field(value, source_type, field.name), field.dataType)}"
        for field in target_type
    )
    return f"named_struct({', '.join(field_exprs)})"


def _both_of_type(
    type_class: type, source_type: DataType, target_type: DataType
) -> bool:
    return isinstance(source_type, type_class) and isinstance(target_type, type_class)


def conform_value(value: str, source_type: DataType, target_type: DataType) -> str:
    """Convert a value to ``target_type``, dropping extra fields and nulling missing or invalid ones."""
    if source_type == NullType():
        return f"CAST(NULL AS {_to_ddl(target_type)})"
    if _both_of_type(ArrayType, source_type, target_type):
        element_expr = conform_value(
            "_element", source_type.elementType, target_type.elementType
        )
        array_expr = (
            value
            if element_expr == "_element"
            else f"transform({value}, _element -> {element_expr})"
        )
        return f"if(size({value}) > 0, {array_expr}, NULL)"
    if _to_ddl(source_type) == _to_ddl(target_type):
        return value
    if _both_of_type(StructType, source_type, target_type):
        return f"if({value} IS NULL, NULL, {_conform_struct(value, source_type, target_type)})"
    return convert(value, source_type, target_type)


def validation_error(
    value: str,
    conformed: str,
    source_type: DataType,
    target_type: DataType,
    required: bool,
) -> str:
    """Recursively validate a value against its :func:`conform_value` result.

    Returns ``invalid`` if a conversion failed, otherwise ``missing`` if a required value is null,
    otherwise null. A null struct in an array is treated as a struct with all fields null.
    """
    nested_error = _nested_validation_error(value, conformed, source_type, target_type)
    if required:
        return f"if({value} IS NULL, 'missing', {nested_error})"
    return (
        nested_error
        if nested_error == NO_ERROR
        else f"if({value} IS NULL, NULL, {nested_error})"
    )


def _nested_validation_error(
    value: str, conformed: str, source_type: DataType, target_type: DataType
) -> str:
    if _both_of_type(StructType, source_type, target_type):
        field_errors = []
        for field in target_type:
            field_expr, field_type = resolve_field(value, source_type, field.name)
            conformed_field = f"{conformed}.{quoted(field.name)}"
            field_errors.append(
                validation_error(
                    field_expr,
                    conformed_field,
                    field_type,
                    field.dataType,
                    not field.nullable,
                )
            )
        error_exprs = [expr for expr in field_errors if expr != NO_ERROR]
        return f"least({', '.join(error_exprs)}, NULL)" if error_exprs else NO_ERROR
    if _both_of_type(ArrayType, source_type, target_type):
        element_args = (
            "_given",
            "_result",
            source_type.elementType,
            target_type.elementType,
        )
        if isinstance(target_type.elementType, StructType) and target_type.containsNull:
            element_error = _nested_validation_error(*element_args)
        else:
            element_error = validation_error(
                *element_args, required=not target_type.containsNull
            )
        array_error = f"array_min(zip_with({value}, {conformed}, (_given, _result) -> {element_error}))"
        return NO_ERROR if element_error == NO_ERROR else array_error
    if source_type in (target_type, NullType()):
        return NO_ERROR
    return f"if({conformed} IS NULL, 'invalid', NULL)"
