"""Column operations on namespaced tables, in which field ``f`` of table ``t`` is column ``t_f``.

Null and missing values are equivalent. Column name matching is exact and case-sensitive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    TimestampType,
)

from rowloom.functions.sql import literal, prefix_name, quoted, require_distinct

VALUE_COLUMNS = {
    "long_value": LongType(),
    "double_value": DoubleType(),
    "string_value": StringType(),
    "boolean_value": BooleanType(),
    "timestamp_value": TimestampType(),
}


def with_namespace(df: DataFrame, namespace: str) -> DataFrame:
    """Prefix every column with ``namespace``, so that its source is identifiable after joins."""
    return df.toDF(*(prefix_name(namespace, name) for name in df.columns))


def set_column(df: DataFrame, namespace: str, name: str, value: Column) -> DataFrame:
    """Add or overwrite the column for the unqualified ``name`` in ``namespace``."""
    column = prefix_name(namespace, name)
    require_distinct({*df.columns, column})
    return df.withColumn(column, value)


def remove_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns by full name, ignoring any that do not exist."""
    return df.selectExpr(*(quoted(name) for name in df.columns if name not in names))


def replace_non_null(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Replace the non-null values of a column. This never fills a null or adds a column."""
    if name not in df.columns:
        return df
    return df.withColumn(name, F.when(F.expr(f"{quoted(name)} IS NOT NULL"), value))


def typed_value_exprs(value: str, data_type: DataType) -> str:
    """Build one expression per ``VALUE_COLUMNS`` entry: ``value`` if its type fits, else null."""
    if isinstance(data_type, IntegralType):
        data_type = LongType()
    elif isinstance(data_type, FloatType):
        data_type = DoubleType()
    if data_type not in VALUE_COLUMNS.values():
        raise TypeError(
            f"no value column can hold {value}, a {data_type.simpleString()}"
        )
    return ", ".join(
        f"CAST({value if column_type == data_type else 'NULL'} AS {column_type.simpleString()})"
        for column_type in VALUE_COLUMNS.values()
    )


def unpivot_entries(df: DataFrame, key: str) -> DataFrame:
    """Unpivot each non-null value into a row of ``key``, ``entry_name`` and typed value columns."""
    stack_args = (
        f"{quoted(field.name)} IS NOT NULL, {literal(field.name)}, "
        + typed_value_exprs(quoted(field.name), field.dataType)
        for field in df.schema
    )
    names = ", ".join(["_present", "entry_name", *VALUE_COLUMNS])
    stack_expr = f"stack({len(df.columns)}, {', '.join(stack_args)}) AS ({names})"
    return df.selectExpr(quoted(key), stack_expr).filter("_present").drop("_present")
