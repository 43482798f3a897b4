"""Lossless scalar type conversions. Values that cannot be converted exactly become null.

A plain cast is too permissive: it truncates 1.5 to 1 and accepts ``yes``, ``NaN`` and
``2024-03``. All conversions are independent of the session time zone and ANSI mode.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    TimestampType,
)

from rowloom.functions.sql import literal

# Regex patterns for the accepted numeric, date and timestamp formats.
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
_INTEGER = r"-?[0-9]++(?:\.0++)?"
_FRACTION = r"(?:\.[0-9]{1,6})?"
_EPOCH_SECONDS = "[0-9]{1,10}" + _FRACTION
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_LOCAL_TIME = f"{_DATE}[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]{_FRACTION}"
_ZONE = "(?:Z|[+-](?:0[0-9]|1[0-7]):[0-5][0-9]|[+-]18:00)"


def _matches(text: str, pattern: str) -> str:
    anchored = literal(rf"^{pattern}\z")
    return f"{text} RLIKE {anchored}"


def _from_epoch_seconds(seconds: str) -> str:
    return f"timestamp_seconds(try_cast({seconds} AS DECIMAL(16, 6)))"


def _text_to_bigint(text: str) -> str:
    integer_part = f"substring_index({text}, '.', 1)"
    return f"if({_matches(text, _INTEGER)}, try_cast({integer_part} AS BIGINT), NULL)"


def _text_to_double(text: str) -> str:
    return f"if({_matches(text, _NUMBER)}, {finite_or_null(f'try_cast({text} AS DOUBLE)')}, NULL)"


def _text_to_boolean(text: str) -> str:
    return (
        f"CASE WHEN {_matches(text, '(?i:true)')} THEN true "
        f"WHEN {_matches(text, '(?i:false)')} THEN false END"
    )


def _text_to_timestamp(text: str) -> str:
    return (
        f"CASE WHEN {_matches(text, _LOCAL_TIME + _ZONE)} THEN try_cast({text} AS TIMESTAMP) "
        f"WHEN {_matches(text, _LOCAL_TIME)} THEN try_cast(concat({text}, 'Z') AS TIMESTAMP) "
        f"WHEN {_matches(text, _EPOCH_SECONDS)} THEN {_from_epoch_seconds(text)} END"
    )


def _text_to_date(text: str) -> str:
    return f"if({_matches(text, _DATE)}, try_cast({text} AS DATE), NULL)"


_TEXT_CONVERTERS = {
    LongType(): _text_to_bigint,
    DoubleType(): _text_to_double,
    BooleanType(): _text_to_boolean,
    TimestampType(): _text_to_timestamp,
    DateType(): _text_to_date,
}


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite doubles with null."""
    return f"if(abs({number}) < double('Infinity'), {number}, NULL)"


def convert(value: str, source_type: DataType, target_type: DataType) -> str:
    """Convert a scalar to ``target_type``, returning null if it cannot be represented exactly.

    Strings are trimmed before parsing. Timestamps are ISO 8601 (UTC unless an offset is given) or
    epoch seconds. Raises ``TypeError`` if the conversion between the two types is unsupported.
    """
    type_name = target_type.simpleString()
    is_numeric = isinstance(source_type, NumericType)
    if source_type == target_type:
        return value
    if source_type == NullType():
        return f"CAST(NULL AS {type_name})"
    if source_type == StringType() and target_type in _TEXT_CONVERTERS:
        return _TEXT_CONVERTERS[target_type](f"trim({value})")
    if source_type == StringType() and isinstance(target_type, IntegralType):
        return f"try_cast({convert(value, source_type, LongType())} AS {type_name})"
    if is_numeric and target_type == TimestampType():
        return _from_epoch_seconds(value)
    if is_numeric and isinstance(target_type, NumericType):
        cast_expr = f"try_cast({value} AS {type_name})"
        return f"if(try_cast({cast_expr} AS {source_type.simpleString()}) = {value}, {cast_expr}, NULL)"
    if target_type == StringType() and (is_numeric or source_type == BooleanType()):
        return f"string({value})"
    raise TypeError(
        f"cannot convert {value} from {source_type.simpleString()} to {type_name}"
    )
