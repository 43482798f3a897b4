from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import ArrayType, LongType, StructType

from rowloom.operators.conform import (
    validate_rows,
    conform_to_schema,
    flatten_conformed,
    describe_columns,
)
from rowloom.session import using_settings
from tests.support import to_multiset, make_df


def epoch_micros(*parts):
    return (
        datetime(*parts, tzinfo=UTC) - datetime(1970, 1, 1, tzinfo=UTC)
    ) // timedelta.resolution


VALID_CONVERSIONS = {
    "INT": {"12.0": 12},
    "DATE": {"2024-02-29 ": date(2024, 2, 29)},
    "BIGINT": {" 12 ": 12, "-007": -7, "12.00": 12, str(-(2**63)): -(2**63)},
    "DOUBLE": {
        "1.5": 1.5,
        " -0.5e1": -5.0,
        "4.9140E+02": 491.4,
        "7": 7.0,
        "1e-999": 0.0,
    },
    "BOOLEAN": {"true": True, " FaLsE ": False},
    "TIMESTAMP": {
        "2016-01-02T03:04:05-03:00": epoch_micros(2016, 1, 2, 6, 4, 5),
        "2016-01-02 03:04:05.000001": epoch_micros(2016, 1, 2, 3, 4, 5, 1),
        "2018-11-04T00:30:00": epoch_micros(2018, 11, 4, 0, 30),
        "2024-02-29T00:00:00+18:00": epoch_micros(2024, 2, 28, 6),
        "0001-01-01T00:00:00Z": epoch_micros(1, 1, 1),
        "1582-10-10T00:00:00Z": epoch_micros(1582, 10, 10),
        "1451703845.5": epoch_micros(2016, 1, 2, 3, 4, 5, 500_000),
        "9999999999.999999": 9_999_999_999_999_999,
        "0": 0,
    },
}
INVALID_INPUTS = {
    "INT": ["1.5", str(2**31)],
    "DATE": ["2023-02-29", "2024-03", "2024-03-01T10:00:00"],
    "BIGINT": ["1.5", "1e0", "+1", "12.", "１２", "1 2", "\t1", "1\n", str(2**63)],
    "DOUBLE": [
        "NaN",
        "Infinity",
        "1e999",
        "1,50",
        ".5",
        "1.",
        "01",
        "266.10d",
        "0x1p3",
    ],
    "BOOLEAN": ["yes", "1", "t", "falſe"],
    "TIMESTAMP": [
        *(
            "2023-02-30T00:00:00",
            "2023-02-29 00:00:00Z",
            "0000-01-01T00:00:00",
            "2024-03",
        ),
        *(
            "2023-01-01T24:00:00",
            "2023-01-01T23:59:60",
            "2023-01-01T00:00:00+18:01",
            "now",
        ),
        *(
            "2023-01-01T00:00:00.1234567",
            "12345678901",
            "-1",
            "1.1234567",
            "2023-01-01",
        ),
    ],
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("declared", VALID_CONVERSIONS)
def test_strings_are_cast_exactly_or_flagged_invalid(spark, declared, ansi):
    expected = [
        (text, value, None)
        for text, value in {**VALID_CONVERSIONS[declared], None: None}.items()
    ]
    expected += [
        (text, None, "v:invalid") for text in ["", " ", *INVALID_INPUTS[declared]]
    ]
    value_expr = "unix_micros(v)" if declared == "TIMESTAMP" else "v"
    with using_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        validated_df = validate_rows(
            make_df(spark, expected, "v STRING"), f"v {declared}"
        )
        assert to_multiset(
            validated_df.selectExpr("given.v", value_expr, "reasons")
        ) == to_multiset(expected)


def test_lossy_numeric_casts_return_null(spark):
    df = make_df(
        spark,
        [(2.0, 2**53, 1.5), (1.5, 2**53 + 1, 1e18)],
        "a DOUBLE, b BIGINT, c DOUBLE",
    )
    conformed_df = conform_to_schema(df, "a BIGINT, b DOUBLE, c TIMESTAMP")
    expected = [(2, float(2**53), 1_500_000), (None, None, None)]
    assert to_multiset(
        conformed_df.selectExpr("a", "b", "unix_micros(c)")
    ) == to_multiset(expected)


def test_projection_matches_names_exactly_at_every_depth(spark):
    source_schema = """id BIGINT, `a.b` STRING,
        kids ARRAY<STRUCT<n: BIGINT, x: INT, toys: ARRAY<STRUCT<t: STRING>>>>"""
    target_schema = """`a.b` STRING, ID BIGINT,
        kids ARRAY<STRUCT<toys: ARRAY<STRUCT<t: BIGINT>>, y: STRING, n: BIGINT>>"""
    df = make_df(
        spark, [(1, "p", [(5, 6, [("7",)]), None]), (2, "q", [])], source_schema
    )
    expected = [("p", None, [([(7,)], None, 5), None]), ("q", None, None)]
    assert to_multiset(conform_to_schema(df, target_schema)) == to_multiset(expected)


def test_unsupported_cast_raises_type_error(spark):
    with pytest.raises(TypeError, match="cannot convert"):
        conform_to_schema(make_df(spark, [], "v BOOLEAN"), "v ARRAY<BIGINT>")


def test_validation_errors_are_listed_in_column_order(spark):
    df = make_df(
        spark, [(None, "x", None), ("1", None, "2")], "a STRING, b STRING, c STRING"
    )
    validated_df = validate_rows(df, "a BIGINT NOT NULL, b DOUBLE, c BIGINT NOT NULL")
    expected = [("a:missing,b:invalid,c:missing", "b", "a,c"), (None, None, None)]
    assert to_multiset(
        validated_df.select("reasons", "invalid_columns", "missing_columns")
    ) == to_multiset(expected)


NESTED_STRING_SCHEMA = """id BIGINT, home STRUCT<since: STRING>, ns ARRAY<STRING>,
    debts ARRAY<STRUCT<code: STRING>>"""
NESTED_TYPED_SCHEMA = (
    StructType()
    .add("id", "long")
    .add("home", StructType().add("since", "long"))
    .add("ns", ArrayType(LongType(), containsNull=False))
    .add("debts", ArrayType(StructType().add("code", "string", nullable=False)))
)


@pytest.mark.parametrize(
    ("row", "reason"),
    [
        ((1, ("x",), None, None), "home:invalid"),
        ((1, None, ["1", None], None), "ns:missing"),
        ((1, None, [None, "x"], None), "ns:invalid"),
        ((1, None, None, [("a",), None]), "debts:missing"),
    ],
)
def test_strict_mode_raises_on_nested_errors_in_unselected_columns(spark, row, reason):
    df = make_df(spark, [row], NESTED_STRING_SCHEMA).repartition(2)
    with pytest.raises(PySparkException, match=reason):
        conform_to_schema(df, NESTED_TYPED_SCHEMA, strict=True).select("id").collect()


def test_strict_mode_ignores_rows_dropped_by_join(spark):
    names_df = spark.range(4).selectExpr("id", "if(id < 2, 'a', NULL) AS name")
    joined_df = names_df.join(make_df(spark, [(0,), (1,)], "id BIGINT"), "id")
    assert to_multiset(
        conform_to_schema(joined_df, "name STRING NOT NULL", strict=True)
    ) == {("a",): 2}


def test_flatten_reports_validation_status_per_leaf_field(spark):
    df = make_df(
        spark,
        [(1, (None,), ["3", "x", None], [None]), (2, None, [], None)],
        NESTED_STRING_SCHEMA,
    )
    flattened_df = flatten_conformed(df, NESTED_TYPED_SCHEMA, ["id"])
    assert to_multiset(
        flattened_df.select("id", "leaf", "pos", "status", "long_value")
    ) == to_multiset(
        [
            (1, "home.since", 0, "null", None),
            (1, "ns", 1, "ok", 3),
            (1, "ns", 2, "invalid", None),
            (1, "ns", 3, "missing", None),
            (1, "debts.code", 1, "missing", None),
        ]
    )


def test_data_dictionary_reports_record_and_repeated_columns(spark):
    df = conform_to_schema(
        make_df(spark, [(1, None, ["3"], [])], NESTED_STRING_SCHEMA),
        NESTED_TYPED_SCHEMA,
    )
    assert to_multiset(
        describe_columns(df, NESTED_TYPED_SCHEMA).drop("description", "total_rows")
    ) == to_multiset(
        [
            ("id", 1, "INTEGER", "NULLABLE", 1),
            ("home", 2, "RECORD", "NULLABLE", 0),
            ("ns", 3, "INTEGER", "REPEATED", 1),
            ("debts", 4, "RECORD", "REPEATED", 0),
        ]
    )
