import random

import pytest
from pyspark.errors import PySparkException

from rowloom.functions import json_salvage
from rowloom.operators.joins import inner_join
from rowloom.operators.records import (
    find_dropped_fields,
    find_invalid_lines,
    parse_records,
    extract_scalar_fields,
)
from rowloom.sources.exports import read_lines
from tests.json_model import ParsedLine, kind, random_line
from tests.support import to_multiset, get_final_plan, make_df, make_lines_df

ID_AND_TEXT_FIELDS = {"id": "bigint", "v": "string"}

# Synthetic lines, some deliberately corrupted. Each case is (line, status, object count, id, v).
CASES = [
    ('{"id":1,"v":"a"}', "valid", 1, 1, "a"),
    (' { "id" : 1 , "v" : " a " } ', "valid", 1, 1, " a "),
    ('{"id":2,"v":null}', "valid", 1, 2, None),
    ('{"id":3,"v":{"id":1}}', "valid", 1, 3, None),
    ('{"id":4,"v":[1]}', "valid", 1, 4, None),
    ('{"id":5,"v":"}{"}', "valid", 1, 5, "}{"),
    ('{"id":"6","v":7}', "valid", 1, None, None),
    ('{"id":7.0,"v":true}', "valid", 1, None, None),
    ('{"id":1e2}', "valid", 1, None, None),
    ('{"ID":8,"v":""}', "valid", 1, None, ""),
    (r'{"\u0069d":9,"v":"\ud83c\udf31\n"}', "valid", 1, 9, "🌱\n"),
    ('{"id":9223372036854775807}', "valid", 1, 2**63 - 1, None),
    ('{"id":9223372036854775808}', "valid", 1, None, None),
    ("", "blank", 0, None, None),
    (" \t", "blank", 0, None, None),
    ("42", "valid", 0, None, None),
    ("{}", "valid", 1, None, None),
    ('{"id":10,"v":', "broken", 0, None, None),
    ('{"id":11,"v":"a"} junk', "salvaged", 1, 11, "a"),
    ('{"id":11}}', "salvaged", 1, 11, None),
    ('junk {"id":11}', "broken", 0, None, None),
    ('{"id":12,"v":"a"}{"v":"b"}', "valid", 2, 12, "b"),
    ('{"id":12,"v":"a"}{"v":5}', "valid", 2, 12, None),
    ('[{"id":13,"v":"a"},{"id":14,"v":null}]', "valid", 2, 14, "a"),
    ('[[{"id":22}],3,{"v":"z"}]', "valid", 2, 22, "z"),
    ('[{"id":23},{"v":', "salvaged", 1, 23, None),
    ('[{"id":23},]', "salvaged", 1, 23, None),
    ('{"id":24},{"id":25}', "salvaged", 1, 24, None),
    ('{"id":15,"v":"a","v":"b"}', "valid", 1, 15, "b"),
    ('{"id":21,"v":"a","v":null}', "valid", 1, 21, None),
    ('{"id":21,"id":"x"}', "valid", 1, None, None),
    ('{"id":1,"end of line 5f1c9a":true} junk }', "salvaged", 1, 1, None),
    ("{'id':16}", "broken", 0, None, None),
    ('{"id":017}', "broken", 0, None, None),
    ('{"id":18,}', "broken", 0, None, None),
    ('{"id":20,"v":NaN}', "broken", 0, None, None),
    ('{"id":20,"other":[NaN]}', "broken", 0, None, None),
]

TYPICAL_VALUES = {
    "id": ["1", "2"],
    "ID": ["3"],
    r"\u0069d": ["4"],
    "v": ['"a"', '"12"'],
    "risk.band": ["1.5", "3"],
    "opt in": ["true", "false"],
    "other": ["[]", "null"],
}


@pytest.fixture(scope="module")
def random_lines():
    rng = random.Random(7)
    return [ParsedLine(random_line(rng, TYPICAL_VALUES)) for _ in range(20_000)]


def test_parses_one_record_per_line(spark):
    records = parse_records(
        make_lines_df(spark, [case[0] for case in CASES]), ID_AND_TEXT_FIELDS, "t"
    )
    assert to_multiset(
        records.select("line", "line_status", "object_count", "t_id", "t_v")
    ) == to_multiset(CASES)


def test_declared_fields_match_reference_parser(spark, random_lines):
    fields = {"id": "bigint", "v": "string", "risk.band": "double", "opt in": "boolean"}
    lines = make_lines_df(spark, [line.text for line in random_lines])
    records = parse_records(lines, fields, key="id")

    def expected_row(line):
        key_status = {"long": "ok", "null": "missing"}.get(
            kind(line.record.get("id")), "bad"
        )
        values = (line.typed(*field) for field in fields.items())
        return line.text, line.status, len(line.objects), key_status, *values

    assert not to_multiset(records.drop("line_id")) - to_multiset(
        map(expected_row, random_lines)
    )


def test_undeclared_fields_match_reference_parser(spark, random_lines):
    lines = make_lines_df(spark, [line.text for line in random_lines])
    scalar_types = {"long": int, "double": float, "string": str, "boolean": bool}
    assert to_multiset(extract_scalar_fields(lines)) == to_multiset(
        (
            line_id,
            name,
            kind(v),
            *(scalar_types[t](v) if kind(v) == t else None for t in scalar_types),
        )
        for line_id, line in enumerate(random_lines)
        for name, v in line.record.items()
    )
    assert to_multiset(find_dropped_fields(lines)) == to_multiset(
        (line_id, len(line.objects), name, kind(value))
        for line_id, line in enumerate(random_lines)
        for fields in line.objects
        for name, value in fields.items()
        if kind(value) not in scalar_types
    )


def test_long_and_deeply_nested_lines_are_not_truncated(spark):
    text = 'é\\"' * 500_000
    lines = [
        f'{{"v":"{text}","id":1}}',
        f'{{"v":"{text}","id":2}} junk',
        '{"x":' + "[" * 1500 + "]" * 1500 + ',"id":3}',
        "[" * 50_000 + '{"id":4}',
        '{"x":' + "9" * 5000 + ',"id":5}',
    ]
    records = parse_records(make_lines_df(spark, lines), ID_AND_TEXT_FIELDS)
    expected_lengths = {1: 1_000_000, 2: 1_000_000, 3: None, 4: None, 5: None}
    assert dict(records.selectExpr("id", "length(v)").collect()) == expected_lengths
    assert (
        extract_scalar_fields(make_lines_df(spark, lines))
        .filter("field = 'id'")
        .count()
        == 5
    )


def test_deeply_nested_json_is_parsed_and_validated(spark):
    nested_lines = [
        '{"x":' + '[{"]":' * 30_000 + leaf + "}]" * 30_000 + ',"id":1}'
        for leaf in ("1", "1,")
    ]
    records = parse_records(
        make_lines_df(spark, [*nested_lines, nested_lines[0][:-20]]), ID_AND_TEXT_FIELDS
    )
    assert to_multiset(records.select("line_status", "id")) == {
        ("valid", 1): 1,
        ("broken", None): 2,
    }


def test_padded_lines_and_type_mismatches_skip_python_fallback(spark, monkeypatch):
    monkeypatch.setattr(json_salvage, "_complete_objects", None)
    lines = [
        ' {"id":1,"v":"a"} \t',
        '{"id":1.0,"v":7,"d":"1","b":1}',
        '{"id":[1],"d":2,"b":true}',
    ]
    fields = ID_AND_TEXT_FIELDS | {"d": "double", "b": "boolean"}
    records = parse_records(make_lines_df(spark, lines), fields, key="id")
    assert to_multiset(records.select("key_status", *fields)) == to_multiset(
        [
            ("ok", 1, "a", None, None),
            ("bad", *[None] * 4),
            ("missing", None, None, 2.0, True),
        ]
    )
    assert extract_scalar_fields(make_lines_df(spark, lines)).count() == 8


def test_preserves_negative_zero(spark):
    lines = make_lines_df(spark, [r'{"v":"\" -0.0,","a":-0.0,"b":-0.05,"c":-0.00}'])
    declared_df = parse_records(lines, {"v": "string"} | dict.fromkeys("abc", "double"))
    undeclared_df = extract_scalar_fields(lines).selectExpr(
        "field", "nvl(string_value, string(double_value))"
    )
    expected = {"v": '" -0.0,', "a": "-0.0", "b": "-0.05", "c": "-0.0"}
    assert [str(value) for value in declared_df.select(*expected).first()] == list(
        expected.values()
    )
    assert dict(undeclared_df.collect()) == expected


def test_byte_order_mark_is_stripped_from_every_line(spark, tmp_path):
    (tmp_path / "t.json").write_bytes('\ufeff{"id":1}\n'.encode() * 2)
    assert to_multiset(read_lines(spark, tmp_path, "t")) == {('{"id":1}',): 2}


def test_invalid_utf8_does_not_fail_load(spark, tmp_path):
    # Synthetic input with invalid UTF-8 bytes and an unpaired surrogate.
    content = b'{"id":1,"v":"\xff"} x\n\xfe\xfe\n[{"id":2,"v":"\\ud800"}]\n'
    (tmp_path / "t.json").write_bytes(content)
    records = parse_records(read_lines(spark, tmp_path, "t"), ID_AND_TEXT_FIELDS)
    assert to_multiset(records.select("id")) == to_multiset([(1,), (None,), (2,)])


def test_empty_namespace_prefixes_columns_with_underscore(spark):
    assert parse_records(make_lines_df(spark, []), ID_AND_TEXT_FIELDS, "").columns[
        -2:
    ] == ["_id", "_v"]


@pytest.mark.parametrize(
    ("fields", "key"),
    [
        ({"id": "bigint", "ID": "bigint"}, None),
        ({"id": "date"}, None),
        ({"id": "string"}, "id"),
    ],
)
def test_invalid_field_declarations_are_rejected(spark, fields, key):
    with pytest.raises(ValueError):
        parse_records(make_lines_df(spark, []), fields, "t", key=key)


def test_strict_mode_fails_on_invalid_key_after_projection_or_join(spark):
    lines = make_lines_df(spark, ['{"id":1}', '{"id":"2"}']).repartition(2)
    records = parse_records(lines, ID_AND_TEXT_FIELDS, "t", key="id", strict=True)
    joined_df = inner_join(records, make_df(spark, [(1,)], "k BIGINT"), "t_id", "k")
    for df in (records.select("t_v"), joined_df):
        with pytest.raises(PySparkException, match="t_id is not a 64-bit integer"):
            df.collect()


def test_strict_mode_accepts_missing_key(spark):
    lines = make_lines_df(spark, ['{"id":1}', '{"id":null}', ""])
    assert parse_records(lines, ID_AND_TEXT_FIELDS, key="id", strict=True).count() == 3


def test_invalid_lines_preserve_raw_text(spark):
    lines = make_lines_df(spark, ['{"id":1}', '{"id":1}}', '{"id":true}'])
    expected = [(1, "salvaged", "ok", '{"id":1}}'), (2, "valid", "bad", '{"id":true}')]
    assert to_multiset(find_invalid_lines(lines, "id")) == to_multiset(expected)


def test_filters_are_pushed_down_without_repeating_parsing(spark, tmp_path):
    make_lines_df(spark, ['{"id":1}']).write.parquet(str(tmp_path / "lines"))
    lines = spark.read.parquet(str(tmp_path / "lines"))
    declared_df = parse_records(lines, ID_AND_TEXT_FIELDS).filter(
        "id > 0 AND v IS NULL AND line_id < 5"
    )
    undeclared_df = extract_scalar_fields(lines).filter(
        "field = 'id' AND long_value > 0 AND line_id < 5"
    )
    for df, parser in ((declared_df, "from_json("), (undeclared_df, "parseJson(if")):
        plan = get_final_plan(df)
        assert [
            plan.count(step) for step in (parser, "ArrowEvalPython", "FileScan")
        ] == [1, 1, 1]
        assert "LessThan(line_id,5)" in plan and "Exchange" not in plan
