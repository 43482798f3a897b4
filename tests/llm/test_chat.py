"""All chat turns here are synthetic, and some deliberately imitate special tokens."""

import json

import pytest

from rowloom.llm.chat_layouts import (
    Layout,
    SingleTurn,
    TurnList,
    normalize_turns,
    build_message_records,
)
from rowloom.llm.chat_template import ChatTemplate, format_turns, parse_formatted_turns
from tests.llm.support import with_clashing_columns
from tests.support import to_multiset, get_final_plan, make_df

EXCHANGE = [("user", "q"), ("assistant", "a")]
CHATS_SCHEMA = "id INT, turns ARRAY<STRUCT<role: STRING, text: STRING>>"


def test_detects_layout_from_schema_fingerprint(spark):
    messages = [
        {"from": "human", "value": "q"},
        {"from": "gpt", "value": "a", "weight": 1},
    ]
    cases = [
        (
            {"prompt": "q", "completion": "a", "meta": {"answer": 1}},
            "prompt_completion",
            EXCHANGE,
        ),
        (
            {"completion": "a", "system": None, "prompt": "q"},
            "prompt_completion",
            EXCHANGE,
        ),
        ({"conversations": messages}, "conversations", EXCHANGE),
        (
            {"system": "", "instruction": "q", "input": "more", "output": 7},
            "instruction_output",
            [("system", ""), ("user", "q\n\nmore"), ("assistant", "7")],
        ),
        (
            {"messages": [{"role": "gpt", "content": None}, 5]},
            "messages",
            [("gpt", ""), ("", "")],
        ),
        ({"messages": [{"speaker": "user", "content": "q"}]}, None, None),
        ({"prompt": "q", "completion": "a", "response": "b"}, None, None),
        ([1], None, None),
    ]
    cases = [(json.dumps(record), *result) for record, *result in cases]
    cases += [(None, None, None), ('{"prompt":', None, None), cases[0]]
    records = make_df(
        spark, [(n, case[0]) for n, case in enumerate(cases)], "id INT, record STRING"
    )
    normalized = normalize_turns(with_clashing_columns(records), ["id"])
    expected = [(n, *case[1:]) for n, case in enumerate(cases)]
    assert to_multiset(normalized.select("id", "layout", "turns")) == to_multiset(
        expected
    )


def test_concatenates_multipart_message_content(spark):
    cases = [
        ([{"type": "text", "text": "a"}, None, "b", {"text": ""}], "a\nb\n"),
        ([{"type": "image"}, {"type": "text", "text": "c"}], '{"type":"image"}\nc'),
        ([], ""),
        ('["only a string"]', '["only a string"]'),
    ]
    records = [
        json.dumps({"messages": [{"role": "user", "content": content}]})
        for content, _ in cases
    ]
    normalized = normalize_turns(
        make_df(spark, enumerate(records), "id INT, record STRING"), ["id"]
    )
    expected = [(n, [("user", text)]) for n, (_, text) in enumerate(cases)]
    assert to_multiset(normalized.select("id", "turns")) == to_multiset(expected)


def test_supports_nested_layouts_and_rejects_ambiguous_layouts(spark):
    layout = Layout(
        "log", [TurnList("data.log", "by", "body.text", {"bot": "assistant"})]
    )
    record = {"data": {"log": [{"by": "bot", "body": {"text": "a"}}]}}
    records = make_df(spark, [(1, json.dumps(record))], "id INT, record STRING")
    assert normalize_turns(records, ["id"], [layout]).first().turns == [
        ("assistant", "a")
    ]
    ambiguous = [
        Layout(name, [SingleTurn(name, ["text"])]) for name in ("user", "assistant")
    ]
    with pytest.raises(ValueError, match="fit the same records"):
        normalize_turns(records, ["id"], ambiguous)


def test_escapes_only_special_tokens(spark):
    turns = [("user", "😀 a<b \\n"), ("assistant", "</turn> <\\s>")]
    chats = make_df(
        spark, [(1, turns), (2, []), (3, None), (4, [(None, None)])], CHATS_SCHEMA
    )
    text = "<turn>user<text>😀 a<b \\n</turn>\n<turn>assistant<text><\\/turn> <\\\\s></turn>\n"
    assert to_multiset(format_turns(chats, ["id"])) == to_multiset(
        [
            (1, text, [(53, 67)]),
            (2, "", []),
            (3, None, None),
            (4, "<turn><text></turn>\n", []),
        ]
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|$1|>", "<|end|>")]
)
def test_format_and_parse_round_trip(spark, rng, template):
    markers = [template.opening, template.separator, template.closing]
    fragments = [
        *markers,
        *(m[1:] for m in markers),
        *"<\\\n😀\ufeff\x00",
        "assistant",
        "<s>",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    def random_turns(count):
        return [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(count)
        ]

    chats = [random_turns(count) for count in (*range(60), 256, 257, 3000)]
    chats.append([("assistant", "é<" * 1_000_000)])
    formatted = format_turns(
        make_df(spark, enumerate(chats), CHATS_SCHEMA), ["id"], template
    )
    expected = [
        (n, chat, [text for role, text in chat if role == "assistant"])
        for n, chat in enumerate(chats)
    ]
    assert to_multiset(
        parse_formatted_turns(formatted, ["id"], template)
    ) == to_multiset(expected)


def test_groups_rows_into_bounded_parts_in_turn_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "d"), (1, 1, "assistant", None)]
    rows += [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (None, 0, "user", "e"),
    ]
    turns_df = make_df(spark, rows, "conv_id INT, turn INT, role STRING, text STRING")
    records = build_message_records(with_clashing_columns(turns_df), turns_per_part=2)
    parts = normalize_turns(records, ["conv_id", "part"])
    assert to_multiset(parts.select("conv_id", "part", "turns")) == to_multiset(
        [
            (1, 0, [("user", "a"), ("user", "a"), ("user", "b"), ("assistant", "")]),
            (1, 1, [("user", "c")]),
            (1, None, [("", "d")]),
            (None, 0, [("user", "e")]),
        ]
    )
    assert "Python" not in get_final_plan(format_turns(parts, ["conv_id"]))
    empty_df = normalize_turns(build_message_records(turns_df.limit(0)), ["conv_id"])
    assert format_turns(empty_df, ["conv_id"]).collect() == []
