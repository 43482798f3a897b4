"""A slow, character-by-character reference parser for JSON lines, used to verify the operators."""

import json
import re

_SCALAR_PATTERN = re.compile(
    r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'
    r"|-?(?:0(?![0-9])|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|true|false|null"
)


class ParsedLine:
    def __init__(self, text):
        self.text, self.at, self.objects = text, 0, []
        try:
            while self._peek():
                self._value(inside_object=False)
            self.status = "valid" if text.strip(" \t") else "blank"
        except SyntaxError:
            self.status = "salvaged" if self.objects else "broken"
        self.record = {
            name: value
            for fields in self.objects
            for name, value in fields.items()
            if kind(value) not in ("null", "object", "array")
        }

    def typed(self, name, column_type):
        value = self.record.get(name)
        if column_type == "double":
            return float(value) if kind(value) in ("long", "double") else None
        return value if kind(value) == column_type.replace("bigint", "long") else None

    def _peek(self):
        while self.text[self.at : self.at + 1] in (" ", "\t"):
            self.at += 1
        return self.text[self.at : self.at + 1]

    def _take(self, expected_char):
        if self._peek() != expected_char:
            raise SyntaxError
        self.at += 1

    def _items(self, open_char, parse_item, close_char):
        self._take(open_char)
        items = []
        while self._peek() != close_char:
            if items:
                self._take(",")
            items.append(parse_item())
        self._take(close_char)
        return items

    def _member(self):
        if self._peek() != '"':
            raise SyntaxError
        name = self._value(inside_object=True)
        self._take(":")
        return name, self._value(inside_object=True)

    def _value(self, inside_object):
        if self._peek() == "[":
            return self._items("[", lambda: self._value(inside_object), "]")
        if self._peek() == "{":
            fields = dict(self._items("{", self._member, "}"))
            if not inside_object:
                self.objects.append(fields)
            return fields
        token = _SCALAR_PATTERN.match(self.text, self.at)
        if not token:
            raise SyntaxError
        self.at = token.end()
        return json.loads(token.group())


def kind(value):
    if type(value) is int:
        return "long" if -(2**63) <= value < 2**63 else "double"
    type_names = {
        float: "double",
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    return type_names.get(type(value), "null")


# The rest of this module generates deliberately malformed lines for fuzz tests.
_TEXTS = [
    '"a"',
    '""',
    '"7"',
    '" x "',
    '"}{"',
    r'"q\"\\\n\u00e9"',
    '"ação 🌱"',
    '"NaN"',
    '"true"',
]
_NUMBERS = [
    "0",
    "-0",
    "7",
    "-12",
    "7.0",
    "1e2",
    "2.50",
    "1e999",
    "0.1234567890123456789",
]
_BOUNDARY_INTEGERS = [str(2**63 - 1), str(-(2**63)), str(2**63), "9" * 45]
_INVALID_TOKENS = [
    "NaN",
    "-Infinity",
    "'a'",
    "01",
    "1.",
    "+1",
    ".5",
    "tru",
    '"a\tb"',
    r'"\x"',
    "/**/1",
]


def _random_value(rng, field_values, depth):
    draw = rng.random()
    if draw < 0.1 and depth:
        return _random_object(rng, field_values, depth - 1)
    if draw < 0.2 and depth:
        elements = (
            _random_value(rng, field_values, depth - 1) for _ in range(rng.randrange(3))
        )
        return f"[{','.join(elements)}]"
    if draw > 0.98:
        return rng.choice(_INVALID_TOKENS)
    return rng.choice(
        [*_TEXTS, *_NUMBERS, *_BOUNDARY_INTEGERS, "true", "false", "null"]
    )


def _random_object(rng, field_values, depth=2):
    members = []
    for name in rng.choices(list(field_values), k=rng.randrange(5)):
        value = (
            rng.choice(field_values[name])
            if rng.random() < 0.7
            else _random_value(rng, field_values, depth)
        )
        members.append(f'"{name}"' + rng.choice([":", ":", ": ", "\t: "]) + value)
    return "{" + rng.choice([",", ", "]).join(members) + "}"


def random_line(rng, field_values):
    """Generate an often malformed line of JSON objects with values mostly from ``field_values``."""
    templates = ["@"] * 8 + [
        "@@",
        "@ @ ",
        "@,@",
        "[@,@]",
        "[[@],3,@]",
        "@ junk",
        "x@",
        "@}",
        '7 "s"@',
    ]
    line = re.sub(
        "@", lambda _: _random_object(rng, field_values), rng.choice(templates)
    )
    if rng.random() < 0.25:
        pos = rng.randrange(len(line))
        line = line[:pos] + rng.choice(
            ["", line[pos + 1 :], rng.choice('{}[],":0 ') + line[pos:]]
        )
    return line
