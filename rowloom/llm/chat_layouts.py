"""Normalize chat records with different layouts to one schema, using only SQL functions.

A record's *fingerprint* is a hash of its nested field paths, such as ``messages[].role``, excluding
paths that no layout references. It selects a :class:`Layout`, which declares how to extract the
turns. Layouts are never inferred: to support another dataset, declare a new one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

from rowloom.functions.sql import literal, quoted
from rowloom.operators.aggregates import aggregate


def alias_key_columns(keys: Sequence[str]) -> tuple[list[str], list[str]]:
    """Return projections to alias key columns, avoiding name collisions, and to restore them.

    Unlike packing the keys into a struct, aliasing lets Spark preserve partitioning by them.
    """
    aliases = [(quoted(key), f"key{i}") for i, key in enumerate(keys)]
    return [f"{name} AS {alias}" for name, alias in aliases], [
        f"{alias} AS {name}" for name, alias in aliases
    ]


def _extract_string(variant: str, path: str) -> str:
    return f"try_variant_get({variant}, {literal(f'$.{path}')}, 'string')"


def _extract_message_text(variant: str, path: str) -> str:
    content_parts = (
        f"try_variant_get({variant}, {literal(f'$.{path}')}, 'array<variant>')"
    )
    part_text = (
        f"coalesce({_extract_string('piece', 'text')}, try_cast(piece AS STRING))"
    )
    joined_text = rf"array_join(transform({content_parts}, piece -> {part_text}), '\n')"
    return f"coalesce({joined_text}, {_extract_string(variant, path)})"


def _build_turn(role: str, text: str) -> str:
    return f"named_struct('role', coalesce({role}, ''), 'text', coalesce({text}, ''))"


def _lookup(mapping: Mapping[str, str], key: str) -> str:
    entries = ", ".join(literal(text) for pair in mapping.items() for text in pair)
    return f"try_element_at(CAST(map({entries}) AS MAP<STRING, STRING>), {key})"


@dataclass(frozen=True)
class SingleTurn:
    """A fixed-role turn whose text joins the non-empty values at ``paths`` with blank lines."""

    role: str
    paths: Sequence[str]

    def turns(self, optional_paths: Sequence[str]) -> str:
        """Return SQL for a one-turn array, which is empty if all paths are optional and null."""
        values = [_extract_string("record", path) for path in self.paths]
        text = rf"array_join(array_remove(array({', '.join(values)}), ''), '\n\n')"
        turns = f"array({_build_turn(literal(self.role), text)})"
        if set(self.paths) <= set(optional_paths):
            return f"if(coalesce({', '.join(values)}) IS NULL, array(), {turns})"
        return turns


@dataclass(frozen=True)
class TurnList:
    """A list of messages at ``path`` with ``role`` and ``text`` fields. Roles may be renamed.

    A text may be a list of content parts, such as ``[{"type": "text", "text": "Hi"}]``, which are
    joined with newlines. Parts without text are kept as JSON, and null parts are skipped.
    """

    path: str
    role: str
    text: str
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> list[str]:
        """The paths of the role and text fields."""
        return [f"{self.path}[].{name}" for name in (self.role, self.text)]

    def turns(self, _optional_paths: Sequence[str]) -> str:
        """Return SQL for the array of turns, preserving list order."""
        items = (
            f"try_variant_get(record, {literal(f'$.{self.path}')}, 'array<variant>')"
        )
        role = _extract_string("item", self.role)
        turn = _build_turn(
            f"nvl({_lookup(self.renamed, role)}, {role})",
            _extract_message_text("item", self.text),
        )
        return f"coalesce(transform({items}, item -> {turn}), array())"


@dataclass(frozen=True)
class Layout:
    """A chat record layout. Every path in ``parts`` is required unless listed in ``optional``."""

    name: str
    parts: Sequence[SingleTurn | TurnList]
    optional: Sequence[str] = ()

    @property
    def paths(self) -> set[str]:
        """All field paths that the layout references."""
        return {*self.optional, *(path for part in self.parts for path in part.paths)}

    def fingerprints(self) -> list[str]:
        """Return one fingerprint for each subset of the optional paths."""
        required = self.paths - set(self.optional)
        return [
            sha256("\n".join(sorted(required.union(subset))).encode()).hexdigest()
            for count in range(len(self.optional) + 1)
            for subset in combinations(self.optional, count)
        ]


_SYSTEM_TURN = SingleTurn("system", ["system"])
_SHAREGPT_TURNS = TurnList(
    "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
)


def _build_request_reply_layout(
    request_path: str, reply_path: str, *context_paths: str
) -> Layout:
    parts = [
        _SYSTEM_TURN,
        SingleTurn("user", [request_path, *context_paths]),
        SingleTurn("assistant", [reply_path]),
    ]
    return Layout(f"{request_path}_{reply_path}", parts, ["system", *context_paths])


COMMON_LAYOUTS = (
    Layout(
        "messages",
        [_SYSTEM_TURN, TurnList("messages", "role", "content")],
        ["system", "prompt"],
    ),
    Layout("conversations", [_SYSTEM_TURN, _SHAREGPT_TURNS], ["system"]),
    _build_request_reply_layout("instruction", "output", "input"),
    _build_request_reply_layout("instruction", "response", "context"),
    _build_request_reply_layout("prompt", "completion"),
    _build_request_reply_layout("prompt", "response"),
    _build_request_reply_layout("question", "answer", "context"),
)


def _field_paths(variant: str, depth: int) -> str:
    """Return SQL for the distinct field paths in a variant.

    Traverses up to ``depth`` levels of objects and arrays of objects.
    """
    fields = f"try_cast({variant} AS MAP<STRING, VARIANT>)"
    if depth == 1:
        return f"coalesce(map_keys({fields}), array())"
    entry, item = f"entry{depth}", f"item{depth}"
    items = f"coalesce(try_cast({entry}.value AS ARRAY<VARIANT>), array())"
    item_paths = (
        f"flatten(transform({items}, {item} -> {_field_paths(item, depth - 1)}))"
    )
    entry_paths = f"""concat(array({entry}.key),
        transform({_field_paths(f"{entry}.value", depth - 1)}, path -> {entry}.key || '.' || path),
        transform(array_distinct({item_paths}), path -> {entry}.key || '[].' || path))"""
    return f"coalesce(flatten(transform(map_entries({fields}), {entry} -> {entry_paths})), array())"


def _layout_names(layouts: Sequence[Layout]) -> dict[str, str]:
    names: dict[str, str] = {}
    for layout in layouts:
        for fingerprint in layout.fingerprints():
            if names.setdefault(fingerprint, layout.name) != layout.name:
                raise ValueError(
                    f"{names[fingerprint]} and {layout.name} fit the same records"
                )
    return names


def normalize_turns(
    records_df: DataFrame,
    keys: Sequence[str],
    layouts: Sequence[Layout] = COMMON_LAYOUTS,
) -> DataFrame:
    """Return each row's ``keys``, ``fingerprint``, ``layout`` and ``turns`` (``role``, ``text``).

    The ``record`` column may be a JSON string, a variant or a struct. Null, malformed and
    unrecognized records are kept with a null layout and null turns; the ``paths`` column shows
    which fields a new layout would need. Null roles and texts become empty strings, and non-string
    values become JSON text (see :class:`TurnList` for lists). Rows are converted independently, so
    duplicates are preserved.
    """
    variant_exprs = {
        StringType: "try_parse_json(record)",
        StructType: "to_variant_object(record)",
    }
    record = variant_exprs.get(type(records_df.schema["record"].dataType), "record")
    known_paths = sorted(set().union(*(layout.paths for layout in layouts)))
    depth = 1 + max(path.count(".") for path in known_paths)
    matched_paths = (
        f"array_intersect(array({', '.join(map(literal, known_paths))}), paths)"
    )
    when_clauses = (
        f"WHEN {literal(layout.name)} THEN "
        f"concat({', '.join(part.turns(layout.optional) for part in layout.parts)})"
        for layout in layouts
    )
    alias_exprs, restore_exprs = alias_key_columns(keys)
    return (
        records_df.selectExpr(*alias_exprs, f"{record} AS record")
        .selectExpr("*", f"sort_array({_field_paths('record', depth)}) AS paths")
        .selectExpr(
            "*",
            rf"sha2(array_join(sort_array({matched_paths}), '\n'), 256) AS fingerprint",
        )
        .selectExpr("*", f"{_lookup(_layout_names(layouts), 'fingerprint')} AS layout")
        .selectExpr("*", f"CASE layout {' '.join(when_clauses)} END AS turns")
        .selectExpr(*restore_exprs, "paths", "fingerprint", "layout", "turns")
    )


def build_message_records(turns_df: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into message records.

    Long conversations are split into records numbered by ``part``, so no task has to hold one in
    full; the formatted parts can be concatenated. Messages are sorted by turn, role and text, and
    duplicates are preserved. Rows with a null ``turn`` form a final part with a null number. Rows
    with a null ``conv_id`` form a single conversation.
    """
    message = "struct(turn, coalesce(role, '') AS role, coalesce(text, '') AS content) AS message"
    parts_df = turns_df.selectExpr(
        "conv_id", f"turn DIV {int(turns_per_part)} AS part", message
    )
    messages = (
        "transform(sort_array(collect_list(message)), m -> struct(m.role, m.content))"
    )
    return aggregate(
        parts_df, ["conv_id", "part"], f"struct({messages} AS messages) AS record"
    )
