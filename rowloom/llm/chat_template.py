"""Render normalized turns as training text with a loss mask, and parse that text back into turns.

Both directions use only SQL functions and work row by row, so duplicates are preserved. A null
``turns`` array gives null text and an empty array gives empty text. A null role or text within a
turn is treated as an empty string.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rowloom.functions.sql import literal
from rowloom.llm.chat_layouts import alias_key_columns
from rowloom.llm.spans import prefix_scan, extract_span_texts


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, the role, ``separator``, the text, ``closing`` and a newline.

    These markers and the ``reserved`` special tokens have the form ``<...>``. Any occurrence in a
    role or text, with zero or more backslashes after the ``<``, is escaped by adding one more. This
    prevents turn injection, is reversible, and leaves all other text unchanged.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"
    reserved: Sequence[str] = ("<s>", "</s>", "<|endoftext|>")
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self):
        markers = self._markers()
        well_formed = all(re.fullmatch(r"<[^<>\\]+>", marker) for marker in markers)
        if not well_formed or len(set(markers)) < len(markers):
            raise ValueError("markers must be distinct and of the form <name>")

    def _markers(self) -> list[str]:
        return [self.opening, self.separator, self.closing, *self.reserved]

    def _replace_before_markers(
        self, text: str, prefix_pattern: str, replacement: str
    ) -> str:
        marker_suffixes = "|".join(re.escape(marker[1:]) for marker in self._markers())
        pattern = rf"{prefix_pattern}(?=\\*+(?:{marker_suffixes}))"
        return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"

    def escaped(self, text: str) -> str:
        """Return SQL that escapes markers and special tokens in a string expression."""
        return self._replace_before_markers(f"coalesce({text}, '')", "<", r"<\\")

    def unescaped(self, text: str) -> str:
        """Return SQL that reverses :meth:`escaped`."""
        return self._replace_before_markers(text, r"<\\", "<")


def format_turns(
    chats_df: DataFrame, keys: Sequence[str], template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each row's ``turns`` and return its ``keys``, ``formatted`` text and ``loss_mask``.

    The mask lists the spans, in code points, of message text from the template's ``trained_roles``.
    """
    opening = literal(template.opening)
    separator = literal(template.separator)
    suffix = template.closing + "\n"
    trained_roles = f"array({', '.join(map(literal, template.trained_roles))})"
    segments = f"""transform(turns, turn -> struct(
        concat({opening}, {template.escaped("turn.role")}, {separator}) AS head,
        {template.escaped("turn.text")} AS body,
        array_contains({trained_roles}, turn.role) AS trained))"""
    lengths = f"transform(pieces, piece -> length(piece.head) + length(piece.body) + {len(suffix)})"
    span = f"struct(offsets[i] + length(piece.head) AS start, offsets[i + 1] - {len(suffix)} AS end)"
    rendered_turns = (
        f"transform(pieces, piece -> concat(piece.head, piece.body, {literal(suffix)}))"
    )
    mask = f"array_compact(transform(pieces, (piece, i) -> if(piece.trained, {span}, NULL)))"
    alias_exprs, restore_exprs = alias_key_columns(keys)
    return (
        chats_df.selectExpr(*alias_exprs, f"{segments} AS pieces")
        .selectExpr("*", f"{lengths} AS lengths")
        .selectExpr("*", f"{prefix_scan('lengths')} AS offsets")
        .selectExpr(
            *restore_exprs,
            f"array_join({rendered_turns}, '') AS formatted",
            f"{mask} AS loss_mask",
        )
    )


def parse_formatted_turns(
    formatted_df: DataFrame,
    keys: Sequence[str],
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Return the ``keys``, the ``turns`` parsed by marker and the ``loss_texts`` in the mask."""
    markers = (template.opening, template.separator, template.closing + "\n")
    pattern = literal("(?s)" + "(.*?)".join(map(re.escape, markers)))
    turns = f"""zip_with(
        regexp_extract_all(formatted, {pattern}, 1), regexp_extract_all(formatted, {pattern}, 2),
        (who, what) -> struct({template.unescaped("who")} AS role,
                              {template.unescaped("what")} AS text))"""
    loss_texts = extract_span_texts("formatted", "loss_mask")
    alias_exprs, restore_exprs = alias_key_columns(keys)
    return formatted_df.selectExpr(
        *alias_exprs,
        f"{turns} AS turns",
        f"transform({loss_texts}, said -> {template.unescaped('said')}) AS loss_texts",
    ).selectExpr(*restore_exprs, "turns", "loss_texts")
