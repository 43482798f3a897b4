"""Normalize document numbers and names for matching."""

import unicodedata

from rowloom.functions.sql import literal

_LATIN_LETTERS = map(chr, range(0xE0, 0x250))
_BASE_LETTERS = {
    letter: base
    for letter in _LATIN_LETTERS
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]) != letter
}


def normalize_document_number(document_number: str) -> str:
    """Keep only ASCII digits and strip leading zeros, returning null if the result is empty."""
    return f"nullif(regexp_replace({document_number}, '^[^1-9]++|[^0-9]++', ''), '')"


def normalize_name(name: str) -> str:
    """Lowercase a name and strip accents, symbols and extra spaces, returning null if empty."""
    accented = literal("".join(_BASE_LETTERS))
    unaccented = literal("".join(_BASE_LETTERS.values()))
    mark_pattern = literal(r"[\p{M}'’]++")
    separator_pattern = literal(r"[^\p{L}\p{N}]++")
    normalized = f"regexp_replace(translate(lower({name}), {accented}, {unaccented}), {mark_pattern}, '')"
    return f"nullif(trim(regexp_replace({normalized}, {separator_pattern}, ' ')), '')"
