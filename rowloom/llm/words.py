"""Vectorized tokenization and 64-bit hashing of words and word n-grams for batches of texts."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from rowloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    mix64,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_VECTORIZED_BYTES = 64


def build_byte_class(predicate: Callable[[bytes], bool]) -> bytes:
    """Build a lookup table that marks which byte values can be part of a word."""
    return bytes(predicate(bytes([byte])) for byte in range(256))


NOT_SPACE = build_byte_class(lambda byte: not byte.isspace())


class WordSpans(NamedTuple):
    """Word offsets for a batch of texts, where word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` starts at byte offset ``text_bounds[t]`` and word index ``bounds[t]``.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def find_words(texts: pa.Array, byte_class: bytes = NOT_SPACE) -> WordSpans:
    """Tokenize texts into maximal runs of ``byte_class``; by default, split on ASCII whitespace."""
    data, text_bounds = from_binary(texts)
    is_word_byte = np.frombuffer(data.tobytes().translate(byte_class), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return WordSpans(
        data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
    )


def hash_words(words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each word."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(words.data) + 1, "<u8", padded, strides=(1,))
    lengths = words.ends - words.starts
    hashes = lengths.astype(np.uint64) * GOLDEN_GAMMA
    pending = np.arange(len(lengths))
    for offset in range(0, _VECTORIZED_BYTES, 8):
        remaining = lengths[pending] - offset
        chunks = (
            uint64_view[words.starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(padded[words.starts[i] : words.ends[i]])
    return hashes


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of every word window that fits within one text, as a ragged array."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return concat_ranges(bounds[:-1], counts), lengths_to_offsets(counts)


def rabin_karp(
    symbols: np.ndarray, starts: np.ndarray, width: int, base: int
) -> np.ndarray:
    """Compute the polynomial hash, modulo 2^64, of the windows at ``starts``. ``base`` must be odd.

    The rolling hash is a difference of prefix sums, so the cost does not depend on the width.
    """

    def powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(symbols), factor, np.uint64))

    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers(base), out=sums[1:])
    return (sums[starts + width] - sums[starts]) * powers(pow(base, -1, 2**64))[starts]
