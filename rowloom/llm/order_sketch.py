"""Order MinHash sketches (Marçais et al., 2019) of the word k-mers of a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowloom.llm.arrays import GOLDEN_GAMMA, offsets_to_row_indices, mix64
from rowloom.llm.words import find_words, hash_words, rabin_karp, window_starts

_RANK_BITS = np.uint64(0xFFFFFFFF00000000)


def hash_lowercase_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's lowercased words as a ragged array."""
    words = find_words(pc.utf8_lower(texts))
    return hash_words(words), words.bounds


def hash_word_kmers(
    word_hashes: np.ndarray, offsets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's sliding windows of ``k`` words as a ragged array."""
    starts, kmer_offsets = window_starts(offsets, k)
    return mix64(rabin_karp(word_hashes, starts, k, int(GOLDEN_GAMMA))), kmer_offsets


def label_occurrences(kmers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each k-mer together with its number of prior occurrences in the same text."""
    keys = kmers + offsets_to_row_indices(offsets).astype(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys, kind="stable")
    positions = np.arange(len(kmers))
    is_first = np.ones(len(kmers), bool)
    is_first[1:] = np.diff(keys[order]) != 0
    prior_counts = np.empty(len(kmers), np.uint64)
    prior_counts[order] = positions - np.maximum.accumulate(positions * is_first)
    return mix64(kmers + prior_counts * GOLDEN_GAMMA)


def compute_order_sketches(
    kmers: np.ndarray, offsets: np.ndarray, count: int, size: int
) -> np.ndarray:
    """Compute ``count`` sketches for each text with at least one k-mer.

    Each sketch selects the first ``size`` occurrence-labeled k-mers under its own random
    permutation and hashes them in text order. Texts are likely to share a sketch only if they have
    the same k-mers with the same frequencies and in the same order.
    """
    starts = offsets[:-1][np.diff(offsets) > 0]
    ranks = label_occurrences(kmers, offsets) & _RANK_BITS
    positions = np.arange(len(kmers), dtype=np.uint64)
    sketches = np.empty((len(starts), count), np.uint64)
    selected = np.empty((size, len(starts)), np.uint32)
    for i, multiplier in enumerate(mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1):
        # Pack the position into the low bits so that the minimum also gives the argmin.
        packed_ranks = ranks * multiplier
        packed_ranks |= positions
        for indices in selected:
            indices[:] = np.minimum.reduceat(packed_ranks, starts).astype(np.uint32)
            packed_ranks[indices] |= _RANK_BITS
        sketches[:, i] = multiplier
        for indices in np.sort(selected, axis=0):
            sketches[:, i] = mix64(sketches[:, i] ^ kmers[indices])
    return sketches
