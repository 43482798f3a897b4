"""Sample subword segmentations with forward filtering and backward sampling.

The lattice has a node at every byte boundary and an edge for every matching piece. If no edge spans
a node, the two sides are independent. The lattice is cut at these nodes into short *segments*, and
all segments in a batch are processed in vectorized steps. The few longest, such as runs of a single
letter, are finished individually, which is cheaper and produces the same pieces.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from rowloom.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    concat_ranges,
    mix64,
    to_binary,
    to_list_array,
)

NO_PIECE = -1
_SPACE = ord(" ")
_WORDS_PER_BATCH = 2**18
_FEW_STRETCHES = 8
_BYTES_AT_ONCE = 2**13


class PieceTrie(NamedTuple):
    """A byte-level trie of pieces, with log ``weights`` indexed by id (-inf for ``NO_PIECE``).

    The edge ``256 * node + byte`` at position ``i`` of ``edges`` leads to node ``i + 1``, which
    completes ``pieces[i + 1]``. ``byte_pieces`` are the fallback for bytes that no piece covers.
    """

    edges: pd.Index
    pieces: np.ndarray
    byte_pieces: np.ndarray
    weights: np.ndarray


def _build_lattice(
    trie: PieceTrie, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lattice and its cut points for a batch of words.

    ``lattice[n - 1, i]`` is the piece of ``n`` bytes that ends at byte ``i``.
    """
    word_ends = np.repeat(offsets[1:], np.diff(offsets))
    max_ends = np.arange(1, len(data) + 1)
    positions = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    layers = []
    while len(positions):
        nodes = trie.edges.get_indexer(nodes * 256 + data[positions]) + 1
        pieces = trie.pieces[nodes]
        ends = positions[pieces != NO_PIECE] + 1
        layers.append(np.full(len(data), NO_PIECE, np.int32))
        layers[-1][positions] = pieces
        max_ends[ends - len(layers)] = ends
        active = np.flatnonzero((nodes > 0) & (positions + 1 < word_ends[positions]))
        positions = positions[active] + 1
        nodes = nodes[active]
    layers[0] = np.where(layers[0] == NO_PIECE, trie.byte_pieces[data], layers[0])
    is_cut = np.maximum.accumulate(max_ends) == np.arange(1, len(data) + 1)
    return np.stack(layers), np.flatnonzero(np.concatenate([[True], is_cut]))


def _split_range(start: int, stop: int) -> list[np.ndarray]:
    return np.split(
        np.arange(start, stop), range(_BYTES_AT_ONCE, stop - start, _BYTES_AT_ONCE)
    )


def _filter_forward(
    lattice: np.ndarray, cuts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """For each byte, compute the CDF of the length of the piece that ends there.

    An edge's probability is proportional to its weight times the total weight of all paths to it.
    """
    max_piece_length, num_bytes = lattice.shape
    log_alpha = np.zeros(num_bytes + 1)
    cdf = np.ones((num_bytes, max_piece_length), np.float32)

    def update_cdf(positions: np.ndarray, max_length: int) -> np.ndarray:
        scores = (
            log_alpha[positions - np.arange(max_length)[:, None]]
            + weights[lattice[:max_length, positions]]
        )
        totals = np.exp(scores - scores.max(axis=0)).cumsum(axis=0)
        cdf[positions, :max_length] = (totals / totals[-1]).T
        return scores

    positions, stops, step = cuts[:-1], cuts[1:], 1
    while len(positions) > _FEW_STRETCHES:
        scores = update_cdf(positions, min(step, max_piece_length))
        active = np.flatnonzero(positions + 1 < stops)
        positions, stops, step = positions[active] + 1, stops[active], step + 1
        log_alpha[positions] = np.logaddexp.reduce(scores[:, active])
    for start, stop in zip(positions, stops):
        for chunk in _split_range(start, stop):
            sources = chunk[:, None] - np.arange(max_piece_length)
            edge_weights = weights[lattice[:, chunk].T]
            for node, predecessors, incoming_weights in zip(
                range(chunk[0] + 1, stop), sources, edge_weights
            ):
                log_alpha[node] = np.logaddexp.reduce(
                    log_alpha[predecessors] + incoming_weights
                )
            update_cdf(chunk, max_piece_length)
    return cdf


def _sample_piece_lengths(
    cdf: np.ndarray, positions: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Sample a piece length for each byte position, conditional on a piece ending there."""
    uniforms = (mix64(seeds + positions.view(np.uint64) * GOLDEN_GAMMA) >> 40).astype(
        np.float32
    ) / 2**24
    return (cdf.take(positions, axis=0) > uniforms[:, None]).argmax(axis=1) + 1


def _sample_backward(
    cdf: np.ndarray, start: int, stop: int, seed: np.uint64
) -> np.ndarray:
    """Sample a path through one segment and return its nodes from ``start`` to ``stop``."""
    length_chunks = [
        _sample_piece_lengths(cdf, chunk, seed) for chunk in _split_range(start, stop)
    ]
    lengths = np.concatenate(length_chunks).tolist()
    nodes = [int(stop - start)]
    while nodes[-1]:
        nodes.append(nodes[-1] - lengths[nodes[-1] - 1])
    return start + np.array(nodes[::-1])


def _sample_words(trie: PieceTrie, words: pa.Array, seeds: np.ndarray) -> np.ndarray:
    """Return the sampled piece that ends at each byte of the words, or ``NO_PIECE`` if none does.

    Identical words share a forward pass, but each occurrence samples its own backward path.
    """
    encoded = words.dictionary_encode()
    data, offsets = from_binary(encoded.dictionary)
    lattice, cuts = _build_lattice(trie, data, offsets)
    cdf = _filter_forward(lattice, cuts, trie.weights)

    segment_offsets = np.searchsorted(cuts, offsets)
    word_ids = encoded.indices.to_numpy()
    segment_counts = np.diff(segment_offsets)[word_ids]
    segments = concat_ranges(segment_offsets[word_ids], segment_counts)
    # Each random draw depends only on the word's seed and the position within the word.
    seeds = np.repeat(
        seeds - offsets[word_ids].astype(np.uint64) * GOLDEN_GAMMA, segment_counts
    )
    positions, remaining = cuts[segments + 1] - 1, np.diff(cuts)[segments]
    out_indices = np.cumsum(remaining) - 1
    piece_ids = np.full(out_indices[-1] + 1, NO_PIECE, np.int32)
    while len(positions) > _FEW_STRETCHES:
        lengths = _sample_piece_lengths(cdf, positions, seeds)
        piece_ids[out_indices] = lattice[lengths - 1, positions]
        active = np.flatnonzero(remaining > lengths)
        positions, remaining, out_indices = (
            (arr - lengths)[active] for arr in (positions, remaining, out_indices)
        )
        seeds = seeds[active]
    for stop, size, out_index, seed in zip(
        positions + 1, remaining, out_indices, seeds
    ):
        nodes = _sample_backward(cdf, stop - size, stop, seed)
        piece_ids[out_index - stop + nodes[1:]] = lattice[
            np.diff(nodes) - 1, nodes[1:] - 1
        ]
    return piece_ids


def sample_pieces(trie: PieceTrie, texts: pa.Array, seeds: np.ndarray) -> pa.Array:
    """Sample a list of piece ids for each text, determined only by the text and its seed."""
    data, offsets = from_binary(texts)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = to_binary(data, word_offsets)
    word_counts = np.diff(np.searchsorted(word_offsets, offsets))
    word_positions = concat_ranges(np.zeros_like(word_counts), word_counts).astype(
        np.uint64
    )
    word_seeds = mix64(
        np.repeat(seeds.view(np.uint64), word_counts) + word_positions * GOLDEN_GAMMA
    )

    piece_ids = np.empty(len(data), np.int32)
    for start in range(0, len(words), _WORDS_PER_BATCH):
        batch_slice = slice(start, min(start + _WORDS_PER_BATCH, len(words)))
        sampled = _sample_words(trie, words[batch_slice], word_seeds[batch_slice])
        piece_ids[word_offsets[batch_slice.start] : word_offsets[batch_slice.stop]] = (
            sampled
        )
    ends = np.flatnonzero(piece_ids != NO_PIECE)
    return to_list_array(piece_ids[ends], np.searchsorted(ends, offsets))
