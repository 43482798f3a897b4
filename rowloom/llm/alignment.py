"""Banded alignment of k-mer sequences, used to merge near-duplicate clusters within a block."""

import numpy as np

from rowloom.llm.arrays import lengths_to_offsets, offsets_to_row_indices, concat_ranges
from rowloom.llm.order_sketch import label_occurrences

_STRIP = 256
_NARROW_BAND = 32


def allowed_edits(lengths: np.ndarray, similarity: float) -> np.ndarray:
    """Return the maximum edit distance that meets ``similarity``, given a pair's longer length."""
    return np.floor((1 - similarity) * lengths + 1e-9).astype(np.int64)


def _banded_edit_distance(longer: list[int], shorter: list[int], band: int) -> int:
    """Return an alignment cost no higher than the best within ``band`` of the main diagonals.

    Uses the bit-parallel algorithm of Myers (1999): ``v_pos`` and ``v_neg`` hold the vertical
    deltas of one column of the edit distance matrix. Each strip of columns keeps only the rows
    near the diagonal.
    """
    top = bottom = corner_cost = v_pos = v_neg = 0
    for strip_start in range(0, len(shorter), _STRIP):
        columns = shorter[strip_start : strip_start + _STRIP]
        num_dropped = max(strip_start - band, 0) - top
        end = min(strip_start + _STRIP + len(longer) - len(shorter) + band, len(longer))
        v_pos |= (1 << (end - top)) - (1 << (bottom - top))
        dropped_mask = (1 << num_dropped) - 1
        corner_cost += (
            len(columns)
            + (v_pos & dropped_mask).bit_count()
            - (v_neg & dropped_mask).bit_count()
        )
        v_pos = v_pos >> num_dropped
        v_neg = v_neg >> num_dropped
        top = top + num_dropped
        bottom = end
        match_masks = dict.fromkeys(columns, 0)
        for row, symbol in enumerate(longer[top:bottom]):
            if symbol in match_masks:
                match_masks[symbol] |= 1 << row
        row_mask = (1 << (bottom - top)) - 1
        for symbol in columns:
            match_mask = match_masks[symbol]
            diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
            h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
            v_pos = ((v_pos & diag_zero) << 1 | ~(diag_zero | h_pos)) & row_mask
            v_neg = h_pos & diag_zero & row_mask
    return corner_cost + v_pos.bit_count() - v_neg.bit_count() + len(longer) - bottom


def within_edit_distance(
    sequence: list[int], other: list[int], max_distance: int
) -> bool:
    """Check whether the edit distance is at most ``max_distance``.

    A narrow band is tried first because it is enough for most near-duplicates.
    """
    shorter, longer = sorted((sequence, other), key=len)
    max_band = (max_distance - len(longer) + len(shorter)) // 2
    bands = sorted({min(_NARROW_BAND, max_band), max_band})
    return max_band >= 0 and any(
        _banded_edit_distance(longer, shorter, band) <= max_distance for band in bands
    )


class _KmerIndex:
    """Inverted index of sequences by their rarest k-mers, for prefix filtering.

    A text within ``e`` edits of another shares at least one of its ``e + 1`` rarest k-mers with it.
    """

    def __init__(self, kmers: np.ndarray, offsets: np.ndarray, similarity: float):
        self._kmers = kmers
        self._bounds = offsets
        self._similarity = similarity
        self._lengths = np.diff(offsets)
        labeled_kmers = label_occurrences(kmers, offsets)
        _, self._tokens, frequencies = np.unique(
            labeled_kmers, return_inverse=True, return_counts=True
        )
        self._held_by = np.full(len(frequencies), -1)
        frequency_ranks = np.argsort(np.argsort(frequencies, kind="stable"))
        prefix_lengths = np.minimum(
            allowed_edits(self._lengths, similarity) + 1, self._lengths
        )
        sorted_keys = np.sort(
            offsets_to_row_indices(offsets) << 32 | frequency_ranks[self._tokens]
        )
        prefix_ranks = sorted_keys[concat_ranges(offsets[:-1], prefix_lengths)].astype(
            np.uint32
        )
        self._rare_bounds = lengths_to_offsets(prefix_lengths)
        order = np.argsort(prefix_ranks, kind="stable")
        self._postings = offsets_to_row_indices(self._rare_bounds)[order]
        self._first_posting = np.searchsorted(prefix_ranks[order], prefix_ranks)
        self._earlier_postings = np.argsort(order) - self._first_posting

    def earlier_candidates(self, text: int) -> np.ndarray:
        """Return earlier texts that share rare k-mers with ``text``, by descending overlap."""
        prefix = slice(*self._rare_bounds[text : text + 2])
        hits = self._postings[
            concat_ranges(self._first_posting[prefix], self._earlier_postings[prefix])
        ]
        hit_counts = np.bincount(hits)
        return np.argsort(-hit_counts)[: np.count_nonzero(hit_counts)]

    def overlapping(self, text: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that share enough k-mers with ``text``, ignoring k-mer order."""
        self._held_by[self._tokens[self._span(text)]] = text
        lengths = self._lengths[candidates]
        is_shared = (
            self._held_by[
                self._tokens[concat_ranges(self._bounds[candidates], lengths)]
            ]
            == text
        )
        max_lengths = np.maximum(lengths, self._lengths[text])
        missing_counts = max_lengths - np.add.reduceat(
            is_shared, lengths_to_offsets(lengths)[:-1]
        )
        return candidates[
            missing_counts <= allowed_edits(max_lengths, self._similarity)
        ]

    def aligns(self, text: int, other: int) -> bool:
        """Check whether two texts meet the edit similarity threshold."""
        pair = [self._kmers[self._span(row)].tolist() for row in (text, other)]
        return within_edit_distance(
            *pair, int(allowed_edits(max(map(len, pair)), self._similarity))
        )

    def _span(self, text: int) -> slice:
        return slice(*self._bounds[text : text + 2])


def merge_clusters(
    kmers: np.ndarray, offsets: np.ndarray, cluster_ids: np.ndarray, similarity: float
) -> np.ndarray:
    """Return the smallest cluster ID connected to each text through similar texts in the block.

    No connection is missed, but texts already in the same cluster are never compared, so a block
    of near-duplicates takes about one alignment per text.
    """
    index = _KmerIndex(kmers, offsets, similarity)
    cluster_ids = cluster_ids.copy()
    for text in range(1, len(cluster_ids)):
        candidates = index.earlier_candidates(text)
        batch_size = 1
        while len(
            candidates := candidates[cluster_ids[candidates] != cluster_ids[text]]
        ):
            for other in index.overlapping(text, candidates[:batch_size]):
                if cluster_ids[other] != cluster_ids[text] and index.aligns(
                    text, other
                ):
                    min_id, max_id = sorted(cluster_ids[[text, other]])
                    cluster_ids[cluster_ids == max_id] = min_id
            candidates = candidates[batch_size:]
            batch_size = batch_size * 8
    return cluster_ids
