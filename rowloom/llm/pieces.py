"""SentencePiece encoding with sampled segmentations, and lossless decoding.

A segmentation is sampled in proportion to the product of its piece probabilities, raised to the
power ``sharpness``. Sampling is seeded by the row id, so it is independent of partitioning and
retries. Text is not normalized, and out-of-vocabulary text uses byte fallback, so decoding returns
exactly what was encoded. Neither encoding nor decoding requires a shuffle.

Edge cases: null and empty texts encode to null and empty lists, and round-trip unchanged. Rows with
the same id and text get the same pieces, and a null id is a valid seed. Control, unknown and null
piece ids are skipped when decoding, and invalid UTF-8 bytes decode to U+FFFD.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from rowloom.llm.arrays import (
    from_binary,
    get_list_offsets,
    iter_text_batches,
    to_binary,
)
from rowloom.llm.piece_lattice import NO_PIECE, PieceTrie, sample_pieces
from rowloom.llm.steps import limit_arrow_batch_size

_SPACE_MARK = "▁"
_BATCH_BYTES = 3 * 2**19
# Log-space penalty large enough that a penalized path is never sampled over an unpenalized one.
_FALLBACK_PENALTY = 1000.0


class Vocabulary(NamedTuple):
    """Piece bytes and log probabilities (-inf for control and byte pieces), indexed by piece id."""

    surfaces: pa.Array
    log_probabilities: np.ndarray
    byte_pieces: np.ndarray


def load_vocabulary(model_file: str) -> Vocabulary:
    """Load a SentencePiece model that has byte fallback. Executors do not need the file.

    Unigram model scores are log probabilities. BPE model scores are ranks, which are converted to
    probabilities using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=str(model_file))
    ids = list(range(model.get_piece_size()))
    byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(model.is_byte(byte_pieces)):
        raise ValueError(
            f"{model_file} has no byte fallback, so it cannot encode every text"
        )
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    is_text = ~np.any([is_special(ids) for is_special in special_checks], axis=0)
    surfaces = [
        piece.replace(_SPACE_MARK, " ").encode() if is_text_piece else b""
        for piece, is_text_piece in zip(model.id_to_piece(ids), is_text)
    ]
    for byte, piece_id in enumerate(byte_pieces):
        surfaces[piece_id] = bytes([byte])
    scores = np.array(model.get_score(ids))[is_text]
    if np.array_equal(scores, scores.round()):
        scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
    log_probabilities = np.full(len(ids), -np.inf)
    log_probabilities[is_text] = scores - np.logaddexp.reduce(scores)
    return Vocabulary(
        pa.array(surfaces), log_probabilities, np.array(byte_pieces, np.int32)
    )


def _build_trie(vocabulary: Vocabulary, sharpness: float) -> PieceTrie:
    text_pieces = np.flatnonzero(np.isfinite(vocabulary.log_probabilities))
    edges: dict[int, int] = {}
    terminal_nodes = []
    for surface in vocabulary.surfaces.take(text_pieces).to_pylist():
        node = 0
        for byte in surface:
            node = edges.setdefault(256 * node + byte, len(edges) + 1)
        terminal_nodes.append(node)
    pieces = np.full(len(edges) + 1, NO_PIECE, np.int32)
    pieces[terminal_nodes] = text_pieces
    weights = np.full(len(vocabulary.surfaces) + 1, -np.inf)
    weights[text_pieces] = sharpness * vocabulary.log_probabilities[text_pieces]
    weights[vocabulary.byte_pieces] = weights[text_pieces].min() - _FALLBACK_PENALTY
    return PieceTrie(pd.Index(list(edges)), pieces, vocabulary.byte_pieces, weights)


def _segment(trie: PieceTrie, texts: pa.Array, seeds: np.ndarray) -> pa.Array:
    """Segment each text, prepending a space so that the first word is tokenized like any other."""
    prefixed = pc.if_else(
        pc.equal(texts, b""), b"", pc.binary_replace_slice(texts, 0, 0, " ")
    )
    sampled = sample_pieces(trie, prefixed, seeds)
    return pa.ListArray.from_arrays(
        sampled.offsets, sampled.values, mask=texts.is_null()
    )


def _decode_to_bytes(surfaces: pa.Array, piece_ids: pa.Array) -> pa.Array:
    """Decode each list of piece ids to bytes and strip the leading space added during encoding."""
    ids = piece_ids.flatten().fill_null(NO_PIECE).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(surfaces)))
    data, offsets = from_binary(surfaces.take(valid_ids))
    decoded = to_binary(data, offsets[get_list_offsets(piece_ids)])
    trimmed = pc.binary_replace_slice(decoded, 0, 1, "")
    texts = pc.if_else(pc.starts_with(decoded, " "), trimmed, decoded)
    return pc.if_else(piece_ids.is_valid(), texts, None)


def _schema_with_doc_id(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([df.schema["doc_id"], *StructType.fromDDL(columns_ddl)])


def encode_pieces(
    docs: DataFrame, vocabulary: Vocabulary, sharpness: float = 0.5, seed: int = 0
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``piece_ids``, ``n_pieces`` and ``lossless``.

    ``lossless`` is true if the pieces decode to the original text. A ``sharpness`` of 0 samples
    segmentations uniformly, and a high value selects the most likely one. Change ``seed`` to
    resample, for example for each epoch. Pieces never cross word boundaries.
    """
    if sharpness < 0:
        raise ValueError("sharpness must not be negative")
    trie = _build_trie(vocabulary, sharpness)
    surfaces = vocabulary.surfaces

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches, _BATCH_BYTES):
            texts = batch["text"].cast(pa.binary())
            piece_ids = _segment(trie, texts, batch["seed"].to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "piece_ids": piece_ids,
                    "n_pieces": np.diff(get_list_offsets(piece_ids)),
                    "lossless": pc.equal(
                        _decode_to_bytes(surfaces, piece_ids), texts
                    ).fill_null(True),
                }
            )

    limit_arrow_batch_size(docs.sparkSession)
    seeded = docs.selectExpr(
        "doc_id", "text", f"xxhash64({int(seed)}L, doc_id) AS seed"
    )
    columns_ddl = "piece_ids ARRAY<INT>, n_pieces BIGINT, lossless BOOLEAN"
    return seeded.mapInArrow(encode, _schema_with_doc_id(seeded, columns_ddl))


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``piece_ids``, returning ``doc_id`` and ``text``."""
    surfaces = vocabulary.surfaces

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded_bytes = _decode_to_bytes(surfaces, batch["piece_ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "spelled": decoded_bytes})

    limit_arrow_batch_size(encoded.sparkSession)
    df = encoded.select("doc_id", "piece_ids")
    decoded = df.mapInArrow(decode, _schema_with_doc_id(df, "spelled BINARY"))
    return decoded.selectExpr("doc_id", "make_valid_utf8(string(spelled)) AS text")
