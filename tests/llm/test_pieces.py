import math
import os
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from rowloom.llm import piece_lattice
from rowloom.llm.corpus import SENTENCEPIECE_MODEL, load_corpus_vocabulary
from rowloom.llm.pieces import (
    _build_trie,
    decode_pieces,
    encode_pieces,
    load_vocabulary,
)
from rowloom.llm.queries import sampled_pieces
from tests.llm.support import make_docs_df, read_table_rows
from tests.support import to_multiset, make_df

# Piece types and the ``byte_fallback`` trainer setting in SentencePiece's protobuf format.
NORMAL, UNKNOWN, BYTE = 1, 2, 6
BYTE_FALLBACK = b"\x12\x03\x98\x02\x01"


def write_unigram_model(path, probabilities, byte_fallback=True):
    """Write a synthetic unigram model file with the given piece probabilities."""
    pieces = [("<unk>", 0, UNKNOWN)]
    pieces += [(piece, math.log(prob), NORMAL) for piece, prob in probabilities.items()]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256) if byte_fallback]

    def encode_field_1(payload):
        return bytes([0x0A, len(payload)]) + payload

    entries = (
        encode_field_1(
            encode_field_1(piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        for piece, score, piece_type in pieces
    )
    path.write_bytes(b"".join(entries) + BYTE_FALLBACK * byte_fallback)
    return path


@pytest.fixture(scope="module")
def vocabulary():
    return load_corpus_vocabulary()


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{SENTENCEPIECE_MODEL}"
    )


def test_decoding_is_lossless(spark, vocabulary, model, rng):
    texts = [
        None,
        "",
        " ",
        "  a  b ",
        "▁ ▁x",
        "<s> <0x41> </s>",
        "ﬁ e\u0301\x00\r\n\t",
        "梦😀𝔘",
    ]
    texts += [" " * 300, "a" * 5000, "ab, " * 400_000]
    texts.append("".join(chr(rng.randrange(1, 0xD800)) for _ in range(50_000)))
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    encoded = encode_pieces(make_docs_df(spark, rows), vocabulary).cache()
    assert to_multiset(decode_pieces(encoded, vocabulary)) == to_multiset(rows)
    for row in encoded.collect():
        assert row.lossless and row.n_pieces == len(row.piece_ids or [])
        assert (model.decode(row.piece_ids or [0]) == dict(rows)[row.doc_id]) == bool(
            row.n_pieces
        )
    encoded.unpersist()


def test_sequential_and_vectorized_sampling_match_on_long_runs(
    monkeypatch, vocabulary, rng
):
    texts = [
        "a" * 900,
        " " * 700 + "x",
        "ha" * 400,
        "-" * 333,
        "-" * 333,
        "",
        "b",
        "梦😀 the end",
    ]
    texts += ["".join(rng.choices("ea ", k=rng.randrange(200))) for _ in range(50)]
    trie = _build_trie(vocabulary, 0.5)
    column = pa.array(texts, pa.binary())
    monkeypatch.setattr(piece_lattice, "_BYTES_AT_ONCE", 50)

    def sample_with_threshold(threshold):
        monkeypatch.setattr(piece_lattice, "_FEW_STRETCHES", threshold)
        return piece_lattice.sample_pieces(
            trie, column, np.arange(len(texts))
        ).to_pylist()

    assert (
        sample_with_threshold(0)
        == sample_with_threshold(3)
        == sample_with_threshold(10**6)
    )


def test_decoding_skips_unknown_ids(spark, vocabulary, model):
    ids = [
        1,
        model.piece_to_id("▁the"),
        None,
        -5,
        10**6,
        model.piece_to_id("<0xFF>"),
        2,
    ]
    encoded = make_df(spark, [(1, ids)], "doc_id BIGINT, piece_ids ARRAY<INT>")
    assert decode_pieces(encoded, vocabulary).first().text == "the\ufffd"


@pytest.mark.parametrize("sharpness", [0, 0.2])
def test_sampled_segmentations_match_expected_distribution(
    spark, vocabulary, model, sharpness
):
    def iter_segmentations(text):
        if not text:
            yield ()
        for end in range(1, len(text) + 1):
            if piece_id := model.piece_to_id(text[:end]):
                yield from (
                    (piece_id, *rest) for rest in iter_segmentations(text[end:])
                )

    weights = {
        ids: math.exp(sharpness * vocabulary.log_probabilities[list(ids)].sum())
        for ids in iter_segmentations("▁the▁in")
    }
    docs = spark.range(40_000).selectExpr("id AS doc_id", "'the in' AS text")
    counts = encode_pieces(docs, vocabulary, sharpness).groupBy("piece_ids").count()
    observed = Counter({tuple(ids): count for ids, count in counts.collect()})
    assert observed.keys() <= weights.keys()
    for ids, weight in weights.items():
        expected = 40_000 * weight / sum(weights.values())
        assert abs(observed[ids] - expected) <= 5 * math.sqrt(expected) + 1


def test_sampling_depends_only_on_id_text_and_seed(
    spark, vocabulary, model, sample_corpus
):
    rows = read_table_rows(sample_corpus, "documents", "doc_id", "text")
    sampled = {
        row[0]: row[1] for row in sampled_pieces(spark, str(sample_corpus)).collect()
    }
    assert all(model.decode(sampled[doc_id]) == text for doc_id, text in rows)

    def compute_match_rate(seed):
        resampled = encode_pieces(
            make_docs_df(spark, rows[::-20]), vocabulary, seed=seed
        ).collect()
        return sum(row.piece_ids == sampled[row.doc_id] for row in resampled) / len(
            resampled
        )

    assert compute_match_rate(0) == 1 and compute_match_rate(1) < 0.1


def test_unigram_sampling_matches_model_probabilities(spark, tmp_path):
    probabilities = {"▁": 0.1, "a": 0.15, "b": 0.3, "▁a": 0.25, "ab": 0.18, "▁ab": 0.02}
    path = write_unigram_model(tmp_path / "unigram.model", probabilities)
    vocabulary = load_vocabulary(path)
    model = SentencePieceProcessor(model_file=str(path))
    weights = {
        tuple(model.piece_to_id(pieces)): math.prod(map(probabilities.get, pieces))
        for pieces in (["▁", "a", "b"], ["▁a", "b"], ["▁", "ab"], ["▁ab"])
    }
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'ab' AS text")
    observed = to_multiset(
        encode_pieces(docs, vocabulary, sharpness=1).select("piece_ids")
    )
    expected = {
        (ids,): 20_000 * weight / sum(weights.values())
        for ids, weight in weights.items()
    }
    assert dict(observed) == pytest.approx(expected, abs=300)

    text = "abab ba é ab"
    most_likely = encode_pieces(
        make_docs_df(spark, [(1, text)]), vocabulary, sharpness=200
    ).first()
    assert most_likely.lossless and most_likely.piece_ids == model.encode(text)


def test_rejects_model_without_byte_fallback(tmp_path):
    path = write_unigram_model(
        tmp_path / "lossy.model", {"a": 0.5}, byte_fallback=False
    )
    with pytest.raises(ValueError, match="no byte fallback"):
        load_vocabulary(path)
