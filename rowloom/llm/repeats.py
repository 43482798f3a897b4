"""Remove passages that occur more than once in a corpus.

Every window of ``width`` words gets a Rabin-Karp hash, and the hashes are counted over the whole
corpus in three steps:

1. Each task groups its documents into *chunks*, deduplicates the hashes within each chunk, and
   shuffles each distinct hash to its *bucket*. This map-side deduplication avoids hot keys, even
   for a passage that occurs in a third of all documents.
2. Each bucket counts its hashes and emits the positions of windows found in multiple chunks.
3. Each chunk merges its duplicate windows into maximal intervals per document.

Windows are shuffled in packed arrays, at 12 bytes each. A second hash selects the bucket and the
bucket count grows with the corpus, so the collision probability per window stays around 1e-13 at
any scale.

Edge cases: words are split on ASCII whitespace and compared exactly. A null text has no words,
and a text shorter than a window is left unchanged. Every row is a separate document, even if its
id is null or duplicated, so duplicate rows count as duplicate passages.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from rowloom.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    get_list_offsets,
    offsets_to_row_indices,
    iter_text_batches,
    to_binary,
    to_list_array,
)
from rowloom.llm.steps import limit_arrow_batch_size, checkpoint_step
from rowloom.llm.words import find_words, hash_words, rabin_karp, window_starts

# Arbitrary odd numbers.
_COUNTING_BASE = 0xD1342543DE82EF95
_ROUTING_BASE = 0xAF251AF3B0F025B5
_REMOVAL_BATCH_BYTES = 2**21
_ROW_KEY = "unhex(md5(concat(xxhash64(doc_id), ':', coalesce(text, '')))) AS row_key"
_REMOVED_SPANS_DDL = "removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
# A packet holds one chunk's windows for one bucket; ``places`` are their positions in the chunk.
# Each chunk also emits a metadata packet with a negative bucket, which holds its row keys, word
# offsets and the positions of windows duplicated within the chunk.
_PACKET_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "chunk": pa.int64(),
        "places": pa.binary(),
        "hashes": pa.binary(),
        "row_keys": pa.list_(pa.binary()),
        "word_bounds": pa.list_(pa.int64()),
    }
)


def _build_packets(**columns) -> pa.RecordBatch:
    num_rows = len(columns["chunk"])
    arrays = [
        columns.get(field.name, pa.nulls(num_rows, field.type))
        for field in _PACKET_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_PACKET_SCHEMA)


def _deduplicate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct hash, and a mask of the hashes that occur more than once."""
    order = np.argsort(hashes)
    is_boundary = np.ones(len(hashes) + 1, bool)
    is_boundary[1:-1] = np.diff(hashes[order]) != 0
    is_duplicate = np.empty(len(hashes), bool)
    is_duplicate[order] = ~(is_boundary[:-1] & is_boundary[1:])
    return order[is_boundary[:-1]], is_duplicate


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch whole documents into full chunks, so small batches do not create extra packets."""
    remainder = []
    for batch in batches:
        chunks = list(
            iter_text_batches([pa.concat_batches([*remainder, batch])], chunk_bytes)
        )
        yield from chunks[:-1]
        remainder = chunks[-1:]
    yield from remainder


def _emit_window_hashes(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    first_chunk_id = TaskContext.get().partitionId() << 32
    for chunk_id, batch in enumerate(
        _iter_chunks(batches, chunk_bytes), first_chunk_id
    ):
        words = find_words(batch["text"])
        word_hashes = hash_words(words)
        positions = window_starts(words.bounds, width)[0].astype(np.uint32)
        hashes = rabin_karp(word_hashes, positions, width, _COUNTING_BASE)
        distinct_indices, is_duplicate = _deduplicate_hashes(hashes)
        yield _build_packets(
            bucket=[-1 - chunk_id],
            chunk=[chunk_id],
            places=[positions[is_duplicate].tobytes()],
            row_keys=to_list_array(batch["row_key"].cast(pa.binary()), [0, len(batch)]),
            word_bounds=[words.bounds],
        )
        bucket_ids = (
            rabin_karp(word_hashes, positions[distinct_indices], width, _ROUTING_BASE)
            >> 24
        ) % buckets
        sorted_indices = distinct_indices[np.argsort(bucket_ids)]
        distinct_buckets, counts = np.unique(bucket_ids, return_counts=True)
        yield _build_packets(
            bucket=distinct_buckets.astype(np.int64),
            chunk=np.full(len(distinct_buckets), chunk_id),
            places=to_binary(positions[sorted_indices], lengths_to_offsets(counts)),
            hashes=to_binary(hashes[sorted_indices], lengths_to_offsets(counts)),
        )


def _find_cross_chunk_repeats(packets: pa.Table) -> pa.Table:
    """Filter each packet to the positions whose hash occurs in more than one chunk."""
    if packets["bucket"][0].as_py() < 0:
        return packets.cast(_PACKET_SCHEMA)
    positions, offsets = from_binary(packets["places"], np.uint32)
    dup_indices = np.flatnonzero(
        _deduplicate_hashes(from_binary(packets["hashes"], np.uint64)[0])[1]
    )
    dup_offsets = np.searchsorted(dup_indices, offsets)
    duplicates = _build_packets(
        chunk=packets["chunk"].to_numpy(),
        places=to_binary(positions[dup_indices], dup_offsets),
    )
    return pa.table(duplicates.filter(np.diff(dup_offsets) > 0))


def _merge_windows(packets: pa.Table, width: int) -> pa.Table:
    """Merge a chunk's overlapping or adjacent duplicate windows into intervals per document."""
    metadata = packets.filter(packets["row_keys"].is_valid())
    word_bounds = pc.list_flatten(metadata["word_bounds"]).to_numpy()
    positions = np.sort(from_binary(packets["places"], np.uint32)[0]).astype(np.int64)
    rows = np.searchsorted(word_bounds, positions, "right") - 1
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = (np.diff(positions) > width) | (np.diff(rows) > 0)
    starts = positions - word_bounds[rows]
    intervals = pa.StructArray.from_arrays(
        [starts[is_boundary[:-1]], starts[is_boundary[1:]] + width], ["start", "end"]
    )
    affected_rows, counts = np.unique(rows[is_boundary[:-1]], return_counts=True)
    row_keys = pc.list_flatten(metadata["row_keys"]).take(affected_rows)
    return pa.table(
        {
            "row_key": row_keys,
            "removed": to_list_array(intervals, lengths_to_offsets(counts)),
        }
    )


def _find_repeated_intervals(
    keyed_docs: DataFrame, width: int, chunk_bytes: int
) -> DataFrame:
    def merge(packets: pa.Table) -> pa.Table:
        return _merge_windows(packets, width)

    total_bytes = keyed_docs.selectExpr("sum(octet_length(text))").first()[0] or 1
    buckets = math.ceil(total_bytes / chunk_bytes)
    emit_hashes = partial(
        _emit_window_hashes, width=width, buckets=buckets, chunk_bytes=chunk_bytes
    )
    schema = from_arrow_schema(_PACKET_SCHEMA)
    # Skip texts too short to contain a window, which could make a chunk's row count unbounded.
    eligible_docs = keyed_docs.where(f"octet_length(text) >= {2 * width - 1}")
    # Sort so that chunking is deterministic across task retries, regardless of input row order.
    sorted_docs = eligible_docs.select("row_key", "text").sortWithinPartitions(
        "row_key"
    )
    duplicates = (
        sorted_docs.mapInArrow(emit_hashes, schema)
        .groupBy("bucket")
        .applyInArrow(_find_cross_chunk_repeats, schema)
    )
    intervals = duplicates.groupBy("chunk").applyInArrow(
        merge, f"row_key BINARY, {_REMOVED_SPANS_DDL}"
    )
    return checkpoint_step(intervals.distinct(), "repeats")


def _remove_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches, _REMOVAL_BATCH_BYTES):
        words = find_words(batch["text"])
        offsets = get_list_offsets(batch["removed"])
        rows = offsets_to_row_indices(offsets)
        starts, ends = (
            field.to_numpy() for field in batch["removed"].flatten().flatten()
        )
        start_bytes = words.starts[words.bounds[rows] + starts]
        next_word_starts = np.append(words.starts, len(words.data))[
            words.bounds[rows] + ends
        ]
        end_bytes = np.minimum(next_word_starts, words.text_bounds[rows + 1])
        boundaries = np.column_stack([start_bytes, end_bytes]).ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=len(words.data))
        retained_bytes = words.data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        texts = to_binary(
            retained_bytes,
            words.text_bounds - lengths_to_offsets(end_bytes - start_bytes)[offsets],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pc.if_else(
                    batch["text"].is_valid(), texts.view(pa.string()), None
                ),
                "n_words": np.diff(words.bounds),
                "n_removed": np.diff(lengths_to_offsets(ends - starts)[offsets]),
                "removed": batch["removed"],
            }
        )


def remove_repeats(
    docs: DataFrame, width: int = 50, chunk_bytes: int = 2**23
) -> DataFrame:
    """Remove every word covered by a window that is duplicated within or across documents.

    Returns one row per document with ``doc_id``, the remaining ``text``, ``n_words`` before
    removal, ``n_removed`` and the ``removed`` word intervals (zero-based, end-exclusive). Each word
    is removed along with its trailing whitespace; all other whitespace is preserved. A task
    processes ``chunk_bytes`` of text at a time and needs about twenty times that much memory.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    limit_arrow_batch_size(docs.sparkSession)
    keyed_docs = docs.selectExpr("doc_id", "text", _ROW_KEY)
    with_intervals = keyed_docs.join(
        _find_repeated_intervals(keyed_docs, width, chunk_bytes), "row_key", "left"
    )
    columns_ddl = f"text STRING, n_words BIGINT, n_removed BIGINT, {_REMOVED_SPANS_DDL}"
    schema = StructType([keyed_docs.schema["doc_id"], *StructType.fromDDL(columns_ddl)])
    removed_expr = "coalesce(removed, array()) AS removed"
    return with_intervals.selectExpr("doc_id", "text", removed_expr).mapInArrow(
        _remove_intervals, schema
    )
