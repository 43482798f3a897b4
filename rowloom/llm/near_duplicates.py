"""Detect near duplicates with Order MinHash and verify them with banded alignment.

Each text is represented as a sequence of word k-mers, ignoring case and whitespace. Two texts match
if ``1 - edit distance / max length`` meets the similarity threshold. Clusters (``class_id``) are
the connected components of the match graph.

1. Exact duplicates are collapsed, and sketches are computed for the texts.
2. Texts that share a sketch are candidates. They are bucketed by the smallest id with that sketch
   (``leader``), and alignment merges their clusters. Only a spanning set of edges is emitted.
3. A bucket too large for one task is split into blocks. If it still has multiple clusters
   afterwards, an exact pass follows. Prefix filtering requires matching texts to share one of their
   rarest k-mers, which prunes pairs that only have a passage in common. The remaining texts are
   compared in block pairs, skipping pairs within the largest cluster.

Edge cases: null texts are treated as empty. Texts shorter than a k-mer match only texts with the
same words, so all empty texts form one cluster. Rows with a null id are skipped and never flagged
as duplicates. Rows that share an id are clustered individually. Empty input returns no rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowloom.llm.alignment import allowed_edits, merge_clusters
from rowloom.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    iter_text_batches,
    iter_text_slices,
    to_binary,
    to_list_array,
)
from rowloom.llm.order_sketch import (
    hash_lowercase_words,
    label_occurrences,
    compute_order_sketches,
    hash_word_kmers,
)
from rowloom.llm.steps import limit_arrow_batch_size, checkpoint_step
from rowloom.operators.aggregates import aggregate
from rowloom.operators.graphs import connected_components, filter_shared_values
from rowloom.operators.joins import (
    join_aggregates,
    split_by_key_bitmap,
    prefilter_by_keys,
)

_BATCH_BYTES = 2**19
# Add a fixed per-text overhead, in k-mers, to cap the number of short texts in a block.
_WEIGHT_EXPR = "sum(length + 200)"
# Distinguishes different texts that share an id.
_TEXT_HASH_EXPR = "xxhash64(text) AS version"
_HAS_MULTIPLE_CLUSTERS = "min(class_id) < max(class_id) AS mixed"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and tuning parameters for near-duplicate detection.

    At a similarity of 0.8, two texts share a sketch of 3 k-mers with a probability of about 0.3, so
    32 sketches miss about one such pair in 75,000, and more similar pairs far less often.
    ``block_kmers`` is the target number of a bucket's k-mers that one task processes.
    """

    words_per_kmer: int = 5
    similarity: float = 0.8
    sketches: int = 32
    kmers_per_sketch: int = 3
    block_kmers: int = 2**20

    def __post_init__(self):
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches, _BATCH_BYTES):
        words, word_offsets = hash_lowercase_words(batch["text"])
        kmers, offsets = hash_word_kmers(words, word_offsets, likeness.words_per_kmer)
        sketches = compute_order_sketches(
            kmers, offsets, likeness.sketches, likeness.kmers_per_sketch
        )
        sketch_offsets = lengths_to_offsets((np.diff(offsets) > 0) * likeness.sketches)
        digests = [
            xxhash.xxh3_128_digest(words[start:end])
            for start, end in pairwise(word_offsets)
        ]
        yield (
            batch.drop_columns("text")
            .append_column("digest", pa.array(digests, pa.binary()))
            .append_column(
                "sketches",
                to_list_array(sketches.ravel().view(np.int64), sketch_offsets),
            )
        )


def _extract_kmers(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches, _BATCH_BYTES):
        kmers, offsets = hash_word_kmers(*hash_lowercase_words(batch["text"]), k)
        yield (
            batch.drop_columns("text")
            .append_column("length", pa.array(np.diff(offsets)))
            .append_column("kmers", to_binary(kmers.astype(np.uint32), offsets))
        )


def _find_candidates(
    texts: DataFrame, unique_docs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the texts that share a sketch, with their ``kmers`` and bucket keys (``leaders``)."""
    sketches = unique_docs.selectExpr("node", "explode(sketches) AS sketch")
    shared_sketches = filter_shared_values(sketches, "sketch")
    buckets = aggregate(shared_sketches, ["node"], "collect_set(lowest) AS leaders")
    candidate_keys = checkpoint_step(
        buckets.join(unique_docs.select("node", "version"), "node"), "groups"
    )
    prefiltered = prefilter_by_keys(texts, candidate_keys.select("node"))
    candidates = prefiltered.join(candidate_keys, ["node", "version"]).select(
        "node", "version", "leaders", "text"
    )
    schema = "node BIGINT, version BIGINT, leaders ARRAY<BIGINT>, length BIGINT, kmers BINARY"
    extract_kmers = partial(_extract_kmers, k=likeness.words_per_kmer)
    return checkpoint_step(candidates.mapInArrow(extract_kmers, schema), "candidates")


def _find_cluster_edges(blocks: DataFrame, similarity: float) -> DataFrame:
    """Return edges between the clusters that alignment merges within each ``leader`` and ``block``."""

    def find_block_edges(texts: pa.Table) -> pa.Table:
        old_ids = texts["class_id"].to_numpy()
        new_ids = merge_clusters(
            *from_binary(texts["kmers"], np.uint32), old_ids, similarity
        )
        return pa.table(
            {"high": old_ids[new_ids < old_ids], "low": new_ids[new_ids < old_ids]}
        )

    grouped = blocks.select("leader", "block", "class_id", "kmers").groupBy(
        "leader", "block"
    )
    return grouped.applyInArrow(find_block_edges, "high BIGINT, low BIGINT")


def _assign_blocks(members: DataFrame, oversized_buckets: DataFrame) -> DataFrame:
    """Hash each member to one block of its bucket, and replicate the leader to every block."""
    block_ids_expr = "if(node = leader, sequence(0, blocks - 1), array(pmod(xxhash64(node, leader), blocks)))"
    with_block_counts = members.join(oversized_buckets, "leader", "left").fillna(
        {"blocks": 1}
    )
    return with_block_counts.selectExpr(
        "leader", f"explode({block_ids_expr}) AS block", "node AS class_id", "kmers"
    )


def _with_cluster_id(nodes: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = nodes.join(clusters, "node", "left")
    return joined.selectExpr(
        "* EXCEPT (group_id)", "coalesce(group_id, node) AS class_id"
    )


def _tokenize(
    batches: Iterator[pa.RecordBatch], similarity: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["kmers"], _BATCH_BYTES):
            kmers, offsets = from_binary(batch["kmers"][row_slice], np.uint32)
            lengths = np.diff(offsets)
            tokens = label_occurrences(kmers, offsets).view(np.int64)
            yield (
                batch[row_slice]
                .drop_columns("kmers")
                .append_column(
                    "needed", pa.array(lengths - allowed_edits(lengths, similarity))
                )
                .append_column("tokens", to_list_array(tokens, offsets))
            )


def _group_by_rare_kmers(texts: DataFrame, similarity: float) -> DataFrame:
    """Return (``leader``, ``node``) rows so that any two similar texts in different clusters share a bucket.

    Uses prefix filtering: texts with ``needed`` k-mers in common still share at least one after
    their ``needed - 1`` most frequent k-mers are dropped.
    """
    schema = "node BIGINT, version BIGINT, class_id BIGINT, needed BIGINT, tokens ARRAY<BIGINT>"
    tokens = (
        texts.select("node", "version", "class_id", "kmers")
        .mapInArrow(partial(_tokenize, similarity=similarity), schema)
        .selectExpr("* EXCEPT (tokens)", "explode(tokens) AS token")
    )
    token_counts = aggregate(tokens, ["token"], "count(*) AS uses").filter("uses > 1")
    rank_expr = "row_number() OVER (PARTITION BY node, version ORDER BY uses DESC, token) AS place"
    ranked = join_aggregates(tokens, "token", token_counts).selectExpr("*", rank_expr)
    rare_tokens = checkpoint_step(
        ranked.filter("place >= needed").select("node", "class_id", "token"),
        "rare-kmers",
    )
    buckets = aggregate(
        rare_tokens, ["token"], "min(node) AS leader", _HAS_MULTIPLE_CLUSTERS
    )
    return (
        join_aggregates(rare_tokens, "token", buckets.filter("mixed"))
        .select("leader", "node")
        .distinct()
    )


def _assign_block_pairs(members: DataFrame, block_kmers: int) -> DataFrame:
    """Split each bucket into half-block pairs that cover every pair of texts from different clusters.

    The largest cluster occupies the last half-blocks, which are not paired with each other.
    """
    half_block_kmers = max(block_kmers // 2, 1)
    weights = aggregate(members, ["leader", "class_id"], f"{_WEIGHT_EXPR} AS weight")
    block_counts = aggregate(
        weights,
        ["leader"],
        "max(struct(weight, class_id)).class_id AS largest",
        f"ceil(max(weight) / {half_block_kmers}) AS major",
        f"ceil((sum(weight) - max(weight)) / {half_block_kmers}) AS minor",
    )
    block_id_expr = "if(class_id = largest, minor + pmod(xxhash64(node), major), pmod(xxhash64(node), minor))"
    paired_ids_expr = "sequence(0, if(class_id = largest, minor, minor + major) - 1)"
    block_pairs_expr = f"transform({paired_ids_expr}, other -> array(least(own, other), greatest(own, other)))"
    assigned = join_aggregates(members, "leader", block_counts).selectExpr(
        "*", f"{block_id_expr} AS own"
    )
    return assigned.selectExpr("leader", "node", f"{block_pairs_expr} AS blocks")


def _merge_across_blocks(
    candidates: DataFrame,
    split_members: DataFrame,
    clusters: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Merge clusters that match across different blocks of an oversized bucket."""
    split_members = _with_cluster_id(split_members, clusters)
    mixed_buckets = aggregate(split_members, ["leader"], _HAS_MULTIPLE_CLUSTERS).filter(
        "mixed"
    )
    unresolved = (
        join_aggregates(split_members, "leader", mixed_buckets)
        .select("node", "class_id")
        .distinct()
    )
    texts = checkpoint_step(
        candidates.drop("leaders").join(unresolved, "node"), "unsettled"
    )
    if texts.isEmpty():
        return clusters
    buckets = _group_by_rare_kmers(texts, likeness.similarity)
    members = checkpoint_step(
        buckets.join(texts.select("node", "class_id", "length"), "node"), "contested"
    )
    block_pairs = _assign_block_pairs(members, likeness.block_kmers).join(texts, "node")
    edges = _find_cluster_edges(
        block_pairs.withColumn("block", F.explode("blocks")), likeness.similarity
    )
    return connected_components(edges.union(clusters.select("node", "group_id")))


def _cluster_candidates(candidates: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    members = candidates.withColumn("leader", F.explode("leaders"))
    block_counts = aggregate(
        members, ["leader"], f"ceil({_WEIGHT_EXPR} / {likeness.block_kmers}) AS blocks"
    )
    oversized = checkpoint_step(block_counts.filter("blocks > 1"), "crowds")
    clusters = connected_components(
        _find_cluster_edges(_assign_blocks(members, oversized), likeness.similarity)
    )
    if oversized.isEmpty():
        return clusters
    split_members = members.select("leader", "node").join(
        oversized, "leader", "left_semi"
    )
    return _merge_across_blocks(candidates, split_members, clusters, likeness)


def _assign_clusters(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return ``doc_id``, ``version`` and ``class_id`` for each row with a non-null id."""
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS node", _TEXT_HASH_EXPR, "make_valid_utf8(text) AS text"
    )
    schema = "node BIGINT, version BIGINT, digest BINARY, sketches ARRAY<BIGINT>"
    sketches = checkpoint_step(
        texts.mapInArrow(partial(_compute_sketches, likeness=likeness), schema),
        "sketches",
    )
    first_per_digest = aggregate(
        sketches, ["digest"], "min(struct(node, version, sketches)) AS first"
    )
    unique_docs = checkpoint_step(
        first_per_digest.select("digest", "first.*"), "originals"
    )
    clusters = _cluster_candidates(
        _find_candidates(texts, unique_docs, likeness), likeness
    )
    cluster_by_digest = _with_cluster_id(
        unique_docs.select("digest", "node"), clusters
    ).drop("node")
    return sketches.join(cluster_by_digest, "digest").selectExpr(
        "node AS doc_id", "version", "class_id"
    )


def find_near_duplicate_clusters(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``is_duplicate`` for each document. Ids must be integers.

    ``class_id`` is the smallest id in the cluster. All other members are flagged as duplicates.
    """
    null_id_rows = docs.filter("doc_id IS NULL").selectExpr(
        "bigint(doc_id)", "bigint(NULL)"
    )
    assignments = _assign_clusters(docs, likeness).drop("version").union(null_id_rows)
    return assignments.selectExpr("*", "NOT (doc_id <=> class_id) AS is_duplicate")


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the non-duplicate rows unchanged, keeping one row per id and text.

    Only rows that might be dropped are shuffled. All other rows bypass the shuffle.
    """
    join_keys = ["doc_id", "version"]
    copy_counts = aggregate(
        _assign_clusters(docs, likeness), [*join_keys, "class_id"], "count(*) AS copies"
    )
    duplicates = checkpoint_step(
        copy_counts.filter("doc_id != class_id OR copies > 1"), "surplus"
    )
    keyed_docs = docs.filter("doc_id IS NOT NULL").selectExpr(
        "struct(*) AS document",
        "bigint(doc_id) AS doc_id",
        _TEXT_HASH_EXPR,
        "string(struct(* EXCEPT (text))) AS details",
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY doc_id, version ORDER BY details) AS copy"
    )
    candidates, passthrough = split_by_key_bitmap(
        keyed_docs, duplicates.select("doc_id")
    )
    first_copies = candidates.selectExpr("*", row_number_expr).filter("copy = 1")
    non_duplicates = first_copies.join(
        duplicates.filter("doc_id != class_id"), join_keys, "left_anti"
    )
    deduplicated = passthrough.select("document.*").union(
        non_duplicates.select("document.*")
    )
    return deduplicated.union(docs.filter("doc_id IS NULL"))
