"""Exact top-k inner products of integer vectors, by pivot-table elimination.

Each shard stores the distances from its vectors to many pivots. For every pivot ``p``,
``|d(q, p) - d(x, p)|`` is at most ``d(q, x)``, and the greatest such bound caps the inner product
``(|q|² + |x|² - d(q, x)²) / 2``. Candidates are scored from the highest cap down, and the search
stops once no cap left can reach the k-th best score.

``vector_shards`` says what odd input gives. Zero vectors take part and score 0. A score beyond
64 bits is reported, and ranked, as the nearest 64-bit integer.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowloom.llm.vector_shards import (
    BLOCK_COMPONENTS,
    Answers,
    Shard,
    best_answers,
    build_shards,
    search_shards,
)

# Bounds are loosened by this share, which covers the table's single precision.
_SLACK = 1e-6
_FIRST_BATCH = 64
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def quantize(vectors: DataFrame, scale: float) -> DataFrame:
    """``vec_id`` and ``floor(scale * x)`` per component; null for one that is not finite."""
    component = (
        f"if(abs(double(x)) < double('inf'), floor({float(scale)}D * double(x)), NULL)"
    )
    return vectors.selectExpr(
        "vec_id", f"transform(embedding, x -> {component}) AS embedding"
    )


def _tabulate(ids: np.ndarray, vectors: np.ndarray, pivots: int) -> Shard:
    """The origin is the first pivot, and each further one lies farthest from those before it."""
    points = vectors.astype(float)
    chosen = [np.zeros(points.shape[1])]
    table = [np.linalg.norm(points, axis=1)]
    nearest = table[0]
    while len(chosen) < pivots and nearest.max() > 0:
        chosen.append(points[nearest.argmax()])
        table.append(np.linalg.norm(points - chosen[-1], axis=1))
        nearest = np.minimum(nearest, table[-1])
    return {
        "ids": ids,
        "vectors": vectors,
        "squares": np.square(points).sum(axis=1),
        "radius": table[0].max(),
        "pivots": np.array(chosen),
        "table": np.array(table, np.float32),
    }


def _score_caps(shard: Shard, query: np.ndarray) -> np.ndarray:
    """For each vector, a number that its inner product with the query cannot exceed."""
    reach = np.linalg.norm(shard["pivots"] - query, axis=1)
    gaps = shard["table"] - reach.astype(np.float32)[:, None]
    apart = np.abs(gaps, out=gaps).max(axis=0).astype(float)
    apart = np.maximum(apart - _SLACK * (reach.max() + shard["radius"]), 0)
    return np.maximum(
        ((reach[0] ** 2 + shard["squares"]) * (1 + _SLACK) - apart**2) / 2, _LOWEST
    )


def _inner_products(
    vectors: np.ndarray, query: np.ndarray, may_overflow: bool
) -> np.ndarray:
    if may_overflow:
        exact = vectors.astype(object) @ query.astype(object)
        return exact.clip(_LOWEST, _HIGHEST).astype(np.int64)
    return np.einsum("ij,j->i", vectors, query)


def _best_in_shard(
    shard: Shard, query_id: int, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    caps = _score_caps(shard, query.astype(float))
    may_overflow = np.linalg.norm(query.astype(float)) * shard["radius"] >= 2**62
    waiting = np.argsort(-caps)
    waiting = waiting[shard["ids"][waiting] != query_id]
    ids = scores = np.zeros(0, np.int64)
    batch = max(k, _FIRST_BATCH)
    while len(waiting):
        rows, waiting = waiting[:batch], waiting[batch:]
        products = _inner_products(
            shard["vectors"].take(rows, axis=0), query, may_overflow
        )
        good = products >= (scores[-1] if len(scores) else _LOWEST)
        ids = np.append(ids, shard["ids"][rows[good]])
        scores = np.append(scores, products[good])
        # Inverting the bits reverses the order and, unlike negating, cannot overflow.
        best = np.lexsort((ids, ~scores))[:k]
        ids, scores = ids[best], scores[best]
        waiting = waiting[caps[waiting] >= scores[-1]]
        batch *= 3
    return ids, scores


def _search(
    shard: Shard, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Answers:
    ids, scores = zip(
        *(_best_in_shard(shard, *asked, k) for asked in zip(query_ids, queries))
    )
    return (
        np.repeat(query_ids, list(map(len, ids))),
        np.concatenate(ids),
        np.concatenate(scores),
    )


def _in_longs(vectors: DataFrame) -> DataFrame:
    if not vectors.schema["embedding"].dataType.simpleString().endswith("int>"):
        raise TypeError("embedding must be an array of integers; quantize it first")
    return vectors.select("vec_id", F.col("embedding").cast("array<bigint>"))


def build_pivot_tables(
    vectors: DataFrame, pivots: int = 32, shard_components: int = BLOCK_COMPONENTS
) -> DataFrame:
    """Index every vector. The result has one row per shard, and can be saved and searched later."""
    return build_shards(
        _in_longs(vectors), partial(_tabulate, pivots=pivots), shard_components
    )


def top_inner_products(
    tables: DataFrame,
    queries: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` highest scores.

    Ties go to the smaller id.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    search = partial(_search, k=k)
    answers = search_shards(
        tables, _in_longs(queries), search, "BIGINT", block_components
    )
    return best_answers(answers, k, F.desc("score"))
