"""Approximate nearest neighbours by Euclidean distance, with a vantage-point tree per shard.

Each node halves its vectors at the median distance from a vantage point. By the triangle
inequality, a query's distance to that point bounds its distance to everything in either half.
A half is skipped when ``relaxation`` times its bound exceeds the k-th best distance so far.

Node ``n`` has the children ``2n`` and ``2n + 1``. ``vector_shards`` says what odd input gives.
"""

import math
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

# Bounds are loosened by this share, so that rounding never prunes a tie.
_SLACK = 1e-10
_QUERIES_PER_SCAN = 512


def _distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - others).sum(axis=1))


def _grow(ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> Shard:
    """A complete tree. Halving by position keeps it balanced even if all vectors are equal."""
    leaves = 2 ** max(math.ceil(math.log2(len(ids) / leaf_size)), 0)
    members = {1: np.arange(len(ids))}
    vantage_points = np.zeros((leaves, vectors.shape[1]))
    shells = np.zeros((2 * leaves, 2))
    for node in range(1, leaves):
        rows = members.pop(node)
        points = vectors[rows]
        # A point on the rim spreads the distances more than one in the middle.
        vantage_points[node] = points[_distances(points, points[0]).argmax()]
        reach = _distances(points, vantage_points[node])
        for child, half in enumerate(
            np.array_split(reach.argsort(kind="stable"), 2), 2 * node
        ):
            members[child] = rows[half]
            shells[child] = reach[half[0]], reach[half[-1]]
    order = np.concatenate(list(members.values()))
    return {
        "ids": ids[order],
        "vectors": vectors[order],
        "leaf_bounds": np.cumsum([0, *map(len, members.values())]),
        "vantage_points": vantage_points,
        "shells": shells,
    }


class _Search:
    """A block of queries that walk one tree together, each with its best ``k`` so far."""

    def __init__(self, tree: Shard, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.tree = tree
        self.query_ids = query_ids
        self.queries = queries
        self.leaves = len(tree["vantage_points"])
        self.distances = np.full((len(queries), k), np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)

    def home_leaves(self) -> np.ndarray:
        """The leaf that each query would belong to."""
        nodes = np.ones(len(self.queries), np.int64)
        while nodes[0] < self.leaves:
            reach = _distances(self.queries, self.tree["vantage_points"][nodes])
            nodes = 2 * nodes + (reach > self.tree["shells"][2 * nodes, 1])
        return nodes

    def scan(self, leaf: int, asking: np.ndarray) -> None:
        """Offer the vectors of a leaf to some queries."""
        rows = slice(*self.tree["leaf_bounds"][leaf - self.leaves :][:2])
        for first in range(0, len(asking), _QUERIES_PER_SCAN):
            some = asking[first : first + _QUERIES_PER_SCAN]
            self._offer(some, self.tree["ids"][rows], self.tree["vectors"][rows])

    def _offer(self, asking: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        # A matrix product is fast but imprecise for close pairs, so it only screens them.
        queries = self.queries[asking]
        squares = np.square(queries).sum(axis=1)[:, None] + np.square(vectors).sum(
            axis=1
        )
        rough = squares * (1 - _SLACK) - 2 * queries @ vectors.T
        close = (rough <= self.distances[asking, -1:] ** 2) & (
            self.query_ids[asking, None] != ids
        )
        rows, columns = np.nonzero(close)
        exact = np.full(close.shape, np.inf)
        exact[rows, columns] = _distances(queries[rows], vectors[columns])
        gaining = close.any(axis=1)
        asking, exact = asking[gaining], exact[gaining]
        all_distances = np.hstack([self.distances[asking], exact])
        all_ids = np.hstack([self.ids[asking], np.broadcast_to(ids, exact.shape)])
        best = np.lexsort((all_ids, all_distances))[:, : self.ids.shape[1]]
        self.distances[asking] = np.take_along_axis(all_distances, best, axis=1)
        self.ids[asking] = np.take_along_axis(all_ids, best, axis=1)


def _search(
    tree: Shard, query_ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float
) -> Answers:
    """Start each query in its own leaf, then visit every other node that it cannot rule out."""
    search = _Search(tree, query_ids, queries, k)
    homes = search.home_leaves()
    for leaf in np.unique(homes):
        search.scan(leaf, np.flatnonzero(homes == leaf))
    pending = [(1, np.arange(len(queries)), np.zeros(len(queries)))]
    while pending:
        node, asking, bounds = pending.pop()
        hopeful = bounds * relaxation <= search.distances[asking, -1]
        asking, bounds = asking[hopeful], bounds[hopeful]
        if node >= search.leaves:
            search.scan(node, asking[homes[asking] != node])
        elif len(asking):
            reach = _distances(queries[asking], tree["vantage_points"][node])
            for child in (2 * node + 1, 2 * node):
                inner, outer = tree["shells"][child]
                gaps = np.maximum(inner - reach, reach - outer) - _SLACK * (
                    reach + outer
                )
                pending.append((child, asking, np.maximum(bounds, gaps)))
    found = np.isfinite(search.distances)
    return query_ids[np.nonzero(found)[0]], search.ids[found], search.distances[found]


def _in_doubles(vectors: DataFrame) -> DataFrame:
    return vectors.select("vec_id", F.col("embedding").cast("array<double>"))


def build_forest(
    vectors: DataFrame, leaf_size: int = 64, shard_components: int = BLOCK_COMPONENTS
) -> DataFrame:
    """Index every vector. The result has one row per tree, and can be saved and searched later."""
    if leaf_size < 2:
        raise ValueError("leaf_size must be at least 2")
    return build_shards(
        _in_doubles(vectors), partial(_grow, leaf_size=leaf_size), shard_components
    )


def nearest_neighbours(
    forest: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = 1.0,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and distance as ``score`` of each query's ``k`` nearest.

    Distances are exact, and ties go to the smaller id. A ``relaxation`` of 1 finds the true
    neighbours. A greater one prunes more, and no distance exceeds that many times the true one.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")
    search = partial(_search, k=k, relaxation=relaxation)
    answers = search_shards(
        forest, _in_doubles(queries), search, "DOUBLE", block_components
    )
    return best_answers(answers, k, F.asc("score"))
