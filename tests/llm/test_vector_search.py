import math

import numpy as np
import pytest

from rowloom.llm import pivot_tables, vantage_trees
from rowloom.llm.pivot_tables import build_pivot_tables, quantize, top_inner_products
from rowloom.llm.queries import nearest_embeddings
from rowloom.llm.vantage_trees import build_forest, nearest_neighbours
from tests.llm.support import read_table_rows, with_clashing_columns, write_corpus
from tests.support import to_multiset, make_df

INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None, 0.0]),
    (902, [math.nan] * 3),
    (903, [-math.inf] * 3),
]
SMALL_BLOCKS = 64 * 150


def brute_force_knn(rows, is_query, k, cost_fn):
    for query_id, query in filter(lambda row: is_query(row[0]), rows):
        candidates = [
            (cost_fn(query, v), n)
            for n, v in rows
            if n != query_id and len(v) == len(query)
        ]
        for rank, (cost, vec_id) in enumerate(sorted(candidates)[:k], 1):
            yield query_id, rank, vec_id, cost


def distance(vector, other):
    return math.sqrt(sum((a - b) ** 2 for a, b in zip(vector, other)))


@pytest.fixture
def usable(rng):
    """Return valid vectors on a coarse grid to force ties. A third are identical; a few differ in dimension."""
    rows = [(n, [rng.randint(-9, 9) / 4 for _ in range(3)]) for n in range(400)]
    rows += [(n, [1.0, 1.0, 1.0]) for n in range(-200, 0)]
    return [
        *rows,
        (500, [0.0] * 3),
        (600, [1.0]),
        (601, [3.0]),
        (700, []),
        (800, [1.0] * 5000),
    ]


@pytest.fixture
def vectors(spark, usable):
    rows = [*usable, *INVALID_VECTORS, (None, [1.0] * 3), usable[0], (1, [99.0] * 3)]
    return with_clashing_columns(
        make_df(spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    )


def test_approximation_factor_one_returns_exact_neighbours(vectors, usable):
    forest = build_forest(vectors, leaf_size=4, shard_components=SMALL_BLOCKS)
    neighbours_df = nearest_neighbours(
        forest, vectors.filter("vec_id % 2 = 0"), 7, 1.0, SMALL_BLOCKS
    )
    assert to_multiset(neighbours_df) == to_multiset(
        brute_force_knn(usable, lambda n: n % 2 == 0, 7, distance)
    )


def test_approximate_search_recall(spark, data_root):
    corpus_dir = data_root / "sf0.1"
    rows = read_table_rows(corpus_dir, "embeddings", "vec_id", "embedding")
    expected = {
        (q, n): d
        for q, _, n, d in brute_force_knn(rows, lambda n: n % 100 == 0, 10, distance)
    }
    actual = {
        (q, n): d for q, _, n, d in nearest_embeddings(spark, str(corpus_dir)).collect()
    }
    matched_pairs = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(matched_pairs) >= 0.95 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], rel=1e-14)
        for pair in matched_pairs
    )


def test_zero_embeddings_are_neither_queries_nor_neighbours(spark, tmp_path):
    write_corpus(
        tmp_path, embeddings=[(0, [0.0, -0.0]), (100, [1.0, 0.0]), (1, [4.0, 4.0])]
    )
    assert to_multiset(nearest_embeddings(spark, str(tmp_path))) == to_multiset(
        [(100, 1, 1, 5.0)]
    )


def test_larger_approximation_factor_prunes_more_within_error_bound(monkeypatch):
    points = np.random.default_rng(1).normal(size=(4000, 4))
    ids = np.arange(4000)
    tree = vantage_trees._build_tree(ids, points, 8)
    original_scan = vantage_trees._KnnSearch.scan
    scan_counts = []

    def scan_spy(search, leaf, query_indices):
        scan_counts[-1] += len(query_indices)
        original_scan(search, leaf, query_indices)

    monkeypatch.setattr(vantage_trees._KnnSearch, "scan", scan_spy)
    distances = []
    for factor in (1, 3):
        scan_counts.append(0)
        distances.append(
            vantage_trees._search(tree, ids[:50], points[:50], 5, factor)[2]
        )
    assert scan_counts[1] < scan_counts[0] / 2 and scan_counts[0] < 50 * 512 / 4
    assert np.all(distances[0] <= distances[1]) and np.all(
        distances[1] <= 3 * distances[0]
    )


@pytest.mark.parametrize("scale", [3, 2**31])
def test_inner_products_are_exact(vectors, usable, scale):
    def negative_inner_product(vector, other):
        return -min(max(sum(a * b for a, b in zip(vector, other)), -(2**63)), 2**63 - 1)

    quantized_df = quantize(vectors, scale)
    tables = build_pivot_tables(quantized_df, pivots=6, shard_components=SMALL_BLOCKS)
    top_k_df = top_inner_products(
        tables, quantized_df.filter("vec_id % 2 = 0"), 5, SMALL_BLOCKS
    )
    rows = [(n, [math.floor(scale * x) for x in vector]) for n, vector in usable]
    expected = brute_force_knn(rows, lambda n: n % 2 == 0, 5, negative_inner_product)
    assert to_multiset(top_k_df) == to_multiset(
        (*fields, -cost) for *fields, cost in expected
    )


def test_pivots_prune_most_candidates_in_low_dimensions(monkeypatch):
    points = np.random.default_rng(1).integers(-999, 999, (5000, 4))
    shard = pivot_tables._build_pivot_table(np.arange(5000), points, 32)
    scored_rows = []
    monkeypatch.setattr(
        pivot_tables,
        "_inner_products",
        lambda rows, q, _: scored_rows.extend(rows) or rows @ q,
    )
    _, scores = pivot_tables._top_k_in_shard(shard, -1, points[0], 5)
    assert list(scores) == sorted(points @ points[0])[:-6:-1] and len(scored_rows) < 500
