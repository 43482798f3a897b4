import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rowloom.llm import alignment
from rowloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from rowloom.llm.order_sketch import (
    hash_lowercase_words,
    compute_order_sketches,
    hash_word_kmers,
)
from rowloom.session import using_settings
from tests.llm.support import make_docs_df, random_words
from tests.support import FORCE_SHUFFLE_SETTINGS, to_multiset, largest_shuffle


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def apply_random_edits(rng, words, num_edits, vocab_size=5000):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(3)] = random_words(
            rng, rng.randrange(3), vocab_size
        )
    return words


@pytest.fixture(scope="module")
def corpus():
    """Return texts and their ground-truth cluster ids, computed by brute force.

    Covers a large group near the similarity threshold, a chain of successive edits, texts that
    share a passage, and near-duplicate pairs.
    """
    rng = random.Random(11)
    base_words, passage, texts = (
        random_words(rng, 70),
        random_words(rng, 45),
        [random_words(rng, 60)],
    )
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    texts += [apply_random_edits(rng, base_words, rng.randint(1, 3)) for _ in range(50)]
    texts += [passage + random_words(rng, rng.randint(5, 30)) for _ in range(40)]
    for words in (random_words(rng, 50) for _ in range(15)):
        texts += [
            words,
            apply_random_edits(rng, words, rng.randrange(4)),
            words[25:] + words[:25],
        ]
    rng.shuffle(texts)
    kmers = [
        [tuple(words[i : i + 5]) for i in range(len(words) - 4)] for words in texts
    ]
    cluster_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(kmers), 2):
        if cluster_ids[i] != cluster_ids[j] and set(left) & set(right):
            if 5 * edit_distance(left, right) <= max(len(left), len(right)):
                low, high = sorted((cluster_ids[i], cluster_ids[j]))
                cluster_ids = [low if label == high else label for label in cluster_ids]
    return [" ".join(words) for words in texts], cluster_ids


def test_banded_alignment_matches_full_edit_distance(monkeypatch, rng):
    monkeypatch.setattr(alignment, "_STRIP", 7)
    monkeypatch.setattr(alignment, "_NARROW_BAND", 1)
    for _ in range(500):
        left = random_words(rng, rng.randrange(60), 3)
        right = apply_random_edits(rng, left[rng.randrange(8) :], rng.randrange(12), 3)
        distance = edit_distance(left, right)
        assert alignment.within_edit_distance(left, right, distance)
        assert not alignment.within_edit_distance(left, right, distance - 1)


def test_sketches_are_sensitive_to_order_and_repetition(rng):
    words = random_words(rng, 2000)
    variants = [
        words,
        apply_random_edits(rng, words, 5),
        words[1000:] + words[:1000],
        words * 2,
    ]
    kmers = hash_word_kmers(*hash_lowercase_words(pa.array(map(" ".join, variants))), 5)
    sketches = compute_order_sketches(*kmers, count=1000, size=3)
    edited, swapped, doubled = np.mean(sketches[1:] == sketches[0], axis=1)
    assert edited > 0.88
    assert swapped == pytest.approx(1 / 4, abs=0.05) and doubled == pytest.approx(
        1 / 8, abs=0.04
    )


@pytest.mark.parametrize("block_kmers", [2**20, 1000])
def test_clusters_match_brute_force_regardless_of_block_size(
    spark, corpus, block_kmers
):
    texts, cluster_ids = corpus
    docs = make_docs_df(spark, enumerate(texts))
    clusters = find_near_duplicate_clusters(
        docs, SimilarityConfig(block_kmers=block_kmers)
    )
    assert to_multiset(clusters) == to_multiset(
        (n, label, n != label) for n, label in enumerate(cluster_ids)
    )


def test_deduplicates_edge_case_rows(spark, rng):
    long_doc = random_words(rng, 200_000)
    expected = [
        (1, None),
        (3, "Two words"),
        (5, "two  more"),
        (5, "same id"),
        (7, " ".join(long_doc)),
    ]
    expected += [(None, "two words"), (None, "two words")]
    duplicates = [
        (2, " "),
        (4, "two\nWORDS"),
        (3, "Two words"),
        (8, " ".join(apply_random_edits(rng, long_doc, 40))),
    ]
    docs = make_docs_df(spark, expected + duplicates)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(expected)
    clusters = find_near_duplicate_clusters(docs.filter("coalesce(doc_id, 0) < 3"))
    assert to_multiset(clusters) == {
        (1, 1, False): 1,
        (2, 1, True): 1,
        (None, None, False): 2,
    }


def test_deduplication_shuffles_only_candidate_rows(spark, rng):
    unique = [(doc_id, " ".join(random_words(rng, 30))) for doc_id in range(2000)]
    near_duplicates = [(doc_id + 2000, text + " again") for doc_id, text in unique[:20]]
    with using_settings(spark, FORCE_SHUFFLE_SETTINGS):
        deduplicated = drop_near_duplicates(
            make_docs_df(spark, unique + near_duplicates + unique[-5:])
        )
        assert largest_shuffle(deduplicated) < 30
        assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(unique)
