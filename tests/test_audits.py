"""Test audits and summaries against hand-computed results for a small register."""

import json

import pytest

from rowloom.plans import audits, joins, scores
from tests.registers import write_register
from tests.support import to_multiset

# Synthetic people and document numbers. The join yields 2 x 3 rows for ID 1 and 2 x 1 for ID 2.
PERSONS = [
    {"id": 1, "nome": "ana", "doc": "007", "score": 100, "city": 1},
    {"id": 1, "nome": "Ana", "doc": "0-7", "score": 100, "city": 1},
    {"id": 2, "nome": "rui", "doc": "5", "score": -1, "city": 9},
    {"id": 2, "nome": "rui", "doc": "5", "score": -1, "city": 9},
    {"id": 3, "nome": "eva"},
    {"id": "4"},
]
SCORES = [
    {"id": 1, "doc": "007", "score1": 500, "model": "old", "scored_at": 10},
    {"id": 1, "doc": "8", "score1": 550, "model": "new", "scored_at": 10},
    {"id": 1, "score1": 900, "model": "millis", "scored_at": 10**12},
    {"id": 2, "doc": "5", "score1": 1000},
    {"id": 4},
    {"id": 4},
]
EXPECTED = {
    audits.unmatched_keys: [(3, "pessoa", 1, 4, 3), (4, "score1", 2, 4, 3)],
    audits.join_fanout_top_keys: [(1, 1, 2, 3, 6, 8), (2, 2, 2, 1, 2, 8)],
    audits.repeated_key_audit: [(1, 2, 2, "nome,doc", 1), (2, 2, 1, None, 3)],
    audits.doc_mismatch_audit: [(1, 2, 1, 1, 2), (2, 0, 2, 0, 0)],
    audits.approx_join_size: [(4, 3, 6, 1)],
    scores.score_summary_by_place: [
        ("city", "L", 1, 6, 1, 100.0, 650.0),
        ("city", None, 9, 2, 1, -1.0, 1000.0),
        ("state", "L", None, 6, 1, 100.0, 650.0),
        ("state", None, None, 2, 1, -1.0, 1000.0),
        ("total", None, None, 8, 2, 598 / 8, 5900 / 8),
    ],
    scores.score_band_matrix: [
        (100, 500, 4, 1, 4 / 6),
        (100, 900, 2, 1, 2 / 6),
        (-100, 1000, 2, 1, 1.0),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    def to_batch_lines(records):
        return [(n, n // 2 + 1, json.dumps(record)) for n, record in enumerate(records)]

    tables = {
        "pessoa": to_batch_lines(PERSONS),
        "score1": to_batch_lines(SCORES),
        "city": [(0, '{"id":1,"state":"L"}')],
        "payments": list(enumerate([1, 1, 1, 2, None])),
        "notices": list(enumerate([1, 1, 3, None])),
    }
    return str(write_register(tmp_path_factory.mktemp("by-hand"), tables))


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_computed_results(spark, folder, query):
    assert to_multiset(query(spark, folder)) == to_multiset(EXPECTED[query])


def test_latest_score_is_selected_by_valid_timestamp_then_line_id(spark, folder):
    latest_df = joins.latest_score_per_person(spark, folder)
    assert to_multiset(
        latest_df.selectExpr("* EXCEPT (score1_scored_at)", "bigint(score1_scored_at)")
    ) == to_multiset(
        [
            (1, "Ana", 100, 550, "new", 3, 10),
            (2, "rui", -1, 1000, None, 1, None),
            (3, "eva", None, None, None, 0, None),
        ]
    )
