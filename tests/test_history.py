import random

import pytest

from rowloom.operators.history import join_as_of, build_version_history
from rowloom.session import using_settings
from rowloom.sources.scratch import materialize
from tests.support import (
    FORCE_SHUFFLE_SETTINGS,
    to_multiset,
    make_df,
    max_partition_share,
)

RECORDS_SCHEMA = "n BIGINT, id BIGINT, at BIGINT, name STRING, city BIGINT"
HISTORY_SCHEMA = "id BIGINT, valid_from BIGINT, valid_to BIGINT, name STRING"
EVENTS_SCHEMA = "key BIGINT, time BIGINT"


def build_history(spark, records, **options):
    numbered_df = make_df(
        spark, [(n, *record) for n, record in enumerate(records)], RECORDS_SCHEMA
    )
    return build_version_history(
        numbered_df, "id", "at", ["name", "city"], "n", **options
    )


def test_new_version_is_created_only_when_values_change(spark):
    records = [
        (1, 30, "", None),
        (1, None, "a", None),
        (1, None, None, 5),
        (1, 10, "a", None),
    ]
    records += [
        (1, 20, "b", None),
        (1, 20, "a", None),
        (1, 40, None, 0),
        (1, 40, None, 0),
    ]
    records += [
        (2, 7, None, None),
        (2, 8, None, None),
        (2, 9, "A", None),
        (None, 1, "x", 1),
    ]
    assert to_multiset(build_history(spark, records)) == to_multiset(
        [
            (1, 1, None, 30, "a", 5),
            (1, 2, 30, 40, "", 5),
            (1, 3, 40, None, "", 0),
            (2, 1, 7, 9, None, None),
            (2, 2, 9, None, "A", None),
        ]
    )


def test_as_of_join_matches_version_valid_at_event_time(spark):
    periods = [
        (1, None, 10, "a"),
        (1, 10, 20, "b"),
        (1, 30, 30, "never"),
        (1, 30, None, "c"),
    ]
    history = make_df(
        spark, [*periods, (2, 5, None, "d"), (None, None, None, "e")], HISTORY_SCHEMA
    )
    expected = [
        (1, -(2**63), "a"),
        (1, 9, "a"),
        (1, 10, "b"),
        (1, 10, "b"),
        (1, 20, None),
    ]
    expected += [
        (1, 30, "c"),
        (1, 2**63 - 1, "c"),
        (1, None, None),
        (2, 4, None),
        (2, 5, "d"),
    ]
    expected += [(3, 5, None), (None, 5, None), (None, None, None)]
    events = make_df(spark, [row[:2] for row in expected], EVENTS_SCHEMA)
    assert to_multiset(join_as_of(events, history, "key", "id", "time")) == to_multiset(
        expected
    )
    with pytest.raises(ValueError, match="name"):
        join_as_of(events.selectExpr("*", "'x' AS name"), history, "key", "id", "time")


def test_hot_key_is_split_across_partitions_without_changing_results(spark):
    rng = random.Random(1)
    ids = [7] * 20 + [8, 9]
    # No values change in the middle third, so some time ranges produce no new version.
    records = [
        (
            rng.choice(ids),
            ts,
            None if 1000 < ts < 2000 else rng.choice(["a", "b", None]),
            None,
        )
        for ts in range(3000)
    ]
    records += [(7, None, None, 1), (7, 2900, None, 2)]
    event_rows = [
        (rng.choice(ids), rng.choice([500, rng.randrange(-9, 3009)]))
        for _ in range(6000)
    ]
    with using_settings(spark, FORCE_SHUFFLE_SETTINGS):
        baseline_df = build_history(spark, records)
        balanced_df = build_history(spark, records, hot_key_rows=100)
        assert to_multiset(balanced_df) == to_multiset(baseline_df)
        assert max_partition_share(balanced_df) < 0.6 < max_partition_share(baseline_df)

        events = materialize(
            make_df(spark, event_rows, EVENTS_SCHEMA).repartition(8), "events"
        )
        history = materialize(baseline_df, "history")
        joined_df = join_as_of(events, history, "key", "id", "time", hot_key_rows=100)
        assert to_multiset(joined_df) == to_multiset(
            join_as_of(events, history, "key", "id", "time")
        )
        assert max_partition_share(joined_df) < 0.6
