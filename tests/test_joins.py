import random

import pytest
from pyspark.errors import PySparkException

from rowloom.operators.joins import (
    inner_join,
    incremental_join,
    filter_valid_keys,
    split_by_key_bitmap,
)
from rowloom.session import using_settings
from tests.support import (
    FORCE_SHUFFLE_SETTINGS,
    SKEW_JOIN_SETTINGS,
    to_multiset,
    get_final_plan,
    make_df,
    max_partition_share,
    largest_shuffle,
)

LEFT = [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")]
RIGHT = [(1, "x"), (1, "y"), (2, None), (4, "z"), (None, "w")]


def expected_join_rows(left, right):
    return to_multiset(
        a + b for a in left for b in right if a[0] is not None and a[0] == b[0]
    )


def test_inner_join_returns_all_matching_pairs(spark):
    left = make_df(spark, LEFT, "l BIGINT, a STRING")
    right = make_df(spark, RIGHT, "r INT, b STRING")
    assert to_multiset(inner_join(left, right, "l", "r")) == expected_join_rows(
        LEFT, RIGHT
    )


def test_column_name_collision_prefers_non_null_right_value(spark, caplog):
    left, right = (
        make_df(spark, rows, "id BIGINT, v STRING") for rows in (LEFT, RIGHT)
    )
    assert to_multiset(inner_join(left, right, "id", "id")) == to_multiset(
        [(1, "x"), (1, "y")] * 2 + [(2, "c")]
    )
    assert "both sides of a join have v;" in caplog.text


def test_supports_self_join(spark):
    df = make_df(spark, [(1, 2), (2, None)], "id BIGINT, next BIGINT")
    assert to_multiset(inner_join(df, df, "next", "id")) == to_multiset([(2, 2)])


def test_join_keys_must_be_integers(spark):
    df = make_df(spark, LEFT, "id BIGINT, v STRING")
    with pytest.raises(TypeError):
        inner_join(df, df, "id", "v")
    with pytest.raises(ValueError):
        filter_valid_keys(df, "other")


def test_variant_key_is_validated_per_row(spark):
    json_rows = [("1",), ('"2"',), ("3.0",), ("null",), (None,)]
    df = make_df(spark, json_rows, "k STRING").selectExpr("parse_json(k) AS k")
    assert to_multiset(filter_valid_keys(df, "k")) == to_multiset([(1,)])
    with pytest.raises(PySparkException, match="not a 64-bit integer"):
        filter_valid_keys(df, "k", strict=True).collect()


def test_salting_hot_keys_preserves_results_and_reduces_skew(spark):
    rng = random.Random(3)
    keys = [None, 2, 2, *range(3, 40)]
    left = [(1, "copy")] * 150 + [
        (rng.choice([1] * 30 + keys), str(n)) for n in range(300)
    ]
    right = [(rng.choice([1] * 30 + keys), str(n)) for n in range(200)]
    input_dfs = make_df(spark, left, "l BIGINT, a STRING"), make_df(
        spark, right, "r BIGINT, b STRING"
    )
    with using_settings(spark, FORCE_SHUFFLE_SETTINGS):
        baseline_df = inner_join(*input_dfs, "l", "r")
        salted_df = inner_join(*input_dfs, "l", "r", pairs_per_task=50)
        assert to_multiset(salted_df) == expected_join_rows(left, right)
        assert max_partition_share(salted_df) < 0.5 < max_partition_share(baseline_df)


def test_aqe_splits_skewed_join_partition(spark):
    facts = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "id AS n"
    )
    with using_settings(spark, SKEW_JOIN_SETTINGS):
        assert "skew=true" in get_final_plan(
            inner_join(facts, spark.range(5), "k", "id")
        )


def test_incremental_join_returns_exactly_the_new_pairs(spark):
    left = [
        make_df(spark, rows, "l BIGINT, a STRING") for rows in (LEFT[::2], LEFT[1::2])
    ]
    right = [
        make_df(spark, rows, "r BIGINT, b STRING") for rows in (RIGHT[::2], RIGHT[1::2])
    ]
    new_pairs = to_multiset(incremental_join(left, right, "l", "r"))
    assert expected_join_rows(LEFT[::2], RIGHT[::2]) + new_pairs == expected_join_rows(
        LEFT, RIGHT
    )


def test_split_by_key_bitmap_preserves_rows_without_shuffling_them(spark):
    df = spark.range(20_000).selectExpr("nullif(id, 5) AS k")
    with using_settings(spark, FORCE_SHUFFLE_SETTINGS):
        candidate_df, unmatched_df = split_by_key_bitmap(
            df, spark.range(0, 20_000, 200).toDF("k")
        )
        assert to_multiset(candidate_df) + to_multiset(unmatched_df) == to_multiset(df)
        assert (
            unmatched_df.filter("k % 200 = 0").isEmpty() and candidate_df.count() < 110
        )
        assert max(map(largest_shuffle, (candidate_df, unmatched_df))) <= 100
