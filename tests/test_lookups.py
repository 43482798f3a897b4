import pytest
from pyspark.errors import PySparkException

from rowloom.operators.lookups import (
    Lookup,
    apply_lookups,
    build_dictionary,
    load_dictionary,
    find_lookup_misses,
    replace_ids,
)
from rowloom.session import using_settings
from tests.support import (
    SKEW_JOIN_SETTINGS,
    to_multiset,
    get_final_plan,
    make_df,
    make_lines_df,
)

CITIES = [
    '{"id":1,"name":"Lima","code":"LIM"}',
    '{"id":1,"name":"Lima"}',
    '{"id":2,"name":""}',
    '{"id":3,"name":"Oslo"}',
    '{"id":3,"name":"oslo"}',
    '{"id":4,"name":4}',
    '{"id":"5","name":"Rome"}',
]
CITY_LOOKUP = Lookup("city", "id", "name", ("src", "dst"))
TRIPS = [(10, 1, 2), (11, 2, 99), (12, None, 1), (13, 3, 4), (13, 3, 4)]


@pytest.fixture
def cities(spark):
    return make_lines_df(spark, CITIES)


@pytest.fixture
def trips(spark):
    return make_df(spark, TRIPS, "id BIGINT, src BIGINT, dst BIGINT")


def test_dictionary_keeps_only_ids_with_one_distinct_label(cities, caplog):
    assert to_multiset(load_dictionary(cities, CITY_LOOKUP)) == to_multiset(
        [(1, "Lima"), (2, "")]
    )
    assert "'repeated_ids': 2, 'conflicting_ids': 1, 'unlabelled_ids': 1" in caplog.text


@pytest.mark.parametrize(
    ("lines", "message"),
    [
        (CITIES[:2], "repeats the id 1"),
        (CITIES[5:6], "not a string"),
        (CITIES[6:], "not a 64-bit"),
    ],
)
def test_strict_dictionary_rejects_duplicate_ids_and_invalid_types(
    spark, lines, message
):
    with pytest.raises(PySparkException, match=message):
        build_dictionary(
            make_lines_df(spark, lines), CITY_LOOKUP, strict=True
        ).collect()


def test_strict_dictionary_skips_missing_keys_and_labels(spark):
    lines = make_lines_df(spark, [CITIES[0], '{"id":2,"name":null}', '{"name":"x"}'])
    assert to_multiset(
        build_dictionary(lines, CITY_LOOKUP, strict=True)
    ) == to_multiset([(1, "Lima")])


def test_last_lookup_per_column_applies_and_misses_fall_back_to_id(trips, cities):
    lookups = [CITY_LOOKUP, Lookup("city", "id", "code", ("src",))]
    labelled_df = apply_lookups(
        trips, lookups, lambda lookup: build_dictionary(cities, lookup)
    )
    expected = [
        (10, "LIM", ""),
        (11, "2", "99"),
        (12, None, "Lima"),
        *[(13, "3", "4")] * 2,
    ]
    assert to_multiset(labelled_df) == to_multiset(expected)


def test_lookup_on_key_column_is_rejected(trips):
    with pytest.raises(ValueError, match="key src"):
        apply_lookups(trips, [CITY_LOOKUP], pytest.fail, key="src")


def test_lookup_misses_include_reason(trips, cities):
    expected = [
        ("src", 3, "conflict", 2),
        ("dst", 4, "no_label", 2),
        ("dst", 99, "absent", 1),
    ]
    assert to_multiset(
        find_lookup_misses(trips, [CITY_LOOKUP], lambda _: cities)
    ) == to_multiset(expected)


def test_small_dictionary_is_broadcast_once_for_all_columns(spark, cities):
    trips = spark.range(100).selectExpr("id AS src", "id + 1 AS dst")
    city_names = build_dictionary(cities, CITY_LOOKUP)
    plan = get_final_plan(replace_ids(trips, {"src": city_names, "dst": city_names}))
    assert (plan.count("BroadcastHashJoin"), plan.count("ReusedExchange")) == (2, 1)


@pytest.mark.parametrize("hot_id", ["1", "NULL"])
def test_large_dictionary_uses_skew_join_for_hot_id(spark, cities, hot_id):
    trips = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", f"if(id % 3 = 0, {hot_id}, id) AS src"
    )
    with using_settings(spark, SKEW_JOIN_SETTINGS):
        plan = get_final_plan(
            replace_ids(trips, {"src": build_dictionary(cities, CITY_LOOKUP)})
        )
    assert "skew=true" in plan and "Broadcast" not in plan
