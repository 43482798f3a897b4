import random
from itertools import zip_longest

import pytest

from rowloom.functions.lists import Chunking
from rowloom.operators.nesting import (
    ChildTable,
    cogroup,
    extend_chunks,
    nest,
    nest_unchunked,
)
from rowloom.operators.splitting import (
    flatten,
    reassemble_chunks,
    split_lists,
    project_and_split,
)
from rowloom.session import using_settings
from tests.support import (
    FORCE_SHUFFLE_SETTINGS,
    to_multiset,
    get_final_plan,
    make_df,
    max_partition_share,
)

CHILD_SCHEMA = "parent BIGINT, label STRING, rank BIGINT"
NEVER, OFTEN = 10**9, 20


def split_into_chunks(elements, chunking):
    first_chunk_size = chunking.limit + (not chunking.strict)
    starts = [0, *range(first_chunk_size, len(elements), chunking.limit)]
    return [
        elements[start:end]
        for start, end in zip(starts, [*starts[1:], None])
        if elements
    ]


def sorted_children(rows, key):
    children = [
        (label, rank)
        for parent, label, rank in rows
        if parent == key and key is not None
    ]
    return sorted(
        children, key=lambda child: (child[1] is not None, child[1], child[0])
    )


def expected_chunks(key, tables, chunking):
    aligned_chunks = zip_longest(
        *(split_into_chunks(sorted_children(rows, key), chunking) for rows in tables)
    )
    return [(chunk_no, *chunk) for chunk_no, chunk in enumerate(aligned_chunks)]


def random_children(seed, count):
    rng = random.Random(seed)
    parents = [1] * 12 + [2] * 4 + [None, *range(3, 25)]
    ranks = [None, *range(6)]
    return [
        (rng.choice(parents), rng.choice("abc"), rng.choice(ranks))
        for _ in range(count)
    ]


def make_child_table(spark, name, rows):
    return ChildTable(name, make_df(spark, rows, CHILD_SCHEMA), "parent", ["rank"])


@pytest.mark.parametrize("hot_rows", [NEVER, OFTEN])
@pytest.mark.parametrize("chunking", [Chunking(4), Chunking(3, strict=True)])
def test_nest_matches_sort_and_chunk_reference(spark, chunking, hot_rows):
    tables = [random_children(1, 400), random_children(2, 90)]
    parents = [
        (1, "twice"),
        *((key, "p") for key in range(1, 22)),
        *[(None, "n"), (50, "n")] * 30,
    ]
    child_tables = [
        make_child_table(spark, name, rows) for name, rows in zip("ab", tables)
    ]
    parent_df = make_df(spark, parents, "id BIGINT, v STRING")
    nested_df = nest(parent_df, "id", child_tables, chunking, hot_rows=hot_rows)
    assert nested_df.columns == ["id", "v", "chunk_no", "a", "b"]
    assert to_multiset(nested_df) == to_multiset(
        (*parent, *chunk)
        for parent in parents
        for chunk in expected_chunks(parent[0], tables, chunking) or [(0, None, None)]
    )


@pytest.mark.parametrize("hot_rows", [NEVER, OFTEN])
def test_cogroup_includes_all_keys_from_either_side(spark, hot_rows):
    tables = [
        random_children(3, 200) + [(70, "l", 1)],
        random_children(4, 60) + [(71, "r", 1)],
    ]
    child_tables = [
        make_child_table(spark, name, rows) for name, rows in zip("ab", tables)
    ]
    expected = (
        (key, *chunk)
        for key in range(80)
        for chunk in expected_chunks(key, tables, Chunking(5))
    )
    assert to_multiset(
        cogroup("key", child_tables, Chunking(5), hot_rows=hot_rows)
    ) == to_multiset(expected)


@pytest.mark.parametrize("hot_rows", [NEVER, OFTEN])
@pytest.mark.parametrize("chunking", [Chunking(3), Chunking(2, strict=True)])
def test_extend_chunks_returns_only_changed_chunks(spark, chunking, hot_rows):
    old_rows = random_children(5, 150)
    new_rows = random_children(6, 120) + [(60, "x", 1)] * 9

    def build_chunk_rows(*batches):
        lists = {
            key: [c for rows in batches for c in sorted_children(rows, key)]
            for key in range(70)
        }
        return [
            (k, n, chunk)
            for k in lists
            for n, chunk in enumerate(split_into_chunks(lists[k], chunking))
        ]

    schema = (
        "parent BIGINT, chunk_no BIGINT, a ARRAY<STRUCT<label: STRING, rank: BIGINT>>"
    )
    existing_df = make_df(spark, build_chunk_rows(old_rows), schema)
    children = make_child_table(spark, "a", new_rows)
    changed_df = extend_chunks(existing_df, children, chunking, hot_rows=hot_rows)
    assert to_multiset(changed_df) == to_multiset(
        build_chunk_rows(old_rows, new_rows)
    ) - to_multiset(build_chunk_rows(old_rows))


@pytest.mark.parametrize("rank", ["id", "0"])
def test_hot_parent_is_split_across_partitions_even_with_duplicate_children(
    spark, rank
):
    df = spark.range(0, 40_000, 1, 8).selectExpr("1L AS parent", f"{rank} AS rank")
    with using_settings(spark, FORCE_SHUFFLE_SETTINGS):
        groups = cogroup(
            "key", [ChildTable("a", df, "parent")], Chunking(100), hot_rows=1000
        )
        assert max_partition_share(groups) < 0.25
        assert to_multiset(groups.selectExpr("size(a)")) == {
            (101,): 1,
            (100,): 398,
            (99,): 1,
        }


def test_non_skewed_parents_and_children_are_shuffled_once_each(spark):
    child_tables = [
        make_child_table(spark, name, random_children(7, 50)) for name in "ab"
    ]
    with using_settings(spark, FORCE_SHUFFLE_SETTINGS):
        plan = get_final_plan(
            nest(make_df(spark, [(1,), (2,)], "id BIGINT"), "id", child_tables)
        )
    assert plan.count("Exchange hashpartitioning") == 2


def test_unchunked_lists_preserve_field_order_and_are_null_when_empty(spark):
    rows = random_children(8, 80)
    nested_df = nest_unchunked(
        spark.range(30), "id", make_child_table(spark, "a", rows)
    )
    assert to_multiset(nested_df) == to_multiset(
        (key, sorted_children(rows, key) or None) for key in range(30)
    )


SPLIT_SIZES = {
    (None, None): [(None, None)],
    (0, 0): [(None, None)],
    (1, 0): [(1, None)],
    (1000, None): [(1000, None)],
    (1001, 0): [(1001, None)],
    (1002, 3): [(1001, 3), (1, None)],
    (0, 2001): [(None, 1001), (None, 1000)],
    (2002, 0): [(1001, None), (1000, None), (1, None)],
    (2500, 1200): [(1001, 1001), (1000, 199), (499, None)],
}
TWO_LISTS_SCHEMA = "id BIGINT, a ARRAY<STRUCT<n: BIGINT>>, b ARRAY<STRUCT<n: BIGINT>>"
ELEMENTS = [(n,) if n % 7 else None for n in range(2500)]
PARENTS = [
    (key, *(None if size is None else ELEMENTS[:size] for size in sizes))
    for key, sizes in enumerate(SPLIT_SIZES)
]


def test_lists_are_split_into_aligned_chunks_with_longer_first_chunk(spark):
    chunks = split_lists(make_df(spark, PARENTS, TWO_LISTS_SCHEMA))
    assert to_multiset(
        chunks.selectExpr("id", "chunk_no", "array_size(a)", "array_size(b)")
    ) == to_multiset(
        (key, chunk_no, *sizes)
        for key, expected in enumerate(SPLIT_SIZES.values())
        for chunk_no, sizes in enumerate(expected)
    )


@pytest.mark.parametrize(
    "chunking", [Chunking(), Chunking(1), Chunking(7, strict=True)]
)
def test_split_and_reassemble_round_trip_in_any_row_order(spark, chunking):
    chunks = split_lists(make_df(spark, PARENTS, TWO_LISTS_SCHEMA), chunking=chunking)
    reassembled_df = reassemble_chunks(chunks.repartition(5, "chunk_no"), "id").drop(
        "chunk_count"
    )
    assert to_multiset(reassembled_df) == to_multiset(
        (key, a or None, b or None) for key, a, b in PARENTS
    )


def test_flatten_keeps_null_elements_and_optionally_childless_parents(spark):
    df = make_df(
        spark, [(1, ["x", None]), (2, []), (3, None)], "id BIGINT, tags ARRAY<STRING>"
    )
    children = [(1, 1, "x"), (1, 2, None)]
    childless = [(2, 0, None), (3, 0, None)]
    assert to_multiset(flatten(df, "tags")) == to_multiset(children)
    assert to_multiset(flatten(df, "tags", keep_childless=True)) == to_multiset(
        children + childless
    )


def test_only_struct_arrays_in_target_schema_are_split(spark):
    df = make_df(spark, PARENTS[-1:], TWO_LISTS_SCHEMA).selectExpr(
        "*", "a.n AS numbers"
    )
    assert project_and_split(df, "id BIGINT, numbers ARRAY<BIGINT>").count() == 1
    assert project_and_split(df, "id BIGINT, b ARRAY<STRUCT<m: STRING>>").count() == 2
