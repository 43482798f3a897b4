import pytest
from pyspark.sql import functions as F

from rowloom.operators import columns
from tests.support import to_multiset, make_df


@pytest.fixture
def table(spark):
    return columns.with_namespace(
        make_df(spark, [(1, ""), (0, None)], "id INT, `a.b` STRING"), "t"
    )


def test_set_column_adds_or_overwrites_prefixed_column(table):
    added_df = columns.set_column(table, "t", "n", F.lit(5))
    updated_df = columns.set_column(added_df, "t", "a.b", F.lit("x"))
    assert updated_df.columns == ["t_id", "t_a.b", "t_n"]
    assert to_multiset(updated_df) == to_multiset([(1, "x", 5), (0, "x", 5)])


def test_set_column_rejects_name_differing_only_in_case(table):
    with pytest.raises(ValueError):
        columns.set_column(table, "t", "ID", F.lit(5))


def test_remove_columns_matches_only_exact_prefixed_names(table):
    assert columns.remove_columns(table, "t_a.b", "id", "T_ID", "t_other").columns == [
        "t_id"
    ]


def test_replace_non_null_preserves_nulls_and_ignores_missing_columns(table):
    for name in ("t_a.b", "t_other"):
        table = columns.replace_non_null(table, name, F.lit("x"))
    assert to_multiset(table) == to_multiset([(1, "x"), (0, None)])


def test_unpivot_keeps_empty_and_zero_values_but_drops_nulls(table):
    unpivoted_df = columns.unpivot_entries(table, "t_id").drop(
        "double_value", "boolean_value", "timestamp_value"
    )
    assert to_multiset(unpivoted_df) == to_multiset(
        [(1, "t_id", 1, None), (1, "t_a.b", None, ""), (0, "t_id", 0, None)]
    )
