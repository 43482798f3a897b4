import json

from rowloom.operators.changes import diff_snapshots
from tests.support import to_multiset, make_df

LINES = [
    '{"id":1,"ID":"a","n":1,"v":"x","o":{}}',
    '{"id":2,"n":1.5,"v":7}',
    '[{"id":3,"v":true}]',
    "",
]


def test_snapshot_diff_distinguishes_null_values_from_missing_rows(spark):
    old_df = make_df(
        spark,
        [(1, None, 1), (2, "a", 1), (3, None, None)],
        "id BIGINT, v STRING, n INT",
    )
    new_df = make_df(
        spark,
        [(1, None, 1), (2, None, 1), (4, None, None)],
        "id BIGINT, v STRING, n INT",
    )
    diff_df = diff_snapshots(old_df, new_df, "id", ["v", "n"]).drop("old", "new")
    assert to_multiset(diff_df) == to_multiset(
        [(2, "updated", "v"), (3, "deleted", None), (4, "inserted", None)]
    )
