"""Join key profiling, computed from per-key counts without running the join."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowloom.functions.sql import join_matching_labels, quoted
from rowloom.operators.aggregates import aggregate, partial_sketches
from rowloom.operators.joins import filter_valid_keys, count_rows_by_key


def compute_join_size(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Return one row with ``left_rows``, ``right_rows``, ``pairs`` and ``shared_keys``.

    Counts are exact and exclude null keys. A fixed-size sketch cannot bound the relative error
    when two large tables share few keys, and exact counting only reads the key columns and
    shuffles each key once per task.
    """
    return count_rows_by_key(left, right, left_key, right_key).selectExpr(
        "coalesce(sum(left_count), 0) AS left_rows",
        "coalesce(sum(right_count), 0) AS right_rows",
        "coalesce(sum(left_count * right_count), 0) AS pairs",
        "count_if(left_count > 0 AND right_count > 0) AS shared_keys",
    )


def find_top_fanout_keys(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, top_n: int
) -> DataFrame:
    """Return the top keys by ``pair_count``, with rank (``place``) and overall ``total_pairs``."""
    shared_keys = (
        count_rows_by_key(left, right, left_key, right_key)
        .selectExpr("*", "left_count * right_count AS pair_count")
        .filter("pair_count > 0")
    )
    return (
        shared_keys.orderBy(F.desc("pair_count"), "key")
        .limit(top_n)
        .selectExpr(
            "*", "bigint(row_number() OVER (ORDER BY pair_count DESC, key)) AS place"
        )
        .withColumn("total_pairs", shared_keys.selectExpr("sum(pair_count)").scalar())
    )


def find_duplicate_keys(
    df: DataFrame, key: str, columns: Sequence[str], line_id: str
) -> DataFrame:
    """Return duplicate keys with their record count, version count and differing columns."""
    quoted_cols = [quoted(column) for column in columns]
    versions = aggregate(
        filter_valid_keys(df, key),
        [quoted(key), *quoted_cols],
        "count(*) AS _copies",
        f"max({quoted(line_id)}) AS _last_line",
    )
    diff_conditions = {
        column: f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))"
        for column, name in zip(columns, quoted_cols)
    }
    return aggregate(
        versions,
        [quoted(key)],
        "sum(_copies) AS record_count",
        "count(*) AS version_count",
        f"{join_matching_labels(diff_conditions)} AS differing_fields",
        "max(_last_line) AS last_line_id",
    ).filter("record_count > 1")


def find_frequent_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Find all keys that account for at least ``min_share`` of the rows with a valid key.

    Keys below half that share are never returned. A frequent-items sketch finds the keys in one
    pass without shuffling them. It is sized to keep the error in ``row_estimate`` under
    ``min_share / 4`` of ``keyed_rows``, which is exact.
    """
    key_col = quoted(key)
    top_k = math.ceil(4 / min_share)
    max_tracked = math.ceil(20 / min_share)
    sketch = f"approx_top_k_accumulate({key_col}, {max_tracked}) AS sketch"
    # Group by a constant so that approx_top_k_combine never receives empty input, which it fails on.
    summary = aggregate(
        partial_sketches(filter_valid_keys(df, key), [], sketch, "count(*) AS seen"),
        ["'all' AS scope"],
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k}) AS top",
        "sum(seen) AS keyed_rows",
    )
    return summary.selectExpr(
        f"inline(top) AS ({key_col}, row_estimate)", "keyed_rows"
    ).filter(f"row_estimate >= {0.75 * min_share}D * keyed_rows")
