"""Utilities for detecting and handling skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowloom.functions.sql import quoted
from rowloom.operators.aggregates import MetricsObserver, aggregate
from rowloom.session import get_shuffle_partitions
from rowloom.sources.scratch import materialize

# Up to this many rows per key, a single-task sort is faster than a distributed sort.
HOT_KEY_ROWS = 50_000


def select_heavy_keys(
    counts_df: DataFrame, weight_col: str, threshold: int
) -> DataFrame:
    """Return the top rows of a per-key table whose ``weight_col`` exceeds ``threshold``.

    The result is limited to the number of shuffle partitions, so it is safe to collect or broadcast.
    A key excluded by that limit is no larger than an average partition and needs no skew handling.
    """
    heavy_keys_df = counts_df.filter(f"{weight_col} > {threshold}")
    return heavy_keys_df.orderBy(F.desc(weight_col)).limit(
        get_shuffle_partitions(counts_df.sparkSession)
    )


def find_hot_keys(
    tables: Sequence[tuple[DataFrame, str]], min_rows: int
) -> dict[int | None, int]:
    """Return the row count of each hot key across the given ``(table, key column)`` pairs.

    A key is hot if its row count exceeds both ``min_rows`` and half the average partition size.
    """
    key_dfs = (df.selectExpr(f"bigint({quoted(key)}) AS key") for df, key in tables)
    counts_df = aggregate(
        reduce(DataFrame.union, key_dfs), ["key"], "count(*) AS weight"
    )
    observer = MetricsObserver(counts_df, "sum(weight) AS total")
    heavy_key_counts = dict(
        select_heavy_keys(observer.rows, "weight", min_rows).collect()
    )
    if not heavy_key_counts:
        return heavy_key_counts
    half_partition_rows = (
        observer.read()["total"] / get_shuffle_partitions(counts_df.sparkSession) / 2
    )
    return {
        key: count
        for key, count in heavy_key_counts.items()
        if count > half_partition_rows
    }


def splittable_key_expr(key: str) -> str:
    """Wrap an integer key in a no-op for an aggregation just before or after a join on that key.

    Adaptive query execution splits a skewed join partition only if no other operator shares the
    join's shuffles. The no-op stops Spark from using one shuffle for both the join and aggregation.
    """
    return f"({key} | 0)"


def add_position_by_window(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a zero-based ``_position`` within each group, for groups small enough to sort in one task.

    The result is partitioned by the first group column, so downstream operations on that key can
    reuse the partitioning.
    """
    window_spec = f"PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(order_by)}"
    position_expr = f"row_number() OVER ({window_spec}) - 1L AS _position"
    return df.repartition(group_cols[0]).selectExpr("*", position_expr)


def sort_into_runs(
    df: DataFrame, order_by: Sequence[str], num_partitions: int
) -> DataFrame:
    """Range-partition and sort rows, adding the ``_run`` and ``_serial`` columns.

    ``_run`` is the partition ID and ``_serial`` increases consecutively within each partition.
    The result is materialized because Spark resamples range bounds every time it evaluates a plan.
    """
    # Break ties by input partition ID so that even identical rows can be split across partitions.
    sort_key = [*map(F.expr, order_by), F.col("_origin")]
    return materialize(
        df.selectExpr("*", "spark_partition_id() AS _origin")
        .repartitionByRange(num_partitions, *sort_key)
        .sortWithinPartitions(*sort_key)
        .selectExpr(
            "* EXCEPT (_origin)",
            "spark_partition_id() AS _run",
            "monotonically_increasing_id() AS _serial",
        ),
        "ranged",
    )


def add_position_by_range(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    """Add a zero-based ``_position`` within each group, for a small number of groups of any size.

    Range partitioning splits each group into sorted runs. A row's position is its offset within
    its run plus the total length of the group's preceding runs.
    """
    sorted_df = sort_into_runs(df, [*group_cols, *order_by], num_partitions)
    runs_df = aggregate(
        sorted_df,
        [*group_cols, "_run"],
        "count(*) AS _length",
        "min(_serial) AS _first",
    )
    preceding_rows_expr = f"sum(_length) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY _run) - _length"
    # Safe to broadcast: runs end only at group or partition boundaries, so runs < groups + partitions.
    offsets_df = F.broadcast(
        runs_df.selectExpr(
            *group_cols, "_run", f"{preceding_rows_expr} - _first AS _shift"
        )
    )
    return sorted_df.join(offsets_df, [*group_cols, "_run"]).selectExpr(
        "* EXCEPT (_run, _serial, _shift)", "_serial + _shift AS _position"
    )
