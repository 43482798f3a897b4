"""Helpers for building small DataFrames and comparing results regardless of row order."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from rowloom.functions.schemas import as_struct
from rowloom.register import TABLE_SCHEMAS
from rowloom.sources.targets import Target

# Force small inputs to use the same physical plans as large ones.
FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
SKEW_JOIN_SETTINGS = FORCE_SHUFFLE_SETTINGS | {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


class Crash(Exception):
    pass


class CrashingTarget(Target):
    """Simulate a crash after data is written: just before the commit, or just after if ``late``."""

    def __init__(self, target: Target, late: bool = False):
        super().__init__(target.spark, target.path)
        self._late = late

    def _commit(self, *args, **kwargs):
        if self._late:
            super()._commit(*args, **kwargs)
        raise Crash


def make_arrow_table(rows, schema) -> pa.Table:
    arrow_schema = to_arrow_schema(as_struct(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), as_struct(schema))


def make_lines_df(spark, lines) -> DataFrame:
    return make_df(spark, enumerate(lines), "line_id BIGINT, line STRING")


def _to_hashable(value):
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or iterable of rows to a multiset for order-independent comparison."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def get_final_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def largest_shuffle(rows: DataFrame) -> int:
    """Execute the DataFrame and return the maximum number of records written by a single shuffle."""
    rows.collect()
    plans = [rows._jdf.queryExecution().executedPlan().executedPlan()]
    record_counts = [0]
    while plans:
        plan = plans.pop()
        if plan.nodeName().endswith("QueryStage"):
            plans.append(plan.plan())
        elif plan.nodeName() == "Exchange":
            record_counts.append(plan.metrics().apply("shuffleRecordsWritten").value())
        plans += [
            plan.children().apply(index) for index in range(plan.children().size())
        ]
    return max(record_counts)


def max_partition_share(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = to_multiset(rows.selectExpr("spark_partition_id()"))
    return max(partition_sizes.values()) / partition_sizes.total()


def run_sql(register_dir: Path, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in a register directory."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(register_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def _normalize_table(table: pa.Table) -> tuple[list, list[tuple]]:
    types, columns = [], []
    for name, column in zip(table.column_names, table.columns):
        is_timestamp = pa.types.is_timestamp(column.type)
        types.append((name, "timestamp" if is_timestamp else str(column.type)))
        values = (column.cast(pa.int64()) if is_timestamp else column).to_pylist()
        columns.append(["NaN" if value != value else value for value in values])

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    return types, sorted(zip(*columns), key=sort_key)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names and types match in order, and that rows match in any order."""
    actual_types, actual_rows = _normalize_table(actual.toArrow())
    expected_types, expected_rows = _normalize_table(expected)
    assert actual_types == expected_types, f"{actual_types} != {expected_types}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"[:1000]
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )
