"""Joins on a single 64-bit integer key. Null keys never match."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, IntegralType, VariantType

from rowloom.functions.sql import (
    fail_if,
    literal,
    join_quoted_names,
    quoted,
    require_distinct,
)
from rowloom.operators.aggregates import aggregate
from rowloom.operators.skew import select_heavy_keys, splittable_key_expr
from rowloom.session import get_shuffle_partitions, run_concurrently
from rowloom.sources.scratch import materialize

log = logging.getLogger(__name__)

PAIRS_PER_TASK = 1_000_000
# Maximum size of a key bitmap in 64-bit words, regardless of the number of keys.
_BITMAP_WORDS = 2**22


def require_integer(df: DataFrame, column: str) -> None:
    """Raise if a key or id column is missing or does not have an integer type."""
    if column not in df.columns:
        raise ValueError(f"there is no column {column}")
    data_type = df.schema[column].dataType
    if not isinstance(data_type, IntegralType):
        raise TypeError(f"{column} must be an integer, not {data_type.simpleString()}")


def filter_valid_keys(df: DataFrame, column: str, *, strict: bool = False) -> DataFrame:
    """Return the rows with a non-null integer in the join key ``column``.

    A variant column is validated per row and cast to bigint. With ``strict``, a value of any other
    type fails the job instead of being filtered out.
    """
    key = quoted(column)
    if column in df.columns and df.schema[column].dataType == VariantType():
        variant_type = f"schema_of_variant({key})"
        if strict:
            message = f"concat({literal(f'{column} is not a 64-bit integer: ')}, to_json({key}))"
            df = df.filter(
                fail_if(f"{variant_type} NOT IN ('BIGINT', 'VOID')", message)
            )
        df = df.withColumn(
            column, F.expr(f"if({variant_type} = 'BIGINT', bigint({key}), NULL)")
        )
    require_integer(df, column)
    return df.filter(f"{key} IS NOT NULL")


def _merged_column_exprs(
    left: DataFrame, right: DataFrame, shared_key: str | None
) -> list[str]:
    names = list(dict.fromkeys([*left.columns, *right.columns]))
    require_distinct(names)
    overlap = [
        name for name in left.columns if name in right.columns and name != shared_key
    ]
    if overlap:
        log.warning(
            "both sides of a join have %s; a present right value wins",
            ", ".join(overlap),
        )

    def column_expr(name: str) -> str:
        column = quoted(name)
        if name in overlap:
            return f"coalesce(r.{column}, l.{column}) AS {column}"
        return f"{'l' if name in left.columns else 'r'}.{column} AS {column}"

    return [column_expr(name) for name in names]


def inner_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    *,
    pairs_per_task: int | None = None,
) -> DataFrame:
    """Inner join two tables, preferring the non-null right value for overlapping columns.

    Spark chooses the join strategy and handles *input* skew, but cannot detect *output* skew from
    many-to-many keys. Set ``pairs_per_task`` for such joins: an extra pass counts rows per key,
    and keys whose output exceeds the threshold are salted across tasks.
    """
    require_integer(left, left_key)
    require_integer(right, right_key)
    columns = _merged_column_exprs(
        left, right, left_key if left_key == right_key else None
    )
    condition = f"l.{quoted(left_key)} = r.{quoted(right_key)}"

    def join_on(left: DataFrame, right: DataFrame, condition: str) -> DataFrame:
        return (
            left.alias("l")
            .join(right.alias("r"), F.expr(condition))
            .selectExpr(*columns)
        )

    grids = (
        _compute_salt_grids(left, right, left_key, right_key, pairs_per_task)
        if pairs_per_task
        else None
    )
    if grids is None:
        return join_on(left, right, condition)
    unsalted = (
        df.join(grids, F.expr(f"{quoted(key)} = _heavy_key"), "left_anti")
        for df, key in ((left, left_key), (right, right_key))
    )
    salted = (
        _salt_and_replicate(left, left_key, grids, own="_left", other="_right"),
        _salt_and_replicate(right, right_key, grids, own="_right", other="_left"),
    )
    same_shards = "l._left_shard = r._left_shard AND l._right_shard = r._right_shard"
    return join_on(*unsalted, condition).union(
        join_on(*salted, f"{condition} AND {same_shards}")
    )


def salted_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Run :func:`inner_join` with salting. Both inputs are rescanned, so materialize them first."""
    return inner_join(left, right, left_key, right_key, pairs_per_task=PAIRS_PER_TASK)


def count_rows_by_key(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Return ``key``, ``left_count`` and ``right_count`` for each non-null key in either table."""
    all_keys = left.selectExpr(f"{quoted(left_key)} AS key", "true AS is_left").union(
        right.selectExpr(quoted(right_key), "false")
    )
    count_exprs = (
        "count_if(is_left) AS left_count",
        "count_if(NOT is_left) AS right_count",
    )
    return aggregate(all_keys.filter("key IS NOT NULL"), ["key"], *count_exprs)


def _compute_salt_grids(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    pairs_per_task: int,
) -> DataFrame | None:
    """Return the left and right shard counts per skewed key, or ``None`` if no key is skewed.

    Shard counts proportional to the row counts minimize replication for a given number of tasks.
    """
    spark = left.sparkSession
    counts = count_rows_by_key(left, right, left_key, right_key)
    pair_counts = counts.selectExpr("*", "double(left_count) * right_count AS pairs")
    num_cells = (
        f"least(ceil(pairs / {pairs_per_task}), {get_shuffle_partitions(spark)})"
    )
    left_shards = (
        f"least(ceil(sqrt({num_cells} * left_count / right_count)), {num_cells})"
    )
    grids = (
        select_heavy_keys(pair_counts, "pairs", pairs_per_task)
        .selectExpr(
            "key AS _heavy_key",
            f"{left_shards} AS _left_shards",
            f"ceil({num_cells} / {left_shards}) AS _right_shards",
        )
        .toArrow()
    )
    return F.broadcast(spark.createDataFrame(grids)) if grids.num_rows else None


def _salt_and_replicate(
    df: DataFrame, key: str, grids: DataFrame, own: str, other: str
) -> DataFrame:
    """Salt each row into one shard of its own side and replicate it across the other's shards.

    Each matching pair of rows is then joined exactly once. The salt is stable across task retries
    but separates duplicate rows from different input splits. The partition count is explicit
    because Spark would otherwise coalesce the partitions based on their small input size.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    scalar_cols = (
        field.name
        for field in df.schema
        if isinstance(field.dataType, AtomicType) and field.dataType != VariantType()
    )
    return (
        df.selectExpr(
            "*",
            f"xxhash64(spark_partition_id(), {join_quoted_names(scalar_cols)}) AS _salt",
        )
        .join(grids, F.expr(f"{quoted(key)} = _heavy_key"))
        .selectExpr(
            "*",
            f"pmod(_salt, {own}_shards) AS {own}_shard",
            f"explode(sequence(0, {other}_shards - 1)) AS {other}_shard",
        )
        .repartition(num_partitions, quoted(key), "_left_shard", "_right_shard")
    )


def split_by_key_bitmap(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches without shuffling it.

    ``keys`` are hashed into a bounded-size bitmap, which is broadcast and probed during the scan.
    The false positive rate grows with the number of keys: about 4% at ten million keys.
    """
    key_exprs = (
        f"CAST({quoted(name)} AS {df.schema[name].dataType.simpleString()})"
        for name in keys.columns
    )
    key_hash = f"xxhash64({', '.join(key_exprs)})"
    word = f"pmod({key_hash} >> 6, {_BITMAP_WORDS})"
    bit = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = F.broadcast(
        aggregate(keys, [f"{word} AS _word"], f"bit_or({bit}) AS _bits")
    )
    is_set = F.expr(f"{word} = _word AND (_bits & {bit}) != 0")
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows that match ``keys``, plus the bitmap's false positives."""
    return split_by_key_bitmap(df, keys)[0]


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return exactly the rows that match ``keys``, using a bitmap prefilter and a semi join."""
    matched = prefilter_by_keys(df, keys).join(keys, keys.columns, "left_semi")
    return matched.selectExpr(*map(quoted, df.columns))


def join_aggregates(
    df: DataFrame, key: str, agg_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join to a table aggregated by the same ``key``, using a skew-tolerant join condition."""
    key_col = quoted(key)
    if isinstance(df.schema[key].dataType, IntegralType):
        condition = f"{key_col} = {splittable_key_expr('_fact_key')}"
    else:
        # For other key types, also joining on the hash lets Spark split skewed partitions.
        condition = (
            f"{key_col} = _fact_key AND xxhash64({key_col}) = xxhash64(_fact_key)"
        )
    agg_df = agg_df.withColumnRenamed(key, "_fact_key")
    return df.join(agg_df, F.expr(condition), how).drop("_fact_key")


def fetch_matching_rows(
    history_df: DataFrame, key: str, new_df: DataFrame, new_key: str
) -> DataFrame:
    """Scan a large table once and materialize the rows whose key appears in ``new_df``."""
    keys = new_df.selectExpr(f"{quoted(new_key)} AS {quoted(key)}").distinct()
    return materialize(filter_by_keys(history_df, keys), "partners")


def incremental_join(
    left: tuple[DataFrame, DataFrame],
    right: tuple[DataFrame, DataFrame],
    left_key: str,
    right_key: str,
) -> DataFrame:
    """Return the rows that new data adds to a join. Each side is an ``(old, new)`` tuple.

    Each old side is scanned once, and only its rows that match a new row are shuffled.
    """
    (old_left, new_left), (old_right, new_right) = left, right
    old_left, old_right = run_concurrently(
        new_left.sparkSession,
        lambda args: fetch_matching_rows(*args),
        [
            (old_left, left_key, new_right, right_key),
            (old_right, right_key, new_left, left_key),
        ],
    )
    deltas = run_concurrently(
        new_left.sparkSession,
        lambda sides: salted_join(*sides, left_key, right_key),
        [(new_left, old_right.unionByName(new_right)), (old_left, new_right)],
    )
    return deltas[0].unionByName(deltas[1])
