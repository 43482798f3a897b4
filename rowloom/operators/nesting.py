"""Build lists of child records from child tables.

Children are numbered first and collected per chunk, so no list exceeds the chunk size. An initial
pass detects hot parent keys, whose children are sorted and collected across multiple tasks. All
other keys need only a single shuffle.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowloom.functions.lists import Chunking, collect_in_order, length_or_zero
from rowloom.functions.sql import join_quoted_names, quoted, require_distinct
from rowloom.operators.aggregates import aggregate
from rowloom.operators.joins import filter_valid_keys, require_integer
from rowloom.operators.skew import (
    HOT_KEY_ROWS,
    find_hot_keys,
    add_position_by_range,
    add_position_by_window,
    splittable_key_expr,
)
from rowloom.session import get_shuffle_partitions
from rowloom.sources.scratch import materialize


@dataclass(frozen=True)
class ChildTable:
    """A child table to nest as the list column ``name``.

    ``key`` is the foreign key to the parent, and all other columns become child struct fields.
    Children are sorted by ``order`` (ascending, nulls first), with the remaining columns as
    tiebreakers so that the result is deterministic.
    """

    name: str
    rows: DataFrame
    key: str
    order: Sequence[str] = ()

    @property
    def fields(self) -> list[str]:
        """The child struct's fields: all columns except the key."""
        return [column for column in self.rows.columns if column != self.key]

    @property
    def full_order(self) -> list[str]:
        """The full sort key: ``order`` followed by the remaining fields."""
        return list(dict.fromkeys([*self.order, *self.fields]))


@dataclass(frozen=True)
class _SkewBranch:
    """The numbered child rows for either the hot keys or the remaining keys."""

    children: DataFrame
    condition: str
    is_hot: bool

    def parents_among(self, parents: DataFrame) -> DataFrame:
        """Filter to this branch's parents. Materialize hot ones so Spark sees their small size."""
        filtered = parents.filter(self.condition)
        return materialize(filtered, "hot-parents") if self.is_hot else filtered


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _union_children(child_tables: Sequence[ChildTable]) -> DataFrame:
    """Union the child tables into ``_key``, ``_list`` (the table index) and ``_child<index>``."""
    return _union_by_name(
        filter_valid_keys(table.rows, table.key).selectExpr(
            f"bigint({quoted(table.key)}) AS _key",
            f"{index} AS _list",
            f"struct({join_quoted_names(table.fields)}) AS _child{index}",
        )
        for index, table in enumerate(child_tables)
    )


def _build_skew_branches(
    child_tables: Sequence[ChildTable], hot_rows: int, *parents: tuple[DataFrame, str]
) -> list[_SkewBranch]:
    """Number the children of each key, handling hot keys in a separate branch.

    Rows of ``parents``, given as ``(table, key)`` tuples, also count toward the hot key threshold.
    """
    children = _union_children(child_tables)
    group_cols = ["_key", "_list"]
    order_cols = [
        f"_child{index}.{quoted(field)}"
        for index, table in enumerate(child_tables)
        for field in table.full_order
    ]
    hot_keys = find_hot_keys([(children, "_key"), *parents], hot_rows)
    if not hot_keys:
        return [
            _SkewBranch(
                add_position_by_window(children, group_cols, order_cols),
                "true",
                is_hot=False,
            )
        ]
    key_literals = ", ".join(f"{key}L" for key in hot_keys if key is not None) or "NULL"
    is_hot = f"coalesce(_key IN ({key_literals}), _key IS NULL)"
    is_regular = f"NOT {is_hot}"
    num_partitions = min(
        sum(hot_keys.values()) // hot_rows + 1,
        get_shuffle_partitions(children.sparkSession),
    )
    regular_df = add_position_by_window(
        children.filter(is_regular), group_cols, order_cols
    )
    hot_df = add_position_by_range(
        children.filter(is_hot), group_cols, order_cols, num_partitions
    )
    return [
        _SkewBranch(regular_df, is_regular, is_hot=False),
        _SkewBranch(hot_df, is_hot, is_hot=True),
    ]


def _collect_chunks(
    numbered: DataFrame, child_tables: Sequence[ChildTable], chunking: Chunking
) -> DataFrame:
    return aggregate(
        numbered,
        ["_key", f"{chunking.chunk_of('_position')} AS chunk_no"],
        *(
            f"{collect_in_order(f'_child{index}', '_position', f'_list = {index}')} "
            f"AS {quoted(table.name)}"
            for index, table in enumerate(child_tables)
        ),
    )


def cogroup(
    key: str,
    child_tables: Sequence[ChildTable],
    chunking: Chunking = Chunking(),
    *,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Group the rows of all tables by non-null key, without the fan-out of a join.

    The columns are ``key``, ``chunk_no`` and one list per table, which is null if empty. A group
    that exceeds the chunk size spans multiple rows.
    """
    require_distinct([key, "chunk_no", *(table.name for table in child_tables)])
    groups = (
        _collect_chunks(branch.children, child_tables, chunking)
        for branch in _build_skew_branches(child_tables, hot_rows)
    )
    return _union_by_name(groups).withColumnRenamed("_key", key)


def nest(
    parents: DataFrame,
    key: str,
    child_tables: Sequence[ChildTable],
    chunking: Chunking = Chunking(),
    *,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Nest child tables under each parent row, repeating the parent once per ``chunk_no``.

    Every parent has chunk 0, and a list with no elements in a chunk is null. Orphaned children
    are dropped.
    """
    require_integer(parents, key)
    list_cols = [table.name for table in child_tables]
    require_distinct([*parents.columns, "chunk_no", *list_cols])
    keyed = parents.selectExpr("*", f"bigint({quoted(key)}) AS _key")
    parts = []
    for branch in _build_skew_branches(child_tables, hot_rows, (parents, key)):
        branch_parents = branch.parents_among(keyed)
        chunks = _collect_chunks(branch.children, child_tables, chunking)
        if branch.is_hot:
            # A left join could neither broadcast these parents nor split their chunks, so use an
            # inner join plus an anti join. This broadcasts one row per hot key and child table.
            has_children = F.broadcast(
                branch.children.filter("_position = 0").select("_key")
            )
            parts += [
                branch_parents.join(chunks, "_key"),
                branch_parents.join(has_children, "_key", "left_anti"),
            ]
        else:
            parts.append(branch_parents.join(chunks, "_key", "left"))
    return _union_by_name(parts).selectExpr(
        *map(quoted, parents.columns),
        "coalesce(chunk_no, 0) AS chunk_no",
        *map(quoted, list_cols),
    )


def nest_unchunked(parents: DataFrame, key: str, children: ChildTable) -> DataFrame:
    """Nest all children of each parent as a single list, or null if there are none.

    The entire list must fit in one row, so prefer :func:`nest` unless unchunked lists are required.
    """
    require_integer(parents, key)
    require_distinct([*parents.columns, children.name])
    sorted_list = (
        f"sort_array(collect_list(struct({join_quoted_names(children.full_order)})))"
    )
    field_exprs = ", ".join(
        f"c.{field} AS {field}" for field in map(quoted, children.fields)
    )
    child_lists = aggregate(
        filter_valid_keys(children.rows, children.key),
        [f"{quoted(children.key)} AS _key"],
        f"transform({sorted_list}, c -> struct({field_exprs})) AS {quoted(children.name)}",
    )
    return parents.join(child_lists, F.expr(f"{quoted(key)} = _key"), "left").drop(
        "_key"
    )


def extend_chunks(
    existing: DataFrame,
    children: ChildTable,
    chunking: Chunking = Chunking(),
    *,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Append children to the existing lists and return only the new or updated chunks.

    ``existing`` has the output schema of :func:`cogroup` and only needs to cover the new children's
    parents. A parent's last chunk is filled before a new one starts. A full chunk may be passed
    with null in place of its children.
    """
    key = quoted(children.key)
    list_col = quoted(children.name)
    start = chunking.start_of("chunk_no")
    limit = chunking.start_of("(chunk_no + 1)")
    end = f"{start} + {length_or_zero(list_col)}"
    # A full chunk never changes, so shuffle only its end offset and not its children.
    limits = existing.selectExpr(key, f"{limit} AS _limit")
    partial_chunks = existing.filter(f"{list_col} IS NOT NULL AND {end} < {limit}")
    partial_chunks = partial_chunks.selectExpr(
        key, f"{end} AS _end", f"{list_col} AS _tail"
    )
    tails = aggregate(
        _union_by_name([limits, partial_chunks]),
        [f"{splittable_key_expr(key)} AS _key"],
        "coalesce(max(_end), max(_limit)) AS _filled",
        "any_value(_tail, true) AS _tail",
    )
    chunk_expr = chunking.chunk_of("coalesce(_filled, 0) + _position")
    parts = (
        aggregate(
            branch.children.join(
                branch.parents_among(tails), "_key", "left"
            ).selectExpr(
                "* EXCEPT (_tail)",
                f"{chunk_expr} AS chunk_no",
                "if(_position = 0, _tail, NULL) AS _tail",
            ),
            ["_key", "chunk_no"],
            "any_value(_tail, true) AS _old",
            f"{collect_in_order('_child0', '_position')} AS _new",
        )
        for branch in _build_skew_branches([children], hot_rows)
    )
    return _union_by_name(parts).selectExpr(
        f"_key AS {key}",
        "chunk_no",
        f"coalesce(concat(_old, _new), _new) AS {list_col}",
    )
