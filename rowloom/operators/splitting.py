"""Flatten array columns, split them into chunks across rows, and reassemble the chunks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from rowloom.functions.lists import Chunking, collect_in_order
from rowloom.functions.schemas import Schema
from rowloom.functions.sql import quoted, require_distinct
from rowloom.operators.aggregates import aggregate
from rowloom.operators.conform import conform_to_schema


def get_struct_array_columns(df: DataFrame) -> list[str]:
    """Return the names of all array-of-struct columns."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, ArrayType)
        and isinstance(field.dataType.elementType, StructType)
    ]


def _other_columns(df: DataFrame, excluded_cols: Sequence[str]) -> list[str]:
    return [quoted(name) for name in df.columns if name not in excluded_cols]


def flatten(
    df: DataFrame, array_col: str, *, keep_childless: bool = False
) -> DataFrame:
    """Explode an array into rows with a one-based ``pos``, expanding struct fields into columns.

    With ``keep_childless``, a null or empty array yields one row with null child values at ``pos`` 0.
    """
    parent_cols = _other_columns(df, [array_col])
    explode_fn = "posexplode_outer" if keep_childless else "posexplode"
    child_expr = (
        "_child.*"
        if array_col in get_struct_array_columns(df)
        else f"_child AS {quoted(array_col)}"
    )
    return df.selectExpr(
        *parent_cols, f"{explode_fn}({quoted(array_col)}) AS (_index, _child)"
    ).selectExpr(*parent_cols, "coalesce(_index + 1L, 0) AS pos", child_expr)


def split_lists(
    df: DataFrame,
    array_cols: Sequence[str] | None = None,
    chunking: Chunking = Chunking(),
) -> DataFrame:
    """Split arrays into one row per chunk, numbered by ``chunk_no``, repeating the parent columns.

    All ``array_cols`` (by default, every array-of-struct column) are sliced at the same offsets, so
    the longest determines the row count. An array with no elements in a chunk is null. Every parent
    has chunk 0.
    """
    array_cols = get_struct_array_columns(df) if array_cols is None else array_cols
    require_distinct([*df.columns, "chunk_no"])
    max_size_expr = f"array_max(array({', '.join(['0', *(f'size({quoted(name)})' for name in array_cols)])}))"
    last_chunk_expr = chunking.chunk_of(f"{max_size_expr} - 1")
    return df.selectExpr(
        "*", f"explode(sequence(0L, {last_chunk_expr})) AS chunk_no"
    ).selectExpr(
        *_other_columns(df, array_cols),
        "chunk_no",
        *(
            f"{chunking.slice_of(name, 'chunk_no')} AS {name}"
            for name in map(quoted, array_cols)
        ),
    )


def project_and_split(
    df: DataFrame, schema: Schema, chunking: Chunking = Chunking()
) -> DataFrame:
    """Conform a table and its nested fields to ``schema``, then chunk its array-of-struct columns."""
    conformed_df = conform_to_schema(df, schema)
    return (
        split_lists(conformed_df, chunking=chunking)
        if get_struct_array_columns(conformed_df)
        else conformed_df
    )


def reassemble_chunks(
    chunks_df: DataFrame, key: str, array_cols: Sequence[str] | None = None
) -> DataFrame:
    """Undo :func:`split_lists` for parents with a unique ``key``, adding a ``chunk_count`` column.

    Each reassembled array must fit in one row. For larger arrays, :func:`flatten` the chunks instead.
    """
    array_cols = (
        get_struct_array_columns(chunks_df) if array_cols is None else array_cols
    )
    parent_cols = _other_columns(chunks_df, [key, "chunk_no", *array_cols])
    return aggregate(
        chunks_df,
        [quoted(key)],
        *(f"any_value({name}) AS {name}" for name in parent_cols),
        "count(*) AS chunk_count",
        *(
            f"flatten({collect_in_order(name, 'chunk_no', f'{name} IS NOT NULL')}) AS {name}"
            for name in map(quoted, array_cols)
        ),
    )
