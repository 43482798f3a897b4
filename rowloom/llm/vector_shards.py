"""Search every shard of a vector index with every block of queries, and merge the best answers.

Shards and blocks have a bounded size and are dealt by a hash of the id, so neither side is
broadcast or collected, and copies of one vector spread evenly.

Odd input: a row takes no part if its id or vector is null, or a component is null or not finite.
Of several rows with one id, the smallest vector counts. Vectors only meet vectors of their own
length, and a query never finds its own id. With no queries or no candidates there are no rows.
"""

import io
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowloom.llm.steps import store
from rowloom.operators.aggregates import aggregate

# The size of a shard or block: 8192 vectors of 64 components.
BLOCK_COMPONENTS = 2**19
_LEAST_COMPONENTS_PER_ROW = 64

Shard = dict[str, np.ndarray]
Answers = tuple[np.ndarray, np.ndarray, np.ndarray]


def _usable(vectors: DataFrame, label: str) -> DataFrame:
    finite = "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    rows = vectors.filter(f"vec_id IS NOT NULL AND {finite}")
    single = aggregate(
        rows, ["bigint(vec_id) AS vec_id"], "min(embedding) AS embedding"
    )
    return store(single.selectExpr("*", "size(embedding) AS dims"), label)


def _by_dims(counts: dict[int, int]) -> Column:
    entries = ", ".join(f"{dims}, {count}" for dims, count in counts.items())
    return F.expr(f"try_element_at(CAST(map({entries}) AS MAP<INT, BIGINT>), dims)")


def _block_count(vectors: DataFrame, components: int) -> Column:
    """Into how many blocks the vectors of a row's length are dealt."""
    sizes = vectors.groupBy("dims").count().collect()
    return _by_dims(
        {
            d: math.ceil(rows * max(d, _LEAST_COMPONENTS_PER_ROW) / components)
            for d, rows in sizes
        }
    )


def _as_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors in id order, so that a retried task computes the same."""
    rows = rows.sort_by("vec_id")
    components = pc.list_flatten(rows["embedding"]).to_numpy()
    return rows["vec_id"].to_numpy(), components.reshape(
        len(rows), rows["dims"][0].as_py()
    )


def build_shards(
    vectors: DataFrame,
    build: Callable[[np.ndarray, np.ndarray], Shard],
    components: int,
) -> DataFrame:
    """A stored index with one row per shard, holding the arrays of ``build(ids, vectors)``."""

    def build_shard(key: tuple, rows: pa.Table) -> pa.Table:
        arrays = io.BytesIO()
        np.savez(arrays, **build(*_as_matrix(rows)))
        return pa.table(
            {"dims": [key[0]], "shard": [key[1]], "arrays": [arrays.getvalue()]}
        )

    rows = _usable(vectors, "vectors")
    dealt = rows.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), _block_count(rows, components))
    )
    schema = "dims INT, shard BIGINT, arrays BINARY"
    return store(
        dealt.groupBy("dims", "shard").applyInArrow(build_shard, schema), "index"
    )


def search_shards(
    index: DataFrame,
    queries: DataFrame,
    search: Callable[[Shard, np.ndarray, np.ndarray], Answers],
    score_type: str,
    components: int,
) -> DataFrame:
    """``query_id``, ``vec_id`` and ``score`` from ``search(shard, ids, vectors)`` on all shards."""

    def search_block(shards: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(shards) and len(block)):
            return pa.table({})
        shard = dict(np.load(io.BytesIO(shards["arrays"][0].as_py())))
        return pa.table(
            list(search(shard, *_as_matrix(block))), ["query_id", "vec_id", "score"]
        )

    def each_of(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), count - 1))

    queries = _usable(queries, "queries")
    blocks = _block_count(queries, components)
    shards = _by_dims(dict(aggregate(index, ["dims"], "max(shard) + 1").collect()))
    asking = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks))
    tile = ["dims", "shard", "block"]
    return (
        index.withColumn("block", each_of(blocks))
        .groupBy(tile)
        .cogroup(asking.withColumn("shard", each_of(shards)).groupBy(tile))
        .applyInArrow(
            search_block, f"query_id BIGINT, vec_id BIGINT, score {score_type}"
        )
    )


def best_answers(answers: DataFrame, k: int, order: Column) -> DataFrame:
    """Each query's first ``k`` answers with their ``rank``, ties going to the smaller id."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    ranked = answers.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)
