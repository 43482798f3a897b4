"""Traverse graphs of unknown depth in a number of iterations that is logarithmic in the depth.

Each iteration is materialized to scratch storage to truncate lineage and tolerate executor loss.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowloom.functions.sql import join_quoted_names, quoted
from rowloom.operators.aggregates import MetricsObserver, aggregate
from rowloom.operators.joins import join_aggregates
from rowloom.sources.scratch import materialize

_HOPS_PER_PASS = 3


def filter_shared_values(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` value is shared by several nodes, adding the ``lowest`` id."""
    value = quoted(column)
    df = df.filter(f"{value} IS NOT NULL")
    id_ranges = aggregate(df, [value], "min(node) AS lowest", "max(node) AS highest")
    return join_aggregates(
        df, column, id_ranges.filter("lowest < highest").drop("highest")
    )


def build_edges_by_value(df: DataFrame) -> DataFrame:
    """Build ``(high, low)`` edges that connect all ``node`` ids with the same non-null ``value``.

    Each id links only to the smallest id with its value, so n ids give n - 1 edges, not all pairs.
    """
    shared_df = filter_shared_values(df, "value").filter("node != lowest")
    return shared_df.selectExpr("node AS high", "lowest AS low")


def _has_converged(edges: DataFrame) -> bool:
    """Check whether the edges form stars: a node with a smaller neighbour has no other one."""
    adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")
    nodes = aggregate(
        adjacency, ["node"], "min(neighbour) AS low", "max(neighbour) AS high"
    )
    return nodes.filter("low < node AND low < high").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge's low endpoint to its smallest lower neighbour, for a few hops."""
    min_neighbours = aggregate(edges, ["high"], "min(low) AS lowest").withColumnRenamed(
        "high", "low"
    )
    for _ in range(_HOPS_PER_PASS):
        joined_df = join_aggregates(edges, "low", min_neighbours, "left")
        edges = joined_df.selectExpr("high", "coalesce(lowest, low) AS low")
    return edges


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    min_neighbours = aggregate(edges, ["high"], "min(low) AS lowest")
    joined_df = join_aggregates(edges, "high", min_neighbours)
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``group_id``, its component's smallest id, omitting that smallest node.

    ``edges`` has the columns ``high`` and ``low``, with ``high > low``. This uses the alternating
    star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    expressed as aggregates and joins so that no task collects a whole neighbourhood.
    """
    edges = materialize(edges.distinct(), "links")
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges.selectExpr("high AS node", "low AS group_id")


def get_component_members(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``group_id`` and ``group_size`` for every node that has an edge."""
    members = connected_components(edges)
    sizes = aggregate(members, ["group_id"], "count(*) + 1 AS group_size")
    roots = sizes.selectExpr("group_id AS node", "group_id", "group_size")
    return join_aggregates(members, "group_id", sizes).unionByName(roots)


def _init_paths(nodes: DataFrame) -> DataFrame:
    """Start a path from each node that has a parent ``link``.

    An unresolved path stores its current ancestor in ``reached``; a resolved one has ``root``
    instead. Paths resolve on reaching a node without a parent, so later iterations skip such nodes.
    """
    at_root = "p.link IS NULL"
    return (
        nodes.filter("link IS NOT NULL")
        .alias("n")
        .join(nodes.alias("p"), F.expr("n.link = p.node"), "left")
        .selectExpr(
            "n.node",
            f"if({at_root}, NULL, p.node) AS reached",
            "if(p.node IS NULL, 0L, 1L) AS depth",
            f"if({at_root}, coalesce(p.own, n.own), NULL) AS root",
        )
    )


def _extend_paths(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each unresolved path by the known path from its ``reached`` node (pointer jumping)."""
    return (
        paths.alias("w")
        .join(known_paths.alias("k"), F.expr("w.reached = k.node"), "left")
        .selectExpr(
            "w.node",
            "k.reached",
            "w.depth + coalesce(k.depth, 0) AS depth",
            "coalesce(w.root, k.root) AS root",
        )
    )


def _resolve_paths(paths: DataFrame) -> DataFrame:
    """Resolve paths to their roots. Any path left unresolved leads into a cycle."""
    resolved, max_hops = [], 1
    while True:
        observer = MetricsObserver(
            paths, "count(reached) AS open", "max(nvl2(reached, 0, depth)) AS deepest"
        )
        paths = materialize(observer.rows, "walks")
        known_paths = reduce(DataFrame.union, resolved, paths)
        # All chains shorter than max_hops are resolved. Depths are contiguous, so a longer chain
        # exists only if one resolved at depth max_hops - 1. Otherwise only cycles remain.
        metrics = observer.read()
        if not metrics["open"] or metrics["deepest"] < max_hops - 1:
            return known_paths
        resolved.append(paths.filter("reached IS NULL"))
        paths = paths.filter("reached IS NOT NULL")
        for _ in range(_HOPS_PER_PASS):
            paths = _extend_paths(paths, known_paths)
        max_hops *= _HOPS_PER_PASS + 1


def find_chain_roots(
    df: DataFrame, key: str, parent_key: str, *root_columns: str
) -> DataFrame:
    """Find each row's root by following ``parent_key`` while it matches a row's unique ``key``.

    ``root`` is a struct of the root row's key and ``root_columns``, and ``depth`` is the number of
    hops to it. ``chain_end`` is ``origin``, ``dangling`` or ``loop``; for a loop, ``root`` and
    ``depth`` are null. Each iteration multiplies the distance covered, and only unresolved paths
    continue to the next.
    """
    node, parent = quoted(key), quoted(parent_key)
    payload = f"struct({join_quoted_names([key, *root_columns])}, {parent} IS NULL AS _is_origin)"
    nodes = df.selectExpr(f"{node} AS node", f"{parent} AS link", f"{payload} AS own")
    origins = nodes.filter("link IS NULL").selectExpr(
        "node", "0L AS depth", "own AS root"
    )
    paths = _resolve_paths(_init_paths(nodes)).drop("reached")
    return paths.union(origins).select(
        F.col("node").alias(key),
        F.col("root").dropFields("_is_origin").alias("root"),
        F.expr("nvl2(root, depth, NULL) AS depth"),
        F.expr(
            "nvl2(root, if(root._is_origin, 'origin', 'dangling'), 'loop') AS chain_end"
        ),
    )
