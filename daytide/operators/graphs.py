"""Exact graph algorithms using iterative joins. Each iteration is persisted, so executor loss costs only one."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.session import materialize, save_table, new_work_folder

_MAX_BFS_LEVELS = 24
_MAX_BROADCAST_NODES = 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for the undirected edges in ``links``. A component's ID is its minimum node.

    Uses the alternating large-star and small-star algorithm (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). Each iteration roughly halves path lengths, the edge
    count never grows, and no node's adjacency list is ever collected in one place.
    """
    a, b = links.columns
    links = links.filter(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")
    )
    save_step = _make_step_writer(links.sparkSession, "components")
    links = save_step(links.distinct())
    while not _is_star_forest(links):
        links = save_step(_small_star(_large_star(links)))
    roots = links.select("parent", "parent").distinct()
    return links.unionAll(roots).toDF("node", "component")


def _get_min_parents(links: DataFrame, join_key: str) -> DataFrame:
    return links.groupBy(F.col("child").alias(join_key)).agg(
        F.min("parent").alias("least")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's parent with that node's own minimum parent, if it has one."""
    joined = links.join(_get_min_parents(links, "parent"), "parent", "left")
    return joined.select("child", F.coalesce("least", "parent").alias("parent"))


def _small_star(links: DataFrame) -> DataFrame:
    """Keep each node's minimum parent and attach its other parents to that one."""
    new_child = F.when(F.col("parent") == F.col("least"), F.col("child")).otherwise(
        F.col("parent")
    )
    joined = links.join(_get_min_parents(links, "child"), "child")
    return joined.select(
        new_child.alias("child"), F.col("least").alias("parent")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = links.select(
        F.posexplode(F.array("parent", "child")).alias("is_child", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_child").alias("is_child")
    )
    return nodes.filter((F.col("is_child") == 1) & (F.col("degree") > 1)).isEmpty()


def find_shortest_paths(
    links: DataFrame, sources: DataFrame, max_bfs_levels: int = _MAX_BFS_LEVELS
) -> DataFrame:
    """Return ``node, hops, start`` for every node reachable from ``sources`` over the directed edges in ``links``.

    ``start`` is the nearest source, with ties going to the smallest. The search is breadth-first: each
    iteration joins only the frontier, which is broadcast while small to avoid reshuffling the edges.
    After ``max_bfs_levels`` levels, the search continues with shortcut edges (pointer jumping).
    """
    links = materialize(links.toDF("node", "target").distinct())
    sources = sources.toDF("node").distinct()
    visited = frontier = materialize(
        sources.select("node", F.lit(0).alias("hops"), F.col("node").alias("start"))
    )
    for _ in range(max_bfs_levels):
        if not (frontier_size := frontier.count()):
            return visited
        frontier = materialize(
            links.join(
                (
                    F.broadcast(frontier)
                    if frontier_size <= _MAX_BROADCAST_NODES
                    else frontier
                ),
                "node",
            )
            .groupBy(F.col("target").alias("node"))
            .agg((F.min("hops") + 1).alias("hops"), F.min("start").alias("start"))
            .join(visited.select("node"), "node", "left_anti")
        )
        visited = visited.unionAll(frontier)
    return _propagate_with_shortcuts(
        links.withColumn("length", F.lit(1)), visited, frontier
    )


def _propagate_with_shortcuts(
    links: DataFrame, labels: DataFrame, frontier: DataFrame
) -> DataFrame:
    """Relax distance labels until convergence, traversing a chain of n edges in about log n iterations.

    Relaxing the edges of updated nodes makes the result exact; shortcuts only speed up convergence. Only
    nodes with out-degree 1 get a shortcut, so their number stays bounded while their length doubles each iteration.
    """
    save_step = _make_step_writer(links.sparkSession, "reach")
    degrees = links.groupBy("node").agg(
        F.min("target").alias("target"), F.sum("length").alias("n")
    )
    shortcuts = one_hop = save_step(
        degrees.filter(F.col("n") == 1).select(
            "node", "target", F.lit(1).alias("length")
        )
    )
    max_chain_length = one_hop.count()

    def propagate(node_labels: DataFrame, edges: DataFrame) -> DataFrame:
        return node_labels.join(edges, "node").select(
            "target", F.col("hops") + F.col("length"), "start", F.lit(True)
        )

    while not frontier.isEmpty():
        candidates = propagate(frontier, links).unionAll(propagate(labels, shortcuts))
        merged = (
            labels.withColumn("is_new", F.lit(False))
            .unionAll(candidates)
            .groupBy("node")
        )
        best = save_step(
            merged.agg(F.min(F.struct("hops", "start", "is_new")).alias("best")).select(
                "node", "best.*"
            )
        )
        labels = best.drop("is_new")
        frontier = best.filter("is_new").drop("is_new")
        shortcut_pairs = shortcuts.join(
            shortcuts.toDF("target", "further", "more"), "target"
        )
        doubled = shortcut_pairs.selectExpr(
            "node", "further AS target", "length + more AS length"
        )
        doubled = save_step(doubled.filter(F.col("length") <= max_chain_length))
        shortcuts = one_hop if doubled.isEmpty() else doubled
    return labels


def _make_step_writer(
    spark: SparkSession, name: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that saves each iteration as a table, giving Spark accurate size statistics.

    A checkpoint would carry over the size estimate. Each self-join squares that estimate, until it
    has so many digits that query planning alone takes minutes.
    """
    folder = new_work_folder(spark, name)
    step_ids = count()
    return lambda df: save_table(df, f"{folder}/step-{next(step_ids)}")
