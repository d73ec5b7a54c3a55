"""Graph algorithms over many independent graphs, such as one per game.

Edges have the columns ``graph, source, target`` and are first counted per graph. Small graphs are
each processed in a single task; larger ones use iterative distributed joins.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, least, lit

from lanewatch.plans.reuse import IterationMaterializer, materialize

MAX_EDGES_PER_TASK_SETTING = "spark.lanewatch.maxEdgesPerTask"
DEFAULT_MAX_EDGES_PER_TASK = 1_000_000

_RANK_TOLERANCE = 1e-13


def max_edges_per_task(edges: DataFrame) -> int:
    """Return the maximum edge count for a graph to be processed in a single task."""
    return int(
        edges.sparkSession.conf.get(
            MAX_EDGES_PER_TASK_SETTING, str(DEFAULT_MAX_EDGES_PER_TASK)
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``graph, node, component`` for every node in ``edges``. Nodes are 64-bit integers.

    A component's ID is its smallest node. Edges are undirected and may be self-loops.
    """
    small_graphs, large_graphs = _split_by_size(
        edges.select("graph", "source", "target").distinct()
    )
    labels = small_graphs.groupBy("graph").applyInArrow(
        _label_components, "graph bigint, node bigint, component bigint"
    )
    return (
        labels
        if large_graphs is None
        else labels.unionByName(_contract_to_stars(large_graphs))
    )


def page_rank(edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return ``graph, node, rank`` for every node in ``edges``. Nodes are strings.

    A node distributes its rank over its outgoing edges in proportion to their ``weight``. Dangling
    nodes distribute theirs evenly over the whole graph. The ranks of each graph sum to 1.
    """
    small_graphs, large_graphs = _split_by_size(
        edges.select("graph", "source", "target", "weight")
    )
    ranks = small_graphs.groupBy("graph").applyInArrow(
        lambda graph: _rank_nodes(graph, damping),
        "graph bigint, node string, rank double",
    )
    return (
        ranks
        if large_graphs is None
        else ranks.unionByName(_rank_by_joins(large_graphs, damping))
    )


def index_nodes(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes, and each edge's source and target as indices into them."""
    endpoints = np.concatenate([edges["source"].to_numpy(), edges["target"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    return nodes, indices[: len(edges)], indices[len(edges) :]


def _split_by_size(edges: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split ``edges`` into graphs that fit in one task and oversized graphs (None if all fit)."""
    edges = materialize(edges.withColumn("graph", col("graph").cast("bigint")))
    oversized = (
        edges.groupBy("graph").count().filter(col("count") > max_edges_per_task(edges))
    )
    if oversized.isEmpty():
        return edges, None
    oversized = materialize(oversized)
    large_graphs = materialize(edges.join(oversized, "graph", "left_semi"))
    return edges.join(oversized, "graph", "left_anti"), large_graphs


def _distinct_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(
        "graph", explode(array("source", "target")).alias("node")
    ).distinct()


def _build_node_table(
    edges: pa.Table, nodes: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    return pa.table(
        {"graph": pa.repeat(edges["graph"][0], len(nodes)), "node": nodes, **columns}
    )


def _label_components(edges: pa.Table) -> pa.Table:
    """Run union-find, linking each root to its smallest adjacent root and compressing paths."""
    nodes, source, target = index_nodes(edges)
    root = np.arange(len(nodes))
    while (root[source] != root[target]).any():
        endpoint_roots = root[source], root[target]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root[root] != root).any():
            root = root[root]
    return _build_node_table(edges, nodes, component=nodes[root])


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Label components by contracting each one to a star centred on its smallest node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), so long chains take only a logarithmic number of iterations.
    """

    def with_min_neighbour(links: DataFrame) -> DataFrame:
        min_neighbours = links.groupBy("graph", "node").agg(
            F.min(least("node", "other")).alias("least")
        )
        return links.join(min_neighbours, ["graph", "node"])

    def symmetrize(links: DataFrame) -> DataFrame:
        return links.unionByName(
            links.selectExpr("graph", "other AS node", "node AS other")
        )

    def is_star_forest(links: DataFrame) -> bool:
        by_node = symmetrize(links).groupBy("graph", "node")
        is_leaf_or_centre = (count("*") == 1) | (F.min("other") > col("node"))
        return (
            by_node.agg(is_leaf_or_centre.alias("settled"))
            .filter("NOT settled")
            .isEmpty()
        )

    links = edges.filter("source != target").selectExpr(
        "graph", "greatest(source, target) AS node", "least(source, target) AS other"
    )
    materializer = IterationMaterializer()
    while not is_star_forest(links):
        large_star = (
            with_min_neighbour(symmetrize(links))
            .filter("other > node")
            .selectExpr("graph", "other AS node", "least AS other")
        )
        small_star = (
            with_min_neighbour(large_star)
            .selectExpr(
                "graph", "if(other = least, node, other) AS node", "least AS other"
            )
            .distinct()
        )
        links = materializer.store(small_star)
    return (
        _distinct_nodes(edges)
        .join(links, ["graph", "node"], "left")
        .selectExpr("graph", "node", "coalesce(other, node) AS component")
    )


def _rank_iterations(damping: float) -> int:
    """Return the iteration limit, given that each step scales the error by at most ``damping``."""
    return math.ceil(math.log(_RANK_TOLERANCE) / math.log(damping))


def _rank_nodes(edges: pa.Table, damping: float) -> pa.Table:
    nodes, source, target = index_nodes(edges)
    weight = edges["weight"].to_numpy()
    transition_weight = damping * weight / np.bincount(source, weight)[source]
    rank = np.full(len(nodes), 1 / len(nodes))
    for _ in range(_rank_iterations(damping)):
        contributions = np.bincount(
            target, rank[source] * transition_weight, len(nodes)
        )
        rank, previous_rank = (
            contributions + (1 - contributions.sum()) / len(nodes),
            rank,
        )
        if np.abs(rank - previous_rank).sum() < _RANK_TOLERANCE:
            break
    return _build_node_table(edges, nodes, rank=rank)


def _rank_by_joins(edges: DataFrame, damping: float) -> DataFrame:
    """Run the power iteration of :func:`_rank_nodes` with joins, materializing after each step."""
    out_weights = edges.groupBy("graph", "source").agg(
        F.sum("weight").alias("outgoing")
    )
    links = materialize(
        edges.join(out_weights, ["graph", "source"]).select(
            "graph",
            col("source").alias("node"),
            "target",
            (damping * col("weight") / col("outgoing")).alias("passed_on"),
        )
    )
    materializer = IterationMaterializer()
    ranks = materializer.store(_distinct_nodes(edges).withColumn("rank", lit(0.0)))
    for _ in range(_rank_iterations(damping) + 1):
        contributions = (
            links.join(ranks, ["graph", "node"])
            .selectExpr("graph", "target AS node", "rank * passed_on AS received")
            .unionByName(
                ranks.withColumn("received", lit(0.0)), allowMissingColumns=True
            )
            .groupBy("graph", "node")
            .agg(F.sum("received").alias("received"), F.max("rank").alias("before"))
        )
        base_rank = contributions.groupBy("graph").agg(
            ((1 - F.sum("received")) / count("*")).alias("rest")
        )
        updated_ranks = materializer.store(
            contributions.join(base_rank, "graph").selectExpr(
                "graph", "node", "received + rest AS rank", "before"
            )
        )
        ranks = updated_ranks.drop("before")
        residuals = updated_ranks.groupBy("graph").agg(
            expr("sum(abs(rank - before)) AS moved")
        )
        if residuals.filter(col("moved") >= _RANK_TOLERANCE).isEmpty():
            break
    return ranks
