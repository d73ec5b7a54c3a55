"""Connected components for a graph of any size and shape, computed with iterative joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_set, count, explode, nvl, when

from lanewatch.llm.frames import salt, store
from lanewatch.sources.folders import create_scratch_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id, component`` for the nodes in ``edges`` (``id, other``).

    Each component is identified by its smallest node, which gets no row of its own.

    Each iteration hooks every node to its smallest neighbour (its parent) and reconnects its other
    smaller neighbours to that parent. Pointer jumping then redirects every edge to its target's
    parent, halving path lengths. This repeats until all components are stars. Only the latest
    iteration is kept in scratch space.
    """
    folder = None
    while True:
        previous_folder = folder
        folder = create_scratch_folder(edges.sparkSession, "links")
        hooked = store(_hook_to_min_neighbour(edges), folder)
        if previous_folder is not None:
            previous_folder.release()
        if _is_star_forest(hooked):
            return hooked.select("id", col("other").alias("component"))
        parents = hooked.filter("is_hook").selectExpr("id AS other", "other AS beyond")
        edges = hooked.join(parents, "other", "left").withColumn(
            "other", nvl("beyond", "other")
        )


def _hook_to_min_neighbour(edges: DataFrame) -> DataFrame:
    """Hook nodes to their smallest neighbour, salting to spread high-degree nodes across tasks."""

    def hook_within_salt(df: DataFrame, salt_col: Column) -> DataFrame:
        neighbours = df.groupBy("id", "is_hook", salt_col).agg(
            collect_set("other").alias("others")
        )
        with_min = neighbours.withColumn("least", array_min("others"))
        return with_min.withColumn("other", explode("others")).selectExpr(
            "if(other = least, id, other) AS id",
            "least AS other",
            "is_hook AND other = least AS is_hook",
        )

    directed_edges = edges.filter("id != other").selectExpr(
        "greatest(id, other) AS id", "least(id, other) AS other", "true AS is_hook"
    )
    partially_hooked = hook_within_salt(directed_edges, salt("other"))
    return hook_within_salt(
        partially_hooked, when(col("is_hook"), -1).otherwise(salt("other"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.selectExpr("stack(2, id, 1, other, 0) AS (node, downward)")
    degrees = endpoints.groupBy("node").agg(
        F.max("downward").alias("downward"), count("*").alias("n")
    )
    return degrees.filter("downward = 1 AND n > 1").count() == 0
