"""Distributed connected components, implemented with joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.operators.joins import salted_join
from tickertone.session import materialize, release_materialized


def connected_components(edges: DataFrame, max_steps: int = 100) -> DataFrame:
    """Return an edge from each non-root node to its root, the smallest node in its component.

    Input edges must satisfy ``node`` > ``other``. Uses the large-star/small-star algorithm of Kiveris et al. (2014),
    whose iteration count is logarithmic in the length of a chain. No task holds a node's entire neighbourhood.
    """
    edges = materialize(edges.select("node", "other").hint("rebalance"))
    for _ in range(max_steps):
        if _is_star_forest(edges):
            return edges
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        release_materialized(previous_edges)
    raise RuntimeError(f"the components have not settled after {max_steps} steps")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    parents = edges.groupBy("node").agg(F.min("other")).toDF("other", "parent")
    edges_with_parent = salted_join(
        edges, parents, ["other"], spread_by="node", how="left"
    )
    return edges_with_parent.select(
        "node", F.coalesce("parent", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    parents = edges.groupBy("node").agg(F.min("other").alias("parent"))
    edges_with_parent = salted_join(edges, parents, ["node"], spread_by="other")
    return edges_with_parent.selectExpr(
        "IF(other = parent, node, other) AS node", "parent AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf with a single outgoing edge or a root with only incoming edges."""
    endpoints = edges.selectExpr("stack(2, node, true, other, false) AS (node, points)")
    node_stats = endpoints.groupBy("node").agg(
        F.bool_or("points").alias("points"), F.count("*").alias("edges")
    )
    return node_stats.filter(F.col("points") & (F.col("edges") > 1)).isEmpty()
