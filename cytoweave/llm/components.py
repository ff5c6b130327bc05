"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytoweave.runtime import attach, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. `edges` has two integer columns.

    Roots have no row of their own. Edges are directed from the larger node to the smaller. In each iteration, a node's
    minimum edge is redirected to its target's minimum neighbour (pointer jumping), and its other edges are rewired to
    connect the minimum neighbours of both endpoints. This halves path lengths, never increases the number of edges and
    converges when every component is a star.
    """
    edges = _canonicalize_edges(edges.toDF("node", "root"))
    while True:
        endpoints = edges.selectExpr(
            "inline(array(struct(node, root), struct(root AS node, NULL AS root)))"
        )
        node_stats = endpoints.groupBy("node").agg(
            F.min("root").alias("least"), F.count("*").alias("n_links")
        )
        internal_nodes = materialize(
            node_stats.filter("least IS NOT NULL AND n_links > 1").select(
                "node", "least"
            )
        )
        if internal_nodes.isEmpty():
            return edges
        joined = attach(
            attach(edges, internal_nodes, ["node"], "left"),
            internal_nodes.toDF("root", "next"),
            ["root"],
            "left",
        )
        new_source = F.when(F.col("least") != F.col("root"), F.col("least")).otherwise(
            F.col("node")
        )
        edges = _canonicalize_edges(
            joined.select(
                new_source.alias("node"), F.coalesce("next", "root").alias("root")
            )
        )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.filter("node != root").selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    return materialize(oriented.distinct())
