"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.frames import with_group_aggregates
from parcelwise.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Roots themselves have no row. The number of iterations is logarithmic in the component size, and
    each iteration is materialized in the shared checkpoint directory.
    """
    src_col, dst_col = edge_list.columns
    oriented_edges = edge_list.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges = materialize(oriented_edges.filter("node != root"), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    violation_flags = edges_by_node.agg(
        F.expr("count(*) > 1 AND bool_or(neighbour < node)").alias("tangled")
    )
    return violation_flags.filter("tangled").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_group_aggregates(
        _symmetrize_edges(edges), "node", F.min("neighbour").alias("smallest")
    )
    return edges_with_min.filter("neighbour > node").selectExpr(
        "neighbour AS node", "least(node, smallest) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    edges_with_min = with_group_aggregates(
        edges, "node", F.min("root").alias("smallest")
    )
    return edges_with_min.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()
