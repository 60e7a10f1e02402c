"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows, and even
a long chain converges in a number of iterations that is polylogarithmic in its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.operators.lookup import join_dimension
from candlehouse.runtime import checkpoint


def lowest_connected(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its connected component, given edges from `node` to a smaller `parent`.

    The minimum node itself has no output row.
    """
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("any(has_parent) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    min_parents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return (
        join_dimension(edges, min_parents, ["parent"], "node")
        .selectExpr("node", "coalesce(lowest, parent) AS parent")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    joined = join_dimension(edges, _get_min_parents(edges), ["node"], "parent")
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))
