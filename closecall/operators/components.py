"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size rather than with its diameter, and the edge count
never exceeds that of the input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecall.operators.skew import join_summary
from closecall.session import materialize


def _run_star_contraction(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step on edges directed from ``node`` to a smaller ``parent``."""

    def get_min_parents(df: DataFrame) -> DataFrame:
        return df.groupBy("node").agg(F.min("parent").alias("least"))

    grandparents = get_min_parents(edges).withColumnRenamed("node", "parent")
    large_star_edges = join_summary(edges, grandparents, "parent", "left")
    large_star_edges = large_star_edges.select(
        "node", F.coalesce("least", "parent").alias("parent")
    )
    # Small-star step: connect each node and its other parents to its minimum parent.
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    with_min_parent = join_summary(
        large_star_edges, get_min_parents(large_star_edges), "node"
    )
    return with_min_parent.select(
        child.alias("node"), F.col("least").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node has exactly one parent and no children."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "member")
    )
    degrees = endpoints.groupBy("member").agg(
        F.count_if(F.col("side") == 0).alias("parents"), F.count("*").alias("links")
    )
    return degrees.where((F.col("parents") > 0) & (F.col("links") > 1)).isEmpty()


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, identified by its smallest node.

    Each component's smallest node is omitted from the result, as are isolated nodes.
    """
    endpoint_columns = undirected_edges.columns
    edges = undirected_edges.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("parent"),
    )
    edges = materialize(edges.where(F.col("node") != F.col("parent")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_run_star_contraction(edges))
    return edges.withColumnRenamed("parent", "component")
