"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in path length, and no step increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.joins import salted_join
from reviewlake.session import checkpoint, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in edges ``(a, b)`` to its ``root``, the smallest node in its component.

    Roots, including isolated nodes, get no row of their own. Nodes may be of any orderable type.
    """
    directed = edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    graph = materialize(directed.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(graph):
        graph = materialize(_small_star(checkpoint(_large_star(graph))))
    return graph


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum of its root and that root's neighbours."""
    min_roots = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = salted_join(edges, min_roots, ["root"], "left", spread_by=["node"])
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its smallest root."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = salted_join(edges, min_roots, ["node"], spread_by=["root"])
    return joined.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a root has exactly one and is not itself a root."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.count_if(F.col("end") == 0).alias("roots"), F.count("*").alias("links")
    )
    return degrees.filter("roots > 0 AND links > 1").isEmpty()
