"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected components in MapReduce and beyond" (2014). It converges in about
log(n) iterations regardless of graph diameter, and never collects a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.joins import lookup_join
from quotemill.sources.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    columns = edges.columns
    directed = edges.select(
        F.greatest(*columns).alias("node"), F.least(*columns).alias("root")
    )
    current_edges = stage(directed.where("node != root").distinct())
    while not _has_converged(current_edges):
        current_edges = stage(_small_star(stage(_large_star(current_edges))))
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    joined = lookup_join(edges, min_roots, ["root"], "left")
    return joined.select(
        "node", F.coalesce("smallest", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    neighbours = lookup_join(edges, min_roots, ["node"]).select("root", "smallest")
    return (
        min_roots.union(neighbours)
        .toDF("node", "root")
        .where("node != root")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    sources = edges.select("node", F.lit(True).alias("points"))
    endpoints = sources.union(edges.select("root", F.lit(False)))
    flagged = endpoints.groupBy("node").agg(
        (F.max("points") & (F.count("*") > 1)).alias("tangled")
    )
    return flagged.where("tangled").isEmpty()
