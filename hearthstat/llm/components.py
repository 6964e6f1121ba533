"""Connected components of a graph represented as a DataFrame of edges."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.sources.scratch import checkpoint_reliably


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node, where root is its component's smallest ID.

    ``input_edges`` has two columns of node IDs. Large-star and small-star steps (Kiveris et al.,
    2014) alternate until every component is a star. Neither step increases the edge count or
    collects a node's neighbours in one place, and the number of iterations grows with the
    logarithm of a component's size rather than with its diameter.
    """
    endpoints = [F.col(name) for name in input_edges.columns]
    edges = input_edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    steps = cycle([_large_star, _small_star])
    while True:
        edges = checkpoint_reliably(
            edges.where(F.col("high") != F.col("low")).distinct()
        )
        nodes = checkpoint_reliably(_neighbour_ranges(edges))
        is_root = F.col("least") > F.col("node")
        is_leaf = F.col("least") == F.col("greatest")
        if nodes.where(~is_root & ~is_leaf).count() == 0:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        edges = next(steps)(edges, nodes)


def _neighbour_ranges(edges: DataFrame) -> DataFrame:
    """Return the minimum and maximum neighbour ID of each node."""
    bidirectional_edges = F.array(
        F.struct(F.col("high").alias("node"), F.col("low").alias("other")),
        F.struct(F.col("low").alias("node"), F.col("high").alias("other")),
    )
    return (
        edges.select(F.inline(bidirectional_edges))
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.max("other").alias("greatest"))
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges.join(nodes, F.col("low") == F.col("node"))
    return joined_df.select("high", F.least("low", "least").alias("low"))


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined_df = edges.join(nodes, F.col("high") == F.col("node"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(new_high.alias("high"), F.col("least").alias("low"))
