"""Connected components of an id graph, using alternating large-star and small-star operations.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and iterations scale with the logarithm of a component's size, not its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from tillhouse.llm.stages import checkpoint_and_free_shuffles


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, its component's smallest id.

    Root nodes have no row of their own in the result.
    """
    src, dst = map(col, pairs_df.columns)
    edges_df = _canonicalize_edges(pairs_df.select(greatest(src, dst), least(src, dst)))
    while True:
        nodes_df = _aggregate_neighbours(edges_df)
        # Converged once every component is a star: no node with a smaller neighbour has degree > 1.
        if nodes_df.filter("lowest < id AND degree > 1").count() == 0:
            return edges_df
        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        edges_df = _canonicalize_edges(
            edges_df.join(nodes_df, col("root") == col("id")).select("node", "lowest")
        )
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        min_roots_df = checkpoint_and_free_shuffles(
            edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        endpoints = explode(array("node", "root"))
        edges_df = _canonicalize_edges(
            edges_df.join(min_roots_df, "node").select(endpoints, "lowest")
        )


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    """Return the distinct edges directed from a ``node`` to a smaller ``root``."""
    return checkpoint_and_free_shuffles(
        edges_df.toDF("node", "root").filter("node > root").distinct()
    )


def _aggregate_neighbours(edges_df: DataFrame) -> DataFrame:
    """Compute each node's degree and the minimum id among itself and its neighbours.

    Edges of high-degree nodes are aggregated map-side. The result is checkpointed so that both
    sides of a later join are plain shuffles, which lets AQE split skewed partitions.
    """
    endpoints_df = edges_df.select(explode(array("node", "root")).alias("id"), "root")
    agg_exprs = F.min("root").alias("lowest"), count("*").alias("degree")
    return checkpoint_and_free_shuffles(endpoints_df.groupBy("id").agg(*agg_exprs))
