"""Connected components of a document graph, computed by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows. A high-degree
node's minimum neighbour is found by aggregation, and adaptive query execution splits the skewed join to its edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, greatest, least

from quoteloom.llm.rows import checkpoint_and_coalesce


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Resolve undirected edges `(node, other)` into `(node, root)` rows. Roots and isolated nodes are omitted."""
    while True:
        edges = checkpoint_and_coalesce(_orient_edges(edges))
        endpoints = edges.select(explode(array("node", "other")).alias("node"), "other")
        node_stats = checkpoint_and_coalesce(
            endpoints.groupBy("node").agg(
                F.min("other").alias("smallest"), count("*").alias("links")
            )
        )
        # The graph has converged to stars once every node with a smaller neighbour has degree 1.
        if node_stats.filter("smallest < node AND links > 1").isEmpty():
            return edges.toDF("node", "root")

        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        large_star = checkpoint_and_coalesce(
            edges.join(node_stats.toDF("other", "smallest", "links"), "other").select(
                "node", "smallest"
            )
        )
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        min_neighbours = checkpoint_and_coalesce(
            large_star.groupBy("node").agg(F.min("smallest").alias("other"))
        )
        edges = large_star.join(min_neighbours, "node").select(
            explode(array("node", "smallest")).alias("node"), "other"
        )


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from its larger node to its smaller one, dropping self-loops and duplicates."""
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return edges.filter("node <> other").select(*endpoints).distinct()
