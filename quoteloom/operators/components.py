"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows,
and the number of iterations is logarithmic in the component size, even for a single long chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from quoteloom.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of undirected edges `(node, other)` as rows `(node, root)`.

    The root is the smallest node of the component. Roots and isolated nodes have no output row.
    """
    edges = materialize(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select("node", col("other").alias("root"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, direct each edge from its larger node to its smaller node, and deduplicate."""
    return (
        edges.filter("node <> other")
        .select(
            greatest("node", "other").alias("node"),
            least("node", "other").alias("other"),
        )
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(
        edges.select(col("other").alias("node"), col("node").alias("other"))
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add a `smallest` column with the minimum of each node and its neighbours.

    The aggregate is rebalanced so that both sides of the join are plain shuffles, which adaptive query execution
    requires to split the skewed partition of a high-degree node.
    """
    min_neighbours = edges.groupBy("node").agg(
        least("node", F.min("other")).alias("smallest")
    )
    return edges.join(min_neighbours.hint("rebalance"), "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrize_edges(edges))
        .filter("other > node")
        .select(col("other").alias("node"), col("smallest").alias("other"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return _canonicalize_edges(
        _with_min_neighbour(edges).select(
            explode(array("node", "other")).alias("node"),
            col("smallest").alias("other"),
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("links"), F.min("other").alias("smallest"))
    )
    return degrees.filter("smallest < node AND links > 1").isEmpty()
