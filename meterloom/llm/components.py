"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each step is a
per-node min aggregation followed by a salted join, so the neighbours of a high-degree node are
never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from meterloom.llm.shuffles import CheckpointFn, salted_join


def connected_components(edges: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Reduce edges (``node``, ``other``) with ``node > other`` to one star graph per component.

    The result maps each ``node`` to the smallest node of its component, in ``other``. The smallest
    node has no row of its own.
    """
    while True:
        edges = checkpoint(edges.distinct())
        symmetric_edges = edges.union(edges.select("other", "node"))
        neighbour_stats = checkpoint(_aggregate_neighbours(symmetric_edges))
        if neighbour_stats.filter("least < node AND n_rows > 1").isEmpty():
            return edges
        large_star = salted_join(
            symmetric_edges.filter("other > node"), neighbour_stats, "node", "other"
        )
        edges = checkpoint(
            large_star.selectExpr(
                "other AS node", "least(least, node) AS other"
            ).distinct()
        )
        smaller_neighbour_stats = checkpoint(_aggregate_neighbours(edges))
        small_star = salted_join(edges, smaller_neighbour_stats, "node", "other")
        edges = small_star.selectExpr(
            "if(other = least, node, other) AS node", "least AS other"
        )


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("other").alias("least"), count("*").alias("n_rows")
    )
