"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.tables import Store
from keelson.operators.joins import salted_join


def find_connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Given edges from `node` to a smaller `other`, return one edge from each node to its component's smallest node.

    The smallest node itself has no row. The edge count never grows, the number of iterations is roughly logarithmic in
    the longest path, and high-degree nodes are salted across tasks.
    """
    while True:
        edges = store(edges.distinct())
        reverse_edges = edges.selectExpr("other AS node", "node AS other")
        stats = store(_aggregate_neighbours(edges.unionByName(reverse_edges)))
        if not stats.filter("smallest < node AND degree > 1").count():
            return edges
        large_star = store(
            _with_min_neighbour(reverse_edges, stats).selectExpr(
                "other AS node", "least(node, smallest) AS other"
            )
        )
        edges = _with_min_neighbour(
            large_star, _aggregate_neighbours(large_star)
        ).selectExpr("if(other = smallest, node, other) AS node", "smallest AS other")


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("other").alias("smallest"), F.count("*").alias("degree")
    )


def _with_min_neighbour(edges: DataFrame, neighbour_stats: DataFrame) -> DataFrame:
    return salted_join(edges, neighbour_stats, ["node"], "other", size="degree")
