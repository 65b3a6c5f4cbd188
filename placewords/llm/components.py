"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Neither step increases the edge count or collects a node's neighbours in one task. Minima are
aggregated and joined back to the edges, with salting to spread high-degree nodes across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewords.llm.staging import checkpoint_stage
from placewords.operators.joins import salted_join
from placewords.storage import drop_size_estimate


def _min_by_neighbourhood(edges: DataFrame) -> DataFrame:
    """Return the minimum of each node and its neighbours (`smallest`), and its degree (`count`)."""
    min_node = F.least("node", F.min("neighbour")).alias("smallest")
    return checkpoint_stage(
        edges.groupBy("node").agg(min_node, F.count("*").alias("count"))
    )


def _rewire(edges: DataFrame, minima: DataFrame, endpoint_expr: str) -> DataFrame:
    """Replace each edge with one from `endpoint_expr` to its node's neighbourhood minimum."""
    joined = salted_join(edges, minima, ["node"], ["neighbour"], key_counts=minima)
    rewired = joined.selectExpr(f"{endpoint_expr} AS node", "smallest AS neighbour")
    return drop_size_estimate(checkpoint_stage(rewired.distinct()))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, component` per linked node, where `component` is the smallest reachable node.

    The first two columns of `edges` are the endpoints of undirected edges. Edges are deduplicated.
    Self-loops and edges with a null endpoint are ignored.
    """
    descending_edges = checkpoint_stage(
        edges.select(edges.columns[:2])
        .toDF("one", "other")
        .where("one != other")
        .selectExpr("greatest(one, other) AS node", "least(one, other) AS neighbour")
        .distinct()
    )
    while True:
        ascending_edges = descending_edges.selectExpr(
            "neighbour AS node", "node AS neighbour"
        )
        minima = _min_by_neighbourhood(descending_edges.union(ascending_edges))
        # Converged once the graph is a star forest: each non-centre node links only to its centre.
        if not minima.where("smallest < node AND count > 1").count():
            return minima.selectExpr("node", "smallest AS component")
        large_star = _rewire(ascending_edges, minima, "neighbour")
        descending_edges = _rewire(
            large_star,
            _min_by_neighbourhood(large_star),
            "if(neighbour = smallest, node, neighbour)",
        )
