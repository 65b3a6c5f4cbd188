"""Connected components in a logarithmic number of iterations, regardless of graph diameter.

Each iteration links every node's larger neighbours to the minimum node in its neighbourhood
(large-star), then does the same for its smaller neighbours (small-star). See Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewords.operators.joins import salted_join
from placewords.storage import materialize, drop_size_estimate


def _min_by_neighbourhood(edges: DataFrame) -> DataFrame:
    min_node = F.least("node", F.min("other")).alias("lowest")
    return edges.groupBy("node").agg(min_node, F.count("*").alias("count"))


def _reattached(edges: DataFrame, around: DataFrame, moved: str) -> DataFrame:
    joined = salted_join(
        edges, around, ["node"], spread_by=["other"], key_counts=around
    )
    return materialize(
        joined.selectExpr(f"{moved} AS node", "lowest AS other").distinct()
    )


def label_connected_components(links: DataFrame) -> DataFrame:
    """Label each linked `node` with `lowest`, the minimum node in its component.

    Nodes must be non-null and can be of any orderable type.
    """
    pairs = links.toDF("one", "two").where("one != two")
    edges_to_smaller = pairs.selectExpr(
        "greatest(one, two) AS node", "least(one, two) AS other"
    ).distinct()
    while True:
        edges_to_larger = edges_to_smaller.selectExpr("other AS node", "node AS other")
        neighbourhoods = materialize(
            _min_by_neighbourhood(edges_to_smaller.union(edges_to_larger))
        )
        # Converged when every component is a star, where only the centre has multiple edges.
        if neighbourhoods.where("lowest < node AND count > 1").isEmpty():
            return neighbourhoods.drop("count")
        large_star = _reattached(edges_to_larger, neighbourhoods, "other")
        edges_to_smaller = _reattached(
            large_star,
            _min_by_neighbourhood(large_star),
            "if(other = lowest, node, other)",
        )
        edges_to_smaller = drop_size_estimate(edges_to_smaller)
