"""2D range sums over many rectangles, without joining points to rectangles.

If every rectangle contains every point, a join grows with the product of the two table sizes. This
algorithm produces `(points + rectangles) * log(rectangles)` rows instead:

1. Split the plane into numbered slabs at the rectangles' vertical edges.
2. Express each rectangle's sum by inclusion-exclusion on the 2D prefix sums at its four corners.
3. Decompose the slabs left of edge `e` into one aligned block of `2^bit` slabs per bit set in `e`,
   as in a binary indexed (Fenwick) tree. Corners and points are replicated to those blocks, and a
   running sum by `y` within each block totals the points below each corner.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewords.functions.numbers import all_finite
from placewords.operators.ranking import (
    compute_quantile_splits,
    running_sum,
    with_bucket,
)
from placewords.session import get_parallelism
from placewords.storage import materialize

# `side` sorts a lower edge (-1) before and an upper edge (1) after the points (0) that lie on it,
# which makes the bounds inclusive. It is also the edge's inclusion-exclusion sign.
_VERTICAL_EDGES = "stack(2, tlx, -1, brx, 1) AS (x, side)"
_HORIZONTAL_EDGES = "stack(2, bry, -1, tly, 1) AS (y, side)"


def sum_in_rectangles(
    points: DataFrame, rectangles: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Sum the integer `measures` of the points inside each rectangle, identified by `key`."""
    point_totals = materialize(
        points.where(all_finite("x", "y"))
        .groupBy("x", "y")
        .agg(*(F.expr(f"ifnull(sum({name}), 0) AS {name}") for name in measures))
    )
    edges = rectangles.selectExpr(key, "tly", "bry", _VERTICAL_EDGES)
    x_splits, y_splits = compute_quantile_splits(
        point_totals.select("x", "y").union(
            edges.selectExpr("x", "explode(array(tly, bry))")
        ),
        ["x", "y"],
        get_parallelism(points.sparkSession),
    )

    x_events = point_totals.selectExpr("*", "0 AS side").unionByName(
        edges.select("x", "side").distinct(), allowMissingColumns=True
    )
    x_bucketed = with_bucket(x_events, "x", x_splits, "strip")
    slabs = materialize(
        running_sum(x_bucketed, [], "strip", "x, side", {"slab": "abs(side)"})
    )
    n_bits = (slabs.agg(F.max("slab")).first()[0] or 1).bit_length()

    slab_edges = edges.join(
        slabs.where("side <> 0").select("x", "side", "slab"), ["x", "side"]
    )
    y_events = slab_edges.selectExpr(
        key, "slab", "side AS x_side", _HORIZONTAL_EDGES
    ).unionByName(
        slabs.where("side = 0").select("slab", "y", "side", *measures),
        allowMissingColumns=True,
    )
    block_events = (
        with_bucket(y_events, "y", y_splits, "strip")
        .selectExpr("*", f"explode(sequence(0, {n_bits - 1})) AS bit")
        .where("getbit(slab, bit) = abs(side)")
        .selectExpr("*", "shiftright(slab, bit + 1) AS block")
    )
    prefix_sums = running_sum(
        block_events,
        ["bit", "block"],
        "strip",
        "y, side",
        {name: f"ifnull({name}, 0)" for name in measures},
    )
    return (
        prefix_sums.where("side <> 0")
        .groupBy(key)
        .agg(*(F.expr(f"sum(x_side * side * {name}) AS {name}") for name in measures))
    )
