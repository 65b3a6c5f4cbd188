"""Assign points to grid cells and compute cell load statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewords.functions.grid import Grid, edge_coordinate
from placewords.functions.numbers import double_literal
from placewords.functions.rectangles import Area
from placewords.operators.joins import fits_broadcast, lookup_join
from placewords.storage import materialize


def filter_area(points: DataFrame, area: Area) -> DataFrame:
    """Keep the rows whose `x, y` lie in the area, all four edges included."""
    return points.where(area.holds_point)


def assign_cells(points: DataFrame, grid: Grid) -> DataFrame:
    """Add `cell_id` and drop points outside the grid, using arithmetic instead of a join."""
    return filter_area(points, grid.covered).withColumn(
        "cell_id", F.expr(grid.cell_of_point)
    )


def grid_cells(spark: SparkSession, grid: Grid) -> DataFrame:
    """Return every grid cell, including empty ones, with its bounds and edge flags."""
    return (
        spark.range(grid.n_cells)
        .toDF("cell_id")
        .selectExpr("cell_id", *grid.cell_shape)
    )


def with_zoom_levels(df: DataFrame, grid: Grid, max_zoom: int) -> DataFrame:
    """Explode rows on `grid.zoomed(max_zoom)` to every `zoom` from 0, with that level's `cell_id`.

    Zoomed grids nest, edges included, so totals of the finest cells roll up exactly.
    """
    finest_cols = grid.n_cols << max_zoom
    row = f"shiftright(cell_id div {finest_cols}, {max_zoom} - zoom)"
    column = f"shiftright(cell_id % {finest_cols}, {max_zoom} - zoom)"
    return df.selectExpr(f"explode(sequence(0, {max_zoom})) AS zoom", "*").withColumn(
        "cell_id", F.expr(f"{row} * shiftleft({grid.n_cols}L, zoom) + {column}")
    )


def compute_load_by_step(
    points: DataFrame, area: Area, steps: Sequence[float]
) -> DataFrame:
    """Return cell counts, kept and dropped point counts, and the maximum cell load per step."""
    grids = {double_literal(step): Grid(area, step) for step in steps}
    cell_assignments = ", ".join(
        f"({step} AS step, {grid.cell_or_null} AS cell_id)"
        for step, grid in grids.items()
    )
    grid_sizes = ", ".join(f"({step}, {grid.n_cells}L)" for step, grid in grids.items())
    position_counts = filter_area(points, area).groupBy("x", "y").count()
    load_stats = (
        position_counts.selectExpr("count", f"inline(array({cell_assignments}))")
        .groupBy("step", "cell_id")
        .agg(F.sum("count").alias("n"))
        .groupBy("step")
        .agg(
            F.expr("count(cell_id) AS n_filled"),
            F.expr("sum(n) FILTER (WHERE cell_id IS NOT NULL) AS n_kept"),
            F.expr("sum(n) FILTER (WHERE cell_id IS NULL) AS n_dropped"),
            F.expr("max(n) FILTER (WHERE cell_id IS NOT NULL) AS max_docs"),
        )
    )
    candidates = points.sparkSession.sql(
        f"VALUES {grid_sizes} AS candidates(step, n_cells)"
    )
    return candidates.join(load_stats, "step", "left").fillna(0)


def build_adaptive_cells(
    points: DataFrame, grid: Grid, parts: int, max_depth: int
) -> DataFrame:
    """Build a quadtree by splitting cells that hold more than `1 / parts` of the grid's points.

    Returns the non-empty leaf cells: `depth`, `cell_id` on `grid.zoomed(depth)`, bounds and
    `n_docs`. Counts never increase with depth, so one pass is enough: a cell is a leaf if its
    parent is split and it is not.
    """
    finest_grid = grid.zoomed(max_depth)
    counts = assign_cells(points, finest_grid).groupBy("cell_id").count()
    n_cols = f"shiftleft({grid.n_cols}L, depth)"
    span = f"shiftleft(1L, {max_depth} - depth)"
    tlx, tly, _, _ = grid.area.literals
    side_and_scale = finest_grid.side_and_scale
    return (
        with_zoom_levels(counts, grid, max_depth)
        .groupBy(F.col("zoom").alias("depth"), "cell_id")
        .agg(F.sum("count").alias("n_docs"))
        .withColumn("total", counts.agg(F.sum("count")).scalar())
        .selectExpr(
            "*", f"cell_id div {n_cols} AS cell_row", f"cell_id % {n_cols} AS cell_col"
        )
        .selectExpr(
            "*",
            "sum(n_docs) OVER (PARTITION BY depth, cell_row div 2, cell_col div 2) AS n_parent",
        )
        .where(f"depth = {max_depth} OR n_docs * {parts} <= total")
        .where(f"depth = 0 OR n_parent * {parts} > total")
        .selectExpr(
            "depth",
            "cell_id",
            f"{edge_coordinate(tlx, f'cell_col * {span}', *side_and_scale)} AS tlx",
            f"{edge_coordinate(tly, f'-cell_row * {span}', *side_and_scale)} AS tly",
            f"{edge_coordinate(tlx, f'(cell_col + 1) * {span}', *side_and_scale)} AS brx",
            f"{edge_coordinate(tly, f'-(cell_row + 1) * {span}', *side_and_scale)} AS bry",
            "n_docs",
        )
    )


def assign_adaptive_cells(
    documents: DataFrame, leaves: DataFrame, grid: Grid, max_depth: int
) -> DataFrame:
    """Add the `depth` and `cell_id` of each document's leaf cell from `build_adaptive_cells`.

    There are far fewer leaves than occupied finest cells, so they are broadcast and joined to each
    document's cell at every depth without shuffling documents. If there are too many to broadcast,
    each occupied finest cell is mapped to its leaf first, to avoid shuffling text once per depth.
    """
    assigned = assign_cells(documents, grid.zoomed(max_depth))
    if fits_broadcast(leaves.count()):
        ancestors = with_zoom_levels(assigned, grid, max_depth).toDF(
            "depth", *assigned.columns
        )
        matched = ancestors.join(F.broadcast(leaves), ["depth", "cell_id"], "left_semi")
        return matched.select(*assigned.drop("cell_id").columns, "depth", "cell_id")
    assigned = assigned.withColumnRenamed("cell_id", "finest_id")
    occupied = assigned.selectExpr("finest_id", "finest_id AS cell_id").distinct()
    ancestors = with_zoom_levels(occupied, grid, max_depth).withColumnRenamed(
        "zoom", "depth"
    )
    leaf_lookup = materialize(ancestors.join(leaves, ["depth", "cell_id"], "left_semi"))
    return lookup_join(
        assigned, leaf_lookup, leaf_lookup.count(), ["finest_id"], ["doc_id"]
    ).drop("finest_id")
