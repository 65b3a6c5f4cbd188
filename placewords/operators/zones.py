"""Connected-component labeling of grid cells that share a label.

Zones are first computed within small square tiles of the grid, then merged across tile boundaries
using progressively larger tiles. The number of passes depends on the grid size, not on the zone
shapes, and after the first pass each task only processes the edges that cross tile boundaries.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewords.functions.grid import Grid
from placewords.operators.joins import salted_join
from placewords.storage import materialize


def _find_connected_components(links: pd.DataFrame) -> pd.DataFrame:
    """Map each non-root zone ID to the minimum ID in its component, using union-find."""
    parent: dict[int, int] = {}

    def find_root(zone: int) -> int:
        while zone in parent:
            parent[zone] = parent.get(parent[zone], parent[zone])
            zone = parent[zone]
        return zone

    for edge in zip(links["zone_id"].tolist(), links["other_zone_id"].tolist()):
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root:
            parent[max_root] = min_root
    id_mapping = [(zone, find_root(zone)) for zone in parent]
    return pd.DataFrame(id_mapping, columns=["old_id", "new_id"], dtype="int64")


def _remap_zone_ids(df: DataFrame, column: str, id_mapping: DataFrame) -> DataFrame:
    return (
        df.join(id_mapping.withColumnRenamed("old_id", column), column, "left")
        .withColumn(column, F.coalesce("new_id", column))
        .drop("new_id")
    )


def label_zones(cells: DataFrame, grid: Grid, tile_growth: int = 16) -> DataFrame:
    """Add `zone_id` (the zone's minimum cell ID) and `zone_cells` to rows of `cell_id, label`.

    Two cells are connected if they share a side and have the same label.
    """
    if tile_growth < 2:
        raise ValueError(
            f"Tiles must at least double from pass to pass, not grow by {tile_growth}"
        )
    n_cols = grid.n_cols
    cells = materialize(cells.select("cell_id", "label"))
    right = f"if((cell_id + 1) % {n_cols} > 0, cell_id + 1, NULL)"
    below = f"cell_id + {n_cols}"
    links = (
        cells.selectExpr("*", f"explode(array({right}, {below})) AS other_id")
        .join(cells.withColumnRenamed("cell_id", "other_id"), ["other_id", "label"])
        .selectExpr(
            "cell_id", "other_id", "cell_id AS zone_id", "other_id AS other_zone_id"
        )
    )
    zones = cells.selectExpr("*", "cell_id AS zone_id")

    def build_tile_expr(column: str, tile_size: int) -> str:
        return f"{column} div {n_cols} div {tile_size} * {n_cols} + {column} % {n_cols} div {tile_size}"

    tile_size = 1
    while tile_size < max(n_cols, grid.n_rows):
        tile_size *= tile_growth
        links = links.withColumn("tile", F.expr(build_tile_expr("cell_id", tile_size)))
        in_same_tile = f"tile = {build_tile_expr('other_id', tile_size)}"
        id_mapping = materialize(
            links.where(in_same_tile)
            .groupBy("tile")
            .applyInPandas(_find_connected_components, "old_id bigint, new_id bigint")
        )
        zones = _remap_zone_ids(zones, "zone_id", id_mapping)
        links = _remap_zone_ids(
            links.where(f"NOT {in_same_tile}"), "zone_id", id_mapping
        )
        links = _remap_zone_ids(links, "other_zone_id", id_mapping)

    zones = materialize(zones)
    zone_sizes = zones.groupBy("zone_id").count()
    zones_with_size = salted_join(
        zones, zone_sizes, ["zone_id"], spread_by=["cell_id"], key_counts=zone_sizes
    )
    return zones_with_size.selectExpr(
        "cell_id", "label", "zone_id", "count AS zone_cells"
    )
