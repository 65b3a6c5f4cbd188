"""A copy of the corpus partitioned by spatial tile, so area reads can use partition pruning."""

from pyspark.sql import DataFrame, SparkSession

from placewords.functions.numbers import double_literal, all_finite
from placewords.functions.rectangles import Area
from placewords.storage import exists, publish

# Within a tile, rows are sorted by thin horizontal strip and then by x. This gives Parquet row
# groups narrow min/max ranges in both coordinates.
_STRIPS_PER_TILE = 64
_TILE_COLUMNS = ("tile_side", "first_tile", "last_tile", "tile_x", "tile_y")


def _tile_index_expr(coordinate: str) -> str:
    return f"least(greatest(floor({coordinate} / tile_side), first_tile), last_tile)"


def write_tiled_corpus(
    documents: DataFrame, path: str, extent: Area, tile_side: float
) -> None:
    """Write documents partitioned by square tile, and those without finite coordinates separately.

    Points beyond the map's `extent` are clamped to the edge tiles, so outliers add no partitions.
    `doc_id` is the last sort key, so even a single heavily skewed location spreads over many files.
    """
    if not tile_side > 0:
        raise ValueError(f"The tile side must be above zero, not {tile_side}")
    publish(documents.where(f"{all_finite('x', 'y')} IS NOT TRUE"), f"{path}/unlocated")
    min_coord, max_coord = map(
        double_literal, (min(extent.tlx, extent.bry), max(extent.brx, extent.tly))
    )
    sort_cols = ["tile_x", "tile_y", "strip", "x", "y", "doc_id"]
    tiled = (
        documents.where(all_finite("x", "y"))
        .selectExpr(
            "*",
            f"{double_literal(tile_side)} AS tile_side",
            f"floor({min_coord} / tile_side) AS first_tile",
            f"floor({max_coord} / tile_side) AS last_tile",
            f"{_tile_index_expr('x')} AS tile_x",
            f"{_tile_index_expr('y')} AS tile_y",
            f"floor(y / tile_side * {_STRIPS_PER_TILE}) AS strip",
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*_TILE_COLUMNS, *sort_cols[2:])
        .drop("strip")
    )
    publish(tiled, f"{path}/located", *_TILE_COLUMNS)


def is_tiled_corpus(spark: SparkSession, path: str) -> bool:
    """Return whether the path has the layout written by `write_tiled_corpus`."""
    return all(
        exists(spark, f"{path}/{subfolder}") for subfolder in ("located", "unlocated")
    )


def read_area(spark: SparkSession, path: str, area: Area, schema: str) -> DataFrame:
    """Read the columns in `schema` for documents in an area, scanning only intersecting tiles."""
    tlx, tly, brx, bry = area.literals
    tile_index_ddl = ", ".join(f"{name} bigint" for name in _TILE_COLUMNS[1:])
    return (
        spark.read.schema(f"{schema}, tile_side double, {tile_index_ddl}")
        .parquet(f"{path}/located")
        .where(
            f"tile_x >= {_tile_index_expr(tlx)} AND tile_x <= {_tile_index_expr(brx)}"
        )
        .where(
            f"tile_y >= {_tile_index_expr(bry)} AND tile_y <= {_tile_index_expr(tly)}"
        )
        .where(area.holds_point)
        .drop(*_TILE_COLUMNS)
    )
