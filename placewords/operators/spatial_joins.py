"""Spatial joins with rectangles of any size, implemented as equi-joins on map tiles.

Spark would evaluate a plain range condition as a nested loop over each key's rows. Instead, each
rectangle is indexed by the few tiles it intersects at its native level, where tiles are about its
size, and each point probes one tile per level in use. This yields only nearby candidate pairs,
which are then filtered by the exact predicate.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from placewords.functions.rectangles import (
    BOUNDS,
    BOUNDS_AS_OLD,
    OVERLAP_CONDITION,
    holds_point,
)
from placewords.operators.joins import fits_broadcast, lookup_join, salted_join

_TILE_KEY = ["level", "tile_x", "tile_y"]
# Tiles have side length 4^level. A rectangle is at most two tiles long at its native level.
_MAX_TILES_AT_NATIVE_LEVEL = 9
_MAX_TILES_AT_COARSER_LEVEL = 4
# Coordinates and sizes are clamped, for tiling only, so that tile indices fit in 64 bits.
_MAX_COORDINATE = "1e12D"
_MIN_SIDE_LENGTH = "1e-6D"

# Spark orders NaN above everything, even infinity.
IS_RECTANGLE = "tlx <= brx AND bry <= tly AND NOT isnan(brx) AND NOT isnan(tly)"
_IS_POINT = "x <= double('inf') AND y <= double('inf')"


def _clamp_expr(coordinate: str) -> str:
    return f"least(greatest({coordinate}, -{_MAX_COORDINATE}), {_MAX_COORDINATE})"


def _tile_index_expr(coordinate: str) -> str:
    return f"floor({_clamp_expr(coordinate)} / tile_side)"


def _with_native_level(rectangles: DataFrame) -> DataFrame:
    tlx, tly, brx, bry = map(_clamp_expr, BOUNDS)
    longest_side = f"greatest({brx} - {tlx}, {tly} - {bry}, {_MIN_SIDE_LENGTH})"
    return rectangles.where(IS_RECTANGLE).selectExpr(
        "*", f"int(ceil(log(4, {longest_side} / 2))) AS own_level"
    )


def _count_rows_per_level(rectangles: DataFrame) -> dict[int, int]:
    """Count rectangles per native level. Safe to collect: clamping allows only about 30 levels."""
    return dict(rectangles.groupBy("own_level").count().collect())


def _explode_levels(df: DataFrame, levels: Iterable[int]) -> DataFrame:
    level_structs = ", ".join(
        f"({level}, {4.0**level}D)" for level in sorted(levels) or [0]
    )
    return df.selectExpr("*", f"inline(array({level_structs})) AS (level, tile_side)")


def _explode_intersecting_tiles(rectangles: DataFrame) -> DataFrame:
    tile_x_expr = f"explode(sequence({_tile_index_expr('tlx')}, {_tile_index_expr('brx')})) AS tile_x"
    tile_y_expr = f"explode(sequence({_tile_index_expr('bry')}, {_tile_index_expr('tly')})) AS tile_y"
    return rectangles.selectExpr("*", tile_x_expr).selectExpr("*", tile_y_expr)


def join_points_to_rectangles(
    points: DataFrame,
    rectangles: DataFrame,
    on: Sequence[str],
    point_id: str | None = None,
) -> DataFrame:
    """Join each point to every rectangle that contains it (bounds inclusive) and matches `on`.

    `rectangles` should have few columns and be cheap to read twice. If it can be broadcast, the
    points are not shuffled. Pass `point_id` if points can share a position: each distinct position
    is then looked up once, and skewed positions are salted by that id.
    """
    with_levels = _with_native_level(rectangles)
    level_counts = _count_rows_per_level(with_levels)
    index = _explode_intersecting_tiles(
        _explode_levels(with_levels, level_counts).where("level = own_level")
    ).select(*rectangles.columns, *_TILE_KEY)
    max_index_rows = sum(level_counts.values()) * _MAX_TILES_AT_NATIVE_LEVEL

    def probe_index(df: DataFrame) -> DataFrame:
        probes = _explode_levels(df.where(_IS_POINT), level_counts).selectExpr(
            *df.columns,
            "level",
            f"{_tile_index_expr('x')} AS tile_x",
            f"{_tile_index_expr('y')} AS tile_y",
        )
        candidates = lookup_join(
            probes, index, max_index_rows, [*on, *_TILE_KEY], ["x", "y"]
        )
        return candidates.where(holds_point(*BOUNDS)).drop(*_TILE_KEY)

    if point_id is None or fits_broadcast(max_index_rows):
        return probe_index(points)
    position_key = [*on, "x", "y"]
    return salted_join(
        points,
        probe_index(points.select(position_key).distinct()),
        position_key,
        [point_id],
    )


def join_overlapping_rectangles(
    new: DataFrame, old: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join rectangles that match on the `on` columns and overlap with positive area.

    The bounds of `old` are returned as `old_tlx` and so on. Each pair is joined at the larger
    rectangle's level, and deduplicated by keeping only the tile that contains the bottom-left
    corner of the intersection.
    """
    has_area = "tlx < brx AND bry < tly"
    new_with_levels, old_with_levels = (
        _with_native_level(df.where(has_area)) for df in (new, old)
    )
    level_counts = _count_rows_per_level(
        new_with_levels.select("own_level").union(old_with_levels.select("own_level"))
    )

    # `host` identifies the side that is at its native level. Joining on it prevents two small
    # rectangles from matching in a coarser tile. If the levels are equal, the host is `new`.
    def build_index(rectangles: DataFrame, host_expr: str) -> DataFrame:
        exploded = _explode_levels(rectangles, level_counts).where("level >= own_level")
        return _explode_intersecting_tiles(
            exploded.selectExpr("*", f"{host_expr} AS host")
        ).drop("own_level")

    new_index = build_index(new_with_levels, "if(level = own_level, 'new', 'old')")
    old_index = build_index(
        old_with_levels,
        "explode(if(level = own_level, array('new', 'old'), array('new')))",
    ).selectExpr(
        *(name for name in old.columns if name not in BOUNDS),
        *BOUNDS_AS_OLD,
        *_TILE_KEY,
        "host",
    )
    max_entries_per_rectangle = (
        2 * _MAX_TILES_AT_NATIVE_LEVEL + len(level_counts) * _MAX_TILES_AT_COARSER_LEVEL
    )
    max_index_rows = sum(level_counts.values()) * max_entries_per_rectangle
    return (
        lookup_join(
            new_index, old_index, max_index_rows, [*on, *_TILE_KEY, "host"], new.columns
        )
        .where(OVERLAP_CONDITION)
        .where(f"tile_x = {_tile_index_expr('greatest(tlx, old_tlx)')}")
        .where(f"tile_y = {_tile_index_expr('greatest(bry, old_bry)')}")
        .drop(*_TILE_KEY, "tile_side", "host")
    )
