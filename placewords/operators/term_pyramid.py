"""Term counts for many overlapping rectangles, pre-aggregated in a tile pyramid.

Each dataset is indexed by square tiles whose side length doubles at each level, with a few
positions per tile at the finest level. A rectangle is decomposed into the largest tiles it fully
contains, plus individual positions from the finest tiles along its boundary. Terms are counted once
per referenced tile or position, so the row count per rectangle scales with its perimeter rather
than its area. Datasets with few positions are not tiled, since nearly every tile would intersect a
boundary.

Side lengths are powers of two and corners are multiples of the finest side length, so the
floating-point arithmetic is exact.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewords.functions.numbers import all_finite
from placewords.functions.rectangles import BOUNDS
from placewords.functions.text import Tokenizer
from placewords.operators.joins import fits_broadcast, lookup_join, salted_join
from placewords.operators.spatial_joins import IS_RECTANGLE, join_points_to_rectangles
from placewords.operators.terms import term_counts, explode_terms
from placewords.session import get_parallelism
from placewords.storage import materialize, materialize_with_count

# Target number of positions per finest-level tile, assuming a uniform distribution.
POSITIONS_PER_TILE = 16
# A dataset is tiled only if it has enough positions to fill this many finest-level tiles. A
# rectangle half as wide as the dataset then has about a quarter of its tiles on its boundary.
FEWEST_TILES = 32 * 32
# A rectangle's covering boxes are built in a single row; this cap limits it to a few megabytes.
_MAX_TILES_PER_AXIS = 4096
# A dataset's load is its number of (document, group) pairs. Up to this threshold, its terms are
# aggregated in a single task. The average load per task is about a quarter of the threshold.
DATASET_LOAD = 500_000

# A piece is either a tile, keyed by side length and lower-left corner, or a position (side 0).
_PIECE_KEY = ("dataset_id", "piece_side", "x", "y")
_POSITION_KEY = ("dataset_id", "x", "y")
_INFINITY = "double('inf')"
# Tile side lengths within a frame (the root tile), in descending order.
_TILE_SIDES_EXPR = """transform(
    sequence(1, int(rint(log2(frame_side / finest_side)))), n -> frame_side / pow(2, n))"""


def _frames(positions: DataFrame) -> DataFrame:
    """Return each dataset's root tile as `frame_x, frame_y, frame_side`, with its `finest_side`.

    Extreme positions may fall outside the root tile, so that outliers do not coarsen the tiles.
    """
    percentiles_template = "percentile_approx({0}, array(0.01D, 0.99D), 1000) AS {0}s"
    span = "greatest(xs[1] - xs[0], ys[1] - ys[0], 1e-9D * (abs(xs[0]) + abs(ys[0])), 1e-99D)"
    tiles_per_axis = f"least(sqrt(n / {POSITIONS_PER_TILE}), {_MAX_TILES_PER_AXIS})"
    return (
        positions.where("abs(x) < 1e99D AND abs(y) < 1e99D")
        .groupBy("dataset_id")
        .agg(
            F.expr("count(*) AS n"),
            *(F.expr(percentiles_template.format(axis)) for axis in "xy"),
        )
        .where(f"n >= {FEWEST_TILES * POSITIONS_PER_TILE}")
        .selectExpr(
            "*",
            f"{span} AS span",
            f"pow(2, rint(log2(span / {tiles_per_axis}))) AS finest_side",
        )
        .selectExpr(
            "dataset_id",
            "finest_side",
            "floor(xs[0] / finest_side) * finest_side AS frame_x",
            "floor(ys[0] / finest_side) * finest_side AS frame_y",
            "pow(2, ceil(log2(span + finest_side))) AS frame_side",
        )
    )


def _box_expr(x: str, y: str, end_x: str, end_y: str, is_whole: str = "false") -> str:
    """Build a SQL struct for the half-open box `[x, end_x)` by `[y, end_y)`."""
    return f"struct({x} AS x, {y} AS y, {end_x} AS end_x, {end_y} AS end_y, {is_whole} AS is_whole)"


def _covering_boxes_expr(subregion_expr: Callable[[str, str], str] | None) -> str:
    """Build SQL for the boxes covering a rectangle: fully contained tiles and boundary boxes."""
    is_whole = "tlx < b.x AND b.end_x < brx AND bry < b.y AND b.end_y < tly"
    if subregion_expr is not None:
        in_one_subregion = (
            f"{subregion_expr('b.x', 'b.y')} = {subregion_expr('b.end_x', 'b.end_y')}"
        )
        is_whole = f"if({is_whole}, {in_one_subregion}, false)"
    intersects = "b.x <= brx AND tlx < b.end_x AND b.y <= tly AND bry < b.end_y"

    corners = product(("t.x", "t.x + half"), ("t.y", "t.y + half"))
    quadrants = ", ".join(
        _box_expr(x, y, f"{x} + half", f"{y} + half") for x, y in corners
    )
    flagged_box = _box_expr("b.x", "b.y", "b.end_x", "b.end_y", f"({is_whole}) IS TRUE")
    child_tiles = (
        f"transform(filter(array({quadrants}), b -> {intersects}), b -> {flagged_box})"
    )
    right = "frame_x + frame_side"
    top = "frame_y + frame_side"
    tiles = f"""aggregate(
        {_TILE_SIDES_EXPR},
        array({_box_expr("frame_x", "frame_y", right, top)}),
        (tiles, half) -> flatten(transform(tiles, t -> if(t.is_whole, array(t), {child_tiles}))))"""
    exterior_boxes = ", ".join(
        (
            _box_expr(f"-{_INFINITY}", f"-{_INFINITY}", "frame_x", _INFINITY),
            _box_expr(right, f"-{_INFINITY}", _INFINITY, _INFINITY),
            _box_expr("frame_x", f"-{_INFINITY}", right, "frame_y"),
            _box_expr("frame_x", top, right, _INFINITY),
        )
    )
    covering = f"concat({tiles}, filter(array({exterior_boxes}), b -> {intersects}))"
    covering_or_null = (
        f"get(filter(array({covering}), boxes -> exists(boxes, b -> b.is_whole)), 0)"
    )
    return f"""coalesce(
        if(least(brx - tlx, tly - bry) > finest_side, {covering_or_null}, NULL),
        array({_box_expr(f"-{_INFINITY}", f"-{_INFINITY}", _INFINITY, _INFINITY)}))"""


def _join_terms_by_dataset(
    piece_terms: DataFrame, memberships: DataFrame, group: Sequence[str], n_tasks: int
) -> DataFrame:
    """Join each piece's terms to its groups, partitioned by dataset for local aggregation."""
    # A regular join would repartition by piece, forcing a later shuffle of all the joined rows.
    term_entries = piece_terms.selectExpr(
        *_PIECE_KEY, "struct(term, term_count) AS entry"
    )
    group_entries = memberships.select(*_PIECE_KEY, F.struct(*group).alias("taker"))
    return (
        term_entries.unionByName(group_entries, allowMissingColumns=True)
        .repartition(n_tasks, "dataset_id")
        .groupBy(*_PIECE_KEY)
        .agg(
            F.expr("collect_list(entry) AS entries"),
            F.expr("collect_list(taker) AS takers"),
        )
        .selectExpr(*_PIECE_KEY, "entries", "inline(takers)")
        .selectExpr(*_PIECE_KEY, *group, "inline(entries)")
    )


class TermPyramid:
    """Counts terms of `dataset_id, x, y, text` documents within rectangles of the same dataset."""

    def __init__(self, documents: DataFrame, tokenizer: Tokenizer) -> None:
        self._documents = documents.select(*_POSITION_KEY, "text")
        self._tokenizer = tokenizer
        positions = (
            documents.where(all_finite("x", "y")).groupBy(*_POSITION_KEY).count()
        )
        # Each position joins to many rectangles, so its size in bytes understates the work.
        n_tasks = get_parallelism(documents.sparkSession)
        self._positions = materialize(
            positions.repartition(n_tasks, "x", "y", "dataset_id")
        )
        self._frames, self._n_frames = materialize_with_count(_frames(self._positions))

    def _with_frame(self, rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        return lookup_join(
            rows, self._frames, self._n_frames, ["dataset_id"], spread_by, "left"
        )

    def pieces(
        self,
        rectangles: DataFrame,
        subregion_expr: Callable[[str, str], str] | None = None,
    ) -> DataFrame:
        """Decompose closed rectangles into pieces that cover each of their documents exactly once.

        A piece's `x, y` represents all its points: a tile never touches its rectangle's edge or
        crosses a boundary of `subregion_expr(x, y)`, an expression that subdivides the rectangle
        into smaller ones. Pieces can therefore be filtered and grouped like positions.
        """
        columns = rectangles.columns
        positions = self._positions.select(*_POSITION_KEY)
        if not self._n_frames:
            matches = join_points_to_rectangles(positions, rectangles, ["dataset_id"])
            return matches.selectExpr(*columns, "0D AS piece_side", "x", "y")
        boxes_expr = f"inline({_covering_boxes_expr(subregion_expr)}) AS (box_x, box_y, end_x, end_y, is_whole)"
        rectangles_with_frame = self._with_frame(rectangles.where(IS_RECTANGLE), BOUNDS)
        boxes = materialize(rectangles_with_frame.selectExpr(*columns, boxes_expr))
        tiles = boxes.where("is_whole").selectExpr(
            *columns, "end_x - box_x AS piece_side", "box_x AS x", "box_y AS y"
        )
        bound_aliases = {name: f"own_{name}" for name in BOUNDS}
        boundary_boxes = (
            boxes.where("NOT is_whole")
            .withColumnsRenamed(bound_aliases)
            .selectExpr(
                "*",
                "greatest(own_tlx, box_x) AS tlx",
                "least(own_tly, end_y) AS tly",
                "least(own_brx, end_x) AS brx",
                "greatest(own_bry, box_y) AS bry",
            )
        )
        return tiles.union(
            join_points_to_rectangles(positions, boundary_boxes, ["dataset_id"])
            .where("x < end_x AND y < end_y")
            .selectExpr(
                *(bound_aliases.get(name, name) for name in columns), "0D", "x", "y"
            )
        )

    def _contents(self, memberships: DataFrame, n_memberships: int) -> DataFrame:
        """Return each position with its document `count` and the referenced `pieces` covering it."""
        corner_template = "frame_{0} + floor((floor({0} / finest_side) * finest_side - frame_{0}) / s) * s"
        tiles_expr = f"""transform(
            {_TILE_SIDES_EXPR},
            s -> struct(s AS piece_side, {corner_template.format("x")} AS x, {corner_template.format("y")} AS y))"""
        pieces_expr = f"concat(array(struct(0D AS piece_side, x, y)), ifnull({tiles_expr}, array()))"
        enclosing_pieces = self._with_frame(self._positions, ["x", "y"]).selectExpr(
            "dataset_id", "struct(x, y, count) AS position", f"inline({pieces_expr})"
        )
        referenced_pieces = memberships.select(*_PIECE_KEY).distinct()
        return (
            lookup_join(
                enclosing_pieces,
                referenced_pieces,
                n_memberships,
                _PIECE_KEY,
                ["position"],
            )
            .groupBy("dataset_id", "position")
            .agg(F.expr("collect_list(struct(piece_side, x, y)) AS pieces"))
            .select("dataset_id", "position.*", "pieces")
        )

    def _bags(
        self, memberships: DataFrame, n_memberships: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return term counts for the referenced pieces, and the document `count` per piece."""
        if not self._n_frames:
            referenced_pieces = memberships.select(*_PIECE_KEY).distinct()
            matched_docs = lookup_join(
                self._documents,
                referenced_pieces,
                n_memberships,
                _POSITION_KEY,
                ["text"],
            )
            doc_counts = self._positions.selectExpr("*", "0D AS piece_side")
            return term_counts(matched_docs, self._tokenizer, _PIECE_KEY), doc_counts
        position_pieces = self._contents(memberships, n_memberships)
        position_pieces, n_entries = materialize_with_count(
            position_pieces, "size(pieces)"
        )
        matched_docs = lookup_join(
            self._documents, position_pieces, n_entries, _POSITION_KEY, ["text"]
        )
        piece_terms = (
            explode_terms(matched_docs, self._tokenizer, "dataset_id", "pieces")
            .selectExpr("dataset_id", "term", "inline(pieces)")
            .groupBy(*_PIECE_KEY, "term")
            .agg(F.count("*").alias("term_count"))
        )
        doc_counts = position_pieces.selectExpr(
            "dataset_id", "count", "inline(pieces)"
        ).groupBy(*_PIECE_KEY)
        return piece_terms, doc_counts.agg(F.sum("count").alias("count"))

    def shares(self, memberships: DataFrame, group: Sequence[str]) -> DataFrame:
        """Return the `term, term_count` rows each piece in `memberships` contributes to its group."""
        return reduce(DataFrame.unionByName, self._shares_in_parts(memberships, group))

    def _shares_in_parts(
        self, memberships: DataFrame, group: Sequence[str]
    ) -> list[DataFrame]:
        """Return `shares` as DataFrames with disjoint datasets, each partitioned for its load."""
        memberships, n_memberships = materialize_with_count(
            memberships.select(*_PIECE_KEY, *group)
        )
        piece_terms, doc_counts = self._bags(memberships, n_memberships)
        if fits_broadcast(n_memberships):
            # The fan-out per term is bounded here, so it can be aggregated within its partition.
            return [
                piece_terms.repartition("dataset_id", "term").join(
                    F.broadcast(memberships), list(_PIECE_KEY)
                )
            ]

        group_counts = memberships.groupBy(*_PIECE_KEY).agg(
            F.expr("count(*) AS n_takers")
        )
        by_dataset = group_counts.join(doc_counts, list(_PIECE_KEY)).groupBy(
            "dataset_id"
        )
        loads, total_load = materialize_with_count(
            by_dataset.agg(F.expr("sum(count * n_takers) n")), "n"
        )
        skewed_datasets = loads.where(f"n > {DATASET_LOAD}").selectExpr(
            "dataset_id", "true AS is_heavy"
        )
        n_tasks = max(
            get_parallelism(memberships.sparkSession), 4 * total_load // DATASET_LOAD
        )
        if not (n_skewed := skewed_datasets.count()):
            return [_join_terms_by_dataset(piece_terms, memberships, group, n_tasks)]

        def split_by_skew(rows: DataFrame) -> list[DataFrame]:
            flagged = lookup_join(
                rows, skewed_datasets, n_skewed, ["dataset_id"], ["x", "y"], "left"
            )
            predicates = "is_heavy IS NULL", "is_heavy"
            return [
                flagged.where(predicate).drop("is_heavy") for predicate in predicates
            ]

        (regular_terms, skewed_terms), (regular_memberships, skewed_memberships) = (
            split_by_skew(piece_terms),
            split_by_skew(memberships),
        )
        n_tasks = max(1, min(n_tasks, loads.count() - n_skewed))
        skewed_memberships = skewed_memberships.hint("merge")
        return [
            _join_terms_by_dataset(regular_terms, regular_memberships, group, n_tasks),
            salted_join(
                skewed_terms,
                skewed_memberships,
                _PIECE_KEY,
                ["term"],
                key_counts=doc_counts,
            ),
        ]

    def term_counts(self, memberships: DataFrame, group: Sequence[str]) -> DataFrame:
        """Count terms per group. `memberships` lists each group's `pieces`, all from one dataset."""
        counts = (
            part.groupBy("dataset_id", *group, "term").agg(
                F.sum("term_count").alias("term_count")
            )
            for part in self._shares_in_parts(memberships, group)
        )
        return reduce(DataFrame.unionByName, counts).drop("dataset_id")
