"""Approximate topics from stored results without refitting.

A stored topic contributes its weight times `f` to a new rectangle, where `f` is the fraction of the
topic's cell that the rectangle covers. Labels are deduplicated by keeping their maximum weight, and
the top `k` by weight are returned.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewords.functions import wide_grids
from placewords.functions.grid import Grid
from placewords.functions.numbers import all_finite, from_units, units_between
from placewords.functions.rectangles import (
    BOUNDS,
    BOUNDS_AS_OLD,
    INTERSECTION_BOUNDS,
    OLD_BOUNDS,
    OVERLAP_CONDITION,
    overlap_fraction,
    holds_point,
    length,
)
from placewords.functions.text import Tokenizer
from placewords.operators.joins import salted_join
from placewords.operators.ranking import (
    top_k_with_group_limits,
    get_max_k,
    get_latest_records,
    top_k_by_score,
)
from placewords.operators.regions import AREA_KEY, deduplicate_areas
from placewords.operators.requests import ANALYSIS_KEY, DistinctRequests, with_grid
from placewords.operators.spatial_joins import join_overlapping_rectangles
from placewords.operators.stored_cells import latest_entries
from placewords.operators.term_pyramid import TermPyramid
from placewords.operators.terms import (
    collect_terms_as_topics,
    term_counts,
    weighted_top_terms,
)
from placewords.storage import materialize

WEIGHT_TOLERANCE = 1e-12


def scale_topic_weights(overlaps: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode `topics` into `label, weight` rows, scaling weights by the overlap fraction `f`."""
    scaled = "transform(topics, t -> struct(t.label AS label, t.weight * f AS weight))"
    topics = overlaps.selectExpr(*keep_cols, f"inline({scaled})")
    return topics.where("label IS NOT NULL AND weight IS NOT NULL")


def top_labels_by_weight(
    candidates: DataFrame, group: Sequence[str], max_k: int
) -> DataFrame:
    """Return each group's top `k` labels by weight with `topic_rank`. No `k` may exceed `max_k`."""
    deduplicated = candidates.groupBy(*group, "k", "label").agg(
        F.max("weight").alias("weight")
    )

    def rank_labels(df: DataFrame, k: int) -> DataFrame:
        return top_k_by_score(
            df, group, "weight", "label", k, WEIGHT_TOLERANCE, "topic_rank"
        )

    return top_k_with_group_limits(deduplicated, max_k, rank_labels, "topic_rank").drop(
        "k"
    )


def _explode_along_axis(
    df: DataFrame, axis: str, near: str, far: str, whole: str
) -> DataFrame:
    """Explode each record to the grid columns or rows that an interval of length `whole` overlaps.

    `near` and `far` are the distances, in units, from the grid origin to the ends of the overlap.
    Adds the column or row index as `cell_<axis>`, and the fraction of the interval within it as
    `<axis>_share`.
    """
    overlap = """CASE
        WHEN first = last THEN far - near
        WHEN lane = first THEN side - near % side
        WHEN lane = last THEN ifnull(nullif(far % side, 0), side)
        ELSE side
    END"""
    last_on_grid = f"least(last, n_{axis}s - 1)"
    shares = f"""transform(
        sequence(first, {last_on_grid}),
        lane -> struct(lane, try_divide({from_units(overlap)}, length)))"""
    return (
        df.selectExpr("*", f"{near} AS near", f"{far} AS far", f"{whole} AS length")
        .selectExpr("*", "near div side AS first", "(far - 1) div side AS last")
        .selectExpr(
            *df.columns,
            f"inline(if(first <= {last_on_grid}, {shares}, NULL)) AS (cell_{axis}, {axis}_share)",
        )
    )


def explode_to_new_cells(old_cells: DataFrame) -> DataFrame:
    """Explode each old cell to the new grid cells it overlaps, using arithmetic instead of a join.

    Each input row has the old cell's bounds (`old_tlx` etc.) and the new grid's area bounds,
    `scale`, `side`, `n_cols` and `n_rows`. Adds the new `cell_id` and the overlap fraction `f`.
    """
    left, top, right, bottom = INTERSECTION_BOUNDS
    overlaps = old_cells.where(
        f"old_tlx < old_brx AND old_bry < old_tly AND {OVERLAP_CONDITION}"
    )
    column_overlaps = _explode_along_axis(
        overlaps,
        "col",
        near=units_between("tlx", left),
        far=units_between("tlx", right),
        whole=length("old_tlx", "old_brx"),
    )
    cell_overlaps = _explode_along_axis(
        column_overlaps,
        "row",
        near=units_between(top, "tly"),
        far=units_between(bottom, "tly"),
        whole=length("old_bry", "old_tly"),
    )
    return cell_overlaps.selectExpr(
        *old_cells.columns,
        "cell_row * n_cols + cell_col AS cell_id",
        "col_share * row_share AS f",
    )


def explode_to_grid(cells: DataFrame, grid: Grid, *keep_cols: str) -> DataFrame:
    """Apply `explode_to_new_cells` to cells with unprefixed bounds and a fixed target grid."""
    side, scale = grid.side_and_scale
    return explode_to_new_cells(
        cells.selectExpr(
            *keep_cols,
            *BOUNDS_AS_OLD,
            *grid.area.columns,
            f"{side} AS side",
            f"{scale} AS scale",
            f"{grid.n_cols}L AS n_cols",
            f"{grid.n_rows}L AS n_rows",
        )
    ).select(*keep_cols, "cell_id", "f")


def regrid_topics(
    runs: DataFrame, entries: DataFrame, step_percents: Sequence[int]
) -> DataFrame:
    """Regrid each valid run's stored topics to new steps, given as percentages of its cell side."""
    steps = runs.withColumn(
        "step_percent", F.explode(F.lit(sorted(set(step_percents))))
    )
    grids = materialize(with_grid(steps, "step_percent"))
    old_cells = latest_entries(entries).selectExpr("run_id", "topics", *BOUNDS_AS_OLD)
    cells_with_grids = salted_join(old_cells, grids, ["run_id"], spread_by=OLD_BOUNDS)
    has_valid_bounds = (
        f"{all_finite(*OLD_BOUNDS)} AND old_tlx < old_brx AND old_bry < old_tly"
    )
    wide_grid_cells = cells_with_grids.where(f"wide IS NOT NULL AND {has_valid_bounds}")
    overlaps = explode_to_new_cells(cells_with_grids.where("wide IS NULL")).union(
        wide_grid_cells.select("*", F.inline(wide_grids.overlaps("wide", *OLD_BOUNDS)))
    )
    new_cell_key = ["run_id", "step_percent", "cell_id"]
    candidates = scale_topic_weights(overlaps, *new_cell_key, "k")
    return top_labels_by_weight(candidates, new_cell_key, get_max_k(runs))


def _region_relative_to_old_area(x: str, y: str) -> str:
    """Return SQL that assigns a point to one of the nine regions formed by the old area's edges."""
    return f"array({x} < old_tlx, {x} > old_brx, {y} < old_bry, {y} > old_tly)"


def merge_topics(
    requests: DataFrame,
    runs: DataFrame,
    entries: DataFrame,
    documents: DataFrame,
    tokenizer: Tokenizer,
) -> DataFrame:
    """Merge the latest overlapping run's topics with top terms of each request's uncovered area."""
    unique_requests = DistinctRequests(requests, AREA_KEY)
    overlaps = join_overlapping_rectangles(
        unique_requests.distinct, deduplicate_areas(runs), ANALYSIS_KEY
    )
    latest_runs = materialize(
        get_latest_records(overlaps, ["question_id"], "newest").select(
            "question_id", "newest.run_id", *AREA_KEY, *OLD_BOUNDS
        )
    )
    max_k = get_max_k(latest_runs)

    stored_cells = materialize(
        latest_entries(entries).select("run_id", *BOUNDS, "topics")
    )
    areas = latest_runs.select("question_id", "run_id", "k", *BOUNDS)
    cell_overlaps = join_overlapping_rectangles(
        areas, stored_cells, ["run_id"]
    ).withColumn("f", F.expr(overlap_fraction(OLD_BOUNDS)))
    old_topics = scale_topic_weights(cell_overlaps, "question_id", "k")

    pyramid = TermPyramid(documents, tokenizer)
    uncovered = pyramid.pieces(latest_runs, _region_relative_to_old_area).where(
        f"NOT {holds_point(*OLD_BOUNDS)}"
    )
    counts = pyramid.term_counts(uncovered, ["question_id", "k"])
    # Terms outside the uncovered area's top k rank below k labels regardless of the old topics.
    rank_terms = partial(weighted_top_terms, group=["question_id", "k"])
    new_topics = top_k_with_group_limits(
        counts, max_k, rank_terms, "term_rank"
    ).selectExpr("question_id", "k", "term AS label", "weight")
    merged = top_labels_by_weight(
        old_topics.unionByName(new_topics), ["question_id"], max_k
    )
    return unique_requests.answer(
        merged.join(latest_runs.select("question_id", "run_id"), "question_id")
    )


def regrid_accuracy(
    documents: DataFrame, old_grid: Grid, new_grid: Grid, tokenizer: Tokenizer, k: int
) -> DataFrame:
    """Compare each new cell's exact top terms with those approximated from the old grid.

    Returns them as `fresh` and `merged` respectively, with the number in common as `n_shared`.
    """
    assigned_docs = documents.selectExpr(
        "text",
        f"{old_grid.cell_or_null} AS old_cell_id",
        f"{new_grid.cell_or_null} AS new_cell_id",
    )
    pair_counts = materialize(
        term_counts(assigned_docs, tokenizer, ["old_cell_id", "new_cell_id"])
    )

    def compute_topics(cell_id_col: str) -> DataFrame:
        counts = (
            pair_counts.where(f"{cell_id_col} IS NOT NULL")
            .groupBy(F.col(cell_id_col).alias("cell_id"), "term")
            .agg(F.sum("term_count").alias("term_count"))
        )
        return collect_terms_as_topics(weighted_top_terms(counts, k))

    old_cells = compute_topics("old_cell_id").selectExpr("topics", *old_grid.cell_shape)
    candidates = scale_topic_weights(
        explode_to_grid(old_cells, new_grid, "topics"), "cell_id", f"{k} AS k"
    )
    merged = (
        top_labels_by_weight(candidates, ["cell_id"], k)
        .groupBy("cell_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(topic_rank, label))).label AS merged"
            )
        )
    )
    return (
        compute_topics("new_cell_id")
        .join(merged, "cell_id", "left")
        .selectExpr(
            "cell_id", "topics.label AS fresh", "ifnull(merged, array()) AS merged"
        )
        .selectExpr("*", "size(array_intersect(fresh, merged)) AS n_shared")
    )
