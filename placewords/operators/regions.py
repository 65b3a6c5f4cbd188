"""Spatial comparisons between requested areas and the areas of previous runs.

All operators expect valid requests and runs, and compare those with the same dataset and `k`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewords.functions.rectangles import (
    BOUNDS,
    INTERSECTION_BOUNDS,
    OLD_BOUNDS,
    overlap_fraction,
    rectangle_area,
)
from placewords.operators.joins import salted_join
from placewords.operators.range_sums import sum_in_rectangles
from placewords.operators.ranking import partition_by_range, running_sum
from placewords.operators.requests import ANALYSIS_KEY, DistinctRequests, measure_grids
from placewords.operators.spatial_joins import (
    join_overlapping_rectangles,
    join_points_to_rectangles,
)
from placewords.storage import materialize

AREA_KEY = (*ANALYSIS_KEY, *BOUNDS)
GRID_KEY = (*AREA_KEY, "cut_step")

_INTERSECTION_AS_BOUNDS = tuple(
    f"{expr} AS {name}" for expr, name in zip(INTERSECTION_BOUNDS, BOUNDS)
)


def deduplicate_areas(runs: DataFrame) -> DataFrame:
    """Return one row per area, with `n_runs` and its `newest` run as `struct<started_at, run_id>`."""
    return runs.groupBy(*AREA_KEY).agg(
        F.expr("count(*) AS n_runs"),
        F.expr("max(struct(started_at, run_id)) AS newest"),
    )


def match_regions(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Return requests with an exact area match, with `n_runs`, latest `run_id` and `same_grid`."""
    deduped = DistinctRequests(requests, [*AREA_KEY, "step"])
    known_grids = (
        measure_grids(runs).selectExpr(*GRID_KEY, "true AS is_known").distinct()
    )
    matches = (
        salted_join(
            deduped.distinct, deduplicate_areas(runs), AREA_KEY, spread_by=["step"]
        )
        .transform(measure_grids)
        .join(known_grids, list(GRID_KEY), "left")
        .selectExpr(
            "question_id",
            "n_runs",
            "newest.run_id",
            "is_known IS NOT NULL AS same_grid",
        )
    )
    return deduped.answer(matches)


def intersect_regions(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each request-run intersection, with its fraction of the run (`f`) and the request."""
    pairs = join_overlapping_rectangles(
        requests.select("request_id", *AREA_KEY),
        runs.select("run_id", *AREA_KEY),
        ANALYSIS_KEY,
    )
    return pairs.selectExpr(
        "request_id",
        "run_id",
        *_INTERSECTION_AS_BOUNDS,
        f"{rectangle_area(*INTERSECTION_BOUNDS)} AS common_area",
        f"{overlap_fraction(OLD_BOUNDS)} AS f",
        f"{overlap_fraction(BOUNDS)} AS request_share",
    )


def _get_covered_rectangles(areas: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each area's covered rectangles, plus zero-width sentinels at its left and right edges.

    The sentinels ensure that every uncovered interval lies between two rectangles. Areas fully
    covered by a single run are excluded.
    """
    is_contained = (
        "old_tlx <= tlx AND old_tly >= tly AND old_brx >= brx AND old_bry <= bry"
    )
    overlaps = materialize(
        join_overlapping_rectangles(
            areas, runs.select(*AREA_KEY).distinct(), ANALYSIS_KEY
        ).selectExpr(
            "question_id", *_INTERSECTION_AS_BOUNDS, f"{is_contained} AS is_whole"
        )
    )
    sentinels = areas.selectExpr("*", "explode(array(tlx, brx)) AS x").selectExpr(
        "question_id", "x AS tlx", "tly", "x AS brx", "bry"
    )
    fully_covered = overlaps.where("is_whole").select("question_id")
    return (
        overlaps.drop("is_whole")
        .unionByName(sentinels)
        .join(fully_covered, "question_id", "left_anti")
    )


def _preceding_max_right_edge(*partition_cols: str) -> str:
    """Return SQL for the maximum right edge of the preceding rectangles, ordered left to right."""
    return f"""max(brx) OVER (PARTITION BY {", ".join(partition_cols)} ORDER BY tlx, brx
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def _get_band_intervals(covers: DataFrame) -> DataFrame:
    """Return the covered intervals `tlx, brx` of each `band`.

    Each rectangle spans `[first_band, end_band)`. Exploding it to every band would be quadratic, so
    it is first split into aligned blocks of 1, 2, 4, ... bands, and overlaps are merged per block.
    """
    blocks_expr = """flatten(transform(sequence(0, int(log2(end_band))), level -> transform(
        filter(
            array(shiftright(first_band - 1, level) + 1, shiftright(end_band, level) - 1),
            (place, i) -> place % 2 != i AND shiftleft(place, level) >= first_band
                AND shiftleft(place + 1, level) <= end_band),
        place -> struct(shiftleft(place, level) AS top, shiftleft(place + 1, level) AS below))))"""
    block_key = ["question_id", "top", "below"]
    start_marker = (
        f"if(tlx <= {_preceding_max_right_edge(*block_key)}, NULL, tlx) AS opening"
    )
    interval_start = f"max(opening) OVER (PARTITION BY {', '.join(block_key)} ORDER BY tlx, brx) AS stretch"
    return (
        covers.selectExpr("question_id", "tlx", "brx", f"inline({blocks_expr})")
        .repartition(*block_key)
        .selectExpr("*", start_marker)
        .selectExpr("*", interval_start)
        .groupBy(*block_key, "stretch")
        .agg(F.max("brx").alias("brx"))
        .selectExpr("*", "stretch AS tlx", "explode(sequence(top, below - 1)) AS band")
    )


def subtract_regions(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Split each request's uncovered area into rectangles, numbered top to bottom, left to right.

    A request is split into horizontal bands at the edges of its overlaps. A left-to-right sweep
    then finds the gaps in each band. Bands and pieces are numbered using range partitions, so a
    request with many overlaps is distributed across tasks.
    """
    deduped = DistinctRequests(requests, AREA_KEY)
    covered = materialize(_get_covered_rectangles(deduped.distinct, runs))
    endpoints = covered.selectExpr("*", "explode(array(tly, bry)) AS y")
    edge_key = ["question_id", "y"]
    band_key = ["question_id", "band"]
    # The n-th distinct edge from the top is where band n starts and band n - 1 ends.
    partitioned = partition_by_range(
        endpoints.groupBy(edge_key).count(), "question_id", F.desc("y")
    )
    edges = materialize(
        running_sum(partitioned, ["question_id"], "part", "y DESC", {"band": "1"})
    )
    bands = edges.join(
        edges.selectExpr("question_id", "band - 1 AS band", "y AS next_y"), band_key
    )
    gaps = materialize(
        salted_join(endpoints, edges, edge_key, spread_by=BOUNDS, key_counts=edges)
        .groupBy("question_id", *BOUNDS)
        .agg(F.min("band").alias("first_band"), F.max("band").alias("end_band"))
        .transform(_get_band_intervals)
        .repartition(*band_key)
        .selectExpr(
            *band_key,
            f"{_preceding_max_right_edge(*band_key)} AS gap_start",
            "tlx AS gap_end",
        )
        .where("gap_start < gap_end")
        .join(bands, band_key)
    )
    numbered = running_sum(gaps, ["question_id"], "part", "band, gap_start", {"n": "1"})
    pieces = numbered.selectExpr(
        "question_id",
        "int(n - 1) AS piece_no",
        "gap_start AS tlx",
        "y AS tly",
        "gap_end AS brx",
        "next_y AS bry",
    )
    return deduped.answer(pieces)


def region_corners(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each request's four corners, with `n_runs`, the number of runs containing each."""
    corners = requests.selectExpr(
        "request_id",
        *ANALYSIS_KEY,
        """stack(4, 0, 'TL', tlx, tly, 1, 'TR', brx, tly, 2, 'BL', tlx, bry, 3, 'BR', brx, bry)
            AS (corner_no, corner, x, y)""",
    )
    point_key = [*ANALYSIS_KEY, "x", "y"]
    areas = deduplicate_areas(runs).drop("newest")
    run_counts = (
        join_points_to_rectangles(
            corners.select(point_key).distinct(), areas, ANALYSIS_KEY
        )
        .groupBy(point_key)
        .agg(F.sum("n_runs").alias("n_runs"))
    )
    return salted_join(
        corners, run_counts, point_key, ["request_id"], "left"
    ).selectExpr(
        "request_id", "corner_no", "corner", "x", "y", "ifnull(n_runs, 0) AS n_runs"
    )


def join_documents_to_runs(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """Join each document to every run of its dataset that contains it, with an `on_edge` flag."""
    pairs = join_points_to_rectangles(
        documents.select("doc_id", "dataset_id", "x", "y"),
        runs.select("run_id", "dataset_id", *BOUNDS),
        ["dataset_id"],
        "doc_id",
    )
    return pairs.selectExpr(
        "doc_id", "run_id", "x IN (tlx, brx) OR y IN (tly, bry) AS on_edge"
    )


def count_uncovered_documents(
    requests: DataFrame, runs: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return `n_docs`, `n_uncovered` (documents outside all runs) and `covered_share` per request.

    Coverage is computed once per distinct point, before the join to requests.
    """
    point_key = ["dataset_id", "x", "y"]
    point_counts = documents.groupBy(point_key).count()
    coverage = (
        join_points_to_rectangles(
            point_counts, runs.select(*AREA_KEY).distinct(), ["dataset_id"]
        )
        .select(*point_key, "k")
        .distinct()
        .groupBy(point_key)
        .agg(F.collect_set("k").alias("covered_for"))
    )
    deduped = DistinctRequests(requests, AREA_KEY)
    counts = (
        join_points_to_rectangles(
            point_counts.join(coverage, point_key, "left"),
            deduped.distinct,
            ["dataset_id"],
        )
        .groupBy("question_id")
        .agg(
            F.expr("sum(count) AS n_docs"),
            F.expr("sum(if(array_contains(covered_for, k), 0, count)) AS n_uncovered"),
        )
        .selectExpr("*", "(n_docs - n_uncovered) / n_docs AS covered_share")
    )
    return deduped.answer(counts, "left").fillna(0, ["n_docs", "n_uncovered"])


def request_sizes(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Return `n_docs` and `n_chars` within each request's area, across all datasets."""
    deduped = DistinctRequests(requests, BOUNDS)
    sizes = documents.selectExpr("x", "y", "1 AS n_docs", "length(text) AS n_chars")
    return deduped.answer(
        sum_in_rectangles(sizes, deduped.distinct, "question_id", ["n_docs", "n_chars"])
    )
