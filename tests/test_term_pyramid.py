"""Tests for tile-based term counts against per-document counts on synthetic points."""

import random
import re
from collections import Counter
from contextlib import nullcontext
from unittest.mock import patch

import pytest

from placewords import Tokenizer
from placewords.operators import term_pyramid
from placewords.operators.term_pyramid import TermPyramid
from tests.helpers import as_if_large, collect_sorted_rows

NAN, INF = float("nan"), float("inf")
RECTANGLE_SCHEMA = (
    "id long, dataset_id long, tlx double, tly double, brx double, bry double"
)


@pytest.mark.parametrize("has_tiles", [False, True])
@pytest.mark.parametrize("is_large", [False, True])
def test_tiles_and_positions_count_each_document_once(
    spark, monkeypatch, is_large, has_tiles
):
    monkeypatch.setattr(term_pyramid, "POSITIONS_PER_TILE", 2)
    rng = random.Random(0)

    def sample_coordinate() -> float:
        return rng.choice([rng.randint(-16, 16) * 2.0, rng.uniform(-32, 32)])

    points = [
        (rng.choice([1, 1, 2]), sample_coordinate(), sample_coordinate())
        for _ in range(2000)
    ]
    points += [(1, 4.0, 8.0)] * 1000 + [
        (1, 1e300, 0.0),
        (1, -900.0, 5.0),
        (3, 1.0, 1.0),
    ]
    documents = [
        (*point, f"w{rng.randrange(9)} all") for point in [*points, (1, NAN, 0.0)]
    ]
    areas = [
        (1, -INF, INF, INF, -INF),
        (3, 0.0, 1.0, 1.0, 0.0),
        (4, 0.0, 9.0, 9.0, 0.0),
    ]
    areas += [
        (1, 4.0, 30.0, 4.0, -30.0),
        (1, 9.0, 0.0, 0.0, 9.0),
        (1, 0.0, NAN, NAN, 0.0),
    ]
    for _ in range(40):
        (tlx, brx), (bry, tly) = (
            sorted([sample_coordinate(), sample_coordinate()]) for _ in "xy"
        )
        areas.append((rng.choice([1, 2]), tlx, tly, brx, bry))
    expected = Counter(
        (area_id, x > 5, term)
        for area_id, (dataset_id, tlx, tly, brx, bry) in enumerate(areas)
        for doc_dataset_id, x, y, text in documents
        if doc_dataset_id == dataset_id and tlx <= x <= brx and bry <= y <= tly
        for term in text.split()
    )

    documents_df = spark.createDataFrame(
        documents, "dataset_id long, x double, y double, text string"
    )
    rectangles = spark.createDataFrame(
        [(n, *area) for n, area in enumerate(areas)], RECTANGLE_SCHEMA
    )
    with (
        as_if_large(spark) if is_large else nullcontext(),
        patch.object(term_pyramid, "FEWEST_TILES", 1 if has_tiles else 10_000),
    ):
        pyramid = TermPyramid(documents_df, Tokenizer())
        pieces = pyramid.pieces(rectangles, lambda x, _: f"({x} > 5)").selectExpr(
            "*", "x > 5 east"
        )
        counts = pyramid.term_counts(pieces, ["id", "east"]).collect()
    assert {row[:-1]: row.term_count for row in counts} == expected
    n_sizes = pieces.select("piece_side").distinct().count()
    assert n_sizes > 3 if has_tiles else n_sizes == 1


def test_row_count_scales_with_rectangle_perimeter_not_area(spark):
    documents = spark.range(512 * 512).selectExpr(
        "1L AS dataset_id",
        "double(id % 512) AS x",
        "double(id div 512) AS y",
        "'word' AS text",
    )
    squares = [(side, 1, 9.5, 9.5 + side, 9.5 + side, 9.5) for side in (100, 400)]
    pyramid = TermPyramid(documents, Tokenizer())
    partial_counts = pyramid.shares(
        pyramid.pieces(spark.createDataFrame(squares, RECTANGLE_SCHEMA)), ["id"]
    )
    totals = (
        partial_counts.selectExpr("id", "1 AS n", "term_count")
        .groupBy("id")
        .sum("n", "term_count")
    )
    small, large = collect_sorted_rows(totals)
    assert (small[2], large[2]) == (100**2, 400**2)
    assert large[1] < 5 * small[1] and large[1] < 3 * 4 * 400


@pytest.mark.parametrize("most_load", [10, 100, 500_000])
def test_small_datasets_aggregate_without_shuffling_partial_counts(
    spark, monkeypatch, most_load
):
    monkeypatch.setattr(term_pyramid, "DATASET_LOAD", most_load)
    documents = spark.range(110).selectExpr(
        "id div 100 AS dataset_id",
        "double(id % 7) AS x",
        "1D AS y",
        "'red red blue' AS text",
    )
    areas = [(area_id, area_id % 2, 0.0, 2.0, 9.0, 0.0) for area_id in range(4)]
    with as_if_large(spark):
        pyramid = TermPyramid(documents, Tokenizer())
        pieces = pyramid.pieces(spark.createDataFrame(areas, RECTANGLE_SCHEMA))
        counts = pyramid.term_counts(pieces, ["id"])
        actual = sorted(counts.collect())
    assert actual == [
        (area_id, term, n * (10 if area_id % 2 else 100))
        for area_id in range(4)
        for term, n in (("blue", 1), ("red", 2))
    ]
    plan = counts._jdf.queryExecution().executedPlan().toString()
    group_shuffle = re.search(r"Exchange hashpartitioning\(dataset_id#\w+, id#", plan)
    assert bool(group_shuffle) == (most_load < 200)
