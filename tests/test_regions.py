"""Tests for region intersection, subtraction and topic blending on synthetic rectangles."""

import random
from itertools import groupby, pairwise

import pytest

from placewords import Area, Grid
from placewords.operators import blending, regions
from placewords.operators.ranking import running_sum
from placewords.sources.tables import SCHEMAS
from tests.helpers import as_if_large, march_timestamp, collect_sorted_rows

BOUND_COLUMNS = ("tlx", "tly", "brx", "bry")
# (request bounds, overlap factor f, uncovered pieces) for the stored region (0, 10, 10, 0).
MOVE_CASES = [
    ((0, 10, 10, 0), 1, []),
    ((-5, 15, 5, 5), 0.25, [(-5, 15, 5, 10), (-5, 10, 0, 5)]),
    ((5, 5, 15, -5), 0.25, [(10, 5, 15, 0), (5, 0, 15, -5)]),
    ((5, 15, 15, 5), 0.25, [(5, 15, 15, 10), (10, 10, 15, 5)]),
    ((-5, 5, 5, -5), 0.25, [(-5, 5, 0, 0), (-5, 0, 5, -5)]),
    ((5, 10, 15, 0), 0.5, [(10, 10, 15, 0)]),
    ((2, 8, 8, 2), 0.36, []),
    (
        (-5, 15, 15, -5),
        1,
        [(-5, 15, 15, 10), (-5, 10, 0, 0), (10, 10, 15, 0), (-5, 0, 15, -5)],
    ),
    ((10, 10, 30, 0), None, [(10, 10, 30, 0)]),
]


def create_requests_df(spark, areas):
    rows = [
        (n, 1, 5, *map(float, area), 1.0, 1, march_timestamp(9))
        for n, area in enumerate(areas)
    ]
    return spark.createDataFrame(rows, SCHEMAS["area_requests"])


def runs(spark, areas):
    rows = [
        (n, 1, 5, *map(float, area), 1.0, march_timestamp(2))
        for n, area in enumerate(areas)
    ]
    other_k_run = (99, 1, 6, -99.0, 99.0, 99.0, -99.0, 1.0, march_timestamp(3))
    return spark.createDataFrame([*rows, other_k_run], SCHEMAS["computed_regions"])


def test_overlap_factor_and_uncovered_pieces_for_each_move(spark):
    inputs = create_requests_df(spark, [move[0] for move in MOVE_CASES]), runs(
        spark, [(0, 10, 10, 0)]
    )
    factors = dict(
        collect_sorted_rows(regions.intersect_regions(*inputs), "request_id", "f")
    )
    assert factors == {
        request_id: f for request_id, (_, f, _) in enumerate(MOVE_CASES) if f
    }
    assert collect_sorted_rows(regions.subtract_regions(*inputs)) == [
        (request_id, piece_no, *piece)
        for request_id, (_, _, pieces) in enumerate(MOVE_CASES)
        for piece_no, piece in enumerate(pieces)
    ]


def test_subtract_regions_handles_adjacent_nested_and_duplicate_runs(spark):
    stored = [(0, 4, 3, 0), (3, 4, 5, 2), (1, 4, 2, 0), (7, 4, 8, 0), (7, 4, 8, 0)]
    pieces = regions.subtract_regions(
        create_requests_df(spark, [(0, 4, 9, 0)]), runs(spark, stored)
    )
    assert [
        row[1:] for row in collect_sorted_rows(pieces, "piece_no", *BOUND_COLUMNS)
    ] == [
        (5, 4, 7, 2),
        (8, 4, 9, 2),
        (3, 2, 7, 0),
        (8, 2, 9, 0),
    ]


def test_subtracting_many_overlapping_runs_matches_raster_reference(spark):
    rng = random.Random(0)
    corners = [(rng.randrange(60), rng.randrange(60)) for _ in range(150)]
    stored = [(x, y + rng.randint(1, 40), x + rng.randint(1, 4), y) for x, y in corners]
    expected = []
    for top, bottom in pairwise(
        sorted({0, 100, *(y for run in stored for y in run[1::2])})[::-1]
    ):
        covered = {
            x
            for tlx, tly, brx, bry in stored
            if tly >= top and bry <= bottom
            for x in range(tlx, brx)
        }
        for is_covered, segment in groupby(range(100), covered.__contains__):
            columns = list(segment)
            if not is_covered:
                expected.append(
                    (0, len(expected), columns[0], top, columns[-1] + 1, bottom)
                )
    pieces = regions.subtract_regions(
        create_requests_df(spark, [(0, 100, 100, 0)]), runs(spark, stored)
    )
    assert collect_sorted_rows(pieces) == expected


def test_skewed_request_is_numbered_across_multiple_partitions(spark, monkeypatch):
    captured_dfs = []

    def capture_running_sum(*args):
        captured_dfs.append(running_sum(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(regions, "running_sum", capture_running_sum)
    diagonal_squares = [(n, n + 1, n + 1, n) for n in range(300)]
    areas = [(0, 300, 300, 0), *((n, n + 2, n + 2, n) for n in range(299))]
    with as_if_large(spark):
        pieces = regions.subtract_regions(
            create_requests_df(spark, areas), runs(spark, diagonal_squares)
        )
        rows = [row[1:] for row in collect_sorted_rows(pieces) if row[0] == 0]
        assignments = [
            set(collect_sorted_rows(df, "question_id", "spark_partition_id()"))
            for df in captured_dfs
        ]
    row_gaps = (((0, n), (n + 1, 300), n) for n in reversed(range(300)))
    expected = [
        (left, n + 1, right, n)
        for *gaps, n in row_gaps
        for left, right in gaps
        if left < right
    ]
    assert rows == [(n, *piece) for n, piece in enumerate(expected)]
    assert [
        sum(question_id == 0 for question_id, _ in pairs) > 1 for pairs in assignments
    ] == [True, True]


@pytest.mark.parametrize("operator", [regions.match_regions, regions.region_corners])
def test_requests_for_hot_area_are_distributed_across_partitions(spark, operator):
    areas = [(0, 10, 10, 0) if n % 3 == 0 else (n, 99, n + 1, 90) for n in range(300)]
    with as_if_large(spark):
        actual = operator(
            create_requests_df(spark, areas), runs(spark, [(0, 10, 10, 0)])
        )
        rows = collect_sorted_rows(
            actual, "request_id", "n_runs", "spark_partition_id()"
        )
    assert {request_id for request_id, n_runs, _ in rows if n_runs} == set(
        range(0, 300, 3)
    )
    assert len({partition_id for _, n_runs, partition_id in rows if n_runs}) > 4


def test_blending_scales_old_topics_and_deduplicates_labels_by_max_weight(spark):
    topic_lists = spark.createDataFrame(
        [
            (0.25, [("lake", 0.8), ("ski", 0.4), (None, 9.0), ("blank", None)]),
            (1.0, [("wine", 0.3), ("ski", 0.15), ("art", 0.05)]),
            (1.0, None),
        ],
        "f double, topics array<struct<label: string, weight: double>>",
    )
    merged = blending.top_labels_by_weight(
        blending.scale_topic_weights(topic_lists, "0 AS g", "3 AS k"), ["g"], 5
    )
    assert collect_sorted_rows(merged, "topic_rank", "label", "weight") == [
        (1, "wine", 0.3),
        (2, "lake", 0.2),
        (3, "ski", 0.15),
    ]


def test_explode_to_grid_apportions_old_cells_by_overlap(spark):
    old_cells = spark.createDataFrame(
        [
            ("wide", 0.05, 0.3, 0.45, 0.2),
            ("aligned", 0.1, 0.1, 0.2, 0.0),
            ("in the leftover strip", 0.3, 1.0, 2.0, 0.0),
        ],
        "name string, tlx double, tly double, brx double, bry double",
    )
    overlaps = collect_sorted_rows(
        blending.explode_to_grid(old_cells, Grid(Area(0, 0.3, 0.35, 0), 0.1), "name")
    )
    assert [row[:2] for row in overlaps] == [
        ("aligned", 7),
        ("wide", 0),
        ("wide", 1),
        ("wide", 2),
    ]
    assert [row[2] for row in overlaps] == pytest.approx([1, 0.125, 0.25, 0.25])
