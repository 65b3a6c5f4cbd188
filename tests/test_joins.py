"""Check salted joins, spatial joins and range sums against brute-force Python loops."""

import random
from contextlib import nullcontext

import pytest

from placewords.operators import joins
from placewords.operators.range_sums import sum_in_rectangles
from placewords.operators.spatial_joins import (
    join_overlapping_rectangles,
    join_points_to_rectangles,
)
from tests.helpers import as_if_large, collect_sorted_rows

NAN, INF = float("nan"), float("inf")
POINT_SCHEMA = "point long, g int, x double, y double"
BOX_SCHEMA = "g int, tlx double, tly double, brx double, bry double"


def generate_boxes(seed: int, count: int) -> list[tuple]:
    """Generate rectangles of widely varying sizes on a coarse grid so that many edges coincide."""
    rng = random.Random(seed)
    boxes = []
    for box_id in range(count):
        x = rng.randint(-16, 16) / 2
        y = rng.randint(-16, 16) / 2
        width, height = (rng.choice([1e-9, 0.5, 1, 2, 8, 500]) for _ in range(2))
        boxes.append((box_id, rng.randint(0, 1), x, y, x + width, y - height))
    return boxes


def generate_points() -> list[tuple]:
    """Generate grid points, a third at the origin, plus some with invalid or extreme coordinates."""
    rng = random.Random(5)
    coordinates = [
        (rng.randint(-20, 20) / 2, rng.randint(-20, 20) / 2) for _ in range(400)
    ]
    coordinates += [(0.0, -0.0)] * 200 + [
        (NAN, 0.0),
        (0.0, NAN),
        (None, 0.0),
        (INF, 0.0),
        (1e300, 0.0),
    ]
    return [
        (point_id, point_id % 2, x, y) for point_id, (x, y) in enumerate(coordinates)
    ]


def box_contains_point(box: tuple, point: tuple) -> bool:
    (*_, tlx, tly, brx, bry), (*_, x, y) = box, point
    return x is not None and tlx <= x <= brx and bry <= y <= tly


@pytest.fixture(params=["broadcast", "salted"])
def either_route(spark, request):
    with as_if_large(spark) if request.param == "salted" else nullcontext():
        yield


def test_salted_join_spreads_hot_key_across_partitions_and_preserves_rows(spark):
    skewed_df = spark.range(900).selectExpr(
        "id", "if(id < 600, 0, nullif(id, 899)) AS key"
    )
    lookup_df = spark.range(700).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS value"
    )
    with as_if_large(spark):
        joined_df = joins.salted_join(skewed_df, lookup_df, ["key"], ["id"], "left")
        actual = collect_sorted_rows(
            joined_df, "key", "id", "value", "spark_partition_id()"
        )
    assert [row[:3] for row in actual] == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert len({partition_id for key, *_, partition_id in actual if key == 0}) >= 4


def test_points_join_to_exactly_their_containing_rectangles(spark, either_route):
    edge_cases = [(0.0, 0.0, 0.0, 0.0), (-INF, 1.0, INF, -1.0), (0.0, NAN, 1.0, 0.0)]
    edge_cases.append((5.0, 1.0, -5.0, 0.0))
    rectangles = generate_boxes(6, 60) + [
        (100 + n, n % 2, *bounds) for n, bounds in enumerate(edge_cases)
    ]
    pairs_df = join_points_to_rectangles(
        spark.createDataFrame(generate_points(), POINT_SCHEMA),
        spark.createDataFrame(rectangles, f"box long, {BOX_SCHEMA}"),
        ["g"],
        point_id="point",
    )
    assert collect_sorted_rows(pairs_df, "point", "box") == [
        (point[0], box[0])
        for point in generate_points()
        for box in rectangles
        if point[1] == box[1] and box_contains_point(box, point)
    ]


def test_overlap_join_returns_each_pair_once(spark, either_route):
    new_boxes = generate_boxes(7, 80)
    old_boxes = [*generate_boxes(8, 80), (99, 0, 1.0, 9.0, 1.0, -9.0)]
    pairs_df = join_overlapping_rectangles(
        spark.createDataFrame(new_boxes, f"new long, {BOX_SCHEMA}"),
        spark.createDataFrame(old_boxes, f"old long, {BOX_SCHEMA}"),
        ["g"],
    )
    assert collect_sorted_rows(pairs_df, "new", "old") == [
        (a[0], b[0])
        for a in new_boxes
        for b in old_boxes
        if a[1] == b[1]
        and max(a[2], b[2]) < min(a[4], b[4])
        and max(a[5], b[5]) < min(a[3], b[3])
    ]


def test_range_sums_include_all_edges(spark):
    rectangles = generate_boxes(9, 150)
    sums_df = sum_in_rectangles(
        spark.createDataFrame(generate_points(), POINT_SCHEMA).selectExpr(
            "*", "1 AS one"
        ),
        spark.createDataFrame(rectangles, f"box long, {BOX_SCHEMA}"),
        "box",
        ["one", "point"],
    )
    point_ids_by_box = [
        [point[0] for point in generate_points() if box_contains_point(box, point)]
        for box in rectangles
    ]
    assert collect_sorted_rows(sums_df) == [
        (box_id, len(ids), sum(ids)) for box_id, ids in enumerate(point_ids_by_box)
    ]
