"""Check Grid objects and per-request grids against exact rational arithmetic."""

import random
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from placewords import Area, Grid, Tokenizer
from placewords.operators import blending, cells, regions, requests
from placewords.plans.reports import validate_and_quarantine_requests
from placewords.sources.tables import SCHEMAS
from tests.helpers import march_timestamp, collect_sorted_rows

NAN, INF = float("nan"), float("inf")
AREA_10X10 = Area(0, 10, 10, 0)
REQUEST_SCHEMA = (
    "request_id long, dataset_id long, k int, tlx double, tly double, brx double, bry double, "
    "step double"
)


def compute_exact_cells(tlx, tly, brx, bry, step) -> list[tuple]:
    tlx, tly, brx, bry, step = (
        Fraction(str(value)) for value in (tlx, tly, brx, bry, step)
    )
    side = min(step, brx - tlx, tly - bry)
    return [
        (
            tlx + col * side,
            tly - row * side,
            tlx + (col + 1) * side,
            tly - (row + 1) * side,
        )
        for row in range((tly - bry) // side)
        for col in range((brx - tlx) // side)
    ]


def assign_points_to_cells(spark, points, grid) -> dict:
    points_df = spark.createDataFrame(points, "x double, y double")
    return {
        (x, y): cell_id
        for x, y, cell_id in cells.assign_cells(points_df, grid).collect()
    }


def test_points_on_shared_edges_are_assigned_to_left_or_upper_cell(spark):
    expected = {
        (0.0, 10.0): 0,
        (5.0, 5.0): 0,
        (7.0, 5.0): 1,
        (5.0, 2.0): 2,
        (10.0, 0.0): 3,
    }
    unmatched_points = [
        (11.0, 5.0),
        (None, 1.0),
        (1.0, NAN),
        (NAN, 1.0),
        (-INF, 1.0),
        (1e300, 1e300),
    ]
    assert (
        assign_points_to_cells(
            spark, [*expected, *unmatched_points], Grid(AREA_10X10, 5)
        )
        == expected
    )


def test_partial_cells_are_dropped_or_clipped(spark):
    points = [(8.0, 2.0), (9.0, 9.0), (10.0, 0.0)]
    assert assign_points_to_cells(spark, points, Grid(AREA_10X10, 4)) == {(8, 2): 3}
    assert assign_points_to_cells(spark, points, Grid(AREA_10X10, 4, "clip")) == {
        (8, 2): 4,
        (9, 9): 2,
        (10, 0): 8,
    }
    assert collect_sorted_rows(cells.grid_cells(spark, Grid(AREA_10X10, 4, "clip")))[
        -1
    ] == (8, 8, 2, 10, 0, 0, 0)


@pytest.mark.parametrize(
    "arguments",
    [
        (41.1, 0.3, 41.4, 0, 0.1),
        (-2.1, 0.7, 2.2, -1.4, 0.7),
        (0, 10, 10, 0, 50),
        (4e10, 4e10, 4e10 + 9.9, 4e10 - 6.6, 3.3),
        (0, 3e-9, 3e-9, 0, 1e-9),
        (0, 3e-30, 3e-30, 0, 1e-30),
    ],
)
def test_points_on_and_near_edges_are_assigned_to_first_containing_cell(
    spark, arguments
):
    exact_cells = compute_exact_cells(*arguments)
    epsilon = (exact_cells[0][2] - exact_cells[0][0]) / 1000
    points = {
        (float(bounds[i] + dx), float(bounds[j] + dy))
        for bounds in exact_cells
        for i, j in ((0, 1), (2, 3))
        for dx in (-epsilon, 0, epsilon)
        for dy in (-epsilon, 0, epsilon)
    }
    expected = {}
    for cell_id, (tlx, tly, brx, bry) in enumerate(exact_cells):
        for x, y in points:
            if tlx <= Fraction(str(x)) <= brx and bry <= Fraction(str(y)) <= tly:
                expected.setdefault((x, y), cell_id)
    assert (
        assign_points_to_cells(
            spark, list(points), Grid(Area(*arguments[:4]), arguments[4])
        )
        == expected
    )


@pytest.mark.parametrize(
    "corners", [(0, 0, 1, 0), (1, 1, 0, 0), (0, 0, 1, 1), (0, NAN, 1, 0)]
)
def test_degenerate_inverted_and_nan_areas_are_rejected(corners):
    with pytest.raises(ValueError):
        Area(*corners)


@pytest.mark.parametrize("step", [0, -1, NAN, INF])
def test_steps_must_be_positive_and_finite(step):
    with pytest.raises(ValueError):
        Grid(AREA_10X10, step)


@given(st.integers(-999, 999), st.integers(1, 999), st.integers(1, 50))
def test_width_of_n_decimal_steps_has_n_columns(left, step, n):
    area = Area(left / 100, 1000, (left + n * step) / 100, 0)
    assert Grid(area, step / 100).n_cols == Grid(area, step / 100, "clip").n_cols == n


def test_request_grids_match_exact_fractions(spark):
    rng = random.Random(1)
    grid_specs = [
        (0.0, 7.0, 13.0, 0.0, 0.1),
        (0.1, 1.0, 0.30000000000000004, 0.0, 1e300),
    ]
    for _ in range(40):
        x, y, width, height = (rng.randint(low, 300) for low in (-300, -300, 40, 40))
        step = rng.randint(20, 400)
        grid_specs.append(
            (x / 10, y / 10, (x + width) / 10, (y - height) / 10, step / 10)
        )
    requests_df = spark.createDataFrame(
        [(i, 1, 5, *spec) for i, spec in enumerate(grid_specs)], REQUEST_SCHEMA
    )
    cells_df = requests.explode_grid_cells(
        requests.with_grid(requests_df), "request_id"
    )
    assert collect_sorted_rows(
        cells_df, "request_id", "cell_id", "tlx", "tly", "brx", "bry"
    ) == [
        (request_id, cell_id, *map(float, bounds))
        for request_id, spec in enumerate(grid_specs)
        for cell_id, bounds in enumerate(compute_exact_cells(*spec))
    ]


def test_grids_stay_exact_for_high_precision_and_extreme_values(spark):
    grid_specs = [
        (0.0, 0.01, 1.0, 0.0, 1 / 300),
        (0.0, 0.003, 1.0, 0.0, 0.0010000000000000002),
        (0.0, 2e18, 2e18, 0.0, 1e18),
        (-1.5e308, 1e308, 1.5e308, -1e308, 1e308),
        (1e-300, 3e-300, 4e-300, 0.0, 1.1e-300),
        (0.1 + 0.2 - 0.3, 100.0, 100.0, 0.0, 25.0),
    ]
    requests_df = spark.createDataFrame(
        [(i, 1, 5, *spec) for i, spec in enumerate(grid_specs)], REQUEST_SCHEMA
    )
    grids_df = requests.with_grid(requests_df)
    cell_rows = collect_sorted_rows(requests.explode_grid_cells(grids_df, "request_id"))
    for row, spec in zip(sorted(grids_df.collect()), grid_specs):
        exact_cells, grid = compute_exact_cells(*spec), Grid(Area(*spec[:4]), spec[4])
        expected_bounds = [tuple(map(float, bounds)) for bounds in exact_cells]
        assert row.used_step == float(exact_cells[0][2] - exact_cells[0][0])
        assert (row.n_cols, row.n_rows) == (grid.n_cols, grid.n_rows)
        assert [
            cell[4:8] for cell in cell_rows if cell[0] == row.request_id
        ] == expected_bounds
        assert [
            cell[1:5] for cell in collect_sorted_rows(cells.grid_cells(spark, grid))
        ] == expected_bounds


@pytest.mark.parametrize(
    "asked", [(0.0, 1.0, 1.0, 0.0, 1e-30), (-1e300, 1.0, 1e300, 0.0, 1.0)]
)
def test_grid_exceeding_cell_or_precision_limit_is_rejected(asked):
    with pytest.raises(ValueError, match="too many cells or digits"):
        Grid(Area(*asked[:4]), asked[4])


EXTREME_GRIDS = [
    (0.1 + 0.2 - 0.3, 1e6, 1e6, 0.0, 250_000.0),
    (-5e-324, 1e300, 3e300, -1e-300, 1e305),
    (1e-40, 1.0, 70.0, -1e-40, 1.0),
]


def create_requests_df(spark, grid_specs):
    return spark.createDataFrame(
        [(i, 1, 5, *spec) for i, spec in enumerate(grid_specs)], REQUEST_SCHEMA
    )


def test_high_precision_or_oversized_requests_do_not_fail_the_batch(spark, tmp_path):
    normal_spec = (0.0, 10.0, 10.0, 0.0, 5.0)
    oversized_specs = [(0.0, 1e-20, 1.0, 0.0, 1e-30)]
    oversized_specs += [(-1e300, 1.0, 1e300, 0.0, 1.0), (0.0, 2.0, 9.2e18, 0.0, 1.0)]
    requests_df = create_requests_df(
        spark,
        [normal_spec, *EXTREME_GRIDS, *oversized_specs, (0.0, 1.0, 1.0, 0.0, 0.0)],
    )
    validated_df = validate_and_quarantine_requests(requests_df, f"{tmp_path}/bad")
    assert [
        row[1:]
        for row in collect_sorted_rows(
            validated_df, "request_id", "used_step", "n_cols", "n_rows"
        )
    ] == [
        *((5, 2, 2), (250_000, 3, 4), (1e300, 2, 1), (1, 69, 1)),
        *((1e-30, None, 10**10), (1, None, 1), (1, 92 * 10**17, 2), (None, None, None)),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/bad"), "request_id", "verdict", "reason"
    ) == [
        *((request_id, "ok", "too_many_cells") for request_id in (4, 5, 6)),
        (7, "bad_step", "bad_step"),
    ]
    cells_df = requests.explode_grid_cells(
        requests.with_grid(requests_df), "request_id"
    )
    assert collect_sorted_rows(
        cells_df, "request_id", "cell_id", "tlx", "tly", "brx", "bry"
    ) == [
        (request_id, cell_id, *map(float, bounds))
        for request_id, spec in enumerate([normal_spec, *EXTREME_GRIDS])
        for cell_id, bounds in enumerate(compute_exact_cells(*spec))
    ]


def test_high_precision_grid_supports_term_counts_matching_and_regridding(spark):
    requests_df = create_requests_df(
        spark, [EXTREME_GRIDS[0], (*EXTREME_GRIDS[0][:4], 500_000.0)]
    )
    points = [
        (0.0, 9e5, "before"),
        (2.5e5, 7.5e5, "edge"),
        (7.5e5, 0.0, "far"),
        (8e5, 0.0, "past"),
    ]
    documents_df = spark.createDataFrame(points, "x double, y double, text string")
    top_terms_df = requests.top_terms_per_request(
        requests_df, documents_df.selectExpr("*", "1L dataset_id"), Tokenizer()
    )
    top_terms = collect_sorted_rows(top_terms_df, "request_id", "cell_id", "term")
    assert top_terms == [(0, 0, "edge"), (0, 11, "far"), (1, 0, "edge")]

    runs_df = requests_df.where("request_id = 0").selectExpr(
        "*", "0L AS run_id", "now() AS started_at"
    )
    matches_df = regions.match_regions(requests_df, runs_df.drop("request_id"))
    assert collect_sorted_rows(matches_df, "request_id", "same_grid") == [
        (0, True),
        (1, False),
    ]
    computed_cell = (
        1,
        0,
        0,
        1,
        5,
        0.0,
        1e6,
        2.5e5,
        8.75e5,
        True,
        True,
        [(0, "lake", 1.0)],
        march_timestamp(2),
    )
    computed_cells_df = spark.createDataFrame(
        [computed_cell], SCHEMAS["computed_cells"]
    )
    cell_weights = collect_sorted_rows(
        blending.regrid_topics(runs_df, computed_cells_df, [50]), "cell_id", "weight"
    )
    assert cell_weights == [(0, 0.5), (1, 0.5)]


def test_first_failed_validation_determines_verdict(spark):
    request_rows = [
        (1, None, 0, 1.0, 1.0, 0.0, 0.0, 1.0),
        (2, 1, 5, 0.0, INF, 1.0, 0.0, 1.0),
        (3, 1, 0, 0.0, 1.0, 0.0, 0.0, 0.0),
        (4, 1, 0, 0.0, 1.0, 1.0, 0.0, -0.0),
        (5, 1, 0, 0.0, 1.0, 1.0, 0.0, 9.0),
        (6, 1, 1, 0.0, 1.0, 1.0, 0.0, 9.0),
    ]
    validated_df = requests.with_verdict(
        spark.createDataFrame(request_rows, REQUEST_SCHEMA)
    )
    verdicts = [
        verdict
        for _, verdict in collect_sorted_rows(validated_df, "request_id", "verdict")
    ]
    assert verdicts == ["missing", "missing", "bad_area", "bad_step", "bad_k", "ok"]


def test_adaptive_cells_stop_at_max_depth_and_keep_all_valid_points(spark):
    points = [(1.0, 9.0)] * 6 + [(9.0, 1.0), (9.0, 9.0), (NAN, 1.0)]
    points_df = spark.createDataFrame(points, "x double, y double")
    assert collect_sorted_rows(
        cells.build_adaptive_cells(
            points_df, Grid(AREA_10X10, 10), parts=4, max_depth=2
        )
    ) == [
        (1, 1, 5, 10, 10, 5, 1),
        (1, 3, 5, 5, 10, 0, 1),
        (2, 0, 0, 10, 2.5, 7.5, 6),
    ]
