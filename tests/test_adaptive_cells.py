"""Tests for assigning documents to the leaf cells of an adaptive grid."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from placewords.operators.cells import build_adaptive_cells, assign_adaptive_cells
from placewords.queries.defaults import build_map_grid
from placewords.storage import materialize
from tests.helpers import as_if_large, collect_sorted_rows

GRID, MAX_DEPTH = build_map_grid(100), 8


@pytest.fixture(scope="module")
def documents(spark):
    """Return points skewed toward one corner, plus boundary, out-of-bounds and null coordinates."""
    points = [(i**2 / 9, j**2 / 9) for i in range(31) for j in range(31)]
    points += [(50.0, 50.0), (50.0, 50.0), (25.0, 12.5), (101.0, 5.0), (None, 5.0)]
    rows = [(doc_id, *point) for doc_id, point in enumerate(points)]
    return spark.createDataFrame(rows, "doc_id bigint, x double, y double")


@pytest.fixture(scope="module")
def leaves(documents):
    return materialize(build_adaptive_cells(documents, GRID, 10, MAX_DEPTH))


def test_assignment_broadcasts_only_leaf_cells(documents, leaves):
    with patch.object(F, "broadcast", wraps=F.broadcast) as broadcast_spy:
        assigned_df = assign_adaptive_cells(documents, leaves, GRID, MAX_DEPTH)
    assert [call.args[0].count() for call in broadcast_spy.call_args_list] == [
        leaves.count()
    ]
    counts_df = assigned_df.groupBy("depth", "cell_id").count()
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        leaves, "depth", "cell_id", "n_docs"
    )


def test_assignment_is_unchanged_when_leaves_exceed_broadcast_threshold(
    spark, documents, leaves
):
    expected_df = assign_adaptive_cells(documents, leaves, GRID, MAX_DEPTH)
    with as_if_large(spark):
        assigned_df = assign_adaptive_cells(documents, leaves, GRID, MAX_DEPTH)
    assert assigned_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(assigned_df) == collect_sorted_rows(expected_df)
