"""Test the inverted multi-index against brute-force nearest neighbour search."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from placewords.llm import queries
from placewords.llm.neighbours import (
    IndexSettings,
    MultiIndex,
    cells_by_distance,
    steps_to_reach,
)
from placewords.llm.words import rows_as_lists
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import table, with_conflicting_columns

NAN, INF = float("nan"), float("inf")


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        table(spark, list(rows), "vec_id long, embedding array<double>")
    )


def compute_cosine_similarities(matrix: np.ndarray, query_id: int) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1)
    return (matrix * matrix[query_id]).sum(axis=1) / (norms * norms[query_id])


def find_exact_neighbours(matrix: np.ndarray, query_stride: int) -> list[tuple]:
    rankings = {
        q: np.argsort(-compute_cosine_similarities(matrix, q), stable=True)
        for q in range(0, len(matrix), query_stride)
    }
    return [
        (query_id, rank, neighbour_id)
        for query_id, ranked_ids in rankings.items()
        for rank, neighbour_id in enumerate(ranked_ids[ranked_ids != query_id][:5], 1)
    ]


def recall(actual: list[tuple], ground_truth: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual}
        & {(row[0], row[2]) for row in ground_truth}
    ) / len(ground_truth)


def test_cells_by_distance_yields_each_cell_once_in_summed_distance_order():
    first_distances = np.array([3.0, 0.5, 3.0, 1.0])
    second_distances = np.array([2.0, 0.0, 2.5])
    cells = list(cells_by_distance(first_distances, second_distances))
    cell_distances = np.add.outer(first_distances, second_distances).ravel()
    assert sorted(cells) == list(range(12)) and cell_distances[
        cells
    ].tolist() == sorted(cell_distances)


def test_steps_to_reach_matches_heap_traversal_order():
    rng = np.random.default_rng(0)
    first_distances = rng.uniform(0, 4, 40)
    second_distances = rng.uniform(0, 4, 30)
    probe_order = np.array(list(cells_by_distance(first_distances, second_distances)))
    assert steps_to_reach(
        first_distances, second_distances, probe_order
    ).tolist() == list(range(1, 1201))
    assert steps_to_reach(np.ones(2), np.array([0.0, 1.0]), np.arange(4)).tolist() == [
        2,
        4,
        2,
        4,
    ]


def test_query_meets_recall_target_with_exact_scores(spark, data_dir):
    embeddings_table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    matrix = np.array(embeddings_table["embedding"].to_pylist())
    actual = collect_sorted_rows(queries.nearest_neighbours(spark, data_dir))
    ground_truth = find_exact_neighbours(matrix, 50)
    assert [row[:2] for row in actual] == [row[:2] for row in ground_truth] and recall(
        actual, ground_truth
    ) >= 0.9
    for query_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            compute_cosine_similarities(matrix, query_id)[neighbour_id], abs=1e-14
        )


def test_small_training_sample_meets_recall_on_clustered_vectors_with_duplicates(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(40, 15))[rng.integers(40, size=3000)]
    matrix += rng.normal(0, 0.2, matrix.shape)
    matrix[::3] = matrix[0]
    vectors_df = create_vectors_df(spark, enumerate(matrix.tolist()))
    index = MultiIndex(vectors_df, IndexSettings(sample_rows=800, shard_entries=200))
    queries_df = vectors_df.where("vec_id % 20 = 0")
    ground_truth = find_exact_neighbours(matrix, 20)

    assert index.probes_for(5) < index.n_cells / 4
    assert (
        collect_sorted_rows(index.search(queries_df, 5, index.n_cells).drop("score"))
        == ground_truth
    )
    assert (
        index.recall(queries_df, 5)
        == recall(collect_sorted_rows(index.search(queries_df, 5)), ground_truth)
        >= 0.95
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0, 0.0]),
        (2, [1e300]),
        (3, [3e-300, 4e-300, 0.0]),
        (4, [-2.0, 0.0, 0.0]),
    ]
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [-INF, 1.0]]
    vectors_df = create_vectors_df(
        spark,
        [*valid_rows, valid_rows[2], (None, [1.0]), *enumerate(invalid_vectors, 5)],
    )
    neighbours_df = MultiIndex(vectors_df).search(
        vectors_df.where("vec_id IS NULL OR vec_id NOT IN (2, 4)"), 5
    )
    assert collect_sorted_rows(
        neighbours_df, "query_id", "rank", "vec_id", "round(score, 12)"
    ) == [
        (1, 1, 2, 1),
        (1, 2, 3, 0.6),
        (1, 3, 4, -1),
        (3, 1, 1, 0.6),
        (3, 2, 2, 0.6),
        (3, 3, 4, -0.6),
    ]


def test_fraction_of_cells_probed_decreases_with_table_size(spark, tmp_path):
    probe_fractions = []
    for n_rows in (20_000, 200_000):
        rng = np.random.default_rng(0)
        matrix = rng.normal(size=(20, 16))[rng.integers(20, size=n_rows)]
        matrix += rng.normal(0, 0.5, matrix.shape)
        columns = {"vec_id": np.arange(n_rows), "embedding": rows_as_lists(matrix)}
        pq.write_table(pa.table(columns), tmp_path / f"{n_rows}.parquet")
        vectors_df = spark.read.parquet(f"{tmp_path}/{n_rows}.parquet")
        index = MultiIndex(vectors_df)
        query_stride = n_rows // 50
        probes = index.probes_for(5)
        actual = collect_sorted_rows(
            index.search(vectors_df.where(f"vec_id % {query_stride} = 0"), 5, probes)
        )
        assert recall(actual, find_exact_neighbours(matrix, query_stride)) >= 0.9
        probe_fractions.append(probes / index.n_cells)
    assert probe_fractions[1] < probe_fractions[0] / 2


def test_results_are_independent_of_directory_and_shard_sizes(spark):
    matrix = np.random.default_rng(0).normal(size=(1500, 6))
    matrix[::3] = matrix[0]
    vectors_df = create_vectors_df(spark, enumerate(matrix.tolist()))
    queries_df = vectors_df.where("vec_id % 20 = 0")
    size_limited_index = MultiIndex(
        vectors_df, IndexSettings(directory_slots=7, shard_bytes=50 * 6 * 8)
    )
    auto_sized_index = MultiIndex(vectors_df, IndexSettings(shard_entries=1))
    assert size_limited_index.shard_entries == 50 and auto_sized_index.shard_entries > 1
    assert collect_sorted_rows(
        size_limited_index.search(queries_df, 5, 12)
    ) == collect_sorted_rows(auto_sized_index.search(queries_df, 5, 12))


def test_sparse_index_bounds_directory_size_and_returns_k_neighbours_per_query(spark):
    matrix = np.random.default_rng(0).normal(size=(4000, 4))
    vectors_df = create_vectors_df(spark, enumerate(matrix.tolist()))
    index = MultiIndex(
        vectors_df, IndexSettings(entries_per_cell=0.001, tuning_queries=100)
    )
    assert index.n_cells > 3_000_000 and len(index._offsets.value) <= 2**20 + 1
    queries_df = vectors_df.where("vec_id % 400 = 0")
    ground_truth = find_exact_neighbours(matrix, 400)
    assert recall(collect_sorted_rows(index.search(queries_df, 5)), ground_truth) >= 0.9
    low_probe_results = collect_sorted_rows(index.search(queries_df, 5, probes=100))
    assert [row[:2] for row in low_probe_results] == [row[:2] for row in ground_truth]


def test_oversized_vectors_are_scored_in_full_without_increasing_sample_dimension(
    spark,
):
    matrix = np.random.default_rng(0).normal(size=(500, 4))
    oversized_rows = [(500, [1.0] * 300_000), (501, [-1.0] * 4 + [1.0] * 99_996)]
    vectors_df = create_vectors_df(
        spark, [*enumerate(matrix.tolist()), *oversized_rows]
    )
    index = MultiIndex(vectors_df)
    ((*_, neighbour_id, score),) = index.search(
        vectors_df.where("vec_id = 500"), 1, index.n_cells
    ).collect()
    assert (neighbour_id, score) == (501, pytest.approx(99_992 / 3e10**0.5))
    assert index._sample.shape == (502, 4)


def test_empty_index_returns_no_neighbours(spark):
    assert (
        collect_sorted_rows(
            MultiIndex(create_vectors_df(spark, [])).search(
                create_vectors_df(spark, [(1, [1.0])]), 5
            )
        )
        == []
    )
