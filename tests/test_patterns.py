"""Tests for frequent itemsets, cell similarity and zones against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from placewords import Area, Grid
from placewords.operators import similarity
from placewords.operators.itemsets import find_frequent_itemsets
from placewords.operators.zones import label_zones
from tests.helpers import collect_sorted_rows


def test_frequent_itemsets_are_exact_across_shards_with_duplicate_baskets(spark):
    rng = random.Random(10)
    baskets = [rng.choices("abcdefgh|'", k=5) for _ in range(209)]
    groups = {0: baskets[:200], 1: baskets[200:]}
    groups[0] += [list("abcdefghijkl")] * 100
    rows = [
        (g, 1000 * g + n, terms) for g in groups for n, terms in enumerate(groups[g])
    ]
    df = spark.createDataFrame(rows, "g long, doc_id long, terms array<string>")
    actual = find_frequent_itemsets(
        df, "g", 4, min_docs=2, min_support=0.07, shard_terms=999
    )

    counts = Counter(
        (g, subset)
        for g, _, terms in rows
        for size in range(1, 5)
        for subset in combinations(sorted(set(terms)), size)
    )
    assert collect_sorted_rows(actual, "g", "terms", "n_docs", "support") == sorted(
        (g, list(subset), count, count / len(groups[g]))
        for (g, subset), count in counts.items()
        if count >= 2 and count * 100 >= 7 * len(groups[g])
    )


def test_similarities_are_exact_across_cell_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "CELLS_PER_BLOCK", 4)
    vectors = np.random.default_rng(11).integers(-40, 30, (11, 60)).clip(0)
    rows = [(3 * c, f"t{t}", int(n)) for (c, t), n in np.ndenumerate(vectors) if n]
    counts = spark.createDataFrame(
        [*rows, (99, "alone", 4 * 10**12)], "cell_id long, term string, term_count long"
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 2 * np.eye(11)
    actual = similarity.find_similar_cells(counts, k=10)
    assert collect_sorted_rows(
        actual, "cell_id", "similar_rank", "other_cell_id", "similarity"
    ) == [
        (3 * cell, rank, 3 * other, pytest.approx(cosines[cell, other]))
        for cell in range(11)
        for rank, other in enumerate(np.argsort(-cosines[cell])[:10], 1)
    ]


def test_zones_connect_across_tiles_without_diagonals_or_wraparound(spark):
    rng = random.Random(12)
    n_rows, n_cols = 9, 13
    labels = {
        (row, col): label
        for row in range(n_rows)
        for col in range(n_cols)
        if (label := rng.choice(["a"] * 6 + ["b"] * 3 + [None]))
    }
    expected = []
    for start, label in labels.items():
        zone = [start]
        for row, col in zone:
            neighbors = [(row + 1, col), (row - 1, col), (row, col + 1), (row, col - 1)]
            zone += [
                cell
                for cell in neighbors
                if labels.get(cell) == label and cell not in zone
            ]
        cell_ids = [row * n_cols + col for row, col in zone]
        expected.append((cell_ids[0], label, min(cell_ids), len(cell_ids)))

    cells = spark.createDataFrame(
        [row[:2] for row in expected], "cell_id long, label string"
    )
    zones = label_zones(cells, Grid(Area(0, n_rows, n_cols, 0), 1), tile_growth=3)
    assert collect_sorted_rows(zones) == expected
