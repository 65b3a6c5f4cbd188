"""Exact cosine similarity between the term frequency vectors of cells.

A self-join on term would produce a row for every cell pair and shared term. Instead, the
vocabulary is partitioned across tasks, and each computes the Gram matrix of its slice of the
term-by-cell matrix. Spark then sums one partial dot product per slice and cell pair.
"""

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewords.operators.ranking import top_k_by_score
from placewords.storage import materialize

# Cells per dense matrix block. Bounds task memory regardless of grid size.
CELLS_PER_BLOCK = 512

_TOLERANCE = 1e-12


def _compute_partial_dot_products(
    slices: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slices:
        postings = batch["uses"].flatten()
        term_idx = pc.list_parent_indices(batch["uses"]).to_numpy()
        count = postings.field("term_count").to_numpy()
        cell_ids, cell_idx = np.unique(
            postings.field("cell_id").to_numpy(), return_inverse=True
        )
        block_starts = range(0, len(cell_ids), CELLS_PER_BLOCK)
        for left_start, right_start in combinations_with_replacement(block_starts, 2):
            left, right = (
                _build_dense_block(term_idx, cell_idx, count, start)
                for start in (left_start, right_start)
            )
            products = np.triu(left.T @ right, left_start - right_start + 1)
            rows, columns = np.nonzero(products)
            yield pa.record_batch(
                {
                    "low_id": cell_ids[left_start + rows],
                    "high_id": cell_ids[right_start + columns],
                    "product": products[rows, columns],
                }
            )


def _build_dense_block(
    term_idx: np.ndarray, cell_idx: np.ndarray, count: np.ndarray, start: int
) -> np.ndarray:
    """Build the dense term-by-cell matrix for the block of cells beginning at index `start`."""
    in_block = (cell_idx >= start) & (cell_idx < start + CELLS_PER_BLOCK)
    matrix = np.zeros((term_idx[-1] + 1, cell_idx[in_block].max() - start + 1))
    matrix[term_idx[in_block], cell_idx[in_block] - start] = count[in_block]
    return matrix


def find_similar_cells(counts: DataFrame, k: int) -> DataFrame:
    """Return each cell's `k` most similar cells: `other_cell_id, similarity, similar_rank`.

    Pairs of cells with no terms in common have zero similarity and are omitted.
    """
    counts = materialize(counts)
    norms = counts.groupBy("cell_id").agg(
        F.expr("sqrt(sum(pow(term_count, 2))) AS norm")
    )
    similarities = (
        counts.groupBy("term")
        .agg(F.expr("collect_list(struct(cell_id, term_count)) AS uses"))
        .where("size(uses) > 1")
        .select("uses")
        .mapInArrow(
            _compute_partial_dot_products,
            "low_id bigint, high_id bigint, product double",
        )
        .groupBy("low_id", "high_id")
        .agg(F.sum("product").alias("product"))
        .selectExpr(
            "product",
            "stack(2, low_id, high_id, high_id, low_id) AS (cell_id, other_cell_id)",
        )
        .join(norms, "cell_id")
        .join(norms.toDF("other_cell_id", "other_norm"), "other_cell_id")
        .withColumn("similarity", F.expr("least(product / (norm * other_norm), 1)"))
        .select("cell_id", "other_cell_id", "similarity")
    )
    return top_k_by_score(
        similarities,
        ["cell_id"],
        "similarity",
        "other_cell_id",
        k,
        _TOLERANCE,
        "similar_rank",
    )
