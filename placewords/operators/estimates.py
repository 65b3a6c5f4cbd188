"""Approximate aggregates with known error. Tasks shuffle sketches or a sample, not every term."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewords.functions.grid import Grid
from placewords.functions.text import Tokenizer
from placewords.operators.cells import assign_cells, with_zoom_levels
from placewords.operators.ranking import top_k
from placewords.operators.sampling import sample_per_cell
from placewords.operators.terms import explode_terms
from placewords.storage import materialize

# 2^13 registers: a standard error of about 1% in 8 KB.
_HLL_PRECISION = 13
# A frequent-items sketch tracking m terms has a count error of at most 3.5 / m of the stream size.
_FREQUENT_ITEMS_ERROR = 3.5


def estimate_vocabulary_sizes(
    documents: DataFrame, grid: Grid, max_zoom: int, tokenizer: Tokenizer
) -> DataFrame:
    """Return the exact `n_terms` and approximate `vocabulary_size` per zoom level and cell.

    HyperLogLog sketches are built at the finest zoom level and merged for the coarser levels.
    """
    sketches = (
        explode_terms(
            assign_cells(documents, grid.zoomed(max_zoom)), tokenizer, "cell_id"
        )
        .groupBy("cell_id")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("term", _HLL_PRECISION).alias("sketch"),
        )
    )
    return (
        with_zoom_levels(sketches, grid, max_zoom)
        .groupBy("zoom", "cell_id")
        .agg(
            F.expr("sum(n) AS n_terms"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS vocabulary_size"),
        )
    )


def find_heavy_hitters(
    documents: DataFrame, tokenizer: Tokenizer, share: float, error: float
) -> DataFrame:
    """Find the terms whose relative frequency in a cell is at least `share`.

    Every such term is returned, and none below `share - 2 * error`. `cell_terms` is exact, and
    `term_count` is accurate to within `error * cell_terms`.
    """
    if not 0 < 2 * error < share <= 1:
        raise ValueError(
            f"The error {error} must be positive and under half the share {share}"
        )
    max_reported = math.ceil(1 / (share - 2 * error))
    max_tracked = max(max_reported, math.ceil(_FREQUENT_ITEMS_ERROR / error))
    return (
        explode_terms(documents, tokenizer, "cell_id")
        .groupBy("cell_id")
        .agg(
            F.expr("count(*) AS cell_terms"),
            F.expr(f"approx_top_k(term, {max_reported}, {max_tracked}) AS heaviest"),
        )
        .selectExpr("cell_id", "cell_terms", "inline(heaviest) AS (term, term_count)")
        .where(f"term_count >= {share - error}D * cell_terms")
    )


def estimate_top_terms(
    tokenized: DataFrame, percent: int, k: int, seed: int = 0
) -> DataFrame:
    """Estimate each cell's top `k` terms by document frequency from a `percent`% sample.

    `doc_share` is the estimated fraction of the cell's `n_docs` documents containing the term. It
    is based on `n_sampled` documents, so its standard error is about `sqrt(doc_share / n_sampled)`.
    """
    doc_frequencies = (
        sample_per_cell(
            materialize(tokenized.select("cell_id", "doc_id", "terms")), percent, seed
        )
        .selectExpr(
            "cell_id", "n_docs", "n_sampled", "explode(array_distinct(terms)) AS term"
        )
        .groupBy("cell_id", "n_docs", "n_sampled", "term")
        .count()
    )
    top_terms = top_k(doc_frequencies, ["cell_id"], "count DESC, term", k, "term_rank")
    return top_terms.withColumn("doc_share", F.expr("count / n_sampled")).drop("count")
