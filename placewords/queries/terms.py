"""Term frequency queries over the documents in each grid cell."""

from pyspark.sql import DataFrame, SparkSession

from placewords.operators import estimates, similarity, term_contrasts, terms
from placewords.operators.cells import filter_area
from placewords.operators.itemsets import find_frequent_itemsets
from placewords.operators.requests import top_terms_per_request, filter_valid
from placewords.operators.zones import label_zones
from placewords.plans.reports import write_zoom_levels
from placewords.queries.defaults import (
    CENTRE_AREA,
    K,
    count_cell_terms,
    build_map_grid,
    read_cell_documents,
    read_cell_terms,
)
from placewords.sources.tables import Tables
from placewords.storage import make_scratch_folder

_RANKED_TERM_COLUMNS = ("cell_id", "term_rank", "term", "term_count")


def document_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize documents, removing punctuation and stop words, and drop those with no terms."""
    tables = Tables(spark, data_dir)
    tokenized = terms.with_terms(tables.read_texts("geo_documents"), tables.tokenizer())
    return tokenized.selectExpr(
        "doc_id", "size(terms) AS n_terms", "array_join(terms, ' ') terms"
    )


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent terms per cell of size 25, with their relative frequencies."""
    counts = count_cell_terms(Tables(spark, data_dir), 25)
    return terms.weighted_top_terms(counts, K).select(*_RANKED_TERM_COLUMNS, "weight")


def unicode_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms per cell of size 12.5, preserving accents and non-Latin scripts."""
    counts = count_cell_terms(Tables(spark, data_dir), 12.5, "unicode")
    return terms.top_terms(counts, 10).select(*_RANKED_TERM_COLUMNS)


def cell_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vocabulary per cell of size 25, with term IDs in descending order of frequency."""
    vocabularies = terms.build_cell_vocabularies(
        read_cell_terms(Tables(spark, data_dir), 25)
    )
    return vocabularies.select("cell_id", "term_id", "term", "term_count", "doc_count")


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each document's sparse count vector over the vocabulary of its cell of size 25."""
    return terms.build_count_vectors(read_cell_terms(Tables(spark, data_dir), 25))


def zoom_level_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top terms per cell at zoom levels 0 to 5, so zooming a map needs no new run."""
    tables = Tables(spark, data_dir)
    documents = tables.read_texts("geo_documents")
    output_path = f"{make_scratch_folder(spark, 'zoom-levels')}/terms"
    levels = write_zoom_levels(
        documents, build_map_grid(100), 5, tables.tokenizer(), K, output_path
    )
    return levels.select("zoom", *_RANKED_TERM_COLUMNS, "cell_terms")


def request_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top terms for every valid request, using its own dataset and grid."""
    tables = Tables(spark, data_dir)
    requests = filter_valid(tables.read("area_requests"))
    documents = tables.read_texts("geo_documents")
    results = top_terms_per_request(requests, documents, tables.tokenizer())
    return results.select("request_id", *_RANKED_TERM_COLUMNS)


def tfidf_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terms by TF-IDF score per cell of size 12.5."""
    counts = count_cell_terms(Tables(spark, data_dir), 12.5)
    return term_contrasts.rank_terms_by_tfidf(counts, K).select(
        *_RANKED_TERM_COLUMNS, "n_cells", "score"
    )


def term_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each term with at least 20 occurrences, find the cell of size 6.25 that uses it most."""
    return term_contrasts.find_term_hotspots(
        count_cell_terms(Tables(spark, data_dir), 6.25), 20
    )


def rising_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terms by week-over-week gain for each week and cell of size 25."""
    tables = Tables(spark, data_dir)
    documents = tables.read_texts("geo_documents")
    return term_contrasts.find_rising_terms(
        documents, build_map_grid(25), tables.tokenizer(), K
    ).select(
        "cell_id", "week_start", "term_rank", "term", "n_docs", "previous_docs", "gain"
    )


def similar_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cell of size 6.25, find the three most similar cells by term usage."""
    similarities = similarity.find_similar_cells(
        count_cell_terms(Tables(spark, data_dir), 6.25), 3
    )
    return similarities.select("cell_id", "similar_rank", "other_cell_id", "similarity")


def topic_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent cells of size 2.5 that share the same top term into zones."""
    grid = build_map_grid(2.5)
    cell_top_terms = terms.top_terms(
        count_cell_terms(Tables(spark, data_dir), grid.step), 1
    )
    return label_zones(cell_top_terms.withColumnRenamed("term", "label"), grid)


def cell_term_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find term pairs with at least 5 documents and 5% support in each cell of size 12.5."""
    tokenized = read_cell_terms(Tables(spark, data_dir), 12.5)
    return (
        find_frequent_itemsets(
            tokenized, "cell_id", max_size=2, min_docs=5, min_support=0.05
        )
        .where("size(terms) = 2")
        .selectExpr(
            "cell_id", "terms[0] AS term_a", "terms[1] AS term_b", "n_docs", "support"
        )
    )


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of up to four terms with at least 10 documents and 2% support in the map centre."""
    tables = Tables(spark, data_dir)
    documents = filter_area(tables.read_texts("geo_documents"), CENTRE_AREA)
    tokenized = terms.with_terms(documents, tables.tokenizer()).selectExpr(
        "*", "0L AS area_id"
    )
    itemsets = find_frequent_itemsets(
        tokenized, "area_id", max_size=4, min_docs=10, min_support=0.02
    )
    return itemsets.selectExpr(
        "array_join(terms, ' ') AS terms", "size(terms) AS n_terms", "n_docs", "support"
    )


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size per cell at zoom levels 0 to 4 to size models before fitting."""
    tables = Tables(spark, data_dir)
    documents = tables.read_texts("geo_documents")
    return estimates.estimate_vocabulary_sizes(
        documents, build_map_grid(100), 4, tables.tokenizer()
    )


def approx_heavy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters per cell of size 25 (threshold 0.5%, error bound 0.1% of its terms)."""
    tables = Tables(spark, data_dir)
    heavy_hitters = estimates.find_heavy_hitters(
        read_cell_documents(tables, 25), tables.tokenizer(), 0.005, 0.001
    )
    return heavy_hitters.select("cell_id", "term", "cell_terms", "term_count")


def sampled_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top five terms by document frequency per cell of size 25 from a 15% sample."""
    estimated_terms = estimates.estimate_top_terms(
        read_cell_terms(Tables(spark, data_dir), 25), 15, K
    )
    return estimated_terms.select(
        "cell_id", "term_rank", "n_docs", "n_sampled", "term", "doc_share"
    )
