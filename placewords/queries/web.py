"""Queries over URL visits, fetched pages and the corpus built from them."""

from pyspark.sql import DataFrame, SparkSession

from placewords.operators import crawl
from placewords.operators.cells import assign_cells
from placewords.operators.ranking import compute_quantile_splits, with_bucket
from placewords.operators.terms import top_terms
from placewords.plans.page_store import PageStore, VisitCorpus, diff_corpus_versions
from placewords.plans.reports import write_crawl_list
from placewords.plans.web_corpus import build_corpus_files
from placewords.queries.defaults import K, build_map_grid
from placewords.sources.tables import Tables
from placewords.storage import materialize, make_scratch_folder

_IN_FIRST_CRAWL = "fetched_at < TIMESTAMP '2026-03-16 00:00:00Z'"


def _read_cell_visits(tables: Tables, step: float) -> DataFrame:
    return crawl.deduplicate_visits(
        assign_cells(tables.read("geo_urls"), build_map_grid(step))
    )


def _read_latest_responses(tables: Tables) -> DataFrame:
    return crawl.get_latest_responses(tables.read("http_responses"))


def crawl_urls_to_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the input corpus for topic runs from raw URL set files and fetched pages."""
    tables = Tables(spark, data_dir)
    responses = tables.read("http_responses")
    output_path = make_scratch_folder(spark, "crawl")
    return build_corpus_files(spark, tables.path("url_lines"), responses, output_path)


def explode_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each URL set into visits, keeping the record's coordinates and timestamp."""
    visits = crawl.deduplicate_visits(Tables(spark, data_dir).read("geo_urls"))
    return visits.select("record_id", "url_pos", "url", "x", "y", "seen_at")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the readable text of each fetched page, separating adjacent HTML elements."""
    responses = Tables(spark, data_dir).read_texts("http_responses")
    return crawl.extract_readable_pages(responses, keep_words_apart=True)


def page_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three batches of the fetch log into a store of the latest response per URL.

    The newest batch is merged first and replayed at the end to simulate at-least-once delivery.
    """
    responses = Tables(spark, data_dir).read("http_responses")
    (splits,) = compute_quantile_splits(responses, ["fetched_at"], 3)
    batches = with_bucket(responses, "fetched_at", splits, "batch")
    store = PageStore(spark, make_scratch_folder(spark, "page-store"))
    for batch_id in (2, 0, 1, 2):
        store.merge(batches.where(f"batch = {batch_id}"))
    return store.table.read().select(
        "url", "fetch_id", "fetched_at", "status", "content_type", "html", "usable"
    )


def pending_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the visited URLs that have no response yet to the next crawl list."""
    tables = Tables(spark, data_dir)
    output_path = f"{make_scratch_folder(spark, 'next-crawl')}/urls"
    return write_crawl_list(
        tables.read("geo_urls"), tables.read("http_responses"), output_path
    )


def crawl_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per cell of size 25 by outcome: a document, or the reason none was produced."""
    tables = Tables(spark, data_dir)
    pages = crawl.extract_pages(_read_latest_responses(tables), keep_words_apart=False)
    return crawl.count_visit_outcomes(_read_cell_visits(tables, 25), pages, "cell_id")


def refresh_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus from responses before 16 March 2026, merge the rest and return the diff."""
    tables = Tables(spark, data_dir)
    responses = tables.read("http_responses")
    visits = materialize(crawl.get_geolocated_visits(tables.read("geo_urls")))
    corpus = VisitCorpus(spark, make_scratch_folder(spark, "corpus"))
    corpus.refresh(visits, responses.where(_IN_FIRST_CRAWL))
    first_version = corpus.documents.read()
    corpus.refresh(visits, responses.where(f"NOT {_IN_FIRST_CRAWL}"))
    return diff_corpus_versions(first_version, corpus.documents.read())


def url_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent terms in the pages visited from each cell of size 12.5."""
    tables = Tables(spark, data_dir)
    pages = crawl.extract_readable_pages(
        _read_latest_responses(tables), keep_words_apart=True
    )
    counts = crawl.visited_term_counts(
        _read_cell_visits(tables, 12.5), pages, tables.tokenizer()
    )
    return top_terms(counts, K).select("cell_id", "term_rank", "term", "term_count")


def cell_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most visited web pages per cell of size 12.5."""
    tables = Tables(spark, data_dir)
    return crawl.top_pages(
        _read_cell_visits(tables, 12.5), _read_latest_responses(tables), K
    )
