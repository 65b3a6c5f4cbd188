"""Jobs that process URL visits and fetched pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewords.functions.grid import Grid
from placewords.operators import crawl
from placewords.operators.cells import assign_cells
from placewords.operators.spreading import propagate_labels
from placewords.operators.terms import with_terms
from placewords.operators.topics import (
    CorpusModel,
    TopicSettings,
    compute_topics_from_terms,
)
from placewords.plans.topic_run import write_result
from placewords.sources.commits import CommitLogTable
from placewords.sources.geo_csv import read_url_files, write_corpus
from placewords.storage import materialize, publish


def build_corpus_files(
    spark: SparkSession, url_files: str, fetches: DataFrame, output: str
) -> DataFrame:
    """Build corpus CSV files from files of URL sets. Return `line_id, url_pos, x, y, text`.

    Writes three folders under `output`: `corpus`, `quarantine` (malformed lines) and `outcomes`
    (counts of kept and skipped visits, by reason). A rerun overwrites all three.
    """
    lines = read_url_files(spark, url_files, f"{output}/quarantine")
    visits = crawl.explode_urls(
        lines.where("verdict = 'ok'").select("line_id", "x", "y", "urls")
    )
    pages = crawl.extract_pages(
        crawl.get_latest_responses(fetches), keep_words_apart=False
    )
    pages = materialize(pages.select("url", "outcome", "text"))
    publish(crawl.count_visit_outcomes(visits, pages), f"{output}/outcomes")
    documents = crawl.join_pages(
        visits, pages.where("outcome = 'kept'").drop("outcome")
    )
    write_corpus(documents, f"{output}/corpus")
    return documents.select("line_id", "url_pos", "x", "y", "text")


def run_from_visits(
    records: DataFrame,
    fetches: DataFrame,
    grid: Grid,
    settings: TopicSettings,
    output: str,
) -> DataFrame:
    """Run the end-to-end pipeline from the visit log to topics for each cell that has terms.

    The corpus is checkpointed in `<output>/corpus`. A rerun with the same `output` reuses a
    committed corpus and only computes the topics, so new inputs require a new `output`.
    """
    corpus = CommitLogTable(
        records.sparkSession, f"{output}/corpus", crawl.VISIT_DOCUMENTS_SCHEMA
    )
    if not corpus.live_numbers():
        pages = crawl.extract_readable_pages(
            crawl.get_latest_responses(fetches), keep_words_apart=True
        )
        corpus.replace(crawl.join_pages(crawl.get_geolocated_visits(records), pages))
    visits = assign_cells(corpus.read(), grid).selectExpr(
        "cell_id", "xxhash64(record_id, url_pos) AS doc_id", "url", "text"
    )
    cells = compute_topics_from_terms(
        crawl.tokenize_visits(visits, settings.tokenizer), settings
    )
    return write_result(cells.selectExpr("*", *grid.cell_shape), output)


def categorize_pages(
    fetches: DataFrame, settings: TopicSettings, output: str
) -> DataFrame:
    """Fit one model on all web pages, and write each `url` with its dominant topic to `output`."""
    pages = crawl.extract_readable_pages(
        crawl.get_latest_responses(fetches), keep_words_apart=True
    )
    tokenized = with_terms(
        pages.withColumnRenamed("fetch_id", "doc_id"), settings.tokenizer
    )
    categories = CorpusModel(tokenized, settings.model, keep=["url"]).categories()
    return publish(
        categories.select("url", "topic_id", "share", "terms", "label"), output
    )


def categorize_all_urls(
    records: DataFrame, fetches: DataFrame, settings: TopicSettings, output: str
) -> DataFrame:
    """Categorize web pages by text, and other visited URLs by label propagation over co-visits.

    Writes the web pages to `<output>/pages` and all URLs to `<output>/urls`, where `is_inferred`
    marks propagated categories.
    """
    pages = categorize_pages(fetches, settings, f"{output}/pages")
    # Safe to broadcast: at most `k` rows.
    topics = F.broadcast(pages.select("topic_id", "terms", "label").distinct())
    urls = propagate_labels(crawl.explode_urls(records), pages).join(
        topics, "topic_id", "left"
    )
    return publish(urls.withColumn("is_inferred", F.expr("hops > 0")), f"{output}/urls")
