"""Build geotagged documents from geotagged URL sets and a fetch log.

A *visit* is one URL in a set. A *page* is the result of a URL's latest fetch. Text is extracted
once per page, never per visit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewords.functions.numbers import all_finite
from placewords.functions.text import Tokenizer
from placewords.functions.web import (
    IS_WEB_PAGE,
    to_readable_text,
    split_url_set,
    strip_markup,
)
from placewords.operators.joins import salted_join
from placewords.operators.ranking import get_latest_records, top_k
from placewords.operators.terms import with_terms

VISIT_DOCUMENTS_SCHEMA = (
    "record_id bigint, url_pos int, url string, x double, y double, text string"
)

_OUTCOME = f"""CASE
    WHEN status IS NULL THEN 'no_response'
    WHEN status <> 200 THEN 'bad_status'
    WHEN {IS_WEB_PAGE} IS NOT TRUE THEN 'not_html'
    WHEN text IS NULL OR text = '' THEN 'empty_text'
    ELSE 'kept'
END"""


def explode_urls(records: DataFrame) -> DataFrame:
    """Explode the `urls` set into one row per `url`, with a zero-based `url_pos`."""
    entries = F.posexplode(split_url_set("urls")).alias("url_pos", "url")
    return records.select("*", entries).drop("urls")


def deduplicate_visits(records: DataFrame) -> DataFrame:
    """Deduplicate redelivered log records by `record_id`, then explode them into visits."""
    return explode_urls(records.dropDuplicates(["record_id"]))


def get_geolocated_visits(records: DataFrame) -> DataFrame:
    """Return `record_id, url_pos, url, x, y` for deduplicated visits with finite coordinates."""
    return deduplicate_visits(
        records.where(all_finite("x", "y")).select("record_id", "x", "y", "urls")
    )


def get_latest_responses(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch for each URL, even if it failed."""
    return get_latest_records(fetches, ["url"], "fetched_at", "fetch_id")


def extract_pages(responses: DataFrame, keep_words_apart: bool) -> DataFrame:
    """Replace `html` with readable `text`, and add the `outcome` of a visit to the page."""
    stripped = strip_markup(F.expr(f"if({IS_WEB_PAGE}, html, NULL)"), keep_words_apart)
    # The explode blocks predicate pushdown, which would repeat text extraction for every filter.
    text = F.explode(F.array(to_readable_text(F.col("html"), keep_words_apart)))
    pages = responses.withColumn("html", stripped).withColumn("text", text).drop("html")
    return pages.withColumn("outcome", F.expr(_OUTCOME))


def extract_readable_pages(responses: DataFrame, keep_words_apart: bool) -> DataFrame:
    """Return `fetch_id, url, text` for responses that are web pages with non-empty text."""
    pages = extract_pages(responses.where(IS_WEB_PAGE), keep_words_apart)
    return pages.where("outcome = 'kept'").select("fetch_id", "url", "text")


def join_pages(visits: DataFrame, pages: DataFrame) -> DataFrame:
    """Join visits to pages on `url`, salting hot URLs to spread them across tasks."""
    return salted_join(visits, pages, ["url"], spread_by=visits.columns)


def _count_visits_per_url(visits: DataFrame, *group: str) -> DataFrame:
    return visits.groupBy(*group, "url").agg(F.count("*").alias("n_visits"))


def count_visit_outcomes(visits: DataFrame, pages: DataFrame, *group: str) -> DataFrame:
    """Count `n_visits` and `n_urls` per group and `outcome`. Unmatched URLs get `no_response`."""
    return (
        _count_visits_per_url(visits, *group)
        .join(pages.select("url", "outcome"), "url", "left")
        .groupBy(*group, F.expr("ifnull(outcome, 'no_response') AS outcome"))
        .agg(F.sum("n_visits").alias("n_visits"), F.count("*").alias("n_urls"))
    )


def find_pending_urls(visits: DataFrame, responses: DataFrame) -> DataFrame:
    """Return visited URLs that have no response, with `reason`, `n_visits` and `first_seen`."""
    return (
        visits.groupBy("url")
        .agg(F.count("*").alias("n_visits"), F.min("seen_at").alias("first_seen"))
        .join(responses.select("url", "fetch_id", "status"), "url", "left")
        .where("status IS NULL")
        .selectExpr(
            "url",
            "if(fetch_id IS NULL, 'never_fetched', 'no_answer') AS reason",
            "n_visits",
            "first_seen",
        )
    )


def top_pages(visits: DataFrame, responses: DataFrame, k: int) -> DataFrame:
    """Return each cell's `k` most visited web pages, with `page_rank` and `visit_share`."""
    web_pages = responses.where(IS_WEB_PAGE).select("url")
    counts = _count_visits_per_url(visits, "cell_id").join(
        web_pages, "url", "left_semi"
    )
    totals = counts.groupBy("cell_id").agg(F.sum("n_visits").alias("cell_visits"))
    return (
        top_k(counts, ["cell_id"], "n_visits DESC, url", k, "page_rank")
        .join(totals, "cell_id")
        .selectExpr(
            "cell_id",
            "page_rank",
            "url",
            "n_visits",
            "n_visits / cell_visits AS visit_share",
        )
    )


def visited_term_counts(
    visits: DataFrame, pages: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Count terms per cell across all visits, tokenizing each page only once."""
    return (
        _count_visits_per_url(visits, "cell_id")
        .join(with_terms(pages, tokenizer), "url")
        .selectExpr("cell_id", "n_visits", "explode(terms) AS term")
        .groupBy("cell_id", "term")
        .agg(F.sum("n_visits").alias("term_count"))
    )


def tokenize_visits(corpus: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply `with_terms` to the page text of each visit with a non-null `url`.

    Visits are tokenized within their partitions. Each needs its own term list anyway, and
    tokenizing once per page would shuffle the texts, the term lists and the visits.
    """
    return with_terms(corpus.where("url IS NOT NULL"), tokenizer)
