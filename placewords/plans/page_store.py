"""Stores updated incrementally from the fetch log: latest responses and the derived corpus."""

from pyspark.sql import DataFrame, SparkSession

from placewords.functions.web import IS_WEB_PAGE
from placewords.operators import crawl
from placewords.operators.crawl import VISIT_DOCUMENTS_SCHEMA
from placewords.sources.commits import UpsertTable
from placewords.sources.tables import SCHEMAS
from placewords.storage import materialize

_VISIT_KEY = ["record_id", "url_pos"]


def _get_newer_responses(fetches: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each URL's latest fetch if it is new or newer than stored. Reads no stored bodies."""
    stored_versions = stored.selectExpr("url", "struct(fetched_at, fetch_id) AS known")
    return (
        crawl.get_latest_responses(fetches)
        .join(stored_versions, "url", "left")
        .where("known IS NULL OR struct(fetched_at, fetch_id) > known")
        .drop("known")
    )


class PageStore:
    """Table of the latest response per URL, with a `usable` flag that marks web pages."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{SCHEMAS['http_responses']}, usable boolean"
        self.table = UpsertTable(spark, path, schema, ["url"])

    def merge(self, fetches: DataFrame) -> None:
        """Upsert a batch of the fetch log. Batches may arrive out of order or be replayed."""
        newer_responses = _get_newer_responses(fetches, self.table.read())
        self.table.merge(
            newer_responses.selectExpr("*", f"{IS_WEB_PAGE} IS TRUE AS usable")
        )


class VisitCorpus:
    """Corpus with one document per visit to a readable page, updated as pages are refetched.

    A ledger table tracks the latest fetch of each URL and a hash of its text. This lets a refresh
    detect changes without reading the documents, and write only the changed ones.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.documents = UpsertTable(
            spark, f"{path}/documents", VISIT_DOCUMENTS_SCHEMA, _VISIT_KEY
        )
        ledger_schema = (
            "url string, fetched_at timestamp, fetch_id bigint, digest string"
        )
        self._ledger = UpsertTable(spark, f"{path}/ledger", ledger_schema, ["url"])

    def refresh(self, visits: DataFrame, fetches: DataFrame) -> None:
        """Merge new fetches into the corpus for a fixed set of visits; the first call builds it.

        The ledger is written last, so an interrupted refresh is safe to retry.
        """
        ledger = self._ledger.read()
        pages = materialize(
            crawl.extract_pages(
                _get_newer_responses(fetches, ledger), keep_words_apart=False
            )
            .selectExpr("*", "if(outcome = 'kept', sha2(text, 256), NULL) AS digest")
            .select("url", "fetched_at", "fetch_id", "digest", "text")
        )
        changed_pages = (
            pages.join(ledger.selectExpr("url", "digest AS old_digest"), "url", "left")
            .where("NOT digest <=> old_digest")
            .selectExpr("url", "if(digest IS NULL, NULL, text) AS text")
        )
        self.documents.merge(
            crawl.join_pages(visits, changed_pages), delete_where="text IS NULL"
        )
        self._ledger.merge(pages)


def diff_corpus_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return every visit in either corpus version with its `change_type` and final `text`."""
    old_digests = before.selectExpr(*_VISIT_KEY, "url", "sha2(text, 256) AS old_digest")
    change_type = """CASE
        WHEN old_digest IS NULL THEN 'inserted'
        WHEN text IS NULL THEN 'deleted'
        WHEN sha2(text, 256) <> old_digest THEN 'updated'
        ELSE 'unchanged'
    END"""
    return after.join(old_digests, [*_VISIT_KEY, "url"], "full").selectExpr(
        *_VISIT_KEY, "url", f"{change_type} AS change_type", "text"
    )
