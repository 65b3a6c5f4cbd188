"""Streaming jobs that consume the log of geotagged URL sets."""

from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewords.functions.web import IS_WEB_PAGE
from placewords.operators import crawl
from placewords.operators.joins import lookup_join, salted_join
from placewords.storage import materialize
from placewords.streaming.job import StreamingJob


def _deduplicate_within_partitions(records: DataFrame) -> DataFrame:
    """Deduplicate by `record_id` within each Arrow batch, without a shuffle.

    Unlike its batch form, streaming `dropDuplicates` shuffles every row, so a heavily duplicated
    record would otherwise skew a single task.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            _, first_indices = np.unique(
                batch["record_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return records.mapInArrow(deduplicate_batches, records.schema)


class VisitsToCorpus(StreamingJob):
    """Appends a document to `corpus` for each visit to a page that has already been fetched.

    Duplicates can arrive arbitrarily late, so every `record_id` is retained in state.
    """

    def __init__(self, spark: SparkSession, folder: str, fetches: DataFrame) -> None:
        super().__init__(spark, folder)
        self.corpus = self.table("corpus", crawl.VISIT_DOCUMENTS_SCHEMA)
        pages = crawl.extract_readable_pages(
            crawl.get_latest_responses(fetches), keep_words_apart=False
        )
        self._pages = materialize(pages.select("url", "text"))

    def transform(self, records: DataFrame) -> DataFrame:
        return crawl.get_geolocated_visits(_deduplicate_within_partitions(records))

    def save(self, batch: DataFrame, batch_id: int) -> None:
        visits = materialize(batch)
        url_hashes = visits.selectExpr("xxhash64(url) AS url_hash").distinct()
        pages = self._pages.withColumn("url_hash", F.xxhash64("url"))
        visited_pages = lookup_join(
            pages, url_hashes, visits.count(), ["url_hash"], ["url"]
        ).drop("url_hash")
        self.corpus.append(crawl.join_pages(visits, visited_pages), batch_id)


class UrlQueue(StreamingJob):
    """Appends each URL to `queue` in the batch where it first appears.

    Deduplicates with an aggregation because `dropDuplicates` would keep an arbitrary visit from
    that batch and shuffle every visit to a popular URL into one task.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.queue = self.table("queue", "url string, first_loaded timestamp")

    def transform(self, records: DataFrame) -> DataFrame:
        # In a stream, `current_timestamp` is the batch timestamp and is stable across retries.
        return (
            crawl.explode_urls(records)
            .withColumn("batch_time", F.current_timestamp())
            .groupBy("url")
            .agg(
                F.expr("min(loaded_at) AS first_loaded"),
                F.expr("min(batch_time) = max(batch_time) AS is_new"),
            )
        )

    def save(self, batch: DataFrame, batch_id: int) -> None:
        self.queue.append(batch.where("is_new"), batch_id)


class VisitFetchPairs(StreamingJob):
    """Joins each visit to the web pages fetched for it within `max_wait` and appends to `pairs`.

    Rows on either stream can arrive arbitrarily late, and a watermark would drop their matches,
    so visits and fetches are stored in tables instead of streaming state. Each batch is joined
    with the stored rows within `max_wait` of its time range and writes the pairs it completes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_wait: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(spark, folder)
        self._max_wait_micros = max_wait // timedelta(microseconds=1)
        visit_key_schema = "record_id bigint, url_pos int"
        self.pairs = self.table(
            "pairs", f"{visit_key_schema}, fetch_id bigint, wait_s bigint"
        )
        self._visits = self.table(
            "visits", f"{visit_key_schema}, url string, loaded_at bigint"
        )
        self._fetches = self.table(
            "fetches", "fetch_id bigint, url string, fetched_at bigint"
        )

    def transform(self, records: DataFrame, fetches: DataFrame) -> DataFrame:
        # Parquet min/max data skipping works for integers, but not for Spark's default timestamps.
        url_sets = records.selectExpr(
            "record_id", "urls", "unix_micros(loaded_at) AS loaded_at"
        )
        pages = fetches.where(IS_WEB_PAGE).selectExpr(
            "fetch_id", "url", "unix_micros(fetched_at) AS fetched_at"
        )
        return url_sets.unionByName(pages, allowMissingColumns=True)

    def save(self, batch: DataFrame, batch_id: int) -> None:
        events = materialize(batch)
        max_wait = self._max_wait_micros
        event_time = "ifnull(loaded_at, fetched_at)"
        min_ts, max_ts = events.selectExpr(
            f"min({event_time})", f"max({event_time})"
        ).first()
        if min_ts is None:
            return
        old_visits, old_fetches = (
            table.read(before=batch_id).where(
                F.col(column).between(min_ts - max_wait, max_ts + max_wait)
            )
            for table, column in (
                (self._visits, "loaded_at"),
                (self._fetches, "fetched_at"),
            )
        )
        records = events.where("record_id IS NOT NULL").select(
            "record_id", "urls", "loaded_at"
        )
        unseen_visits = crawl.deduplicate_visits(records).join(
            old_visits, "record_id", "left_anti"
        )
        new_visits = self._visits.append(unseen_visits, batch_id)
        new_fetches = self._fetches.append(
            events.where("fetch_id IS NOT NULL"), batch_id
        )

        def join_on_url(visits: DataFrame, fetches: DataFrame) -> DataFrame:
            return salted_join(visits, fetches, ["url"], ["record_id", "url_pos"])

        pairs = (
            join_on_url(new_visits, new_fetches.unionByName(old_fetches))
            .unionByName(join_on_url(old_visits, new_fetches))
            .where(f"fetched_at - loaded_at BETWEEN 0 AND {max_wait}")
            .selectExpr("*", "(fetched_at - loaded_at) div 1000000 AS wait_s")
        )
        self.pairs.append(pairs, batch_id)
