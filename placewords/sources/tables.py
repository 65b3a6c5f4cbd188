"""The input tables of the topic service and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from placewords.functions.rectangles import BOUNDS_SCHEMA
from placewords.functions.text import Charset, Tokenizer
from placewords.session import create_empty_df
from placewords.storage import exists, size_in_bytes

LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"

SCHEMAS = {
    "geo_documents": (
        "doc_id bigint, dataset_id bigint, x double, y double, text string, "
        "seen_at timestamp, loaded_at timestamp"
    ),
    "geo_urls": (
        "record_id bigint, x double, y double, urls string, seen_at timestamp, loaded_at timestamp"
    ),
    "http_responses": (
        "fetch_id bigint, url string, fetched_at timestamp, status int, content_type string, "
        "html string"
    ),
    "area_requests": (
        f"request_id bigint, dataset_id bigint, k int, {BOUNDS_SCHEMA}, step double, "
        "recomputation int, requested_at timestamp"
    ),
    "computed_regions": (
        f"run_id bigint, dataset_id bigint, k int, {BOUNDS_SCHEMA}, step double, "
        "started_at timestamp"
    ),
    "computed_cells": (
        "entry_id bigint, run_id bigint, cell_id bigint, dataset_id bigint, k int, "
        f"{BOUNDS_SCHEMA}, owns_left boolean, owns_top boolean, "
        "topics array<struct<topic_id: int, label: string, weight: double>>, saved_at timestamp"
    ),
    "saved_models": (
        f"model_id bigint, dataset_id bigint, {BOUNDS_SCHEMA}, vocabulary array<string>, "
        "topics array<struct<topic_id: int, weights: array<double>>>"
    ),
    "corpus_lines": LINES_SCHEMA,
    "url_lines": LINES_SCHEMA,
    "store_lines": LINES_SCHEMA,
    "stop_words": "word string, lang string",
    "run_timings": "sweep_id bigint, experiment string, setting int, elapsed_s double",
    "documents": "doc_id bigint, text string",
}

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20


def read_for_text_processing(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table for text processing, which is far more expensive than the scan.

    A table with too few splits to use half of the cores is repartitioned by its first column
    across all cores. Larger tables keep their scan partitioning.
    """
    df = spark.read.schema(schema).parquet(path)
    n_cores = spark.sparkContext.defaultParallelism
    estimated_splits = size_in_bytes(spark, path) / _MIN_SPLIT_BYTES
    return (
        df.repartition(n_cores, df.columns[0]) if estimated_splits < n_cores / 2 else df
    )


@dataclass(frozen=True)
class Tables:
    """Reads tables stored under `folder`, each as a `<name>.parquet` file or directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def read_if_present(self, name: str) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        table_exists = exists(self.spark, self.path(name))
        return (
            self.read(name)
            if table_exists
            else create_empty_df(self.spark, SCHEMAS[name])
        )

    def read_texts(self, name: str) -> DataFrame:
        return read_for_text_processing(self.spark, self.path(name), SCHEMAS[name])

    def tokenizer(self, charset: Charset = "ascii") -> Tokenizer:
        """Build a tokenizer that removes every word in `stop_words`, regardless of language."""
        return Tokenizer.from_table(self.read("stop_words"), charset)
