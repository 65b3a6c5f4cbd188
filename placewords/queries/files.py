"""Queries that read, write and prepare corpora and result files."""

from pyspark.sql import DataFrame, SparkSession

from placewords.functions.rectangles import BOUNDS
from placewords.functions.topics import joined
from placewords.operators.stored_cells import latest_entries
from placewords.plans.reports import write_geotagged, write_samples
from placewords.queries.defaults import CENTRE_AREA, MAP_EXTENT
from placewords.sources import geo_csv, located_corpus, result_lines
from placewords.sources.tables import Tables
from placewords.storage import make_scratch_folder


def read_geo_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw corpus lines, parse the valid ones and quarantine the malformed ones."""
    quarantine = f"{make_scratch_folder(spark, 'corpus-lines')}/quarantine"
    path = Tables(spark, data_dir).path("corpus_lines")
    lines = geo_csv.read_document_files(spark, path, quarantine)
    return lines.select("line_id", "verdict", "x", "y", "text")


def read_geo_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw URL lines, parse the valid ones and quarantine the malformed ones."""
    quarantine = f"{make_scratch_folder(spark, 'url-lines')}/quarantine"
    lines = geo_csv.read_url_files(
        spark, Tables(spark, data_dir).path("url_lines"), quarantine
    )
    return lines.select("line_id", "verdict", "x", "y", "urls")


def write_geo_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the documents as corpus CSV, one record per line, and read the files back."""
    output = f"{make_scratch_folder(spark, 'export')}/corpus"
    documents = Tables(spark, data_dir).read_texts("geo_documents")
    geo_csv.write_corpus(geo_csv.prepare_for_export(documents), output)
    return geo_csv.read_corpus(spark, output)


def write_topic_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each saved cell that has a label as a plain-text result line with its bounds."""
    cells = latest_entries(Tables(spark, data_dir).read("computed_cells"))
    lines = result_lines.format_result_lines(cells).select("run_id", "cell_id", "line")
    result_lines.write_result_lines(
        lines, f"{make_scratch_folder(spark, 'results')}/lines"
    )
    return lines


def load_computed_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the lines of existing result files as labelled regions, elapsed times or malformed."""
    quarantine = f"{make_scratch_folder(spark, 'result-lines')}/quarantine"
    path = Tables(spark, data_dir).path("store_lines")
    return result_lines.read_result_files(spark, path, quarantine).selectExpr(
        "line_id",
        "kind",
        *BOUNDS,
        "array_size(labels) AS n_labels",
        f"{joined('labels')} AS labels",
        "elapsed_s",
    )


def area_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the corpus by spatial tile, then read the map centre, scanning only its tiles."""
    folder = make_scratch_folder(spark, "located-corpus")
    located_corpus.write_tiled_corpus(
        Tables(spark, data_dir).read("geo_documents"), folder, MAP_EXTENT, 25
    )
    schema = "doc_id bigint, x double, y double, text string"
    return located_corpus.read_area(spark, folder, CENTRE_AREA, schema)


def sample_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write nested random samples of the corpus, from 15 to 100 percent."""
    output = f"{make_scratch_folder(spark, 'samples')}/documents"
    samples = write_samples(Tables(spark, data_dir).read("geo_documents"), output)
    return samples.select("doc_id", "min_percent")


def geotag_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign random map coordinates to texts without a location, and write them for topic runs."""
    output = f"{make_scratch_folder(spark, 'geotagged')}/corpus"
    return write_geotagged(
        Tables(spark, data_dir).read_texts("documents"), 0, 100, output
    )
