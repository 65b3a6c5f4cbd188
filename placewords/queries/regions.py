"""Spatial queries comparing requested regions with documents and previously computed regions."""

from pyspark.sql import DataFrame, SparkSession

from placewords.operators import regions
from placewords.operators.requests import filter_valid
from placewords.sources.tables import Tables


def _read_requests_and_runs(tables: Tables) -> tuple[DataFrame, DataFrame]:
    return filter_valid(tables.read("area_requests")), filter_valid(
        tables.read("computed_regions")
    )


def match_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that exactly match a previous run."""
    return regions.match_regions(*_read_requests_and_runs(Tables(spark, data_dir)))


def intersect_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's intersection with each stored region and its topic scaling factor."""
    return regions.intersect_regions(*_read_requests_and_runs(Tables(spark, data_dir)))


def subtract_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the stored regions from each request and return the rectangles left to compute."""
    return regions.subtract_regions(*_read_requests_and_runs(Tables(spark, data_dir)))


def region_corners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's four corners with the number of stored regions containing each."""
    return regions.region_corners(*_read_requests_and_runs(Tables(spark, data_dir)))


def points_in_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each document to the computed regions in its dataset that contain it."""
    tables = Tables(spark, data_dir)
    runs = filter_valid(tables.read("computed_regions"))
    return regions.join_documents_to_runs(tables.read("geo_documents"), runs)


def uncovered_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each request's documents that are outside all stored regions and need processing."""
    tables = Tables(spark, data_dir)
    return regions.count_uncovered_documents(
        *_read_requests_and_runs(tables), tables.read("geo_documents")
    )


def request_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the corpus each request selects, which determines its run time."""
    tables = Tables(spark, data_dir)
    return regions.request_sizes(
        filter_valid(tables.read("area_requests")), tables.read("geo_documents")
    )
