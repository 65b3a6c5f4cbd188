"""Queries that build grids over the map and requested areas, and profile document distribution."""

from pyspark.sql import DataFrame, SparkSession

from placewords.functions.grid import Grid
from placewords.functions.rectangles import BOUNDS
from placewords.operators import cells
from placewords.operators.requests import explode_grid_cells, filter_valid, with_grid
from placewords.operators.terms import compute_corpus_stats
from placewords.plans.reports import validate_and_quarantine_requests
from placewords.queries.defaults import MAP_EXTENT, build_map_grid, read_cell_documents
from placewords.sources.tables import Tables
from placewords.storage import make_scratch_folder

_CANDIDATE_STEPS = (1, 3, 7, 12, 25, 30, 40, 60, 150)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged request's verdict and grid dimensions, and quarantine rejected requests."""
    quarantine = f"{make_scratch_folder(spark, 'requests')}/quarantine"
    validated = validate_and_quarantine_requests(
        Tables(spark, data_dir).read("area_requests"), quarantine
    )
    return validated.select("request_id", "verdict", "used_step", "n_cols", "n_rows")


def make_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the grid cells of each valid request, excluding partial cells."""
    grids = with_grid(filter_valid(Tables(spark, data_dir).read("area_requests")))
    return explode_grid_cells(grids, "request_id").select(
        "request_id", "cell_id", "cell_row", "cell_col", *BOUNDS
    )


def assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cell of size 30, both without and with clipped edge cells."""
    whole_cell_grid = build_map_grid(30)
    clipped_grid = Grid(MAP_EXTENT, 30, partial="clip")
    documents = Tables(spark, data_dir).read("geo_documents")
    return cells.assign_cells(documents, clipped_grid).selectExpr(
        "doc_id",
        "x",
        "y",
        f"{whole_cell_grid.cell_or_null} AS cell_id",
        "cell_id AS clipped_cell_id",
    )


def cell_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corpus statistics per cell of size 12.5, to identify sparse or oversized cells."""
    tables = Tables(spark, data_dir)
    return compute_corpus_stats(read_cell_documents(tables, 12.5), tables.tokenizer())


def step_sweep_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate grid steps by cell count, dropped documents and maximum cell load."""
    loads = cells.compute_load_by_step(
        Tables(spark, data_dir).read("geo_documents"), MAP_EXTENT, _CANDIDATE_STEPS
    )
    return loads.withColumn("step", loads["step"].cast("int"))


def adaptive_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a quadtree grid, splitting cells with over 1% of the documents, up to depth 10."""
    documents = Tables(spark, data_dir).read("geo_documents")
    return cells.build_adaptive_cells(
        documents, build_map_grid(100), parts=100, max_depth=10
    )
