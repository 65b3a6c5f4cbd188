"""Queries that serve requests from stored cell results and maintain the underlying stores."""

from pyspark.sql import DataFrame, SparkSession

from placewords.functions.rectangles import BOUNDS
from placewords.functions.topics import CELL_LABELS, joined
from placewords.operators import blending, stored_cells
from placewords.operators.requests import filter_valid
from placewords.plans import request_runs
from placewords.plans.cell_log import CellLog, RegionStore, write_compacted
from placewords.queries.defaults import K, build_map_grid
from placewords.sources.tables import Tables
from placewords.storage import make_scratch_folder

_LABELS_EXPR = f"{joined(CELL_LABELS)} AS labels"


def _read_runs_and_entries(tables: Tables) -> tuple[DataFrame, DataFrame]:
    return filter_valid(tables.read("computed_regions")), tables.read("computed_cells")


def _copy_cell_log(tables: Tables) -> CellLog:
    return CellLog.copy_of(
        tables.read("computed_cells"), make_scratch_folder(tables.spark, "cell-log")
    )


def save_computed_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each computed region with all its cell labels and return the stored rows."""
    store = RegionStore(spark, make_scratch_folder(spark, "regions"))
    store.save(*_read_runs_and_entries(Tables(spark, data_dir)))
    return store.table.read().selectExpr(
        "run_id", "dataset_id", "k", *BOUNDS, "n_cells", f"{joined('labels')} AS labels"
    )


def pending_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that interrupted runs have not yet computed."""
    return stored_cells.pending_cells(*_read_runs_and_entries(Tables(spark, data_dir)))


def compact_cell_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the cell log, keeping the latest result for each distinct cell."""
    entries = Tables(spark, data_dir).read("computed_cells")
    return write_compacted(entries, make_scratch_folder(spark, "compacted")).selectExpr(
        "entry_id", "run_id", "dataset_id", "k", "saved_at", "n_versions", _LABELS_EXPR
    )


def refresh_stale_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute cells that received new documents after being saved, using a copy of the log."""
    tables = Tables(spark, data_dir)
    refreshed = _copy_cell_log(tables).refresh(
        tables.read_texts("geo_documents"), tables.tokenizer()
    )
    return refreshed.selectExpr("run_id", "cell_id", "n_docs", "n_new", _LABELS_EXPR)


def answer_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve repeated requests from a completed run's cells without reading the corpus."""
    tables = Tables(spark, data_dir)
    requests = filter_valid(tables.read("area_requests"))
    output_path = make_scratch_folder(spark, "lookup")
    results = request_runs.answer_from_store(requests, tables, output_path)
    return results.selectExpr("request_id", "cell_id", "run_id", *BOUNDS, _LABELS_EXPR)


def incremental_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all requests, reusing identical stored cells and counting terms only for the rest."""
    tables = Tables(spark, data_dir)
    requests = filter_valid(tables.read("area_requests"))
    documents = tables.read_texts("geo_documents")
    cells = _copy_cell_log(tables).answer(requests, documents, tables.tokenizer())
    return cells.selectExpr("*", "inline(topics)").select(
        "request_id", "cell_id", "topic_id", "reused", "label", "weight"
    )


def merge_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each request's topics from an overlapping run and the remainder's top terms."""
    tables = Tables(spark, data_dir)
    merged = blending.merge_topics(
        filter_valid(tables.read("area_requests")),
        *_read_runs_and_entries(tables),
        tables.read_texts("geo_documents"),
        tables.tokenizer(),
    )
    return merged.select("request_id", "topic_rank", "run_id", "label", "weight")


def regrid_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each run's topics to 50% and 150% of its grid step without reading documents."""
    topics = blending.regrid_topics(
        *_read_runs_and_entries(Tables(spark, data_dir)), (50, 150)
    )
    return topics.select(
        "run_id", "step_percent", "cell_id", "topic_rank", "label", "weight"
    )


def regrid_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare top terms resampled from cell size 10 with those computed directly at size 25."""
    tables = Tables(spark, data_dir)
    comparison = blending.regrid_accuracy(
        tables.read_texts("geo_documents"),
        build_map_grid(10),
        build_map_grid(25),
        tables.tokenizer(),
        K,
    )
    return comparison.selectExpr(
        "cell_id",
        "array_join(fresh, ' ') AS fresh_labels",
        "array_join(merged, ' ') AS merged_labels",
        "n_shared",
    )
