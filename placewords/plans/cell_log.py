"""Jobs that maintain the service's log of saved cells and its registry of analysed regions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewords.functions.rectangles import BOUNDS_SCHEMA
from placewords.functions.text import Tokenizer
from placewords.operators.joins import salted_join
from placewords.operators.requests import ANALYSIS_KEY, explode_grid_cells, with_grid
from placewords.operators.stored_cells import (
    CELL_OF_RUN,
    SAME_CELL,
    compact_entries,
    count_topics,
    latest_entries,
    run_labels,
    stale_cells,
)
from placewords.sources.commits import UpsertTable, CommitLogTable
from placewords.sources.tables import SCHEMAS
from placewords.storage import materialize


class CellLog:
    """Append-only log of saved cells, where a cell's latest entry supersedes earlier ones."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = CommitLogTable(spark, path, SCHEMAS["computed_cells"])

    @classmethod
    def copy_of(cls, entries: DataFrame, path: str) -> "CellLog":
        """Create a log at `path` from existing entries."""
        log = cls(entries.sparkSession, path)
        log.table.replace(entries)
        return log

    def _append(self, cells: DataFrame) -> None:
        """Append cells as new entries, with IDs greater than the current maximum."""
        first_id = self.table.read().selectExpr("ifnull(max(entry_id), 0) + 1").scalar()
        self.table.append(
            cells.withColumn("entry_id", first_id + F.monotonically_increasing_id())
        )

    def answer(
        self, requests: DataFrame, documents: DataFrame, tokenizer: Tokenizer
    ) -> DataFrame:
        """Return `topics` and a `reused` flag for the cells of each valid request.

        Requests that allow reuse read matching cells from the log as of the start of the call.
        The remaining cells are deduplicated across requests, computed once, and appended with a
        run ID derived from the lowest request ID that needs them.
        """
        allows_reuse = "ifnull(recomputation, 0) <> 0 AS allows_reuse"
        grids = with_grid(requests).selectExpr("*", allows_reuse)
        cached_cells = latest_entries(self.table.read(), SAME_CELL).selectExpr(
            *SAME_CELL, "true AS allows_reuse", "true AS reused", "topics"
        )
        requested_cells = materialize(
            explode_grid_cells(grids, "request_id", *ANALYSIS_KEY, "allows_reuse")
        )
        cells = materialize(
            salted_join(
                requested_cells,
                cached_cells,
                [*SAME_CELL, "allows_reuse"],
                ["request_id"],
                "left",
            )
            .fillna({"reused": False})
            .select("request_id", "cell_id", *SAME_CELL, "reused", "topics")
        )
        pending_cells = cells.where("NOT reused").drop("topics")
        distinct_cells = materialize(
            pending_cells.groupBy(*SAME_CELL)
            .agg(
                F.expr("min(request_id) AS asker"),
                F.expr("min_by(cell_id, request_id) cell_id"),
            )
            .selectExpr("xxhash64('request', asker) AS run_id", "cell_id", *SAME_CELL)
        )
        computed_cells = materialize(
            count_topics(distinct_cells, CELL_OF_RUN, documents, tokenizer)
        )
        self._append(computed_cells.withColumn("saved_at", F.current_timestamp()))

        cells_with_topics = computed_cells.where("size(topics) > 0").select(
            *SAME_CELL, "topics"
        )
        new_results = salted_join(
            pending_cells, cells_with_topics, SAME_CELL, spread_by=["request_id"]
        )
        results = cells.where("reused").unionByName(new_results)
        return results.select("request_id", "cell_id", "reused", "topics")

    def refresh(self, documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
        """Recompute the cells that have new documents, and return them with `n_docs, n_new`.

        A new entry supersedes each stale one. Its timestamp is the load time of its latest document
        rather than wall-clock time, so documents that arrive during the refresh are not missed.
        """
        stale_entries = materialize(stale_cells(self.table.read(), documents))
        recomputed_cells = materialize(
            count_topics(stale_entries, ["entry_id"], documents, tokenizer)
        )
        self._append(recomputed_cells.withColumn("saved_at", F.col("last_loaded")))
        return recomputed_cells.drop("entry_id", "saved_at")


def write_compacted(entries: DataFrame, path: str) -> DataFrame:
    """Write the latest entry of each distinct cell to a new log, and return its contents.

    The write to `path` is atomic. Each entry also includes `n_versions`.
    """
    log = CommitLogTable(
        entries.sparkSession, path, f"{SCHEMAS['computed_cells']}, n_versions bigint"
    )
    log.replace(compact_entries(entries))
    return log.read()


class RegionStore:
    """Table with one row per run: its bounds, saved cell count and cell labels."""

    _SCHEMA = (
        f"run_id bigint, dataset_id bigint, k int, {BOUNDS_SCHEMA}, n_cells bigint, "
        "labels array<string>"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = UpsertTable(spark, path, self._SCHEMA, ["run_id"])

    def save(self, runs: DataFrame, entries: DataFrame) -> None:
        """Upsert valid runs with the labels of their entries."""
        regions = materialize(run_labels(runs, entries))
        # Sort so that lookups can skip data using Parquet statistics, without partitioning by dataset.
        self.table.merge(regions.orderBy(*ANALYSIS_KEY, "run_id"))

    def lookup(self, dataset_id: int, k: int) -> DataFrame:
        """Return the candidate regions for a request with this dataset and `k`."""
        return self.table.read().where(
            (F.col("dataset_id") == dataset_id) & (F.col("k") == k)
        )
