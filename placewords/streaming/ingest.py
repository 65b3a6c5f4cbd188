"""Streaming ingestion of raw corpus lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewords.functions.rectangles import Area
from placewords.sources.geo_csv import parse_document_lines
from placewords.sources.lines import QUARANTINE_SCHEMA, get_unreadable_lines
from placewords.storage import materialize
from placewords.streaming.job import StreamingJob

_COUNT_CONDITIONS = {
    "n_lines": "true",
    "n_headers": "verdict = 'header'",
    "n_bad": "reason IS NOT NULL",
    "n_outside": "verdict = 'ok' AND NOT is_loaded",
    "n_loaded": "is_loaded",
}


class CorpusIngest(StreamingJob):
    """Appends `documents` within `area`, quarantines malformed lines and tracks per-file counts."""

    def __init__(self, spark: SparkSession, folder: str, area: Area) -> None:
        super().__init__(spark, folder)
        self.area = area
        self.documents = self.table(
            "documents", "doc_id bigint, x double, y double, text string"
        )
        self.quarantine = self.table("quarantine", QUARANTINE_SCHEMA)
        counts_schema = ", ".join(f"{name} bigint" for name in _COUNT_CONDITIONS)
        self._tallies = self.table("tallies", f"file_name string, {counts_schema}")

    def transform(self, lines: DataFrame) -> DataFrame:
        is_loaded_expr = f"{self.area.holds_point} IS TRUE AS is_loaded"
        return parse_document_lines(lines).selectExpr("*", is_loaded_expr)

    def save(self, batch: DataFrame, batch_id: int) -> None:
        lines = materialize(batch)
        documents = lines.where("is_loaded").withColumnRenamed("line_id", "doc_id")
        counts_by_file = lines.groupBy("file_name").agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _COUNT_CONDITIONS.items()
            )
        )
        self.documents.append(documents, batch_id)
        self.quarantine.append(get_unreadable_lines(lines), batch_id)
        self._tallies.append(counts_by_file, batch_id)

    def accounts(self) -> DataFrame:
        """Return running totals per file: `n_lines = n_headers + n_bad + n_outside + n_loaded`."""
        sum_exprs = (F.sum(name).alias(name) for name in _COUNT_CONDITIONS)
        return self._tallies.read().groupBy("file_name").agg(*sum_exprs)
