"""Streaming jobs that incrementally maintain the most frequent terms per cell."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewords.functions.dates import utc_date
from placewords.functions.grid import Grid
from placewords.functions.text import Tokenizer
from placewords.operators.cells import assign_cells
from placewords.operators.terms import term_counts, top_terms
from placewords.storage import materialize
from placewords.streaming.job import StreamingJob

_DAILY_COUNT_SCHEMA = "day date, cell_id bigint, term string, term_count bigint"
_RANKED_TERM_SCHEMA = "cell_id bigint, term_rank int, term string, term_count bigint"
_WINDOW_TERM_SCHEMA = f"window_start date, {_RANKED_TERM_SCHEMA}"
_WINDOW_KEYS = ["window_start", "cell_id"]


class TopTerms(StreamingJob):
    """Maintains each cell's all-time top `k` terms in `top_terms`.

    Counts only increase, so a term can enter the top `k` only in a batch that updates its count.
    Each batch therefore ranks just its own terms and the previous top `k`, not the full state.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, grid: Grid, tokenizer: Tokenizer, k: int
    ) -> None:
        super().__init__(spark, folder)
        self.grid = grid
        self.tokenizer = tokenizer
        self.k = k
        self.top_terms = self.table("top_terms", _RANKED_TERM_SCHEMA)

    def transform(self, documents: DataFrame) -> DataFrame:
        return term_counts(assign_cells(documents, self.grid), self.tokenizer)

    def save(self, batch: DataFrame, batch_id: int) -> None:
        candidates = (
            top_terms(batch, self.k)
            .unionByName(self.top_terms.read(before=batch_id))
            .groupBy("cell_id", "term")
            .agg(F.max("term_count").alias("term_count"))
        )
        self.top_terms.replace(top_terms(candidates, self.k), batch_id)


class WindowTerms(StreamingJob):
    """Maintains each cell's top `k` terms per sliding event-time window in `top_terms`.

    A window starts at every UTC midnight and lasts `days`. Late data is always counted, so a
    watermark could never evict streaming state. Daily counts are stored in a table instead, and
    each batch ranks and writes only the affected windows and cells.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grid: Grid,
        tokenizer: Tokenizer,
        k: int,
        days: int,
    ) -> None:
        super().__init__(spark, folder)
        self.grid = grid
        self.tokenizer = tokenizer
        self.k = k
        self.days = days
        self.top_terms = self.keyed_table(
            "top_terms", _WINDOW_TERM_SCHEMA, _WINDOW_KEYS
        )
        self._daily = self.table("daily", _DAILY_COUNT_SCHEMA)

    def transform(self, documents: DataFrame) -> DataFrame:
        cell_documents = assign_cells(documents.where("seen_at IS NOT NULL"), self.grid)
        return cell_documents.selectExpr(
            f"{utc_date('seen_at')} AS day", "cell_id", "text"
        )

    def _in_windows(self, df: DataFrame) -> DataFrame:
        window_starts = ", ".join(
            f"date_sub(day, {offset})" for offset in range(self.days)
        )
        return df.selectExpr(
            "*", f"explode(array({window_starts})) AS window_start"
        ).drop("day")

    def save(self, batch: DataFrame, batch_id: int) -> None:
        new_counts = self._daily.append(
            term_counts(batch, self.tokenizer, ["day", "cell_id"]), batch_id
        )
        affected_keys = materialize(
            self._in_windows(new_counts.select("day", "cell_id")).distinct()
        )
        min_window_start = affected_keys.agg(F.min("window_start")).first()[0]
        window_counts = (
            self._in_windows(self._daily.read().where(F.col("day") >= min_window_start))
            .join(affected_keys, _WINDOW_KEYS, "left_semi")
            .groupBy(*_WINDOW_KEYS, "term")
            .agg(F.sum("term_count").alias("term_count"))
        )
        self.top_terms.merge(
            top_terms(window_counts, self.k, _WINDOW_KEYS), number=batch_id
        )
