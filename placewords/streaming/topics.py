"""Online topic models trained incrementally on streaming documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewords.functions.grid import Grid
from placewords.functions.text import Tokenizer
from placewords.operators import lda
from placewords.operators.cells import assign_cells
from placewords.operators.terms import CELL_KEY, counts_of_terms, with_terms
from placewords.operators.topics import TOPICS_SCHEMA, summarize_models
from placewords.streaming.job import StreamingJob

_MAX_RANGES = 64


def _build_cell_range_predicate(cells: DataFrame) -> str:
    """Build a filter of a few `cell_id` ranges covering `cells`, for predicate pushdown."""
    min_id, max_id = cells.selectExpr(
        "ifnull(min(cell_id), 0)", "ifnull(max(cell_id), 0)"
    ).first()
    bucket = F.expr(
        f"(cell_id - {min_id}L) div {(max_id - min_id) // _MAX_RANGES + 1}L AS stretch"
    )
    ranges = cells.groupBy(bucket).agg(F.min("cell_id"), F.max("cell_id")).collect()
    return " OR ".join(
        ["false", *(f"cell_id >= {lo}L AND cell_id <= {hi}L" for _, lo, hi in ranges)]
    )


class OnlineTopics(StreamingJob):
    """Updates each cell's model from every batch, and saves the `models` and their `labels`.

    Each batch starts from the previous batch's models and reads no earlier documents. A retry
    after a failure starts from those same models, so updates are idempotent.

    `term_totals` also counts out-of-vocabulary terms, so a term whose count grows slowly can still
    enter a full vocabulary. Each batch reads history only for its own cells and upserts only the
    affected cells and terms.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grid: Grid,
        tokenizer: Tokenizer,
        settings: lda.LdaSettings,
    ) -> None:
        super().__init__(spark, folder)
        self.grid = grid
        self.tokenizer = tokenizer
        self.settings = settings
        self.models = self.keyed_table(
            "models", f"cell_id bigint, {lda.MODEL_SCHEMA}", CELL_KEY
        )
        self.labels = self.keyed_table(
            "labels", f"cell_id bigint, n_docs bigint, {TOPICS_SCHEMA}", CELL_KEY
        )
        self.term_totals = self.keyed_table(
            "term_totals",
            "cell_id bigint, term string, term_count bigint",
            ["cell_id", "term"],
        )

    def transform(self, documents: DataFrame) -> DataFrame:
        tokenized = with_terms(assign_cells(documents, self.grid), self.tokenizer)
        return tokenized.select("cell_id", "doc_id", "terms")

    def save(self, batch: DataFrame, batch_id: int) -> None:
        corpus = lda.shard_large_groups(batch, "cell_id", self.settings)
        cell_predicate = _build_cell_range_predicate(corpus.groups)
        history = self.term_totals.read(before=batch_id, where=cell_predicate)
        previous_counts = history.withColumnRenamed("term_count", "before")
        updated_counts = (
            counts_of_terms(corpus.documents, CELL_KEY)
            .join(previous_counts, self.term_totals.key, "left")
            .selectExpr(
                "cell_id", "term", "term_count + ifnull(before, 0) AS term_count"
            )
        )
        totals = self.term_totals.merge(updated_counts, number=batch_id)
        previous_models = self.models.read(before=batch_id, where=cell_predicate)
        updated_models = lda.update_models(
            corpus, self.settings, previous_models, totals
        )
        saved_models = self.models.merge(updated_models, number=batch_id)
        self.labels.merge(summarize_models(saved_models, "cell_id"), number=batch_id)
