"""Topic modelling and document assignment for map cells or a whole corpus."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewords.functions.grid import Grid
from placewords.functions.text import Tokenizer
from placewords.functions.topics import (
    DESCRIBED_TOPICS_TYPE,
    LABELLED_TOPICS_TYPE,
    labelled_topics,
)
from placewords.operators import corpus_lda, lda
from placewords.operators.cells import build_adaptive_cells, assign_adaptive_cells
from placewords.operators.lda import LdaSettings
from placewords.operators.terms import top_terms, with_terms
from placewords.storage import materialize

TOPICS_SCHEMA = f"topics {LABELLED_TOPICS_TYPE}"


@dataclass(frozen=True)
class TopicSettings:
    """Configuration for computing a cell's topics.

    The method `lda` fits a model. `count` selects the most frequent terms and only uses `model.k`.
    """

    model: LdaSettings
    tokenizer: Tokenizer
    method: Literal["lda", "count"] = "lda"

    def __post_init__(self) -> None:
        if self.method not in ("lda", "count"):
            raise ValueError(f"method must be 'lda' or 'count', not {self.method!r}")


def summarize_models(models: DataFrame, *keep: str) -> DataFrame:
    """Reduce fitted models to `n_docs` and their labelled `topics`."""
    return models.selectExpr(
        *keep, "n_docs", f"{labelled_topics('described')} AS topics"
    )


def explode_topics(cells: DataFrame, *keep: str) -> DataFrame:
    """Return one row per labelled topic: `topic_id, terms` (space-separated), `label, weight`."""
    exploded = cells.selectExpr(*keep, "inline(topics)")
    return exploded.withColumn("terms", F.array_join("terms", " "))


def _compute_frequency_topics(tokenized: DataFrame, k: int) -> DataFrame:
    # Counting terms at index 0 gives the document count in the same pass.
    counts = materialize(
        tokenized.selectExpr("cell_id", "posexplode(terms) AS (place, term)")
        .groupBy("cell_id", "term")
        .agg(
            F.expr("count(*) AS term_count"), F.expr("count_if(place = 0) AS openings")
        )
    )
    totals = counts.groupBy("cell_id").agg(
        F.expr("sum(openings) AS n_docs"), F.expr("sum(term_count) AS cell_terms")
    )
    topic_expr = """struct(
        term_rank - 1 AS topic_id, array(term) AS terms, term AS label,
        term_count / cell_terms AS weight)"""
    return (
        top_terms(counts, k)
        .join(totals, "cell_id")
        .groupBy("cell_id", "n_docs")
        .agg(F.expr(f"sort_array(collect_list({topic_expr})) AS topics"))
    )


def compute_cell_topics(documents: DataFrame, settings: TopicSettings) -> DataFrame:
    """Compute `cell_id, n_docs, topics` from `cell_id, doc_id, text` for each cell with terms."""
    return compute_topics_from_terms(
        with_terms(documents, settings.tokenizer), settings
    )


def compute_topics_from_terms(
    tokenized: DataFrame, settings: TopicSettings
) -> DataFrame:
    """Like `compute_cell_topics`, but for documents that already have a `terms` column."""
    if settings.method == "count":
        return _compute_frequency_topics(tokenized, settings.model.k)
    return summarize_models(fit_models(tokenized, settings.model), "cell_id")


def fit_models(
    tokenized: DataFrame, settings: LdaSettings, key: str = "cell_id"
) -> DataFrame:
    """Fit an independent model for each value of `key` in the tokenized documents."""
    return lda.fit(lda.shard_large_groups(tokenized, key, settings), settings)


def adaptive_topics(
    documents: DataFrame,
    grid: Grid,
    settings: TopicSettings,
    parts: int,
    max_depth: int,
) -> DataFrame:
    """Compute topics for each cell from `build_adaptive_cells` that has terms.

    Returns `depth, cell_id`, the cell bounds and `n_docs, topics`.
    """
    leaves = materialize(
        build_adaptive_cells(documents, grid, parts, max_depth).drop("n_docs")
    )
    leaf_id_expr = f"cell_id * {max_depth + 1} + depth"
    assigned_docs = assign_adaptive_cells(documents, leaves, grid, max_depth)
    leaf_topics = compute_cell_topics(
        assigned_docs.withColumn("cell_id", F.expr(leaf_id_expr)), settings
    )
    return (
        leaves.withColumn("leaf_id", F.expr(leaf_id_expr))
        .join(leaf_topics.withColumnRenamed("cell_id", "leaf_id"), "leaf_id")
        .drop("leaf_id")
    )


def topic_stability(
    tokenized: DataFrame, settings: LdaSettings, n_refits: int
) -> DataFrame:
    """Return each cell's topics with their `stability` across refits with different seeds.

    Per refit, a topic's score is the maximum Jaccard similarity between its terms and those of any
    topic in the same cell. `stability` is the mean score: 1 indicates a reproducible topic, and a
    value near 0 indicates noise.
    """
    if n_refits < 1:
        raise ValueError(f"Stability needs at least one refit, not {n_refits}")
    sharded_cells = lda.shard_large_groups(tokenized, "cell_id", settings)
    corpus = lda.with_vocabularies(sharded_cells, settings.vocabulary_size)
    baseline, *refits = (
        summarize_models(
            lda.fit(corpus, replace(settings, seed=settings.seed + offset)), "cell_id"
        )
        for offset in range(n_refits + 1)
    )
    jaccard_expr = (
        "size(array_intersect(terms, other)) / size(array_union(terms, other))"
    )
    return (
        baseline.selectExpr("cell_id", "n_docs", "inline(topics)")
        .join(reduce(DataFrame.unionByName, refits).drop("n_docs"), "cell_id")
        .withColumn(
            "score",
            F.expr(f"array_max(transform(topics.terms, other -> {jaccard_expr}))"),
        )
        .withColumn("terms", F.array_join("terms", " "))
        .groupBy("cell_id", "topic_id", "n_docs", "terms", "label")
        .agg(F.avg("score").alias("stability"))
    )


def cluster_documents(tokenized: DataFrame, settings: LdaSettings) -> DataFrame:
    """Find each document's dominant topic in its cell's model: `cell_id, doc_id, topic_id, share`."""
    corpus = lda.shard_large_groups(tokenized, "cell_id", settings)
    return lda.assign_dominant_topics(lda.infer(corpus, lda.fit(corpus, settings)))


class CorpusModel:
    """A single LDA model fitted on all the given documents, regardless of location.

    The columns in `keep` are passed through to the output of `mixes` and `categories`.
    """

    def __init__(
        self, tokenized: DataFrame, settings: LdaSettings, keep: Sequence[str] = ()
    ) -> None:
        self._keep = tuple(keep)
        self._documents = materialize(tokenized.select("doc_id", "terms", *keep))
        self._model = corpus_lda.fit(self._documents, settings)

    def topics(self) -> DataFrame:
        """Return `n_docs, topic_id, terms, label, weight`, or no rows if no document has terms."""
        rows = [(self._model.n_docs, self._model.described())] if self._model else []
        schema = f"n_docs bigint, described {DESCRIBED_TOPICS_TYPE}"
        models = self._documents.sparkSession.createDataFrame(rows, schema)
        return explode_topics(summarize_models(models), "n_docs")

    def mixes(self) -> DataFrame:
        """Return each `doc_id` with its topic distribution as `shares`."""
        return corpus_lda.infer_topic_distributions(
            self._documents, self._model, self._keep
        )

    def categories(self) -> DataFrame:
        """Return each `doc_id` with its dominant `topic_id` and that topic's `share, terms, label`."""
        return self.with_topic_terms(lda.assign_dominant_topics(self.mixes()))

    def with_topic_terms(self, df: DataFrame) -> DataFrame:
        """Add `terms` and `label` by broadcast-joining the `k` topics on `topic_id`."""
        topic_lookup = self.topics().select("topic_id", "terms", "label")
        return df.join(F.broadcast(topic_lookup), "topic_id")


def cell_topic_shares(tokenized: DataFrame, settings: LdaSettings) -> DataFrame:
    """Fit one model for the whole map and return each topic's mean `share` per cell."""
    model = CorpusModel(tokenized, settings, keep=["cell_id"])
    return (
        model.mixes()
        .selectExpr("cell_id", "posexplode(shares) AS (topic_id, share)")
        .groupBy("cell_id", "topic_id")
        .agg(F.count("*").alias("n_docs"), F.avg("share").alias("share"))
        .transform(model.with_topic_terms)
    )
