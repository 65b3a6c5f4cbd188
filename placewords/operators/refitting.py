"""Refit saved models while keeping their topic ids as stable as possible."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from placewords.functions.rectangles import BOUNDS
from placewords.functions.topics import described_topics, labelled_topics
from placewords.operators import lda
from placewords.operators.lda import Model
from placewords.operators.terms import join_terms_to_rectangles
from placewords.operators.topics import TopicSettings
from placewords.storage import materialize

_REFITTED_SCHEMA = """model_id bigint, n_docs bigint, vocabulary array<string>,
    topics array<struct<topic_id: int, weights: array<double>>>"""


def solve_max_assignment(scores: np.ndarray) -> np.ndarray:
    """Assign a distinct row to each column of a square matrix, maximizing the total score.

    Uses the Hungarian algorithm, adding one row at a time along its shortest augmenting path.
    """
    n = len(scores)
    row_potentials = np.zeros(n)
    column_potentials = np.zeros(n + 1)
    assigned_row = np.full(n + 1, -1)
    for new_row in range(n):
        assigned_row[n], column = new_row, n
        slack = np.full(n + 1, np.inf)
        parent = np.zeros(n + 1, int)
        visited = np.zeros(n + 1, bool)
        while (row := assigned_row[column]) >= 0:
            visited[column] = True
            costs = (
                np.append(-scores[row], np.inf)
                - row_potentials[row]
                - column_potentials
            )
            is_cheaper = ~visited & (costs < slack)
            slack[is_cheaper], parent[is_cheaper] = costs[is_cheaper], column
            column = np.where(visited, np.inf, slack).argmin()
            min_slack = slack[column]
            row_potentials[assigned_row[visited]] += min_slack
            column_potentials[visited] -= min_slack
            slack[~visited] -= min_slack
        while column != n:
            assigned_row[column], column = assigned_row[parent[column]], parent[column]
    return assigned_row[:n]


def _align_topic_ids(batches) -> Iterator[pa.RecordBatch]:
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        model, old_topics = Model.from_row(row), row["old_topics"][0].values
        old_terms = [
            {entry["term"] for entry in top}
            for top in old_topics.field("top").to_pylist()
        ]
        new_terms = [{term for _, term, _ in top} for _, top in model.described()]
        assignment = solve_max_assignment(
            np.array([[len(new & old) for old in old_terms] for new in new_terms])
        )
        weights = pa.array([model.probabilities(topic) for topic in assignment])
        topics = pc.make_struct(
            old_topics.field("topic_id"), weights, field_names=["topic_id", "weights"]
        )
        metadata = row.select(["model_id", "n_docs", "vocabulary"])
        yield metadata.append_column(
            "topics", pa.ListArray.from_arrays([0, model.k], topics)
        )


def refit_models(
    models: DataFrame, documents: DataFrame, settings: TopicSettings
) -> DataFrame:
    """Refit each saved model that has topics and documents, and add `n_docs`.

    A refitted model keeps its topic count and includes each topic's full term distribution. Old
    topic ids are assigned to the new topics so as to maximize the overlap of their top terms.
    All other models are returned unchanged, with `n_docs` set to 0.
    """
    models_to_refit = materialize(
        models.where("size(topics) > 0").selectExpr(
            "model_id",
            "dataset_id",
            *BOUNDS,
            "size(topics) k",
            f"{described_topics()} old_topics",
        )
    )
    areas = models_to_refit.select("model_id", "dataset_id", *BOUNDS)
    model_terms = join_terms_to_rectangles(documents, areas, settings.tokenizer)
    corpus = lda.shard_large_groups(model_terms, "model_id", settings.model)
    refitted = (
        lda.fit(corpus, settings.model, topic_counts=models_to_refit)
        .join(models_to_refit.select("model_id", "old_topics"), "model_id")
        .mapInArrow(_align_topic_ids, _REFITTED_SCHEMA)
        .join(areas, "model_id")
    )
    unchanged = models.join(corpus.groups, "model_id", "left_anti").selectExpr(
        "*", "0L AS n_docs"
    )
    return unchanged.unionByName(refitted)


def compare_topics(
    new_models: DataFrame, old_models: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return each new topic with `terms`, `label` and `n_shared`, its overlap with the old topic."""
    old_topics = old_models.selectExpr("model_id", f"inline({described_topics()})")
    return (
        new_models.selectExpr(
            "model_id", *extra_cols, f"inline({labelled_topics(described_topics())})"
        )
        .join(old_topics, ["model_id", "topic_id"])
        .selectExpr("*", "size(array_intersect(terms, top.term)) AS n_shared")
        .drop("top", "weight")
    )
