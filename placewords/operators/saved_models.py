"""Reading topic models and applying them to the documents in their dataset and rectangle."""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewords.functions.rectangles import BOUNDS
from placewords.functions.text import Tokenizer
from placewords.functions.topics import described_topics, labelled_topics
from placewords.operators.itemsets import build_term_bitmaps
from placewords.operators.shards import SHARD_TERMS, ShardedCorpus
from placewords.operators.terms import join_terms_to_rectangles
from placewords.operators.variational import Bags, split_into_cache_chunks
from placewords.storage import materialize


def describe_topics(
    models: DataFrame, described_expr: str, *keep_cols: str
) -> DataFrame:
    """Return one row per top-weighted topic term: `topic_id, term_rank, term_id, term, weight`.

    `described_expr` is the `described` column for fitted models, or `described_topics()` for
    saved models.
    """
    return (
        models.selectExpr(*keep_cols, f"inline({described_expr})")
        .selectExpr(*keep_cols, "topic_id", "posexplode(top) AS (place, entry)")
        .selectExpr(*keep_cols, "topic_id", "place + 1 AS term_rank", "entry.*")
    )


def label_topics(models: DataFrame, described_expr: str, *keep_cols: str) -> DataFrame:
    """Return one row per topic: `topic_id, label, label_rank` (among its terms) and `weight`."""
    return models.selectExpr(
        *keep_cols, f"inline({labelled_topics(described_expr)})"
    ).selectExpr(
        *keep_cols,
        "topic_id",
        "label",
        "int(array_position(terms, label)) AS label_rank",
        "weight",
    )


def build_model_corpus(
    models: DataFrame,
    documents: DataFrame,
    tokenizer: Tokenizer,
    shard_terms: int = SHARD_TERMS,
) -> ShardedCorpus:
    """Shard the documents with terms in each saved model's dataset and bounds (inclusive)."""
    model_documents = join_terms_to_rectangles(
        documents, models.select("model_id", "dataset_id", *BOUNDS), tokenizer
    )
    return ShardedCorpus.of(model_documents, "model_id", shard_terms)


def _infer_shard_mix(
    iterations: int, documents: pa.Table, model: pa.Table
) -> dict | None:
    vocabulary = model["vocabulary"][0].values
    topics = model["topics"][0].values
    weights = np.zeros((len(vocabulary), len(topics)))
    for topic_index, topic_weights in enumerate(topics.field("weights")):
        if topic_weights.is_valid:
            column = topic_weights.values.to_numpy(zero_copy_only=False)[
                : len(vocabulary)
            ]
            weights[: len(column), topic_index] = np.where(np.isnan(column), 0, column)
    is_known = (weights > 0).any(axis=1)
    if not is_known.any():
        return None

    bags = Bags.of(documents["terms"], vocabulary.filter(is_known))
    weights = weights[is_known]
    doc_lengths, mixes = [], []
    for chunk in split_into_cache_chunks(bags):
        n_terms = chunk.per_document(
            chunk.counts.sum(axis=2, keepdims=True, dtype=np.float64)
        )
        term_weights = weights[chunk.term_ids]
        divisor = np.maximum(n_terms, 1)
        mix = np.full((chunk.n_docs, 1, len(topics)), 1 / len(topics))
        for _ in range(iterations):
            mix = chunk.topic_counts(mix, term_weights) / divisor
        doc_lengths.append(n_terms.ravel())
        mixes.append(mix.ravel())
    return {
        "doc_id": np.repeat(documents["doc_id"].to_numpy(), len(topics)),
        "topic_id": np.tile(topics.field("topic_id").to_numpy(), documents.num_rows),
        "n_terms": np.repeat(np.concatenate(doc_lengths).astype(np.int64), len(topics)),
        "share": np.concatenate(mixes),
    }


def infer_topic_mix(
    models: DataFrame, corpus: ShardedCorpus, iterations: int = 20
) -> DataFrame:
    """Infer each document's topic proportions (`share`) under every saved model that covers it.

    Starting from a uniform mix, each expectation-maximisation iteration redistributes the
    `n_terms` occurrences of known terms across the topics. Missing or NaN weights are treated
    as 0, and documents with no known terms produce no rows.
    """
    mixes = corpus.apply(
        models.select("model_id", "vocabulary", "topics"),
        partial(_infer_shard_mix, iterations),
        "doc_id bigint, topic_id int, n_terms bigint, share double",
    )
    return mixes.where("n_terms > 0").drop("shard")


def _count_shard_cooccurrences(documents: pa.Table, topics: pa.Table) -> dict:
    """For each pair of a topic's terms, count the documents containing both and either of them."""
    bitmaps = build_term_bitmaps(
        documents, topics["terms"].combine_chunks().flatten().unique()
    )
    rows = [
        (topic_id, pair_index, (left & right).bit_count(), (left | right).bit_count())
        for topic_id, terms in zip(
            topics["topic_id"].to_pylist(), topics["terms"].to_pylist()
        )
        for pair_index, (left, right) in enumerate(
            combinations(map(bitmaps.get, terms), 2)
        )
        if left or right
    ]
    return dict(zip(("topic_id", "pair", "n_both", "n_either"), zip(*rows)))


def compute_topic_coherence(models: DataFrame, corpus: ShardedCorpus) -> DataFrame:
    """Score each saved topic by the mean pairwise Jaccard index of its top terms' document sets.

    `n_docs` is the model's document count. `coherence` is null if a topic has fewer than two terms.
    """
    topics = materialize(
        models.selectExpr("model_id", f"inline({described_topics()})").selectExpr(
            "model_id", "topic_id", "top.term AS terms"
        )
    )
    jaccard_sums = (
        corpus.apply(
            topics,
            _count_shard_cooccurrences,
            "topic_id int, pair int, n_both long, n_either long",
        )
        .groupBy("model_id", "topic_id", "pair")
        .agg(F.expr("sum(n_both) / sum(n_either) AS overlap"))
        .groupBy("model_id", "topic_id")
        .agg(F.sum("overlap").alias("overlap"))
    )
    return (
        topics.join(jaccard_sums, ["model_id", "topic_id"], "left")
        .join(corpus.groups, "model_id", "left")
        .selectExpr(
            "model_id",
            "topic_id",
            "ifnull(group_docs, 0) AS n_docs",
            "try_divide(ifnull(overlap, 0), size(terms) * (size(terms) - 1) / 2) AS coherence",
        )
    )
