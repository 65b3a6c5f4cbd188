"""Selection of the number of topics per cell by held-out perplexity."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewords.operators import lda, variational
from placewords.operators.lda import INFERENCE_TOLERANCE, Model
from placewords.operators.sampling import draw
from placewords.operators.shards import ShardedCorpus
from placewords.operators.variational import Bags


def _score_shard(seed: int, documents: pa.Table, group: pa.Table) -> dict:
    """Infer each document's topic distribution from a random half of its terms and score the rest."""
    model = Model.from_row(group)
    bags = Bags.of(documents["terms"], model.vocabulary)
    held_out_counts = (
        np.random.default_rng(seed)
        .binomial(bags.counts.astype(int), 0.5)
        .astype(np.float32)
    )
    observed_bags = Bags(bags.term_ids, bags.counts - held_out_counts, bags.first_line)
    shares = variational.infer_topic_shares(
        model.evidence, observed_bags, INFERENCE_TOLERANCE
    )
    likelihoods = sum(
        share[bags.owner, None] * model.probabilities(topic)[bags.term_ids]
        for topic, share in enumerate(shares.T)
    )
    return {
        "n_scored": [int(held_out_counts.sum(dtype=np.float64))],
        "log_likelihood": [float((held_out_counts[:, 0] * np.log(likelihoods)).sum())],
    }


def choose_topic_count(
    tokenized: DataFrame,
    candidates: Sequence[int],
    settings: lda.LdaSettings,
    held_out_percent: int = 20,
) -> DataFrame:
    """Fit every cell with each candidate `k`, overriding `settings.k`, and compare perplexity.

    Returns `cell_id, k, n_train, n_held_out, n_scored, perplexity, recommended`. Only held-out
    terms in the training vocabulary are scored, and they are the same for every `k`. Recommends
    the `k` with the lowest perplexity, or the smallest `k` if a cell has no terms to score.
    """
    is_held_out = f"{draw('held out', settings.seed, 100)} < {held_out_percent}"
    sharded_cells = lda.shard_large_groups(
        tokenized.where(f"NOT {is_held_out}"), "cell_id", settings
    )
    training = lda.with_vocabularies(sharded_cells, settings.vocabulary_size)
    # Terms are split randomly per shard, so sharding must not depend on the cluster.
    held_out = ShardedCorpus.of(
        tokenized.where(is_held_out), "cell_id", lda.SHARD_TERMS, growth=1
    )
    candidates = sorted(set(candidates))

    def score_candidate(k: int) -> DataFrame:
        models = lda.fit(training, replace(settings, k=k))
        score_fn = partial(_score_shard, settings.seed)
        scored = held_out.apply(
            models, score_fn, "n_scored bigint, log_likelihood double"
        )
        return scored.withColumn("k", F.lit(k))

    perplexities = (
        reduce(DataFrame.unionByName, map(score_candidate, candidates))
        .groupBy("cell_id", "k")
        .agg(
            F.expr("sum(n_scored) AS n_scored"),
            F.expr(
                "exp(-try_divide(sum(log_likelihood), sum(n_scored))) AS perplexity"
            ),
        )
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY cell_id ORDER BY perplexity NULLS LAST, k)"
    )
    return (
        training.groups.selectExpr("cell_id", "group_docs AS n_train")
        .join(
            held_out.groups.selectExpr("cell_id", "group_docs AS n_held_out"),
            "cell_id",
            "full",
        )
        .select(
            "cell_id", F.explode(F.lit(candidates)).alias("k"), "n_train", "n_held_out"
        )
        .join(perplexities, ["cell_id", "k"], "left")
        .fillna(0, ["n_train", "n_held_out", "n_scored"])
        .selectExpr("*", f"{rank_expr} = 1 AS recommended")
    )
