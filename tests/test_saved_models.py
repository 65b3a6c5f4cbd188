"""Tests for describing, labelling and applying synthetic models with missing weights."""

from itertools import permutations

import numpy as np
import pytest

from placewords import Tokenizer
from placewords.functions.topics import described_topics
from placewords.operators import saved_models
from placewords.operators.refitting import solve_max_assignment
from placewords.sources.tables import SCHEMAS
from tests.helpers import collect_sorted_rows

NAN = float("nan")


def models(spark, *model_specs):
    rows = [
        (model_id, 1, 0.0, 1.0, 1.0, 0.0, *spec)
        for model_id, spec in enumerate(model_specs)
    ]
    return spark.createDataFrame(rows, SCHEMAS["saved_models"])


def corpus(spark, models_df, texts, shard_terms):
    rows = [(doc_id, 1, 1.0, 0.5, text) for doc_id, text in enumerate(texts)]
    unmatched_rows = [(-1, 2, 0.5, 0.5, "a b"), (-2, 1, 1.5, 0.5, "a b")]
    schema = "doc_id long, dataset_id long, x double, y double, text string"
    documents = spark.createDataFrame(rows + unmatched_rows, schema)
    return saved_models.build_model_corpus(
        models_df, documents, Tokenizer(), shard_terms
    )


def test_label_topics_skips_labels_used_by_earlier_topics(spark):
    models_df = models(
        spark,
        (["a", "b", "c"], [(2, [None, 0.6, 0.4]), (0, [0.6, 0.4]), (1, [0.5, 0.5])]),
        (["a", "b"], [(0, [0.6, 0.4]), (1, [0.6, 0.4]), (2, [0.4, 0.6])]),
        ([], [(7, [])]),
    )
    assert collect_sorted_rows(
        saved_models.label_topics(models_df, described_topics(), "model_id")
    ) == [
        (0, 0, "a", 1, 0.6),
        (0, 1, "b", 2, 0.5),
        (0, 2, "c", 2, 0.4),
        (1, 0, "a", 1, 0.6),
        (1, 1, "b", 2, 0.4),
        (1, 2, None, None, None),
        (2, 7, None, None, None),
    ]


def test_describe_topics_skips_invalid_entries_and_breaks_ties_by_term_id(spark):
    vocabulary = [None, *(f"t{term_id}" for term_id in range(1, 15))]
    models_df = models(
        spark, (vocabulary, [(3, [9.0, NAN, None, *[0.0] * 11, 0.5, 9.0]), (4, None)])
    )
    descriptions = saved_models.describe_topics(models_df, described_topics())
    assert collect_sorted_rows(descriptions, "term_rank", "term_id") == list(
        enumerate([14, *range(3, 12)], 1)
    )


@pytest.mark.parametrize("shard_terms", [10, 1000])
def test_infer_topic_mix_follows_update_rule(spark, shard_terms):
    models_df = models(
        spark,
        (["a", "b", "zero"], [(5, [0.8, 0.2, 0.0]), (1, [NAN, 0.9]), (2, None)]),
        ([], []),
    )
    documents = corpus(
        spark, models_df, ["a b b unknown", "zero", "a", None], shard_terms
    )
    share = 0.5
    for _ in range(20):
        share = (1 + 2 * share * 0.2 / (share * 0.2 + (1 - share) * 0.9)) / 3
    mixes = collect_sorted_rows(
        saved_models.infer_topic_mix(models_df, documents).drop("model_id")
    )
    assert [row[:3] for row in mixes] == [
        (d, t, n) for d, n in ((0, 3), (2, 1)) for t in (1, 2, 5)
    ]
    assert [row[3] for row in mixes] == pytest.approx(
        [1 - share, 0, share, 0, 0, 1], abs=1e-12
    )


@pytest.mark.parametrize("shard_terms", [10, 1000])
def test_coherence_is_mean_pairwise_overlap(spark, shard_terms):
    models_df = models(
        spark, (["a", "b", "c", "d"], [(0, [0.4, 0.3, 0.2, 0.1]), (1, [1.0])])
    )
    documents = corpus(
        spark, models_df, ["a b", "a a b", "a", "b", "other", "?"], shard_terms
    )
    assert collect_sorted_rows(
        saved_models.compute_topic_coherence(models_df, documents)
    ) == [
        (0, 0, 5, pytest.approx(0.5 / 6)),
        (0, 1, 5, None),
    ]


def test_max_assignment_matches_brute_force():
    rng = np.random.default_rng(0)
    for size in [1, 2, 3, 4, 5, 6] * 20:
        gains = rng.integers(0, rng.integers(1, 11), (size, size))
        assignment = solve_max_assignment(gains)
        max_gain = max(
            gains[list(order)].trace() for order in permutations(range(size))
        )
        assert (
            sorted(assignment) == list(range(size))
            and gains[assignment].trace() == max_gain
        )
