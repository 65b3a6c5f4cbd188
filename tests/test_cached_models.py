"""Tests that distributed LDA fits keep models and sufficient statistics on the executors."""

from dataclasses import replace
from unittest.mock import Mock

import pytest

from placewords.operators import lda, lda_shards, shards, topics
from placewords.operators.terms import counts_of_terms
from tests.planted import generate_themed_texts
from tests.test_lda import FAST_LDA_SETTINGS, create_tokenized_df


def forbid_driver_steps(monkeypatch) -> None:
    error = AssertionError("tallies were sent to the driver")
    monkeypatch.setattr(lda_shards, "_steps_by_broadcast", Mock(side_effect=error))


@pytest.fixture
def cells(spark):
    """Return tokenized documents for three cells with 20, 3 and 1 mini-batches."""
    sizes = {1: 700, 2: 100, 3: 40}
    return create_tokenized_df(
        spark,
        {
            cell_id: generate_themed_texts(cell_id, n_docs)
            for cell_id, n_docs in sizes.items()
        },
    )


def test_large_area_fit_matches_single_task_fit_without_driver_aggregation(
    spark, monkeypatch
):
    terms_expr = "transform(sequence(1, 400), n -> concat(id % 2, 'w', pmod(hash(id, n), 30))) AS terms"
    documents_df = spark.range(3000).selectExpr(
        "0L AS cell_id", "id AS doc_id", terms_expr
    )
    expected = topics.fit_models(documents_df, FAST_LDA_SETTINGS).collect()
    forbid_driver_steps(monkeypatch)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert (
        lda.fit(lda.shard_corpus(documents_df, "cell_id"), FAST_LDA_SETTINGS).collect()
        == expected
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_tree_aggregation_updates_new_and_existing_models_together(cells, monkeypatch):
    settings = replace(FAST_LDA_SETTINGS, iterations=3, start_sweeps=1)
    existing_models_df = topics.fit_models(cells.where("cell_id = 2"), settings)
    term_counts_df = counts_of_terms(cells, ["cell_id"])
    baseline_corpus = lda.shard_large_groups(cells, "cell_id", settings)
    expected = sorted(
        lda.update_models(
            baseline_corpus, settings, existing_models_df, term_counts_df
        ).collect()
    )
    forbid_driver_steps(monkeypatch)
    monkeypatch.setattr(lda_shards, "DRIVER_TERMS", 0)
    monkeypatch.setattr(shards, "FAN", 3)
    sharded_corpus = lda.shard_corpus(cells, "cell_id", shard_terms=1500)
    assert (
        sorted(
            lda.update_models(
                sharded_corpus, settings, existing_models_df, term_counts_df
            ).collect()
        )
        == expected
    )
