"""Check that groups whose mini-batches fit in one task train without a Spark job per iteration."""

from dataclasses import replace
from unittest.mock import Mock

import pytest

from placewords import Tokenizer
from placewords.operators import lda, lda_shards, shards, topics
from placewords.operators.topic_count import choose_topic_count
from placewords.queries.defaults import build_map_grid
from placewords.streaming.topics import OnlineTopics
from tests.planted import generate_themed_texts
from tests.test_lda import FAST_LDA_SETTINGS, TWO_TOPIC_SETTINGS, create_tokenized_df


@pytest.fixture
def cells(spark):
    """One cell with 10,000 terms, one with 35,000, and a 200-term cell per task slot."""
    doc_counts = {1: 200, 2: 700} | {
        3 + n: 4 for n in range(spark.sparkContext.defaultParallelism)
    }
    return create_tokenized_df(
        spark,
        {
            cell_id: generate_themed_texts(cell_id, n_docs)
            for cell_id, n_docs in doc_counts.items()
        },
    )


def force_sharded_fit(monkeypatch) -> Mock:
    """Split the large cells into 3 and 9 shards and return a spy on the driver's broadcast loop."""
    monkeypatch.setattr(lda, "SHARD_TERMS", 4000)
    monkeypatch.setattr(shards, "_TERMS_PER_FREE_SLOT", 1000)
    broadcast_spy = Mock(wraps=lda_shards._steps_by_broadcast)
    monkeypatch.setattr(lda_shards, "_steps_by_broadcast", broadcast_spy)
    return broadcast_spy


def test_sharded_cells_produce_same_models_without_job_per_iteration(
    spark, cells, monkeypatch
):
    sc = spark.sparkContext
    expected = sorted(topics.fit_models(cells, TWO_TOPIC_SETTINGS).collect())
    broadcast_spy = force_sharded_fit(monkeypatch)
    sc.setJobGroup("gathered", "fit")
    models = sorted(topics.fit_models(cells, TWO_TOPIC_SETTINGS).collect())
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert models == expected and not broadcast_spy.called
    assert (
        len(sc.statusTracker().getJobIdsForGroup("gathered"))
        < TWO_TOPIC_SETTINGS.iterations / 2
    )


def test_fit_stays_distributed_when_mini_batches_exceed_one_task(cells, monkeypatch):
    settings = replace(FAST_LDA_SETTINGS, batch_fraction=0.25)
    expected = sorted(topics.fit_models(cells, settings).collect())
    broadcast_spy = force_sharded_fit(monkeypatch)
    assert sorted(topics.fit_models(cells, settings).collect()) == expected
    assert broadcast_spy.call_args.args[-1].select("cell_id").collect() == [(2,)]


def test_single_cell_uses_idle_task_slots_only_when_large(cells, monkeypatch):
    force_sharded_fit(monkeypatch)
    small = lda.shard_large_groups(
        cells.where("cell_id = 1"), "cell_id", FAST_LDA_SETTINGS
    )
    large = lda.shard_large_groups(
        cells.where("cell_id = 2"), "cell_id", FAST_LDA_SETTINGS
    )
    assert (
        small.most_shards <= small.most_gathered
        and large.most_shards > large.most_gathered
    )


def test_refits_count_terms_once_and_skip_broadcast_loop(cells, monkeypatch):
    expected = sorted(
        topics.topic_stability(cells, FAST_LDA_SETTINGS, n_refits=1).collect()
    )
    broadcast_spy = force_sharded_fit(monkeypatch)
    monkeypatch.setattr(
        lda, "counts_of_terms", term_count_spy := Mock(wraps=lda.counts_of_terms)
    )
    assert (
        sorted(topics.topic_stability(cells, FAST_LDA_SETTINGS, n_refits=1).collect())
        == expected
    )
    assert term_count_spy.call_count == 1 and not broadcast_spy.called


def test_topic_count_selection_skips_broadcast_loop(cells, monkeypatch):
    broadcast_spy = force_sharded_fit(monkeypatch)
    scores = choose_topic_count(cells, [1, 2], FAST_LDA_SETTINGS).collect()
    assert {row.k for row in scores if row.recommended and row.cell_id < 3} == {2}
    assert not broadcast_spy.called


def test_sharded_online_updates_match_unsharded_and_skip_broadcast_loop(
    spark, cells, tmp_path, monkeypatch
):
    def run_two_batches(run_name: str) -> list:
        job = OnlineTopics(
            spark,
            str(tmp_path / run_name),
            build_map_grid(25),
            Tokenizer(),
            FAST_LDA_SETTINGS,
        )
        for batch_id in range(2):
            job.save(cells.where(f"doc_id div 2 % 2 = {batch_id}"), batch_id)
        return sorted(job.models.read().collect())

    expected = run_two_batches("whole")
    broadcast_spy = force_sharded_fit(monkeypatch)
    assert run_two_batches("crowded") == expected and not broadcast_spy.called


def test_sharded_cells_produce_same_clusters_without_job_per_iteration(
    cells, monkeypatch
):
    expected = sorted(topics.cluster_documents(cells, FAST_LDA_SETTINGS).collect())
    broadcast_spy = force_sharded_fit(monkeypatch)
    assert (
        sorted(topics.cluster_documents(cells, FAST_LDA_SETTINGS).collect()) == expected
    )
    assert not broadcast_spy.called
