"""Tests for LDA fitting, inference and model comparison on single and multiple shards."""

import math
import re
from collections import Counter
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from placewords import Tokenizer
from placewords.operators import lda, lda_shards, shards, topics, variational
from placewords.operators.terms import counts_of_terms, with_terms
from placewords.operators.topic_count import choose_topic_count
from placewords.operators.variational import Bags
from placewords.queries.defaults import read_cell_terms
from placewords.sources.tables import Tables
from tests.corpus_facts import assert_topics_coherent, read_documents
from tests.helpers import get_query_plan
from tests.planted import generate_themed_texts, get_topic_themes

TWO_TOPIC_SETTINGS = lda.LdaSettings(k=2)
# Each iteration of a sharded fit is a Spark job, so those tests run fewer iterations.
FAST_LDA_SETTINGS = replace(TWO_TOPIC_SETTINGS, iterations=6, start_sweeps=2)


def create_tokenized_df(spark, texts_by_cell: dict[int, list]):
    rows = [
        (cell_id * 10**10 + i, cell_id, text)
        for cell_id, texts in texts_by_cell.items()
        for i, text in enumerate(texts)
    ]
    documents_df = spark.createDataFrame(rows, "doc_id long, cell_id long, text string")
    return with_terms(documents_df, Tokenizer(frozenset({"the"})))


def collect_model_summaries(models_df) -> dict:
    return {
        row.cell_id: row
        for row in topics.summarize_models(models_df, "cell_id").collect()
    }


@pytest.fixture(scope="module")
def mixed_cells(spark):
    texts = {
        0: generate_themed_texts(0, 200),
        1: generate_themed_texts(1, 1200),
        2: ["lone"],
        3: ["the", None, ""],
    }
    return create_tokenized_df(spark, texts)


@pytest.fixture(scope="module")
def fitted(mixed_cells):
    return collect_model_summaries(topics.fit_models(mixed_cells, TWO_TOPIC_SETTINGS))


def test_exp_digamma_matches_numerical_derivative_of_log_gamma():
    values = np.array([0.05, 0.2, 1, 3.7, 250, 1e6])
    derivatives = [
        (math.lgamma(x * 1.00001) - math.lgamma(x * 0.99999)) / (x * 0.00002)
        for x in values
    ]
    assert variational.exp_digamma(values) == pytest.approx(
        np.exp(derivatives), rel=2e-3
    )


def test_small_and_large_cells_recover_ground_truth_topics(fitted):
    assert {cell_id: row.n_docs for cell_id, row in fitted.items()} == {
        0: 200,
        1: 1200,
        2: 1,
    }
    for cell_id in (0, 1):
        assert get_topic_themes(fitted[cell_id].topics) == [
            {f"c{cell_id}t0"},
            {f"c{cell_id}t1"},
        ]
        weights = [topic.weight for topic in fitted[cell_id].topics]
        assert weights == pytest.approx([0.055] * 2, abs=0.01)


def test_single_term_cell_labels_only_one_topic(fitted):
    assert fitted[2].topics == [(0, ["lone"], "lone", 1), (1, ["lone"], None, None)]


def test_fit_is_independent_of_row_order_cell_ids_and_other_cells(mixed_cells, fitted):
    rekeyed_df = mixed_cells.where("cell_id < 2").selectExpr(
        "cell_id + 40 cell_id", "doc_id", "terms"
    )
    refitted = collect_model_summaries(
        topics.fit_models(rekeyed_df.repartition(3, "terms"), TWO_TOPIC_SETTINGS)
    )
    assert [refitted[40].topics, refitted[41].topics] == [
        fitted[0].topics,
        fitted[1].topics,
    ]


def test_topic_shares_converge_independently_per_document():
    rng = np.random.default_rng(0)
    evidence = rng.gamma(0.5, 20, (60, 4)).astype(np.float32)
    term_ids = pa.array([rng.integers(60, size=1 + i) for i in range(150)])
    coarse, fine, finest = (
        variational.infer_topic_shares(evidence, Bags.of_ids(term_ids), tolerance)
        for tolerance in (0.1, 1e-5, 1e-6)
    )
    assert (
        np.abs(fine - finest).mean() < 0.001 and np.abs(coarse - finest).mean() > 0.01
    )
    assert (
        variational.infer_topic_shares(evidence, Bags.of_ids(term_ids[90:91]), 1e-5)
        == fine[90]
    ).all()


@pytest.fixture(scope="module")
def one_corpus_thrice(spark):
    """The same documents split into 1, 2 and 13 shards, with the third theme only in the last shard."""
    texts = [*generate_themed_texts(0, 700, n_themes=3), "rare"]
    documents_df = create_tokenized_df(spark, {0: texts}).selectExpr(
        "explode(array(1L, 2L, 13L)) AS cell_id", "doc_id", "terms"
    )
    corpus = lda.shard_corpus(documents_df, "cell_id")
    n_shards = F.expr("int(cell_id)")
    shard = F.expr("int(if(doc_id % 3 = 2, cell_id - 1, doc_id % cell_id))")
    return replace(
        corpus,
        documents=corpus.documents.withColumns({"n_shards": n_shards, "shard": shard}),
        groups=corpus.groups.withColumn("n_shards", n_shards),
        most_shards=13,
    )


@pytest.fixture(params=["broadcast", "joined"])
def moved_models(request, monkeypatch):
    """Run the test with models distributed to their shards by broadcast and by join."""
    if request.param == "joined":
        monkeypatch.setattr(lda_shards, "MODEL_BYTES", 0)


def test_fit_is_independent_of_sharding_and_finds_theme_missing_from_first_shard(
    one_corpus_thrice, moved_models, monkeypatch
):
    monkeypatch.setattr(shards, "FAN", 4)
    models_df = lda.fit(
        one_corpus_thrice, replace(FAST_LDA_SETTINGS, k=5, vocabulary_size=60)
    )
    one_shard, two_shards, thirteen_shards = models_df.drop("cell_id").collect()
    assert one_shard == two_shards == thirteen_shards

    counts = Counter(" ".join(generate_themed_texts(0, 700, n_themes=3)).split())
    ranked_terms = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))
    assert list(zip(one_shard.vocabulary, one_shard.term_counts)) == ranked_terms
    assert np.frombuffer(one_shard.evidence, np.float32).sum() == pytest.approx(
        35_000, rel=0.01
    )
    recovered_themes = get_topic_themes(
        {"terms": [entry.term for entry in top_terms]}
        for _, top_terms in one_shard.described
    )
    assert all({f"c0t{theme}"} in recovered_themes for theme in range(3))


def test_incremental_update_is_independent_of_sharding(
    spark, one_corpus_thrice, moved_models
):
    initial_models_df = topics.fit_models(
        create_tokenized_df(spark, {0: generate_themed_texts(0, 99)}), FAST_LDA_SETTINGS
    )
    replicated_models_df = initial_models_df.withColumn(
        "cell_id", F.expr("explode(array(1L, 2L, 13L))")
    )
    term_counts_df = counts_of_terms(one_corpus_thrice.documents, ["cell_id"])
    models_df = lda.update_models(
        one_corpus_thrice,
        replace(FAST_LDA_SETTINGS, iterations=2),
        replicated_models_df,
        term_counts_df,
    )
    one_shard, two_shards, thirteen_shards = models_df.drop("cell_id").collect()
    assert one_shard == two_shards == thirteen_shards and one_shard.n_docs == 800


def test_single_cell_uses_all_cores_each_iteration_and_matches_single_task_model(
    spark, data_root, monkeypatch
):
    sc = spark.sparkContext
    settings = lda.LdaSettings(k=5)
    documents_df = read_cell_terms(Tables(spark, str(data_root / "sf0.1")), 100)
    single_shard_corpus = shards.ShardedCorpus.of(
        documents_df, "cell_id", lda.SHARD_TERMS
    )
    expected_model = lda.fit(single_shard_corpus, settings).first()

    payloads, build_payload = [], lda_shards._brief
    monkeypatch.setattr(
        lda_shards,
        "_brief",
        lambda *args: payloads.append(build_payload(*args)) or payloads[-1],
    )
    sc.setJobGroup("one cell", "fit")
    sharded_models_df = lda.fit(lda.shard_corpus(documents_df, "cell_id"), settings)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert sharded_models_df.collect() == [expected_model]

    tracker = sc.statusTracker()
    n_shards = min(
        sc.defaultParallelism,
        math.ceil(single_shard_corpus.load / shards._TERMS_PER_FREE_SLOT),
    )
    job_ids = sorted(tracker.getJobIdsForGroup("one cell"))[-settings.iterations :]
    for stage_ids in (tracker.getJobInfo(job_id).stageIds for job_id in job_ids):
        task_counts = [
            info.numCompletedTasks
            for info in map(tracker.getStageInfo, stage_ids)
            if info
        ]
        # A single stage runs, so nothing is shuffled.
        assert [n_tasks for n_tasks in task_counts if n_tasks] == [n_shards]
    n_terms_sent = [len(terms) for terms, _ in payloads[-settings.iterations :]]
    assert (
        single_shard_corpus.most_shards == 1
        and max(n_terms_sent) < len(expected_model.vocabulary) / 2
    )


def test_iteration_with_joined_models_does_not_shuffle_documents(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(lda_shards, "MODEL_BYTES", 0)
    monkeypatch.setattr(
        lda_shards, "materialize", materialize_spy := Mock(wraps=lda_shards.materialize)
    )
    corpus = lda.shard_corpus(
        create_tokenized_df(spark, {0: generate_themed_texts(0, 200)}),
        "cell_id",
        shard_terms=3000,
    )
    lda.fit(corpus, replace(TWO_TOPIC_SETTINGS, iterations=1, start_sweeps=1))
    plan = get_query_plan(materialize_spy.call_args.args[0], capsys)
    shuffle_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)\nArguments: .*ENSURE_REQUIREMENTS", plan
    )
    assert (
        "InMemoryTableScan" in plan
        and shuffle_inputs
        and not any("block" in columns for columns in shuffle_inputs)
    )


def test_groups_get_extra_shards_only_when_most_task_slots_would_be_idle(
    spark, monkeypatch
):
    monkeypatch.setattr(shards, "_TERMS_PER_FREE_SLOT", 1000)

    def get_max_shards(n_cells: int) -> int:
        columns = (
            f"id % {n_cells} AS cell_id",
            "id AS doc_id",
            "array_repeat('a', 20) AS terms",
        )
        return lda.shard_corpus(
            spark.range(20_000).selectExpr(*columns), "cell_id"
        ).most_shards

    cores = spark.sparkContext.defaultParallelism
    assert [
        get_max_shards(1),
        get_max_shards(cores // 2 + 1),
        get_max_shards(3 * cores),
    ] == [cores, 1, 1]


def test_sharded_fit_produces_twenty_coherent_topics(spark, data_dir):
    tables = Tables(spark, data_dir)
    settings = replace(FAST_LDA_SETTINGS, k=20, iterations=10)
    documents_df = with_terms(tables.read("geo_documents"), tables.tokenizer())
    corpus = lda.shard_corpus(
        documents_df.selectExpr("*", "0L AS cell_id"), "cell_id", shard_terms=20_000
    )
    assert corpus.most_shards > 4
    topic_terms = [
        topic.terms
        for topic in collect_model_summaries(lda.fit(corpus, settings))[0].topics
    ]
    assert_topics_coherent([(read_documents(data_dir), topic_terms)])


def test_fit_handles_empty_shards_from_single_large_document(spark):
    corpus = lda.shard_corpus(
        create_tokenized_df(spark, {7: [" ".join(generate_themed_texts(7, 600))]}),
        "cell_id",
        12_000,
    )
    models_df = lda.fit(
        corpus, replace(TWO_TOPIC_SETTINGS, iterations=1, start_sweeps=1)
    )
    assert corpus.most_shards == 3 and collect_model_summaries(models_df)[7].n_docs == 1


def test_incremental_update_learns_new_terms_and_retains_existing_topics(spark):
    initial_df = create_tokenized_df(
        spark, {cell_id: generate_themed_texts(cell_id, 200) for cell_id in (0, 1)}
    )
    new_texts = {
        cell_id: [
            f"{text} {f'c{cell_id}t0wnew ' * 20}"
            for text in generate_themed_texts(cell_id, size, 1, seed=1)
        ]
        for cell_id, size in ((0, 100), (1, 400))
    }
    corpus = lda.shard_corpus(create_tokenized_df(spark, new_texts), "cell_id")
    term_counts_df = counts_of_terms(
        initial_df.union(create_tokenized_df(spark, new_texts)), ["cell_id"]
    )
    initial_models_df = topics.fit_models(initial_df, TWO_TOPIC_SETTINGS)
    updated = collect_model_summaries(
        lda.update_models(corpus, TWO_TOPIC_SETTINGS, initial_models_df, term_counts_df)
    )
    for cell_id, n_docs in ((0, 300), (1, 600)):
        assert updated[cell_id].n_docs == n_docs
        assert get_topic_themes(updated[cell_id].topics) == [
            {f"c{cell_id}t0"},
            {f"c{cell_id}t1"},
        ]
        assert f"c{cell_id}t0wnew" in [topic.label for topic in updated[cell_id].topics]


def test_documents_cluster_by_ground_truth_theme(mixed_cells):
    clusters = topics.cluster_documents(mixed_cells, TWO_TOPIC_SETTINGS).collect()
    themed_rows = [row for row in clusters if row.cell_id < 2]
    assert len(clusters) == 1401 and min(row.share for row in themed_rows) > 0.95
    assert (
        len({(row.cell_id, row.doc_id % 2, row.topic_id) for row in themed_rows}) == 4
    )
    assert len({(row.cell_id, row.topic_id) for row in themed_rows}) == 4


def test_ground_truth_topics_are_stable_and_noise_topics_are_not(spark):
    themed_texts = [
        " ".join(f"t{i % 2}w{word_id}" for word_id in range(10)) for i in range(200)
    ]
    noise_texts = [f"only{i} here{i}" for i in range(200)]
    documents_df = create_tokenized_df(spark, {0: themed_texts, 1: noise_texts})
    scores = topics.topic_stability(
        documents_df, TWO_TOPIC_SETTINGS, n_refits=2
    ).collect()
    assert [row.stability for row in scores if row.cell_id == 0] == [1, 1]
    assert max(row.stability for row in scores if row.cell_id == 1) < 0.5


def test_held_out_perplexity_selects_ground_truth_topic_count(spark):
    texts = {
        0: generate_themed_texts(0, 200, n_themes=2),
        1: generate_themed_texts(1, 200, n_themes=1),
        2: ["a"],
    }
    scores = choose_topic_count(
        create_tokenized_df(spark, texts), [1, 2], TWO_TOPIC_SETTINGS
    ).collect()
    assert {row.cell_id: row.k for row in scores if row.recommended} == {
        0: 2,
        1: 1,
        2: 1,
    }
    perplexity = {row.k: row.perplexity for row in scores if row.cell_id == 0}
    assert perplexity == pytest.approx({1: 40, 2: 20}, rel=0.05)
    assert {row.n_train + row.n_held_out for row in scores} == {200, 1}


@pytest.mark.parametrize(
    "fault", [{"k": 0}, {"iterations": 0}, {"seed": -1}, {"tolerance": 0}]
)
def test_invalid_settings_are_rejected(fault):
    with pytest.raises(ValueError):
        replace(TWO_TOPIC_SETTINGS, **fault)
