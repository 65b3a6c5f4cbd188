"""Tests for distributed fitting of a single corpus-wide LDA model."""

import pickle
import re
import subprocess
import sys
from dataclasses import replace
from unittest import mock

import numpy as np

from placewords.operators import corpus_lda, lda, lda_shards, shards
from placewords.operators.topics import CorpusModel, cell_topic_shares
from tests.helpers import get_query_plan, collect_sorted_rows
from tests.planted import generate_themed_texts, get_term_theme

# Each training step triggers a Spark job, so keep the iteration counts low.
FAST_LDA_SETTINGS = lda.LdaSettings(k=2, iterations=4, start_sweeps=2)


def create_documents_df(spark, texts: list[str]):
    rows = [(doc_id, text.split()) for doc_id, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, terms array<string>")


def test_distributed_fit_with_tree_aggregation_matches_single_task_fit(
    spark, monkeypatch
):
    monkeypatch.setattr(shards, "_TERMS_PER_FREE_SLOT", 1000)
    monkeypatch.setattr(shards, "FAN", 3)
    monkeypatch.setattr(lda_shards, "TALLY_BYTES", 0)
    documents_df = create_documents_df(spark, [*generate_themed_texts(0, 400), "rare"])
    settings = replace(FAST_LDA_SETTINGS, vocabulary_size=30)
    baseline_corpus = shards.ShardedCorpus.of(
        documents_df.selectExpr("*", "0L AS cell_id"), "cell_id"
    )
    models_df = lda.fit(baseline_corpus, settings)
    expected = lda.Model.from_row(models_df.toArrow())

    model = corpus_lda.fit(documents_df, settings)

    assert model.n_docs == 401
    assert model.vocabulary.tolist() == expected.vocabulary.tolist()
    assert np.array_equal(model.evidence, expected.evidence)
    distributions_df = lda.infer(baseline_corpus, models_df).select("doc_id", "shares")
    assert sorted(
        corpus_lda.infer_topic_distributions(documents_df, model).collect()
    ) == sorted(distributions_df.collect())


def test_document_categories_match_ground_truth_themes(spark):
    rows = (
        CorpusModel(
            create_documents_df(spark, generate_themed_texts(0, 200)), FAST_LDA_SETTINGS
        )
        .categories()
        .collect()
    )
    themes = {row.doc_id: get_term_theme(row.label) for row in rows}
    assert themes == {doc_id: f"c0t{doc_id % 2}" for doc_id in range(200)}


def test_single_term_labels_only_one_topic(spark):
    model = CorpusModel(
        create_documents_df(spark, ["lone"]), replace(FAST_LDA_SETTINGS, start_sweeps=1)
    )
    assert dict(model.topics().select("topic_id", "label").collect()) == {
        0: "lone",
        1: None,
    }


def test_broadcasts_deserialize_without_placewords_installed(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(shards, "_TERMS_PER_FREE_SLOT", 8)
    sc = spark.sparkContext
    documents_df = create_documents_df(spark, ["lone"])
    with mock.patch.object(sc, "broadcast", wraps=sc.broadcast) as broadcast_spy:
        CorpusModel(
            documents_df, replace(FAST_LDA_SETTINGS, iterations=1, start_sweeps=1)
        ).mixes()
    pickled_code, *values = (call.args[0] for call in broadcast_spy.call_args_list)
    assert len(values) > 1 and b"placewords" not in pickle.dumps(values)
    script = "import pickle, sys; sys.modules['placewords'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_code, cwd=tmp_path, check=True
    )


def test_empty_corpus_has_no_topics_or_categories(spark):
    model = CorpusModel(create_documents_df(spark, []), FAST_LDA_SETTINGS)
    assert model.topics().collect() == model.categories().collect() == []
    assert set(model.categories().columns) == {
        "doc_id",
        "topic_id",
        "share",
        "terms",
        "label",
    }


def test_computes_cell_topic_shares_without_joining_documents(spark, capsys):
    documents_df = create_documents_df(spark, generate_themed_texts(0, 200)).selectExpr(
        "*", "doc_id % 2 AS cell_id"
    )
    shares_df = cell_topic_shares(documents_df, FAST_LDA_SETTINGS)
    assert re.findall(
        r"Left keys \[1\]: \[(\w+)", get_query_plan(shares_df, capsys)
    ) == ["topic_id"]
    dominant_topics = collect_sorted_rows(
        shares_df.where("share > 0.9"), "cell_id", "n_docs", "left(label, 4)"
    )
    assert dominant_topics == [(0, 100, "c0t0"), (1, 100, "c0t1")]


def test_inference_on_empty_corpus_preserves_passthrough_columns(spark):
    documents_df = create_documents_df(spark, []).selectExpr("*", "doc_id AS cell_id")
    distributions_df = corpus_lda.infer_topic_distributions(
        documents_df, None, keep=["cell_id"]
    )
    assert distributions_df.dtypes[2:] == [("cell_id", "bigint")]
    assert distributions_df.collect() == []
