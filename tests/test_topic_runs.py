"""Tests for fresh, reused, resumed and blended topic runs on synthetic documents."""

from dataclasses import replace

import pytest

from placewords import Area, Grid, Tokenizer
from placewords.operators.lda import LdaSettings
from placewords.operators.topics import TopicSettings
from placewords.plans import manifest
from placewords.plans.web_corpus import run_from_visits
from placewords.sources.tables import SCHEMAS
from tests.helpers import march_timestamp, collect_sorted_rows
from tests.planted import generate_themed_texts

LDA_SETTINGS = TopicSettings(LdaSettings(k=2), Tokenizer())
COUNT_SETTINGS = replace(LDA_SETTINGS, method="count")
FIRST = Grid(Area(0, 10, 15, 0), 5)
MOVED = Grid(Area(5, 10, 20, 0), 5)


def create_documents_df(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, "doc_id long, x double, y double, text string"
    )


@pytest.fixture(scope="module")
def documents(spark):
    """Return documents where only the top grid row has terms. One is on the boundary x = 5."""
    rows = [
        (5 * cell + 2.0, 7.0, text)
        for cell in range(4)
        for text in generate_themed_texts(cell, 10)
    ]
    return create_documents_df(
        spark, [*rows, (5.0, 7.0, "edge"), (None, 7.0, "lost"), (2.0, 2.0, "?")]
    )


def test_pipeline_restart_reuses_corpus_stage(spark, tmp_path):
    record = (1, 2.0, 7.0, "{http://a.test/|http://a.test/}", None, march_timestamp(2))
    geo_urls_df = spark.createDataFrame([record, record], SCHEMAS["geo_urls"])
    for page in ("<p>lake</p><p>lake</p>ski", "changed"):
        response = (1, "http://a.test/", march_timestamp(3), 200, "text/html", page)
        responses_df = spark.createDataFrame([response], SCHEMAS["http_responses"])
        cells_df = run_from_visits(
            geo_urls_df, responses_df, FIRST, COUNT_SETTINGS, str(tmp_path)
        )
        assert collect_sorted_rows(cells_df, "cell_id", "n_docs") == [(0, 2)]
        assert collect_sorted_rows(spark.read.text(str(tmp_path / "lines"))) == [
            ("0.0, 10.0, 5.0, 5.0, lake; ski",)
        ]
