"""Tests that visits containing their page text are tokenized without a shuffle."""

from placewords import Tokenizer
from placewords.operators.crawl import tokenize_visits
from tests.helpers import get_query_plan


def test_tokenizes_each_visit_without_shuffle(spark, capsys):
    # The pages are synthetic test data.
    lake_page = ("http://a.test/", "The lake, the Lake")
    stop_word_page = ("http://b.test/", "the")
    rows = [
        (1, *lake_page),
        (2, *lake_page),
        (2, *lake_page),
        (3, *stop_word_page),
        (4, None, "ski"),
    ]
    corpus_df = spark.createDataFrame(rows, "doc_id long, url string, text string")
    visits_df = tokenize_visits(corpus_df, Tokenizer(frozenset({"the"})))
    assert "Exchange" not in get_query_plan(visits_df, capsys)
    actual = sorted(visits_df.select("doc_id", "url", "terms").collect())
    assert actual == [
        (doc_id, "http://a.test/", ["lake", "lake"]) for doc_id in (1, 2, 2)
    ]
