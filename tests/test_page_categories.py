"""Tests for categorizing web pages by their text."""

import re
from unittest.mock import patch

from placewords.functions.text import Tokenizer
from placewords.operators.topics import TopicSettings
from placewords.plans import web_corpus
from placewords.sources.tables import SCHEMAS
from tests.helpers import march_timestamp, get_query_plan, collect_sorted_rows
from tests.planted import generate_themed_texts
from tests.test_corpus_lda import FAST_LDA_SETTINGS


def test_categorize_pages_preserves_urls_without_joining_back_to_pages(
    spark, tmp_path, capsys
):
    # Synthetic HTTP responses.
    rows = [
        (
            fetch_id,
            f"http://{fetch_id}.test/",
            march_timestamp(2),
            200,
            "text/html",
            f"<p>{text}</p>",
        )
        for fetch_id, text in enumerate(generate_themed_texts(0, 200))
    ]
    fetches = spark.createDataFrame(rows, SCHEMAS["http_responses"])
    settings = TopicSettings(FAST_LDA_SETTINGS, Tokenizer())
    with patch.object(web_corpus, "publish", wraps=web_corpus.publish) as publish_spy:
        categories = web_corpus.categorize_pages(
            fetches, settings, str(tmp_path / "categories")
        )

    plan = get_query_plan(publish_spy.call_args.args[0], capsys)
    assert re.findall(r"Left keys \[1\]: \[(\w+)", plan) == ["topic_id"]
    expected = sorted((url, f"c0t{fetch_id % 2}") for fetch_id, url, *_ in rows)
    assert collect_sorted_rows(categories, "url", "left(label, 4)") == expected
