"""Tests for upserts into the page store, corpus, cell log and region store. URLs are synthetic."""

import pytest

from placewords import Tokenizer
from placewords.plans.cell_log import CellLog, RegionStore
from placewords.plans.page_store import PageStore, VisitCorpus, diff_corpus_versions
from placewords.sources.tables import SCHEMAS
from tests.helpers import march_timestamp, collect_sorted_rows


def create_fetches_df(spark, *rows):
    """Build fetches from (fetch ID, URL, day in March, HTML) rows. None HTML means no response."""
    responses = [
        (i, url, march_timestamp(day), html and 200, "text/html", html)
        for i, url, day, html in rows
    ]
    return spark.createDataFrame(responses, SCHEMAS["http_responses"])


@pytest.fixture
def entries(spark):
    """Log entries for both cells of (0, 5, 10, 0) from run 1 on 5 March, with one duplicate."""
    left = (
        1,
        1,
        0,
        1,
        2,
        0.0,
        5.0,
        5.0,
        0.0,
        True,
        True,
        [(0, "oldleft", 0.5)],
        march_timestamp(5),
    )
    right = (
        2,
        1,
        1,
        1,
        2,
        5.0,
        5.0,
        10.0,
        0.0,
        False,
        True,
        [(0, "oldright", 0.5)],
        march_timestamp(5),
    )
    return spark.createDataFrame([left, right, right], SCHEMAS["computed_cells"])


@pytest.fixture
def documents(spark):
    rows = [
        (1, 1, 1.0, 1.0, "b a b", None, march_timestamp(2)),
        (2, 1, 5.0, 1.0, "c", None, march_timestamp(9)),
        (3, 1, 7.0, 1.0, "d", None, march_timestamp(5)),
        (4, 2, 7.0, 1.0, "elsewhere", None, march_timestamp(9)),
    ]
    return spark.createDataFrame(rows, SCHEMAS["geo_documents"])


def test_merge_keeps_latest_fetch_per_url(spark, tmp_path):
    store = PageStore(spark, str(tmp_path))
    store.merge(
        create_fetches_df(spark, (5, "a.test", 9, None), (6, "b.test", 2, "old"))
    )
    store.merge(
        create_fetches_df(
            spark, (9, "a.test", 3, "late"), (7, "b.test", 2, "same second")
        )
    )
    assert collect_sorted_rows(store.table.read(), "url", "fetch_id", "usable") == [
        ("a.test", 5, False),
        ("b.test", 7, True),
    ]


def test_refresh_is_incremental_and_idempotent(spark, tmp_path):
    urls = ["same", "edited", "gone", "added", "untouched"]
    visits = spark.createDataFrame(
        [(1, url_pos, url, 1.0, 2.0) for url_pos, url in enumerate(urls)],
        "record_id long, url_pos int, url string, x double, y double",
    )
    corpus = VisitCorpus(spark, str(tmp_path))
    initial_fetches = [
        (fetch_id, url, 2, "one") for fetch_id, url in enumerate(urls) if url != "added"
    ]
    corpus.refresh(visits, create_fetches_df(spark, *initial_fetches))
    initial_snapshot = corpus.documents.read()
    new_fetches = zip(range(10, 14), urls, [9] * 4, ["<b>one</b>", "two", None, "two"])
    new_fetches = create_fetches_df(spark, *new_fetches)
    for _ in range(2):
        corpus.refresh(visits, new_fetches)

    changes = diff_corpus_versions(initial_snapshot, corpus.documents.read())
    assert collect_sorted_rows(changes, "url", "change_type", "text") == [
        ("added", "inserted", "two"),
        ("edited", "updated", "two"),
        ("gone", "deleted", None),
        ("same", "unchanged", "one"),
        ("untouched", "unchanged", "one"),
    ]
    commits = sorted((tmp_path / "documents").iterdir())
    assert [spark.read.parquet(str(commit_dir)).count() for commit_dir in commits] == [
        4,
        3,
        0,
    ]


def test_new_cells_are_appended_once_and_reused(spark, entries, documents, tmp_path):
    request_rows = [
        (request_id, 1, 2, 5.0, 5.0, 15.0, 0.0, 5.0, 1, march_timestamp(9))
        for request_id in (1, 2)
    ]
    request_rows.append((3, 1, 2, 0.0, 5.0, 15.0, 0.0, 5.0, 1, march_timestamp(9)))
    requests = spark.createDataFrame(request_rows, SCHEMAS["area_requests"])
    log = CellLog.copy_of(entries, str(tmp_path))

    results = log.answer(requests, documents, Tokenizer())
    assert collect_sorted_rows(
        results, "request_id", "cell_id", "reused", "topics.label"
    ) == [
        (1, 0, False, ["c", "d"]),
        (2, 0, False, ["c", "d"]),
        (3, 0, True, ["oldleft"]),
        (3, 1, True, ["oldright"]),
    ]
    assert log.answer(requests, documents, Tokenizer()).where("NOT reused").count() == 0
    new_entries = log.table.read().where("entry_id > 2")
    assert collect_sorted_rows(new_entries, "tlx", "owns_left", "size(topics)") == [
        (5, True, 2),
        (10, False, 0),
    ]
    assert new_entries.select("entry_id").distinct().count() == 2


def test_saving_existing_run_overwrites_its_region(spark, entries, tmp_path):
    rows = [
        (run_id, 1, k, 0.0, 5.0, 10.0, 0.0, 5.0, march_timestamp(4))
        for run_id, k in ((1, 2), (2, 3))
    ]
    runs = spark.createDataFrame(rows, SCHEMAS["computed_regions"])
    store = RegionStore(spark, str(tmp_path))
    store.save(runs, entries.where("cell_id = 1"))
    store.save(runs.where("run_id = 1"), entries)
    assert collect_sorted_rows(store.lookup(1, 2), "n_cells", "labels") == [
        (2, ["oldleft", "oldright"])
    ]
    assert collect_sorted_rows(store.lookup(1, 3), "n_cells", "labels") == [(0, [])]
