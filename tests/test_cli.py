"""End-to-end CLI tests using synthetic input files."""

import math

import pytest

from placewords import cli
from placewords.sources.geo_csv import read_corpus
from placewords.sources.tables import SCHEMAS
from tests.helpers import march_timestamp, collect_sorted_rows


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_topics_are_reused_until_input_files_change(spark, run, tmp_path):
    corpus_path = tmp_path / "corpus.csv"
    output_dir = tmp_path / "out"
    store_dir = tmp_path / "store"
    command = [
        "topics",
        1,
        -5,
        5,
        5,
        0,
        5,
        corpus_path,
        1,
        "--output",
        output_dir,
        "--store",
        store_dir,
    ]

    def read_cells():
        return collect_sorted_rows(
            spark.read.parquet(str(output_dir / "cells")),
            "cell_id",
            "reused",
            "topics.label",
        )

    corpus_path.write_text(
        'x,y,text\n-1,1,"The lake, the lake!"\n3,2,der Wein\nbroken\n'
    )
    run(*command)
    assert collect_sorted_rows(spark.read.text(str(output_dir / "lines"))) == [
        ("-5.0, 5.0, 0.0, 0.0, lake",),
        ("0.0, 5.0, 5.0, 0.0, wein",),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(output_dir / "quarantine")), "line_no"
    ) == [(4,)]
    run(*command)
    assert read_cells() == [(0, True, ["lake"]), (1, True, ["wein"])]
    run(*command, "--blend")
    assert collect_sorted_rows(
        spark.read.parquet(str(output_dir / "merged")), "origin"
    ) == [("old",), ("old",)]

    corpus_path.write_text("-1,1,ski\n")
    run(*command)
    assert read_cells() == [(0, False, ["ski"]), (1, False, [])]
    run_log_df = spark.read.parquet(str(output_dir / "run_log" / "*")).where(
        "elapsed_s > 0"
    )
    assert collect_sorted_rows(run_log_df, "input_lines", "input_documents") == [
        (0, 0),
        (1, 1),
        (4, 2),
    ]


def test_topics_rejects_zero_height_area_before_writing_output(run, tmp_path):
    with pytest.raises(ValueError, match="flat or inverted"):
        run(
            "topics",
            5,
            0,
            0,
            9,
            0,
            1,
            "any.csv",
            0,
            "--output",
            tmp_path,
            "--store",
            tmp_path,
        )
    assert not list(tmp_path.iterdir())


def test_corpus_reports_why_visits_were_skipped(spark, run, tmp_path):
    (tmp_path / "urls.csv").write_text("1,2,{a.test|a.test|b.test|c.test}\n")
    responses = [
        (1, "a.test", march_timestamp(2), 200, "text/html", "<p>a, b"),
        (2, "b.test", march_timestamp(2), 404, "text/html", "<p>gone"),
    ]
    spark.createDataFrame(responses, SCHEMAS["http_responses"]).write.parquet(
        str(tmp_path / "log")
    )
    run("corpus", tmp_path / "urls.csv", tmp_path / "log", "--output", tmp_path / "out")
    assert (
        collect_sorted_rows(read_corpus(spark, str(tmp_path / "out/corpus")))
        == [(1, 2, "a, b")] * 2
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out/outcomes"))) == [
        ("bad_status", 1, 1),
        ("kept", 2, 1),
        ("no_response", 1, 1),
    ]


def test_scatter_assigns_coordinates_to_every_line(spark, run, tmp_path):
    (tmp_path / "texts.txt").write_text("one, two\nthree\n")
    run("scatter", 7, 7, tmp_path / "texts.txt", "--output", tmp_path / "out")
    output_df = read_corpus(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(output_df) == [(7, 7, "one, two"), (7, 7, "three")]


def test_timings_computes_log_of_mean(spark, run, tmp_path):
    (tmp_path / "sizes.csv").write_text("id,time\n15,60\n15,120\n15,180\n")
    run("timings", tmp_path / "sizes.csv", "--output", tmp_path / "out")
    (row,) = spark.read.parquet(str(tmp_path / "out")).collect()
    assert (row.sweep_id, row.setting, row.mean_s) == ("sizes.csv", 15, 120)
    assert (row.log_mean, row.high_delta) == pytest.approx((math.log(2), math.log(1.5)))


def test_predefined_query_writes_parquet_output(spark, run, data_dir, tmp_path):
    run("query", "step_sweep_load", data_dir, "--output", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 9
