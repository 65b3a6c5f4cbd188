"""Tests for file readers and writers. All malformed lines are synthetic test data."""

import csv
import random
import re
from collections import Counter
from unittest.mock import Mock

import pytest

from placewords import Area
from placewords.sources import geo_csv, located_corpus, result_lines
from placewords.sources.corpus_area import read_corpus_area
from placewords.sources.lines import UnreadableLineError, read_lines
from placewords.sources.tables import LINES_SCHEMA
from placewords.storage import materialize, publish
from tests.helpers import configured, get_query_plan, collect_sorted_rows

NAN, INF = float("nan"), float("inf")
DOCUMENT_SCHEMA = "x double, y double, text string"


def create_lines_df(spark, lines):
    rows = [
        (line_no, "made-up", line_no, line) for line_no, line in enumerate(lines, 1)
    ]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_corpus_lines_get_first_matching_verdict(spark):
    bad_coordinate = ("bad_coordinate", None, None, None)
    too_short = ("short", None, None, None)
    cases = {
        "x,y,document": ("header", None, None, None),
        '1,2,"a, ""b"""': ("ok", 1, 2, 'a, "b"'),
        "3,4,left,right": ("ok", 3, 4, "left"),
        ' +.5e1 ,"-2.",say ""hi"" \\': ("ok", 5, -2, 'say ""hi"" \\'),
        '1,2," cut, off""': ("ok", 1, 2, ' cut, off"'),
        "1,2,": ("ok", 1, 2, ""),
        '1,2,"",more': ("ok", 1, 2, ""),
        "": too_short,
        "1,2": too_short,
        '1,"2,text': too_short,
        '"1,2",3,text': bad_coordinate,
        ",,": bad_coordinate,
        "nan,1,a": bad_coordinate,
        "1,12d,a": bad_coordinate,
        "1e999,1,a": bad_coordinate,
        "\t1,1,a": bad_coordinate,
        "x,y,text,more": bad_coordinate,
    }
    parsed_df = geo_csv.parse_document_lines(create_lines_df(spark, cases))
    actual = collect_sorted_rows(parsed_df, "line", "verdict", "x", "y", "text")
    assert {row[0]: row[1:] for row in actual} == cases


def test_line_with_many_escaped_quotes_is_not_truncated(spark):
    parsed_df = geo_csv.parse_url_lines(
        create_lines_df(spark, ['1,2,"' + 'a""' * 200_000 + '"', "x,y,text"])
    )
    assert collect_sorted_rows(parsed_df, "verdict", "length(urls)") == [
        ("bad_coordinate", None),
        ("ok", 400_000),
    ]


def test_line_numbers_are_preserved_across_splits_and_files(spark, tmp_path):
    (tmp_path / "deeper").mkdir()
    for name in ("a.csv", "deeper/b.csv"):
        (tmp_path / name).write_text(
            "".join(f"{n}\r\n" if n % 7 else "\n" for n in range(1, 901))
        )
    with configured(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        lines = collect_sorted_rows(
            read_lines(spark, str(tmp_path)), "line_id", "line_no", "line"
        )
    line_numbers = [*range(1, 901)] * 2
    assert lines == [
        (i, n, str(n) if n % 7 else "") for i, n in enumerate(line_numbers, 1)
    ]


def test_malformed_lines_are_quarantined_or_raise(spark, tmp_path):
    source = tmp_path / "corpus.csv"
    source.write_text("x,y,text\n1,2,fine\noops,4,text\nx,y,text\n5\n")
    parsed_df = geo_csv.read_document_files(spark, str(source), str(tmp_path / "bad"))
    assert collect_sorted_rows(geo_csv.to_documents(parsed_df)) == [(2, 1, 2, "fine")]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "bad"))) == [
        (f"file:{source}", 3, "bad_coordinate", "oops,4,text"),
        (f"file:{source}", 5, "short", "5"),
    ]
    with pytest.raises(UnreadableLineError, match="line 3: bad_coordinate"):
        geo_csv.read_document_files(spark, str(source), quarantine=None)


def test_documents_outside_area_are_counted_but_filtered_out(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(
        "placewords.sources.lines.materialize",
        materialize_spy := Mock(wraps=materialize),
    )
    source = tmp_path / "corpus.csv"
    quarantine_dir = str(tmp_path / "bad")
    source.write_text(
        "x,y,text\n" + "".join(f"{n},1,text {n}\n" for n in range(2, 900)) + "oops\n"
    )
    with configured(spark, "spark.sql.files.maxPartitionBytes", "4000"):
        area = Area(500, 2, 501, 0)
        result = read_corpus_area(spark, str(source), area, quarantine_dir)
    assert collect_sorted_rows(result.documents, "x", "y", "text") == [
        (n, 1, f"text {n}") for n in (500, 501)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(quarantine_dir), "line_no", "line"
    ) == [(900, "oops")]
    assert (result.n_lines, result.n_documents) == (900, 898)
    assert collect_sorted_rows(result.extents, "tlx", "tly", "brx", "bry") == [
        (2, 1, 899, 1)
    ]

    scanned_df = materialize_spy.call_args_list[0].args[0]
    assert "Exchange" not in get_query_plan(scanned_df, capsys) and collect_sorted_rows(
        scanned_df, "count(text)"
    ) == [(2,)]
    assert "hashpartitioning" not in get_query_plan(result.documents, capsys)
    unsplit_result = read_corpus_area(
        spark, str(source), Area(0, 9, 999, 0), quarantine_dir
    )
    assert set(collect_sorted_rows(result.documents)) < set(
        collect_sorted_rows(unsplit_result.documents)
    )


@pytest.mark.parametrize("name", ["table.parquet", "located corpus"])
def test_area_filter_is_pushed_down_to_table_scan(spark, tmp_path, capsys, name):
    rows = [
        (1, 3.0, 4.0, "in"),
        (2, 30.0, 4.0, "out"),
        (3, NAN, 1.0, "lost"),
        (4, None, 1.0, ""),
    ]
    documents_df = spark.createDataFrame(rows, f"doc_id long, {DOCUMENT_SCHEMA}")
    path = str(tmp_path / name)
    if name == "located corpus":
        located_corpus.write_tiled_corpus(documents_df, path, Area(0, 100, 100, 0), 10)
    else:
        documents_df.write.parquet(path)
    result = read_corpus_area(spark, path, Area(0, 5, 5, 0), f"{tmp_path}/bad")
    plan = get_query_plan(result.documents, capsys)
    assert (
        re.search(r"PushedFilters: .*LessThanOrEqual\(x,5.0\)", plan)
        and "Exchange" not in plan
    )
    assert "text" not in get_query_plan(result.extents, capsys)
    assert collect_sorted_rows(result.documents.drop("file_id")) == rows[:1] and result[
        2:
    ] == (4, 2)
    quarantined_df = spark.read.parquet(f"{tmp_path}/bad")
    assert collect_sorted_rows(quarantined_df, "line_no", "line") == [
        (3, "NaN,1.0"),
        (4, ",1.0"),
    ]


def test_publish_supports_special_characters_in_column_names(spark, tmp_path):
    df = spark.range(1).selectExpr("id AS `meta.lang`", "2 AS `a``b`")
    assert publish(df, f"{tmp_path}/out").collect() == df.collect()


def test_exported_documents_round_trip_through_all_three_readers(spark, tmp_path):
    rng = random.Random(2)
    alphabet = [
        '"',
        '"',
        ",",
        "\\",
        " ",
        "\t",
        "a",
        "#",
        "null",
        "🙂",
        "\0",
        "\x85",
        "\ufeff",
        "'",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(3000)]
    rows = [(rng.uniform(-1e9, 1e9), rng.random() * 1e-7, text) for text in texts]
    output_dir = tmp_path / "corpus"
    geo_csv.write_corpus(
        geo_csv.prepare_for_export(spark.createDataFrame(rows, DOCUMENT_SCHEMA)),
        str(output_dir),
    )

    assert Counter(
        collect_sorted_rows(geo_csv.read_corpus(spark, str(output_dir)))
    ) == Counter(rows)
    parsed_df = geo_csv.to_documents(
        geo_csv.read_document_files(spark, str(output_dir), None)
    )
    assert Counter(collect_sorted_rows(parsed_df, "x", "y", "text")) == Counter(rows)
    stdlib_rows = []
    for part_file in output_dir.glob("part-*"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            stdlib_rows += [
                (float(r["x"]), float(r["y"]), r["text"])
                for r in csv.DictReader(csv_file)
            ]
    assert Counter(stdlib_rows) == Counter(rows)


def test_export_drops_invalid_rows_and_sanitizes_text(spark):
    rows = [
        (1.0, 1.0, "\na\r\nb"),
        (2.0, 2.0, "\r\n"),
        (3.0, 3.0, None),
        (NAN, 4.0, "a"),
    ]
    rows += [(5.0, -INF, "a"), (None, 6.0, "a"), (7.0, 7.0, "\n" + "🙂" * 131_073)]
    export_df = geo_csv.prepare_for_export(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    assert collect_sorted_rows(export_df, "x", "text") == [
        (1, "ab"),
        (7, "🙂" * 131_072),
    ]


def test_quoted_multiline_text_round_trips(spark, tmp_path):
    rows = [(1.0, 2.0, 'one,\n"two"\n'), (3.0, 4.0, " three ")]
    geo_csv.write_corpus(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), str(tmp_path / "out"), "document"
    )
    assert (
        collect_sorted_rows(
            geo_csv.read_corpus(spark, str(tmp_path / "out"), multiline=True)
        )
        == rows
    )
    parsed_df = geo_csv.read_document_files(
        spark, str(tmp_path / "out"), None, multiline=True
    )
    assert (
        collect_sorted_rows(geo_csv.to_documents(parsed_df), "x", "y", "text") == rows
    )


def test_rerun_overwrites_output_only_on_success(spark, tmp_path):
    output_dir = str(tmp_path / "corpus")
    for text in ("first", "second"):
        geo_csv.write_corpus(
            spark.createDataFrame([(1.0, 2.0, text)], DOCUMENT_SCHEMA), output_dir
        )
    failing_df = spark.range(1).selectExpr(
        "1D AS x", "2D AS y", "string(1 div id) AS text"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        geo_csv.write_corpus(failing_df, output_dir)
    assert collect_sorted_rows(geo_csv.read_corpus(spark, output_dir)) == [
        (1, 2, "second")
    ]
    (backup_dir,) = tmp_path.glob("corpus.replaced-*")
    assert collect_sorted_rows(geo_csv.read_corpus(spark, str(backup_dir))) == [
        (1, 2, "first")
    ]


def test_write_refuses_to_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        geo_csv.write_corpus(spark.createDataFrame([], DOCUMENT_SCHEMA), str(tmp_path))
    assert [entry.name for entry in tmp_path.iterdir()] == ["notes.txt"]


def test_result_lines_use_decimal_notation_and_round_trip(spark, tmp_path):
    cells_df = spark.createDataFrame(
        [
            (
                -2.5,
                1e7,
                1e-5,
                0.1,
                [(2, "teska", 0.1), (1, None, 0.5), (0, "vorlu", 0.2)],
            ),
            (0.0, 1.0, 1.0, 0.0, [(0, None, 0.5)]),
            (0.0, 1.0, 1.0, 0.0, None),
        ],
        "tlx double, tly double, brx double, bry double, "
        "topics array<struct<topic_id: int, label: string, weight: double>>",
    )
    lines_df = result_lines.format_result_lines(cells_df)
    assert collect_sorted_rows(lines_df, "line") == [
        ("-2.5, 10000000.0, 0.00001, 0.1, vorlu; teska",)
    ]
    result_lines.write_result_lines(lines_df, str(tmp_path / "out"))
    loaded_df = result_lines.read_result_files(
        spark, str(tmp_path / "out"), quarantine=None
    )
    assert collect_sorted_rows(loaded_df, "tlx", "tly", "brx", "bry", "labels") == [
        (-2.5, 1e7, 1e-5, 0.1, ["vorlu", "teska"])
    ]


def test_legacy_result_lines_are_classified_by_kind(spark, tmp_path):
    cases = {
        "0,1,1,0, a, b;; A ;a": ("region", None, ["a, b", "A", "a"], None),
        "0, 1, 1, 0,": ("region", None, [], None),
        " 1.5e2 ": ("elapsed", None, None, 150),
        "0, 1, 1, 0": ("bad", "short", None, None),
        "nan": ("bad", "short", None, None),
        "None, 1, 1, 0, a": ("bad", "bad_coordinate", None, None),
        "1, 1, 0, 0, a": ("bad", "bad_area", None, None),
    }
    parsed_df = result_lines.parse_result_lines(create_lines_df(spark, cases))
    actual = collect_sorted_rows(
        parsed_df, "line", "kind", "reason", "labels", "elapsed_s"
    )
    assert {row[0]: row[1:] for row in actual} == cases
    assert (
        result_lines.read_result_files(spark, str(tmp_path / "missing"), None).count()
        == 0
    )


def test_read_area_prunes_tile_partitions(spark, tmp_path, capsys):
    schema = f"doc_id long, {DOCUMENT_SCHEMA}"
    points = [
        (10.0, 10.0),
        (20.0, 20.0),
        (15.0, 9.9),
        (555.0, 15.0),
        (1e300, -1e300),
        (NAN, 1.0),
    ]
    rows = [
        (doc_id, x, y, None) for doc_id, (x, y) in enumerate([*points, (None, None)])
    ]
    extent = Area(0, 1000, 1000, 0)
    located_corpus.write_tiled_corpus(
        spark.createDataFrame(rows, schema), str(tmp_path), extent, 10
    )
    # Corrupt a tile outside the area so the read fails unless its partition is pruned.
    (part_file,) = tmp_path.glob("located/**/tile_x=55/*/part-*")
    part_file.write_bytes(b"not parquet")

    area_df = located_corpus.read_area(
        spark, str(tmp_path), Area(10, 20, 20, 10), schema
    )
    assert collect_sorted_rows(area_df) == rows[:2]
    assert "GreaterThanOrEqual(x,10.0)" in get_query_plan(area_df, capsys)
    outside_extent_df = located_corpus.read_area(
        spark, str(tmp_path), Area(1e299, 0, 1e301, -1e301), schema
    )
    assert collect_sorted_rows(outside_extent_df) == [rows[4]]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "unlocated")), "doc_id"
    ) == [(5,), (6,)]
