"""Test line deduplication against Python and SQL references."""

import random
from collections import Counter, defaultdict

import pytest

from placewords.llm import queries
from placewords.llm.line_dedup import (
    LineDedupSettings,
    apply_bitmaps,
    drop_repeated_lines,
    build_keep_bitmaps,
)
from tests.helpers import as_if_large, assert_same_rows, configured, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, documents, run_reference_sql

FOOTER = "a footer on every page"


def deduplicate_lines_reference(
    rows: list[tuple], settings: LineDedupSettings
) -> Counter:
    def normalise_line(line: str) -> str:
        return ascii_lower(line).strip(" \t\n\x0b\f\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalise_line(line)) >= settings.min_chars:
                doc_ids_by_line[normalise_line(line)].add(doc_id)
    select_canonical = max if settings.keep_in == "largest" else min
    canonical_doc_ids = {
        key: select_canonical(ids)
        for key, ids in doc_ids_by_line.items()
        if len(ids) >= settings.min_documents
    }
    results = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id in (None, canonical_doc_ids.get(normalise_line(line), doc_id))
        ]
        results[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


@pytest.mark.parametrize(
    "settings", [LineDedupSettings(), LineDedupSettings(3, 2, "smallest")]
)
def test_deduplicates_lines_across_partitions_and_batches(spark, settings):
    rng = random.Random(0)
    lines = [f"this is the rare line number {number}" for number in range(150)]
    lines += [FOOTER, f"\t{FOOTER.upper()} \r", f"\xa0{FOOTER}"] * 30
    lines += ["", "🙂" * 19, "é" * 20, "É" * 20] * 3
    rows = [(n - 50, "\n".join(rng.choices(lines, k=n % 9))) for n in range(150)]
    rows += [*enumerate(EDGE_CASE_TEXTS, 500), *rows[:20], (7, FOOTER), (None, FOOTER)]
    rows.append((-99, "\n".join(["x"] * 50_000 + [FOOTER, "y" * 500_000])))
    corpus_df = documents(spark, rows)
    with as_if_large(spark), configured(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "2"
    ):
        deduplicated_df = apply_bitmaps(
            corpus_df, build_keep_bitmaps(corpus_df, settings)
        )
        actual = collect_sorted_rows(
            deduplicated_df, "document.doc_id", "document.text", "n_lines", "n_dropped"
        )
    assert Counter(actual) == deduplicate_lines_reference(rows, settings)


def test_bitmaps_are_run_length_encoded_and_emptied_documents_are_dropped(spark):
    rows = [
        (1, f"{FOOTER}\n{FOOTER}\na\nb\n{FOOTER}\nc"),
        (2, f"{FOOTER}\n "),
        (4, None),
        (5, ""),
    ]
    corpus_df = documents(spark, [*rows, (3, f"{FOOTER}\n{FOOTER}")])
    assert dict(
        collect_sorted_rows(build_keep_bitmaps(corpus_df), "doc_id", "keep_runs")
    ) == {
        1: [0, 2, 2, 1, 1],
        2: [0, 1, 1],
        3: [2],
        4: [1],
        5: [1],
    }
    deduplicated_df = drop_repeated_lines(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert dict(collect_sorted_rows(deduplicated_df, "doc_id", "text")) == {
        1: "a\nb\nc",
        3: f"{FOOTER}\n{FOOTER}",
        4: None,
        5: "",
    }


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(drop_repeated_lines(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, data_dir):
    actual = queries.repeated_lines(spark, data_dir).toArrow()
    assert_same_rows(actual, run_reference_sql("repeated_lines", data_dir))
