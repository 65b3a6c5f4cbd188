"""Tests for the corpus pipeline on a synthetic corpus with one injected test case per stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import documents, generate_text, table, split_words

FOOTER = generate_text("footer", 55)
ITEM = generate_text("item", 30)
CLEAN_TEXTS = {doc_id: generate_text(doc_id, 120) for doc_id in range(100)}
# Deliberately corrupted texts. Only the first 30 are labelled.
JUNK_TEXTS = {
    doc_id: generate_text(doc_id, 120).upper().replace(" ", "!! ")
    for doc_id in range(100, 140)
}
INJECTED_TEXTS = {
    **{doc_id: f"{generate_text(doc_id, 120)}\n{FOOTER}" for doc_id in (200, 201, 202)},
    210: CLEAN_TEXTS[10],
    211: f"{CLEAN_TEXTS[11]} more",
    220: f"{generate_text(220, 100)} {ITEM}",
    230: generate_text(230, 20_000),
}
EDGE_CASE_TEXTS_BY_ID = {
    300: None,
    301: "",
    302: "",
    303: None,
    None: generate_text("no id", 120),
}


def create_corpus_df(spark, texts: list[tuple]):
    rows = [
        (doc_id, text, [None, "a", "b"][(doc_id or 0) % 3], 0) for doc_id, text in texts
    ]
    return documents(spark, rows, ", source string, n_chars long")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    labels = [
        (i, int(i not in JUNK_TEXTS))
        for i in [*range(60), *range(100, 130), *EDGE_CASE_TEXTS_BY_ID]
    ] + [(61, None)]
    tables = {
        "documents": create_corpus_df(
            spark,
            [
                *(
                    CLEAN_TEXTS | JUNK_TEXTS | INJECTED_TEXTS | EDGE_CASE_TEXTS_BY_ID
                ).items(),
                (5, CLEAN_TEXTS[5]),
            ],
        ),
        "labels": table(spark, labels, "doc_id long, quality int"),
        "benchmark": table(spark, [(1, ITEM), (2, None)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_removes_only_its_injected_cases(spark, folder, tmp_path):
    mixture_df = corpus_pipeline.run_pipeline(spark, folder, str(tmp_path))
    columns = spark.read.parquet(f"{folder}/documents.parquet").columns
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [df.columns for df in stage_dfs] == [columns] * 4
    filtered, trimmed, deduplicated, decontaminated = (
        Counter(collect_sorted_rows(df, "doc_id", "text")) for df in stage_dfs
    )

    assert filtered == Counter(
        [
            *(CLEAN_TEXTS | INJECTED_TEXTS | EDGE_CASE_TEXTS_BY_ID).items(),
            (5, CLEAN_TEXTS[5]),
        ]
    )
    assert dict(list(trimmed - filtered)) == {
        doc_id: generate_text(doc_id, 120) for doc_id in (200, 201)
    }
    assert sorted(doc_id for doc_id, _ in trimmed - deduplicated) == [5, 210, 211]
    assert [doc_id for doc_id, _ in deduplicated - decontaminated] == [220]
    assert (
        trimmed.total() == filtered.total()
        and decontaminated <= deduplicated <= trimmed
    )

    texts_by_id = dict(list(decontaminated))
    mixture_rows = mixture_df.collect()
    assert all(texts_by_id[row.doc_id].startswith(row.text) for row in mixture_rows)
    assert all(row.n_chars == len(row.text) for row in mixture_rows)
    n_words = sum(len(split_words(text)) for text in texts_by_id.values())
    assert sum(len(split_words(row.text)) for row in mixture_rows) == pytest.approx(
        n_words, abs=1
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert collect_sorted_rows(stage(spark, create_corpus_df(spark, []), folder)) == []
