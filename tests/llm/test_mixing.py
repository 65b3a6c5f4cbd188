"""Test source mixing against targets computed with exact rational arithmetic."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from placewords.llm import queries
from placewords.llm.mixing import SourceMix
from placewords.llm.recipe import build_standard_mix
from tests.helpers import as_if_large, configured, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    split_words,
)

SOURCES = ["hot", "hot", "hot", None, "", "B", "a", "\uffff", "🙂"]
ROWS = [
    *(
        (n, generate_text(n, n % 37).replace(" ", " \n", 2), SOURCES[n % 9])
        for n in range(300)
    ),
    *((400 + n, text, "tiny") for n, text in enumerate(EDGE_CASE_TEXTS)),
    (500, None, "wordless"),
    (None, "no id", "a"),
    (501, generate_text("long", 9000), "hot"),
]


def compute_exact_targets(source_sizes: Counter) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    uncapped_weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = Fraction(
            source_sizes.total() - sum(targets.values()), sum(uncapped_weights.values())
        )
        capped_sources = [
            source
            for source, weight in uncapped_weights.items()
            if weight * words_per_weight > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight
                for source, weight in uncapped_weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del uncapped_weights[source]


def assert_meets_targets(allocation: list, rows: list[tuple]) -> None:
    source_sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    for row in allocation:
        rows_by_source[row.source].append(row)
    expected_doc_sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    assert Counter(row[:2] for row in allocation) == expected_doc_sizes
    for source, target in compute_exact_targets(source_sizes).items():
        source_rows = rows_by_source[source]
        assert all(row.source_size == source_sizes[source] for row in source_rows)
        assert all(math.isclose(row.target, target) for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        epochs = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert max(epochs) <= min(3, math.floor(min(epochs)) + 1)
        assert sum(epoch % 1 > 0 for epoch in epochs) <= 1


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, ROWS, ", source string")


@pytest.fixture(scope="module")
def mix(corpus):
    return build_standard_mix(corpus)


def test_allocation_meets_target_for_every_source(mix):
    assert_meets_targets(mix.allocation().collect(), ROWS)


def test_query_meets_source_targets(spark, data_dir):
    documents_table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    rows = list(zip(*documents_table.to_pydict().values()))
    assert_meets_targets(queries.source_mix(spark, data_dir).collect(), rows)


def test_mixed_documents_match_allocated_word_counts(corpus, mix):
    mixed_df = mix.documents()
    texts_by_id = {row[0]: row[1] for row in ROWS}
    word_counts = Counter()
    assert mixed_df.columns == [*corpus.columns, "epoch"]
    for row in mixed_df.collect():
        assert (
            texts_by_id[row.doc_id].startswith(row.text)
            and row.taken == row["size"] == "extra"
        )
        word_counts[row.doc_id] += len(split_words(row.text))
    assert word_counts == Counter(
        dict(collect_sorted_rows(mix.allocation(), "doc_id", "taken"))
    )


def test_allocation_is_independent_of_partitioning_and_broadcast_joins(
    spark, corpus, mix
):
    with as_if_large(spark), configured(spark, "spark.sql.shuffle.partitions", "11"):
        actual = collect_sorted_rows(
            build_standard_mix(corpus.repartition(3)).allocation()
        )
    assert actual == collect_sorted_rows(mix.allocation())


def test_duplicate_rows_are_truncated_equally_and_unweighted_sources_are_excluded(
    spark,
):
    rows = [(1, "a b c d", "x")] * 2 + [(2, "e f", "y"), (3, "g h", "z")]
    weights_df = table(
        spark, [("x", 2.0), ("y", float("nan"))], "source string, weight double"
    )
    half_mix = SourceMix(
        documents(spark, rows, ", source string"), weights_df, share=0.5
    )
    assert (
        collect_sorted_rows(half_mix.documents(), "doc_id", "text", "epoch")
        == [(1, "a b c", 0)] * 2
    )


def test_empty_input_returns_empty_mix(spark):
    mix = build_standard_mix(documents(spark, [], ", source string"))
    assert (
        collect_sorted_rows(mix.allocation())
        == collect_sorted_rows(mix.documents())
        == []
    )
