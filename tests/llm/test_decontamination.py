"""Test benchmark decontamination. The benchmark questions are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from placewords.llm import bloom, decontamination, queries
from placewords.llm.decontamination import (
    DecontaminationSettings,
    find_contaminated_documents,
    drop_contaminated,
    find_leaks,
)
from placewords.llm.templates import Templates, tokenize
from tests.helpers import as_if_large, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = "{} walks {} {} to school, and then {} runs the same {} {} home, so how far does {} go in all?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", 3, "miles", "Ann", 3, "miles", "Ann"
)
LONG_NUMBERS = ["twenty-five", "two hundred", "1/2"]
LONG_ITEM_TEXT = generate_text("item", 60)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, LONG_ITEM_TEXT),
    (3, "why is the sky blue"),
    (4, "2 + 2 = 4"),
]

# Maps each text to its expected leak as (item_id, coverage, reparameterised), or None if clean.
CASES = {
    f"{generate_text(1, 50_000)} {ORIGINAL_QUESTION}": (1, 1, False),
    ORIGINAL_QUESTION.upper().replace(" ", " | "): (1, 1, False),
    QUESTION_TEMPLATE.format(
        "Émile", "1,200.5", "km", "Émile", "1,200.5", "km", "Émile"
    ): (1, 1, True),
    QUESTION_TEMPLATE.format("Ann", "seven", "feet", "Ann", "seven", "feet", "Ann"): (
        1,
        1,
        True,
    ),
    **{
        f"Question: {QUESTION_TEMPLATE.format(name, n, 'km', name, n, 'km', name)}": (
            1,
            1,
            True,
        )
        for name, n in [
            ("Mary Jane", 7),
            ("DeShawn", 7),
            *zip(["Bob"] * 3, LONG_NUMBERS),
        ]
    },
    QUESTION_TEMPLATE.format("Bob", 4, "km", "Eve", 9, "hours", "Tom"): None,
    " ".join(LONG_ITEM_TEXT.split()[20:35]): (2, 0.25, False),
    " ".join(LONG_ITEM_TEXT.split()[20:32]): None,
    "I ask: Why is the sky blue?": (3, 1, False),
    "2 + 2 = 4": (4, 1, False),
    "3 + 3 = 6": None,
    generate_text(2, 500): None,
    **dict.fromkeys(EDGE_CASE_TEXTS),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [*BENCHMARK_ITEMS, (5, None), (None, "")]
    return with_conflicting_columns(table(spark, rows, "item_id long, text string"))


def assert_expected_leaks(spark, benchmark) -> None:
    leaks_df = find_leaks(documents(spark, enumerate(CASES)), benchmark)
    assert collect_sorted_rows(
        leaks_df, "doc_id", "item_id", "coverage", "reparameterised"
    ) == [(doc_id, *leak) for doc_id, leak in enumerate(CASES.values()) if leak]


def test_flags_only_copies_and_consistent_variants(spark, benchmark):
    assert_expected_leaks(spark, benchmark)


def test_leaks_are_unchanged_with_saturated_bloom_filter_and_shuffle_join(
    spark, benchmark, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BITS", 1)
    with as_if_large(spark):
        assert_expected_leaks(spark, benchmark)


def test_detects_copies_and_consistent_variants_of_slot_heavy_items(spark):
    format_gift = (
        "{0} has {1} {2}. He gives {3} {4} {2}. How many {2} does {5} have?".format
    )
    format_conversion = "Convert {} {} {} {} and {} {} to {}.".format
    series, other_series = (
        " ".join(map(str, range(start, start + 30))) for start in (100, 200)
    )
    items = [
        format_gift("Tom", 5, "dollars", "Ann", 2, "Tom"),
        format_conversion(5, "miles", 300, "yards", 2, "feet", "meters"),
        f"find the mean of {series}",
        "What is 12 times 7?",
        "Who is Ann?",
    ]
    cases = {
        **{item: (item_id, 1, False) for item_id, item in enumerate(items)},
        format_gift("Bob", 7, "euros", "Eve", 3, "Bob"): (0, 1, True),
        format_gift("Bob", 7, "euros", "Eve", 3, "Max"): None,
        format_conversion(8, "km", 40, "meters", 6, "cm", "inches"): (1, 1, True),
        f"find the mean of {other_series}": (2, 1, True),
        series: (2, 30 / 34, False),
        other_series: None,
        "What is 13 times 9?": (3, 1, True),
        "This is Rome.": None,
    }
    texts = [
        *cases,
        *(
            f"{generate_text(1, 20)} 1 2 {text} 3 4 {generate_text(2, 20)}"
            for text in cases
        ),
    ]
    benchmark_df = table(spark, list(enumerate(items)), "item_id long, text string")
    leaks_df = find_leaks(documents(spark, enumerate(texts)), benchmark_df)
    assert collect_sorted_rows(
        leaks_df, "doc_id", "item_id", "coverage", "reparameterised"
    ) == [(doc_id, *leak) for doc_id, leak in enumerate([*cases.values()] * 2) if leak]


def test_leaks_match_reference_matcher_for_random_slot_values(spark):
    rng = random.Random(0)
    template = "{} picks {} apples in the orchard and then {} rests for {} {} before selling the rest"
    # Avoid the items' original names: copying half an item verbatim would count as a leak anyway.
    slot_choices = [["Eve", "Mary Jane", "DeShawn"], ["2", "4", "7", *LONG_NUMBERS]] * 2
    texts = [
        template.format(*map(rng.choice, [*slot_choices, ["days", "hours"]]))
        for _ in range(150)
    ]
    items = [
        template.format(*slot_values, "days")
        for slot_values in (("Ann", 2) * 2, ("Li Wei", "1/2", "Jo", 4))
    ]

    def is_consistent_variant(item: str, text: str) -> bool:
        item_slots, text_slots = (
            re.fullmatch(template.replace("{}", "(.+)"), sentence).groups()
            for sentence in (item, text)
        )
        names_consistent = (
            item_slots[0] != item_slots[2] or text_slots[0] == text_slots[2]
        )
        return (
            names_consistent
            and len(set(item_slots)) / len(set(zip(item_slots, text_slots))) > 0.5
        )

    benchmark_df = table(spark, list(enumerate(items)), "item_id long, text string")
    texts.append(template.format("Bob", 4, "Bob", 7, "days"))
    leaks_df = find_leaks(documents(spark, enumerate(texts)), benchmark_df).where(
        "coverage = 1"
    )
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id in (0, 1)
        if is_consistent_variant(items[item_id], text)
    ]
    assert (
        collect_sorted_rows(leaks_df, "doc_id", "item_id") == expected
        and (150, 0) in expected
    )


def test_slot_count_grows_linearly_with_number_sequence_length():
    def count_slots(n_numbers: int) -> int:
        item = f"find the mean of {', '.join(map(str, range(n_numbers)))} and then round it up"
        templates = (Templates(tokens, 8, 4) for tokens in tokenize(pa.array([item])))
        return sum(
            len(windows["slots"].values)
            for t in templates
            for _, windows in t.item_windows()
        )

    assert count_slots(4000) < 4.2 * count_slots(1000) < 100_000


def test_phrase_shared_by_many_items_and_documents_is_aligned_once(spark):
    preamble = generate_text("preamble", 10)
    n_items = 200
    items = [
        (n, f"{preamble} {generate_text(('item', n), 30, 10**9)}")
        for n in range(n_items)
    ]
    benchmark_df = table(spark, items, "item_id long, text string")
    rows = [
        (n, f"{generate_text(n, n % 40)} {preamble} {generate_text(-n, 9)}")
        for n in range(300)
    ]
    corpus_df = documents(spark, [*rows, (300, items[7][1])])

    _, matches_df = decontamination._match_windows(
        corpus_df, benchmark_df, DecontaminationSettings()
    )
    # Three preamble windows in two distinct quotations, plus the rest of the fully copied item.
    assert matches_df.count() == 2 * 3 * n_items + 30
    assert collect_sorted_rows(find_leaks(corpus_df, benchmark_df)) == [
        (300, 7, 40, 1.0, False)
    ]


def test_same_windows_at_different_offsets_are_evaluated_separately(spark):
    first = generate_text("first", 7)
    second = generate_text("second", 7)
    item = f"3 {first} and then 3 {second} {generate_text('rest', 20)}"
    benchmark_df = table(spark, [(1, item)], "item_id long, text string")
    # The two numbers conflict when their spacing matches the item. Further apart, they may differ.
    rows = [
        (1, f"4 {first} or else 5 {second}"),
        (2, f"4 {first} or else maybe 5 {second}"),
    ]
    assert collect_sorted_rows(
        find_leaks(documents(spark, rows), benchmark_df), "doc_id"
    ) == [(2,)]


def test_summary_reports_leak_count_and_highest_coverage_item(spark, benchmark):
    two_leak_text = f"{' '.join(LONG_ITEM_TEXT.split()[:30])} why is the sky blue"
    rows = [
        (1, two_leak_text),
        (2, f"{generate_text(2, 9)} {two_leak_text}"),
        (None, LONG_ITEM_TEXT),
        (None, ORIGINAL_QUESTION),
        (3, "clean"),
    ]
    assert collect_sorted_rows(
        find_contaminated_documents(documents(spark, rows), benchmark)
    ) == [
        (None, 2, 1, 1.0, False),
        (1, 2, 3, 1.0, False),
        (2, 2, 3, 1.0, False),
    ]


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark, benchmark):
    corpus_df = documents(
        spark,
        [(1, ORIGINAL_QUESTION), (None, LONG_ITEM_TEXT), (2, "clean"), (3, None)] * 2,
    )
    clean_df = drop_contaminated(corpus_df, benchmark)
    assert clean_df.columns == corpus_df.columns and collect_sorted_rows(
        clean_df, "doc_id"
    ) == [(2,), (2,), (3,), (3,)]


def test_empty_corpus_or_benchmark_has_no_leaks(spark, benchmark):
    assert collect_sorted_rows(find_leaks(documents(spark, []), benchmark)) == []
    assert (
        drop_contaminated(
            documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark.limit(0)
        ).count()
        == 1
    )


def test_query_flags_exactly_the_documents_quoting_a_benchmark_item(spark, data_dir):
    items = pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()
    normalised_items = [" ".join(item.split()) for item in items]
    doc_columns = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    expected = {
        doc_id: any(map(" ".join(text.split()).__contains__, normalised_items))
        for doc_id, text in zip(doc_columns["doc_id"], doc_columns["text"])
    }
    actual = collect_sorted_rows(
        queries.benchmark_leaks(spark, data_dir), "doc_id", "contaminated"
    )
    assert dict(actual) == expected and any(expected.values())
