"""Tests for periodic run detection against a brute-force reference. All texts are synthetic."""

import random
from fractions import Fraction
from itertools import groupby, takewhile

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from placewords.llm.lyndon import CommonExtensions, lyndon_lengths
from placewords.llm.periodic_runs import (
    RunSettings,
    collapse_runs,
    find_runs,
    max_exponent_run,
)
from tests.helpers import get_query_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

SEQUENCES = st.lists(st.integers(0, 2), max_size=40)


def find_runs_brute_force(
    words: list, min_repeats: int = 4, min_words: int = 6
) -> list[tuple]:
    """Return `(start, length, period)` for each run by checking every possible period."""
    smallest_period = {}
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    for period in range(1, len(words) // min_repeats + 1):
        matches = np.concatenate(
            [[False], symbols[period:] == symbols[:-period], [False]]
        )
        for start, stop in np.flatnonzero(np.diff(matches)).reshape(-1, 2).tolist():
            if stop + period - start >= max(min_words, min_repeats * period):
                smallest_period.setdefault((start, stop + period - start), period)
    runs = [(*span, period) for span, period in smallest_period.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs_reference(words: list[bytes], runs: list[tuple]) -> str:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return b" ".join(word for i, word in enumerate(words) if i not in dropped).decode()


def repetitive(seed: int) -> str:
    """Generate text with nested repetitions from a very small vocabulary."""
    rng, words = random.Random(seed), []
    while len(words) < 120:
        tail = words[-rng.randint(1, 12) :] * rng.randint(0, 5)
        words += [*tail[: rng.randint(0, len(tail))], rng.choice(["a", "A", "b", "é"])]
    return "".join(word + rng.choice([" ", "\n", "\t ", "\x0b"]) for word in words)


@settings(deadline=None, max_examples=400)
@given(SEQUENCES)
def test_lyndon_lengths_finds_longest_lyndon_word_at_each_position(symbols):
    def is_lyndon(word: list) -> bool:
        return all(word < word[offset:] for offset in range(1, len(word)))

    n = len(symbols)
    expected = [
        max(m for m in range(1, n - i + 1) if is_lyndon(symbols[i:][:m]))
        for i in range(n)
    ]
    assert lyndon_lengths(np.array(symbols, int)).tolist() == expected


@settings(deadline=None)
@given(SEQUENCES)
def test_common_extensions_match_naive_comparison(symbols):
    def common_prefix_length(left: list, right: list) -> int:
        return len(list(takewhile(lambda pair: pair[0] == pair[1], zip(left, right))))

    pairs = np.triu_indices(len(symbols) + 1, 1)
    extensions = CommonExtensions(np.array(symbols))
    forward = [common_prefix_length(symbols[i:], symbols[j:]) for i, j in zip(*pairs)]
    backward = [
        common_prefix_length(symbols[:i][::-1], symbols[:j][::-1])
        for i, j in zip(*pairs)
    ]
    assert extensions.forwards(*pairs).tolist() == forward
    assert extensions.backwards(*pairs).tolist() == backward


@pytest.mark.parametrize("limits", [(4, 6), (2, 1), (3, 20)])
def test_find_runs_matches_brute_force(spark, limits):
    fibonacci, previous = "ab", "a"
    while len(fibonacci) < 1500:
        fibonacci, previous = fibonacci + previous, fibonacci
    # Long Thue-Morse blocks collide with their complements under polynomial hashes modulo 2**64.
    thue_morse = [str(i.bit_count() % 2) for i in range(2**12)]
    texts = [
        *map(repetitive, range(150)),
        " ".join(fibonacci),
        " ".join(thue_morse),
        *EDGE_CASE_TEXTS,
    ]
    texts += ["x x x", "x x x", "x " * 6, "y x " * 4, "x y x y x y x"]

    runs_df = find_runs(documents(spark, enumerate(texts)), RunSettings(*limits))
    rows = sorted(
        runs_df.withColumn("strongest", max_exponent_run(F.col("runs"))).collect()
    )
    assert len(rows) == len(texts) and sum(len(row.runs) for row in rows) > 100
    for row, text in zip(rows, texts):
        words = (text or "").encode().split()
        runs = find_runs_brute_force(words, *limits)
        max_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
        assert row[1:] == (
            len(words),
            runs,
            collapse_runs_reference(words, runs),
            max_run,
        )


def test_find_runs_handles_very_long_texts_and_periods(spark):
    passage = generate_text("verse", 30_000, 10**9)
    rows = [
        (1, "la " * 300_000),
        (2, f"start {f'{passage} ' * 4}end end end end end end"),
    ]
    first, second = sorted(find_runs(documents(spark, rows)).collect())
    assert (first.runs, first.collapsed) == ([(0, 300_000, 1)], "la")
    assert second.runs == [(1, 120_000, 30_000), (120_001, 6, 1)]
    assert second.collapsed == f"start {passage} end"


def test_collapse_runs_only_changes_texts_with_runs_and_preserves_rows_and_columns(
    spark, capsys
):
    rows = [
        (1, "so\nvery very very very very very good"),
        (None, "as  it\nwas"),
        (2, None),
    ] * 2
    corpus_df = documents(spark, rows).withColumn("meta.lang", F.lit("en"))
    collapsed_df = collapse_runs(corpus_df)
    assert (
        collapsed_df.columns == corpus_df.columns
        and "Exchange" not in get_query_plan(collapsed_df, capsys)
    )
    grouped_rows = groupby(collect_sorted_rows(collapsed_df, "doc_id", "text"))
    assert {row: len(list(duplicates)) for row, duplicates in grouped_rows} == {
        (1, "so very good"): 2,
        (None, "as  it\nwas"): 2,
        (2, None): 2,
    }


def test_find_runs_handles_empty_input(spark):
    runs_df = find_runs(documents(spark, []))
    assert (
        runs_df.columns == ["doc_id", "n_words", "runs", "collapsed"]
        and runs_df.count() == 0
    )


def test_run_settings_rejects_min_repeats_of_one():
    with pytest.raises(ValueError):
        RunSettings(min_repeats=1)
