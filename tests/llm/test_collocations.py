"""Test collocation mining against Python and SQL references. The small texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from placewords.llm import bloom, queries
from placewords.llm.collocations import (
    CollocationSettings,
    _score_by_weakest_split,
    find_collocations,
    top_collocations,
)
from placewords.llm.prefix_free import PrefixFreeParse
from tests.helpers import as_if_large, assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    run_reference_sql,
    table,
)

COLUMNS = (
    "lang",
    "phrase",
    "count",
    "score",
    "cut",
    "left_count",
    "right_count",
    "n_words",
)


def count_ngrams_reference(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for width in range(1, max_words + 1):
                phrases = zip(*(words[offset:] for offset in range(width)))
                counts.update(
                    ("und" if lang is None else lang, phrase) for phrase in phrases
                )
    return counts


def mine_collocations_reference(
    rows: list[tuple], settings: CollocationSettings
) -> list[tuple]:
    counts = count_ngrams_reference(rows, settings.max_words)
    collocations = []
    candidates = [
        key
        for key, phrase_count in counts.items()
        if len(key[1]) > 1 and phrase_count >= settings.min_count
    ]
    for lang, words in candidates:
        phrase_count, phrase = counts[lang, words], " ".join(words)
        enclosing_counts = [
            counts[other_lang, other_words]
            for other_lang, other_words in candidates
            if other_lang == lang
            and other_words != words
            and f" {phrase} " in f" {' '.join(other_words)} "
        ]
        if (
            100 * max(enclosing_counts, default=0)
            < settings.nested_percent * phrase_count
        ):
            splits = [
                (k, counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            weakest_split = min(
                (10**6 * phrase_count * phrase_count // (split[1] * split[2]), *split)
                for split in splits
            )
            n_words = sum(
                count
                for key, count in counts.items()
                if key[0] == lang and len(key[1]) == 1
            )
            collocations.append((lang, phrase, phrase_count, *weakest_split, n_words))
    return sorted(collocations)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    words = [
        "a",
        "B",
        "b",
        "Ä",
        "ä",
        "new york",
        "New York City",
        "ad hoc",
        "x\xa0y",
        "🙂",
        "～",
    ]
    separators = [" "] * 20 + [
        "\t",
        "  ",
        ".",
        ", ",
        ";",
        ":",
        "!",
        "?",
        "\n",
        "\x0b",
        "\f",
        "\r",
    ]

    def generate_random_text(n_words: int) -> str:
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(n_words)
        )

    shared_passage = generate_random_text(80)
    texts = [
        *(
            generate_random_text(n)
            + shared_passage * (n % 2)
            + generate_random_text(n % 7)
            for n in range(60)
        ),
        *EDGE_CASE_TEXTS,
    ]
    langs = ["en", None, "und", ""]
    mixed_lang_rows = [
        (doc_id, text, langs[doc_id % 4]) for doc_id, text in enumerate(texts)
    ]
    return [
        *mixed_lang_rows,
        *[(None, "Once upon a time", "de")] * 12,
        (1, "ha " * 20_000, "fr"),
    ]


@pytest.mark.parametrize("chunk_tokens", [1, 5, 1000])
def test_ngram_counts_are_exact_for_any_chunk_size(spark, rows, chunk_tokens):
    filled_rows = [(doc_id, text or "", lang or "und") for doc_id, text, lang in rows]
    parse = PrefixFreeParse(
        documents(spark, filled_rows, ", lang string"), 4, chunk_tokens
    )
    counts_df = (
        parse.counts(1)
        .union(parse.counts(2))
        .union(parse.counts(3))
        .union(parse.counts(4))
    )
    actual = {
        (lang, tuple(phrase.split(" "))): n for lang, phrase, n in counts_df.collect()
    }
    assert actual == count_ngrams_reference(filled_rows, 4)


def test_dictionary_deduplicates_shared_passages_and_bounds_chunk_length(spark):
    passage = generate_text("passage", 3000)
    passage_rows = [
        (n, f"{generate_text(n, n)} {passage} {generate_text(-n, 5)}", "en")
        for n in range(50)
    ]
    corpus_df = documents(
        spark, [*passage_rows, (50, "ha " * 50_000, "en")], ", lang string"
    )
    chunk_sizes_df = PrefixFreeParse(corpus_df, 3, 16).dictionary.selectExpr(
        "size(split(text, ' ')) AS n"
    )
    total_tokens, max_chunk_tokens = chunk_sizes_df.selectExpr(
        "sum(n)", "max(n)"
    ).first()
    assert total_tokens < 3 * 3000 and max_chunk_tokens <= 16 * 16 + 2


def test_collocations_and_ranking_match_python_reference(spark, rows):
    collocations_df = find_collocations(documents(spark, rows, ", lang string"))
    expected = mine_collocations_reference(rows, CollocationSettings())
    assert (
        collect_sorted_rows(collocations_df, *COLUMNS) == expected
        and len(expected) > 40
    )

    expected.sort(key=lambda row: (-row[3], -row[2], row[1].encode()))
    phrases_by_lang = {
        lang: [row[1] for row in expected if row[0] == lang] for lang, *_ in expected
    }
    assert collect_sorted_rows(
        top_collocations(collocations_df, 9), "lang", "rank", "phrase"
    ) == sorted(
        (lang, *ranked)
        for lang, phrases in phrases_by_lang.items()
        for ranked in enumerate(phrases[:9], 1)
    )


def test_matches_reference_with_custom_settings_saturated_bloom_filter_and_salted_joins(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BITS", 1)
    settings = CollocationSettings(
        max_words=4, min_count=3, nested_percent=80, chunk_tokens=3
    )
    with as_if_large(spark):
        actual = collect_sorted_rows(
            find_collocations(documents(spark, rows, ", lang string"), settings),
            *COLUMNS,
        )
    assert actual == mine_collocations_reference(rows, settings)


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    phrase_count = 10**15 - 1
    left_count = 10**15
    right_count = 2 * 10**15 - 4
    count_rows = [
        ("en", "ad", left_count),
        ("en", "hoc", right_count),
        ("en", "ad hoc", phrase_count),
    ]
    counts_df = table(spark, count_rows, "lang string, phrase string, count long")
    candidates_df = counts_df.selectExpr("*", "split(phrase, ' ') AS words").where(
        "size(words) = 2"
    )
    scores = collect_sorted_rows(
        _score_by_weakest_split(candidates_df, counts_df), "score"
    )
    assert (
        scores
        == [(10**6 * phrase_count * phrase_count // (left_count * right_count),)]
        == [(500_000,)]
    )


@pytest.mark.parametrize("texts", [[], [None, "", "...", " "]])
def test_corpus_without_words_has_no_collocations(spark, texts):
    collocations_df = find_collocations(
        documents(spark, [(1, text, None) for text in texts], ", lang string")
    )
    assert set(collocations_df.columns) == set(COLUMNS) and collocations_df.count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    actual = queries.phrase_collocations(spark, data_dir).toArrow()
    assert actual.num_rows > 1000
    assert_same_rows(actual, run_reference_sql("phrase_collocations", data_dir))
