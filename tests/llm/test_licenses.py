"""Test license detection against brute-force matching of every template at every offset."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from placewords.llm import queries
from placewords.llm.license_templates import TEMPLATES, LicenseTemplate
from placewords.llm.licenses import (
    LicenseSettings,
    TemplateIndex,
    find_licenses,
    select_effective_licenses,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def extract_trigrams(text: str) -> list[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def find_licenses_in_window(text: str, window_factor: int) -> set[str]:
    """Return licenses with 80% or more of a template in a window `window_factor` times as long."""
    text_trigrams = extract_trigrams(text)
    licenses = set()
    for template in TEMPLATES:
        template_trigrams = extract_trigrams(template.text)
        if not set(template_trigrams) & set(text_trigrams):
            continue
        windows = (
            text_trigrams[start : start + window_factor * len(template_trigrams)]
            for start in range(len(text_trigrams))
        )
        if any(
            5 * len(set(template_trigrams) & set(window))
            >= 4 * len(set(template_trigrams))
            for window in windows
        ):
            licenses.add(template.license)
    return licenses


def test_detects_edited_templates_with_sufficient_coverage_at_any_offset():
    rng, texts = random.Random(0), []
    for i, template in enumerate(TEMPLATES * 4):
        words = [
            word if rng.random() > 0.06 else "other" for word in template.text.split()
        ]
        texts.append(
            " ".join([generate_text(i, i % 70), *words, generate_text(-i, i % 5)])
        )
    scan_results = TemplateIndex(TEMPLATES, LicenseSettings()).scan(pa.array(texts))
    assert len(texts) / 2 < sum(map(bool, scan_results)) < len(texts)
    for text, matches in zip(texts, scan_results):
        detected_licenses = {match[0] for match in matches}
        assert (
            find_licenses_in_window(text, 1)
            <= detected_licenses
            <= find_licenses_in_window(text, 4)
        )


def test_lsh_banding_meets_configured_miss_probability_for_every_group():
    settings = LicenseSettings()
    for group in TemplateIndex(TEMPLATES, settings).groups:
        assert (
            group.banding.miss_probability(group.least_similarity)
            <= settings.miss_probability
        )


def test_rejects_template_shorter_than_one_shingle():
    with pytest.raises(ValueError):
        TemplateIndex([LicenseTemplate("short", "any", "two words")], LicenseSettings())


def test_edge_case_rows_have_no_matches_and_long_texts_are_fully_scanned(spark):
    long_text = f"{generate_text(0, 100_000)} “ALL rights\nreserved” (CC BY-NC-SA 4.0)"
    fragmented_notice = (
        f"GNU General Public {generate_text(1, 40)} Public License, version 3"
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, fragmented_notice]),
        (None, long_text),
        (None, long_text),
    ]
    actual = [row.matches for row in find_licenses(documents(spark, rows)).collect()]
    expected = [
        ("All rights reserved", "proprietary", 1, 100_000, 100_003),
        ("CC-BY-NC-SA-4.0", "non-commercial", 1, 100_003, 100_009),
    ]
    assert actual == [[]] * (len(EDGE_CASE_TEXTS) + 1) + [expected] * 2


def test_detects_tags_abbreviations_and_headers_and_prefers_license_over_rights_reserved(
    spark,
):
    # The copyright holder in this header is fictional.
    header = """Copyright (c) 2020 Example Ltd. All rights reserved. Redistribution and use in
        source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: 1. Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer."""
    cases = {
        "// SPDX-License-Identifier: MIT": "MIT",
        "licensed under GPLv3": "GPL-3.0",
        "CC BY-NC 3.0": "CC-BY-NC-3.0",
        "Creative Commons Attribution-ShareAlike License 4.0": "CC-BY-SA-4.0",
        header: "BSD",
        "All rights reserved.": "All rights reserved",
    }
    matches_df = find_licenses(documents(spark, enumerate(cases)))
    effective_licenses = collect_sorted_rows(
        matches_df.select(
            "doc_id", select_effective_licenses(matches_df.matches).license
        )
    )
    assert effective_licenses == [
        (doc_id, [name]) for doc_id, name in enumerate(cases.values())
    ]


def test_empty_corpus_or_template_list_returns_no_matches(spark):
    assert collect_sorted_rows(find_licenses(documents(spark, []))) == []
    assert collect_sorted_rows(
        find_licenses(documents(spark, [(1, "All rights reserved")]), [])
    ) == [(1, [])]


def test_query_finds_exactly_the_license_notices_in_sample_data(spark, data_dir):
    notices = {
        "All rights reserved": "All rights reserved",
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "MIT": "under the MIT License",
    }
    doc_columns = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    assert dict(
        collect_sorted_rows(queries.license_scan(spark, data_dir), "doc_id", "licenses")
    ) == {
        doc_id: ",".join(name for name, notice in notices.items() if notice in text)
        for doc_id, text in zip(doc_columns["doc_id"], doc_columns["text"])
    }
