"""Tests for PII detection and redaction against a Python regex reference.

All addresses and account, card and phone numbers are synthetic.
"""

import hashlib
import random
import re

import pyarrow.parquet as pq

from placewords.llm import queries
from placewords.llm.personal_data import (
    CONTEXT_INDEPENDENT_RECOGNIZERS,
    find_personal_data,
    redact,
)
from tests.helpers import get_query_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

CARD = "4111 1111-1111 1111"
ACCOUNT = "GB82 WEST 1234 5698 7654 32"


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn_check(match: str) -> bool:
    return (
        sum(
            sum(divmod(d << i % 2, 10))
            for i, d in enumerate(extract_digits(match)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 16 <= len(extract_digits(match)) <= 19
        and passes_luhn_check(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def plain_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(spark, texts, *recognizers) -> list[list]:
    spans_df = find_personal_data(documents(spark, enumerate(texts)), *recognizers)
    return [spans for _, spans in sorted(spans_df.collect())]


def test_context_independent_spans_match_reference_on_random_text(spark):
    fragments = [
        CARD,
        "+1 (020) 555-0199",
        "10.0.0.255",
        "1.256",
        "a@b.c",
        "0000000000012",
    ]
    fragments += [*" .-_@+()\n🙂é٣", "test ", "version ", "7", "1 2"]
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n % 40)) for n in range(1500)),
    ]
    actual = [
        [span[:3] for span in spans]
        for spans in collect_spans(spark, texts, CONTEXT_INDEPENDENT_RECOGNIZERS)
    ]
    assert actual == list(map(plain_spans, texts))
    assert {span[0] for spans in actual for span in spans} == REFERENCE_PATTERNS.keys()


def test_checksums_validate_matches_and_context_words_adjust_scores(spark):
    cases = {
        CARD: [("card", 0.8)],
        f"Credit card: {CARD}": [("card", 1)],
        f"Card {'.' * 40} {CARD} is the order": [("card", 0.55)],
        "card 4111 1111 1111 1112": [],
        f"pay {ACCOUNT}.": [("iban", 0.7)],
        f"an example is {ACCOUNT}": [],
        "IBAN GB83 WEST 1234 5698 7654 32": [],
        "3782 822463 10005": [],
        "Amex 3782 822463 10005": [("short_card", 0.65)],
        "(020) 555-0199": [],
        "Téléphone (020) 555-0199": [("local_phone", 0.6)],
        "call +1 (020) 555-0199": [("phone", 1)],
        "123-45-6789": [],
        "SSN 123-45-6789, SSN 000-45-6789": [("social_security", 0.7)],
    }
    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in collect_spans(spark, cases)
    ]
    assert dict(zip(cases, actual)) == cases


def test_iban_span_excludes_trailing_uppercase_letters_and_digits(spark):
    ibans = [
        "BE68 5390 0754 7034",
        "AT611904300234573201",
        "ES91 2100 0418 4502 0005 1332",
    ]
    ibans += ["PL61 1090 1014 0000 0712 1981 2874", "NO93 8601 1117 947", ACCOUNT]
    cases = [
        (iban, suffix)
        for iban in ibans
        for suffix in ("", " BIC ABCDEFGH", " 2500 EUR")
    ]
    actual = collect_spans(spark, map("".join, cases))
    assert [
        [span[:3] for span in spans if span.kind == "iban"] for spans in actual
    ] == [[("iban", 0, len(iban))] for iban, _ in cases]


def test_detection_handles_very_long_inputs_and_many_matches(spark):
    prefixes = [
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 150_000,
        "1." * 3 + "9" * 300_000,
        "+1" * 100_000,
    ]
    texts = [f"{prefix} ! x@y.test" for prefix in prefixes]
    texts += ["x@" + "y." * 100_000 + "z", "é 1.1.1.1" * 5000]
    actual = collect_spans(spark, texts)
    assert [(len(spans), spans[-1].end) for spans in actual] == [
        (count, len(text)) for count, text in zip([1] * 6 + [5000], texts)
    ]


def test_redact_masks_overlapping_spans_once_and_preserves_rows_and_columns(spark):
    cases = {
        f"🙂 a@b.test paid {CARD}!": "🙂 <email> paid <card>!",
        "x10.0.0.1@b.test,10.0.0.2": "<email>,<ip>",
        "nothing": "nothing",
        "": "",
        None: None,
    }
    input_df = documents(spark, [(None, text) for text in cases] * 2)
    redacted_df = redact(input_df)
    assert redacted_df.columns == input_df.columns
    assert [row.text for row in redacted_df.collect()] == [*cases.values()] * 2


def test_detection_handles_empty_input(spark):
    assert collect_spans(spark, []) == []


def test_personal_data_query_matches_reference_without_python_udfs(
    spark, data_dir, capsys
):
    input_data = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    expected = []
    for doc_id, spans in zip(
        input_data["doc_id"], map(plain_spans, input_data["text"])
    ):
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    result_df = queries.personal_data(spark, data_dir)
    plan = get_query_plan(result_df, capsys)
    assert not re.search("Python|Arrow", plan) and plan.count("regexp_extract_all") == 8
    assert collect_sorted_rows(result_df) == sorted(expected)
