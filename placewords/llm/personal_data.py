"""Detect and redact personal data (PII) using only Spark built-in functions, with no shuffle.

For each kind, a regular expression finds non-overlapping candidate spans from left to right. Each
is validated by a checksum or range check, and context words raise or lower its score. The patterns
are possessive, so they run in linear time and constant stack space on texts of any length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewords.functions.text import string_literal
from placewords.llm.words import select_texts

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"

# Context window on each side of a match. It stops at any other candidate of the same kind.
CONTEXT_CHARS = 40
POSITIVE_CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.25
MIN_SCORE = 0.5

# SQL validation predicates on `proposal`, the candidate match.
_DIGITS = "regexp_replace(proposal, '[^0-9]', '')"
# Luhn checksum for payment cards (ISO/IEC 7812).
PASSES_LUHN = f"""aggregate(
    transform(split(reverse({_DIGITS}), ''), (digit, i) -> int(digit) * (1 + i % 2)),
    0, (total, value) -> total + if(value > 9, value - 9, value)) % 10 = 0"""
# Mod-97 checksum for IBANs (ISO 13616).
PASSES_MOD_97 = """aggregate(
    split(regexp_replace(replace(proposal, ' '), '^(.{4})(.*)$', '$2$1'), ''),
    0, (rest, sign) -> (rest * if(sign > '9', 100, 10) + int(conv(sign, 36, 10))) % 97) = 1"""
_HAS_VALID_OCTETS = (
    "forall(split(proposal, '[.]'), part -> (try_cast(part AS int) <= 255) IS TRUE)"
)


def _digit_count_between(min_digits: int, max_digits: int) -> str:
    return f"length({_DIGITS}) BETWEEN {min_digits} AND {max_digits}"


def _let(name: str, value: str, body: str) -> str:
    """Return SQL that binds `name` to `value` in `body`, evaluating it once even inside a loop."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _prefix_scan(values: str, combine: str) -> str:
    """Return SQL for an inclusive prefix scan over the named array of non-negative integers.

    `combine` is a SQL expression that merges `own` with `earlier`. Doubling the stride each round
    takes O(n log n) steps, whereas a fold would take O(n^2).
    """
    previous = "ifnull(get(so_far, place - shiftleft(1, step)), 0)"
    scan_step = (
        f"transform(so_far, (own, place) -> {_let('earlier', previous, combine)})"
    )
    steps = f"sequence(0, int(log2(size({values}) + 1)))"
    return f"aggregate({steps}, cast({values} AS array<int>), (so_far, step) -> {scan_step})"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of personal data.

    `pattern` is a Java regular expression that must not match the empty string, and `confirm` is a
    SQL predicate that validates each match, available as `proposal`. `score` is the base score of
    a valid match. `support` and `doubt` are regex alternations of positive and negative context
    words. Texts that do not contain the substring `needs` are skipped.
    """

    kind: str
    pattern: str
    score: float
    support: str
    doubt: str = "example|sample|dummy|test"
    confirm: str = "true"
    needs: str = ""

    def _score(self, before: str, after: str) -> str:
        patterns = (rf"(?iU)\b(?:{words})\b" for words in (self.support, self.doubt))
        has_positive, has_negative = (
            f"int(context RLIKE {string_literal(words)})" for words in patterns
        )
        adjusted_score = f"{self.score} + {POSITIVE_CONTEXT_BONUS} * {has_positive} - {NEGATIVE_CONTEXT_PENALTY} * {has_negative}"
        context = (
            f"right({before}, {CONTEXT_CHARS}) || ' ' || left({after}, {CONTEXT_CHARS})"
        )
        return _let(
            "context", context, f"double(greatest(least({adjusted_score}, 1), 0))"
        )

    def spans(self, text: str) -> str:
        """Return SQL for the spans of validated matches in `text`, from left to right."""
        kind, pattern, required_substring = map(
            string_literal, (self.kind, self.pattern, self.needs)
        )
        span = f"""named_struct('kind', {kind}, 'start', ends[i] - length(proposal), 'end', ends[i],
            'score', {self._score("gaps[i]", "gaps[i + 1]")})"""
        validated = (
            f"transform(proposals, (proposal, i) -> if({self.confirm}, {span}, NULL))"
        )
        # Spark does not return match offsets, so derive them from the gap and match lengths.
        strides = (
            "transform(proposals, (proposal, i) -> length(gaps[i]) + length(proposal))"
        )
        ends = _let("strides", strides, _prefix_scan("strides", "own + earlier"))
        nullable_spans = _let(
            "gaps", f"split({text}, {pattern})", _let("ends", ends, validated)
        )
        candidates = f"if(contains({text}, {required_substring}), regexp_extract_all({text}, {pattern}, 0), NULL)"
        spans = f"if(size(proposals) > 0, array_compact({nullable_spans}), cast(array() AS {SPANS_TYPE}))"
        return _let("proposals", candidates, spans)


_CARD_WORDS = "card|credit|debit|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta"
_PHONE_WORDS = "phone|telephone|tel|call|mobile|fax|telefon|téléphone|teléfono"
_NEGATIVE_CONTEXT_WORDS = (
    "order|invoice|serial|tracking|isbn|version|example|sample|dummy|test"
)

# Countries whose IBANs end in a full four-character group, keyed by IBAN length. Only the length
# marks where these end and prevents a trailing "BIC" or "EUR" from matching as another group.
_IBAN_COUNTRIES = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}
_IBAN_GROUP = "(?: ?[A-Z0-9]{4})"
_IBAN_ACCOUNTS = [
    *(
        f"(?<=(?:{codes})..){_IBAN_GROUP}{{{n // 4 - 1}}}"
        for n, codes in _IBAN_COUNTRIES.items()
    ),
    _IBAN_GROUP + "{2,7}(?: ?[A-Z0-9]{1,3})?",
]

# The format alone identifies these kinds: they score at least MIN_SCORE even with negative context.
CONTEXT_INDEPENDENT_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.9,
        support="e-?mail|mail|contact|courriel|correo",
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        score=0.75,
        support="ip|address|host|server|client|login",
        doubt="version|release|build|section",
        confirm=_HAS_VALID_OCTETS,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){15,}+",
        score=0.8,
        support=_CARD_WORDS,
        doubt=_NEGATIVE_CONTEXT_WORDS,
        confirm=f"{_digit_count_between(16, 19)} AND {PASSES_LUHN}",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.75,
        support=_PHONE_WORDS,
        doubt=_NEGATIVE_CONTEXT_WORDS,
        confirm=_digit_count_between(8, 15),
        needs="+",
    ),
)

# IBANs are reported unless the context is negative. The other kinds need a positive context word.
CONTEXT_DEPENDENT_RECOGNIZERS = (
    Recognizer(
        "iban",
        rf"[A-Z](?<!\w.)[A-Z][0-9]{{2}}(?:{'|'.join(_IBAN_ACCOUNTS)})(?!\w)",
        score=0.7,
        support="iban|account|bank|transfer|konto|compte|cuenta",
        confirm=PASSES_MOD_97,
    ),
    Recognizer(
        "short_card",
        r"[3-6](?<![0-9+].)(?<![0-9][ -].)(?:[ -]?[0-9]){12,}+",
        score=0.3,
        support=_CARD_WORDS,
        doubt=_NEGATIVE_CONTEXT_WORDS,
        confirm=f"{_digit_count_between(13, 15)} AND {PASSES_LUHN}",
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+(].)(?<![0-9)][ .-].)[0-9]{1,4}\)?[ ./-][0-9]{2,4}(?:[ .-]?[0-9]){3,}+",
        score=0.25,
        support=_PHONE_WORDS,
        doubt=_NEGATIVE_CONTEXT_WORDS,
        confirm=_digit_count_between(9, 12),
    ),
    Recognizer(
        "social_security",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.35,
        support="ssn|social security",
        doubt=_NEGATIVE_CONTEXT_WORDS,
        confirm="proposal NOT RLIKE '^(?:000|666|9)|-00-|-0000'",
        needs="-",
    ),
)

RECOGNIZERS = CONTEXT_INDEPENDENT_RECOGNIZERS + CONTEXT_DEPENDENT_RECOGNIZERS


def personal_data_spans(
    text: str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> str:
    """Return SQL for the spans scoring at least `min_score`, ordered by recognizer and then start.

    Offsets are zero-based code point indices, and `end` is exclusive. Different kinds may overlap.
    """
    spans = ", ".join(recognizer.spans(text) for recognizer in recognizers)
    return f"filter(concat({spans}), span -> span.score >= {min_score}D)"


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return `doc_id, spans` for every row, as computed by `personal_data_spans`.

    A null or empty text has no spans. Rows are processed independently, so ids may be null or
    duplicated.
    """
    spans = personal_data_spans("text", recognizers, min_score)
    return select_texts(documents).selectExpr("doc_id", f"{spans} AS spans")


def redact(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each personal data span in `text` with a placeholder such as `<email>`.

    Overlapping spans share one placeholder, for the kind that starts first. Null texts stay null.
    """
    spans = personal_data_spans("text", recognizers, min_score)
    prev_end = "ifnull(get(covered, i - 1), 0)"
    segment = f"substring(text, {prev_end} + 1, span.start - {prev_end}) || '<' || span.kind || '>'"
    segments = (
        f"transform(spans, (span, i) -> if(span.start >= {prev_end}, {segment}, NULL))"
    )
    rewritten = f"array_join({segments}, '') || substring(text, ifnull(array_max(covered), 0) + 1)"
    redacted = _let(
        "covered", _prefix_scan("spans.end", "greatest(own, earlier)"), rewritten
    )
    sorted_spans = f"array_sort({spans}, (one, other) -> one.start - other.start)"
    return documents.withColumn("text", F.expr(_let("spans", sorted_spans, redacted)))
