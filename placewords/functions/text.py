"""Text tokenization and stop word removal."""

import re
import string
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame

Charset = Literal["ascii", "unicode"]

# Maximum text length supported by the corpus format, in code points.
MAX_TEXT_LENGTH = 131_072
DEFAULT_LANGUAGES = ("english", "italian", "german")
MAX_STOP_WORDS = 50_000

# List the characters explicitly: the JVM matches a list four times as fast as three ranges.
_NOT_ASCII_TERM = f"[^{string.ascii_letters}{string.digits} '|]"
_UNICODE_SEPARATOR = r"[^\p{L}\p{N}']+"


def string_literal(value: str) -> str:
    """Quote a string as a SQL literal, escaping `{` to prevent `${...}` variable substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"


def strip_punctuation(text: str) -> str:
    """Remove all characters except ASCII letters, digits, spaces, apostrophes and pipes."""
    return f"regexp_replace({text}, {string_literal(_NOT_ASCII_TERM)}, '')"


@dataclass(frozen=True)
class Tokenizer:
    """Builds SQL expressions that tokenize text using a job's stop words and charset.

    The `ascii` charset removes unsupported characters and splits on spaces, so accented letters
    are lost and words separated by a line break are concatenated. With `unicode`, a term is a
    sequence of letters, numbers and apostrophes in any script. Terms are always lowercased.
    """

    stop_words: frozenset[str] = frozenset()
    charset: Charset = "ascii"

    def __post_init__(self) -> None:
        if self.charset not in ("ascii", "unicode"):
            raise ValueError(
                f"charset must be 'ascii' or 'unicode', not {self.charset!r}"
            )

    @classmethod
    def for_languages(
        cls, languages: Iterable[str] = DEFAULT_LANGUAGES, charset: Charset = "ascii"
    ) -> "Tokenizer":
        """Create a tokenizer with Spark's default stop words. Requires an active SparkSession."""
        stop_word_lists = map(StopWordsRemover.loadDefaultStopWords, languages)
        return cls(frozenset().union(*stop_word_lists), charset)

    @classmethod
    def from_table(
        cls, stop_words: DataFrame, charset: Charset = "ascii"
    ) -> "Tokenizer":
        """Create a tokenizer with stop words from a DataFrame's `word` column.

        The list size is capped because the words are inlined into the query plan.
        """
        rows = stop_words.select("word").limit(MAX_STOP_WORDS + 1).collect()
        if len(rows) > MAX_STOP_WORDS:
            raise ValueError(
                f"A stop word list may hold at most {MAX_STOP_WORDS} words"
            )
        return cls(frozenset(row.word for row in rows if row.word), charset)

    def words(self, text: str = "text") -> str:
        """Split text into lowercase tokens, including stop words and empty strings."""
        if self.charset == "ascii":
            return f"split(lower({strip_punctuation(text)}), ' ')"
        return f"split(lower({text}), {string_literal(_UNICODE_SEPARATOR)})"

    def is_term(self, word: str) -> str:
        """Check that a token is neither empty nor a stop word."""
        excluded_tokens = ", ".join(map(string_literal, sorted({"", *self.stop_words})))
        return f"{word} NOT IN ({excluded_tokens})"

    def terms(self, text: str = "text") -> str:
        """Extract terms from text, preserving order and duplicates. Null text gives null."""
        return f"filter({self.words(text)}, word -> {self.is_term('word')})"

    def has_terms(self, text: str = "text") -> str:
        """Check whether text contains any term, testing the first few words as a fast path."""
        parts = f"substring_index({text}, ' ', 4)", text
        checks = (
            f"exists({self.words(part)}, word -> {self.is_term('word')})"
            for part in parts
        )
        return f"({' OR '.join(checks)})"
