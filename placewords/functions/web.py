"""URL set parsing and HTML text extraction."""

import html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from placewords.functions.text import MAX_TEXT_LENGTH

# Matches HTTP 200 responses with an HTML content type. Treat a null result as false.
IS_WEB_PAGE = "(status = 200 AND contains(content_type, 'text/html'))"

_NAME_END = r"(?=[\s/>])"
# Tag attributes up to `>` or `/>`. A quoted value only starts after `=` and may contain `>`.
_ATTRIBUTES = r"""(?:[^>=/]++|/(?!>)|=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+))*+"""
_TAG_BODY = rf"{_ATTRIBUTES}/?+"
_TAG_REST = rf"{_TAG_BODY}>?+"
_SCRIPT_END = r"</script[\s/>]"
# Between `<!--` and `-->`, a nested script's end tag does not close the outer script.
_DOUBLE_ESCAPED_SCRIPT = (
    rf"<script[\s/>] (?: (?!-->|{_SCRIPT_END}) . )*+ (?: {_SCRIPT_END} )?+"
)
_ESCAPED_SCRIPT = (
    rf"<!(?=--) (?: {_DOUBLE_ESCAPED_SCRIPT} | (?!-->|{_SCRIPT_END}) . )*+"
)
_SCRIPT = rf"(?: [^<]++ | {_ESCAPED_SCRIPT} | (?!{_SCRIPT_END}) < )*+"
# Markup to remove entirely, between its first `<` and last `>`. Every branch also terminates at the
# end of input, so unterminated markup is scanned once rather than once per `<`.
_DROPPED_MARKUP = rf"""
      script {_NAME_END} {_TAG_REST} {_SCRIPT} (?: </script {_TAG_BODY} | \z)
    | style {_NAME_END} {_TAG_REST} .*? (?: </style {_NAME_END} {_TAG_BODY} | \z)
    | /?[a-z] {_TAG_BODY}
    | !-- (?: -?(?=>) | .*? (?: --!?(?=>) | \z))
    | [!?/] [^>]*+"""

# Tags that enter and leave foreign content (SVG or MathML embedded in HTML).
_ENTERS_FOREIGN = "svg|math|/foreignobject|/desc|/mtext|/annotation-xml"
_LEAVES_FOREIGN = """/svg|/math|foreignobject|b|big|blockquote|body|/?br|center|code|dd|div|dl|dt
    |em|embed|h[1-6]|head|hr|i|img|li|listing|menu|meta|nobr|ol|/?p|pre|ruby|s|small|span|strong
    |strike|sub|sup|table|tt|u|ul|var"""

_SVG_OR_MATH = rf"(?:svg|math) {_NAME_END}"
# Foreign content up to the next `svg` or `math` start or end tag, or the next HTML tag.
_FOREIGN_CONTENT = rf"""(?: [^<]++ | <(?![a-z!?/]) | < (?! (?: {_LEAVES_FOREIGN}) {_NAME_END})
    (?: [a-z] {_ATTRIBUTES} / | (?! {_SVG_OR_MATH}) (?: {_DROPPED_MARKUP}) ) >?+ )*+"""
_FOREIGN_END = rf"</{_SVG_OR_MATH} {_TAG_REST}"
# An `svg` or `math` end tag is nested if an unmatched end tag follows it. The lookahead skips at
# most this many complete elements, so matching stays linear on pages with many inline icons.
_MAX_FOREIGN_LOOKAHEAD = 16
_NESTED_FOREIGN_END = rf"""/{_SVG_OR_MATH} {_TAG_BODY} (?= > {_FOREIGN_CONTENT}
    (?: <{_SVG_OR_MATH} {_TAG_REST} {_FOREIGN_CONTENT} {_FOREIGN_END} {_FOREIGN_CONTENT}
    ){{0,{_MAX_FOREIGN_LOOKAHEAD}}}+ {_FOREIGN_END})"""

# Groups 2 to 4 capture text to keep. In HTML, `title`, `textarea` and `xmp` contain only text. In
# foreign content they are ordinary tags, and any element can self-close with `/>`. Matches there
# leave the final `>` unconsumed to signal that the next match is also in foreign content.
_MARKUP = rf"""(?isx)
    < (?:
          (title|textarea|xmp) {_NAME_END} {_TAG_REST} (.*?) (?: </\1 {_NAME_END} {_TAG_REST} | \z)
        | (?: {_ENTERS_FOREIGN}) {_NAME_END} {_ATTRIBUTES} (?=>)
        | (?: {_DROPPED_MARKUP}) >?+ )
    | \G (?<=[^>]) > ( (?: [^<]++ | <(?![a-z!?/]) )*+ ) (?: < (?:
          {_NESTED_FOREIGN_END}
        | (?: {_LEAVES_FOREIGN}) {_NAME_END} {_TAG_REST}
        | [a-z] {_ATTRIBUTES} /
        | !\[CDATA\[ (.*?) (?: \]\] (?=>) | \z)
        | {_DROPPED_MARKUP} ) )?+"""

_LONG_CODE_POINT = re.compile(r"(?<=&#)0*([0-9]{1,8})[0-9]*")

# Any Unicode or ASCII line terminator, or two consecutive spaces.
_SEGMENT_DELIMITER = r"[\n\x0b\f\r\x1c\x1d\x1e\x85\u2028\u2029]|  "
# All characters with the Unicode property White_Space.
_WHITE_SPACE = (
    "\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _split_and_trim(text: Column, delimiter: str) -> Column:
    """Split text on a regex delimiter, trim whitespace and drop empty parts."""
    parts = F.transform(
        F.split(text, delimiter), lambda part: F.btrim(part, F.lit(_WHITE_SPACE))
    )
    return F.array_remove(parts, "")


def split_url_set(urls: Column | str) -> Column:
    """Parse `{url|url|...}` into an array, preserving order and duplicates."""
    return _split_and_trim(F.regexp_replace(urls, "[{}]", ""), r"\|")


def _unescape(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Python rejects integer strings with thousands of digits. Truncate to eight significant
        # digits, which still exceeds the maximum code point.
        return html.unescape(_LONG_CODE_POINT.sub(r"\1", text))


@F.pandas_udf(StringType())
def _decode_entities(texts: pd.Series) -> pd.Series:
    return texts.map(_unescape, na_action="ignore")


def strip_markup(page: Column | str, keep_words_apart: bool) -> Column:
    """Remove scripts, styles, comments and tags, leaving line breaks if `keep_words_apart`."""
    return F.regexp_replace(
        page, _MARKUP, "\n$2$3$4\n" if keep_words_apart else "$2$3$4"
    )


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities once. Only text containing `&` is sent to the UDF."""
    return F.coalesce(_decode_entities(F.when(text.contains("&"), text)), text)


def normalize_whitespace(text: Column, separator: str = "") -> Column:
    """Split on line breaks and double spaces, then join the trimmed segments with `separator`."""
    return F.array_join(_split_and_trim(text, _SEGMENT_DELIMITER), separator)


def to_readable_text(stripped_text: Column, keep_words_apart: bool) -> Column:
    """Decode entities in markup-free text, flatten it and truncate it to `MAX_TEXT_LENGTH`."""
    line = normalize_whitespace(
        decode_entities(stripped_text), " " if keep_words_apart else ""
    )
    return F.substring(line, 1, MAX_TEXT_LENGTH)


def extract_page_text(page: Column | str, keep_words_apart: bool) -> Column:
    """Extract the readable text of an HTML page as a single line.

    By convention, corpus files concatenate adjacent elements and lines without a separator. Set
    `keep_words_apart` to separate them with a space, which works better for topic models.
    """
    return to_readable_text(strip_markup(page, keep_words_apart), keep_words_apart)
