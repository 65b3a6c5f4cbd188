"""Tests for tokenization, URL set parsing and HTML text extraction on synthetic pages and URLs."""

import pytest
from pyspark.sql import functions as F

from placewords import Tokenizer
from placewords.functions import text, web
from placewords.operators import terms
from tests.helpers import collect_sorted_rows


def evaluate(spark, expression, inputs) -> list:
    df = spark.createDataFrame(list(enumerate(inputs)), "place int, text string")
    column = F.expr(expression) if isinstance(expression, str) else expression
    return [value for _, value in sorted(df.select("place", column).collect())]


def assert_expression_results(spark, expression, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases))) == cases


def test_ascii_tokenizer_strips_unsupported_characters_without_splitting(spark):
    cases = {
        "Hello, World!": ["hello", "world"],
        "it's a|b | '": ["it's", "a|b", "|", "'"],
        "one\ntwo\tthree-4": ["onetwothree4"],
        "Città für 300\N{KELVIN SIGN}": ["citt", "fr", "300"],
        " a -  b ": ["a", "b"],
        "?!": [],
        None: None,
    }
    assert_expression_results(spark, Tokenizer().terms(), cases)


def test_unicode_tokenizer_preserves_accents_and_non_latin_scripts(spark):
    cases = {
        "it's a|b": ["it's", "a", "b"],
        "one\ntwo": ["one", "two"],
        "CITTÀ Für 桜湖 m²": ["città", "桜湖", "m²"],
        "cafe\N{COMBINING ACUTE ACCENT}s": ["cafe", "s"],
    }
    assert_expression_results(
        spark, Tokenizer(frozenset({"für"}), "unicode").terms(), cases
    )


def test_tokenizer_removes_stop_words_by_language_and_keeps_duplicates(spark):
    inputs = ["The della und lago lago"]
    assert evaluate(spark, Tokenizer.for_languages().terms(), inputs) == [
        ["lago", "lago"]
    ]
    english_tokenizer = Tokenizer.for_languages(["english"])
    assert evaluate(spark, english_tokenizer.terms(), inputs) == [
        ["della", "und", "lago", "lago"]
    ]


def test_string_literal_round_trips_special_characters(spark):
    words = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "\\%_",
        "two\nlines",
        '"--/*;',
        "雲",
    ]
    literals = ", ".join(map(text.string_literal, words))
    assert evaluate(spark, f"array({literals})", [""]) == [words]


def test_tokenizer_rejects_oversized_stop_word_table(spark, monkeypatch):
    monkeypatch.setattr(text, "MAX_STOP_WORDS", 3)
    with pytest.raises(ValueError):
        Tokenizer.from_table(spark.range(4).selectExpr("string(id) AS word"))


def test_capped_vocabulary_breaks_ties_in_code_point_order(spark):
    documents_df = spark.createDataFrame(
        [
            (1, 0, "bb ba bb zz 9"),
            (2, 0, "zz bba |"),
            (3, 1, "q"),
            (4, 1, None),
            (5, 1, "?"),
        ],
        "doc_id long, cell_id long, text string",
    )
    tokenized_df = terms.with_terms(documents_df, Tokenizer())
    vocab_df = terms.build_cell_vocabularies(tokenized_df, size=4)
    assert collect_sorted_rows(
        vocab_df, "cell_id", "term_id", "term", "term_count", "doc_count"
    ) == [
        (0, 0, "bb", 2, 1),
        (0, 1, "zz", 2, 2),
        (0, 2, "9", 1, 1),
        (0, 3, "ba", 1, 1),
        (1, 0, "q", 1, 1),
    ]
    vectors = collect_sorted_rows(
        terms.build_count_vectors(tokenized_df, size=2), "doc_id", "term_id", "n"
    )
    assert vectors == [(1, 0, 2), (1, 1, 1), (2, 1, 1), (3, 0, 1)]


def test_split_url_set_trims_urls_and_keeps_duplicates(spark):
    cases = {
        "{http://a.test/1| http://a.test/2\t|http://a.test/1}": [
            "http://a.test/1",
            "http://a.test/2",
            "http://a.test/1",
        ],
        "\N{NO-BREAK SPACE}not{ a} url\N{IDEOGRAPHIC SPACE}|| |": ["not a url"],
        "{}": [],
        None: None,
    }
    assert_expression_results(spark, web.split_url_set("text"), cases)


def test_keep_words_apart_controls_spacing_between_elements(spark):
    pages = [
        '<title>T</title><script>var t="</p>";</script><!-- c --><p>a &amp; b</p><p>c  d</p>'
    ]
    assert evaluate(
        spark, web.extract_page_text("text", keep_words_apart=False), pages
    ) == ["Ta & bcd"]
    assert evaluate(
        spark, web.extract_page_text("text", keep_words_apart=True), pages
    ) == ["T a & b c d"]


def test_markup_and_entities_follow_html_parsing_rules(spark):
    cases = {
        "a<IMG alt=\"1 > 0\" title='>'>b": "a b",
        "a<p class=it's>b<p don't>c": "a b c",
        "3 < 4 <5 > 2": "3 < 4 <5 > 2",
        "a<SCRIPT type='x'>if (a<b) '<!--'</ScRiPt >b<style>p>a{}</style>c": "a b c",
        "<title>the <script> tag</title><p>whole body</p>": "the <script> tag whole body",
        "<TEXTAREA rows=2>if a<b then c>d &lt; $1</textarea >e": "if a<b then c>d < $1 e",
        "<script><!--<script>x</script>secret--></script>ok": "ok",
        "<script><!-- --><script></script>ok<script><!--<script>--></script>too": "ok too",
        "a<scripted>b</scripted>c": "a b c",
        "a<!-- <script> -->b<!-->c<?xml ?>d<!DOCTYPE html>e": "a b c d e",
        "&lt;b&gt; &amp;amp; &#233;&#xF6;&eacute &notanentity &Aogon;": "<b> &amp; éöé ¬anentity Ą",
        "&nbsp;a&nbsp;b&nbsp;\r\n\tc\td\N{LINE SEPARATOR}e&#32; f": "a\xa0b c\td e f",
        "&#" + "0" * 5000 + "65;": "A",
        "<p> </p>": "",
        None: None,
    }
    assert_expression_results(
        spark, web.extract_page_text("text", keep_words_apart=True), cases
    )


def test_svg_and_mathml_allow_self_closing_tags_and_parse_title_as_normal_element(
    spark,
):
    cases = {
        '<p>a</p><svg><title/><g/></svg><script>var secret=1</script><p class="x">b</p>': "a b",
        "<p>a</p><svg><style/></svg><p>body</p>": "a body",
        "<MATH><script href='a/>'/><mi>x</mi> < 1</MATH><title><b></title>": "x < 1 <b>",
        "<svg><style>a>b{}</style><!-- > --><script>1</script><title>an <g>icon</title>": "an icon",
        "<svg><script src=a/>secret</script>>b<![CDATA[ <c> ]]><style/>d</svg>": ">b <c> d",
        "<svg><foreignObject><p><style/>x</style>a</foreignObject><style/>b</svg>": "a b",
        # The self-closing slash is ignored outside SVG/MathML and after an HTML tag ends the SVG.
        "<script/>secret</script>a<svg/><style/>x</style>b": "a b",
        "<svg><p>><style/>x</style>a<svg></svg><style/>x</style>b": "> a b",
        "<script>'<svg>'</script><!--<svg>--><a title='<svg>'><style/>x</style>a": "a",
        "<xmp>a<b>c</xmp>d": "a<b>c d",
        "ok" + "<svg><title/>" * 50_000: "ok",
    }
    assert_expression_results(
        spark, web.extract_page_text("text", keep_words_apart=True), cases
    )


def test_nested_svg_end_tag_does_not_close_outer_svg(spark):
    cases = {
        "a<svg><svg></svg><style/></svg><p>body</p>": "a body",
        "a<svg><svg><svg></svg><title/></svg><script/></svg><style/>x</style>b": "a b",
        "a<svg><svg></svg><title/><svg><g/></svg><svg/></svg><script>x</script>b": "a b",
        # Sibling SVG elements and unrelated end tags do not keep an earlier SVG open.
        "<svg></svg><style/>x</style><svg></svg>a": "a",
        "<svg></svg><style/>x</style><script>'</svg>'</script><!--</svg>-->a": "a",
        "<svg></svg><style/>x</style><p>a</svg>": "a",
        "ok" + "<svg><g/></svg>" * 50_000: "ok",
        "<svg><svg></svg>" + "<style/>" * 50_000 + "</svg>ok": "ok",
    }
    assert_expression_results(
        spark, web.extract_page_text("text", keep_words_apart=True), cases
    )


def test_entity_decoding_udf_applies_only_to_text_with_ampersand(spark, monkeypatch):
    monkeypatch.setattr(
        web, "_decode_entities", lambda column: F.concat(F.lit("sent "), column)
    )
    cases = {'<a href="?a&b">plain</a>': "plain", "a &amp; b": "sent a &amp; b"}
    assert_expression_results(
        spark, web.extract_page_text("text", keep_words_apart=False), cases
    )


def test_truncates_long_pages_by_code_point_and_parses_malformed_markup_in_linear_time(
    spark,
):
    pages = [
        "🙂" * 140_000,
        "ok" + "<a b='" * 100_000,
        "ok<p " + "a=b " * 100_000 + ">",
    ]
    pages += ["ok" + "<!--<script>" * 100_000, "a" + "\t" * 130_000 + "b"]
    pages += ["ok" + "<script><!--" * 100_000]
    text_length = F.length(web.extract_page_text("text", keep_words_apart=False))
    assert evaluate(spark, text_length, pages) == [
        text.MAX_TEXT_LENGTH,
        2,
        2,
        2,
        130_002,
        2,
    ]
