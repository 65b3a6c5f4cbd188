"""Mine collocations: phrases whose words occur together far more often than separately.

N-grams are counted over the corpus's prefix-free parse, with one pass per length. A phrase is never
more frequent than its parts, so each pass only extends the previous pass's frequent phrases.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewords.llm.prefix_free import PrefixFreeParse
from placewords.llm.staging import checkpoint_stage
from placewords.operators.joins import salted_join
from placewords.operators.ranking import top_k

UNKNOWN_LANGUAGE = "und"
# The maximum score, reached when a phrase's parts only ever occur together.
SCORE_SCALE = 1_000_000

_PHRASES_PER_TASK = 250_000


@dataclass(frozen=True)
class CollocationSettings:
    """Settings for collocation mining.

    Candidates have two to `max_words` words and occur at least `min_count` times. A candidate is
    dropped if a longer one contains it and has at least `nested_percent` percent of its count.
    `chunk_tokens` is the mean chunk length of the parse and does not affect results.
    """

    max_words: int = 3
    min_count: int = 10
    nested_percent: int = 50
    chunk_tokens: int = 32

    def __post_init__(self) -> None:
        if (
            self.max_words < 2
            or min(self.min_count, self.nested_percent, self.chunk_tokens) < 1
        ):
            raise ValueError(f"A setting is too small: {self}")


def _drop_nested_phrases(
    scored: DataFrame, candidates: DataFrame, nested_percent: int
) -> DataFrame:
    subphrases = """flatten(transform(sequence(2, size(words) - 1), width -> transform(
        sequence(1, size(words) - width + 1), first -> array_join(slice(words, first, width), ' ')
    )))"""
    enclosing_counts = (
        candidates.where("size(words) > 2")
        .selectExpr("lang", "count", f"explode({subphrases}) AS phrase")
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("host_count"))
    )
    return (
        scored.join(enclosing_counts, ["lang", "phrase"], "left")
        .where(f"100 * ifnull(host_count, 0) < {nested_percent} * count")
        .drop("host_count")
    )


def _score_by_weakest_split(
    candidates: DataFrame, frequent_phrases: DataFrame
) -> DataFrame:
    sides = "array(slice(words, 1, cut), slice(words, cut + 1, size(words)))"
    parts = (
        candidates.selectExpr("*", "explode(sequence(1, size(words) - 1)) AS cut")
        .selectExpr(
            "lang", "phrase", "count", "cut", f"posexplode({sides}) AS (side, part)"
        )
        .withColumn("part", F.array_join("part", " "))
    )
    part_counts = frequent_phrases.selectExpr(
        "lang", "phrase AS part", "count AS part_count"
    )
    # Use frequency to estimate key skew: the parts shared by many candidates are the most frequent.
    key_counts = part_counts.withColumnRenamed("part_count", "count")
    splits = (
        salted_join(
            parts,
            part_counts,
            ["lang", "part"],
            spread_by=["phrase"],
            key_counts=key_counts,
        )
        .repartition("lang", "phrase")
        .groupBy("lang", "phrase", "count", "cut")
        .agg(
            F.min_by("part_count", "side").alias("left_count"),
            F.max_by("part_count", "side").alias("right_count"),
        )
    )
    # decimal(38) keeps these products exact for counts up to 10**16.
    numerator = f"cast(count AS decimal(38)) * count * {SCORE_SCALE}"
    denominator = "cast(left_count AS decimal(38)) * right_count"
    return (
        splits.withColumn("score", F.expr(f"({numerator}) div ({denominator})"))
        .groupBy("lang", "phrase", "count")
        .agg(F.expr("min(struct(score, cut, left_count, right_count)) AS weakest"))
        .select("lang", "phrase", "count", "weakest.*")
    )


def find_collocations(
    documents: DataFrame, settings: CollocationSettings = CollocationSettings()
) -> DataFrame:
    """Find all collocations per language, using the `lang` and `text` columns.

    Texts are ASCII-lowercased, split into segments at SEGMENT_DELIMITERS, and then into words at
    spaces and tabs. A `phrase` is an n-gram within a segment, and its `count` includes overlapping
    occurrences. Splitting it after `cut` words gives two parts that occur `left_count` and
    `right_count` times. Its `score` is the minimum over all splits of
    `SCORE_SCALE * count**2 // (left_count * right_count)`, with ties going to the earliest split.
    `n_words` is the total word count for the language.

    Null text has no words, and a null language maps to UNKNOWN_LANGUAGE. Duplicate rows all count.
    """
    texts = documents.selectExpr(
        f"ifnull(string(lang), '{UNKNOWN_LANGUAGE}') AS lang",
        "ifnull(string(text), '') AS text",
    )
    parse = PrefixFreeParse(texts, settings.max_words, settings.chunk_tokens)
    is_frequent = F.col("count") >= settings.min_count
    word_counts = checkpoint_stage(parse.counts(1), _PHRASES_PER_TASK)
    frequent_ngrams = [word_counts.where(is_frequent)]
    for n in range(2, settings.max_words + 1):
        ngram_counts = parse.counts(n, made_of=frequent_ngrams[-1])
        frequent_ngrams.append(
            checkpoint_stage(ngram_counts.where(is_frequent), _PHRASES_PER_TASK)
        )

    candidates = reduce(DataFrame.union, frequent_ngrams[1:]).withColumn(
        "words", F.split("phrase", " ")
    )
    scored = _score_by_weakest_split(
        candidates, reduce(DataFrame.union, frequent_ngrams[:-1])
    )
    collocations = _drop_nested_phrases(scored, candidates, settings.nested_percent)
    lang_totals = word_counts.groupBy("lang").agg(F.sum("count").alias("n_words"))
    key_counts = lang_totals.withColumnRenamed("n_words", "count")
    return salted_join(
        collocations, lang_totals, ["lang"], spread_by=["phrase"], key_counts=key_counts
    )


def top_collocations(collocations: DataFrame, k: int) -> DataFrame:
    """Return the top `k` collocations per language by score, count and phrase, with a `rank`."""
    return top_k(collocations, ["lang"], "score DESC, count DESC, phrase", k)
