"""Term extraction, term counts and vocabularies.

Most operators start from *term counts*: `term, term_count` per group, usually per `cell_id`.
Counts are partially aggregated map-side and then shuffled by group and term, so dense cells do not
cause partition skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewords.functions.text import Tokenizer
from placewords.operators.joins import salted_join
from placewords.operators.ranking import limit_per_group, partition_by_range, top_k
from placewords.operators.spatial_joins import join_points_to_rectangles
from placewords.storage import materialize

CELL_KEY = ("cell_id",)
MOST_FREQUENT_FIRST = "term_count DESC, term"
VOCABULARY_SIZE = 262_144


def _with_nonempty_terms(df: DataFrame, terms_expr: str) -> DataFrame:
    # A plain filter would be pushed below the projection and tokenize every text twice.
    return df.withColumn(
        "terms", F.expr(f"explode(filter(array({terms_expr}), t -> size(t) > 0))")
    )


def with_terms(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace `text` with tokenized `terms` and drop documents with no terms."""
    return _with_nonempty_terms(documents, tokenizer.terms()).drop("text")


def join_terms_to_rectangles(
    documents: DataFrame, rectangles: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Spatially join rectangles to the `doc_id, x, y, terms` of documents in the same dataset.

    Documents with no terms are dropped. Each text is tokenized once, regardless of its match count.
    """
    points = documents.selectExpr(
        "doc_id", "dataset_id", "x", "y", f"{tokenizer.terms()} AS terms"
    )
    pairs = join_points_to_rectangles(points, rectangles, ["dataset_id"], "doc_id")
    return _with_nonempty_terms(pairs, "terms")


def counts_of_terms(tokenized: DataFrame, group: Sequence[str]) -> DataFrame:
    """Count each term's occurrences per group from an existing `terms` column."""
    return (
        tokenized.select(*group, F.explode("terms").alias("term"))
        .groupBy(*group, "term")
        .agg(F.count("*").alias("term_count"))
    )


def explode_terms(documents: DataFrame, tokenizer: Tokenizer, *keep: str) -> DataFrame:
    """Return one row per term occurrence, with `term` and the columns in `keep`."""
    # Filtering rows, unlike filtering the array, stays within whole-stage codegen.
    words = documents.selectExpr(*keep, f"explode({tokenizer.words()}) AS term")
    return words.where(tokenizer.is_term("term"))


def term_counts(
    documents: DataFrame,
    tokenizer: Tokenizer,
    group: Sequence[str] = CELL_KEY,
    weight_expr: str = "1",
) -> DataFrame:
    """Count each term's occurrences per group, treating each row as `weight_expr` documents."""
    weighted = documents.withColumn("copies", F.expr(weight_expr))
    return (
        explode_terms(weighted, tokenizer, *group, "copies")
        .groupBy(*group, "term")
        .agg(F.sum("copies").alias("term_count"))
    )


def sum_terms_per_group(
    counts: DataFrame, group: Sequence[str] = CELL_KEY
) -> DataFrame:
    """Return each group's total term count as `cell_terms`."""
    return counts.groupBy(*group).agg(F.sum("term_count").alias("cell_terms"))


def top_terms(counts: DataFrame, k: int, group: Sequence[str] = CELL_KEY) -> DataFrame:
    """Return each group's `k` most frequent terms, with a 1-based `term_rank`."""
    return top_k(counts, group, MOST_FREQUENT_FIRST, k, "term_rank")


def weighted_top_terms(
    counts: DataFrame, k: int, group: Sequence[str] = CELL_KEY
) -> DataFrame:
    """Return `top_terms` with the group's `cell_terms` and the relative frequency as `weight`."""
    return (
        top_terms(counts, k, group)
        .join(sum_terms_per_group(counts, group), list(group))
        .withColumn("weight", F.expr("term_count / cell_terms"))
    )


def collect_terms_as_topics(
    ranked_terms: DataFrame, group: Sequence[str] = CELL_KEY
) -> DataFrame:
    """Collect weighted top terms into one `topics` array per group, using each term as a label."""
    topic_expr = "struct(term_rank - 1 AS topic_id, term AS label, weight)"
    return ranked_terms.groupBy(*group).agg(
        F.expr(f"sort_array(collect_list({topic_expr})) AS topics")
    )


def compute_corpus_stats(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Compute `n_rows, n_docs` (with terms), `n_terms, vocabulary_size, longest_doc` per cell."""
    # Term indices give document counts and lengths. An empty document yields one null term.
    return (
        documents.selectExpr(
            "cell_id", f"posexplode_outer({tokenizer.terms()}) AS (place, term)"
        )
        .groupBy("cell_id", "term")
        .agg(
            F.expr("count(term) AS term_count"),
            F.expr("count_if(ifnull(place, 0) = 0) AS openings"),
            F.expr("max(place) + 1L AS reach"),
        )
        .groupBy("cell_id")
        .agg(
            F.expr("sum(openings) AS n_rows"),
            F.expr("sum(if(term IS NULL, 0, openings)) AS n_docs"),
            F.expr("sum(term_count) AS n_terms"),
            F.expr("count(term) AS vocabulary_size"),
            F.expr("ifnull(max(reach), 0) AS longest_doc"),
        )
    )


def count_document_terms(tokenized: DataFrame) -> DataFrame:
    """Explode `terms` into one row per document and distinct `term`, with its frequency `n`.

    Run-length encodes the sorted array within each row, which avoids a shuffle.
    """
    other_columns = [name for name in tokenized.columns if name != "terms"]
    run_starts_expr = (
        "filter(sequence(0, size(terms)), i -> NOT get(terms, i) <=> get(terms, i - 1))"
    )
    runs_expr = """transform(
        slice(starts, 2, size(starts)),
        (stop, i) -> struct(terms[stop - 1] AS term, bigint(stop - starts[i]) AS n))"""
    return (
        tokenized.withColumn("terms", F.sort_array("terms"))
        .withColumn("starts", F.expr(run_starts_expr))
        .selectExpr(*other_columns, f"inline({runs_expr})")
    )


def vocabulary(
    counts: DataFrame, size: int = VOCABULARY_SIZE, group: Sequence[str] = CELL_KEY
) -> DataFrame:
    """Keep each group's `size` most frequent terms and assign each a 0-based `term_id`."""
    # Using the term as the last range key splits runs of tied counts and similar spellings.
    partitioned = partition_by_range(counts, *group, F.desc("term_count"), "term")
    ranked_terms = limit_per_group(
        partitioned, group, ["part"], MOST_FREQUENT_FIRST, str(size)
    )
    return ranked_terms.selectExpr(*counts.columns, "int(position) AS term_id")


def build_cell_vocabularies(
    tokenized: DataFrame, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Build each cell's `vocabulary`, with each term's document frequency as `doc_count`."""
    counts = (
        count_document_terms(tokenized.select("cell_id", "terms"))
        .groupBy("cell_id", "term")
        .agg(F.sum("n").alias("term_count"), F.count("*").alias("doc_count"))
    )
    return vocabulary(counts, size)


def build_count_vectors(tokenized: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Build sparse count vectors over each cell's vocabulary: `doc_id, term_id, cell_id, n`."""
    tokenized = materialize(tokenized.select("doc_id", "cell_id", "terms"))
    vocabularies = materialize(vocabulary(counts_of_terms(tokenized, CELL_KEY), size))
    vectors = salted_join(
        count_document_terms(tokenized),
        vocabularies.drop("term_count"),
        ["cell_id", "term"],
        spread_by=["doc_id"],
        key_counts=vocabularies.withColumnRenamed("term_count", "count"),
    )
    return vectors.select("doc_id", "term_id", "cell_id", "n")
