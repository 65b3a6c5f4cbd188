"""Full-table queries for each corpus operator, as `query(spark, data_dir)` with a flat schema."""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placewords.llm import bpe, recipe
from placewords.llm.collocations import find_collocations, top_collocations
from placewords.llm.decontamination import find_contaminated_documents
from placewords.llm.language_model import InterpolatedModel
from placewords.llm.licenses import find_licenses, select_effective_licenses
from placewords.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from placewords.llm.near_dedup import NearDedupSettings, find_near_duplicate_groups
from placewords.llm.neighbours import MultiIndex
from placewords.llm.personal_data import (
    CONTEXT_INDEPENDENT_RECOGNIZERS,
    find_personal_data,
)
from placewords.llm.recipe import in_fold, read_table
from placewords.llm.url_filter import classify_urls
from placewords.llm.words import select_texts


def load_sql(name: str) -> str:
    """Load DuckDB reference SQL from the `sql` directory, covering some or all of a query's columns."""
    return (files("placewords.llm") / "sql" / f"{name}.sql").read_text("utf-8")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest other vectors by cosine for each vector whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return MultiIndex(vectors).search(vectors.where("vec_id % 50 = 0"), k=5)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six sevenths of the corpus."""
    model = InterpolatedModel(
        read_table(spark, data_dir, "documents"), ~in_fold(2, 7), order=3
    )
    return model.scores().selectExpr(
        "doc_id",
        "NOT training AS held_out",
        "n_tokens",
        "n_known",
        f"{model.train_tokens}L AS train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count allocated to each document in the standard mix, including repeats."""
    return recipe.build_standard_mix(
        read_table(spark, data_dir, "documents")
    ).allocation()


def _format_spans(spans: Column) -> Column:
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(entries, ",")


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span.kind.isin(*kinds))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for context-independent kinds."""
    kinds = [recognizer.kind for recognizer in CONTEXT_INDEPENDENT_RECOGNIZERS]
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(_format_spans(_filter_spans_by_kind(*kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a classifier trained on labels from four fifths of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    scores = recipe.fit_quality_classifier(spark, documents, data_dir).score(documents)
    return scores.select(
        "doc_id",
        recipe.is_quality_holdout().alias("held_out"),
        "score",
        (F.col("score") >= recipe.QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's dropped duplicate line count and a digest of the remaining text."""
    texts = select_texts(read_table(spark, data_dir, "documents"))
    return apply_bitmaps(texts, build_keep_bitmaps(texts)).selectExpr(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        "sha2(document.text, 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles at 80% similarity."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(documents, NearDedupSettings(shingle_words=4))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the standard URL rules, falling back to its host's links."""
    return classify_urls(
        spark.read.parquet(f"{data_dir}/pages.parquet"), recipe.URL_RULES
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, and its effective license categories."""
    licenses = find_licenses(read_table(spark, data_dir, "documents"))
    return licenses.withColumn(
        "governing", select_effective_licenses(F.col("matches"))
    ).selectExpr(
        "doc_id",
        "bigint(size(matches)) AS n_licenses",
        "array_join(matches.license, ',') AS licenses",
        "array_join(governing.category, ',') AS categories",
        "array_max(matches.containment) AS containment",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the item count and highest-coverage item."""
    documents = read_table(spark, data_dir, "documents")
    contaminated = find_contaminated_documents(
        documents, spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    leaks = contaminated.withColumnRenamed("doc_id", "leaked_id")
    doc_ids = select_texts(documents).select("doc_id")
    return doc_ids.join(leaks, F.expr("doc_id <=> leaked_id"), "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "ifnull(n_items, 0) AS n_items",
        "item_id",
        "ifnull(coverage, 0D) AS coverage",
        "ifnull(reparameterised, false) AS reparameterised",
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language, with their counts."""
    collocations = find_collocations(read_table(spark, data_dir, "documents"))
    return top_collocations(collocations, 2000).selectExpr(
        "lang",
        "bigint(rank) AS rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "n_words AS n",
        "score",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with the multilingual BPE, returning digests of both results.

    The rank file is read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment
    variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], recipe.RANK_FILE)
    vocabulary = bpe.BytePairVocabulary.from_rank_file(path)
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    decoded = bpe.decode(encoded, vocabulary).withColumn(
        "ids", bpe.as_uint32_bytes("ids")
    )
    return decoded.selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
