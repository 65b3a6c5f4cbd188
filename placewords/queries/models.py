"""Queries that fit topic models, and inspect and apply saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewords.functions.rectangles import BOUNDS
from placewords.functions.topics import described_topics
from placewords.operators import saved_models, themes, topic_count, topics
from placewords.operators.refitting import compare_topics
from placewords.operators.shards import ShardedCorpus
from placewords.operators.terms import with_terms
from placewords.plans.reports import refit_model_store, write_corpus_topics
from placewords.plans.web_corpus import categorize_all_urls, categorize_pages
from placewords.queries.defaults import (
    CELL_LDA_SETTINGS,
    CORPUS_LDA_SETTINGS,
    build_map_grid,
    read_cell_terms,
)
from placewords.sources.tables import Tables
from placewords.storage import make_scratch_folder

_CANDIDATE_TOPIC_COUNTS = (2, 3, 5, 10)


def _read_models_and_documents(tables: Tables) -> tuple[DataFrame, ShardedCorpus]:
    models = tables.read("saved_models")
    documents = tables.read_texts("geo_documents")
    return models, saved_models.build_model_corpus(
        models, documents, tables.tokenizer()
    )


def fit_cell_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five topics per cell of size 6.25 and return each topic's top terms with weights."""
    models = topics.fit_models(
        read_cell_terms(Tables(spark, data_dir), 6.25), CELL_LDA_SETTINGS
    )
    return saved_models.describe_topics(
        models, "described", "cell_id", "n_docs"
    ).select("cell_id", "topic_id", "term_rank", "n_docs", "term", "weight")


def corpus_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, label and write twenty topics for the whole corpus, regardless of document location."""
    tables = Tables(spark, data_dir)
    settings = topics.TopicSettings(CORPUS_LDA_SETTINGS, tables.tokenizer())
    output = f"{make_scratch_folder(spark, 'corpus-topics')}/topics"
    topic_rows = write_corpus_topics(
        tables.read_texts("geo_documents"), settings, output
    )
    return topic_rows.select("topic_id", "n_docs", "terms", "label")


def dataset_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five labelled topics per dataset to summarize its content."""
    tables = Tables(spark, data_dir)
    tokenized = with_terms(tables.read_texts("geo_documents"), tables.tokenizer())
    models = topics.fit_models(tokenized, CELL_LDA_SETTINGS, key="dataset_id")
    topic_rows = topics.explode_topics(
        topics.summarize_models(models, "dataset_id"), "dataset_id", "n_docs"
    )
    return topic_rows.select("dataset_id", "topic_id", "n_docs", "terms", "label")


def adaptive_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five labelled topics per cell of the adaptive grid, which is finer in dense areas."""
    tables = Tables(spark, data_dir)
    settings = topics.TopicSettings(CELL_LDA_SETTINGS, tables.tokenizer())
    documents = tables.read_texts("geo_documents")
    cells = topics.adaptive_topics(
        documents, build_map_grid(100), settings, parts=100, max_depth=10
    )
    topic_rows = topics.explode_topics(cells, "depth", "cell_id", *BOUNDS, "n_docs")
    return topic_rows.select(
        "depth", "cell_id", "topic_id", *BOUNDS, "n_docs", "terms", "label"
    )


def topic_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which topics in each cell of size 25 recur in two refits with different seeds."""
    return topics.topic_stability(
        read_cell_terms(Tables(spark, data_dir), 25), CELL_LDA_SETTINGS, n_refits=2
    )


def topic_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track weekly topics per cell of size 25, reporting new topics and how long others persist."""
    tokenized = read_cell_terms(Tables(spark, data_dir), 25)
    return themes.topic_evolution(tokenized, CELL_LDA_SETTINGS, min_shared=3)


def cluster_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its dominant topic, using one model per cell of size 25."""
    clusters = topics.cluster_documents(
        read_cell_terms(Tables(spark, data_dir), 25), CELL_LDA_SETTINGS
    )
    return clusters.select("doc_id", "cell_id", "topic_id", "share")


def categorize_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each fetched web page's URL to one of twenty categories learned from the page texts."""
    tables = Tables(spark, data_dir)
    settings = topics.TopicSettings(CORPUS_LDA_SETTINGS, tables.tokenizer())
    output = f"{make_scratch_folder(spark, 'url-categories')}/categories"
    return categorize_pages(tables.read("http_responses"), settings, output)


def spread_url_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize URLs, propagating labels from co-visited URLs to those without page text."""
    tables = Tables(spark, data_dir)
    urls = categorize_all_urls(
        tables.read("geo_urls"),
        tables.read("http_responses"),
        topics.TopicSettings(CORPUS_LDA_SETTINGS, tables.tokenizer()),
        make_scratch_folder(spark, "url-categories"),
    )
    return urls.select(
        "url", "hops", "topic_id", "terms", "label", "n_votes", "vote_share"
    )


def cell_topic_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution over twenty global topics for each cell of size 12.5."""
    shares = topics.cell_topic_shares(
        read_cell_terms(Tables(spark, data_dir), 12.5), CORPUS_LDA_SETTINGS
    )
    return shares.select("cell_id", "topic_id", "n_docs", "terms", "share")


def choose_topic_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 2, 3, 5 or 10 topics for each cell of size 25, based on held-out perplexity."""
    tokenized = read_cell_terms(Tables(spark, data_dir), 25)
    return topic_count.choose_topic_count(
        tokenized, _CANDIDATE_TOPIC_COUNTS, CELL_LDA_SETTINGS
    )


def describe_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-weighted terms of each saved topic."""
    models = Tables(spark, data_dir).read("saved_models")
    return saved_models.describe_topics(models, described_topics(), "model_id")


def label_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each saved topic a one-word label not used by an earlier topic in the same model."""
    models = Tables(spark, data_dir).read("saved_models")
    return saved_models.label_topics(models, described_topics(), "model_id")


def infer_topic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each current document's topic distribution using the saved models."""
    return saved_models.infer_topic_mix(
        *_read_models_and_documents(Tables(spark, data_dir))
    )


def refit_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the saved models on the current documents, and compare the old and new topics."""
    tables = Tables(spark, data_dir)
    old_models = tables.read_texts("saved_models")
    documents = tables.read_texts("geo_documents")
    settings = topics.TopicSettings(CELL_LDA_SETTINGS, tables.tokenizer())
    new_models = refit_model_store(
        old_models, documents, settings, f"{make_scratch_folder(spark, 'models')}/store"
    )
    metadata_exprs = (
        "n_docs > 0 AS refitted",
        "n_docs",
        "ifnull(array_size(vocabulary), 0) vocabulary_size",
    )
    return compare_topics(new_models, old_models, *metadata_exprs).withColumn(
        "terms", F.array_join("terms", " ")
    )


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each saved topic by term co-occurrence in the documents within its model's bounds."""
    return saved_models.compute_topic_coherence(
        *_read_models_and_documents(Tables(spark, data_dir))
    )


def theme_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group topics that recur across a dataset's saved models into named themes."""
    return themes.build_theme_catalog(
        Tables(spark, data_dir).read_texts("saved_models")
    )
