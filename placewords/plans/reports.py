"""Small jobs that each write one table for downstream use, overwriting their previous output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewords.functions.grid import Grid
from placewords.functions.text import Tokenizer
from placewords.operators import crawl
from placewords.operators.cells import assign_cells, with_zoom_levels
from placewords.operators.refitting import refit_models
from placewords.operators.requests import (
    CELL_COUNT_FITS_BIGINT,
    measure_grids,
    with_verdict,
)
from placewords.operators.sampling import SAMPLE_PERCENTS, geotag, nested_samples
from placewords.operators.terms import term_counts, weighted_top_terms, with_terms
from placewords.operators.topics import CorpusModel, TopicSettings
from placewords.sources.geo_csv import write_corpus
from placewords.sources.tables import SCHEMAS
from placewords.storage import publish


def validate_and_quarantine_requests(requests: DataFrame, quarantine: str) -> DataFrame:
    """Add a `verdict` to each request, and grid dimensions to the valid ones.

    Requests that cannot be processed are quarantined with a `reason`: their verdict, or
    `too_many_cells` for a valid request whose cell count overflows a 64-bit integer.
    """
    validated = with_verdict(requests)
    rejected = validated.where("verdict <> 'ok'")
    requests_with_grids = measure_grids(validated).unionByName(
        rejected, allowMissingColumns=True
    )
    reason = "if(verdict = 'ok', 'too_many_cells', verdict) AS reason"
    quarantined = requests_with_grids.where(f"NOT ({CELL_COUNT_FITS_BIGINT})")
    publish(quarantined.selectExpr(*validated.columns, reason), quarantine)
    return requests_with_grids


def write_crawl_list(records: DataFrame, fetches: DataFrame, output: str) -> DataFrame:
    """Write the visited URLs that have no response in the fetch log, so a crawl can resume."""
    pending_urls = crawl.find_pending_urls(
        crawl.deduplicate_visits(records), crawl.get_latest_responses(fetches)
    )
    return publish(pending_urls, output)


def write_corpus_topics(
    documents: DataFrame, settings: TopicSettings, output: str
) -> DataFrame:
    """Fit one model on all documents, regardless of location, and write its labelled topics."""
    model = CorpusModel(with_terms(documents, settings.tokenizer), settings.model)
    return publish(model.topics(), output)


def refit_model_store(
    models: DataFrame, documents: DataFrame, settings: TopicSettings, output: str
) -> DataFrame:
    """Refit the saved models that have documents, write all models to a new store, and read it back.

    The output has an additional `n_docs` column, which is 0 for models that were not refitted.
    """
    publish(refit_models(models, documents, settings), output)
    schema = f"{SCHEMAS['saved_models']}, n_docs bigint"
    return models.sparkSession.read.schema(schema).parquet(output)


def write_zoom_levels(
    documents: DataFrame,
    grid: Grid,
    max_zoom: int,
    tokenizer: Tokenizer,
    k: int,
    output: str,
) -> DataFrame:
    """Write the top `k` terms per cell at each zoom level of a grid, partitioned by `zoom`.

    The texts are read once, at the finest level. Coarser levels roll up those counts.
    """
    base_counts = term_counts(assign_cells(documents, grid.zoomed(max_zoom)), tokenizer)
    counts = (
        with_zoom_levels(base_counts, grid, max_zoom)
        .groupBy("zoom", "cell_id", "term")
        .agg(F.sum("term_count").alias("term_count"))
    )
    return publish(weighted_top_terms(counts, k, ["zoom", "cell_id"]), output, "zoom")


def write_geotagged(
    texts: DataFrame, low: int, high: int, output: str, seed: int = 0
) -> DataFrame:
    """Assign random coordinates to texts, and write them as corpus CSV files and as Parquet.

    The CSV files go to `output`, and the table to `<output>.parquet`. Topic runs should read the
    table, which preserves multiline texts while remaining splittable.
    """
    geotagged = geotag(texts, low, high, seed).select("doc_id", "x", "y", "text")
    documents = publish(geotagged, f"{output.rstrip('/')}.parquet")
    write_corpus(documents, output, "document")
    return documents


def write_samples(documents: DataFrame, output: str, seed: int = 0) -> DataFrame:
    """Write each document once, partitioned by the smallest nested sample that contains it."""
    return publish(nested_samples(documents, seed=seed), output, "min_percent")


def read_sample(spark: SparkSession, path: str, percent: int) -> DataFrame:
    """Read one saved sample, using partition pruning to skip the other documents."""
    if percent not in SAMPLE_PERCENTS:
        raise ValueError(f"The samples hold {SAMPLE_PERCENTS} percent, not {percent}")
    return (
        spark.read.parquet(path).where(f"min_percent <= {percent}").drop("min_percent")
    )
