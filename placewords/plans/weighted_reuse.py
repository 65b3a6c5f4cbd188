"""Fast, approximate topics for an area whose grid is not aligned with any stored grid."""

from pyspark.sql import DataFrame, SparkSession

from placewords.functions.grid import Grid
from placewords.operators.blending import WEIGHT_TOLERANCE, explode_to_grid
from placewords.operators.cells import assign_cells
from placewords.operators.ranking import top_k, top_k_by_score
from placewords.operators.topics import (
    TopicSettings,
    compute_cell_topics,
    explode_topics,
)
from placewords.plans.manifest import TrackedCorpus
from placewords.plans.topic_store import TopicStore
from placewords.storage import materialize, publish

_CANDIDATE_KEY = ["cell_id", "origin", "origin_cell_id", "topic_id"]


def run_weighted(
    documents: DataFrame, grid: Grid, store: TopicStore, output: str
) -> DataFrame:
    """Fit only the documents outside the latest overlapping run, and merge in that run's topics.

    Returns every candidate topic per cell with its `origin` (`old` or `new`), its `merged_weight`
    and, for the top `k`, its `final_rank`. Stored weights are scaled by the fraction of the stored
    cell that the new cell covers. Duplicate labels are resolved by keeping the highest weight.

    The top `k` topics are written to `output`, flagged as approximate. Nothing is added to the
    store, so approximation errors never compound.
    """
    stored_grid = store.newest_overlapping(grid.area)
    if stored_grid is not None:
        documents = documents.where(f"NOT {stored_grid.covered.holds_point}")
    source_cells = compute_cell_topics(
        assign_cells(documents, grid), store.settings
    ).selectExpr("*", "'new' AS origin", "cell_id AS origin_cell_id", "1D AS f")
    if stored_grid is not None:
        stored_cells = store.saved_cells(stored_grid).withColumnRenamed(
            "cell_id", "origin_cell_id"
        )
        regridded_cells = explode_to_grid(
            stored_cells, grid, "origin_cell_id", "n_docs", "topics"
        ).selectExpr("*", "'old' AS origin")
        source_cells = source_cells.unionByName(
            regridded_cells.select(source_cells.columns)
        )

    candidates = materialize(
        explode_topics(
            source_cells, "cell_id", "origin", "origin_cell_id", "n_docs", "f"
        )
        .selectExpr("*", "weight * f AS merged_weight")
        .drop("f")
    )
    labelled = candidates.where("label IS NOT NULL")
    deduplicated = top_k(
        labelled, ["cell_id", "label"], "merged_weight DESC, origin, origin_cell_id", 1
    )
    k = store.settings.model.k
    top_topics = top_k_by_score(
        deduplicated,
        ["cell_id"],
        "merged_weight",
        "label",
        k,
        WEIGHT_TOLERANCE,
        "final_rank",
    )
    merged = publish(
        top_topics.selectExpr(
            *_CANDIDATE_KEY,
            *grid.cell_shape,
            "final_rank",
            "label",
            "merged_weight",
            "true AS approximate",
        ),
        output,
    )
    return candidates.join(
        merged.select(*_CANDIDATE_KEY, "final_rank"), _CANDIDATE_KEY, "left"
    )


def compare_with_fresh(
    documents: DataFrame, grid: Grid, store: TopicStore, output: str
) -> DataFrame:
    """Return the `run_weighted` candidates along with the topics of a full fit (origin `fresh`).

    Each row includes its cell's `n_shared`, the number of fresh labels in the approximate top `k`,
    and `agreement`, that number as a fraction of the cell's fresh labels.
    """
    approximate_topics = run_weighted(documents, grid, store, output)
    fitted_cells = compute_cell_topics(assign_cells(documents, grid), store.settings)
    fresh_topics = explode_topics(
        fitted_cells, "cell_id", "'fresh' AS origin", "n_docs"
    )
    fresh_labels, top_labels = (
        f"collect_set(if({condition}, label, NULL)) OVER (PARTITION BY cell_id)"
        for condition in ("origin = 'fresh'", "final_rank IS NOT NULL")
    )
    topic_columns = [
        "cell_id",
        "origin",
        "topic_id",
        "n_docs",
        "terms",
        "label",
        "weight",
    ]
    return (
        approximate_topics.select(*topic_columns, "merged_weight", "final_rank")
        .unionByName(fresh_topics, allowMissingColumns=True)
        .selectExpr(
            "*", f"size(array_intersect({fresh_labels}, {top_labels})) AS n_shared"
        )
        .selectExpr("*", f"try_divide(n_shared, size({fresh_labels})) AS agreement")
    )


def run_weighted_on_files(
    spark: SparkSession,
    dataset: str,
    grid: Grid,
    settings: TopicSettings,
    output: str,
    store: str,
    multiline: bool = False,
) -> DataFrame:
    """Apply `run_weighted` to corpus files, writing `merged` and `quarantine` under `output`."""
    topic_store = TopicStore(spark, store, dataset, settings)
    corpus = TrackedCorpus(topic_store, dataset, f"{output}/quarantine", multiline)
    corpus.catch_up()
    documents = corpus.read(grid.covered).documents
    corpus.save()
    return run_weighted(documents, grid, topic_store, f"{output}/merged")
