"""Comparisons of term usage across cells and weeks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewords.functions.dates import utc_week_start
from placewords.functions.grid import Grid
from placewords.functions.text import Tokenizer
from placewords.operators.cells import assign_cells
from placewords.operators.joins import lookup_join
from placewords.operators.ranking import top_k, top_k_by_score
from placewords.operators.terms import sum_terms_per_group
from placewords.storage import materialize

_SCORE_TOLERANCE = 1e-9


def rank_terms_by_tfidf(counts: DataFrame, k: int) -> DataFrame:
    """Return each cell's top `k` terms by TF-IDF, treating each cell as a document.

    Adds `n_cells` (the number of cells containing the term), `score` and `term_rank`.
    """
    counts = materialize(counts)
    cell_frequencies = counts.groupBy("term").agg(F.count("*").alias("n_cells"))
    scored = (
        counts.join(cell_frequencies, "term")
        .withColumn("all_cells", counts.agg(F.count_distinct("cell_id")).scalar())
        .withColumn("score", F.expr("term_count * ln((all_cells + 1) / (n_cells + 1))"))
        .drop("all_cells")
    )
    # Prune ties first: most terms can share one score, and only the first k of them can qualify.
    candidates = top_k(scored, ["cell_id", "score"], "term", k).drop("rank")
    return top_k_by_score(
        candidates, ["cell_id"], "score", "term", k, _SCORE_TOLERANCE, "term_rank"
    )


def find_term_hotspots(counts: DataFrame, min_count: int) -> DataFrame:
    """Return the cell with the highest count for each term with at least `min_count` occurrences.

    `lift` is the term's relative frequency in that cell divided by that across the whole map.
    """
    counts = materialize(counts)
    cell_totals = materialize(sum_terms_per_group(counts))
    hotspots = (
        counts.groupBy("term")
        .agg(
            F.expr("sum(term_count) AS total_count"),
            F.expr("count(*) AS n_cells"),
            F.expr("max_by(cell_id, (term_count, -cell_id)) AS cell_id"),
            F.expr("max(term_count) AS peak_count"),
        )
        .where(f"total_count >= {min_count}")
    )
    return (
        lookup_join(
            hotspots, cell_totals, cell_totals.count(), ["cell_id"], spread_by=["term"]
        )
        .withColumn("map_terms", cell_totals.agg(F.sum("cell_terms")).scalar())
        .selectExpr(
            *hotspots.columns,
            "peak_count / cell_terms / (total_count / map_terms) AS lift",
        )
    )


def find_rising_terms(
    documents: DataFrame, grid: Grid, tokenizer: Tokenizer, k: int
) -> DataFrame:
    """Return the top `k` terms per cell and UTC week by week-over-week gain in document count.

    The week of the earliest `seen_at` has no baseline and is excluded.
    """
    weekly_doc_counts = (
        assign_cells(documents.where("seen_at IS NOT NULL"), grid)
        .withColumn("week_start", F.expr(utc_week_start("seen_at")))
        .withColumn("term", F.expr(f"explode(array_distinct({tokenizer.terms()}))"))
        .groupBy("cell_id", "term", "week_start")
        .agg(F.count("*").alias("n_docs"))
    )
    previous_docs_expr = """sum(n_docs) OVER (
        PARTITION BY cell_id, term ORDER BY unix_date(week_start)
        RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING)"""
    first_week = documents.selectExpr(utc_week_start("min(seen_at)")).scalar()
    gains = (
        weekly_doc_counts.selectExpr(
            "*", f"ifnull({previous_docs_expr}, 0) AS previous_docs"
        )
        .selectExpr("*", "n_docs - previous_docs AS gain")
        .where("gain > 0")
        .where(F.col("week_start") > first_week)
    )
    return top_k(gains, ["cell_id", "week_start"], "gain DESC, term", k, "term_rank")
