"""Build the host-level link graph and compute personalised PageRank over it."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewords.llm.staging import checkpoint_stage
from placewords.operators.joins import salted_join
from placewords.session import get_parallelism
from placewords.storage import drop_size_estimate

# Split adjacency lists into parts of about this many links to avoid skew from high-degree hosts.
LINKS_PER_PART = 1000

_ADJACENCY_KEY = ["source", "part"]
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Match comments and scripts so links inside them are skipped. Only anchor tags capture a host.
_LINKED_HOST = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a\s(?:[^<>]*?\s)?href\s*+=[\s"']*+(?:https?:)?//([^/?#\s"'<>]++))"""
)


def extract_host(url: Column) -> Column:
    """Return the host (from the first `://` to `/`, `?` or `#`) with A-Z lowercased, or `""`."""
    host = F.regexp_extract(F.ifnull(url, F.lit("")), _HOST_AND_PATH, 1)
    return F.translate(host, _UPPER, _LOWER)


def extract_path(url: Column) -> Column:
    """Return the URL path without the query or fragment, or `""` if there is no `://`."""
    return F.regexp_extract(F.ifnull(url, F.lit("")), _HOST_AND_PATH, 2)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return distinct `source, target` host edges from pages (`url, html`), without self-loops."""
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(_LINKED_HOST), 1))
    return (
        pages.select(
            extract_host(F.col("url")).alias("source"),
            F.explode(targets).alias("target"),
        )
        .withColumn("target", F.translate("target", _UPPER, _LOWER))
        .where("source != '' AND target != '' AND source != target")
        .distinct()
    )


@contextmanager
def _cached_adjacency_lists(edges: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield out-degrees (`source, count, n_parts`) and adjacency lists (`source, part, targets`).

    The adjacency lists are cached partitioned and sorted, so iterations shuffle only the ranks.
    """
    n_parts_sql = f"ceil(count / {LINKS_PER_PART}) AS n_parts"
    degrees = checkpoint_stage(
        edges.groupBy("source").count().selectExpr("*", n_parts_sql)
    )
    checkpointed = checkpoint_stage(
        salted_join(edges, degrees, ["source"], ["target"], key_counts=degrees)
        .withColumn("part", F.expr("pmod(xxhash64(target), n_parts)"))
        .groupBy(_ADJACENCY_KEY)
        .agg(F.collect_list("target").alias("targets"))
    )
    adjacency = checkpointed.repartition(
        get_parallelism(edges.sparkSession), *_ADJACENCY_KEY
    ).sortWithinPartitions(_ADJACENCY_KEY)
    try:
        yield degrees, adjacency.persist()
    finally:
        adjacency.unpersist()


def personalised_pagerank(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Return `host, rank` for the hosts reached by random walks from `seeds`. Ranks sum to 1.

    `edges` must have distinct `source, target` rows and `seeds` distinct `host` rows. A walk
    follows a random link with probability `damping`. Otherwise, or at a dangling host (one with no
    outgoing links), it restarts at a random seed.

    Each seed starts with one visit, and iteration stops once the total visit count grows by less
    than `tolerance`. Walks are therefore followed equally far regardless of the number of seeds,
    and any graph takes at most `1 + log(tolerance / seeds) / log(damping)` iterations.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be from 0 to below 1, and tolerance must be positive"
        )
    seed_visits = checkpoint_stage(seeds.selectExpr("host", "1D AS visits"))
    visits = seed_visits
    total = float(seed_visits.count())
    with _cached_adjacency_lists(edges) as (degrees, adjacency):
        while total:
            source_contribs = visits.join(
                degrees, F.col("host") == F.col("source")
            ).selectExpr(
                "source",
                "explode(sequence(0, n_parts - 1)) AS part",
                f"visits * {damping}D / count AS share",
            )
            target_contribs = adjacency.join(
                source_contribs, _ADJACENCY_KEY
            ).selectExpr("explode(targets)", "share")
            next_visits = (
                seed_visits.union(target_contribs)
                .groupBy("host")
                .agg(F.sum("visits").alias("visits"))
            )
            visits = drop_size_estimate(checkpoint_stage(next_visits))
            prev_total, total = total, visits.agg(F.sum("visits")).first()[0]
            if total - prev_total < tolerance:
                break
    # Restarts begin identically distributed walks, so they only scale the visit counts.
    return visits.select("host", F.try_divide("visits", F.lit(total)).alias("rank"))
