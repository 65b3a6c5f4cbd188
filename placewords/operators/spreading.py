"""Label propagation: categorize URLs that have no text using the URLs requested with them."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewords.operators.joins import salted_join
from placewords.storage import materialize, materialize_with_count, drop_size_estimate


def _with_neighbour_votes(record_urls: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the unlabelled rows with their record's vote counts by topic (`ballots`), if any."""
    # Labels and votes scale with the visits. Use sort-merge joins, since a broadcast would collect
    # them on the driver.
    joined = materialize(
        salted_join(record_urls, labels.hint("merge"), ["url"], ["record_id"], "left")
    )
    record_votes = (
        joined.where("topic_id IS NOT NULL")
        .groupBy("record_id", "topic_id")
        .agg(F.count("*").alias("votes"))
        .groupBy("record_id")
        .agg(F.expr("collect_list(struct(topic_id, votes)) AS ballots"))
    )
    unlabelled = joined.where("topic_id IS NULL").drop("topic_id")
    return salted_join(
        unlabelled, record_votes.hint("merge"), ["record_id"], ["url"], "left"
    )


def _select_plurality_topics(unlabelled: DataFrame) -> DataFrame:
    return (
        unlabelled.selectExpr("url", "inline(ballots)")
        .groupBy("url", "topic_id")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("url")
        .agg(
            F.expr("min_by(topic_id, struct(-votes, topic_id)) AS topic_id"),
            F.expr("sum(votes) AS n_votes"),
            F.expr("max(votes) / sum(votes) AS vote_share"),
        )
    )


def propagate_labels(visits: DataFrame, seed_labels: DataFrame) -> DataFrame:
    """Return `url, hops, topic_id, n_votes, vote_share` for each URL in `visits` or `seed_labels`.

    Seed URLs keep their `topic_id`, at 0 hops. In each iteration, every unlabelled URL receives a
    topic vote from every labelled URL in the same record. The topic with the most votes wins, with
    ties broken by lowest `topic_id`. A URL counts once per `record_id`, and unreachable URLs have
    nulls in all other columns.

    Votes are aggregated per record to avoid generating URL pairs. A record votes only once, since
    all its URLs are labelled afterwards, so each iteration processes fewer rows than the last.
    """
    record_urls = materialize(visits.select("record_id", "url").distinct())
    frontier = seed_labels.select("url", "topic_id")
    results = [frontier.selectExpr("url", "0 AS hops", "topic_id")]
    for hops in count(1):
        unlabelled = drop_size_estimate(
            materialize(_with_neighbour_votes(record_urls, frontier))
        )
        new_labels, n_new_labels = materialize_with_count(
            _select_plurality_topics(unlabelled)
        )
        if not n_new_labels:
            results += [new_labels, unlabelled.select("url").distinct()]
            return reduce(lambda acc, df: acc.unionByName(df, True), results)
        results.append(new_labels.withColumn("hops", F.lit(hops)))
        record_urls = unlabelled.where("ballots IS NULL").drop("ballots")
        frontier = new_labels.select("url", "topic_id")
