"""Tests for label propagation between URLs on synthetic visits."""

import random
from collections import Counter, defaultdict
from itertools import count, product
from unittest.mock import patch

from placewords.operators import spreading
from placewords.operators.spreading import propagate_labels
from tests.helpers import as_if_large, get_query_plan, collect_sorted_rows


def propagate_labels_reference(
    visits: list[tuple], seed_labels: dict[str, int]
) -> dict[str, tuple]:
    """Return (hops, topic, vote count, vote share) per URL by enumerating all pairs each round."""
    urls_by_record = defaultdict(set)
    labelled = {url: (0, topic, None, None) for url, topic in seed_labels.items()}
    for record_id, url in visits:
        urls_by_record[record_id].add(url)
    for hops in count(1):
        votes = defaultdict(Counter)
        for urls in urls_by_record.values():
            for source_url, url in product(
                urls & labelled.keys(), urls - labelled.keys()
            ):
                votes[url][labelled[source_url][1]] += 1
        if not votes:
            return {url: (None,) * 4 for _, url in visits} | labelled
        for url, topic_votes in votes.items():
            top_topic = max(sorted(topic_votes), key=topic_votes.get)
            labelled[url] = (
                hops,
                top_topic,
                topic_votes.total(),
                topic_votes[top_topic] / topic_votes.total(),
            )


def test_label_propagation_matches_pairwise_reference(spark):
    rng = random.Random(0)
    visits = [(rng.randrange(90), f"u{rng.randrange(120)}") for _ in range(300)]
    visits += [(record_id, "portal") for record_id in range(0, 450, 3)] + [
        (-1, "alone")
    ] * 2
    seed_labels = {"unvisited": 3} | {f"u{i}": i % 3 for i in range(9)}
    with as_if_large(spark):
        propagated = propagate_labels(
            spark.createDataFrame(visits, "record_id long, url string"),
            spark.createDataFrame(
                list(seed_labels.items()), "url string, topic_id int"
            ),
        )
        rows = collect_sorted_rows(propagated)
    assert rows == sorted(
        (url, *outcome)
        for url, outcome in propagate_labels_reference(visits, seed_labels).items()
    )
    assert {row[1] for row in rows} >= {None, 0, 1, 2, 3}


def test_label_propagation_avoids_broadcast_joins(spark, capsys):
    visits = [(0, "page"), (0, "image"), (1, "image"), (1, "video")]
    with patch.object(
        spreading, "materialize", wraps=spreading.materialize
    ) as materialize_spy:
        propagated = propagate_labels(
            spark.createDataFrame(visits, "record_id long, url string"),
            spark.createDataFrame([("page", 7)], "url string, topic_id int"),
        )
    plans = "".join(
        get_query_plan(call.args[0], capsys) for call in materialize_spy.call_args_list
    )
    assert "Join" in plans and "BroadcastExchange" not in plans
    actual = collect_sorted_rows(propagated, "hops", "url", "topic_id")
    assert actual == [(0, "page", 7), (1, "image", 7), (2, "video", 7)]
