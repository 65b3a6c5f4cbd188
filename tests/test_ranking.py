"""Tests for ranking and running aggregates against plain Python references."""

import random
from itertools import accumulate

from placewords.operators import ranking
from tests.helpers import collect_sorted_rows


def test_scores_within_tolerance_tie_across_rounding_boundary(spark):
    rows = [
        (1, "z", 0.9),
        (1, "y", 0.5 + 5.1e-13),
        (1, "a", 0.5 + 4.9e-13),
        (1, "b", 0.5 - 1e-11),
    ]
    rows += [(2, name, 0.0) for name in "dcba"]
    df = spark.createDataFrame(rows, "g int, name string, score double")
    top = ranking.top_k_by_score(df, ["g"], "score", "name", k=2, tolerance=1e-12)
    assert collect_sorted_rows(top, "g", "rank", "name") == [
        (1, 1, "z"),
        (1, 2, "a"),
        (2, 1, "a"),
        (2, 2, "b"),
    ]


def test_top_k_is_exact_for_large_k(spark):
    df = spark.range(12_000).selectExpr("id div 11990 AS g", "id")
    top = ranking.top_k(df, ["g"], "id", k=1200)
    expected = [(0, n, n + 1) for n in range(1200)] + [
        (1, 11990 + n, n + 1) for n in range(10)
    ]
    assert collect_sorted_rows(top) == expected


def test_limit_per_group_numbers_rows_across_buckets(spark):
    rng = random.Random(3)
    groups = {
        g: sorted(rng.sample(range(1000), size)) for g, size in enumerate((1, 40, 400))
    }
    rows = [(g, value // 50, value) for g, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "g int, bucket int, value int")
    limited = ranking.limit_per_group(df, ["g"], ["bucket"], "value", "group_size / 4")
    assert collect_sorted_rows(limited, "g", "position", "value") == [
        (g, position, value)
        for g, values in groups.items()
        for position, value in enumerate(values)
        if position < len(values) / 4
    ]


def test_running_aggregates_carry_across_bucket_boundaries(spark):
    rng = random.Random(4)
    amounts = [rng.randint(-50, 50) for _ in range(200)]
    df = spark.createDataFrame(list(enumerate(amounts)), "place int, amount long")
    (splits,) = ranking.compute_quantile_splits(df, ["place"], 7)
    df = ranking.with_bucket(df, "place", splits, "bucket")
    df = ranking.running_sum(df, [], "bucket", "place", {"total": "amount"})
    df = ranking.running_max(df, [], "bucket", "place", {"peak": "amount"})
    _, buckets, totals, maxima = zip(
        *collect_sorted_rows(df, "place", "bucket", "total", "peak")
    )
    assert set(buckets) == set(range(7))
    assert totals == tuple(accumulate(amounts))
    assert maxima == tuple(accumulate(amounts, max))
