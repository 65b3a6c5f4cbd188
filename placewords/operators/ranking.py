"""Per-group rankings and running totals that avoid processing a whole group in one task.

Spark handles small top-k queries itself: a constant rank limit lets each task keep only its local
top rows before the shuffle. Larger sorts are split into buckets instead. Each bucket is sorted
independently and then offset by the totals of the preceding buckets.

Sort orders are SQL strings such as `"term_count DESC, term"`. Strings compare in code point order.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewords.session import get_parallelism
from placewords.storage import materialize

# By default, Spark only applies a window group limit before the shuffle up to this value of k.
_MAX_SMALL_K = 1000
_TYPICAL_K = 100

_FRAME_THROUGH_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _over_clause(group: Sequence[str], order_by: str = "", frame: str = "") -> str:
    partition = f"PARTITION BY {', '.join(group)}" if group else ""
    return f"OVER ({partition} {f'ORDER BY {order_by}' if order_by else ''} {frame})"


def top_k(
    df: DataFrame, group: Sequence[str], order_by: str, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `rank_col`."""

    def rank_and_limit(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
        ranked = candidates.selectExpr(
            "*", f"row_number() {_over_clause(keys, order_by)} AS {rank_col}"
        )
        return ranked.where(f"{rank_col} <= {k}")

    if k > _MAX_SMALL_K:
        salted = df.selectExpr(
            "*", f"pmod(hash(*), {get_parallelism(df.sparkSession)}) AS _salt"
        )
        df = rank_and_limit(salted, [*group, "_salt"]).drop(rank_col, "_salt")
    return rank_and_limit(df, group)


def get_latest_records(
    df: DataFrame, key: Sequence[str], *order_cols: str
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the greatest values in `order_cols`."""
    order_by = ", ".join(f"{column} DESC" for column in order_cols)
    return top_k(df, key, order_by, 1, "_recency").drop("_recency")


def get_max_k(df: DataFrame) -> int:
    """Return the maximum of column `k`, an upper bound on the per-group limits."""
    return df.agg(F.max("k")).first()[0] or 0


def top_k_with_group_limits(
    df: DataFrame,
    max_k: int,
    top_k_fn: Callable[[DataFrame, int], DataFrame],
    rank_col: str,
) -> DataFrame:
    """Return each group's top rows, limited by its value in column `k` (at most `max_k`).

    `top_k_fn(df, limit)` ranks the top rows in `rank_col`. Groups with a large `k` are ranked
    separately so they do not prevent limit pushdown for the other groups.
    """
    if max_k <= _TYPICAL_K:
        return top_k_fn(df, max_k).where(f"{rank_col} <= k")
    # Materialize first, or Spark would push down both filters and compute the input twice.
    df = materialize(df)
    small_k_df = df.where(f"k <= {_TYPICAL_K}")
    large_k_df = df.where(f"k > {_TYPICAL_K}")
    return (
        top_k_fn(small_k_df, _TYPICAL_K)
        .unionByName(top_k_fn(large_k_df, max_k))
        .where(f"{rank_col} <= k")
    )


def top_k_by_score(
    df: DataFrame,
    group: Sequence[str],
    score: str,
    tie_breaker: str,
    k: int,
    tolerance: float,
    rank_col: str = "rank",
) -> DataFrame:
    """Like `top_k` by descending score, but order scores within `tolerance` by `tie_breaker`.

    This keeps floating-point error from determining the order of mathematically equal scores.
    """
    # A score tied with the k-th falls in the same band of width `tolerance` or in the next one.
    band_window = _over_clause(group, f"rint({score} / {tolerance}D) DESC")
    candidates = df.selectExpr("*", f"dense_rank() {band_window} AS _band").where(
        f"_band <= {k + 1}"
    )
    order_by = f"{score} DESC, {tie_breaker}"
    gap = f"lag({score}) {_over_clause(group, order_by)} - {score}"
    tiers = candidates.selectExpr(
        "*", f"if({gap} > {tolerance}D, 1, 0) AS _drop"
    ).selectExpr(
        "*",
        f"sum(_drop) {_over_clause(group, order_by, _FRAME_THROUGH_CURRENT_ROW)} AS _tier",
    )
    return top_k(tiers, group, f"_tier, {tie_breaker}", k, rank_col).drop(
        "_band", "_drop", "_tier"
    )


def partition_by_range(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Range-partition about evenly and materialize, adding the ordered partition id as `part`."""
    return materialize(
        df.repartitionByRange(*order_cols).withColumn("part", F.spark_partition_id())
    )


def limit_per_group(
    df: DataFrame,
    group: Sequence[str],
    bucket_cols: Sequence[str],
    order_by: str,
    limit: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 0-based `position` and `group_size`.

    Rows are ordered by `bucket_cols` ascending and then by `order_by`. `limit` may be arbitrarily
    large and may refer to `group_size`. Buckets that start past the limit are never sorted.
    `df` is read twice, so it should be materialized unless it comes directly from a shuffle.
    """
    keys = [*group, *bucket_cols]
    bucket_offsets = (
        df.groupBy(keys)
        .count()
        .selectExpr(
            *keys,
            f"sum(count) {_over_clause(group, ', '.join(bucket_cols), _FRAME_THROUGH_CURRENT_ROW)} - count AS _start",
            f"sum(count) {_over_clause(group)} AS group_size",
        )
        .where(f"_start < {limit}")
    )
    return (
        df.join(bucket_offsets, keys)
        .selectExpr(
            "*", f"_start + row_number() {_over_clause(keys, order_by)} - 1 AS position"
        )
        .where(f"position < {limit}")
        .drop("_start")
    )


def _running_aggregate(
    df: DataFrame,
    group: Sequence[str],
    bucket_col: str,
    order_by: str,
    measures: Mapping[str, str],
    agg_func: str,
    merge_template: str,
) -> DataFrame:
    keys = [*group, bucket_col]
    bucket_totals = df.groupBy(keys).agg(
        *(F.expr(f"{agg_func}({expr}) AS _{name}") for name, expr in measures.items())
    )
    preceding_window = _over_clause(group, bucket_col, _FRAME_BEFORE_CURRENT_ROW)
    preceding_totals = bucket_totals.selectExpr(
        *keys,
        *(f"{agg_func}(_{name}) {preceding_window} AS _{name}" for name in measures),
    )
    bucket_window = _over_clause(keys, order_by, _FRAME_THROUGH_CURRENT_ROW)
    results = {
        name: F.expr(
            merge_template.format(
                carried=f"_{name}", inside=f"{agg_func}({expr}) {bucket_window}"
            )
        )
        for name, expr in measures.items()
    }
    return (
        df.join(preceding_totals, keys)
        .withColumns(results)
        .drop(*(f"_{name}" for name in measures))
    )


def running_sum(
    df: DataFrame,
    group: Sequence[str],
    bucket_col: str,
    order_by: str,
    measures: Mapping[str, str],
) -> DataFrame:
    """Add cumulative sums of `measures` (column name to expression), including the current row.

    `bucket_col` must be non-null and non-decreasing when rows are sorted by `order_by`.
    """
    return _running_aggregate(
        df,
        group,
        bucket_col,
        order_by,
        measures,
        "sum",
        "ifnull({carried}, 0) + {inside}",
    )


def running_max(
    df: DataFrame,
    group: Sequence[str],
    bucket_col: str,
    order_by: str,
    measures: Mapping[str, str],
) -> DataFrame:
    """Like `running_sum`, but compute the cumulative maximum, ignoring nulls."""
    return _running_aggregate(
        df,
        group,
        bucket_col,
        order_by,
        measures,
        "max",
        "greatest({carried}, {inside})",
    )


def compute_quantile_splits(
    df: DataFrame, exprs: Sequence[str], n_buckets: int
) -> list[list[float]]:
    """Return sorted split points that divide each expression into roughly equal-sized buckets."""
    probabilities = ", ".join(f"{i / n_buckets}D" for i in range(1, max(n_buckets, 2)))
    accuracy = max(1000, 10 * n_buckets)
    quantiles = df.selectExpr(
        *(
            f"percentile_approx(double({expr}), array({probabilities}), {accuracy})"
            for expr in exprs
        )
    ).first()
    return [sorted(set(splits or [])) for splits in quantiles]


def with_bucket(
    df: DataFrame, expr: str, splits: Sequence[float], output_col: str
) -> DataFrame:
    """Add the bucket index as `output_col`: the number of `splits` less than or equal to `expr`."""
    if not splits:
        return df.selectExpr("*", f"0 AS {output_col}")
    boundaries = [-math.inf, *splits, math.inf]
    # Adding zero normalizes -0.0 to 0.0; the binary search would otherwise treat them as distinct.
    input_df = df.selectExpr("*", f"double({expr}) + 0D AS _value")
    bucketed = Bucketizer(
        splits=boundaries, inputCol="_value", outputCol="_bucket"
    ).transform(input_df)
    return bucketed.selectExpr(*df.columns, f"ifnull(int(_bucket), 0) AS {output_col}")
