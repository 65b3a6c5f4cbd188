"""Salted and broadcast joins for skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewords.session import get_parallelism

# Maximum row count for broadcasting a narrow table (a few numeric columns).
BROADCAST_ROWS = 500_000
# Row count above which a join key is salted.
ROWS_PER_SALT = 100_000

# Any key beyond this limit has less than a tenth of an average task's rows.
_HOT_KEYS_PER_TASK = 10
_SALTS_PER_TASK = 4
# Number of sampled rows that represent ROWS_PER_SALT rows of the full table.
_SAMPLED_ROWS_PER_SALT = 100


def _estimate_key_counts(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / ROWS_PER_SALT)
    sample = rows.select(*on).sample(fraction, seed=0)
    return sample.groupBy(*on).agg(F.expr(f"count(*) / {fraction}D AS count"))


def _get_hot_key_salt_counts(
    key_counts: DataFrame, on: Sequence[str], min_rows: int
) -> dict[int, int]:
    """Map the hash of each hot key to its number of salt buckets."""
    parallelism = get_parallelism(key_counts.sparkSession)
    top_keys = (
        key_counts.where(f"count > {min_rows}")
        .selectExpr(f"xxhash64({', '.join(on)})", "count")
        .orderBy(F.desc("count"))
        .limit(_HOT_KEYS_PER_TASK * parallelism)
        .collect()
    )
    # Buckets are hash-partitioned, so balancing needs a few per task. More only add replication.
    bucket_size = max(
        min_rows, sum(count for _, count in top_keys) / (_SALTS_PER_TASK * parallelism)
    )
    hot_keys = ((key, count) for key, count in top_keys if count > bucket_size)
    return {
        key: min(math.ceil(count / bucket_size), parallelism) for key, count in hot_keys
    }


def salted_join(
    crowded: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
    min_rows: int | None = None,
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of the skewed side, `crowded`.

    Rows with a hot key are salted by a hash of `spread_by`, and only the matching rows of `other`
    are replicated. Hot keys are detected by sampling unless `key_counts` provides a `count` per
    key. This affects only load balancing, never the result. `min_rows` overrides ROWS_PER_SALT for
    rows that are expensive to process.
    """
    if key_counts is None:
        key_counts = _estimate_key_counts(crowded, on)
    salt_counts = _get_hot_key_salt_counts(key_counts, on, min_rows or ROWS_PER_SALT)
    if not salt_counts:
        return crowded.join(other, list(on), how)
    entries = ", ".join(
        f"({key_hash}L, {n_salts})" for key_hash, n_salts in salt_counts.items()
    )
    salts = F.broadcast(
        crowded.sparkSession.sql(f"VALUES {entries} AS hot(key_hash, n_salts)")
    )

    def add_salt(rows: DataFrame, salt_expr: str) -> DataFrame:
        keyed = rows.withColumn("key_hash", F.xxhash64(*on)).join(
            salts, "key_hash", "left"
        )
        return keyed.selectExpr(*rows.columns, f"{salt_expr} AS salt")

    salted = add_salt(
        crowded, f"pmod(hash({', '.join(spread_by)}), coalesce(n_salts, 1))"
    )
    replicated = add_salt(other, "explode(sequence(0, coalesce(n_salts, 1) - 1))")
    return salted.join(replicated.hint("merge"), [*on, "salt"], how).drop("salt")


def fits_broadcast(n_rows: int) -> bool:
    """Return whether a narrow table of at most `n_rows` rows is small enough to broadcast."""
    return n_rows <= BROADCAST_ROWS


def lookup_join(
    crowded: DataFrame,
    lookup: DataFrame,
    lookup_rows: int,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a narrow table of at most `lookup_rows` rows, broadcasting if small and salting if not."""
    if fits_broadcast(lookup_rows):
        return crowded.join(F.broadcast(lookup), list(on), how)
    # Force a sort-merge join: Spark's size estimate ignores exploded rows, so it might broadcast.
    return salted_join(crowded, lookup.hint("merge"), on, spread_by, how)
