"""Summary statistics for repeated timing runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewords.functions.numbers import all_finite


def summarize_timings(timings: DataFrame) -> DataFrame:
    """Compute chart points and error bars in log minutes per `sweep_id` and `setting`.

    Each point is the log of the mean, and its error bars span the fastest and slowest runs.
    Non-positive durations are included in the aggregates, but their logarithm is null.
    """
    return (
        timings.where(f"setting IS NOT NULL AND {all_finite('elapsed_s')}")
        .groupBy("sweep_id", "setting")
        .agg(
            F.expr("count(*) AS n_runs"),
            F.expr("avg(elapsed_s) AS mean_s"),
            F.expr("min(elapsed_s) AS min_s"),
            F.expr("max(elapsed_s) AS max_s"),
        )
        .selectExpr(
            "*",
            *(f"ln({stat}_s / 60) AS log_{stat}" for stat in ("mean", "min", "max")),
        )
        .selectExpr(
            "*",
            "abs(log_mean - log_min) AS low_delta",
            "abs(log_max - log_mean) AS high_delta",
        )
    )
