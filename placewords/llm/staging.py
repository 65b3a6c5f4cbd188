"""Checkpoint intermediate tables in multi-pass jobs."""

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from placewords.storage import materialize, with_shuffle_cleanup


def checkpoint_stage(df: DataFrame, rows_per_task: int = 10_000) -> DataFrame:
    """Checkpoint a DataFrame to shared storage and clean up its upstream shuffle files.

    This bounds a job's disk usage by its largest pass rather than the sum of all passes. Small
    partitions are coalesced on read to about `rows_per_task` rows each.
    """
    observation = Observation()
    checkpointed = materialize(
        with_shuffle_cleanup(df.observe(observation, F.count("*").alias("rows")))
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return checkpointed.coalesce(
        max(parallelism, math.ceil(observation.get["rows"] / rows_per_task))
    )
