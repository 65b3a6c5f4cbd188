"""Backfill a streaming job by replaying historical data in arrival order."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from placewords.operators.ranking import compute_quantile_splits, with_bucket
from placewords.storage import exists, make_folder, move, make_scratch_folder
from placewords.streaming.job import StreamingJob, read_feed

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class BackfillSource(NamedTuple):
    """Historical rows and the non-null timestamp or numeric column that defines arrival order."""

    rows: DataFrame
    arrival: str


def _create_stream_session(spark: SparkSession) -> SparkSession:
    """Create an isolated session so that streaming config does not leak into the caller's."""
    session = spark.newSession()
    # State partitions are never coalesced, so Spark's default of 200 suits only some clusters.
    n_partitions = (
        spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    session.conf.set(_SHUFFLE_PARTITIONS_KEY, n_partitions)
    # No job emits rows when the watermark advances, and the next batch evicts old state anyway.
    session.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    return session


def backfill(job: StreamingJob, *sources: BackfillSource, n_batches: int = 4) -> None:
    """Replay one source per input through a new job, in batches of roughly equal size.

    All sources share the same split points. For each batch, the job resumes from its checkpoint
    and stops once caught up, as under a scheduler. Rows with equal arrival values share a batch.
    """
    spark = job.spark
    first_source = sources[0]
    (splits,) = compute_quantile_splits(
        first_source.rows, [first_source.arrival], n_batches
    )
    session = _create_stream_session(spark)
    scratch_dirs = []
    streams = []
    for df, arrival_col in sources:
        scratch_dir = make_scratch_folder(spark, "backfill")
        bucketed = with_bucket(df, arrival_col, splits, "delivery")
        bucketed.write.parquet(f"{scratch_dir}/waiting", partitionBy="delivery")
        make_folder(spark, f"{scratch_dir}/inbox")
        scratch_dirs.append(scratch_dir)
        streams.append(read_feed(session, f"{scratch_dir}/inbox", df.schema.toDDL()))

    for batch_index in range(len(splits) + 1):
        for scratch_dir in scratch_dirs:
            if exists(
                spark, staged_path := f"{scratch_dir}/waiting/delivery={batch_index}"
            ):
                move(spark, staged_path, f"{scratch_dir}/inbox/{batch_index}")
        job.start(*streams).awaitTermination()
