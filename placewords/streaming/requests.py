"""Determine how much of each incoming request can be served from the last fully computed area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewords.functions.rectangles import (
    BOUNDS,
    BOUNDS_SCHEMA,
    OVERLAP_CONDITION,
    overlap_fraction,
)
from placewords.operators.joins import salted_join
from placewords.operators.ranking import get_latest_records, running_max
from placewords.operators.requests import ANALYSIS_KEY, filter_valid
from placewords.storage import materialize
from placewords.streaming.job import StreamingJob

_ARRIVAL_ORDER = ("requested_at", "request_id")
# Structs compare field by field, so the maximum is the latest area.
_TIMESTAMPED_AREA_EXPR = f"struct({', '.join(_ARRIVAL_ORDER + BOUNDS)})"
_ACTION_EXPR = f"""CASE
    WHEN is_fresh THEN 'fresh'
    WHEN stored IS NULL THEN 'cold'
    WHEN {" AND ".join(f"{name} = old_{name}" for name in BOUNDS)} THEN 'hit'
    WHEN {OVERLAP_CONDITION} THEN 'partial'
    ELSE 'miss'
END"""


def _decide_reuse_actions(requests: DataFrame, cached_areas: DataFrame) -> DataFrame:
    """Return `request_id, action, stored_request_id, common_share` for a batch of valid requests.

    Each request is compared with the latest preceding fresh request in the batch, falling back to
    the cached area. `part` identifies the range partitions, which are processed in parallel.
    """
    max_exprs = {"in_batch": f"if(is_fresh, {_TIMESTAMPED_AREA_EXPR}, NULL)"}
    previous_areas = cached_areas.selectExpr(
        *ANALYSIS_KEY, f"{_TIMESTAMPED_AREA_EXPR} AS before_batch"
    )
    with_latest = running_max(
        requests, ANALYSIS_KEY, "part", ", ".join(_ARRIVAL_ORDER), max_exprs
    )
    key_counts = requests.groupBy(*ANALYSIS_KEY).count()
    return (
        salted_join(
            with_latest,
            previous_areas,
            ANALYSIS_KEY,
            ["request_id"],
            "left",
            key_counts,
        )
        .withColumn(
            "stored", F.expr("if(is_fresh, NULL, coalesce(in_batch, before_batch))")
        )
        .selectExpr("*", *(f"stored.{name} AS old_{name}" for name in BOUNDS))
        .selectExpr(
            "request_id",
            f"{_ACTION_EXPR} AS action",
            "stored.request_id AS stored_request_id",
            f"""CASE WHEN {OVERLAP_CONDITION} THEN {overlap_fraction(BOUNDS)} WHEN stored IS NOT NULL THEN 0 END
                AS common_share""",
        )
    )


class RequestReuse(StreamingJob):
    """Appends a row to `decisions` for each valid request. Requests must arrive in time order.

    `remembered` caches one area per dataset and `k`, from the latest request with reuse disabled.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.decisions = self.table(
            "decisions",
            "request_id bigint, action string, stored_request_id bigint, common_share double",
        )
        self.remembered = self.keyed_table(
            "remembered",
            f"dataset_id bigint, k int, requested_at timestamp, request_id bigint, {BOUNDS_SCHEMA}",
            ANALYSIS_KEY,
        )

    def transform(self, requests: DataFrame) -> DataFrame:
        return filter_valid(requests).selectExpr(
            "*", "ifnull(recomputation, 0) = 0 AS is_fresh"
        )

    def save(self, batch: DataFrame, batch_id: int) -> None:
        partitioned = batch.repartitionByRange(*ANALYSIS_KEY, *_ARRIVAL_ORDER)
        requests = materialize(partitioned.withColumn("part", F.spark_partition_id()))
        cached_areas = self.remembered.read(before=batch_id)
        self.decisions.append(_decide_reuse_actions(requests, cached_areas), batch_id)
        latest_fresh = get_latest_records(
            requests.where("is_fresh"), ANALYSIS_KEY, *_ARRIVAL_ORDER
        )
        self.remembered.merge(latest_fresh, number=batch_id)
