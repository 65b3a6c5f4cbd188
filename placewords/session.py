"""SparkSession helpers. The library works with any session; the CLI uses `build_session`."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep per-cell sketches in memory; the default falls back to sorting at 128 grouping keys.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName("placewords")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SPARK_CONF, **(overrides or {})}).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for stages whose cost is not proportional to input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    row_type = StructType.fromDDL(schema).simpleString()
    return spark.sql(f"SELECT inline(cast(NULL AS array<{row_type}>)) LIMIT 0")
