"""Shared storage utilities: scratch directories, checkpoints and staged output replacement."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Fingerprint of a row's source file, usable in any scan. It changes when the file is modified.
FILE_ID = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"

_WRITE_ARTIFACTS_GLOB = "{_SUCCESS,_temporary,part-*}"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONF_LOCK = threading.Lock()


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and directories matching a path or glob pattern, sorted by name."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches any file or directory."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of the files under a path or glob pattern, recursively."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return sum(fs.getContentSummary(status.getPath()).getLength() for status in matches)


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Recursively list matching files as `file_id, path, n_bytes` without opening them."""
    files = spark.read.format("binaryFile").load(pattern, recursiveFileLookup=True)
    return files.selectExpr(f"{FILE_ID} AS file_id", "path", "length AS n_bytes")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system."""
    fs, source_path = _get_fs_and_path(spark, source)
    if not fs.rename(source_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine falls back to a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="placewords-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    path = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_count(rows: DataFrame, weight: str = "1") -> tuple[DataFrame, int]:
    """Return the materialized DataFrame and the sum of `weight`, observed in the same pass."""
    observation = Observation()
    checkpointed = materialize(
        rows.observe(observation, F.expr(f"ifnull(sum({weight}), 0) AS total"))
    )
    return checkpointed, observation.get["total"]


def with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Return an equivalent DataFrame whose shuffle files are deleted as soon as an action ends."""
    conf = rows.sparkSession.conf
    with _CONF_LOCK:
        original_value = conf.get(_SHUFFLE_CLEANUP_KEY)
        conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        try:
            # Spark reads this config when the DataFrame is created, not when it is executed.
            return rows.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_KEY, original_value)


def drop_size_estimate(checkpointed: DataFrame) -> DataFrame:
    """Drop a checkpointed DataFrame's size estimate before reusing it in the next iteration.

    Checkpoints preserve the optimizer's estimate and joins multiply estimates, so the number of
    digits would double with each iteration until planning takes longer than execution.
    """
    spark = checkpointed.sparkSession
    jdf = checkpointed._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the directory to write to, staging the output if `path` already exists.

    Existing output stays in place until the write completes, and is then kept as
    `<path>.replaced-<id>`. Raises `FileExistsError` if `path` holds data other than Spark output.
    """
    path = path.rstrip("/")
    if not exists(spark, path):
        yield path
        return
    if not exists(spark, f"{path}/{_WRITE_ARTIFACTS_GLOB}") and size_in_bytes(
        spark, path
    ):
        raise FileExistsError(
            f"{path} is in use and does not look like an earlier output"
        )
    write_id = uuid.uuid4().hex[:12]
    yield f"{path}.staged-{write_id}"
    move(spark, path, f"{path}.replaced-{write_id}")
    move(spark, f"{path}.staged-{write_id}", path)


def publish(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a DataFrame as Parquet, replacing any existing output, and read it back."""
    spark = rows.sparkSession
    with replacing(spark, path) as output_dir:
        rows.write.parquet(output_dir, partitionBy=list(partition_by))
    quoted_columns = [f"`{name.replace('`', '``')}`" for name in rows.columns]
    return spark.read.schema(rows.schema).parquet(path).select(quoted_columns)
