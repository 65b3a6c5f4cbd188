"""Read raw text lines with source file metadata and quarantine malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewords.operators.joins import lookup_join
from placewords.sources.tables import LINES_SCHEMA, read_for_text_processing
from placewords.storage import FILE_ID, materialize, publish

QUARANTINE_SCHEMA = "file_name string, line_no bigint, reason string, line string"


class UnreadableLineError(ValueError):
    """Raised when the input contains a malformed line and no quarantine path is set."""


def is_table(path: str) -> bool:
    """Return whether the path refers to a Parquet table rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def with_file_position(source_df: DataFrame, line_expr: str) -> DataFrame:
    """Select `line_expr` as `line` from a file scan, with its file, `split` and `position`."""
    return source_df.selectExpr(
        f"{FILE_ID} AS file_id",
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS position",
        f"{line_expr} AS line",
    )


def scan_lines(spark: SparkSession, path: str, is_chosen: str = "true") -> DataFrame:
    """Scan raw lines from text files or a landing table, for parsing and `validate_lines`.

    Only files matching the metadata predicate `is_chosen` are opened.
    """
    if is_table(path):
        raw_lines = read_for_text_processing(spark, path, LINES_SCHEMA).where(is_chosen)
        return raw_lines.selectExpr("*", f"{FILE_ID} AS file_id")
    return with_file_position(
        spark.read.text(path, recursiveFileLookup=True).where(is_chosen), "value"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read `line_id, file_name, line_no, line` from text files, folders of them or a table."""
    lines = _materialize_with_line_numbers(scan_lines(spark, path))
    return lines.select("line_id", "file_name", "line_no", "line")


def _materialize_with_line_numbers(lines: DataFrame) -> DataFrame:
    """Materialize lines and, if they have split positions, number them from 1.

    `line_no` restarts in each file, while `line_id` runs across all files in name order.
    """
    lines = materialize(lines)
    if "split" not in lines.columns:
        return lines
    # Positions are consecutive within a split, so only one row per split needs to be sorted.
    split_offsets = materialize(
        lines.groupBy("file_name", "split")
        .agg(F.count("*").alias("n"), F.max("position").alias("last"))
        .selectExpr(
            "file_name",
            "split",
            "sum(n) OVER (ORDER BY file_name, split) - last AS id_shift",
            "sum(n) OVER (PARTITION BY file_name ORDER BY split) - last AS no_shift",
        )
    )
    return (
        lookup_join(
            lines,
            split_offsets,
            split_offsets.count(),
            ["file_name", "split"],
            ["position"],
        )
        .selectExpr(
            "position + id_shift AS line_id", "position + no_shift AS line_no", "*"
        )
        .drop("split", "position", "id_shift", "no_shift")
    )


def get_unreadable_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that have a rejection `reason`, in the quarantine schema."""
    return parsed.where("reason IS NOT NULL").select(
        "file_name", "line_no", "reason", "line"
    )


def quarantine_or_fail(parsed: DataFrame, quarantine: str | None) -> None:
    """Write malformed lines to `quarantine`, or raise on the first one if no path is given."""
    if quarantine is not None:
        publish(get_unreadable_lines(parsed), quarantine)
    elif (
        bad_line := get_unreadable_lines(parsed).orderBy("file_name", "line_no").first()
    ):
        raise UnreadableLineError(
            f"{bad_line.file_name}, line {bad_line.line_no}: {bad_line.reason}"
        )


def validate_lines(parsed: DataFrame, quarantine: str | None) -> DataFrame:
    """Apply `quarantine_or_fail` and return all parsed lines with their line numbers.

    The lines are materialized to shared storage so that the input is read only once.
    """
    pruned = parsed.withColumn("line", F.expr("if(reason IS NULL, NULL, line)"))
    numbered = _materialize_with_line_numbers(pruned)
    quarantine_or_fail(numbered, quarantine)
    return numbered.drop("line", "reason")
