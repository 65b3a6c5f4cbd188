"""Read the documents in an area from a corpus in any supported format.

Supported formats are CSV files, a `*.parquet` table of raw lines or of `doc_id, x, y, text`, and a
folder written by `located_corpus.write_tiled_corpus`. Document text is never grouped or sorted.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from placewords.functions.numbers import all_finite
from placewords.functions.rectangles import BOUNDS_SCHEMA, Area
from placewords.session import create_empty_df
from placewords.sources.geo_csv import parse_document_files
from placewords.sources.lines import is_table, validate_lines, quarantine_or_fail
from placewords.sources.located_corpus import is_tiled_corpus, read_area
from placewords.storage import FILE_ID

_DOCUMENT_COLUMNS = (
    "bigint(doc_id) AS doc_id",
    "double(x) AS x",
    "double(y) AS y",
    "text",
)


class AreaRead(NamedTuple):
    """The `documents` in an area, as `doc_id, x, y, text, file_id`, plus scan statistics.

    `extents` holds the bounding box of all documents per `file_id`, including those outside the
    area. Likewise, `n_lines` and `n_documents` cover entire files.
    """

    documents: DataFrame
    extents: DataFrame
    n_lines: int = 0
    n_documents: int = 0

    @classmethod
    def nothing(cls, spark: SparkSession) -> "AreaRead":
        documents = create_empty_df(
            spark, "doc_id bigint, x double, y double, text string, file_id bigint"
        )
        return cls(
            documents, create_empty_df(spark, f"file_id bigint, {BOUNDS_SCHEMA}")
        )


def _counted(lines: DataFrame, observation: Observation, is_document: str) -> DataFrame:
    return lines.observe(
        observation,
        F.expr("count(*) AS n_lines"),
        F.expr(f"count_if({is_document}) AS n_documents"),
    )


def _compute_file_bounds(points: DataFrame) -> DataFrame:
    bounds = "min(x) AS tlx", "max(y) AS tly", "max(x) AS brx", "min(y) AS bry"
    return points.groupBy("file_id").agg(*map(F.expr, bounds))


def _read_table(
    rows: DataFrame, area_rows: DataFrame, quarantine: str | None, file_filter: str
) -> AreaRead:
    """Scan the coordinates alone, and read text in a separate scan with the area pushed down."""
    observation = Observation()
    has_valid_coords = all_finite("x", "y")
    points = rows.where(file_filter).selectExpr(
        *_DOCUMENT_COLUMNS[:3],
        "_metadata.file_path AS file_name",
        f"{FILE_ID} AS file_id",
    )
    lines = _counted(points, observation, has_valid_coords).selectExpr(
        "file_name",
        "doc_id AS line_no",
        f"if({has_valid_coords}, NULL, 'bad_coordinate') AS reason",
        "ifnull(string(x), '') || ',' || ifnull(string(y), '') AS line",
    )
    quarantine_or_fail(lines, quarantine)
    documents = area_rows.where(file_filter).selectExpr(
        *_DOCUMENT_COLUMNS, f"{FILE_ID} AS file_id"
    )
    return AreaRead(
        documents,
        _compute_file_bounds(points.where(has_valid_coords)),
        **observation.get,
    )


def _read_lines(parsed: DataFrame, area: Area, quarantine: str | None) -> AreaRead:
    """Read parsed lines in a single scan, keeping text only for documents in the area."""
    observation = Observation()
    is_document = "verdict = 'ok'"
    # The ID is stable regardless of which other files are read or where the file is moved.
    stable_id = "xxhash64(substring_index(file_name, '/', -1), line_no)"
    doc_id = "line_id" if "line_id" in parsed.columns else stable_id
    pruned = parsed.withColumn("text", F.expr(f"if({area.holds_point}, text, NULL)"))
    valid_rows = validate_lines(
        _counted(pruned, observation, is_document), quarantine
    ).where(is_document)
    area_rows = valid_rows.where(area.holds_point)
    documents = area_rows.selectExpr(f"{doc_id} AS doc_id", "x", "y", "text", "file_id")
    return AreaRead(documents, _compute_file_bounds(valid_rows), **observation.get)


def read_corpus_area(
    spark: SparkSession,
    path: str,
    area: Area,
    quarantine: str | None,
    multiline: bool = False,
    file_ids: Collection[int] | None = None,
) -> AreaRead:
    """Read an area from all corpus files, or only from those listed in `file_ids`.

    Malformed lines and rows without finite coordinates are written to `quarantine`, or raise an
    error if it is None. Duplicate lines are treated as separate documents.
    """
    if file_ids is not None and not file_ids:
        return AreaRead.nothing(spark)
    id_literals = ", ".join(f"{file_id}L" for file_id in file_ids or ())
    file_filter = f"{FILE_ID} IN ({id_literals})" if id_literals else "true"
    if is_tiled_corpus(spark, path):
        rows = spark.read.parquet(
            f"{path}/located", f"{path}/unlocated", recursiveFileLookup=True
        )
        area_rows = read_area(spark, path, area, rows.schema.toDDL())
    elif is_table(path) and "line" not in (rows := spark.read.parquet(path)).columns:
        area_rows = rows.where(area.holds_point)
    else:
        parsed = parse_document_files(spark, path, multiline, file_filter)
        return _read_lines(parsed, area, quarantine)
    return _read_table(rows, area_rows, quarantine, file_filter)
