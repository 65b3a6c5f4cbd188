"""The plain text result format: `tlx, tly, brx, bry, label; label; ...`, one line per cell.

Legacy output directories also contain an elapsed-seconds line after the cells of each run.
"""

from pyspark.sql import DataFrame, SparkSession

from placewords.functions.numbers import all_finite, parse_number, plain_decimal
from placewords.functions.rectangles import BOUNDS
from placewords.functions.topics import CELL_LABELS, joined
from placewords.session import create_empty_df
from placewords.sources.lines import scan_lines, validate_lines
from placewords.sources.tables import LINES_SCHEMA
from placewords.storage import exists, replacing


def format_result_lines(cells: DataFrame) -> DataFrame:
    """Format each cell's bounds and `topics` as a `line` column, dropping unlabelled cells."""
    fields = ", ".join([*map(plain_decimal, BOUNDS), joined(CELL_LABELS)])
    labelled = cells.where("exists(topics, topic -> topic.label IS NOT NULL)")
    return labelled.selectExpr("*", f"concat_ws(', ', {fields}) AS line")


def write_result_lines(lines: DataFrame, path: str) -> None:
    """Write the `line` column as text files, replacing any existing output."""
    with replacing(lines.sparkSession, path) as output_dir:
        lines.select("line").write.text(output_dir)


def parse_result_lines(lines: DataFrame) -> DataFrame:
    """Parse lines and set `kind` to `region` (with bounds and `labels`), `elapsed` or `bad`."""
    split_df = lines.selectExpr("*", "split(line, ',', 5) AS fields")
    bound_exprs = (
        f"{parse_number(f'get(fields, {i})')} AS {name}"
        for i, name in enumerate(BOUNDS)
    )
    parsed_df = split_df.selectExpr("*", *bound_exprs)
    reason_expr = f"""CASE
        WHEN size(fields) = 1 AND {all_finite("tlx")} THEN NULL
        WHEN size(fields) < 5 THEN 'short'
        WHEN {all_finite(*BOUNDS)} IS NOT TRUE THEN 'bad_coordinate'
        WHEN tlx >= brx OR bry >= tly THEN 'bad_area'
    END"""
    kind_expr = (
        "if(reason IS NOT NULL, 'bad', if(size(fields) = 1, 'elapsed', 'region'))"
    )
    labels_expr = (
        "array_remove(transform(split(get(fields, 4), ';'), label -> trim(label)), '')"
    )
    return (
        parsed_df.selectExpr("*", f"{reason_expr} AS reason")
        .selectExpr("*", f"{kind_expr} AS kind")
        .selectExpr(
            *lines.columns,
            "kind",
            "reason",
            *(f"if(kind = 'region', {name}, NULL) AS {name}" for name in BOUNDS),
            f"if(kind = 'region', {labels_expr}, NULL) AS labels",
            "if(kind = 'elapsed', tlx, NULL) AS elapsed_s",
        )
    )


def read_result_files(
    spark: SparkSession, path: str, quarantine: str | None
) -> DataFrame:
    """Read and parse result directories. A missing path yields an empty DataFrame.

    Malformed lines are written to `quarantine`, or raise an error if it is not set.
    """
    lines = (
        scan_lines(spark, path)
        if exists(spark, path)
        else create_empty_df(spark, LINES_SCHEMA)
    )
    return validate_lines(parse_result_lines(lines), quarantine)
