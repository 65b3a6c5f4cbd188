"""CSV files of geotagged records: `x,y,text` for documents and `x,y,{url|...}` for visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewords.functions.numbers import all_finite, parse_number
from placewords.functions.text import MAX_TEXT_LENGTH
from placewords.sources.lines import (
    is_table,
    with_file_position,
    scan_lines,
    validate_lines,
)
from placewords.storage import replacing

_IS_CORPUS_HEADER = "line IN ('x,y,text', 'x,y,document')"

# Spark's CSV reader cannot distinguish empty from missing fields and guesses at unescaped quotes,
# so unvalidated lines are parsed with regexes. A field is quoted only if it starts with a quote.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT})?+[^,]*+'
_FIRST_TWO_FIELDS_PATTERN = rf"\A{_FIELD_PATTERN},{_FIELD_PATTERN},"

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # With the default value, the reader drops NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _field_expr(index: int) -> str:
    """Build a SQL expression that extracts a field from `line` without its enclosing quotes."""
    pattern = rf'\A(?:{_FIELD_PATTERN},){{{index}}}"?+((?<="){_QUOTED_CONTENT}|[^,]*+)'
    return f"regexp_extract(line, r'{pattern}', 1)"


def _parse_records(lines: DataFrame, payload_col: str, is_header: str) -> DataFrame:
    fields = lines.selectExpr(
        "*",
        f"{parse_number(_field_expr(0))} AS x",
        f"{parse_number(_field_expr(1))} AS y",
        f"{_field_expr(2)} AS content",
    )
    verdict_expr = f"""CASE
        WHEN {is_header} THEN 'header'
        WHEN (line RLIKE r'{_FIRST_TWO_FIELDS_PATTERN}') IS NOT TRUE THEN 'short'
        WHEN {all_finite("x", "y")} THEN 'ok'
        ELSE 'bad_coordinate'
    END"""
    unescaped_expr = f"""if(line RLIKE r'{_FIRST_TWO_FIELDS_PATTERN}"', replace(content, '""', '"'), content)"""
    return fields.selectExpr("*", f"{verdict_expr} AS verdict").selectExpr(
        *lines.columns,
        "verdict",
        "if(verdict IN ('ok', 'header'), NULL, verdict) AS reason",
        "if(verdict = 'ok', x, NULL) AS x",
        "if(verdict = 'ok', y, NULL) AS y",
        f"if(verdict = 'ok', {unescaped_expr}, NULL) AS {payload_col}",
    )


def parse_document_lines(lines: DataFrame) -> DataFrame:
    """Add `verdict, reason, x, y, text` to corpus lines, parsing fields by position.

    `verdict` is `header` (anywhere in a file), `short`, `bad_coordinate` or `ok`. Fields after
    the third are ignored, so unquoted text ends at its first comma. Supports streaming DataFrames.
    """
    return _parse_records(lines, "text", _IS_CORPUS_HEADER)


def parse_url_lines(lines: DataFrame) -> DataFrame:
    """Add `verdict, reason, x, y, urls` to the lines of URL files, which have no header."""
    return _parse_records(lines, "urls", is_header="false")


def _read_multiline_records(
    spark: SparkSession, path: str, is_chosen: str
) -> DataFrame:
    """Split records with Spark's CSV reader and re-serialize each as a single `line` value."""
    reader = spark.read.schema("x string, y string, text string").options(
        **_CSV_OPTIONS
    )
    records = reader.csv(path, header=False, multiLine=True, recursiveFileLookup=True)
    quoted_expr = (
        """if(text RLIKE '[",]', concat('"', replace(text, '"', '""'), '"'), text)"""
    )
    line_expr = f"concat_ws(',', ifnull(x, ''), ifnull(y, ''), {quoted_expr})"
    return with_file_position(records.where(is_chosen), line_expr)


def parse_document_files(
    spark: SparkSession, path: str, multiline: bool = False, is_chosen: str = "true"
) -> DataFrame:
    """Apply `parse_document_lines` to the files matching the metadata predicate `is_chosen`."""
    scan_fn = (
        _read_multiline_records if multiline and not is_table(path) else scan_lines
    )
    return parse_document_lines(scan_fn(spark, path, is_chosen))


def read_document_files(
    spark: SparkSession, path: str, quarantine: str | None, multiline: bool = False
) -> DataFrame:
    """Parse corpus files. Write malformed lines to `quarantine`, or fail on them if it is None.

    A path ending in `.parquet` is a landing table of raw lines. With `multiline`, quoted text may
    contain line breaks. Each file is then read by a single task, and `line_no` counts records.
    """
    return validate_lines(parse_document_files(spark, path, multiline), quarantine)


def to_documents(parsed: DataFrame) -> DataFrame:
    """Return valid corpus lines as `doc_id, x, y, text`. Duplicates remain separate documents."""
    return parsed.where("verdict = 'ok'").selectExpr(
        "line_id AS doc_id", "x", "y", "text"
    )


def read_url_files(spark: SparkSession, path: str, quarantine: str | None) -> DataFrame:
    """Parse URL files. Write malformed lines to `quarantine`, or fail on them if it is None."""
    return validate_lines(parse_url_lines(scan_lines(spark, path)), quarantine)


def prepare_for_export(documents: DataFrame) -> DataFrame:
    """Strip line breaks and truncate text, keeping non-empty documents with finite coordinates."""
    single_line_text = F.substring(
        F.regexp_replace("text", r"[\r\n]", ""), 1, MAX_TEXT_LENGTH
    )
    return (
        documents.where(all_finite("x", "y"))
        .where(F.col("text").rlike(r"[^\r\n]"))
        .withColumn("text", single_line_text)
    )


def write_corpus(documents: DataFrame, path: str, text_header: str = "text") -> None:
    """Write `x, y, text` as CSV files with a header, overwriting any existing output."""
    records = documents.select("x", "y", F.col("text").alias(text_header))
    with replacing(documents.sparkSession, path) as folder:
        records.write.options(**_CSV_OPTIONS).csv(folder)


def read_corpus(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read `x, y, text` from well-formed CSV files, such as those written by `write_corpus`.

    Text containing line breaks requires `multiline`, which reads each file in a single task.
    """
    reader = spark.read.schema("x double, y double, text string").options(
        **_CSV_OPTIONS
    )
    return reader.csv(path, multiLine=multiline, mode="FAILFAST")
