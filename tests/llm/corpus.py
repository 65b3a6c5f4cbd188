"""Small synthetic corpora for testing the corpus operators."""

import random
import re
import string

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewords.llm.queries import load_sql

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\f",
    "one",
    "Äpfel ÄPFEL äpfel 🙂\xa0x\u2028y",
    "\0 a\x1cb \x85",
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """block buckets component component_id count cut document draw found item_id keep_runs
    kept label matches n_dropped n_lines node part place position rank rest rule score set_id shard
    size source_key spans taken target template text_hash training verdict weight""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def generate_text(seed: object, n_words: int, vocab_size: int = 5000) -> str:
    """Generate seeded random lowercase words, each at least two letters long."""
    rng = random.Random(str(seed))
    digits_to_letters = str.maketrans(string.digits, "aeioubdklr")
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words)).translate(
        digits_to_letters
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame that Spark can read without starting Python workers."""
    empty_df = spark.createDataFrame([], schema)
    columns = dict(zip(empty_df.columns, zip(*rows))) or dict.fromkeys(
        empty_df.columns, ()
    )
    return (
        spark.createDataFrame(pa.table(columns), empty_df.schema)
        if rows
        else empty_df.limit(0)
    )


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of `doc_id, text`, any `extra_schema` columns and conflicting columns."""
    return with_conflicting_columns(
        table(spark, list(rows), f"doc_id long, text string{extra_schema}")
    )


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL statement in DuckDB and return the result."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return conn.sql(load_sql(name)).to_arrow_table()
