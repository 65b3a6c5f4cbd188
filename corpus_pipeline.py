"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `labels` and `benchmark`
tables, and preserves its input columns. Stages that modify the text also recompute `n_chars`.
Empty input produces empty output, and any extra columns pass through unchanged.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewords.llm import recipe
from placewords.llm.decontamination import drop_contaminated
from placewords.llm.line_dedup import drop_repeated_lines
from placewords.llm.near_dedup import drop_near_duplicates
from placewords.session import build_session
from placewords.storage import publish, make_scratch_folder


def _with_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Null text is scored as an empty string.

    The score depends only on the text, so duplicate rows are either all kept or all dropped.
    """
    return recipe.fit_quality_classifier(spark, docs, sf_dir).keep(
        docs, recipe.QUALITY_THRESHOLD
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more ids, keeping them only under the largest id.

    Documents left empty are dropped. Rows with a null id, or whose text was already null or
    empty, pass through unchanged.
    """
    return _with_char_count(drop_repeated_lines(docs))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id in each cluster.

    Uses five-word shingles and an 80% similarity threshold. Rows with no words or a null id are
    never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for any id whose text contains a benchmark item. Null ids form one group."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its budget and add an `epoch` column.

    Null sources form one group. Duplicate rows count separately, and documents with no words are
    never sampled.
    """
    return _with_char_count(recipe.build_standard_mix(docs).documents())


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table and return the training mix.

    Each stage is written as Parquet to `<output>/<name>` and read back for the next. `output`
    defaults to a scratch directory on shared storage that lasts as long as the application.
    """
    output_dir = output or make_scratch_folder(spark, "corpus-pipeline")
    docs = recipe.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = publish(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder to write the stages to")
    options = parser.parse_args()
    run_pipeline(build_session(), options.tables, options.output)


if __name__ == "__main__":
    main()
