"""Tables and settings shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placewords.llm.mixing import SourceMix, assign_cyclic_weights
from placewords.llm.quality import QualityClassifier
from placewords.llm.url_filter import Rule
from placewords.sources.tables import read_for_text_processing

QUALITY_THRESHOLD = 0.3

SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the table `<name>.parquet`."""
    path = f"{data_dir}/{name}.parquet"
    return read_for_text_processing(
        spark, path, spark.read.parquet(path).schema.toDDL()
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`."""
    return F.expr(f"crc32(string(doc_id)) % {n_folds} <=> {fold}")


def is_quality_holdout() -> Column:
    """Return whether a document is in the 20% holdout set excluded from classifier training."""
    return in_fold(0, 5)


def fit_quality_classifier(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> QualityClassifier:
    """Fit a classifier on the `quality` column of the `labels` table, excluding the holdout set."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(
        ~is_quality_holdout()
    )
    return QualityClassifier.fit(
        documents, labels.selectExpr("doc_id", "quality AS label")
    )


def build_standard_mix(documents: DataFrame) -> SourceMix:
    """Build a mix with the corpus's word count, assigning SOURCE_WEIGHTS to sources round-robin."""
    return SourceMix(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS), 1.0, MAX_EPOCHS
    )
