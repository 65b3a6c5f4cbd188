"""Classify document quality with attention-based multiple-instance learning.

Labels are only available at the document level. The network encodes every passage, learns which
passages determine the label, and scores their weighted mean. It is fitted on a bounded random
sample of the labelled documents, then scores full texts within each partition, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placewords.llm.attention import Adam, AttentionNetwork
from placewords.llm.passages import PASSAGES_SCHEMA, Passages
from placewords.llm.words import as_lists, iter_chunks, lengths_to_offsets, select_texts
from placewords.storage import publish

# The sample size is bounded, so this does not need to scale with the cluster.
_ENCODING_TASKS = 8
# Every word expands to a feature vector, so chunks are smaller than in other operators.
_CHUNK_BYTES = 2**19
_SAMPLE_SCHEMA = f"doc_id bigint, text_hash bigint, label double, {PASSAGES_SCHEMA}"


@dataclass(frozen=True)
class QualitySettings:
    """Training settings for the quality classifier.

    Documents are sampled by a hash of `doc_id` and are never truncated. The sample is limited to
    `sample_documents` documents and `sample_bytes` of text in total.
    """

    passage_words: int = 64
    sample_documents: int = 8000
    sample_bytes: int = 24 * 2**20
    steps: int = 500
    batch_documents: int = 32
    learning_rate: float = 0.02
    weight_decay: float = 0.05
    seed: int = 0


def draw_training_sample(
    documents: DataFrame, labels: DataFrame, settings: QualitySettings
) -> DataFrame:
    """Return sampled `doc_id, text_hash, label, text` rows. Selection shuffles only ids and sizes."""
    valid_labels = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "double(label) AS label")
        .where("label BETWEEN 0 AND 1")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    texts = select_texts(documents).withColumn("text_hash", F.xxhash64("text"))
    sort_keys = [F.xxhash64(F.lit(settings.seed), "doc_id"), "doc_id", "text_hash"]
    sampled_keys = (
        texts.select("doc_id", "text_hash", F.octet_length("text").alias("size"))
        .where(F.col("size") <= settings.sample_bytes)
        .join(valid_labels, "doc_id")
        .distinct()
        .orderBy(*sort_keys)
        .limit(settings.sample_documents)
        .withColumn("total", F.sum("size").over(Window.orderBy(*sort_keys)))
        .where(F.col("total") <= settings.sample_bytes)
    )
    sample = texts.join(F.broadcast(sampled_keys), ["doc_id", "text_hash"])
    training_rows = sample.select("doc_id", "text_hash", "label", "text")
    return training_rows.repartition(_ENCODING_TASKS, "doc_id").distinct()


def _encode_passages(passage_words: int, batches) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        metadata = {name: chunk[name] for name in ("doc_id", "text_hash", "label")}
        yield pa.record_batch(
            metadata | Passages.of(chunk["text"], passage_words).to_columns()
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality classifier. Scores depend only on the document text."""

    network: AttentionNetwork
    passage_words: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: QualitySettings = QualitySettings(),
    ) -> "QualityClassifier":
        """Train a classifier on `labels`, a table of `doc_id` and a `label` of 0 or 1.

        Null, out-of-range and unmatched labels are ignored, and multiple labels for one id are
        averaged. Duplicate documents count once. With no labels, all texts score 0.5.
        """
        rng = np.random.default_rng(settings.seed)
        sample = (
            draw_training_sample(documents, labels, settings)
            .mapInArrow(
                partial(_encode_passages, settings.passage_words), _SAMPLE_SCHEMA
            )
            .toArrow()
            .sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
        )
        passages = (
            Passages.from_columns(sample)
            if len(sample)
            else Passages.of(pa.array([""]), 1)
        )
        network = AttentionNetwork.untrained(passages.features, rng)
        optimiser = Adam(network.weights, settings.weight_decay)
        targets = sample["label"].to_numpy()
        for step in range(settings.steps if len(sample) else 0):
            batch = rng.integers(len(sample), size=settings.batch_documents)
            learning_rate = settings.learning_rate * (1 - step / settings.steps)
            optimiser.step(
                network.gradients(passages.take(batch), targets[batch]), learning_rate
            )
        return cls(network, settings.passage_words)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier as a small Parquet table to score later datasets consistently."""
        network = self.network
        scaling_params = {"centre": network.centre, "spread": network.spread}
        arrays = (
            network.weights
            | scaling_params
            | {"passage_words": np.array([self.passage_words])}
        )
        columns = {
            "name": list(arrays),
            "shape": [array.shape for array in arrays.values()],
            "values": [array.ravel().astype(float) for array in arrays.values()],
            "type": [array.dtype.name for array in arrays.values()],
        }
        publish(spark.createDataFrame(pa.table(columns)), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        """Load a classifier written by `save`. It reproduces the original scores exactly."""
        rows = (
            spark.read.parquet(path).select("name", "shape", "values", "type").collect()
        )
        arrays = {
            name: np.array(values, dtype).reshape(shape)
            for name, shape, values, dtype in rows
        }
        centre, scale, passage_words = map(
            arrays.pop, ("centre", "spread", "passage_words")
        )
        return cls(AttentionNetwork(arrays, centre, scale), passage_words.item())

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        passages = Passages.of(texts, self.passage_words)
        output = self.network.forward(passages)
        attention = as_lists(output.attention, lengths_to_offsets(passages.bag_sizes))
        return pa.StructArray.from_arrays(
            [output.scores, attention], ["score", "attention"]
        )

    def judgement(self, text: Column) -> Column:
        """Return a struct column with a `score` from 0 to 1 and per-passage `attention` weights."""

        @F.arrow_udf("score double, attention array<double>")
        def predict_udf(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            batches = (pa.record_batch({"text": texts}) for texts in text_arrays)
            return (
                self._judge(chunk["text"])
                for chunk in iter_chunks(batches, _CHUNK_BYTES)
            )

        return predict_udf(F.ifnull(text.cast("string"), F.lit("")))

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id, score, attention` for every row; ids may be null or duplicated.

        A null or blank text is scored as one empty passage.
        """
        predictions = select_texts(documents).select(
            "doc_id", self.judgement(F.col("text")).alias("found")
        )
        return predictions.select("doc_id", "found.*")

    def keep(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Filter to documents that score at least `threshold`, preserving all columns."""
        return documents.where(self.judgement(F.col("text")).score >= threshold)
