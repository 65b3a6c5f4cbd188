"""A corpus-wide LDA model, collected to the driver and broadcast for inference.

The model has at most `vocabulary_size` times `k` parameters regardless of corpus size: 21 MB for
the default vocabulary and 20 topics.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from placewords.operators import lda
from placewords.operators.lda import MIX_SCHEMA, LdaSettings, Model
from placewords.session import create_empty_df


def fit(documents: DataFrame, settings: LdaSettings) -> Model | None:
    """Fit one model on all `doc_id, terms` rows, or return None if there are none.

    The corpus is the only group, so it is sharded across all of the cluster's task slots.
    """
    corpus = lda.shard_corpus(
        documents.selectExpr("doc_id", "terms", "0L AS model_id"), "model_id"
    )
    models = lda.fit(corpus, settings).toArrow()
    return Model.from_row(models) if models.num_rows else None


def infer_topic_distributions(
    documents: DataFrame, model: Model | None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each document's `doc_id` and topic distribution (`shares`), without a shuffle.

    The columns in `keep` are appended to the output to avoid joining them back.
    """
    spark = documents.sparkSession
    dtypes = dict(documents.dtypes)
    schema = ", ".join([MIX_SCHEMA, *(f"{name} {dtypes[name]}" for name in keep)])
    if model is None:
        return create_empty_df(spark, schema)
    # Broadcast only the fields: classes are pickled by name, and executors may lack this package.
    model_broadcast = spark.sparkContext.broadcast(vars(model))

    def infer_batches(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough_cols = {name: batch[name] for name in keep}
            yield pa.record_batch(
                Model(**model_broadcast.value).mixes(batch) | passthrough_cols
            )

    return documents.select("doc_id", "terms", *keep).mapInArrow(infer_batches, schema)
