"""Online Latent Dirichlet Allocation for every group of a corpus at once.

MLlib fits one model per call, which does not scale to thousands of cells. Here every group runs
the steps in `lda_steps`, and its size only determines where they run:

* Groups that fit in one shard are packed together, and each pack is trained in a single task.
* Larger groups are counted and encoded per shard. If they were sharded by `shard_large_groups` and
  a mini-batch fits in a task, each is trained in a single task, loading one mini-batch at a time.
* The remaining groups are trained together across the whole cluster, with one Spark job per step.

See `lda_shards` for the last two. All strategies produce the same model. Each model is one row,
whose size depends on the vocabulary and `k` but not on the number of documents:

* `n_docs`, and the `vocabulary` with its `term_counts`, most frequent first;
* `evidence`: the expected term-topic counts, as a serialized float32 matrix;
* `described`: each topic's top terms by weight, in the format of `functions.topics.described_topics`.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewords.functions.topics import DESCRIBED_TOPICS_TYPE, TERMS_PER_TOPIC
from placewords.operators import lda_shards, variational
from placewords.operators.lda_shards import packed, deserialize
from placewords.operators.lda_steps import (
    Documents,
    Fits,
    LdaSettings,
    build_training_steps,
    build_init_steps,
)
from placewords.operators.shards import ShardedCorpus
from placewords.operators.terms import counts_of_terms, vocabulary
from placewords.operators.variational import Bags
from placewords.storage import materialize, drop_size_estimate

MODEL_SCHEMA = (
    "n_docs bigint, vocabulary array<string>, term_counts array<bigint>, evidence binary, "
    f"described {DESCRIBED_TOPICS_TYPE}"
)
MIX_SCHEMA = "doc_id bigint, shares array<double>"

# Approximate maximum number of terms from one group that a task holds.
SHARD_TERMS = 4_000_000
# Maximum number of shards processed by a single task, regardless of mini-batch size.
MAX_SINGLE_TASK_SHARDS = 20
# Inference converges once a document's topic distribution changes by less than this fraction.
INFERENCE_TOLERANCE = 1e-3


def _to_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


@dataclass
class Model:
    """In-memory representation of a model row."""

    n_docs: int
    vocabulary: pa.Array
    term_counts: pa.Array
    evidence: np.ndarray

    @classmethod
    def from_row(cls, rows: pa.Table) -> "Model":
        terms = rows["vocabulary"][0].values
        counts = rows["term_counts"][0].values
        evidence = np.frombuffer(rows["evidence"][0].as_buffer(), np.float32)
        return cls(
            rows["n_docs"][0].as_py(), terms, counts, evidence.reshape(len(terms), -1)
        )

    @property
    def k(self) -> int:
        return self.evidence.shape[1]

    def probabilities(self, topic: int) -> np.ndarray:
        """Return the probability of each term in a topic."""
        pseudo_counts = self.evidence[:, topic].astype(np.float64) + 1 / self.k
        return pseudo_counts / pseudo_counts.sum()

    def mixes(self, documents: pa.Table | pa.RecordBatch) -> dict:
        """Infer each document's topic distribution, as the columns `doc_id` and `shares`."""
        bags = Bags.of(documents["terms"], self.vocabulary)
        shares = variational.infer_topic_shares(
            self.evidence, bags, INFERENCE_TOLERANCE
        )
        offsets = np.arange(documents.num_rows + 1, dtype=np.int32) * self.k
        return {
            "doc_id": documents["doc_id"],
            "shares": pa.ListArray.from_arrays(offsets, shares.ravel()),
        }

    def _heaviest_terms(self, topic: int) -> list[tuple[int, str, float]]:
        weights = self.probabilities(topic)
        n_terms = min(TERMS_PER_TOPIC, len(weights))
        candidates = np.flatnonzero(
            weights >= np.partition(weights, -n_terms)[-n_terms]
        )
        top = candidates[np.argsort(-weights[candidates], stable=True)[:n_terms]]
        return list(
            zip(top.tolist(), self.vocabulary.take(top).tolist(), weights[top].tolist())
        )

    def described(self) -> list[tuple]:
        """Return each topic's ID and its top terms by weight."""
        return [(topic, self._heaviest_terms(topic)) for topic in range(self.k)]

    def to_row(self) -> dict:
        return {
            "n_docs": [self.n_docs],
            "vocabulary": _to_list_array(self.vocabulary),
            "term_counts": _to_list_array(self.term_counts),
            "evidence": [self.evidence.tobytes()],
            "described": [self.described()],
        }


def _has_value(group: pa.Table, column: str) -> bool:
    return column in group.column_names and group[column][0].is_valid


def _build_vocabulary(documents: pa.Table, size: int) -> list[pa.Array]:
    """Return the `size` most frequent terms in the documents and their counts."""
    counts = pc.value_counts(pc.list_flatten(documents["terms"]))
    order = pc.sort_indices(counts, [("counts", "descending"), ("values", "ascending")])
    return counts.take(order[:size]).flatten()


def _init_model(
    settings: LdaSettings, group: pa.Table, terms: pa.Array, counts: pa.Array
) -> tuple[Model, Fits]:
    """Initialize a group's model on the given vocabulary, warm-starting from any previous model."""
    n_new = group["group_docs"][0].as_py()
    if _has_value(group, "evidence"):
        previous = Model.from_row(group)
        old_ids = pc.index_in(terms, previous.vocabulary).fill_null(-1).to_numpy()
        n_docs = previous.n_docs + n_new
        evidence = previous.evidence[old_ids] * (old_ids >= 0)[:, None]
    else:
        k = group["k"][0].as_py() if _has_value(group, "k") else settings.k
        n_docs = n_new
        evidence = np.zeros((len(terms), k), np.float32)
    return Model(n_docs, terms, counts, evidence), Fits.of_one(
        evidence, n_docs, n_new, settings
    )


def _fit_group_batch(
    settings: LdaSettings,
    is_new: bool,
    initial_fits: Sequence[Fits],
    encoded: Sequence[pa.Table],
) -> list[np.ndarray]:
    """Train several complete groups together and return each group's term-topic counts."""
    fits = Fits.joined(initial_fits)
    term_offsets = np.cumsum(fits.n_terms) - fits.n_terms
    rows = pa.concat_tables(encoded)
    model_ids = np.repeat(np.arange(len(initial_fits)), fits.n_new)
    bags = Bags.of_ids(rows["terms"])
    bags.term_ids += term_offsets[model_ids[bags.owner], None]
    documents = Documents.of(
        bags, rows["doc_id"].to_numpy(), model_ids, fits.n_batches, settings.seed
    )
    for step in (build_init_steps(settings) if is_new else []) + build_training_steps(
        settings
    ):
        fits = step.update(fits, step.tally(partial(step.view, fits), documents))
    return np.split(fits.evidence, term_offsets[1:])


def _with_term_ids(documents: pa.Table, terms: pa.Array) -> dict:
    return {
        "doc_id": documents["doc_id"],
        "terms": variational.term_ids(documents["terms"], terms),
    }


def _fit_pack(
    settings: LdaSettings, pack: Iterable[tuple[int, pa.Table, pa.Table]]
) -> Iterator[tuple[int, dict]]:
    group_batches = defaultdict(list)
    for key, documents, group in pack:
        if _has_value(group, "group_terms"):
            terms, counts = group["group_terms"][0].values.flatten()
        else:
            terms, counts = _build_vocabulary(documents, settings.vocabulary_size)
        model, initial_fits = _init_model(settings, group, terms, counts)
        member = key, model, initial_fits, pa.table(_with_term_ids(documents, terms))
        group_batches[model.k, not _has_value(group, "evidence")].append(member)
    for (_, is_new), members in group_batches.items():
        keys, models, *inputs = zip(*members)
        for key, model, evidence in zip(
            keys, models, _fit_group_batch(settings, is_new, *inputs)
        ):
            yield key, replace(model, evidence=evidence).to_row()


def _fit_distributed(
    corpus: ShardedCorpus, settings: LdaSettings, groups: DataFrame
) -> DataFrame:
    def init_state(group: pa.Table, _: pa.Table) -> dict:
        model, fits = _init_model(
            settings, group, *group["group_terms"][0].values.flatten()
        )
        return {
            "n_shards": group["n_shards"],
            "vocabulary": _to_list_array(model.vocabulary),
            "term_counts": _to_list_array(model.term_counts),
            "n_batches": fits.n_batches,
            "is_new": fits.n_docs == fits.n_new,
            "fits": [packed(fits)],
        }

    def build_model_row(initial_state: pa.Table, final_state: pa.Table) -> dict:
        fits = Fits(*deserialize(final_state["fits"][0]))
        terms = initial_state["vocabulary"][0].values
        counts = initial_state["term_counts"][0].values
        return Model(fits.n_docs.item(), terms, counts, fits.evidence).to_row()

    schema = """n_shards int, vocabulary array<string>, term_counts array<bigint>, n_batches bigint,
        is_new boolean, fits binary"""
    initial_states = materialize(
        corpus.apply_to_groups(groups, corpus.groups, init_state, schema)
    )
    states = lda_shards.run_training_steps(
        corpus, settings, initial_states.drop("term_counts")
    )
    return corpus.apply_to_groups(initial_states, states, build_model_row, MODEL_SCHEMA)


def _with_group_terms(
    groups: DataFrame, counts: DataFrame, key: str, size: int
) -> DataFrame:
    """Add `group_terms`: each group's most frequent terms, with their counts."""
    ranked = "sort_array(collect_list(struct(term_id, struct(term, term_count) AS entry))).entry"
    top_terms = (
        vocabulary(counts, size, [key])
        .groupBy(key)
        .agg(F.expr(f"{ranked} AS group_terms"))
    )
    return groups.join(top_terms.hint("merge"), key)


def _fit_groups(
    corpus: ShardedCorpus, settings: LdaSettings, groups: DataFrame
) -> DataFrame:
    small_models = corpus.small_groups().apply_to_packs(
        groups.where("n_shards = 1"), partial(_fit_pack, settings), MODEL_SCHEMA
    )
    if corpus.most_shards == 1:
        return small_models
    large_groups = corpus.crowded_groups()
    groups = groups.where("n_shards > 1")
    if "group_terms" not in groups.columns:
        counts = counts_of_terms(large_groups.documents, [corpus.key])
        groups = _with_group_terms(groups, counts, corpus.key, settings.vocabulary_size)
    return _fit_distributed(large_groups, settings, groups).unionByName(small_models)


def shard_corpus(
    tokenized: DataFrame, key: str, shard_terms: int = SHARD_TERMS
) -> ShardedCorpus:
    """Shard the documents for training. Shard size does not affect the resulting models."""
    return ShardedCorpus.of(tokenized, key, shard_terms, growth=1, fill_slots=True)


def shard_large_groups(
    tokenized: DataFrame, key: str, settings: LdaSettings
) -> ShardedCorpus:
    """Shard like `shard_corpus`, but so that only the largest groups need a Spark job per step.

    Those are the groups whose mini-batches do not fit in a task, or that would become stragglers.
    For the rest, transferring models and partial aggregates would cost more than the steps do.
    """
    n_batches = int(1 / settings.batch_fraction)
    return ShardedCorpus.of(
        tokenized,
        key,
        SHARD_TERMS,
        growth=1,
        fill_slots=True,
        most_gathered=min(n_batches, MAX_SINGLE_TASK_SHARDS),
    )


def fit(
    corpus: ShardedCorpus, settings: LdaSettings, topic_counts: DataFrame | None = None
) -> DataFrame:
    """Fit a new model for each group. `topic_counts` optionally overrides `k` per group."""
    groups = corpus.groups
    if topic_counts is not None:
        groups = groups.join(topic_counts.select(corpus.key, "k"), corpus.key, "left")
    return _fit_groups(corpus, settings, groups)


def with_vocabularies(corpus: ShardedCorpus, size: int) -> ShardedCorpus:
    """Precompute multi-shard groups' vocabularies for reuse by fits with this `vocabulary_size`."""
    if corpus.most_shards == 1:
        return corpus
    large_groups = corpus.crowded_groups()
    counts = counts_of_terms(large_groups.documents, [corpus.key])
    groups_with_terms = _with_group_terms(large_groups.groups, counts, corpus.key, size)
    groups = groups_with_terms.unionByName(
        corpus.small_groups().groups, allowMissingColumns=True
    )
    return replace(corpus, groups=drop_size_estimate(materialize(groups)))


def update_models(
    corpus: ShardedCorpus,
    settings: LdaSettings,
    previous_models: DataFrame,
    totals: DataFrame,
) -> DataFrame:
    """Train each group's model on the corpus, warm-starting from `previous_models` where possible.

    `totals` has the cumulative `term_count` of each `term` in these documents. Counts never
    decrease, so the overall most frequent terms are in either `totals` or the previous vocabulary.
    """
    key = corpus.key
    groups = corpus.groups.join(previous_models.hint("merge"), key, "left")
    counts = (
        totals.select(key, "term", "term_count")
        .union(groups.selectExpr(key, "inline(arrays_zip(vocabulary, term_counts))"))
        .groupBy(key, "term")
        .agg(F.max("term_count").alias("term_count"))
    )
    groups = _with_group_terms(groups, counts, key, settings.vocabulary_size)
    return _fit_groups(corpus, settings, groups)


def _infer_shard(documents: pa.Table, group: pa.Table) -> dict:
    return Model.from_row(group).mixes(documents)


def infer(corpus: ShardedCorpus, models: DataFrame) -> DataFrame:
    """Infer topic distributions with each group's model, returning the key, `doc_id` and `shares`."""
    return corpus.apply(models, _infer_shard, MIX_SCHEMA).drop("shard")


def assign_dominant_topics(topic_distributions: DataFrame) -> DataFrame:
    """Replace `shares` with the top topic's `topic_id` and `share`, breaking ties by lowest ID."""
    return topic_distributions.selectExpr(
        "*",
        "int(array_position(shares, array_max(shares)) - 1) AS topic_id",
        "greatest(array_max(shares), 1 / size(shares)) AS share",
    ).drop("shares")
