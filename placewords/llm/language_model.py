"""N-gram scoring by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates a uniform distribution with the maximum-likelihood estimates of
all orders. The mixture weights depend on the token's bucket: the counts of its contexts, binned by
powers of two. They are fitted by expectation-maximisation (EM) on leave-one-out counts, where each
training document is removed from the counts and predicted from all the others.

There are nearly as many n-grams as tokens, so counts are neither broadcast nor pruned. The corpus
is split into blocks. Each block sends its distinct n-grams, as 64-bit hashes with partial counts,
to the shards that own those hashes, and receives the global counts in the same order. This limits
skew: however frequent an n-gram is, its shard receives at most one entry for it per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from placewords.llm.staging import with_shuffle_cleanup, checkpoint_stage
from placewords.llm.words import (
    Words,
    as_lists,
    iter_chunks,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    string_hashes,
    select_texts,
    window_hashes,
)
from placewords.session import get_parallelism

# Target text size per block and n-gram count per shard. These bound per-task memory.
BLOCK_BYTES = 2**22
SHARD_NGRAMS = 2**20

# Within a bucket, held-out tokens whose estimates round to the same powers of two are binned and
# averaged. This bounds the EM input regardless of corpus size.
_BUCKET_BITS, _LEVEL_BITS = 6, 6
_ZERO_LEVEL = 2**_LEVEL_BITS - 1
_MAX_ORDER = 5
# Pseudocount added to each usable mixture component, so that no weight falls to zero.
PRIOR_TOKENS = 0.1
# EM stops once an iteration improves the per-token log-likelihood by less than this.
_TOLERANCE = 1e-6

# Most counts are small and are shuffled as one byte. This sentinel marks a count that is stored in
# `large_counts` instead.
_LARGE_COUNT_THRESHOLD = 255
_COUNTS_SCHEMA = "small_counts binary, large_counts array<bigint>"
_BLOCK_SCHEMA = (
    "block bigint, doc_ids array<bigint>, training array<boolean>, lengths array<bigint>, "
    "vocabulary binary, codes binary, train_docs bigint, train_tokens bigint"
)
_SCORE_SCHEMA = (
    "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, unigram_score double, "
    "score double"
)


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = map(pa.py_buffer, ((offsets * values.itemsize).astype(np.int32), values))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def _binary_to_numpy(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), dtype)


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    is_large = counts >= _LARGE_COUNT_THRESHOLD
    return {
        "small_counts": _to_binary_array(
            np.minimum(counts, _LARGE_COUNT_THRESHOLD).astype(np.uint8), offsets
        ),
        "large_counts": as_lists(
            counts[is_large], lengths_to_offsets(list_sums(is_large, offsets))
        ),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = _binary_to_numpy(rows["small_counts"], np.uint8).astype(np.int64)
    counts[counts == _LARGE_COUNT_THRESHOLD] = pc.list_flatten(
        rows["large_counts"]
    ).to_numpy()
    return counts


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys, in arbitrary order, and each input key's index into them."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _make_blocks(block_bytes: int, batches) -> Iterator[pa.RecordBatch]:
    for chunk_idx, chunk in enumerate(iter_chunks(batches, block_bytes)):
        words = Words.split(pc.ascii_lower(chunk["text"]))
        # The end-of-text token uses code 0 and the hash of a newline, which is never a word.
        codes = np.insert(words.codes + 1, words.offsets[1:], 0)
        vocabulary = np.append(
            string_hashes(pa.array(["\n"])), string_hashes(words.vocabulary)
        )
        byte_planes = codes.view(np.uint8).reshape(-1, 4).T.tobytes()
        lengths = words.lengths + 1
        training = chunk["training"].to_numpy(zero_copy_only=False)
        chunk_offsets = np.array([0, len(chunk)])
        yield pa.record_batch(
            {
                "block": [TaskContext.get().partitionId() << 32 | chunk_idx],
                "doc_ids": as_lists(chunk["doc_id"], chunk_offsets),
                "training": as_lists(training, chunk_offsets),
                "lengths": as_lists(lengths, chunk_offsets),
                "vocabulary": [vocabulary.tobytes()],
                "codes": [pa.compress(byte_planes, "zstd", asbytes=True)],
                "train_docs": [training.sum()],
                "train_tokens": [lengths[training].sum()],
            }
        )


class _Block:
    """A decoded block of documents, with its token hashes in text order."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, place: int = 0):
        self.id = rows["block"][place].as_py()
        self.doc_ids = rows["doc_ids"][place].values
        self.training = rows["training"][place].values.to_numpy(zero_copy_only=False)
        self.lengths = rows["lengths"][place].values.to_numpy()
        self.offsets = lengths_to_offsets(self.lengths)
        planes = pa.decompress(
            rows["codes"][place].as_buffer(), 4 * self.offsets[-1], "zstd"
        )
        codes = np.frombuffer(planes, np.uint8).reshape(4, -1).T.ravel().view(np.int32)
        self.tokens = np.frombuffer(rows["vocabulary"][place].as_py(), np.uint64)[codes]

    def by_token(self, doc_values: np.ndarray) -> np.ndarray:
        return np.repeat(doc_values, self.lengths)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and the index of the one each token ends."""
        padded = np.insert(self.tokens, np.repeat(self.offsets[:-1], n - 1), 0)
        starts = concat_ranges(
            lengths_to_offsets(self.lengths + n - 1)[:-1], self.lengths
        )
        return np.unique(window_hashes(padded, n)[starts], return_inverse=True)

    def own_counts(self, ngram_idx: np.ndarray) -> np.ndarray:
        """Return the within-document count of the n-gram ending at each token."""
        keys = self.by_token(np.arange(len(self.lengths)) << 32) | ngram_idx
        _, key_idx, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return counts[key_idx]


def _emit_partial_counts(n: int, n_shards: int, batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in map(partial(_Block, batch), range(len(batch))):
            ngrams, ngram_idx = block.ngrams(n)
            counts = np.bincount(
                ngram_idx[block.by_token(block.training)], minlength=len(ngrams)
            )
            shard_ids = ((ngrams >> 32) * n_shards >> 32).astype(np.int64)
            starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
            offsets = np.append(starts, len(ngrams))
            yield pa.record_batch(
                {
                    "shard": shard_ids[starts],
                    "block": np.full(len(starts), block.id),
                    "ngrams": _to_binary_array(ngrams, offsets),
                    **_pack_counts(counts, offsets),
                }
            )


def _aggregate_shard_counts(shard: pa.Table) -> pa.Table:
    _, ngram_idx = np.unique(
        _binary_to_numpy(shard["ngrams"], np.uint64), return_inverse=True
    )
    totals = np.bincount(ngram_idx, _unpack_counts(shard)).astype(np.int64)
    offsets = lengths_to_offsets(pc.binary_length(shard["small_counts"]).to_numpy())
    # Store the shard's number of distinct training n-grams in the first row only.
    n_distinct = np.zeros(len(shard), np.int64)
    n_distinct[0] = np.count_nonzero(totals)
    metadata_cols = {
        "shard": shard["shard"],
        "block": shard["block"],
        "n_distinct": n_distinct,
    }
    return pa.table(metadata_cols | _pack_counts(totals[ngram_idx], offsets))


@dataclass(frozen=True)
class _Estimator:
    """Executor-side fitting and scoring steps, which need only corpus totals and one block."""

    order: int
    train_docs: int
    train_tokens: int
    vocabulary_size: int

    @property
    def sums(self) -> list[str]:
        """The columns summed per bin: the token count and the estimates of each order."""
        return ["tokens", *(f"estimates_{n}" for n in range(1, self.order + 1))]

    def estimates(
        self, block: _Block, totals: pa.Table, deleted: bool
    ) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Return each token's bucket, per-order probability estimates and unigram count.

        If `deleted` is true, exclude the token's own document from the counts (leave-one-out).
        """
        buckets = np.zeros(len(block.tokens), np.int64)
        context_counts = block.by_token(self.train_tokens - deleted * block.lengths)
        estimates, counts_by_order = [], []
        for n in range(1, self.order + 1):
            _, ngram_idx = block.ngrams(n)
            order_totals = totals.filter(pc.equal(totals["n"], n)).sort_by("shard")
            counts = _unpack_counts(order_totals)[ngram_idx]
            if deleted:
                counts -= block.own_counts(ngram_idx)
            if n > 1:
                buckets |= np.frexp(context_counts)[1] << _BUCKET_BITS * (n - 2)
            estimates.append(counts / np.maximum(context_counts, 1))
            counts_by_order.append(counts)
            # Each n-gram is the next token's context. All texts share the same start context.
            context_counts = np.roll(counts, 1)
            context_counts[block.offsets[:-1]] = self.train_docs - deleted
        return buckets, estimates, counts_by_order[0]

    def usable(self, buckets: np.ndarray) -> np.ndarray:
        """Return a per-bucket mask of components (uniform, then each order) with a seen context."""
        shifts = _BUCKET_BITS * np.arange(self.order - 1)
        seen = (buckets[:, None] >> shifts) % 2**_BUCKET_BITS > 0
        return np.column_stack(
            [np.tile([1.0, self.train_tokens > 0], (len(buckets), 1)), seen]
        )

    def tally_held_out(self, blocks: pa.Table, totals: pa.Table) -> pa.Table:
        block = _Block(blocks)
        buckets, estimates, _ = self.estimates(block, totals, deleted=True)
        training = block.by_token(block.training)
        keys, estimates = buckets[training], [
            estimate[training] for estimate in estimates
        ]
        for estimate in estimates:
            with np.errstate(divide="ignore"):
                levels = np.rint(-np.log2(estimate))
            keys = keys << _LEVEL_BITS | np.minimum(levels, _ZERO_LEVEL).astype(
                np.int64
            )
        bin_keys, bin_idx = _factorize(keys)
        bucket, levels = np.divmod(bin_keys, 2 ** (_LEVEL_BITS * self.order))
        sums = (
            np.bincount(bin_idx, values).astype(float) for values in (None, *estimates)
        )
        return pa.table(
            {"bucket": bucket, "levels": levels, **dict(zip(self.sums, sums))}
        )

    def maximise(self, tally: pa.Table) -> pa.Table:
        """Fit one bucket's mixture weights by EM to maximise the held-out likelihood."""
        tally = tally.sort_by("levels")
        bucket = tally["bucket"].to_numpy()[:1]
        counts, *sums = (tally[name].to_numpy() for name in self.sums)
        estimates = (
            np.column_stack([counts / (self.vocabulary_size + 1), *sums])
            / counts[:, None]
        )
        prior = PRIOR_TOKENS * self.usable(bucket)[0]
        weights, objective = prior / prior.sum(), -np.inf
        while True:
            probs = estimates @ weights
            prev_objective = objective
            objective = counts @ np.log(probs) + prior @ np.log(weights + (prior == 0))
            if objective - prev_objective < _TOLERANCE * counts.sum():
                return pa.table({"bucket": bucket, "weights": [weights]})
            expected_counts = prior + weights * ((counts / probs) @ estimates)
            weights = expected_counts / expected_counts.sum()

    def score(
        self, bucket_weights: dict[int, list], blocks: pa.Table, totals: pa.Table
    ) -> pa.Table:
        block = _Block(blocks)
        buckets, estimates, counts = self.estimates(block, totals, deleted=False)
        unique_buckets, bucket_idx = _factorize(buckets)
        usable = self.usable(unique_buckets)
        weights = np.array(
            [
                bucket_weights.get(b, row / row.sum())
                for b, row in zip(unique_buckets, usable)
            ]
        )
        components = [1 / (self.vocabulary_size + 1), *estimates]
        probs = sum(
            weight[bucket_idx] * prob for weight, prob in zip(weights.T, components)
        )
        unigram_probs = (counts + 1) / (self.train_tokens + self.vocabulary_size + 1)
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "training": block.training,
                "n_tokens": block.lengths,
                "n_known": list_sums(counts > 0, block.offsets),
                "unigram_score": list_sums(np.log10(unigram_probs), block.offsets),
                "score": list_sums(np.log10(probs), block.offsets),
            }
        )


def _group_round_robin(rows: DataFrame, key: str, number: str) -> GroupedData:
    """Group rows by `key`, partitioning round-robin on `number` to avoid hash partitioning skew."""
    n_tasks = get_parallelism(rows.sparkSession)
    assigned_df = rows.withColumn("task", F.expr(f"int(({number}) % {n_tasks})"))
    return assigned_df.repartitionById(n_tasks, "task").groupBy(key, "task")


class InterpolatedModel:
    """An n-gram model that trains on the `documents` where `training` is true and scores all rows.

    Text is tokenized on ASCII whitespace, with A-Z lowercased and an end-of-text token appended;
    null or empty text yields only that token. All out-of-vocabulary words share one entry in the
    uniform distribution. Buckets not seen in training weight their usable estimates equally.

    IDs are passed through, so they may be null or duplicated; duplicate rows are each counted. A
    null `training` value is treated as false. With no training data, every token is out of
    vocabulary and has probability 1.
    """

    def __init__(self, documents: DataFrame, training: Column, order: int = 3):
        if not 1 <= order <= _MAX_ORDER:
            raise ValueError(f"order must be from 1 to {_MAX_ORDER}")
        texts = select_texts(
            documents, F.ifnull(training, F.lit(False)).alias("training")
        )
        blocks = texts.mapInArrow(partial(_make_blocks, BLOCK_BYTES), _BLOCK_SCHEMA)
        self._blocks = checkpoint_stage(blocks, rows_per_task=1)
        sizes = self._blocks.selectExpr(
            "sum(train_docs)",
            "sum(train_tokens)",
            "sum(aggregate(lengths, 0L, (a, b) -> a + b))",
            f"max(block % {2**32}) + 1",
        ).first()
        train_docs, self.train_tokens, total_tokens, blocks_per_partition = (
            size or 0 for size in sizes
        )
        self._block_number = (
            f"block div {2**32} * {blocks_per_partition} + block % {2**32}"
        )
        n_shards = max(
            total_tokens // SHARD_NGRAMS, get_parallelism(documents.sparkSession)
        )
        # The highest order has the largest shuffle, so run it first, while storage use is lowest.
        totals = [self._count(n, n_shards) for n in range(order, 0, -1)]
        self._totals = reduce(DataFrame.union, totals)
        self.vocabulary_size = totals[-1].agg(F.sum("n_distinct")).first()[0] or 0
        self._estimator = _Estimator(
            order, train_docs, self.train_tokens, self.vocabulary_size
        )
        self._weights = self._learn_weights()

    def _count(self, n: int, n_shards: int) -> DataFrame:
        key_schema = "shard bigint, block bigint"
        partial_counts = self._blocks.mapInArrow(
            partial(_emit_partial_counts, n, n_shards),
            f"{key_schema}, ngrams binary, {_COUNTS_SCHEMA}",
        )
        totals = _group_round_robin(partial_counts, "shard", "shard").applyInArrow(
            _aggregate_shard_counts,
            f"{key_schema}, n_distinct bigint, {_COUNTS_SCHEMA}",
        )
        return checkpoint_stage(totals.withColumn("n", F.lit(n)), rows_per_task=1000)

    def _for_each_block(self, step, schema: str) -> DataFrame:
        group_by_block = partial(
            _group_round_robin, key="block", number=self._block_number
        )
        cogrouped = group_by_block(self._blocks).cogroup(group_by_block(self._totals))
        return cogrouped.applyInArrow(
            lambda blocks, totals: step(blocks, totals), schema
        )

    def _learn_weights(self) -> dict[int, list[float]]:
        estimator = self._estimator
        sums_schema = ", ".join(f"{name} double" for name in estimator.sums)
        weights = (
            self._for_each_block(
                estimator.tally_held_out, f"bucket bigint, levels bigint, {sums_schema}"
            )
            .groupBy("bucket", "levels")
            .agg(*(F.sum(name).alias(name) for name in estimator.sums))
            .groupBy("bucket")
            .applyInArrow(
                lambda tally: estimator.maximise(tally),
                "bucket bigint, weights array<double>",
            )
        )
        return dict(with_shuffle_cleanup(weights).collect())

    @property
    def weights(self) -> dict[tuple[int, ...], list[float]]:
        """The mixture weights (uniform, then each order), keyed by bucket.

        Each key holds the bit lengths of the context counts, shortest context first.
        """
        shifts = range(0, _BUCKET_BITS * (self._estimator.order - 1), _BUCKET_BITS)
        return {
            tuple((bucket >> shift) % 2**_BUCKET_BITS for shift in shifts): weights
            for bucket, weights in self._weights.items()
        }

    def scores(self) -> DataFrame:
        """Return `doc_id, training, n_tokens, n_known, unigram_score, score, perplexity` per row.

        `score` is the log10 probability of the text. `unigram_score` is the same measure under a
        unigram baseline with add-one smoothing. `n_known` counts the tokens seen in training.
        """
        scored = self._for_each_block(
            partial(self._estimator.score, self._weights), _SCORE_SCHEMA
        )
        return scored.selectExpr("*", "pow(10, -score / n_tokens) AS perplexity")
