"""Bag-of-words arrays and variational inference of document-topic distributions for fixed topics.

The updates follow Hoffman, Blei and Bach, "Online Learning for Latent Dirichlet Allocation"
(2010). Each document's result is independent of the other documents in its batch.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Slots per line of `Bags`: roughly the number of distinct terms in a typical document.
_LINE_WIDTH = 32
# A chunk of this many lines stays in the CPU cache across iterations.
_LINES_PER_CHUNK = 2048


class Bags:
    """Bag-of-words term counts, packed into fixed-width lines for batched matrix products.

    Document `d` occupies one or more lines starting at `first_line[d]`. Padding slots have count 0.
    """

    def __init__(
        self, term_ids: np.ndarray, counts: np.ndarray, first_line: np.ndarray
    ) -> None:
        self.term_ids = term_ids
        self.counts = counts
        self.first_line = first_line
        self.n_docs = len(first_line) - 1
        self.owner = np.repeat(np.arange(self.n_docs), np.diff(first_line))

    @classmethod
    def of(cls, terms: pa.ChunkedArray, vocabulary: pa.Array) -> "Bags":
        """Build bags from lists of terms, ignoring out-of-vocabulary terms."""
        return cls.of_ids(term_ids(terms, vocabulary))

    @classmethod
    def of_ids(cls, id_lists: pa.Array | pa.ChunkedArray) -> "Bags":
        """Build bags from lists of term IDs, ignoring negative IDs."""
        ids = pc.list_flatten(id_lists).to_numpy()
        pairs = pc.list_parent_indices(id_lists).to_numpy() << 32 | ids
        pairs, occurrences = np.unique(pairs[ids >= 0], return_counts=True)
        doc_indices = pairs >> 32
        term_indices = pairs & 2**32 - 1
        lengths = np.bincount(doc_indices, minlength=len(id_lists))
        first_line = np.append(0, np.cumsum(np.maximum(1, -(-lengths // _LINE_WIDTH))))
        padding_before = first_line[:-1] * _LINE_WIDTH - (np.cumsum(lengths) - lengths)
        slot_indices = np.arange(len(pairs)) + padding_before[doc_indices]
        padded_ids = np.zeros((first_line[-1], _LINE_WIDTH), np.int32)
        counts = np.zeros((first_line[-1], 1, _LINE_WIDTH), np.float32)
        padded_ids.ravel()[slot_indices], counts.ravel()[slot_indices] = (
            term_indices,
            occurrences,
        )
        return cls(padded_ids, counts, first_line)

    def where(self, mask: np.ndarray) -> "Bags":
        """Return the documents selected by the boolean `mask`."""
        lines = np.flatnonzero(mask.take(self.owner))
        first_line = np.append(0, np.cumsum(np.diff(self.first_line).compress(mask)))
        return Bags(
            self.term_ids.take(lines, axis=0),
            self.counts.take(lines, axis=0),
            first_line,
        )

    def per_document(self, line_values: np.ndarray) -> np.ndarray:
        """Sum per-line values by document."""
        return np.add.reduceat(line_values, self.first_line[:-1])

    def likelihoods(
        self, topic_weights: np.ndarray, slot_weights: np.ndarray
    ) -> np.ndarray:
        """Return, per slot, the dot product of its document's topic weights and its term weights."""
        sums = topic_weights.take(self.owner, axis=0) @ slot_weights.transpose(0, 2, 1)
        sums += np.finfo(topic_weights.dtype).tiny
        return sums

    def topic_counts(
        self, topic_weights: np.ndarray, slot_weights: np.ndarray
    ) -> np.ndarray:
        """Return the expected topic counts per document.

        Each term occurrence is split across topics in proportion to topic weight times term weight.
        """
        likelihoods = self.likelihoods(topic_weights, slot_weights)
        ratios = np.divide(self.counts, likelihoods, out=likelihoods)
        return topic_weights * self.per_document(ratios @ slot_weights)


def term_ids(terms: pa.ChunkedArray, vocabulary: pa.Array) -> pa.ListArray:
    """Encode lists of terms as vocabulary indices, with -1 for out-of-vocabulary terms."""
    ids = pc.index_in(pc.list_flatten(terms), vocabulary).fill_null(-1).to_numpy()
    offsets = np.append(0, np.cumsum(pc.list_value_length(terms).to_numpy()))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def split_into_cache_chunks(bags: Bags) -> list[Bags]:
    """Split documents into contiguous chunks sized to stay in the CPU cache across iterations."""
    starts = np.flatnonzero(
        np.diff(bags.first_line[:-1] // _LINES_PER_CHUNK, prepend=-1)
    )
    chunks = []
    for start, stop in zip(starts, [*starts[1:], bags.n_docs]):
        lines = slice(bags.first_line[start], bags.first_line[stop])
        first_line = bags.first_line[start : stop + 1] - lines.start
        chunks.append(Bags(bags.term_ids[lines], bags.counts[lines], first_line))
    return chunks


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) to within 0.2%, keeping the result strictly positive.

    Uses two recurrence steps and the asymptotic expansion.
    """
    shifted = x + 1.5
    return (shifted + 1 / (24 * shifted)) * np.exp(-1 / x - 1 / (x + 1)) + 1e-15


def compute_term_weights(
    pseudo_counts: np.ndarray, totals: np.ndarray, model_indices: np.ndarray
) -> np.ndarray:
    """Compute exp(E[log p(term | topic)]), rescaled per model for numerical stability in float32.

    `pseudo_counts` is indexed by term and topic. `model_indices` maps each term to its model's row
    in `totals`.
    """
    normalizers = exp_digamma(totals)
    scale_factors = (normalizers.min(axis=1, keepdims=True) / normalizers).astype(
        np.float32
    )
    return exp_digamma(pseudo_counts) * scale_factors.take(model_indices, axis=0)


def run_e_step(bags: Bags, slot_weights: np.ndarray, tolerance: float) -> np.ndarray:
    """Estimate the Dirichlet parameters of each document's topic distribution with a `1 / k` prior.

    A document has converged once an iteration moves less than a `tolerance` fraction of its mass
    between topics.
    """
    k = slot_weights.shape[2]
    final_posterior = np.empty((bags.n_docs, 1, k), np.float32)
    doc_indices, active = np.arange(bags.n_docs), np.ones(bags.n_docs, bool)
    posterior = 1 / k + bags.topic_counts(np.ones_like(final_posterior), slot_weights)
    thresholds = 2 * tolerance * np.einsum("dik->d", posterior)
    while True:
        updated = 1 / k + bags.topic_counts(exp_digamma(posterior), slot_weights)
        converged = active & ~(
            np.einsum("dik->d", np.abs(updated - posterior)) >= thresholds
        )
        final_posterior[doc_indices.compress(converged)] = updated.compress(
            converged, axis=0
        )
        posterior, active = updated, active ^ converged
        n_active = np.count_nonzero(active)
        if not n_active:
            return final_posterior
        if 2 * n_active + _LINE_WIDTH < len(active):
            slot_weights = slot_weights.compress(active.take(bags.owner), axis=0)
            bags = bags.where(active)
            doc_indices, posterior, thresholds, active = (
                array.compress(active, axis=0)
                for array in (doc_indices, posterior, thresholds, active)
            )


def infer_topic_shares(
    term_topic_counts: np.ndarray, bags: Bags, tolerance: float
) -> np.ndarray:
    """Infer each document's expected topic distribution under a fitted model."""
    pseudo_counts = 1 / term_topic_counts.shape[1] + term_topic_counts
    totals = pseudo_counts.sum(axis=0, dtype=np.float64, keepdims=True)
    weights = compute_term_weights(pseudo_counts, totals, np.zeros(1, int))
    posterior = np.concatenate(
        [
            run_e_step(chunk, weights[chunk.term_ids], tolerance)[:, 0]
            for chunk in split_into_cache_chunks(bags)
        ],
        dtype=np.float64,
    )
    return posterior / posterior.sum(axis=1, keepdims=True)
