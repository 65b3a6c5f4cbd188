"""Steps of an LDA fit. Each aggregates statistics over documents, then updates the model once.

A document's contribution depends only on the model and the document, and is rounded to fixed
point. The sums, and therefore the topics, are identical regardless of how documents are
partitioned across tasks or which other models are fitted in the same task.

Each step has three methods: `view` returns the model parameters needed for the given terms,
`tally` uses that view to compute partial sums over documents, and `update` applies the total.
"""

import pickle
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from placewords.operators import variational
from placewords.operators.terms import VOCABULARY_SIZE
from placewords.operators.variational import Bags

_FIXED_POINT_SCALE = 2.0**16

# Maps sorted term ids to one row of model parameters per term.
View = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LdaSettings:
    """LDA hyperparameters. Both Dirichlet priors are `1 / k`.

    A new model is initialized by clustering all its documents in `start_sweeps` k-means passes.
    Documents are then hashed by `doc_id` into mini-batches, which the `iterations` cycle through.
    A mini-batch is about `batch_fraction` of the documents, but no fewer than `min_batch_docs`.
    A document's topic mixture converges when less than `tolerance` of it changes in one pass.
    """

    k: int
    iterations: int = 100
    seed: int = 0
    vocabulary_size: int = VOCABULARY_SIZE
    batch_fraction: float = 0.05
    min_batch_docs: int = 32
    learning_offset: float = 16.0
    learning_decay: float = 0.51
    start_sweeps: int = 5
    tolerance: float = 0.01

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if not (value >= 0 if name == "seed" else value > 0):
                raise ValueError(f"{name} is too small: {value}")


class Fits(NamedTuple):
    """Training state for models with the same `k`, with their vocabularies concatenated.

    Per term: `evidence` by topic, `rarity` (IDF) and, once indexed, a bitmap of the `batches` that
    contain it. Per model: `n_terms`, `n_batches` and the total document count `n_docs`, of which
    `n_new` are added by this fit.
    """

    evidence: np.ndarray
    rarity: np.ndarray
    batches: np.ndarray
    n_terms: np.ndarray
    n_batches: np.ndarray
    n_docs: np.ndarray
    n_new: np.ndarray

    @classmethod
    def of_one(
        cls, evidence: np.ndarray, n_docs: int, n_new: int, settings: LdaSettings
    ) -> "Fits":
        n_batches = min(
            int(1 / settings.batch_fraction), n_new // settings.min_batch_docs
        )
        sizes = np.array([[len(evidence)], [max(n_batches, 1)], [n_docs], [n_new]])
        empty_bitmap = np.zeros((len(evidence), 0), np.uint8)
        return cls(evidence, np.zeros(len(evidence), np.float32), empty_bitmap, *sizes)

    @classmethod
    def joined(cls, parts: Iterable["Fits"]) -> "Fits":
        return cls(*map(np.concatenate, zip(*parts)))

    def by_term(self, model_values: np.ndarray) -> np.ndarray:
        return np.repeat(model_values, self.n_terms)

    def by_given_term(self, model_values: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Like `by_term` for the given sorted term ids, without scanning the whole vocabulary."""
        return np.repeat(
            model_values,
            np.diff(terms.searchsorted(np.cumsum(self.n_terms)), prepend=0),
        )

    def terms_of_batch(self, batch: int) -> np.ndarray:
        return np.flatnonzero(self.batches[:, batch // 8] & 128 >> batch % 8)


class Documents(NamedTuple):
    """Documents, each with its `model`, its `batch` out of `n_batches`, and a hash value `lot`."""

    bags: Bags
    model: np.ndarray
    n_batches: np.ndarray
    batch: np.ndarray
    lot: np.ndarray

    @classmethod
    def of(
        cls,
        bags: Bags,
        ids: np.ndarray,
        model: np.ndarray,
        n_batches: np.ndarray,
        seed: int,
    ):
        return cls(
            bags, model, n_batches[model], *cls.draw(ids, n_batches[model], seed)
        )

    @classmethod
    def from_arrays(cls, *arrays: np.ndarray) -> "Documents":
        return cls(Bags(*arrays[:3]), *arrays[3:])

    @classmethod
    def joined(cls, parts: Iterable["Documents"]) -> "Documents":
        term_ids, counts, part_offsets, *columns = zip(
            *(part.arrays() for part in parts)
        )
        offsets = np.append(
            0, np.cumsum(np.concatenate(list(map(np.diff, part_offsets))))
        )
        bags = Bags(np.concatenate(term_ids), np.concatenate(counts), offsets)
        return cls(bags, *map(np.concatenate, columns))

    def arrays(self) -> tuple[np.ndarray, ...]:
        return self.bags.term_ids, self.bags.counts, self.bags.first_line, *self[1:]

    @staticmethod
    def draw(
        ids: np.ndarray, n_batches: np.ndarray, seed: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Derive each document's mini-batch and `lot` from a seeded hash of its id."""
        offset, *multipliers = np.random.SeedSequence(seed).generate_state(4, np.uint64)
        hashes = ids.view(np.uint64) + offset
        for multiplier in multipliers:
            hashes = (hashes ^ hashes >> 32) * (multiplier | 1)
        high_bits, low_bits = np.divmod((hashes >> 16).view(np.int64), 2**24)
        return high_bits % n_batches, low_bits

    def where(self, mask: np.ndarray) -> "Documents":
        if mask.all():
            return self
        return Documents(self.bags.where(mask), *(column[mask] for column in self[1:]))


class Tally(NamedTuple):
    """Aggregated statistics: a row of `sums` for each observed term, and `n_docs` per model."""

    terms: np.ndarray
    sums: np.ndarray
    n_docs: np.ndarray

    @classmethod
    def total(cls, tallies: Sequence["Tally"]) -> "Tally":
        if len(tallies) == 1:
            return tallies[0]
        terms, term_index = _factorize_term_ids(
            np.concatenate([tally.terms for tally in tallies])
        )
        sums = np.zeros((len(terms), tallies[0].sums.shape[1]))
        for tally in tallies:
            rows = term_index.take(tally.terms)
            sums[rows] = sums.take(rows, axis=0) + tally.sums
        return Tally(terms, sums, sum(tally.n_docs for tally in tallies))

    def compact(self) -> bytes:
        """Serialize the tally for transfer, with lossless compression.

        Each term contributes to few topics, so zeros are omitted. The remaining sums are encoded
        as fixed-point integers and byte-shuffled, which yields long runs that compress well.
        """
        nonzero = self.sums != 0
        numbers = (
            np.diff(self.terms, prepend=0),
            self.sums[nonzero] * _FIXED_POINT_SCALE,
        )
        parts = *(part.astype(np.uint64) for part in numbers), np.packbits(nonzero)
        return pickle.dumps(
            (self.sums.shape[1], self.n_docs, *map(_compress_uints, parts))
        )

    @classmethod
    def total_of_compact(cls, payloads: Iterable[bytes]) -> "Tally":
        """Sum tallies serialized by `compact`, decompressing their sums one tally at a time."""
        widths, n_docs, term_deltas, scaled_sums, bitmaps = zip(
            *map(pickle.loads, payloads)
        )
        terms_by_tally = [
            np.cumsum(_decompress_uints(*deltas), dtype=np.int64)
            for deltas in term_deltas
        ]
        terms, term_index = _factorize_term_ids(np.concatenate(terms_by_tally))
        sums = np.zeros((len(terms), width := widths[0]))
        for term_ids, values, bitmap in zip(terms_by_tally, scaled_sums, bitmaps):
            indices = np.flatnonzero(
                np.unpackbits(_decompress_uints(*bitmap)).view(bool)
            )
            offsets = (term_index[term_ids] - np.arange(len(term_ids))) * width
            sums.ravel()[indices + offsets[indices // width]] += (
                _decompress_uints(*values) / _FIXED_POINT_SCALE
            )
        return Tally(terms, sums, sum(n_docs))

    def dense(self, n_terms: int) -> np.ndarray:
        sums = np.zeros((n_terms, self.sums.shape[1]), np.float32)
        sums[self.terms] = self.sums
        return sums


def _compress_uints(numbers: np.ndarray) -> tuple[int, int, bytes]:
    """Byte-shuffle and compress unsigned integers, returning `(count, byte width, data)`."""
    width = np.min_scalar_type(numbers.max(initial=0)).itemsize
    planes = numbers.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return len(numbers), width, pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _decompress_uints(count: int, width: int, compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(compressed, count * width, "zstd"), np.uint8)
    return np.column_stack(planes.reshape(width, count)).ravel().view(f"<u{width}")


def _factorize_term_ids(term_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct term ids and a lookup from each id to its index among them."""
    is_present = np.zeros(term_ids.max(initial=0) + 1, bool)
    is_present[term_ids] = True
    distinct = np.flatnonzero(is_present)
    term_index = np.empty(len(is_present), np.intp)
    term_index[distinct] = np.arange(len(distinct))
    return distinct, term_index


class _MiniBatch:
    """A step's documents, optionally filtered by `mask`, reindexed to their own `terms`."""

    def __init__(self, documents: Documents, mask: np.ndarray | None = None) -> None:
        n_models = documents.model.max() + 1
        documents = documents if mask is None else documents.where(mask)
        source_bags = documents.bags
        self.lots = documents.lot
        term_ids = source_bags.term_ids.astype(np.intp)
        self.terms, term_index = _factorize_term_ids(term_ids)
        self.bags = Bags(
            term_index.take(term_ids), source_bags.counts, source_bags.first_line
        )
        self._n_docs = np.bincount(documents.model, minlength=n_models)

    def tally(self, columns: Iterable[np.ndarray]) -> Tally:
        """Sum each column's per-slot values by term."""
        term_ids = self.bags.term_ids.ravel()
        n_terms = len(self.terms)
        scaled_sums = [
            np.bincount(term_ids, np.rint(column * _FIXED_POINT_SCALE).ravel(), n_terms)
            for column in columns
        ]
        return Tally(
            self.terms, np.column_stack(scaled_sums) / _FIXED_POINT_SCALE, self._n_docs
        )

    def tally_by_cluster(self, values: np.ndarray, labels: np.ndarray, k: int) -> Tally:
        """Sum per-slot values by term and document cluster."""
        bins = self.bags.term_ids * k + labels[self.bags.owner, None]
        scaled_sums = np.bincount(
            bins.ravel(),
            np.rint(values * _FIXED_POINT_SCALE).ravel(),
            len(self.terms) * k,
        )
        return Tally(
            self.terms, scaled_sums.reshape(-1, k) / _FIXED_POINT_SCALE, self._n_docs
        )


@dataclass(frozen=True)
class IndexBatchTerms:
    """Index which mini-batches contain each term, so later steps only need their batch's terms."""

    def view(self, fits: Fits, terms: np.ndarray) -> np.ndarray:
        return np.empty((len(terms), 0))

    def tally(self, view: View, documents: Documents) -> Tally:
        batch = _MiniBatch(documents)
        ones = np.ones(batch.bags.term_ids.shape)
        return batch.tally_by_cluster(ones, documents.batch, documents.n_batches.max())

    def update(self, fits: Fits, tally: Tally) -> Fits:
        return fits._replace(
            batches=np.packbits(tally.dense(len(fits.evidence)) > 0, axis=1)
        )


@dataclass(frozen=True)
class ComputeIdf:
    """Compute each term's inverse document frequency (IDF)."""

    def view(self, fits: Fits, terms: np.ndarray) -> np.ndarray:
        return np.empty((len(terms), 0))

    def tally(self, view: View, documents: Documents) -> Tally:
        batch = _MiniBatch(documents)
        return batch.tally([batch.bags.counts > 0])

    def update(self, fits: Fits, tally: Tally) -> Fits:
        doc_freq = tally.dense(len(fits.evidence))[:, 0]
        # A term that occurs in only one document carries no information about document similarity.
        idf = np.log(fits.by_term(fits.n_docs) / np.maximum(doc_freq, 1)) * (
            doc_freq > 1
        )
        return fits._replace(rarity=idf.astype(np.float32))


def _get_idf_and_centroids(fits: Fits, terms: np.ndarray) -> np.ndarray:
    return np.column_stack([fits.rarity.take(terms), fits.evidence.take(terms, axis=0)])


def _assign_clusters(
    view: View, batch: _MiniBatch
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return L2-normalized slot weights, cluster labels (random if no centroid matches) and `k`."""
    bags, params = batch.bags, view(batch.terms)
    idf = params[:, 0].copy()
    centroids = params[:, 1:].copy()
    weights = (bags.counts > 0) * idf.take(bags.term_ids)[:, None]
    norms = np.sqrt(bags.per_document((weights**2).sum(axis=2, keepdims=True)))
    weights /= np.maximum(norms, 1e-9)[bags.owner]
    slot_centroids = centroids.take(bags.term_ids, axis=0)
    similarity = bags.per_document(weights @ slot_centroids)[:, 0]
    random_labels = batch.lots // 2 % centroids.shape[1]
    labels = np.where(
        similarity.max(axis=1) > 0, similarity.argmax(axis=1), random_labels
    )
    return weights[:, 0], labels, centroids.shape[1]


@dataclass(frozen=True)
class KMeansStep:
    """Run a spherical k-means step on half of the documents, storing centroids in `evidence`.

    Each half is assigned using the other half's centroids. This keeps a document's own contribution
    from biasing its assignment, and avoids storing assignments between steps.
    """

    half: int

    def view(self, fits: Fits, terms: np.ndarray) -> np.ndarray:
        return _get_idf_and_centroids(fits, terms)

    def tally(self, view: View, documents: Documents) -> Tally:
        batch = _MiniBatch(documents, documents.lot % 2 == self.half)
        return batch.tally_by_cluster(*_assign_clusters(view, batch))

    def update(self, fits: Fits, tally: Tally) -> Fits:
        centroids = tally.dense(len(fits.evidence))
        squared_norms = np.add.reduceat(
            centroids**2, np.cumsum(fits.n_terms) - fits.n_terms
        )
        norms = np.maximum(np.sqrt(squared_norms), 1)
        return fits._replace(
            evidence=centroids / np.repeat(norms, fits.n_terms, axis=0)
        )


@dataclass(frozen=True)
class InitTopics:
    """Initialize each topic from a cluster's term counts, plus a pseudo-count of about 1 per term.

    With purely random initialization, terms common to all documents would let a few topics dominate.
    """

    seed: int

    def view(self, fits: Fits, terms: np.ndarray) -> np.ndarray:
        return _get_idf_and_centroids(fits, terms)

    def tally(self, view: View, documents: Documents) -> Tally:
        batch = _MiniBatch(documents)
        _, labels, k = _assign_clusters(view, batch)
        return batch.tally_by_cluster(batch.bags.counts[:, 0], labels, k)

    def update(self, fits: Fits, tally: Tally) -> Fits:
        shape = fits.n_terms.max(), fits.evidence.shape[1]
        noise = (
            np.random.default_rng(self.seed).uniform(0.9, 1.1, shape).astype(np.float32)
        )
        pseudo_counts = np.concatenate([noise[:n_terms] for n_terms in fits.n_terms])
        return fits._replace(evidence=tally.dense(len(fits.evidence)) + pseudo_counts)


@dataclass(frozen=True)
class OnlineUpdate:
    """Apply one online update: move topics towards a mini-batch estimate scaled to corpus size."""

    settings: LdaSettings
    iteration: int

    def view(self, fits: Fits, terms: np.ndarray) -> np.ndarray:
        k = fits.evidence.shape[1]
        ends = np.cumsum(fits.n_terms)
        totals = (
            np.add.reduceat(fits.evidence, ends - fits.n_terms)
            + fits.n_terms[:, None] / k
        )
        pseudo_counts = 1 / k + fits.evidence.take(terms, axis=0)
        model_index = fits.by_given_term(np.arange(len(ends)), terms)
        return variational.compute_term_weights(pseudo_counts, totals, model_index)

    def tally(self, view: View, documents: Documents) -> Tally:
        batch = _MiniBatch(
            documents, documents.batch == self.iteration % documents.n_batches
        )
        weights = view(batch.terms)
        expected_counts = np.empty(
            (weights.shape[1], *batch.bags.term_ids.shape), np.float32
        )
        offset = 0
        for chunk in variational.split_into_cache_chunks(batch.bags):
            slot_weights = weights.take(chunk.term_ids, axis=0)
            posterior = variational.run_e_step(
                chunk, slot_weights, self.settings.tolerance
            )
            mixture = variational.exp_digamma(posterior)
            out = expected_counts[:, offset : offset + len(slot_weights)]
            np.multiply(
                slot_weights.transpose(2, 0, 1),
                mixture[chunk.owner].transpose(2, 0, 1),
                out,
            )
            out *= (chunk.counts / chunk.likelihoods(mixture, slot_weights))[:, 0]
            offset += len(slot_weights)
        return batch.tally(expected_counts)

    def update(self, fits: Fits, tally: Tally) -> Fits:
        settings = self.settings
        learning_rate = (
            settings.learning_offset + self.iteration + 1
        ) ** -settings.learning_decay
        # Cap the rate so the fraction of a model replaced over all iterations is <= n_new / n_docs.
        max_rates = 1 - (1 - fits.n_new / fits.n_docs) ** (1 / settings.iterations)
        rates = np.minimum(learning_rate, max_rates) * (tally.n_docs > 0)
        scales = fits.by_given_term(
            rates * fits.n_docs / np.maximum(tally.n_docs, 1), tally.terms
        )
        decay = (1 - rates).astype(np.float32)
        evidence = fits.evidence * (
            decay[0] if len(decay) == 1 else fits.by_term(decay)[:, None]
        )
        evidence[tally.terms] = (
            evidence.take(tally.terms, axis=0) + tally.sums * scales[:, None]
        )
        return fits._replace(evidence=evidence)


Step = IndexBatchTerms | ComputeIdf | KMeansStep | InitTopics | OnlineUpdate


def build_init_steps(settings: LdaSettings) -> list[Step]:
    """Return the steps that initialize the topics of an untrained model."""
    kmeans_steps = [KMeansStep(0), KMeansStep(1)] * settings.start_sweeps
    return [ComputeIdf(), *kmeans_steps, InitTopics(settings.seed)]


def build_training_steps(settings: LdaSettings) -> list[OnlineUpdate]:
    return [
        OnlineUpdate(settings, iteration) for iteration in range(settings.iterations)
    ]
