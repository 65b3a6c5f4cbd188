"""Flat arrays of words and hashes for vectorised processing of text batches.

Variable-length lists use the Arrow layout: list `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A task's working memory is a few dozen times the size of the text chunk it processes.
CHUNK_BYTES = 2**21

# Odd 64-bit constants: the golden ratio, and the two multipliers of SplitMix64's finaliser.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, `text` with nulls replaced by empty strings, and `extra_cols`."""
    text = F.ifnull(F.col("text").cast("string"), F.lit(""))
    return documents.select(
        F.col("doc_id").cast("long"), text.alias("text"), *extra_cols
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of whole rows that exceed `chunk_bytes` by at most one `text`."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        chunk_starts = np.flatnonzero(np.diff(byte_offsets // chunk_bytes, prepend=-1))
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of numbers or rows. Empty lists sum to zero."""
    non_empty = np.diff(offsets) > 0
    non_empty_sums = np.add.reduceat(values, offsets[:-1][non_empty])
    sums = np.zeros((len(non_empty), *values.shape[1:]), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rows_as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return as_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Convert strings to UTF-8 `bytes` objects."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    for multiplier in _MIX_MULTIPLIERS:
        hashes ^= hashes >> 31
        hashes *= multiplier
    return hashes


def sequence_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash of each sequence, where column `i` holds item `i` of every sequence."""
    first, *rest = columns
    hashes = first.astype(np.uint64)
    for column in rest:
        hashes *= _HASH_BASE
        hashes += column
    return _mix_hashes(hashes)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window `hashes[i:i + width]`."""
    n_windows = max(len(hashes) - width + 1, 0)
    return sequence_hashes(
        hashes[offset : offset + n_windows] for offset in range(width)
    )


class SpanHashes:
    """Constant-time hashing of spans of any length, with the same results as `window_hashes`."""

    def __init__(self, hashes: np.ndarray):
        inverse = np.uint64(pow(int(_HASH_BASE), -1, 2**64))
        self._powers = np.cumprod(np.full(len(hashes) + 1, _HASH_BASE))
        self._sums = np.cumprod(np.full(len(hashes) + 1, inverse))
        self._sums[1:] *= hashes
        np.cumsum(self._sums, out=self._sums)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of `hashes[start:end]` for each start and end."""
        return _mix_hashes((self._sums[ends] - self._sums[starts]) * self._powers[ends])


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order, dictionary-encoded as indices into `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace (space, and tab through carriage return)."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        words = tokens.filter(non_empty).dictionary_encode()
        offsets = lengths_to_offsets(
            list_sums(non_empty, token_lists.offsets.to_numpy())
        )
        return cls(words.dictionary, words.indices.to_numpy(), offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a hash of each word."""
        return string_hashes(self.vocabulary)[self.codes]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `width`-word shingles, in order, and their per-text offsets.

        A text shorter than `width` produces one shingle, and a text without words produces none.
        """
        lengths = self.lengths
        padded = np.insert(self.hashes(), np.repeat(self.offsets[1:], width - 1), 0)
        counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
        starts = concat_ranges(lengths_to_offsets(lengths + width - 1)[:-1], counts)
        return window_hashes(padded, width)[starts], lengths_to_offsets(counts)
