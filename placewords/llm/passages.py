"""Encode documents as bags of passages for input to the attention network."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placewords.llm.words import (
    Words,
    as_lists,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    string_hashes,
    window_hashes,
)

WORD_BUCKETS = 2**15
PASSAGES_SCHEMA = "features array<double>, lengths array<bigint>, words array<smallint>"

_SENTENCE_ENDS = ".?!"
_PROSE_PUNCTUATION = _SENTENCE_ENDS + ",;:'\"()"
# Minimum length of a long word. The word length feature is capped at twice this value.
_LONG_WORD_LENGTH = 12
_PHRASE_WORDS = 3


def _word_shape_features(vocabulary: pa.Array, stems: pa.Array) -> np.ndarray:
    """Return one row of language-independent shape features per word."""
    lengths, stem_lengths = (
        pc.utf8_length(words).to_numpy() for words in (vocabulary, stems)
    )
    n_terminators = (
        lengths - pc.utf8_length(pc.ascii_rtrim(vocabulary, _SENTENCE_ENDS)).to_numpy()
    )
    n_symbols = (
        pc.utf8_length(pc.ascii_trim(vocabulary, _PROSE_PUNCTUATION)).to_numpy()
        - stem_lengths
    )
    columns = [
        np.minimum(lengths, 2 * _LONG_WORD_LENGTH) / _LONG_WORD_LENGTH,
        stem_lengths == 0,
        stem_lengths <= 3,
        stem_lengths >= _LONG_WORD_LENGTH,
        pc.utf8_is_alpha(stems),
        pc.utf8_is_numeric(stems),
        pc.utf8_is_upper(stems),
        pc.utf8_is_title(stems),
        pc.ends_with(vocabulary, ","),
        n_terminators == 1,
        n_terminators > 1,
        n_symbols > 0,
    ]
    return np.column_stack(
        [np.asarray(column).astype(np.float32) for column in columns]
    )


def _is_repeat(keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true where a key duplicates an earlier one."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


@dataclass(frozen=True)
class Passages:
    """A batch of encoded documents, each with at least one passage.

    `features` and `lengths` hold each passage's feature vector and word count. `words` holds the
    hash bucket of every word, and `bag_sizes` holds the number of passages per document.
    """

    features: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    bag_sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, passage_words: int) -> "Passages":
        """Split each text evenly into passages of at most `passage_words` words and encode them."""
        words = Words.split(texts)
        bag_sizes = np.maximum(-(-words.lengths // passage_words), 1)
        doc_indices = np.repeat(np.arange(len(texts)), bag_sizes)
        positions = concat_ranges(np.zeros_like(bag_sizes), bag_sizes)
        starts = (
            words.offsets[doc_indices]
            + positions * words.lengths[doc_indices] // bag_sizes[doc_indices]
        )
        offsets = np.append(starts, len(words.codes))
        lengths = np.diff(offsets)

        stems = pc.ascii_trim(words.vocabulary, string.punctuation)
        hashes = string_hashes(pc.utf8_lower(stems))[words.codes]
        passage_indices = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
        # Salt with the document index so words and phrases do not match across documents.
        salted_hashes = hashes + np.repeat(
            np.arange(len(texts), dtype=np.uint64), words.lengths
        )
        phrase_hashes = window_hashes(
            np.pad(salted_hashes, (_PHRASE_WORDS - 1, 0)), _PHRASE_WORDS
        )
        is_consecutive_repeat = np.diff(salted_hashes, prepend=np.uint64(0)) == 0
        word_features = [
            _word_shape_features(words.vocabulary, stems)[words.codes],
            is_consecutive_repeat,
            _is_repeat(hashes + passage_indices),
            _is_repeat(phrase_hashes),
        ]
        sums = np.column_stack([list_sums(values, offsets) for values in word_features])
        scaled_log_lengths = np.log1p(lengths) / np.log1p(passage_words)
        features = np.column_stack(
            [sums / np.maximum(lengths, 1)[:, None], scaled_log_lengths]
        )
        return cls(
            features, lengths, (hashes % WORD_BUCKETS).astype(np.int16), bag_sizes
        )

    def to_columns(self) -> dict[str, pa.Array]:
        """Return Arrow columns matching PASSAGES_SCHEMA, with one row per document."""
        bag_offsets = lengths_to_offsets(self.bag_sizes)
        return {
            "features": as_lists(
                self.features.ravel(), bag_offsets * self.features.shape[1]
            ),
            "lengths": as_lists(self.lengths, bag_offsets),
            "words": as_lists(
                self.words, lengths_to_offsets(self.lengths)[bag_offsets]
            ),
        }

    @classmethod
    def from_columns(cls, table: pa.Table) -> "Passages":
        features, lengths, words = (
            pc.list_flatten(table[name]).to_numpy()
            for name in ("features", "lengths", "words")
        )
        bag_sizes = pc.list_value_length(table["lengths"]).to_numpy()
        return cls(features.reshape(len(lengths), -1), lengths, words, bag_sizes)

    def take(self, doc_indices: np.ndarray) -> "Passages":
        """Return the passages of the documents at the given indices."""
        bag_sizes = self.bag_sizes[doc_indices]
        passage_indices = concat_ranges(
            lengths_to_offsets(self.bag_sizes)[doc_indices], bag_sizes
        )
        word_indices = concat_ranges(
            lengths_to_offsets(self.lengths)[passage_indices],
            self.lengths[passage_indices],
        )
        return Passages(
            self.features[passage_indices],
            self.lengths[passage_indices],
            self.words[word_indices],
            bag_sizes,
        )
