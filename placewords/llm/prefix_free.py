"""Count corpus n-grams using prefix-free parsing (Boucher et al., 2019).

A sliding window of a few tokens is hashed over each text, and the hash selects trigger windows. A
chunk runs from the start of one trigger to the end of the next, so adjacent chunks overlap by one
window. Chunking is content-defined: a passage is split the same way wherever it occurs, so
duplicates and shared passages reduce to a few dictionary entries, each with its frequency.

An n-gram is assigned to the chunk in which it starts, excluding the trailing overlap. If it is at
most one token longer than the window, it lies entirely within that chunk. Counting over distinct
chunks, weighted by frequency, therefore counts every occurrence exactly once.
"""

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewords.llm.bloom import build_bloom_filter, might_hold
from placewords.llm.staging import checkpoint_stage
from placewords.llm.words import (
    Words,
    as_bytes,
    as_lists,
    iter_chunks,
    lengths_to_offsets,
    concat_ranges,
    string_hashes,
    window_hashes,
)

# Phrases never span these characters. Each is normalized to _BREAK_TOKEN.
SEGMENT_DELIMITERS = ".,;:!?\n\x0b\f\r"
_BREAK_TOKEN = "."
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + SEGMENT_DELIMITERS).encode(),
    (string.ascii_lowercase + _BREAK_TOKEN * len(SEGMENT_DELIMITERS)).encode(),
)
# Periodic text may contain no trigger, so force a split at this multiple of the mean chunk length.
_MAX_CHUNK_LENGTH = 16
_PHRASES_PER_FILTER_BLOCK = 4
# Each task pre-aggregates counts over dictionary blocks of this size before the shuffle.
_BLOCK_BYTES = 2**23


def _tokenize_with_breaks(texts: pa.Array, overlap: int) -> Words:
    """Tokenize into words and breaks, padding each text with breaks as its last chunk's overlap."""
    delimiter = _BREAK_TOKEN.encode()
    normalized = [
        (text.translate(_NORMALIZATION_TABLE) + delimiter * overlap).replace(
            delimiter, b" %b " % delimiter
        )
        for text in as_bytes(texts)
    ]
    return Words.split(pa.array(normalized, pa.binary()).view(pa.string()))


def _parse_chunks(overlap: int, chunk_tokens: int, batches) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches):
        tokens = _tokenize_with_breaks(batch["text"], overlap)
        final_windows = tokens.offsets[1:] - overlap
        is_trigger = (window_hashes(tokens.hashes(), overlap) >> 32) % chunk_tokens == 0
        is_trigger[tokens.offsets[:-1]] = is_trigger[final_windows] = True
        positions = np.arange(len(is_trigger))
        tokens_since_trigger = positions - np.maximum.accumulate(positions * is_trigger)
        boundaries = np.flatnonzero(
            tokens_since_trigger % (_MAX_CHUNK_LENGTH * chunk_tokens) == 0
        )

        is_chunk_start = ~np.isin(boundaries[:-1], final_windows)
        starts = boundaries[:-1][is_chunk_start]
        lengths = np.diff(boundaries)[is_chunk_start] + overlap
        decoded = tokens.vocabulary.take(tokens.codes[concat_ranges(starts, lengths)])
        chunks = pc.binary_join(as_lists(decoded, lengths_to_offsets(lengths)), " ")
        langs = batch["lang"].take(final_windows.searchsorted(starts))
        yield pa.record_batch({"lang": langs, "text": chunks.cast(langs.type)})


def _phrase_hashes(tokens: Words, langs: pa.DictionaryArray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` tokens together with its language."""
    lang_hashes = string_hashes(langs.dictionary)[langs.indices.to_numpy()]
    return window_hashes(
        tokens.hashes() ^ np.repeat(lang_hashes, tokens.lengths), width
    )


def _hash_phrases(width: int, batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = Words.split(batch["phrase"])
        hashes = _phrase_hashes(tokens, batch["lang"].dictionary_encode(), width)
        yield pa.record_batch({"hash": hashes[tokens.offsets[:-1]].view(np.int64)})


def _rebatch(batches) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about `_BLOCK_BYTES` of text each."""
    buffer = []
    for batch in iter_chunks(batches):
        buffer.append(batch)
        if sum(part["text"].nbytes for part in buffer) >= _BLOCK_BYTES:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _count(
    width: int, overlap: int, shorter: Broadcast | None, batches
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch(batches):
        tokens, langs = Words.split(batch["text"]), batch["lang"].dictionary_encode()
        starts = concat_ranges(tokens.offsets[:-1], tokens.lengths - overlap)
        cumulative_breaks = lengths_to_offsets(
            tokens.codes == tokens.vocabulary.index(_BREAK_TOKEN).as_py()
        )
        starts = starts[cumulative_breaks[starts] == cumulative_breaks[starts + width]]
        if shorter is not None:
            in_bloom_filter = might_hold(
                shorter.value, _phrase_hashes(tokens, langs, width - 1)
            )
            starts = starts[in_bloom_filter[starts] & in_bloom_filter[starts + 1]]

        row_indices = np.repeat(np.arange(len(batch)), tokens.lengths)[starts]
        word_columns = {f"word_{i}": tokens.codes[starts + i] for i in range(width)}
        weights = {
            "lang": langs.indices.take(row_indices),
            "n": batch["frequency"].take(row_indices),
        }
        grouped = pa.table(word_columns | weights).group_by(
            ["lang", *word_columns], use_threads=False
        )
        for sums in grouped.aggregate([("n", "sum")]).to_batches():
            decoded = [tokens.vocabulary.take(sums[name]) for name in word_columns]
            phrases = pc.binary_join_element_wise(
                *decoded, pa.scalar(" ", decoded[0].type)
            )
            yield pa.record_batch(
                [langs.dictionary.take(sums["lang"]), phrases, sums["n_sum"]],
                names=["lang", "phrase", "count"],
            )


class PrefixFreeParse:
    """Prefix-free parse of non-null `lang, text` rows, for n-grams of up to `max_words` words.

    `dictionary` holds the distinct chunks per language as `lang, text, frequency`, checkpointed to
    shared storage. `chunk_tokens` is the mean distance between triggers and does not affect counts.
    """

    def __init__(self, texts: DataFrame, max_words: int, chunk_tokens: int) -> None:
        self._overlap = max(max_words - 1, 1)
        chunks = texts.select("lang", "text").mapInArrow(
            partial(_parse_chunks, self._overlap, chunk_tokens),
            "lang string, text string",
        )
        self.dictionary = checkpoint_stage(
            chunks.groupBy("lang", "text").agg(F.expr("count(*) AS frequency"))
        )

    def counts(self, width: int, made_of: DataFrame | None = None) -> DataFrame:
        """Return the exact `count` for each `lang` and `phrase` of `width` words.

        `made_of` is an optional materialized table of phrases that are one word shorter. If given,
        a Bloom filter prunes most phrases that do not both start and end with one of them before
        the shuffle.
        """
        if not 1 <= width <= self._overlap + 1:
            raise ValueError(f"This parse has no phrases of {width} words")
        broadcast_filter = None
        if made_of is not None:
            hashes = made_of.mapInArrow(
                partial(_hash_phrases, width - 1), "hash bigint"
            )
            bloom_filter = build_bloom_filter(
                hashes, "hash", made_of.count() // _PHRASES_PER_FILTER_BLOCK
            )
            broadcast_filter = made_of.sparkSession.sparkContext.broadcast(bloom_filter)
        partial_counts = self.dictionary.mapInArrow(
            partial(_count, width, self._overlap, broadcast_filter),
            "lang string, phrase string, count long",
        )
        # Most phrases are rare, so another map-side aggregation would cost more than it saves.
        by_phrase = partial_counts.repartition("lang", "phrase").groupBy(
            "lang", "phrase"
        )
        return by_phrase.agg(F.sum("count").alias("count"))
