"""Corpus-scale byte-level BPE that encodes each distinct word only once.

1. Aggregate the words of all texts into a table of distinct words, and encode each one.
2. Explode the texts into words with their positions, and join them with that table.
3. Reassemble each text's token ids by position.

Word frequencies are heavily skewed, so the join handles hot keys separately. The most frequent
words are broadcast, up to a size limit, and the rare words go through a shuffle join. Each text is
carried as a compact `outline`, with a frequent word's index or a rare-word marker at each position.
"""

import base64
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from placewords.llm.byte_pairs import character_classes, merge_pairs, split_words
from placewords.llm.staging import checkpoint_stage
from placewords.llm.words import (
    as_bytes,
    as_lists,
    iter_chunks,
    lengths_to_offsets,
    string_hashes,
    select_texts,
)
from placewords.operators.joins import salted_join

# Broadcast size limits for the frequent-word table and the tokenizer vocabulary.
MAX_FREQUENT_WORD_BYTES = 2**25
MAX_TOKEN_BYTES = 2**25
# Per-entry overhead in either table.
_ENTRY_BYTES = 32

# Word counting processes one block of texts at a time. The other steps need more memory per input
# byte, so they use smaller chunks.
_BLOCK_BYTES = 2**23
_CHUNK_BYTES = 2**19
_IDS_PER_BATCH = 2**18

_RARE_WORD_INDEX = 0
_TEXT_KEY = ["owner", "text_hash"]


@dataclass(frozen=True)
class BytePairVocabulary:
    """A mapping from each token's bytes to its merge rank, which is also its token id."""

    ranks: Mapping[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        if len(set(self.ranks.values())) < len(self.ranks):
            raise ValueError("Two tokens of the vocabulary have the same rank")
        if sum(len(token) + _ENTRY_BYTES for token in self.ranks) > MAX_TOKEN_BYTES:
            raise ValueError(f"A vocabulary may take at most {MAX_TOKEN_BYTES} bytes")

    @classmethod
    def from_rank_file(cls, path: str) -> "BytePairVocabulary":
        """Load a `.tiktoken` file on the driver. Each line has a base64 token and its rank."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def token_table(self) -> pa.RecordBatch:
        """Return a lookup table with one `id, token` row per token."""
        ids = pa.array(self.ranks.values(), pa.int32())
        return pa.record_batch({"id": ids, "token": list(self.ranks)})


def _count_words(classes: Broadcast, batches) -> Iterator[pa.RecordBatch]:
    for block in iter_chunks(batches, _BLOCK_BYTES):
        chunks = iter_chunks([block], _CHUNK_BYTES)
        words = [split_words(chunk["text"], classes.value).values for chunk in chunks]
        word_counts = pc.value_counts(pa.chunked_array(words))
        yield pa.record_batch(word_counts.flatten(), names=["word", "count"])


def _encode_words(ranks: Broadcast, batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = map(partial(merge_pairs, ranks=ranks.value), as_bytes(batch["word"]))
        yield batch.append_column("ids", pa.array(ids, pa.list_(pa.int32())))


def _find_frequency_threshold(encoded_words: DataFrame) -> int | None:
    """Return a minimum count whose qualifying words fit in MAX_FREQUENT_WORD_BYTES, or None."""
    bands = (
        encoded_words.groupBy(F.expr("floor(16 * log2(count)) AS band"))
        .agg(
            F.expr("min(count) AS least"),
            F.expr(
                f"sum(octet_length(word) + 4L * size(ids) + {_ENTRY_BYTES}) AS n_bytes"
            ),
        )
        .collect()
    )
    bands.sort(reverse=True)
    cumulative_bytes = accumulate(band.n_bytes for band in bands)
    thresholds = (
        band.least
        for band, total in zip(bands, cumulative_bytes)
        if total <= MAX_FREQUENT_WORD_BYTES
    )
    return min(thresholds, default=None)


def _build_frequent_word_table(frequent_words: DataFrame) -> dict:
    """Build hash-indexed `word` and `ids` arrays: the rare-word marker, then by descending count."""
    words = frequent_words.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    rare_word_marker = pa.table({"word": [""], "count": [0], "ids": [[]]}, words.schema)
    (lookup,) = (
        pa.concat_tables([rare_word_marker, words]).combine_chunks().to_batches()
    )
    hashes = string_hashes(lookup["word"])
    hash_index = {
        "hashes": np.sort(hashes),
        "by_hash": np.argsort(hashes).astype(np.int32),
    }
    return {"word": lookup["word"], "ids": lookup["ids"]} | hash_index


def _lookup_word_indices(words: pa.Array, frequent: dict) -> np.ndarray:
    """Return each word's index in the frequent-word table, or `_RARE_WORD_INDEX` if absent."""
    dict_encoded = words.dictionary_encode()
    hash_positions = frequent["hashes"].searchsorted(
        string_hashes(dict_encoded.dictionary)
    )
    word_indices = frequent["by_hash"].take(hash_positions, mode="clip")
    is_match = np.asarray(
        pc.equal(frequent["word"].take(word_indices), dict_encoded.dictionary)
    )
    return np.where(is_match, word_indices, _RARE_WORD_INDEX)[
        dict_encoded.indices.to_numpy()
    ]


def _explode_rare_words(
    classes: Broadcast, frequent: Broadcast, batches
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        words = split_words(chunk["text"], classes.value)
        positions = np.flatnonzero(
            _lookup_word_indices(words.values, frequent.value) == _RARE_WORD_INDEX
        )
        offsets = words.offsets.to_numpy()
        row_indices = offsets.searchsorted(positions, "right") - 1
        rare_words = {
            "position": positions - offsets[row_indices],
            "word": words.values.take(positions),
        }
        yield pa.record_batch(
            {name: chunk[name].take(row_indices) for name in _TEXT_KEY} | rare_words
        )


def _pack_indices(numbers: np.ndarray) -> bytes:
    """Pack integers of up to 20 bits as UTF-8 code points, so the smallest take a single byte."""
    as_text = numbers.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
    return as_text.encode("utf-8", "surrogatepass")


def _unpack_indices(packed: bytes) -> np.ndarray:
    as_text = packed.decode("utf-8", "surrogatepass")
    return np.frombuffer(as_text.encode("utf-32-le", "surrogatepass"), "<u4")


def _encode_word_indices(
    classes: Broadcast, frequent: Broadcast, batches
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        words = split_words(chunk["text"], classes.value)
        word_indices = _lookup_word_indices(words.values, frequent.value)
        indices_by_text = np.split(word_indices, words.offsets.to_numpy()[1:-1])
        yield chunk.drop_columns("text").append_column(
            "outline", pa.array(map(_pack_indices, indices_by_text))
        )


def _assemble_token_ids(frequent: Broadcast) -> Column:
    """Build each text's token ids from its `outline` and its ordered rare-word ids (`fillings`)."""

    def assemble_chunk(chunk: pa.RecordBatch) -> pa.ListArray:
        frequent_ids = frequent.value["ids"]
        indices_by_text = [
            _unpack_indices(packed) for packed in as_bytes(chunk["text"])
        ]
        indices = np.concatenate(indices_by_text)
        rare_ids = chunk["fillings"].flatten().cast(frequent_ids.type)
        indices[indices == _RARE_WORD_INDEX] = len(frequent_ids) + np.arange(
            len(rare_ids)
        )
        ids_by_word = pa.concat_arrays([frequent_ids, rare_ids]).take(indices)
        text_offsets = lengths_to_offsets(list(map(len, indices_by_text)))
        return as_lists(
            ids_by_word.values, ids_by_word.offsets.to_numpy()[text_offsets]
        )

    @F.arrow_udf("array<int>")
    def reassemble(packed_indices: pa.Array, rare_ids: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": packed_indices, "fillings": rare_ids})
        return pa.concat_arrays(
            list(map(assemble_chunk, iter_chunks([batch], _CHUNK_BYTES)))
        )

    return reassemble("outline", "fillings")


def encode(documents: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Return `doc_id` and the token `ids` of each row's full text, without special tokens.

    Null or empty text yields no ids. Invalid UTF-8 is replaced with U+FFFD. Each input row produces
    exactly one output row, even if its id is null, duplicated, or shared with a different text.
    `documents` is scanned three times, so it should be materialized first.
    """
    sc = documents.sparkSession.sparkContext
    classes, ranks = map(sc.broadcast, (character_classes(), dict(vocabulary.ranks)))
    texts = select_texts(documents).selectExpr(
        "doc_id",
        "ifnull(doc_id, xxhash64(0, text)) AS owner",
        "xxhash64(text) AS text_hash",
        "make_valid_utf8(text) AS text",
    )
    encoded_words = checkpoint_stage(
        texts.select("text")
        .mapInArrow(partial(_count_words, classes), "word string, count bigint")
        # Counts are pre-aggregated per task, so repartition first to skip map-side aggregation.
        .repartition("word")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .mapInArrow(
            partial(_encode_words, ranks), "word string, count bigint, ids array<int>"
        )
    )
    is_frequent = F.col("count") >= F.lit(_find_frequency_threshold(encoded_words))
    frequent = sc.broadcast(
        _build_frequent_word_table(encoded_words.where(is_frequent))
    )

    key_schema = "owner bigint, text_hash bigint"
    rare_occurrences = texts.mapInArrow(
        partial(_explode_rare_words, classes, frequent),
        f"{key_schema}, position bigint, word string",
    )
    rare_words = encoded_words.where(~is_frequent.eqNullSafe(True))
    rare_ids = checkpoint_stage(
        salted_join(
            rare_occurrences,
            encoded_words,
            ["word"],
            [*_TEXT_KEY, "position"],
            key_counts=rare_words,
        )
        .groupBy(_TEXT_KEY)
        .agg(F.expr("sort_array(collect_set(struct(position, ids))).ids AS fillings"))
    )
    packed_texts = texts.mapInArrow(
        partial(_encode_word_indices, classes, frequent),
        f"doc_id bigint, {key_schema}, outline binary",
    )
    joined = packed_texts.join(rare_ids, _TEXT_KEY, "left")
    return joined.select("doc_id", _assemble_token_ids(frequent).alias("ids"))


def _split_list_array(id_lists: pa.ListArray) -> Iterator[pa.ListArray]:
    """Split a list array on row boundaries into batches of about `_IDS_PER_BATCH` ids."""
    batch_indices = id_lists.offsets.to_numpy()[:-1] // _IDS_PER_BATCH
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(batch_indices, prepend=-1)), len(id_lists)]
    ):
        yield id_lists.slice(start, end - start)


def decode(encoded: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Decode the `ids` column to bytes, adding or replacing the `decoded` column.

    Each task looks up ids in the broadcast token table, which preserves rows and token order and
    avoids a shuffle. Null or empty `ids` decode to empty bytes. A null or unknown id makes
    `decoded` null. Other columns and duplicate rows are preserved.
    """
    token_table = encoded.sparkSession.sparkContext.broadcast(vocabulary.token_table())

    def decode_batch(id_lists: pa.ListArray) -> pa.Array:
        tokens = token_table.value["token"].take(
            pc.index_in(id_lists.flatten(), token_table.value["id"])
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return pc.binary_join(as_lists(tokens, offsets), b"")

    @F.arrow_udf(BinaryType())
    def decode_ids(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [decode_batch(id_lists) for id_lists in _split_list_array(ids)]
        )

    return encoded.withColumn("decoded", decode_ids("ids"))


@F.arrow_udf(BinaryType())
def as_uint32_bytes(ids: pa.Array) -> pa.Array:
    """Serialize token id lists as little-endian uint32, the usual format for training shards."""
    values = ids.flatten().to_numpy().astype("<i4", copy=False)
    offsets = pa.array(
        4 * lengths_to_offsets(pc.list_value_length(ids).fill_null(0)), pa.int32()
    )
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)
