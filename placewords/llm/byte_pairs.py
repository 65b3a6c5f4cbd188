"""Byte-level BPE primitives: pre-tokenization into words, and pair merging within a word."""

import heapq
import sys
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placewords.llm.words import as_lists, lengths_to_offsets

# Each match of this pattern is one word (pre-token).
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
_SURROGATES = slice(0xD800, 0xE000)


def character_classes() -> np.ndarray:
    """Map each code point to one of SPLIT_PATTERN's four classes, using Arrow's Unicode tables."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    code_points[_SURROGATES] = 0
    characters = pa.array(code_points.view("U1"))
    is_letter = pc.utf8_is_alpha(characters)
    is_number = pc.utf8_is_numeric(characters)
    is_whitespace = pc.match_substring_regex(characters, r"[\t-\r\x85\p{Z}]")
    class_masks = [np.asarray(mask) for mask in (is_letter, is_number, is_whitespace)]
    return np.select(class_masks, [_LETTER, _NUMBER, _WHITE], _OTHER).astype(np.uint8)


def split_words(texts: pa.Array, classes: np.ndarray) -> pa.ListArray:
    """Split valid UTF-8 texts into the matches of SPLIT_PATTERN.

    The matches cover the whole text, and each boundary depends only on a few nearby characters.
    This allows a vectorized search, which is several times faster than sequential regex matching.
    """
    joined = "".join(texts.to_pylist())
    code_points = np.frombuffer(f"{joined}\0".encode("utf-32-le"), "<u4")
    text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    is_text_start = np.zeros(len(code_points), bool)
    is_text_start[text_starts] = True

    char_classes = classes[code_points]
    is_word_start = is_text_start | np.append(
        True, char_classes[1:] != char_classes[:-1]
    )
    # Split off the last whitespace character before non-whitespace. A space joins the next word.
    is_last_whitespace = (
        (char_classes[:-1] == _WHITE) & is_word_start[1:] & ~is_text_start[1:]
    )
    is_word_start[:-1] |= is_last_whitespace
    is_word_start[1:] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))
    apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        is_word_start[matches + 1], is_word_start[matches + len(suffix) + 1] = (
            False,
            True,
        )

    data = np.frombuffer(f"{joined}\0".encode(), np.uint8)
    word_starts = np.flatnonzero(is_word_start)
    byte_starts = np.flatnonzero(data & 0xC0 != 0x80)[word_starts].astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_starts) - 1, *map(pa.py_buffer, (byte_starts, data))
    )
    return as_lists(words, word_starts.searchsorted(text_starts))


def merge_pairs(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word as token ids by repeatedly merging the adjacent pair with the lowest rank.

    Ties go to the leftmost pair. A heap keeps the running time at O(n log n) for n bytes.
    """
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Tokens are indexed by start offset. An end of 0 marks a token merged into its predecessor.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends[:size]) if end]
