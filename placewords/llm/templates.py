"""Text templates that replace numbers, names and units with typed placeholders."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placewords.llm.words import (
    SpanHashes,
    Words,
    as_lists,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    string_hashes,
)

# English number words, units of measure, and pronouns that change when a name is substituted.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
UNITS = """% ° $ € £ ¥ percent degree degrees dollar dollars cent cents euro euros pound pounds yen
    mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers kilometre
    kilometres inch inches ft foot feet yard yards mile miles mph kph mg g kg gram grams kilogram
    kilograms oz ounce ounces lb lbs ton tons ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years""".split()
PRONOUNS = "he she him her his hers himself herself".split()

# Applied in order: remove separators within numbers, pad numbers and unit symbols with spaces,
# replace punctuation that can occur within a value with a space, and replace the rest with _BAR.
_BAR = "|"
_SPACING_RULES = (
    (r"([0-9])[.,]([0-9])", r"\1\2"),
    (r"[0-9]+|[%°$€£¥]", r" \0 "),
    (r"[-/'’]", " "),
    (r"[^\p{L}\p{M}\p{N}%°$€£¥ ]+", f" {_BAR} "),
)
_WORD, _NUMBER, _UNIT, _PRONOUN, _NAME = range(5)
# Widened item windows up to this multiple of the base width are never pruned.
_SHORT_ITEM_EXPANSION = 4


class Tokens(NamedTuple):
    """Token `codes` and `offsets` for a batch of texts, with each code's kind and hashed value."""

    kinds: np.ndarray
    values: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    def where(self, mask: np.ndarray) -> "Tokens":
        return self._replace(
            codes=self.codes[mask], offsets=lengths_to_offsets(mask)[self.offsets]
        )


def _merge_value_runs(tokens: Tokens, keep_mask: np.ndarray) -> Tokens:
    """Merge each run of numbers or of names into one token. Texts with no such run become empty."""
    kinds = tokens.kinds[tokens.codes]
    extends_run = np.zeros(len(kinds) + 1, bool)
    extends_run[1:-1] = (kinds[1:] == kinds[:-1]) & (
        (kinds[1:] == _NUMBER) | (kinds[1:] == _NAME)
    )
    extends_run[tokens.offsets] = False
    starts, last_indices = np.flatnonzero(np.diff(extends_run)).reshape(-1, 2).T
    bounds = lengths_to_offsets(last_indices + 1 - starts)
    run_hashes = SpanHashes(
        tokens.values[tokens.codes[concat_ranges(starts, np.diff(bounds))]]
    )
    codes = tokens.codes.copy()
    codes[starts] = len(tokens.kinds) + np.arange(len(starts))
    values = np.append(tokens.values, run_hashes.of(bounds[:-1], bounds[1:]))
    has_run = np.repeat(
        list_sums(extends_run[:-1], tokens.offsets) > 0, np.diff(tokens.offsets)
    )
    merged = Tokens(
        np.append(tokens.kinds, kinds[starts]), values, codes, tokens.offsets
    )
    return merged.where(keep_mask & has_run & ~extends_run[:-1])


def tokenize(texts: pa.Array) -> tuple[Tokens, Tokens]:
    """Tokenize texts twice: by word, and with values such as "Mary Jane" or "1/2" as one token."""
    for pattern, replacement in _SPACING_RULES:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    words = Words.split(texts)
    lowercased = pc.utf8_lower(words.vocabulary)

    def is_in(terms: list[str]) -> np.ndarray:
        return np.asarray(pc.is_in(lowercased, pa.array(terms, lowercased.type)))

    is_numeric = np.asarray(pc.utf8_is_numeric(lowercased)) | is_in(NUMBER_WORDS)
    is_capitalised = np.asarray(
        pc.utf8_is_title(pc.utf8_slice_codeunits(words.vocabulary, 0, 1))
    )
    conditions = [is_numeric, is_in(UNITS), is_in(PRONOUNS), is_capitalised]
    kinds = np.select(conditions, [_NUMBER, _UNIT, _PRONOUN, _NAME], _WORD).astype(
        np.uint8
    )
    tokens = Tokens(kinds, string_hashes(lowercased), words.codes, words.offsets)
    keep_mask = ~is_in([_BAR])[words.codes]
    return tokens.where(keep_mask), _merge_value_runs(tokens, keep_mask)


class _TypedTokens:
    """An encoding of a batch of texts, determined by the kind of each vocabulary entry."""

    def __init__(self, kinds: np.ndarray, values: np.ndarray, codes: np.ndarray):
        is_word = kinds == _WORD
        self.hashes = SpanHashes(
            np.where(is_word, values, kinds.astype(np.uint64))[codes]
        )
        self.fillings = np.where(
            is_word | (kinds == _PRONOUN), 0, values << 1 | (kinds == _NAME)
        )
        self._is_word = is_word[codes]
        self._words_before = lengths_to_offsets(self._is_word)

    def n_words(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._words_before[ends] - self._words_before[starts]

    def widened(
        self, starts: np.ndarray, ends: np.ndarray, min_words: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sparse spans widened to `min_words` plain words, first forwards, then backwards."""
        positions = np.flatnonzero(self._is_word)
        last = self._words_before[starts] + min_words - 1
        yield starts[last < len(positions)], positions[last[last < len(positions)]] + 1
        first = self._words_before[ends] - min_words
        yield positions[first[first >= 0]], ends[first >= 0]


# An encoding, plus the start and end indices of its windows in the flattened token array.
_Spans = tuple[_TypedTokens, np.ndarray, np.ndarray]


class Templates:
    """Template windows for matching a batch of texts, ignoring case and punctuation.

    A capitalised word may be a name, the start of a sentence or a formatting artefact, so each
    window is encoded twice: with such words as placeholders, and with them as plain words.

    A window has `width` tokens. If it has fewer than `min_words` plain words, its template would
    match unrelated text, so it is matched literally and also widened until it has that many. An
    item that is too short, or has too few plain words in total, becomes a single window.

    Windows are returned as text indices plus columns for the `template` hash, the `position` in
    the text, and `slots`. Each slot holds a hash of the placeholder's value (odd for names), or 0
    for any other token.
    """

    def __init__(self, tokens: Tokens, width: int, min_words: int):
        self._width, self._min_words = width, min_words
        named, values, self._codes, self._offsets = tokens
        self.lengths = np.diff(self._offsets)
        self._literal, self._plain, self._named = (
            _TypedTokens(kinds, values, self._codes)
            for kinds in (
                np.full_like(named, _WORD),
                np.where(named == _NAME, _WORD, named),
                named,
            )
        )
        # Number of tokens remaining in the text at each position, including the current one.
        self._room = np.repeat(self._offsets[1:], self.lengths) - np.arange(
            len(self._codes)
        )

    def item_windows(self) -> Iterator[tuple[np.ndarray, dict]]:
        """Yield the windows used to search for these texts. `whole` flags whole-item windows."""
        offsets = self._offsets
        non_empty = self.lengths > 0
        item_spans = self._whole_spans(offsets[:-1][non_empty], offsets[1:][non_empty])
        for whole, spans in (
            (False, map(self._thinned, self._sliding_spans())),
            (True, item_spans),
        ):
            for encoding, starts, ends in spans:
                text_indices, columns = self._windows(encoding, starts, ends)
                yield text_indices, columns | {
                    "whole": np.full(len(text_indices), whole)
                }

    def document_windows(
        self,
        whole_lengths: Iterable[int],
        max_width: int,
        hash_filter: Callable[[np.ndarray], np.ndarray],
    ) -> Iterator[tuple[np.ndarray, dict]]:
        """Yield the candidate windows that could match a set of `item_windows`.

        The arguments describe that set: `whole_lengths` lists the lengths of its whole-item
        windows, `max_width` is its maximum token count, and `hash_filter` accepts its template
        hashes.
        """
        for spans in (self._sliding_spans(), self._spans_as_items(whole_lengths)):
            for encoding, starts, ends in spans:
                mask = (ends - starts <= max_width) & hash_filter(
                    encoding.hashes.of(starts, ends)
                )
                yield self._windows(encoding, starts[mask], ends[mask])

    def _thinned(self, spans: _Spans) -> _Spans:
        """Prune long spans that share a start or end, keeping the longest and those of 2**n tokens.

        This keeps the number of slots linear in the length of a run of placeholders.
        """
        encoding, starts, ends = spans
        lengths = ends - starts
        mask = (np.diff(ends, prepend=-1) != 0) & (np.diff(starts, append=-1) != 0)
        mask |= (lengths <= _SHORT_ITEM_EXPANSION * self._width) | (
            np.bitwise_count(lengths) == 1
        )
        return encoding, starts[mask], ends[mask]

    def _n_names(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._plain.n_words(starts, ends) - self._named.n_words(starts, ends)

    def _fitting(
        self, encoding: _TypedTokens, starts: np.ndarray, ends: np.ndarray
    ) -> _Spans:
        """Drop spans that cross a text boundary or duplicate the plain encoding."""
        mask = ends - starts <= self._room[starts]
        if encoding is self._named:
            mask &= self._n_names(starts, ends) > 0
        return encoding, starts[mask], ends[mask]

    def _sliding_spans(self) -> Iterator[_Spans]:
        starts = np.flatnonzero(self._room >= self._width)
        ends = starts + self._width
        for encoding in (self._plain, self._named):
            is_sparse = encoding.n_words(starts, ends) < self._min_words
            yield self._fitting(encoding, starts[~is_sparse], ends[~is_sparse])
            for widened in encoding.widened(
                starts[is_sparse], ends[is_sparse], self._min_words
            ):
                yield self._fitting(encoding, *widened)
            if encoding is self._plain:
                yield self._literal, starts[is_sparse], ends[is_sparse]

    def _whole_spans(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[_Spans]:
        """Yield whole-item spans for each encoding in which sliding windows cannot cover them."""
        is_short = ends - starts < self._width
        n_plain = self._plain.n_words(starts, ends)
        n_names = self._n_names(starts, ends)
        n_words = n_plain - n_names
        is_sparse = n_words < self._min_words
        # With name placeholders, an item as short as "Who is Ann?" would match "This is Rome".
        is_specific = np.where(
            is_short, ~is_sparse | (n_words > n_names), is_sparse & (n_words > 0)
        )
        for encoding, mask in (
            (self._literal, is_short & (n_plain == 0)),
            (self._plain, (is_short | (n_plain < self._min_words)) & (n_plain > 0)),
            (self._named, is_specific & (n_names > 0)),
        ):
            yield encoding, starts[mask], ends[mask]

    def _spans_as_items(self, lengths: Iterable[int]) -> Iterator[_Spans]:
        """Yield spans of the given lengths, each encoded as if it were a whole item."""
        sparse = np.flatnonzero(self._room >= self._width)
        sparse = sparse[
            self._named.n_words(sparse, sparse + self._width) < self._min_words
        ]
        for length in lengths:
            if length < self._width:
                starts = np.flatnonzero(self._room >= length)
            else:
                starts = sparse[self._room[sparse] >= length]
            yield from self._whole_spans(starts, starts + length)

    def _windows(
        self, encoding: _TypedTokens, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, dict]:
        codes, offsets = self._codes, self._offsets
        text_indices = offsets.searchsorted(starts, "right") - 1
        slots = encoding.fillings[codes[concat_ranges(starts, ends - starts)]]
        return text_indices, {
            "template": encoding.hashes.of(starts, ends).view(np.int64),
            "position": starts - offsets[text_indices],
            "slots": as_lists(slots.view(np.int64), lengths_to_offsets(ends - starts)),
        }
