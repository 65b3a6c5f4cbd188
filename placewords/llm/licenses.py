"""Detect license texts and notices anywhere in a document, without a shuffle.

Templates are grouped by length. For each group, a text is split into overlapping windows so that
any occurrence of a template fits entirely within one window. MinHash LSH retrieves candidate
templates for each window. Candidates are verified by exact containment: the fraction of the
template's shingles that occur in the window.

A window of w shingles that contains c of a template's t shingles has a Jaccard similarity of at
least c / (w + t - c) with it. Each group's band count is derived from the lowest such similarity.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewords.llm.license_templates import (
    PROPRIETARY_CATEGORY,
    TEMPLATES,
    LicenseTemplate,
)
from placewords.llm.minhash import Banding
from placewords.llm.words import (
    Words,
    iter_chunks,
    lengths_to_offsets,
    concat_ranges,
    select_texts,
)

# The index is sent to every executor, so cap its input size. The full SPDX license list fits.
MAX_TEMPLATES = 5000
MAX_TEMPLATE_CHARS = 2**24

_MATCH_FIELDS = {
    "license": "string",
    "category": "string",
    "containment": "double",
    "first_word": "int64",
    "end_word": "int64",
}
_RESULT_SCHEMA = (
    "doc_id bigint, matches array<struct<license: string, category: string, containment: double, "
    "first_word: bigint, end_word: bigint>>"
)
_FILTER_BITS = 22
_WINDOWS_PER_BATCH = 2048


@dataclass(frozen=True)
class LicenseSettings:
    """Match threshold and LSH parameters for license detection.

    A window matches if it contains at least `percent` of a template's distinct word shingles. LSH
    uses `band_rows` MinHash values per band, with a false negative rate up to `miss_probability`.
    """

    shingle_words: int = 3
    percent: int = 80
    band_rows: int = 2
    miss_probability: float = 1e-6


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\p{L}\p{M}\p{N} ]+", " "
    )
    return Words.split(normalized).shingles(width)


class TemplateGroup:
    """An LSH index of templates that are at most `stride` shingles long.

    Windows are `2 * stride` shingles long and start every `stride` shingles.
    """

    def __init__(
        self,
        stride: int,
        shingle_sets: dict[LicenseTemplate, np.ndarray],
        settings: LicenseSettings,
    ):
        self.stride = stride
        self.templates = list(shingle_sets)
        self.sets = list(shingle_sets.values())
        sizes = np.array([len(shingles) for shingles in self.sets])
        self.needed = -(-sizes * settings.percent // 100)
        self.least_similarity = (self.needed / (2 * stride + sizes - self.needed)).min()
        self.banding = Banding.for_similarity(
            self.least_similarity, settings.band_rows, settings.miss_probability
        )
        keys = self._band_keys(np.concatenate(self.sets), sizes).ravel()
        order = np.argsort(keys)
        self.keys, self.key_owners = keys[order], order // self.banding.bands

    def _band_keys(self, shingles: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self.banding.band_keys(
            self.banding.signatures(shingles, lengths_to_offsets(lengths))
        )

    def windows(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window start and end positions for the texts delimited by `offsets`."""
        counts = np.maximum(-(-np.diff(offsets) // self.stride) - 1, 1)
        window_idx = concat_ranges(np.zeros_like(counts), counts)
        starts = np.repeat(offsets[:-1], counts) + self.stride * window_idx
        return starts, np.minimum(
            starts + 2 * self.stride, np.repeat(offsets[1:], counts)
        )

    def retrieve(
        self, shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator:
        """Return the distinct (window index, template index) candidates that share a band key."""
        keys = self._band_keys(
            shingles[concat_ranges(starts, ends - starts)], ends - starts
        ).ravel()
        left = self.keys.searchsorted(keys)
        counts = self.keys.searchsorted(keys, "right") - left
        windows = np.repeat(np.arange(len(keys)) // self.banding.bands, counts)
        pairs = np.unique(
            windows * len(self.sets) + self.key_owners[concat_ranges(left, counts)]
        )
        return zip(*np.divmod(pairs, len(self.sets)))

    def matches(
        self, shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator:
        """Yield the template, containment and shared shingle positions for each verified match."""
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            for window_idx, template_idx in self.retrieve(
                shingles, starts[batch], ends[batch]
            ):
                start = starts[batch][window_idx]
                end = ends[batch][window_idx]
                template_shingles = self.sets[template_idx]
                _, positions, _ = np.intersect1d(
                    shingles[start:end], template_shingles, return_indices=True
                )
                if len(positions) >= self.needed[template_idx]:
                    yield self.templates[template_idx], len(positions) / len(
                        template_shingles
                    ), start + positions


class TemplateIndex:
    """An index of all templates, grouped so that lengths within a group differ by at most 2x."""

    def __init__(self, templates: Sequence[LicenseTemplate], settings: LicenseSettings):
        texts = [template.text for template in templates]
        if len(texts) > MAX_TEMPLATES or sum(map(len, texts)) > MAX_TEMPLATE_CHARS:
            raise ValueError(
                "Too many templates for one scan: scan for them in several parts"
            )
        self.width = settings.shingle_words
        if (
            np.diff(_hash_shingles(pa.array(texts, pa.string()), 1)[1]) < self.width
        ).any():
            raise ValueError(f"Every template needs at least {self.width} words")
        shingles, offsets = _hash_shingles(pa.array(texts, pa.string()), self.width)
        by_stride = defaultdict(dict)
        for template, template_shingles in zip(
            templates, np.split(shingles, offsets[1:])
        ):
            by_stride[2 ** math.ceil(math.log2(len(template_shingles)))][template] = (
                np.unique(template_shingles)
            )
        self.groups = [
            TemplateGroup(stride, shingle_sets, settings)
            for stride, shingle_sets in by_stride.items()
        ]
        self._familiar = np.zeros(2**_FILTER_BITS, bool)
        self._familiar[shingles >> 64 - _FILTER_BITS] = True

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the best match per license for each text.

        Matches are ranked by highest containment, then most shared shingles, then earliest start.
        """
        shingles, offsets = _hash_shingles(texts, self.width)
        cumulative_hits = lengths_to_offsets(
            self._familiar[shingles >> 64 - _FILTER_BITS]
        )
        all_matches = []
        for group in self.groups:
            starts, ends = group.windows(offsets)
            # Skip computing signatures for windows with too few template shingles to ever match.
            is_candidate = (
                cumulative_hits[ends] - cumulative_hits[starts] >= group.needed.min()
            )
            all_matches.extend(
                group.matches(shingles, starts[is_candidate], ends[is_candidate])
            )
        all_matches.sort(key=lambda match: (-match[1], -len(match[2]), match[2].min()))
        best_matches = [{} for _ in range(len(texts))]
        for template, containment, positions in all_matches:
            text_idx = offsets.searchsorted(positions[0], "right") - 1
            span = (
                positions.min() - offsets[text_idx],
                positions.max() - offsets[text_idx] + self.width,
            )
            match = template.license, template.category, containment, *span
            best_matches[text_idx].setdefault(template.license, match)
        return [sorted(matches.values()) for matches in best_matches]


def _scan_batches(index: TemplateIndex, batches) -> Iterator[pa.RecordBatch]:
    matches_type = pa.list_(pa.struct(_MATCH_FIELDS.items()))
    for chunk in iter_chunks(batches):
        matches = pa.array(index.scan(chunk["text"]), matches_type)
        yield pa.record_batch({"doc_id": chunk["doc_id"], "matches": matches})


def find_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    settings: LicenseSettings = LicenseSettings(),
) -> DataFrame:
    """Return `doc_id, matches` for every row, with the best match per license sorted by name.

    Each match has the `license`, its `category`, the `containment` and the word span
    `[first_word, end_word)`. Words are case-insensitive runs of letters and digits, indexed from 0.

    Null or empty text has no matches. Rows are scanned independently, so IDs may be null or
    duplicated.
    """
    index = TemplateIndex(templates, settings)
    return select_texts(documents).mapInArrow(
        partial(_scan_batches, index), _RESULT_SCHEMA
    )


def select_effective_licenses(matches: Column) -> Column:
    """The matches whose terms apply: any grant outranks a bare "All rights reserved"."""
    grants = F.filter(matches, lambda match: match.category != PROPRIETARY_CATEGORY)
    return F.when(F.size(grants) > 0, grants).otherwise(matches)
