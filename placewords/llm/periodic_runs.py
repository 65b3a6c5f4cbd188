"""Detect and collapse periodic runs of repeated words.

A run is a maximal periodic word sequence: no adjacent word extends it with the same smallest period.
By the runs theorem (Bannai et al., 2017), one of its periods is the longest Lyndon word at its
position, under either a given word ordering or its reverse. The Lyndon arrays of both orderings
therefore yield a candidate root for every run, and extending it left and right gives the boundaries.

Texts are processed independently in a single pass with no shuffle. A text of n words takes
O(n log n) time however repetitive it is, and the period length is unbounded.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewords.llm.lyndon import CommonExtensions, lyndon_lengths
from placewords.llm.words import (
    Words,
    as_lists,
    iter_chunks,
    lengths_to_offsets,
    select_texts,
)

_RESULT_TYPE = """struct<
    n_words: bigint,
    runs: array<struct<start: bigint, length: bigint, period: bigint>>,
    collapsed: string>"""

# Small enough for the lists used in the grouping step to fit in the CPU cache.
_CHUNK_BYTES = 2**17


@dataclass(frozen=True)
class RunSettings:
    """Detection thresholds: a run must span at least `min_repeats` periods and `min_words` words."""

    min_repeats: int = 4
    min_words: int = 6

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError(
                f"A run holds its period at least twice, not {self.min_repeats} times"
            )


def _compute_runs(words: Words, settings: RunSettings) -> np.ndarray:
    """Return sorted (start, period, length) rows, where start indexes the words of all texts."""
    # Give each text its own symbol range, below that of the previous text, so that Lyndon words
    # and common extensions never cross text boundaries.
    symbol_offsets = np.repeat(
        -np.arange(len(words.lengths)) * len(words.vocabulary), words.lengths
    )
    orderings = symbol_offsets + words.codes, symbol_offsets - words.codes
    extensions = CommonExtensions(orderings[0])
    runs = []
    for symbols in orderings:
        roots = np.arange(len(symbols))
        ends = roots + lyndon_lengths(symbols)
        padded = np.append(symbols, np.iinfo(np.int64).max)
        can_extend = (padded[roots] == padded[ends]) | (
            padded[roots - 1] == padded[ends - 1]
        )
        roots, ends = roots[can_extend], ends[can_extend]
        starts = roots - extensions.backwards(roots, ends)
        periods = ends - roots
        lengths = ends + extensions.forwards(roots, ends) - starts
        is_run = lengths >= np.maximum(
            settings.min_repeats * periods, settings.min_words
        )
        is_first_root = roots < starts + periods
        runs.append(np.column_stack([starts, periods, lengths])[is_run & is_first_root])
    # Deduplicate, since a run at the very end of a text has a root under both orderings.
    return np.unique(np.concatenate(runs), axis=0)


def _detect_runs_in_chunk(texts: pa.Array, settings: RunSettings) -> pa.StructArray:
    words = Words.split(texts)
    starts, periods, lengths = _compute_runs(words, settings).T
    run_offsets = starts.searchsorted(words.offsets)
    local_starts = starts - np.repeat(words.offsets[:-1], np.diff(run_offsets))
    runs = pc.make_struct(
        local_starts, lengths, periods, field_names=["start", "length", "period"]
    )

    count_boundaries = partial(np.bincount, minlength=len(words.codes) + 1)
    keep_mask = (
        np.cumsum(
            count_boundaries(starts + periods) - count_boundaries(starts + lengths)
        )[:-1]
        == 0
    )
    collapsed_words = as_lists(
        words.vocabulary.take(words.codes[keep_mask]),
        lengths_to_offsets(keep_mask)[words.offsets],
    )
    return pc.make_struct(
        words.lengths,
        as_lists(runs, run_offsets),
        pc.binary_join(collapsed_words, pa.scalar(" ", texts.type)),
        field_names=["n_words", "runs", "collapsed"],
    )


def _detect_runs(text: Column, settings: RunSettings) -> Column:
    @F.arrow_udf(_RESULT_TYPE)
    def detect_runs_udf(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks(
            [pa.record_batch({"text": texts.fill_null("")})], _CHUNK_BYTES
        )
        return pa.concat_arrays(
            [_detect_runs_in_chunk(chunk["text"], settings) for chunk in chunks]
        )

    return detect_runs_udf(text.cast("string"))


def find_runs(documents: DataFrame, settings: RunSettings = RunSettings()) -> DataFrame:
    """Return `doc_id, n_words, runs, collapsed` for each row.

    Words are split on ASCII whitespace and compared exactly. `runs` lists each run's `start`
    (a zero-based word index), `length` and `period`, sorted by start and then period; runs may
    overlap and nest. `collapsed` drops the words after the first period of every run and joins
    the rest with single spaces.

    A null or blank text has no words, no runs and an empty `collapsed`. Rows are processed
    independently, so duplicate rows and null ids are preserved.
    """
    results = select_texts(documents).select(
        "doc_id", _detect_runs(F.col("text"), settings).alias("found")
    )
    return results.select("doc_id", "found.*")


def max_exponent_run(runs: Column) -> Column:
    """Return the first run with the highest exact length / period, or null if there are no runs."""

    def max_by_exponent(best: Column, run: Column) -> Column:
        return F.when(
            run.length * best.period > best.length * run.period, run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_exponent)


def collapse_runs(
    documents: DataFrame, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Replace `text` with its collapsed form in documents that contain runs.

    All other columns and texts, including nulls, are unchanged.
    """
    result = _detect_runs(F.col("text"), settings)
    text = F.when(F.size(result.runs) > 0, result.collapsed).otherwise(F.col("text"))
    return documents.withColumn("text", text)
