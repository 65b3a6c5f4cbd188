"""Tests for tokenization, shingling and MinHash against pure Python references."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placewords.llm.minhash import Banding
from placewords.llm.words import Words, iter_chunks
from tests.llm.corpus import split_words

TEXTS = st.lists(st.text("aAb \t\n\r\x0b\f\x1c\x85\xa0É", max_size=20), max_size=6)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_match_iff_words_match(texts, width):
    expected = [
        (
            [
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, 1))
            ]
            if (words := split_words(text))
            else []
        )
        for text in texts
    ]
    sliced = pa.array(["before", *texts], pa.string())[1:]
    hashes, offsets = Words.split(pc.ascii_lower(sliced)).shingles(width)
    assert np.diff(offsets).tolist() == list(map(len, expected))
    shingles = [shingle for doc_shingles in expected for shingle in doc_shingles]
    assert len(set(zip(shingles, hashes))) == len(set(shingles)) == len(set(hashes))


def test_iter_chunks_yields_each_row_once_without_splitting_texts():
    texts = ["", "x" * 50, "ab", "", "cdef", "g" * 9, "h"]
    chunks = list(iter_chunks([pa.record_batch({"text": texts})], chunk_bytes=10))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert all(len("".join(chunk["text"].to_pylist()[:-1])) < 10 for chunk in chunks)


@pytest.mark.parametrize("common", [20, 50, 80])
def test_minhash_and_lsh_band_collision_rates_match_theory(common):
    n_pairs = 2000
    banding = Banding(bands=8, rows=5)
    n_exclusive = (100 - common) // 2
    unions = np.random.default_rng(1).integers(
        2**64, size=(n_pairs, 100), dtype=np.uint64
    )
    offsets = np.arange(n_pairs + 1) * (100 - n_exclusive)
    left = banding.signatures(unions[:, n_exclusive:].ravel(), offsets)
    right = banding.signatures(unions[:, :-n_exclusive].ravel(), offsets)
    assert (left == right).mean() == pytest.approx(common / 100, abs=0.01)
    miss_rate = (banding.band_keys(left) != banding.band_keys(right)).all(axis=1).mean()
    assert miss_rate == pytest.approx(banding.miss_probability(common / 100), abs=0.03)
