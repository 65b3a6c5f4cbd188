"""Tests for compact, lossless serialization of an LDA step's partial sums."""

from unittest.mock import Mock

import numpy as np

from placewords.operators import lda_shards
from placewords.operators.lda_steps import Tally


def generate_tally(seed: int, n_terms: int, max_units: int = 2**18) -> Tally:
    rng = np.random.default_rng(seed)
    units = rng.integers(max_units, size=(n_terms, 20)) * (
        rng.random((n_terms, 20)) < 0.15
    )
    term_ids = np.sort(rng.choice(100_000, n_terms, replace=False))
    return Tally(term_ids, units / 2**16, np.array([n_terms]))


def test_compact_tallies_sum_exactly_with_empty_or_large_values():
    tallies = [
        generate_tally(0, 0),
        generate_tally(1, 5000),
        generate_tally(2, 700, 2**50),
    ]
    for batch in (tallies, tallies[:1], tallies[1:2], [generate_tally(3, 3, 1)]):
        total = Tally.total_of_compact(tally.compact() for tally in batch)
        assert all(map(np.array_equal, total, Tally.total(batch)))


def test_task_payload_is_under_ten_percent_of_dense_size():
    tally = generate_tally(0, 20_000)
    block = lda_shards.packed([np.zeros(1, int)] * 7)
    step = Mock(tally=Mock(return_value=tally))
    ((_, payload),) = lda_shards._aggregate_blocks(step, [(0, 0, block, (None, None))])
    assert len(payload) < tally.sums.nbytes / 10
