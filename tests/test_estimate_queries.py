"""Check sampled and approximate queries against exact Python counts, within their error bounds."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from placewords import Tokenizer
from placewords.operators import estimates
from placewords.plans import reports
from placewords.queries import files, terms
from tests.corpus_facts import group_documents_by_cell, read_documents
from tests.helpers import collect_sorted_rows


@pytest.fixture(scope="module", params=["sample", "made up"])
def data_dir(request, data_root, made_up_dir) -> str:
    """Sample or synthetic data. The sample is large enough to exhaust the sketches' exact counters."""
    return str(data_root / "sf0.1") if request.param == "sample" else made_up_dir


@pytest.fixture(scope="module")
def documents(data_dir):
    return read_documents(data_dir)


def term_counts(documents, cell_size: float) -> dict[int, Counter]:
    return {
        cell_id: Counter(term for document in cell_docs for term in document.terms)
        for cell_id, cell_docs in group_documents_by_cell(documents, cell_size).items()
    }


def test_approx_vocabulary_sizes(spark, data_dir, documents):
    exact_counts = {
        (zoom, cell_id): counts
        for zoom in range(5)
        for cell_id, counts in term_counts(documents, 100 / 2**zoom).items()
    }
    rows = collect_sorted_rows(terms.approx_vocabulary_sizes(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        (*key, c.total()) for key, c in exact_counts.items()
    )
    assert all(
        row[3] == pytest.approx(len(exact_counts[row[:2]]), rel=0.05, abs=2)
        for row in rows
    )


def test_approx_heavy_terms(spark, data_dir, documents):
    exact_counts = term_counts(documents, 25)
    rows = collect_sorted_rows(terms.approx_heavy_terms(spark, data_dir))
    for cell_id, term, cell_terms, estimate in rows:
        assert cell_terms == exact_counts[cell_id].total()
        assert exact_counts[cell_id][term] >= 0.003 * cell_terms
        assert abs(estimate - exact_counts[cell_id][term]) <= 0.001 * cell_terms
    for cell_id, counts in exact_counts.items():
        min_count = 0.005 * counts.total()
        heavy_hitters = {term for term, count in counts.items() if count >= min_count}
        assert heavy_hitters <= {row[1] for row in rows if row[0] == cell_id}


def test_finds_heavy_hitter_among_many_unique_terms(spark):
    documents_df = spark.range(200_000).selectExpr(
        "0L AS cell_id", "string(if(id % 200 = 0, 0, id)) text"
    )
    heavy_hitters_df = estimates.find_heavy_hitters(
        documents_df, Tokenizer(), share=0.005, error=0.001
    )
    assert collect_sorted_rows(heavy_hitters_df) == [
        (0, 200_000, "0", pytest.approx(1000, abs=200))
    ]


def test_sampled_top_terms(spark, data_dir, documents):
    rows = terms.sampled_top_terms(spark, data_dir).collect()
    for cell_id, cell_docs in group_documents_by_cell(documents, 25).items():
        sampled_shares = {
            row.term: row.doc_share for row in rows if row.cell_id == cell_id
        }
        n_sampled = math.ceil(len(cell_docs) * 15 / 100)
        sizes = {(row.n_docs, row.n_sampled) for row in rows if row.cell_id == cell_id}
        doc_frequencies = Counter(
            term for document in cell_docs for term in set(document.terms)
        )
        assert sizes == {(len(cell_docs), n_sampled)}
        assert (
            min(5, *(len(set(document.terms)) for document in cell_docs))
            <= len(sampled_shares)
            <= 5
        )
        assert len(sampled_shares) == 5 or n_sampled < 20
        for term, count in doc_frequencies.items():
            exact_share = count / len(cell_docs)
            tolerance = 5 * math.sqrt(exact_share / n_sampled) + 8 / n_sampled
            if term in sampled_shares:
                assert abs(sampled_shares[term] - exact_share) <= tolerance
            else:
                assert exact_share <= min(sampled_shares.values()) + tolerance


def test_written_samples_are_nested_subsets(spark, tmp_path):
    output_dir = str(tmp_path / "samples")
    reports.write_samples(spark.range(400).toDF("doc_id"), output_dir)
    samples = (
        reports.read_sample(spark, output_dir, percent) for percent in (15, 60, 100)
    )
    small, large, full = (set(collect_sorted_rows(sample)) for sample in samples)
    assert set() < small < large < full == {(doc_id,) for doc_id in range(400)}


def test_geotag_documents(spark, data_dir):
    tagged = files.geotag_documents(spark, data_dir).toArrow().sort_by("doc_id")
    source = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    assert tagged["text"].to_pylist() == source["text"].to_pylist()
    counts = np.zeros((101, 101))
    np.add.at(counts, (tagged["x"].to_numpy(), tagged["y"].to_numpy()), 1)
    cumulative_deviation = (counts - counts.mean()).cumsum(axis=0).cumsum(axis=1)
    assert np.abs(cumulative_deviation).max() <= 3 * math.sqrt(source.num_rows)
    assert counts[[0, 100]].any(axis=1).all() and counts[:, [0, 100]].any(axis=0).all()
