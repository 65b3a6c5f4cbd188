"""Test the deleted interpolation language model against a Python reference."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from placewords.llm import language_model, queries
from placewords.llm.language_model import PRIOR_TOKENS, InterpolatedModel
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, split_words


def extract_trigrams(text) -> list[tuple]:
    tokens = ["<start>"] * 2 + split_words(text) + ["<the end>"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count_ngrams(texts) -> Counter:
    """Count n-grams and their contexts. A context is keyed as an n-gram ending in None."""
    ngrams = [
        gram[start:]
        for text in texts
        for gram in extract_trigrams(text)
        for start in range(3)
    ]
    return Counter(ngrams + [(*gram[:-1], None) for gram in ngrams])


def iter_token_estimates(text, counts: Counter, held_out_counts: Counter):
    """Yield each token's context-count bucket and its uniform and n-gram probability estimates."""
    vocab_size = sum(len(gram) == 1 for gram in counts) - 1
    for gram in extract_trigrams(text):
        ngrams = gram[2:], gram[1:], gram
        context_counts = [
            counts[(*g[:-1], None)] - held_out_counts[(*g[:-1], None)] for g in ngrams
        ]
        estimates = [
            (counts[g] - held_out_counts[g]) / max(n, 1)
            for g, n in zip(ngrams, context_counts)
        ]
        yield (context_counts[1].bit_length(), context_counts[2].bit_length()), [
            1 / (vocab_size + 1),
            *estimates,
        ]


def generate_markov_text(seed: int, n_words: int) -> str:
    """Generate synthetic text in which most words are determined by the previous two."""
    rng, words = random.Random(seed), [0, 1]
    for _ in range(n_words):
        likely_word = (words[-1] + 3 * words[-2]) % 11
        words.append(likely_word if rng.random() < 0.7 else int(rng.paretovariate(0.6)))
    return " ".join(f"W{word}" for word in words)


TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    generate_markov_text(0, 20_000),
    *(generate_markov_text(seed, 90) for seed in range(1, 90)),
]
TRAINING_TEXTS = [text for doc_id, text in enumerate(TEXTS) if doc_id % 5]


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_model, "BLOCK_BYTES", 2000)
        patch.setattr(language_model, "SHARD_NGRAMS", 2000)
        return InterpolatedModel(
            documents(spark, enumerate(TEXTS)), F.expr("doc_id % 5 > 0")
        )


def test_scores_interpolate_exact_counts_across_blocks_and_shards(model):
    counts = count_ngrams(TRAINING_TEXTS)
    weights = model.weights
    expected = []
    for text in TEXTS:
        score = 0
        for bucket, estimates in iter_token_estimates(text, counts, Counter()):
            bucket_weights = weights.get(bucket, [1, 1, bucket[0] > 0, bucket[1] > 0])
            score += math.log10(np.average(estimates, weights=bucket_weights))
        expected.append(score)
    actual = collect_sorted_rows(model.scores(), "doc_id", "score")
    assert [score for _, score in actual] == pytest.approx(expected, rel=1e-9)


def test_weights_maximise_leave_one_document_out_likelihood(model):
    counts = count_ngrams(TRAINING_TEXTS)
    held_out_estimates = defaultdict(list)
    for text in TRAINING_TEXTS:
        for bucket, estimates in iter_token_estimates(
            text, counts, count_ngrams([text])
        ):
            held_out_estimates[bucket].append(estimates)
    assert held_out_estimates.keys() == model.weights.keys()
    for bucket, learned_weights in model.weights.items():
        estimates = np.array(held_out_estimates[bucket])
        em_weights = prior = PRIOR_TOKENS * np.array(
            [1, 1, bucket[0] > 0, bucket[1] > 0]
        )
        for _ in range(500):
            em_weights = prior + (
                estimates * em_weights / (estimates @ em_weights)[:, None]
            ).sum(axis=0)
            em_weights /= em_weights.sum()
        assert (
            sum(learned_weights) == pytest.approx(1)
            and (np.sign(learned_weights) == np.sign(prior)).all()
        )
        assert (
            np.log(estimates @ learned_weights).mean()
            > np.log(estimates @ em_weights).mean() - 0.02
        )


def test_query_computes_exact_baselines_and_outperforms_them_on_held_out_text(
    spark, data_dir
):
    doc_columns = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    tokens_by_doc = {
        doc_id: [*split_words(text), ""]
        for doc_id, text in zip(doc_columns["doc_id"], doc_columns["text"])
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in tokens_by_doc.keys() - held_out_ids
        for token in tokens_by_doc[doc_id]
    )
    total_tokens = counts.total()
    rows = queries.language_model_scores(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(tokens_by_doc)
    for row in rows:
        token_counts = np.array([counts[token] for token in tokens_by_doc[row.doc_id]])
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(token_counts),
            (token_counts > 0).sum(),
            total_tokens,
        )
        smoothed_probs = (token_counts + 1) / (total_tokens + len(counts) + 1)
        assert row.base_score == pytest.approx(np.log10(smoothed_probs).sum())
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9


def test_scores_null_and_duplicate_ids_with_empty_training_set(spark):
    corpus_df = documents(spark, [(None, "a b"), (1, "a"), (1, "a")])
    scores_df = InterpolatedModel(corpus_df, F.expr("doc_id > 1"), order=2).scores()
    assert collect_sorted_rows(
        scores_df, "doc_id", "training", "n_tokens", "n_known", "score"
    ) == [
        (None, False, 3, 0, 0),
        (1, False, 2, 0, 0),
        (1, False, 2, 0, 0),
    ]


def test_empty_input_returns_no_scores(spark):
    assert (
        collect_sorted_rows(
            InterpolatedModel(documents(spark, []), F.lit(True)).scores()
        )
        == []
    )
