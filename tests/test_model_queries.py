"""Structure and quality checks for model-fitting queries, which have no single correct result."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import permutations, product
from operator import itemgetter
from statistics import correlation, mean

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import corpus_facts
from tests.corpus_facts import assert_topics_coherent, group_documents_by_cell
from tests.helpers import run_queries, run_duckdb_query
from tests.test_spreading import propagate_labels_reference


@pytest.fixture(scope="module", params=["sample", "made up"])
def data_dir(request, data_root, made_up_dir) -> str:
    return str(data_root / "sf0.01") if request.param == "sample" else made_up_dir


@pytest.fixture(scope="module")
def result(spark, data_dir, request):
    """Return a lookup from query name to result rows. Tests must be named `test_<query name>`."""
    tests = (test for test in request.session.items if test.module is request.module)
    names = {test.originalname.removeprefix("test_") for test in tests}
    futures = run_queries(spark, data_dir, sorted(names, reverse=True))
    return lambda name: futures[name].result().to_pylist()


@pytest.fixture(scope="module")
def documents(data_dir):
    return corpus_facts.read_documents(data_dir)


def group_rows(rows: list[dict], *columns: str) -> dict:
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row.get("topic_id"), row.get("term_rank"))
    ):
        groups[itemgetter(*columns)(row)].append(row)
    return groups


def validate_and_parse_model(
    rows: list[dict], documents: list, k: int
) -> tuple[list, list[list[str]]]:
    """Validate a model's rows and return its documents and the terms of each topic."""
    vocabulary = {term for document in documents for term in document.terms}
    used_labels = set()
    assert [row["topic_id"] for row in rows] == list(range(k))
    for row in rows:
        terms = row["terms"].split(" ")
        assert row["n_docs"] == len(documents)
        assert len(terms) == len(set(terms) & vocabulary) == min(10, len(vocabulary))
        assert row["label"] == next(
            (term for term in terms if term not in used_labels), None
        )
        used_labels.add(row["label"])
    return documents, [row["terms"].split(" ") for row in rows]


def assert_labelled_models(
    rows_by_model: dict, documents_by_model: dict, k: int = 5, min_docs: int = 200
) -> None:
    assert rows_by_model.keys() == documents_by_model.keys()
    models = [
        validate_and_parse_model(rows, documents_by_model[key], k)
        for key, rows in rows_by_model.items()
    ]
    assert_topics_coherent(models, min_docs)


def test_corpus_topics(result, documents):
    rows = sorted(result("corpus_topics"), key=lambda row: row["topic_id"])
    assert_labelled_models({"all": rows}, {"all": documents}, k=20)


def group_documents_by(column: str, documents, data_dir: str) -> dict:
    table = pq.read_table(
        f"{data_dir}/geo_documents.parquet", columns=["doc_id", column]
    )
    value_by_doc_id = dict(zip(*table.to_pydict().values()))
    groups = defaultdict(list)
    for document in documents:
        groups[value_by_doc_id[document.key]].append(document)
    return groups


def test_dataset_topics(result, documents, data_dir):
    datasets = group_documents_by("dataset_id", documents, data_dir)
    assert_labelled_models(group_rows(result("dataset_topics"), "dataset_id"), datasets)


def test_adaptive_topics(result, documents, data_dir):
    levels = [group_documents_by_cell(documents, 100 / 2**depth) for depth in range(11)]
    leaves = (
        run_duckdb_query("adaptive_grid", data_dir)
        .select(["depth", "cell_id"])
        .to_pydict()
    )
    cells = {
        (depth, cell_id): levels[depth][cell_id]
        for depth, cell_id in zip(*leaves.values())
        if cell_id in levels[depth]
    }
    rows = [
        row | {"leaf": (row["depth"], row["cell_id"])}
        for row in result("adaptive_topics")
    ]
    assert_labelled_models(group_rows(rows, "leaf"), cells)


def test_topic_stability(result, documents):
    rows = result("topic_stability")
    assert_labelled_models(
        group_rows(rows, "cell_id"), group_documents_by_cell(documents, 25)
    )
    assert all(0 <= row["stability"] <= 1 for row in rows)


def assert_blended(rows: list[dict], documents, shift: int) -> None:
    old_area = (0, 100, 60, 40)
    new_area = (shift, 100 - shift, 60 + shift, 40 - shift)
    factors = {"old": (60 - shift) ** 2 / 3600, "new": 1}
    old_docs = [d for d in documents if d.lies_in(*old_area)]
    new_docs = [
        d for d in documents if d.lies_in(*new_area) and not d.lies_in(*old_area)
    ]
    assert_labelled_models(
        group_rows(rows, "origin"), {"old": old_docs, "new": new_docs}
    )
    ranked = {}
    for row in sorted(
        rows, key=lambda r: (-r["merged_weight"], r["label"], r["origin"])
    ):
        assert row["merged_weight"] == pytest.approx(
            row["weight"] * factors[row["origin"]], 1e-15
        )
        is_top_k = row["label"] not in ranked and len(ranked) < 5
        assert row["final_rank"] == (len(ranked) + 1 if is_top_k else None)
        ranked.setdefault(row["label"], row)


def test_refit_saved_models(result, documents, data_dir):
    rows_by_model = group_rows(result("refit_saved_models"), "model_id")
    models = []
    old_topics = group_rows(
        run_duckdb_query("describe_topics", data_dir).to_pylist(),
        "model_id",
        "topic_id",
    )
    datasets = group_documents_by("dataset_id", documents, data_dir)
    for model in pq.read_table(f"{data_dir}/saved_models.parquet").to_pylist():
        rows, topic_ids = rows_by_model[model["model_id"]], sorted(
            t["topic_id"] for t in model["topics"] or []
        )
        area = itemgetter("tlx", "tly", "brx", "bry")(model)
        docs = [d for d in datasets[model["dataset_id"]] if d.lies_in(*area)]
        old_terms = [
            [entry["term"] for entry in old_topics[model["model_id"], topic_id]]
            for topic_id in topic_ids
        ]
        actual = list(map(itemgetter("topic_id", "refitted", "n_docs"), rows))
        assert actual == [(topic_id, bool(docs), len(docs)) for topic_id in topic_ids]
        if not (docs and topic_ids):
            assert [row["terms"] for row in rows] == list(map(" ".join, old_terms))
            continue
        renumbered = [row | {"topic_id": index} for index, row in enumerate(rows)]
        models.append(validate_and_parse_model(renumbered, docs, len(topic_ids)))
        assert rows[0]["vocabulary_size"] == len(
            {term for d in docs for term in d.terms}
        )
        overlaps = np.array(
            [
                [len({*new_terms} & {*terms}) for terms in old_terms]
                for new_terms in models[-1][1]
            ]
        )
        assert [row["n_shared"] for row in rows] == overlaps.diagonal().tolist()
        if len(topic_ids) <= 6:
            orders = map(list, permutations(range(len(topic_ids))))
            assert overlaps.trace() == max(overlaps[order].trace() for order in orders)
    assert models
    if large_models := [
        model for model in models if len(model[0]) >= 200 and len(model[1]) > 1
    ]:
        assert_topics_coherent(large_models)


def test_spread_url_categories(result, data_dir):
    rows = result("spread_url_categories")
    seed_labels = {row["url"]: row["topic_id"] for row in rows if row["hops"] == 0}
    assert seed_labels.keys() == {
        page.key for page in corpus_facts.read_pages(data_dir)
    }
    visits = (
        run_duckdb_query("explode_urls", data_dir)
        .select(["record_id", "url"])
        .to_pydict()
    )
    expected = propagate_labels_reference(list(zip(*visits.values())), seed_labels)
    get_outcome = itemgetter("hops", "topic_id", "n_votes", "vote_share")
    assert {row["url"]: get_outcome(row) for row in rows} == expected and len(
        rows
    ) == len(expected)
    descriptions = set(map(itemgetter("topic_id", "terms", "label"), rows))
    assert len(descriptions) == len({row["topic_id"] for row in rows})


def test_topic_evolution(result, documents, data_dir):
    actual = group_rows(result("topic_evolution"), "cell_id", "week_start")
    expected = defaultdict(list)
    for seen_at, docs in group_documents_by("seen_at", documents, data_dir).items():
        for cell_id, cell_docs in group_documents_by_cell(
            docs if seen_at else [], 25
        ).items():
            expected[
                cell_id, seen_at.date() - timedelta(seen_at.weekday())
            ] += cell_docs
    assert_labelled_models(actual, expected, min_docs=50)
    for (cell_id, week), rows in actual.items():
        prev_rows = actual.get((cell_id, week - timedelta(7)), [])
        for row in rows:
            overlaps = [
                len({*row["terms"].split()} & {*prev["terms"].split()})
                for prev in prev_rows
            ]
            link = None, None, week
            if (max_overlap := max(overlaps, default=0)) >= 3:
                link = (
                    overlaps.index(max_overlap),
                    max_overlap,
                    prev_rows[overlaps.index(max_overlap)]["since_week"],
                )
            assert (
                row["previous_topic_id"],
                row["n_shared"],
                row["since_week"],
            ) == link


def test_fit_cell_topics(result, documents):
    cells = group_documents_by_cell(documents, 6.25)
    rows_by_cell = group_rows(result("fit_cell_topics"), "cell_id")
    assert rows_by_cell.keys() == cells.keys()
    models = []
    for cell_id, docs in cells.items():
        vocabulary = {term for document in docs for term in document.terms}
        topics = group_rows(rows_by_cell[cell_id], "topic_id")
        assert list(topics) == list(range(5))
        for rows in topics.values():
            weights = [row["weight"] for row in rows]
            assert [row["term_rank"] for row in rows] == list(
                range(1, min(10, len(vocabulary)) + 1)
            )
            assert len({row["term"] for row in rows} & vocabulary) == len(rows)
            assert weights == sorted(weights, reverse=True) and weights[-1] > 0
            assert sum(weights) <= 1 + 1e-12 and rows[0]["n_docs"] == len(docs)
        models.append(
            (docs, [[row["term"] for row in rows] for rows in topics.values()])
        )
    assert_topics_coherent(models)


def cosine_sum(documents) -> np.ndarray:
    """Return the cosine similarity sum and count over all ordered pairs of distinct documents."""
    vector_sum = Counter()
    for document in documents:
        counts = Counter(document.terms)
        norm = np.linalg.norm(list(counts.values()))
        vector_sum.update({term: count / norm for term, count in counts.items()})
    n = len(documents)
    return np.array([sum(value**2 for value in vector_sum.values()) - n, n * (n - 1)])


def test_cluster_documents(result, documents):
    rows = result("cluster_documents")
    cells = group_documents_by_cell(documents, 25)
    assert sorted((row["cell_id"], row["doc_id"]) for row in rows) == sorted(
        (cell_id, document.key) for cell_id, docs in cells.items() for document in docs
    )
    assert all(0 <= row["topic_id"] < 5 and 0.2 <= row["share"] <= 1 for row in rows)
    topic_by_doc_id = {row["doc_id"]: row["topic_id"] for row in rows}
    large_cells = [docs for docs in cells.values() if len(docs) >= 200]
    intra_cluster = sum(
        cosine_sum([d for d in docs if topic_by_doc_id[d.key] == topic])
        for docs, topic in product(large_cells, range(5))
    )
    inter_cluster = sum(map(cosine_sum, large_cells)) - intra_cluster
    assert (
        intra_cluster[0] / intra_cluster[1] >= 2 * inter_cluster[0] / inter_cluster[1]
    )


def test_categorize_urls(result, data_dir):
    rows = result("categorize_urls")
    pages = corpus_facts.read_pages(data_dir)
    terms_by_url = {page.key: set(page.terms) for page in pages}
    assert sorted(row["url"] for row in rows) == sorted(terms_by_url)
    assert all(
        0.05 <= row["share"] <= 1 and row["label"] in row["terms"].split()
        for row in rows
    )
    topics = {row["topic_id"]: row["terms"].split(" ") for row in rows}
    overlaps = defaultdict(list)
    for row, (topic_id, terms) in product(rows, topics.items()):
        overlaps[topic_id == row["topic_id"]].append(
            len(terms_by_url[row["url"]].intersection(terms))
        )
    assert mean(overlaps[True]) >= 1.5 * mean(overlaps[False])
    assert_topics_coherent([(pages, list(topics.values()))])


def test_cell_topic_shares(result, documents):
    rows = result("cell_topic_shares")
    cells = group_documents_by_cell(documents, 12.5)
    assert group_rows(rows, "cell_id").keys() == cells.keys()
    for cell_id, shares in group_rows(rows, "cell_id").items():
        assert [row["topic_id"] for row in shares] == list(range(20))
        assert {row["n_docs"] for row in shares} == {len(cells[cell_id])}
        assert sum(row["share"] for row in shares) == pytest.approx(1)

    topics = {(row["topic_id"], row["terms"]) for row in rows}
    in_bounds_docs = [document for docs in cells.values() for document in docs]
    assert len(topics) == 20
    assert_topics_coherent(
        [(in_bounds_docs, [terms.split(" ") for _, terms in topics])]
    )

    def compute_mean_overlap(row):
        topic_terms = set(row["terms"].split(" "))
        return mean(
            len(topic_terms.intersection(document.terms))
            for document in cells[row["cell_id"]]
        )

    large_cell_rows = [row for row in rows if row["n_docs"] >= 50]
    overlaps = list(map(compute_mean_overlap, large_cell_rows))
    assert correlation([row["share"] for row in large_cell_rows], overlaps) >= 0.4


def test_choose_topic_count(result, documents):
    scores = group_rows(result("choose_topic_count"), "cell_id")
    cells = group_documents_by_cell(documents, 25)
    assert scores.keys() == cells.keys()
    for cell_id, rows in scores.items():
        (best,) = (row for row in rows if row["recommended"])
        vocabulary = {term for document in cells[cell_id] for term in document.terms}
        assert sorted(row["k"] for row in rows) == [2, 3, 5, 10]
        assert best["n_train"] + best["n_held_out"] == len(cells[cell_id])
        if best["n_scored"] == 0:
            assert (best["k"], best["perplexity"]) == (2, None)
            continue
        assert 1 <= best["perplexity"] == min(row["perplexity"] for row in rows)
        # A uniform model's perplexity is the vocabulary size. Tiny training sets may not beat it.
        assert best["perplexity"] < len(vocabulary) or best["n_train"] < 10
