"""Reference documents for a test dataset, computed as plain Python values without Spark."""

import math
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations, product
from statistics import mean
from typing import NamedTuple

import pyarrow.parquet as pq

from tests.helpers import run_duckdb_query


class Document(NamedTuple):
    key: object
    x: float | None
    y: float | None
    terms: list[str]

    def lies_in(self, tlx: float, tly: float, brx: float, bry: float) -> bool:
        return (
            None not in (self.x, self.y)
            and tlx <= self.x <= brx
            and bry <= self.y <= tly
        )


def _with_terms(data_dir: str, rows: Iterable[tuple]) -> list[Document]:
    stop_words = set(
        pq.read_table(f"{data_dir}/stop_words.parquet")["word"].to_pylist()
    )
    documents = []
    for key, x, y, text in rows:
        words = re.sub("[^A-Za-z0-9 '|]", "", text or "").lower().split()
        if terms := [word for word in words if word not in stop_words]:
            documents.append(Document(key, x, y, terms))
    return documents


def read_documents(data_dir: str) -> list[Document]:
    """Read the documents in `geo_documents` that have at least one term."""
    table = pq.read_table(
        f"{data_dir}/geo_documents.parquet", columns=["doc_id", "x", "y", "text"]
    )
    return _with_terms(data_dir, zip(*table.to_pydict().values()))


def read_line_documents(data_dir: str) -> list[Document]:
    """Return a document for each parseable corpus line that has at least one term."""
    table = run_duckdb_query("read_geo_documents", data_dir).drop_columns("verdict")
    return _with_terms(data_dir, zip(*table.to_pydict().values()))


def read_pages(data_dir: str) -> list[Document]:
    """Return a document for each URL whose latest response is a web page with terms."""
    latest_ids = set(
        run_duckdb_query("page_store_upsert", data_dir)["fetch_id"].to_pylist()
    )
    pages = run_duckdb_query("page_texts", data_dir).to_pylist()
    return _with_terms(
        data_dir,
        (
            (p["url"], None, None, p["text"])
            for p in pages
            if p["fetch_id"] in latest_ids
        ),
    )


def read_visit_documents(data_dir: str) -> list[Document]:
    """Return a document for each visit to a page returned by `read_pages`."""
    pages = {page.key: page for page in read_pages(data_dir)}
    visits = run_duckdb_query("explode_urls", data_dir).to_pylist()
    return [
        pages[v["url"]]._replace(x=v["x"], y=v["y"])
        for v in visits
        if v["url"] in pages
    ]


def group_documents_by_cell(
    documents: list[Document], cell_size: float, area: tuple = (0, 100, 100, 0)
) -> dict[int, list[Document]]:
    """Group documents by cell ID. `cell_size` must divide the area and be exact as a float."""
    tlx, tly, brx, _ = area
    cells = defaultdict(list)
    for document in documents:
        if document.lies_in(*area):
            column = max(math.ceil((document.x - tlx) / cell_size) - 1, 0)
            row = max(math.ceil((tly - document.y) / cell_size) - 1, 0)
            cells[row * int((brx - tlx) / cell_size) + column].append(document)
    return dict(cells)


def assert_topics_coherent(
    models: list[tuple[list, list[list[str]]]], min_docs: int = 200
) -> None:
    """Assert that mean term similarity is at least twice as high within topics as between them.

    Similarity is the Jaccard index of the terms' document sets. Models with fewer than `min_docs`
    documents are skipped.
    """
    intra_topic_scores, inter_topic_scores = [], []
    for documents, topics in models:
        if len(documents) < min_docs:
            continue
        inverted_index = defaultdict(set)
        for doc_index, document in enumerate(documents):
            for term in document.terms:
                inverted_index[term].add(doc_index)

        def compute_jaccard_scores(term_pairs, inverted_index=inverted_index):
            doc_sets = (
                (inverted_index[a], inverted_index[b]) for a, b in term_pairs if a != b
            )
            return [len(a & b) / len(a | b) for a, b in doc_sets]

        for terms in topics:
            intra_topic_scores += compute_jaccard_scores(combinations(terms, 2))
        for topic_a, topic_b in combinations(topics, 2):
            inter_topic_scores += compute_jaccard_scores(product(topic_a, topic_b))
    assert intra_topic_scores, f"No model has {min_docs} documents"
    assert mean(intra_topic_scores) >= 2 * mean(inter_topic_scores)
