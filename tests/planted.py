"""Synthetic documents with ground-truth topics. Terms like `c1t0w7` encode their cell and theme."""

import random


def generate_themed_texts(
    cell_id: int, n_docs: int, n_themes: int = 2, seed: int = 0
) -> list[str]:
    """Generate 50-word texts, sampling text `n` from the 20 terms of theme `n % n_themes`."""
    rng = random.Random(f"{cell_id} {seed}")
    return [
        " ".join(
            f"c{cell_id}t{doc_index % n_themes}w{rng.randrange(20)}" for _ in range(50)
        )
        for doc_index in range(n_docs)
    ]


def get_term_theme(term: str) -> str:
    return term.partition("w")[0]


def get_topic_themes(topics) -> list[set[str]]:
    """Return the set of themes represented in each topic's terms, in sorted order."""
    return sorted(
        ({get_term_theme(term) for term in topic["terms"]} for topic in topics),
        key=sorted,
    )
