"""Test near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations, pairwise

from placewords.llm import bucket_links, queries
from placewords.llm.components import connected_components
from placewords.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.helpers import as_if_large, assert_same_rows, configured, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_reference_sql,
    table,
    split_words,
)


def find_connected_components(edges) -> dict:
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_similar_pairs(shingle_sets: list[tuple]) -> list[tuple]:
    pairs = combinations(shingle_sets, 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]


def shingles(text, width: int = 5) -> set:
    words = split_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_connected_components_handles_long_chain_and_high_degree_node(spark):
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *pairwise(chain),
        *((2**40, node) for node in range(500, 800)),
        (900, 901),
        (901, 900),
    ]
    edges_df = table(spark, [*edges, (950, 950), (None, 951)], "one long, other long")
    assert dict(
        collect_sorted_rows(connected_components(edges_df))
    ) == find_connected_components(edges)


def test_groups_match_brute_force_for_borderline_duplicates_chains_and_shared_passages(
    spark,
):
    rng = random.Random(1)
    chain = [generate_text("chain", 60)]
    for _ in range(12):
        chain.append(apply_random_edits(chain[-1], 1, rng))
    long_text = generate_text("long", 30_000)
    ten_shingle_words = generate_text("ten", 14).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *chain,
        long_text,
        apply_random_edits(long_text, 300, rng),
        long_text[:100_000],
    ]
    texts += [
        " ".join(ten_shingle_words[start:end])
        for start, end in ((0, 14), (0, 12), (3, 14))
    ]
    texts += [generate_text("copy", 40).upper(), *[generate_text("copy", 40)] * 120]
    texts += [
        apply_random_edits(generate_text("near", 90), rng.randint(1, 4), rng)
        for _ in range(150)
    ]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(n, 4 + n % 20)}"
        for n in range(60)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    expected = {doc_id: doc_id for doc_id, _ in rows} | find_connected_components(
        find_similar_pairs(shingle_sets)
    )
    with as_if_large(spark), configured(spark, "spark.sql.shuffle.partitions", "3"):
        actual = collect_sorted_rows(find_near_duplicate_groups(documents(spark, rows)))
    assert actual == sorted(
        (i, len(s), expected[i], expected[i] == i) for i, s in shingle_sets
    )


def test_blockwise_comparison_finds_all_links_missed_by_pivot(spark, monkeypatch):
    monkeypatch.setattr(bucket_links, "BLOCK_DOCUMENTS", 16)
    rng = random.Random(2)
    shingle_sets = [
        (
            n,
            {
                *rng.sample(range(50), rng.randint(35, 45)),
                *range(100 * n, 100 * n + n % 4),
            },
        )
        for n in range(1, 120)
    ]
    cluster_by_doc = {n: 3 if n % 3 == 0 else n for n, _ in shingle_sets}
    members = [(n, 0, cluster_by_doc[n]) for n in cluster_by_doc]
    links_df = bucket_links.find_cross_cluster_links(
        table(spark, members, "doc_id long, pivot_id long, family long"),
        table(
            spark,
            [(n, bytes([n]), sorted(shingle_set)) for n, shingle_set in shingle_sets],
            "doc_id long, set_id binary, shingles array<long>",
        ),
        percent=80,
    )
    expected = find_connected_components(
        [*cluster_by_doc.items(), *find_similar_pairs(shingle_sets)]
    )
    assert 10 < len(set(expected.values())) < len(set(cluster_by_doc.values())) - 10
    assert (
        find_connected_components(
            [*cluster_by_doc.items(), *collect_sorted_rows(links_df)]
        )
        == expected
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (None, "a b"),
        (5, ""),
        (6, ""),
        (7, None),
    ]
    corpus_df = documents(
        spark, [*rows, (8, "first text"), (8, "second text"), (9, "first text")]
    )
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "a b"),
        (2, "A  b"),
        (5, ""),
        (6, ""),
        (7, None),
        (8, "second text"),
    ]


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted_rows(find_near_duplicate_groups(documents(spark, []))) == []


def test_default_lsh_banding_has_low_miss_probability():
    assert NearDedupSettings().banding.miss_probability(0.8) < 1e-5


def test_query_matches_reference_sql(spark, data_dir):
    actual = queries.near_duplicates(spark, data_dir).toArrow()
    assert_same_rows(actual, run_reference_sql("near_duplicates", data_dir))
