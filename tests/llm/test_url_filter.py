"""Tests for URL rules and link-based reputation propagation. All hosts and pages are synthetic."""

import random
from urllib.parse import urlsplit

import numpy as np
import pyarrow.parquet as pq
import pytest

from placewords.llm import link_graph, queries
from placewords.llm.link_graph import extract_host_links, personalised_pagerank
from placewords.llm.recipe import URL_RULES
from placewords.llm.url_filter import (
    ReputationSettings,
    Rule,
    compute_host_reputation,
    classify_urls,
)
from tests.helpers import as_if_large, configured, collect_sorted_rows
from tests.llm.corpus import table, with_conflicting_columns


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        table(spark, list(rows), "page_id long, url string, html string")
    )


def test_pagerank_matches_linear_solver_with_hub_and_dangling_nodes(spark, monkeypatch):
    monkeypatch.setattr(link_graph, "LINKS_PER_PART", 5)
    rng, n_hosts, damping = random.Random(0), 30, 0.4
    links = {(rng.randrange(22), rng.randrange(n_hosts)) for _ in range(50)}
    links |= {(0, target) for target in range(1, 25)}
    restart = np.bincount([0, 1], minlength=n_hosts) / 2
    transitions = np.zeros((n_hosts, n_hosts))
    transitions[tuple(zip(*links))] = 1
    transitions[transitions.sum(axis=1) == 0] = restart
    transitions /= transitions.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(n_hosts) - damping * transitions.T, (1 - damping) * restart
    )

    edges_df = table(spark, sorted(links), "source long, target long")
    seeds_df = table(spark, [(0,), (1,)], "host long")
    with as_if_large(spark), configured(spark, "spark.sql.shuffle.partitions", "2"):
        actual = dict(
            collect_sorted_rows(
                personalised_pagerank(edges_df, seeds_df, damping, tolerance=1e-4)
            )
        )
    assert [actual.get(host, 0) for host in range(n_hosts)] == pytest.approx(
        expected, abs=1e-4
    )


def test_extracts_only_anchor_links_to_external_hosts(spark):
    html = """<A class=x HREF = 'HTTPS://B.test/x'>b</a> <a href=//c.test>c</a> <a href="/own">
        <a href="http://a.test/self"> <!-- <a href="http://comment.test"> --> http://text.test
        <script>'<a href="http://script.test">'</script> <a data-href="http://data.test">
        <a href="http://b.test?again"> <link href="http://style.test">"""
    rows = [
        (1, "http://A.test/", "<a " * 50_000 + html),
        (2, None, html),
        (3, "x://d", None),
    ]
    assert collect_sorted_rows(extract_host_links(create_pages_df(spark, rows))) == [
        ("a.test", "b.test"),
        ("a.test", "c.test"),
    ]


def test_distrust_propagates_backward_and_trust_propagates_forward(spark):
    links = {
        "good": ["friend", "critic"],
        "friend": ["critic"],
        "critic": ["spam"],
        "spam": ["victim"],
        "farm": ["spam"],
        "mirror": ["spam"],
        "feeder": ["farm"],
        "victim": [],
        "listed": [],
        "alone": [],
    }
    rows = [
        (
            page_id,
            f"http://{host}/",
            "".join(f'<a href="http://{target}/">' for target in targets),
        )
        for page_id, (host, targets) in enumerate(links.items())
    ]
    rules = [
        Rule("allow", "good"),
        Rule("block", "spam"),
        Rule("allow", "farm", "/about"),
    ]
    seeds_df = table(
        spark, [("listed", "block"), (None, "block")], "host string, verdict string"
    )
    classified_df = classify_urls(
        create_pages_df(spark, [*rows, (20, "http://farm/about", None)]),
        rules,
        seeds_df,
    )
    blocked = {
        row.host + row.path for row in classified_df.collect() if row.verdict == "block"
    }
    assert blocked == {"spam/", "farm/", "mirror/", "feeder/", "listed/"}


def test_distrust_is_not_diluted_by_large_seed_set(spark):
    seeds_df = spark.range(10_000).selectExpr(
        "concat('spam', id) AS host", "'block' AS verdict"
    )
    edges_df = table(
        spark, [("b", "a"), ("a", "spam0")], "source string, target string"
    )
    reputation_df = compute_host_reputation(edges_df, seeds_df).where(
        "host IN ('a', 'b')"
    )
    assert collect_sorted_rows(reputation_df, "host", "distrust", "blocked") == [
        ("a", pytest.approx(0.85, abs=1e-3), True),
        ("b", pytest.approx(0.85**2, abs=1e-3), True),
    ]


def test_blocks_large_link_farm_and_its_upstream_hosts(spark):
    link_farm_df = spark.range(10_000).selectExpr(
        "concat('farm', id) AS source", "'spam' AS target"
    )
    trusted_df = spark.range(20_000).selectExpr(
        "'good' AS source", "concat('friend', id) AS target"
    )
    upstream_df = table(
        spark, [("outer", "inner"), ("inner", "farm0")], "source string, target string"
    )
    seeds_df = table(
        spark, [("spam", "block"), ("good", "allow")], "host string, verdict string"
    )
    reputation_df = compute_host_reputation(
        link_farm_df.union(trusted_df).union(upstream_df), seeds_df
    )
    blocked = {
        host for (host,) in collect_sorted_rows(reputation_df.where("blocked"), "host")
    }
    assert blocked == {"spam", "inner", "outer", *(f"farm{n}" for n in range(10_000))}


def test_verdicts_match_dense_solver_and_distant_hosts_are_allowed(spark):
    rng, n_hosts, damping = random.Random(1), 60, 0.3
    links = {(host + 1, host) for host in range(n_hosts - 1)}
    links |= {tuple(rng.sample(range(12), 2)) for _ in range(10)}
    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*links))] = 1

    def solve_pagerank(matrix: np.ndarray, seed_host: int) -> np.ndarray:
        transitions = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        scores = np.linalg.solve(
            np.eye(n_hosts) - damping * transitions.T, np.eye(n_hosts)[seed_host]
        )
        return scores / scores.sum()

    expected = np.flatnonzero(
        solve_pagerank(adjacency.T, 0)
        > solve_pagerank(adjacency, 9) + (1 - damping) / n_hosts
    )
    edges_df = table(
        spark,
        [(str(src), str(dst)) for src, dst in links],
        "source string, target string",
    )
    seeds_df = table(
        spark, [("0", "block"), ("9", "allow")], "host string, verdict string"
    )
    host_rows = compute_host_reputation(
        edges_df, seeds_df, ReputationSettings(damping=damping)
    ).collect()
    assert (
        sorted(int(row.host) for row in host_rows if row.blocked) == expected.tolist()
    )
    assert 2 < len(expected) < len(host_rows) < 25


def test_longest_matching_rule_applies_and_unmatched_urls_have_null_rule(spark):
    cases = {
        "HTTP://WWW.Example.COM/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        "x://a.example.com/en/#/": ("a.example.com", "/en/", "example.com/en/"),
        "x://anexample.com/en/": ("anexample.com", "/en/", "com/"),
        "x://example.com/EN/": ("example.com", "/EN/", "com/"),
        "x://example.com?/en/": ("example.com", "", None),
        "x://net/es/y://z\n": ("net", "/es/y://z\n", "net/es/"),
        "x://É.net:80/fr/": ("É.net:80", "/fr/", None),
        "example.com/en/": ("", "", None),
        None: ("", "", None),
    }
    rows = [(None, url, None) for url in cases] * 2
    actual = collect_sorted_rows(
        classify_urls(create_pages_df(spark, rows), URL_RULES), "host", "path", "rule"
    )
    assert sorted(actual, key=str) == sorted([*cases.values()] * 2, key=str)


def test_classify_urls_handles_empty_input(spark):
    assert collect_sorted_rows(classify_urls(create_pages_df(spark, []), [])) == []


def test_url_verdicts_query_applies_rules_to_every_page(spark, data_dir):
    input_data = pq.read_table(f"{data_dir}/pages.parquet").to_pydict()
    urls_by_id = dict(zip(input_data["page_id"], input_data["url"]))
    verdicts_df = queries.url_verdicts(spark, data_dir)
    for row in verdicts_df.collect():
        _, host, path, *_ = urlsplit(urls_by_id.pop(row.page_id))
        matching_rules = [
            (rule.name, rule.verdict)
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        fallback = None, "block" if row.distrust > row.trust else "allow"
        assert row[1:5] == (
            host,
            path,
            *max(matching_rules, key=lambda match: len(match[0]), default=fallback),
        )
    assert not urls_by_id
