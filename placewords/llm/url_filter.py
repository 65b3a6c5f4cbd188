"""URL filtering with allow/block rules, falling back to link-based host reputation.

Trust propagates from trusted hosts along links (Gyöngyi, Garcia-Molina and Pedersen, 2004).
Distrust propagates backwards from blocked hosts to those linking to them (Krishnan and Raj, 2006).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewords.llm.link_graph import (
    extract_host_links,
    extract_host,
    extract_path,
    personalised_pagerank,
)
from placewords.llm.staging import checkpoint_stage
from placewords.operators.joins import lookup_join


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for the prefix `path` on a host and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in ("allow", "block") or self.host != self.host.lower():
            raise ValueError(
                "A rule needs the verdict allow or block, and a lower-case host"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class ReputationSettings:
    """Settings for host reputation scoring.

    A host is blocked when `distrust / (trust + distrust + prior)` exceeds `max_distrust_share`.
    Both scores are personalised PageRanks scaled by the seed count: in a graph without links, seeds
    score 1 and all other hosts 0. The prior, `(1 - damping) / hosts`, is the minimum trust each
    host would get from one seed distributed over all hosts. It outweighs the weak distrust of a
    distant host, but shrinks as the graph grows, so a large link farm cannot pass by size alone.
    """

    max_distrust_share: float = 0.5
    damping: float = 0.85
    tolerance: float = 1e-4


def _match_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `page_id, host, path` with the longest matching `rule` and its verdict as `ruling`."""
    url = F.col("url").cast("string")
    parts = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    matches = (
        F.when(
            rule.fits(F.col("host"), F.col("path")), F.lit([rule.name, rule.verdict])
        )
        for rule in ranked
    )
    best_match = F.coalesce(*matches, F.lit(None).cast("array<string>"))
    return parts.withColumns({"rule": best_match[0], "ruling": best_match[1]})


def compute_host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    settings: ReputationSettings = ReputationSettings(),
) -> DataFrame:
    """Return `host, trust, distrust, blocked` for each host that receives trust or distrust.

    `links` has distinct `source, target` rows. `seeds` has the columns `host` and `verdict`.
    """
    forward_edges = checkpoint_stage(links.select("source", "target"))
    reverse_edges = forward_edges.selectExpr("target AS source", "source AS target")
    valid_seeds = checkpoint_stage(
        seeds.select("host", "verdict").where("host != ''").distinct()
    )
    hosts = forward_edges.selectExpr("explode(array(source, target))").union(
        valid_seeds.select("host")
    )
    prior = (1 - settings.damping) / max(hosts.distinct().count(), 1)
    # Keep iterating while a PageRank step could still outweigh the prior.
    tolerance = min(settings.tolerance, prior)

    def propagate_scores(edges: DataFrame, verdict: str, score_col: str) -> DataFrame:
        seed_hosts = valid_seeds.where(F.col("verdict") == verdict)
        ranks = personalised_pagerank(edges, seed_hosts, settings.damping, tolerance)
        return ranks.select(
            "host", (F.col("rank") * seed_hosts.count()).alias(score_col)
        )

    distrust_share = F.col("distrust") / (F.col("trust") + F.col("distrust") + prior)
    return (
        propagate_scores(forward_edges, "allow", "trust")
        .join(propagate_scores(reverse_edges, "block", "distrust"), "host", "full")
        .fillna(0.0, ["trust", "distrust"])
        .withColumn("blocked", distrust_share > settings.max_distrust_share)
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    settings: ReputationSettings = ReputationSettings(),
) -> DataFrame:
    """Classify each `page_id, url, html` row as allowed or blocked.

    Returns `page_id, host, path, rule, verdict, trust, distrust`. The longest matching rule
    applies, and block wins ties. If no rule matches, the host's reputation is used. A host is a
    seed if the rules allow, or block, more than half of its pages. Pass long lists of known hosts
    in `seeds`, a DataFrame of `host, verdict`, rather than as rules.

    A null URL, or one without `://`, has an empty host and path and is allowed. Null HTML has no
    links. IDs may be null, duplicate rows are each classified, and other columns are ignored.
    """
    rule_matches = _match_rules(pages, rules)
    majority = """CASE WHEN 2 * count_if(ruling = 'allow') > count(*) THEN 'allow'
                       WHEN 2 * count_if(ruling = 'block') > count(*) THEN 'block' END"""
    all_seeds = (
        rule_matches.groupBy("host").agg(F.expr(majority).alias("verdict")).dropna()
    )
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select("host", "verdict"))
    hosts = checkpoint_stage(
        compute_host_reputation(extract_host_links(pages), all_seeds, settings)
    )
    scored = lookup_join(
        rule_matches, hosts, hosts.count(), ["host"], ["page_id", "path"], "left"
    )
    return scored.fillna(0.0, ["trust", "distrust"]).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "coalesce(ruling, if(blocked, 'block', 'allow')) AS verdict",
        "trust",
        "distrust",
    )
