"""Matching of recurring topics across a dataset's models and across consecutive weeks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewords.functions.dates import utc_week_start
from placewords.functions.topics import described_topics
from placewords.operators.components import label_connected_components
from placewords.operators.joins import salted_join
from placewords.operators.lda import LdaSettings
from placewords.operators.topics import fit_models, summarize_models
from placewords.session import get_parallelism
from placewords.storage import materialize, materialize_with_count

_DATED_TOPICS_TYPE = """array<struct<week_start: date, topic_id: int, n_docs: bigint,
    terms: array<string>, label: string, previous_topic_id: int, n_shared: int,
    since_week: date>>"""
# Multiplier for the composite model key: cell_id * _DAYS + days from 0001-01-01 to the week start.
_DAYS = 4_000_000
# Number of term sets whose subsets a single task can sort in memory.
_SETS_PER_TASK = 2000


def _with_shared_terms(term_sets: DataFrame) -> DataFrame:
    """Return each set's `size` and `shared` terms, with each term's `smallest` containing set size."""
    exploded = term_sets.selectExpr(
        "dataset_id", "first", "size(terms) AS size", "explode(terms) AS term"
    )
    term_key = ["dataset_id", "term"]
    term_stats = exploded.groupBy(term_key).agg(
        F.expr("count(*) AS count"), F.expr("min(size) AS smallest")
    )
    shared_terms = materialize(term_stats.where("count > 1"))
    return (
        salted_join(
            exploded, shared_terms, term_key, ["first"], key_counts=shared_terms
        )
        .groupBy("dataset_id", "first", "size")
        .agg(F.expr("sort_array(collect_list(struct(term, smallest))) AS shared"))
    )


def _build_similarity_edges(term_sets: DataFrame) -> DataFrame:
    """Build edges `first, other` connecting a dataset's term sets with Jaccard similarity >= 0.5.

    Sets of sizes a and b meet the threshold if they share at least (a + b) / 3 terms. Each set uses
    all its subsets of those sizes as blocking keys (120 for ten terms) and is linked to the smallest
    set in each block. This avoids pairwise comparison, however many sets are similar. Subsets that
    cannot produce an edge are pruned: those with a term found in no other set, or in no set that is
    small enough.
    """
    set_sizes = term_sets.groupBy("dataset_id").agg(
        F.expr("collect_set(size(terms)) AS sizes"), F.expr("count(*) AS count")
    )
    required_overlaps = """array_distinct(transform(
        filter(sizes, other -> other <= 2 * size AND size <= 2 * other),
        other -> (size + other + 2) div 3))"""
    eligible_terms = (
        "filter(shared, entry -> size + entry.smallest <= 3 * n_common).term"
    )
    candidates, n_candidates = materialize_with_count(
        salted_join(
            _with_shared_terms(term_sets),
            set_sizes,
            ["dataset_id"],
            ["first"],
            key_counts=set_sizes,
        )
        .selectExpr("*", f"explode({required_overlaps}) AS n_common")
        .selectExpr(
            "dataset_id", "first", "size", "n_common", f"{eligible_terms} AS terms"
        )
        .where("size(terms) >= n_common")
    )
    # Each set explodes into many subsets, so its size in bytes understates the work.
    n_tasks = max(
        get_parallelism(term_sets.sparkSession), n_candidates // _SETS_PER_TASK
    )
    subset_expr = "filter(terms, (term, i) -> getbit(mask, i) = 1) AS common"
    subsets = materialize(
        candidates.repartition(n_tasks, "first")
        .selectExpr("*", "explode(sequence(1, shiftleft(1, size(terms)) - 1)) AS mask")
        .where("bit_count(mask) = n_common")
        .selectExpr("dataset_id", "first", "size", subset_expr)
    )
    blocking_key = ["dataset_id", "common"]
    hubs = materialize(
        subsets.groupBy(blocking_key)
        .agg(F.expr("min(struct(size, first)) AS hub"), F.expr("count(*) AS count"))
        .where("count > 1")
    )
    return (
        salted_join(subsets, hubs, blocking_key, ["first"], key_counts=hubs)
        .where("first != hub.first AND size + hub.size <= 3 * size(common)")
        .selectExpr("first", "hub.first AS other")
        .distinct()
    )


def build_theme_catalog(models: DataFrame) -> DataFrame:
    """Cluster the topics of each dataset's saved models into themes.

    Topics are linked if their top ten terms have Jaccard similarity >= 0.5, and each connected
    component is a theme. Each topic with terms is returned with its theme's first member,
    `n_topics`, `n_models` and `theme_label`, the term that occurs in the most member topics.
    """
    topics = materialize(
        models.selectExpr("model_id", "dataset_id", f"inline({described_topics()})")
        .selectExpr(
            "model_id", "topic_id", "dataset_id", "sort_array(top.term) AS terms"
        )
        .where("size(terms) > 0")
    )
    term_set_key = ["dataset_id", "terms"]
    term_sets = materialize(
        topics.groupBy(term_set_key).agg(
            F.expr("min(struct(model_id, topic_id)) AS first"),
            F.expr("count(*) AS count"),
        )
    )
    components = label_connected_components(
        materialize(_build_similarity_edges(term_sets.drop("count")))
    ).toDF("first", "lowest")
    sets_with_component = term_sets.join(components, "first", "left")
    theme_lookup = sets_with_component.selectExpr(
        *term_set_key, "ifnull(lowest, first) AS theme"
    )
    members = materialize(
        salted_join(
            topics, theme_lookup, term_set_key, ["model_id"], key_counts=term_sets
        )
    )
    labels = (
        members.selectExpr("theme", "explode(terms) AS term")
        .groupBy("theme", "term")
        .count()
        .groupBy("theme")
        .agg(F.expr("min_by(term, struct(-count, term)) AS theme_label"))
    )
    theme_sizes = members.groupBy("theme").agg(
        F.expr("count(*) AS count"), F.expr("count(DISTINCT model_id) AS n_models")
    )
    theme_summaries = theme_sizes.join(labels, "theme")
    return salted_join(
        members, theme_summaries, ["theme"], ["model_id"], key_counts=theme_sizes
    ).selectExpr(
        "model_id",
        "topic_id",
        "dataset_id",
        "theme.model_id AS theme_model_id",
        "theme.topic_id AS theme_topic_id",
        "count AS n_topics",
        "n_models",
        "theme_label",
    )


def link_weekly_topics(weekly_topics: DataFrame, min_shared: int) -> DataFrame:
    """Explode `cell_id, week_start, n_docs, topics` and link each topic to its predecessor.

    The predecessor (`previous_topic_id`) is the topic from the cell's previous week with the most
    shared terms (`n_shared`, at least `min_shared`). Ties go to the lowest topic ID. `since_week` is
    the first week of the chain. All of a cell's weeks are collected into one intermediate row, which
    stays small because the date range bounds the number of weeks.
    """
    candidates_expr = """transform(
        filter(done, old -> old.week_start = date_sub(week.week_start, 7)),
        old -> struct(size(array_intersect(old.terms, topic.terms)) AS n_shared,
                      -old.topic_id AS precedence, old.since_week AS since_week))"""
    predecessor_expr = (
        f"array_max(filter({candidates_expr}, old -> old.n_shared >= {min_shared}))"
    )
    linked_topic_expr = f"""transform(array({predecessor_expr}), old -> struct(
        week.week_start AS week_start, topic.topic_id AS topic_id, week.n_docs AS n_docs,
        topic.terms AS terms, topic.label AS label, -old.precedence AS previous_topic_id,
        old.n_shared AS n_shared, coalesce(old.since_week, week.week_start) AS since_week))[0]"""
    history_expr = f"""aggregate(weeks, cast(array() AS {_DATED_TOPICS_TYPE}),
        (done, week) -> concat(done, transform(week.topics, topic -> {linked_topic_expr})))"""
    return (
        weekly_topics.groupBy("cell_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(week_start, n_docs, topics))) AS weeks"
            )
        )
        .selectExpr("cell_id", f"inline({history_expr})")
    )


def topic_evolution(
    tokenized: DataFrame, settings: LdaSettings, min_shared: int
) -> DataFrame:
    """Fit a model for each cell and UTC week of `seen_at`, then apply `link_weekly_topics`."""
    day_offset = f"date_diff({utc_week_start('seen_at')}, DATE '0001-01-01')"
    keyed_docs = tokenized.where("seen_at IS NOT NULL").selectExpr(
        "doc_id", "terms", f"cell_id * {_DAYS} + {day_offset} AS model_id"
    )
    weekly_topics = summarize_models(
        fit_models(keyed_docs, settings, "model_id"),
        f"model_id div {_DAYS} AS cell_id",
        f"date_add(DATE '0001-01-01', int(model_id % {_DAYS})) AS week_start",
    )
    return link_weekly_topics(weekly_topics, min_shared).withColumn(
        "terms", F.array_join("terms", " ")
    )
