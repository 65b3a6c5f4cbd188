"""Tests for grouping topics into themes across saved models, using synthetic topics."""

import random
from unittest.mock import Mock

from placewords.operators import components, themes
from placewords.operators.themes import build_theme_catalog
from placewords.sources.tables import SCHEMAS
from tests.helpers import collect_sorted_rows


def test_groups_topics_transitively_but_not_across_datasets(spark):
    chain = [[f"t{n:02}" for n in range(3 * i, 3 * i + 10)] for i in range(9)]
    extra_topics = [chain[0][:5], chain[8][-4:], [*chain[0][:6], *"abcd"], []]
    topics = [
        *((1, terms) for terms in [*chain[4:], *chain[:4], *extra_topics]),
        (2, chain[0]),
    ]
    models = [
        (model_id, dataset_id, 0.0, 1.0, 1.0, 0.0, terms, [(7, [0.1] * len(terms))])
        for model_id, (dataset_id, terms) in enumerate(topics)
    ]
    catalog_df = build_theme_catalog(
        spark.createDataFrame(models, SCHEMAS["saved_models"])
    )
    assert collect_sorted_rows(
        catalog_df, "model_id", "theme_model_id", "n_topics", "theme_label"
    ) == [
        *((model_id, 0, 11, "t03") for model_id in range(10)),
        (10, 10, 1, "t30"),
        (11, 0, 11, "t03"),
        (13, 13, 1, "t00"),
    ]


def test_long_shuffled_topic_chain_converges_in_few_iterations(spark, monkeypatch):
    monkeypatch.setattr(
        components, "_reattached", step_spy := Mock(wraps=components._reattached)
    )
    models = [
        (
            model_id,
            1,
            0.0,
            1.0,
            1.0,
            0.0,
            [f"t{offset + n}" for n in range(3)],
            [(0, [0.3] * 3)],
        )
        for model_id, offset in enumerate(random.Random(0).sample(range(1000), 1000))
    ]
    catalog_df = build_theme_catalog(
        spark.createDataFrame(models, SCHEMAS["saved_models"])
    )
    assert (
        collect_sorted_rows(catalog_df, "theme_model_id", "n_topics")
        == [(0, 1000)] * 1000
    )
    assert step_spy.call_count / 2 < 20


def test_materializes_only_term_subsets_that_can_link_topics(spark, monkeypatch):
    monkeypatch.setattr(
        themes, "materialize", materialize_spy := Mock(wraps=themes.materialize)
    )
    topics = [list("abcdefghij"), list("abcdefgxyz"), list("klmnopqrst"), ["a"]]
    models = [
        (model_id, 1, 0.0, 1.0, 1.0, 0.0, terms, [(0, [0.1] * len(terms))])
        for model_id, terms in enumerate(topics)
    ]
    catalog_df = build_theme_catalog(
        spark.createDataFrame(models, SCHEMAS["saved_models"])
    )
    assert collect_sorted_rows(catalog_df, "model_id", "theme_model_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]
    subsets_df = next(
        df for (df,), _ in materialize_spy.call_args_list if "common" in df.columns
    )
    assert collect_sorted_rows(subsets_df, "array_join(common, '')") == [
        ("a",),
        ("abcdefg",),
        ("abcdefg",),
    ]
