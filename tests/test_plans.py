"""Tests for physical plan properties that only matter on large inputs."""

import re

import pytest

from placewords.operators.requests import top_terms_per_request, filter_valid
from placewords.queries.catalog import QUERIES
from placewords.sources.tables import Tables
from tests.helpers import get_query_plan, collect_sorted_rows


@pytest.fixture
def plan(spark, data_dir, capsys):
    return lambda name: get_query_plan(QUERIES[name](spark, data_dir), capsys)


def test_assign_cells_uses_pushdown_and_column_pruning_without_shuffle(plan):
    plan_text = plan("assign_cells")
    assert "Exchange" not in plan_text and "Join" not in plan_text
    assert "GreaterThanOrEqual(x,0.0)" in plan_text
    assert "ReadSchema: struct<doc_id:bigint,x:double,y:double>" in plan_text


def test_top_terms_aggregates_and_limits_before_shuffle_without_python_udfs(plan):
    plan_text = plan("top_terms")
    assert "partial_sum" in plan_text and re.search(
        r"row_number\(\), 5, Partial", plan_text
    )
    assert "Python" not in plan_text


@pytest.mark.parametrize("name", ["document_terms", "request_top_terms"])
def test_text_is_tokenized_once(plan, name):
    assert plan(name).count("regexp_replace(text") == 1


def test_large_k_preserves_partial_limit_for_other_requests(spark, data_root, capsys):
    tables = Tables(spark, str(data_root / "sf0.001"))
    valid_requests = filter_valid(tables.read("area_requests"))
    large_k_request = tables.read("geo_documents").selectExpr(
        "-1L",
        "min(dataset_id)",
        "5000",
        "0D",
        "100D",
        "100D",
        "0D",
        "100D",
        "0",
        "NULL",
    )
    with_large_k, baseline = (
        top_terms_per_request(
            requests, tables.read("geo_documents"), tables.tokenizer()
        )
        for requests in (valid_requests.union(large_k_request), valid_requests)
    )
    assert re.search(
        r"row_number\(\), 100, Partial", get_query_plan(with_large_k, capsys)
    )
    assert collect_sorted_rows(
        with_large_k.where("request_id != -1")
    ) == collect_sorted_rows(baseline)
    assert with_large_k.where("request_id = -1").count() > 1000


def test_page_text_is_extracted_once_and_only_when_needed(plan):
    plan_text = plan("url_top_terms")
    assert plan_text.count("_decode_entities(") == plan_text.count("array_join(") == 1
    assert (
        plan_text.count("(title|textarea|xmp)")
        == plan_text.count("regexp_replace(text")
        == 1
    )
    assert "html:string" not in plan("cell_top_pages")


@pytest.mark.parametrize(
    "name",
    ["points_in_regions", "intersect_regions", "region_corners", "request_sizes"],
)
def test_spatial_joins_avoid_nested_loops(plan, name):
    assert not re.search("NestedLoop|Cartesian", plan(name))
