"""Tests for tables with atomic commits and for shared scratch storage."""

from types import SimpleNamespace

import pytest

from placewords import storage
from placewords.sources import commits
from placewords.sources.commits import UpsertTable, CommitLogTable
from tests.helpers import get_query_plan, collect_sorted_rows


def ids(df) -> list[int]:
    return [value for (value,) in collect_sorted_rows(df)]


def test_appends_accumulate_until_replaced(spark, tmp_path):
    table = CommitLogTable(spark, str(tmp_path / "missing"), "id long")
    assert ids(table.read()) == []
    table.append(spark.range(2))
    table.append(spark.range(5, 6))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id * 10 AS id"))
    table.append(spark.range(7, 8))
    assert ids(table.read()) == [0, 7, 10, 50]
    assert ids(snapshot_df) == ids(table.read(before=2)) == [0, 1, 5]
    assert len(table.obsolete_folders()) == 2


def test_uncommitted_write_is_ignored_and_does_not_block_later_writes(spark, tmp_path):
    table = CommitLogTable(spark, str(tmp_path), "id long")
    table.append(spark.range(1))
    table.replace(spark.range(5, 8))
    (success_marker,) = tmp_path.glob("*-replace/_SUCCESS")
    success_marker.unlink()
    assert ids(table.read()) == [0]
    table.append(spark.range(1, 2))
    assert ids(table.read()) == [0, 1]


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = CommitLogTable(spark, str(tmp_path), "id long")
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert ids(table.read()) == [0, 1]


def test_merge_upserts_deletes_and_reinserts_keys(spark, tmp_path):
    schema = "id long, value string"
    table = UpsertTable(spark, str(tmp_path), schema, ["id"])
    for changes in (
        [(1, "a"), (2, "a"), (3, "a"), (4, "a")],
        [(2, "b"), (3, None), (4, None), (5, "b")],
        [(4, "c")],
    ):
        table.merge(
            spark.createDataFrame(changes, schema), delete_where="value IS NULL"
        )
    expected = [(1, "a"), (2, "b"), (4, "c"), (5, "b")]
    assert collect_sorted_rows(table.read()) == expected
    table.compact()
    assert collect_sorted_rows(table.read()) == expected


def test_merge_is_idempotent_per_batch_id_and_compacts_periodically(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(commits, "MERGES_PER_COMPACTION", 2)
    table = UpsertTable(spark, str(tmp_path), "id long, batch int", ["id"])
    for batch_id in (0, 1, 2, 2, 3):
        changes_df = spark.range(batch_id, batch_id + 2).selectExpr(
            "id", f"{batch_id} AS batch"
        )
        assert collect_sorted_rows(
            table.merge(changes_df, number=batch_id)
        ) == collect_sorted_rows(changes_df)
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)]
    assert collect_sorted_rows(table.read(before=2)) == [(0, 0), (1, 1), (2, 1)]
    assert CommitLogTable(spark, str(tmp_path), "id long").live_numbers() == [2, 3]


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    first_path, second_path = (
        storage.make_scratch_folder(spark, "test") for _ in range(2)
    )
    assert first_path != second_path and storage.exists(spark, first_path)
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    assert first_path.startswith(
        checkpoint_dir or spark.sparkContext.getCheckpointDir()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(cluster_session)


def test_key_predicate_is_pushed_down_to_every_upsert_table_scan(
    spark, tmp_path, capsys
):
    table = UpsertTable(spark, str(tmp_path), "id bigint, version int", ["id"])
    for version in (1, 2):
        table.merge(
            spark.range(0, 100, version).selectExpr("id", f"{version} AS version")
        )
    filtered_df = table.read(where="id >= 40 AND id <= 41")
    assert collect_sorted_rows(filtered_df) == [(40, 2), (41, 1)]
    pushed_filters = [
        line
        for line in get_query_plan(filtered_df, capsys).splitlines()
        if "PushedFilters" in line
    ]
    assert pushed_filters and all(
        "GreaterThanOrEqual(id,40)" in line for line in pushed_filters
    )
