"""Parquet tables with atomic commits.

Each write goes to its own numbered folder and is committed once Spark writes the `_SUCCESS` marker.
An interrupted job leaves a folder without the marker, which readers skip. Files are never modified
in place or deleted. Each table supports only one writer at a time.
"""

from collections.abc import Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placewords.session import create_empty_df
from placewords.storage import exists, glob_paths, materialize

MERGES_PER_COMPACTION = 16

_APPEND = "append"
_REPLACE = "replace"


class _Commit(NamedTuple):
    number: int
    kind: str
    folder: str

    @classmethod
    def of(cls, folder: str) -> "_Commit":
        number_str, _, kind = folder.rpartition("/")[2].split("-")
        return cls(int(number_str), kind, folder)


class CommitLogTable:
    """A table that supports atomic appends and overwrites.

    A streaming sink passes its batch ID as the commit `number`. Only the first successful write for
    each number is visible, so replaying a batch after a restart is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def append(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Append rows to the table and return them as written."""
        return self._read_folders([self._write(rows, _APPEND, number)])

    def replace(self, rows: DataFrame, number: int | None = None) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        self._write(rows, _REPLACE, number)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the one before a commit. Later writes are not visible."""
        return self._read_folders(
            [commit.folder for commit in self._live_commits(before)]
        )

    def live_numbers(self, before: int | None = None) -> list[int]:
        """Return the commit numbers visible to `read`; empty if the table was never written."""
        return [commit.number for commit in self._live_commits(before)]

    def next_number(self) -> int:
        """Return the default number for the next commit."""
        return max(self.live_numbers(), default=-1) + 1

    def obsolete_folders(self) -> list[str]:
        """List superseded and incomplete folders, which are safe to delete while no job runs."""
        live_folders = {commit.folder for commit in self._live_commits()}
        return [
            path
            for path in glob_paths(self.spark, f"{self.path}/*")
            if path not in live_folders
        ]

    def _live_commits(self, before: int | None = None) -> list[_Commit]:
        """Return the visible commits, opening only the folders from the last overwrite onwards."""
        writes = map(_Commit.of, glob_paths(self.spark, f"{self.path}/*-*-*"))
        prior_writes = (
            write for write in writes if before is None or write.number < before
        )
        attempts_by_commit = [
            list(attempts)
            for _, attempts in groupby(prior_writes, attrgetter("number"))
        ]
        live_commits: list[_Commit] = []
        for attempts in reversed(attempts_by_commit):
            if commit := next(filter(self._is_complete, attempts), None):
                live_commits.append(commit)
                if commit.kind == _REPLACE:
                    break
        return live_commits[::-1]

    def _is_complete(self, attempt: _Commit) -> bool:
        return exists(self.spark, f"{attempt.folder}/_SUCCESS")

    def _read_folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _write(self, rows: DataFrame, kind: str, number: int | None) -> str:
        prefix = f"{self.path}/{self.next_number() if number is None else number:010d}"
        attempt_number = len(glob_paths(self.spark, f"{prefix}-*"))
        folder = f"{prefix}-{attempt_number:04d}-{kind}"
        writer = rows.to(StructType.fromDDL(self.schema)).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder)
        return folder


class UpsertTable:
    """A merge-on-read table in which upserted rows replace all earlier rows with the same key.

    A merge writes only the changed rows, regardless of table size, and readers filter out
    superseded rows. To keep reads cheap, the table is compacted every MERGES_PER_COMPACTION merges.
    Commit numbers work as in `CommitLogTable`.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        self.key = list(key)
        self._columns = StructType.fromDDL(schema).names
        self._log = CommitLogTable(
            spark, path, f"{schema}, commit_no bigint, is_deleted boolean"
        )

    def merge(
        self, rows: DataFrame, delete_where: str = "false", number: int | None = None
    ) -> DataFrame:
        """Upsert rows by key and return the upserted rows as written.

        Rows matching `delete_where` act as tombstones and delete their key instead.
        """
        number = self._log.next_number() if number is None else number
        changes = self._stamped(rows, number, delete_where)
        if len(self._log.live_numbers(number)) < MERGES_PER_COMPACTION:
            changes = self._log.append(changes.sortWithinPartitions(self.key), number)
        else:
            changes = materialize(changes)
            unchanged = self._stamped(
                self.read(number).join(changes, self.key, "left_anti"), number
            )
            snapshot = unchanged.union(changes.where("NOT is_deleted"))
            self._log.replace(snapshot.orderBy(self.key), number)
        return changes.where("NOT is_deleted").select(self._columns)

    def compact(self) -> None:
        """Rewrite the table without its superseded and deleted rows."""
        self._log.replace(
            self._stamped(self.read().orderBy(self.key), self._log.next_number())
        )

    def read(self, before: int | None = None, where: str = "true") -> DataFrame:
        """Read the latest snapshot, or the one before a commit. Later merges are not visible.

        `where` is a predicate on the key columns. Files are sorted by key to enable data skipping.
        """
        commit_numbers = self._log.live_numbers(before)
        rows = self._log.read(before).where(where)
        if len(commit_numbers) > 1:
            latest_commits = (
                rows.where(f"commit_no > {commit_numbers[0]}")
                .groupBy(self.key)
                .agg(F.max("commit_no").alias("last_change"))
            )
            rows = rows.join(latest_commits, self.key, "left").where(
                "last_change IS NULL OR last_change = commit_no"
            )
        return rows.where("NOT is_deleted").select(self._columns)

    def _stamped(
        self, rows: DataFrame, number: int, delete_where: str = "false"
    ) -> DataFrame:
        metadata_exprs = f"{number}L AS commit_no", f"{delete_where} AS is_deleted"
        return rows.selectExpr(*self._columns, *metadata_exprs)
