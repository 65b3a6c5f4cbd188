"""Partitioning of document groups into shards that each fit in one task.

Model fitting and pattern counting need many of a group's documents in memory at once, but groups
are skewed: the cell of a capital city can hold a third of the corpus. Each group is therefore
split into as many shards as its size requires. Tasks process shards and Spark combines the results.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placewords.operators.joins import lookup_join
from placewords.session import get_parallelism
from placewords.storage import materialize

# A group is split once its documents contain more terms than this.
SHARD_TERMS = 500_000
# Maximum fan-out (replicating rows to shards) and fan-in (merging shard results) per task.
FAN = 16

# Minimum cost of a document, measured in terms, regardless of its length.
_MIN_DOCUMENT_LOAD = 16
# Shard sizes vary, so run a few tasks per slot to balance the load.
_TASKS_PER_SLOT = 3
# Task startup overhead is roughly the cost of processing this many terms.
_MIN_TASK_LOAD = 20_000
# Above this many terms, a group can become a straggler if it starts late or shares its task.
_HEAVY_LOAD = 250_000
# Sharding adds Spark jobs, so a group only gets idle slots if it qualifies for at least
# _MIN_SPEEDUP slots, and only as many as it can fill with about _TERMS_PER_FREE_SLOT terms each.
_MIN_SPEEDUP = 4
_TERMS_PER_FREE_SLOT = 100_000
# Above this many shards, the speedup for a group eligible for idle slots outweighs the extra jobs.
_MAX_COLOCATED_WITH_IDLE_SLOTS = 4

ShardTask = Callable[[pa.Table, pa.Table], dict | None]
PackTask = Callable[
    [Iterable[tuple[int, pa.Table, pa.Table]]], Iterable[tuple[int, dict]]
]


def _to_arrow_table(
    key_values: Iterable, columns: dict | None, schema: pa.Schema
) -> pa.Table:
    """Build an Arrow table from a task's `columns`, prepending `key_values` as constant columns."""
    if not columns:
        return schema.empty_table()
    n_rows = len(next(iter(columns.values())))
    key_columns = {
        name: pa.repeat(value, n_rows) for name, value in zip(schema.names, key_values)
    }
    return pa.table(key_columns | columns, schema=schema)


@dataclass(frozen=True)
class ShardedCorpus:
    """Grouped, tokenized documents, materialized to shared storage for multiple passes.

    `documents` has the `key` column and `doc_id, terms, n_shards, shard`. `groups` has the `key`
    column and `group_docs, n_shards`. Unless `fill_slots` is set, shard assignment depends only on
    a document's own group, not on the cluster or other groups. For a group with at most
    `most_gathered` shards, the derived data is small enough for one task to process in chunks.
    `heaviest` holds the keys of the slowest groups in descending load order, up to a few per slot.
    """

    key: str
    documents: DataFrame
    groups: DataFrame
    most_shards: int
    n_tasks: int
    load: int
    most_gathered: int = 0
    heaviest: tuple[int, ...] = ()

    @classmethod
    def of(
        cls,
        tokenized: DataFrame,
        key: str,
        shard_terms: int = SHARD_TERMS,
        growth: int = 8,
        fill_slots: bool = False,
        most_gathered: int = 0,
    ) -> "ShardedCorpus":
        """Shard rows that have `doc_id`, `terms` and a non-null bigint column `key`.

        As a group grows, its shard count rises to `growth`, then its shard size rises by up to a
        factor of `growth`, then the count rises again. Large shards keep the side data small
        relative to the documents.

        With `fill_slots`, slots left idle by one task per group are also allocated, in proportion
        to load, to the groups that are too large to colocate in one task.
        """
        spark = tokenized.sparkSession
        documents = materialize(tokenized.select(key, "doc_id", "terms"))
        group_loads = materialize(
            documents.groupBy(key).agg(
                F.expr("count(*) AS group_docs"),
                F.expr(f"sum(greatest(size(terms), {_MIN_DOCUMENT_LOAD})) AS load"),
            )
        )
        cores = spark.sparkContext.defaultParallelism if fill_slots else 1
        max_shard_terms = shard_terms * growth
        colocation_limit = min(most_gathered, _MAX_COLOCATED_WITH_IDLE_SLOTS)

        def n_slots_expr(load: str, total: str | int, n_groups: str | int) -> str:
            slots = f"1 + floor(greatest({cores} - {n_groups}, 0) * ({load} / {total}))"
            is_large = f"{load} > {colocation_limit * max_shard_terms}"
            return (
                f"if({is_large} AND {slots} >= {min(cores, _MIN_SPEEDUP)}, {slots}, 1)"
            )

        def n_shards_expr(load: str, total: str | int, n_groups: str | int) -> str:
            allocated_slots = n_slots_expr(load, total, n_groups)
            return f"""int(greatest(
                least(ceil({load} / {shard_terms}), {growth}),
                ceil({load} / {max_shard_terms}),
                least(ceil({load} / {_TERMS_PER_FREE_SLOT}), {allocated_slots})))"""

        total_expr = "ifnull(sum(load), 1)"
        max_expr = "ifnull(max(load), 1)"
        sizing_exprs = (
            build(max_expr, total_expr, "count(*)")
            for build in (n_shards_expr, n_slots_expr)
        )
        n_groups, load, max_load, max_shards, max_slots = group_loads.selectExpr(
            "count(*)", total_expr, max_expr, *sizing_exprs
        ).first()
        if max_slots > 1:
            most_gathered = colocation_limit
        groups = group_loads.selectExpr(
            key, "group_docs", f"{n_shards_expr('load', load, n_groups)} n_shards"
        )
        estimated_shards = n_groups + (
            load // shard_terms + cores if max_shards > 1 else 0
        )

        if max_shards > 1:
            split_groups = groups.where("n_shards > 1").select(key, "n_shards")
            max_split_groups = min(n_groups, estimated_shards - n_groups)
            joined = lookup_join(
                documents, split_groups, max_split_groups, [key], ["doc_id"], "left"
            )
            documents = joined.selectExpr(
                *documents.columns,
                "ifnull(n_shards, 1) AS n_shards",
                "int(pmod(xxhash64(doc_id), ifnull(n_shards, 1))) AS shard",
            )
        else:
            documents = documents.selectExpr("*", "1 AS n_shards", "0 AS shard")
        slots = min(estimated_shards, get_parallelism(spark))
        target_tasks = min(_TASKS_PER_SLOT * slots, load // _MIN_TASK_LOAD)
        n_tasks = max(target_tasks, math.ceil(load / max_shard_terms))
        heaviest = ()
        if n_groups > 1 and max_load > _HEAVY_LOAD:
            heavy_groups = group_loads.where(
                f"load > {_HEAVY_LOAD} AND {n_shards_expr('load', load, n_groups)} = 1"
            )
            max_heavy = _TASKS_PER_SLOT * spark.sparkContext.defaultParallelism
            heaviest = tuple(
                row[key]
                for row in heavy_groups.orderBy(F.desc("load"), key).take(max_heavy)
            )
        return cls(
            key, documents, groups, max_shards, n_tasks, load, most_gathered, heaviest
        )

    def small_groups(self) -> "ShardedCorpus":
        """Return the groups that fit in one shard."""
        return replace(self.where("n_shards = 1"), most_shards=1)

    def crowded_groups(self) -> "ShardedCorpus":
        """Return the groups that span multiple shards."""
        return self.where("n_shards > 1")

    def with_fewer_shards(
        self, side_data: DataFrame, factor: int
    ) -> tuple["ShardedCorpus", DataFrame]:
        """Coalesce shards by `factor`; return the corpus and `side_data` with updated `n_shards`."""
        corpus = replace(
            self,
            documents=self.documents.withColumn(
                "shard", F.expr(f"int(shard div {factor})")
            ),
            most_shards=math.ceil(self.most_shards / factor),
            n_tasks=math.ceil(self.n_tasks / factor),
        )
        return corpus, side_data.withColumn(
            "n_shards", F.expr(f"int(ceil(n_shards / {factor}))")
        )

    def where(self, condition: str) -> "ShardedCorpus":
        """Filter groups by a SQL condition on the key and `n_shards`."""
        return replace(
            self,
            documents=self.documents.where(condition),
            groups=self.groups.where(condition),
        )

    def _tree_strides(self) -> list[int]:
        """Return the stride per level (1, FAN, FAN^2, ...) of a tree over any group's shards."""
        strides = []
        while FAN ** len(strides) < self.most_shards:
            strides.append(FAN ** len(strides))
        return strides

    def _result_types(self, columns: str) -> tuple[StructType, pa.Schema]:
        spark_schema = StructType.fromDDL(f"{self.key} bigint, {columns}")
        return spark_schema, to_arrow_schema(spark_schema)

    def apply(self, side_data: DataFrame, task: ShardTask, schema: str) -> DataFrame:
        """Run `task(documents, side_rows)` on every non-empty shard whose group is in `side_data`.

        Documents are sorted by `doc_id`, and side rows include the columns of `groups`. The task
        returns the columns of `schema` as a dict, or None. The key and `shard` are prepended.
        """
        shard_key = [self.key, "shard"]
        spark_schema, arrow_schema = self._result_types(f"shard int, {schema}")

        def process_shard(key_values, documents, side_rows):
            has_work = documents.num_rows and side_rows.num_rows
            columns = task(documents.sort_by("doc_id"), side_rows) if has_work else None
            return _to_arrow_table(key_values, columns, arrow_schema)

        documents = self.dealt_to_tasks(
            self.documents.select(*shard_key, "doc_id", "terms")
        )
        replicated = self.dealt_to_tasks(self.copied_to_shards(side_data))
        group_cols = [*shard_key, "task"]
        shards = documents.groupBy(group_cols).cogroup(replicated.groupBy(group_cols))
        return shards.applyInArrow(process_shard, spark_schema)

    def apply_to_packs(
        self, side_data: DataFrame, task: PackTask, schema: str
    ) -> DataFrame:
        """Run `task` on packs (batches) of small groups, each group as `(key, documents, side_row)`.

        `side_data` has one row per group. The task yields `(key, columns)` pairs matching `schema`.
        The `heaviest` groups are scheduled first, each in a dedicated task.
        """
        key, (spark_schema, arrow_schema) = self.key, self._result_types(schema)
        n_packs = max(self.n_tasks, self.load // SHARD_TERMS)

        def iter_groups(documents: pa.Table, groups: pa.Table) -> Iterator[tuple]:
            keys = documents[key].to_numpy()
            for index, group_id in enumerate(groups[key].to_pylist()):
                start = keys.searchsorted(group_id)
                stop = keys.searchsorted(group_id, "right")
                yield group_id, documents.slice(start, stop - start), groups.slice(
                    index, 1
                )

        def process_pack(documents, groups):
            results = task(iter_groups(documents.sort_by(key), groups))
            return pa.concat_tables(
                _to_arrow_table([group_id], columns, arrow_schema)
                for group_id, columns in results
            )

        n_heavy = len(self.heaviest)
        heavy_keys = ", ".join(f"{group_id}L" for group_id in self.heaviest)
        rank = f"array_position(cast(array({heavy_keys}) AS array<bigint>), {key})"

        def group_by_pack(rows: DataFrame) -> GroupedData:
            assigned = rows.toDF(*rows.columns).selectExpr(
                "*",
                f"pmod(hash({key}), {n_packs}) AS pack",
                f"int(if({rank} > 0, {rank} - 1, {n_heavy} + pack % {self.n_tasks})) AS task",
            )
            return assigned.repartitionById(n_heavy + self.n_tasks, "task").groupBy(
                "pack", "task"
            )

        packs = group_by_pack(self.documents.select(key, "doc_id", "terms")).cogroup(
            group_by_pack(side_data)
        )
        return packs.applyInArrow(process_pack, spark_schema)

    def apply_to_groups(
        self, left: DataFrame, right: DataFrame, task: ShardTask, schema: str
    ) -> DataFrame:
        """Run `task(left_rows, right_rows)` once per group, on inputs with few rows per group."""
        spark_schema, arrow_schema = self._result_types(schema)

        def process_group(key_values, left_rows, right_rows):
            return _to_arrow_table(
                key_values, task(left_rows, right_rows), arrow_schema
            )

        left_groups, right_groups = (
            rows.toDF(*rows.columns).groupBy(self.key) for rows in (left, right)
        )
        return left_groups.cogroup(right_groups).applyInArrow(
            process_group, spark_schema
        )

    def n_merges(self, to_one: bool = False) -> int:
        """Count the FAN-way merge rounds to reach at most FAN results per group (1 if `to_one`)."""
        return max(len(self._tree_strides()) - (not to_one), 0)

    def combine(
        self, results: DataFrame, merge: Callable[[pa.Table], dict]
    ) -> DataFrame:
        """Tree-reduce the output of `apply` to at most FAN rows per group."""
        arrow_schema = to_arrow_schema(results.schema)

        def merge_results(key_values, rows):
            return _to_arrow_table(key_values, merge(rows), arrow_schema)

        for _ in range(self.n_merges()):
            parents = results.withColumn("shard", F.expr(f"int(shard div {FAN})"))
            results = parents.groupBy(self.key, "shard").applyInArrow(
                merge_results, results.schema
            )
        return results

    def copied_to_shards(self, side_data: DataFrame) -> DataFrame:
        """Replicate each group's rows to every `shard` of that group."""
        if "n_shards" not in side_data.columns:
            side_data = side_data.join(self.groups, self.key)
        replicated = side_data.selectExpr("*", "0 AS shard")
        for stride in reversed(self._tree_strides()):
            children = f"sequence(shard, least(shard + {stride * FAN}, n_shards) - 1, {stride})"
            replicated = replicated.withColumn("shard", F.expr(f"explode({children})"))
            if stride > 1:
                replicated = self.dealt_to_tasks(replicated).drop("task")
        return replicated

    def dealt_to_tasks(self, rows: DataFrame) -> DataFrame:
        """Partition each group's shards round-robin to avoid skew from hash collisions."""
        # Both sides of a cogroup share lineage; re-aliasing avoids ambiguous column references.
        assigned = rows.toDF(*rows.columns).selectExpr(
            "*", f"int(pmod(bigint(hash({self.key})) + shard, {self.n_tasks})) AS task"
        )
        return assigned.repartitionById(self.n_tasks, "task")
