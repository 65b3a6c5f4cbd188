"""LDA training for groups whose documents span multiple shards.

Each shard encodes its documents once, as one block per mini-batch.

If a mini-batch fits in a task, shuffling its blocks is cheaper than shuffling the partial
aggregates (`Tally`) of every step. The group's blocks are therefore spilled to the local disk of
one task, which runs all steps with one mini-batch in memory at a time. Nothing is collected to the
driver.

The blocks of larger groups stay cached on the executors, backed by a checkpoint in case an executor
is lost. Only model data moves during a step: each shard receives the model parameters for the terms
in the current mini-batch, and the shards' partial aggregates are merged with a tree reduction.

Models totaling at most MODEL_BYTES are kept in one cached partition, from which every shard reads
its parameters, so steps collect nothing to the driver and shuffle only partial aggregates. If the
corpus also has at most DRIVER_TERMS terms, the driver holds the models instead and broadcasts the
parameters, which saves a stage per step. Above MODEL_BYTES, the models are distributed across the
executors and their parameters are joined to the blocks. All strategies produce the same results.
"""

import gc
import math
import pickle
import tempfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from functools import cache, partial
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewords.operators import shards
from placewords.operators.lda_steps import (
    Documents,
    Fits,
    LdaSettings,
    OnlineUpdate,
    IndexBatchTerms,
    Step,
    Tally,
    build_training_steps,
    build_init_steps,
)
from placewords.operators.shards import ShardedCorpus
from placewords.operators.variational import Bags
from placewords.storage import materialize, with_shuffle_cleanup, drop_size_estimate

# Size limits for models held on one node, and for partial aggregates collected per step.
MODEL_BYTES = 2**25
TALLY_BYTES = 2**27
# Partial aggregates grow with the corpus, so above this many terms they stay off the driver.
DRIVER_TERMS = 1_000_000

# A task merges a shard's partial aggregates once it has buffered this many.
_MAX_BUFFERED_TALLIES = 8
# Checkpoint interval for cached models. Checkpointing lets earlier versions be unpersisted.
_STEPS_PER_CHECKPOINT = 6


def packed(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize arrays to bytes that can be deserialized without this package."""
    return pickle.dumps(tuple(arrays), pickle.HIGHEST_PROTOCOL)


def deserialize(value: pa.BinaryScalar) -> tuple[np.ndarray, ...]:
    return pickle.loads(value.as_buffer())


def _encode_shard(seed: int, rows: pa.Table, group: pa.Table) -> dict:
    bags = Bags.of(rows["terms"], group["vocabulary"][0].values)
    doc_ids = rows["doc_id"].to_numpy()
    n_batches = group["n_batches"].to_numpy()
    documents = Documents.of(bags, doc_ids, np.zeros_like(doc_ids), n_batches, seed)
    batches = np.unique(documents.batch)
    blocks = [
        packed(documents.where(documents.batch == batch).arrays()) for batch in batches
    ]
    return {
        "n_batches": n_batches.repeat(len(batches)),
        "batch": batches,
        "block": blocks,
    }


def _brief(step: Step, fits: Fits) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the term IDs and model parameters a step needs, or None if the model skips it."""
    if isinstance(step, OnlineUpdate):
        terms = fits.terms_of_batch(step.iteration % fits.n_batches.item())
    elif isinstance(step, IndexBatchTerms) or fits.n_docs == fits.n_new:
        terms = np.arange(len(fits.evidence))
    else:
        return None
    return terms.astype(np.int32), step.view(fits, terms)


def _lookup_term_rows(
    terms: np.ndarray, view: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    return view.take(terms.searchsorted(wanted), axis=0)


def _freeze_gc() -> None:
    # Python workers run garbage collection after each task, and scanning all library objects can
    # take longer than a step. The collector skips frozen objects.
    if not gc.get_freeze_count():
        gc.freeze()


def _aggregate_blocks(
    step: Step, blocks: Iterable[tuple]
) -> list[tuple[tuple[int, int], bytes]]:
    """Aggregate `(key, shard, block, params)` tuples into one serialized tally per key and shard."""
    _freeze_gc()
    by_shard = defaultdict(list)
    for key, shard, block, params in blocks:
        if params is not None:
            tallies, documents = by_shard[key, shard], Documents.from_arrays(
                *pickle.loads(block)
            )
            tallies.append(step.tally(partial(_lookup_term_rows, *params), documents))
            if len(tallies) == _MAX_BUFFERED_TALLIES:
                by_shard[key, shard] = [Tally.total(tallies)]
    return [
        (shard_key, Tally.total(tallies).compact())
        for shard_key, tallies in by_shard.items()
    ]


def _merge_tallies(tallies: Iterable[bytes]) -> bytes:
    return Tally.total_of_compact(tallies).compact()


def _step_block_predicate(step: Step, cycle: int) -> str:
    """Return a SQL predicate for a step's blocks. Mini-batches repeat every `cycle` iterations."""
    return (
        f"batch = {step.iteration % cycle} % n_batches"
        if isinstance(step, OnlineUpdate)
        else "true"
    )


def _aggregate_broadcast_partition(
    tasks: Broadcast, number: int, briefs: Broadcast, rows
) -> list:
    task = pickle.loads(tasks.value)[number]
    return task((key, shard, block, briefs.value[key]) for key, shard, block in rows)


def _tree_reduce(tallies: RDD, n_levels: int, fan_in: int) -> RDD:
    for _ in range(n_levels):
        parents = tallies.map(
            lambda entry: ((entry[0][0], entry[0][1] // fan_in), entry[1])
        )
        tallies = parents.groupByKey().mapValues(_merge_tallies)
    return tallies


def _collect_group_totals(tallies: RDD, n_levels: int, fan_in: int) -> dict[int, Tally]:
    """Tree-reduce `n_levels` levels on the executors, then sum each group on the driver."""
    by_group = defaultdict(list)
    for (key, _), tally in _tree_reduce(tallies, n_levels, fan_in).collect():
        by_group[key].append(tally)
    return {
        key: Tally.total_of_compact(group_tallies)
        for key, group_tallies in by_group.items()
    }


def _make_block_reader(resident: ShardedCorpus) -> Callable[[str], RDD]:
    # Query planning and closure serialization take longer than a small step, so each mini-batch is
    # planned once and reused as an RDD, and the code for all steps is broadcast once.
    @cache
    def read_blocks(condition: str) -> RDD:
        return (
            resident.documents.where(condition)
            .select(resident.key, "shard", "block")
            .rdd
        )

    return read_blocks


def _steps_by_broadcast(
    steps: Sequence[Step], cycle: int, resident: ShardedCorpus, states: DataFrame
) -> DataFrame:
    spark = states.sparkSession
    key = resident.key
    table = states.toArrow()
    models = {
        group_id.as_py(): Fits(*deserialize(fits))
        for group_id, fits in zip(table[key], table["fits"])
    }
    # A partial aggregate is at most twice the size of its model.
    reduce_fully = (
        2 * table.nbytes * min(resident.most_shards, shards.FAN) > TALLY_BYTES
    )
    read_blocks = _make_block_reader(resident)
    pickled_tasks = cloudpickle.dumps(
        [partial(_aggregate_blocks, step) for step in steps]
    )
    tasks = spark.sparkContext.broadcast(pickled_tasks)
    for step_index, step in enumerate(steps):
        params = spark.sparkContext.broadcast(
            {group_id: _brief(step, models[group_id]) for group_id in models}
        )
        tallies = read_blocks(_step_block_predicate(step, cycle)).mapPartitions(
            partial(_aggregate_broadcast_partition, tasks, step_index, params)
        )
        for group_id, total in _collect_group_totals(
            tallies, resident.n_merges(reduce_fully), shards.FAN
        ).items():
            models[group_id] = step.update(models[group_id], total)
        params.destroy()
    fitted = {key: list(models), "fits": list(map(packed, models.values()))}
    return spark.createDataFrame(pa.table(fitted))


def _serialize_cached_params(step: Step, models: Iterable[tuple]) -> list[bytes]:
    _freeze_gc()
    params = {key: _brief(step, Fits(*arrays)) for key, arrays in models}
    sink = pa.BufferOutputStream()
    # Compress except for online updates: other steps read mostly-zero parameters once per mini-batch.
    with pa.output_stream(
        sink, None if isinstance(step, OnlineUpdate) else "zstd"
    ) as stream:
        stream.write(pickle.dumps(params, pickle.HIGHEST_PROTOCOL))
    return [sink.getvalue().to_pybytes()]


def _aggregate_paired_partition(step: Step, pairs: Iterator[tuple]) -> list:
    first = next(pairs, None)
    if first is None:
        return []
    stream = pa.input_stream(
        pa.py_buffer(first[1]), None if isinstance(step, OnlineUpdate) else "zstd"
    )
    params = pickle.loads(stream.read_buffer())
    return _aggregate_blocks(
        step, ((*row, params[row[0]]) for row, _ in chain([first], pairs))
    )


def _update_cached_models(step: Step, entries: Iterable[tuple]) -> Iterator[tuple]:
    """Apply a step's update, given `(key, model)` and `((key, shard), tally)` entries."""
    _freeze_gc()
    models, tallies = {}, defaultdict(list)
    for entry_key, value in entries:
        if isinstance(entry_key, tuple):
            tallies[entry_key[0]].append(value)
        else:
            models[entry_key] = Fits(*value)
    for key, group_tallies in tallies.items():
        models[key] = step.update(models[key], Tally.total_of_compact(group_tallies))
    return ((key, tuple(fits)) for key, fits in models.items())


def _run_broadcast_task(
    tasks: Broadcast, part: int, number: int, entries: Iterable
) -> Iterable:
    phases, steps = pickle.loads(tasks.value)
    return phases[part](steps[number], iter(entries))


def _run_steps_with_cache(
    steps: Sequence[Step], cycle: int, resident: ShardedCorpus, states: DataFrame
) -> DataFrame:
    spark = states.sparkSession
    key = resident.key
    read_blocks = _make_block_reader(resident)
    phases = (
        _serialize_cached_params,
        _aggregate_paired_partition,
        _update_cached_models,
    )
    tasks = spark.sparkContext.broadcast(cloudpickle.dumps((phases, steps)))
    cached_rdds: list[RDD] = []

    def run_phase(part: Callable, number: int, entries: RDD) -> RDD:
        return entries.mapPartitions(
            partial(_run_broadcast_task, tasks, phases.index(part), number)
        )

    def persist(entries: RDD) -> RDD:
        cached_rdds.append(entries.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        return entries

    models = states.select(key, "fits").repartition(1).rdd.mapValues(pickle.loads)
    try:
        for step_indices in batched(range(len(steps)), _STEPS_PER_CHECKPOINT):
            for index in step_indices:
                params = persist(run_phase(_serialize_cached_params, index, models))
                # `params` has a single element. Keep the blocks on the left for data locality.
                pairs = read_blocks(
                    _step_block_predicate(steps[index], cycle)
                ).cartesian(params)
                tallies = run_phase(_aggregate_paired_partition, index, pairs)
                reduced = _tree_reduce(
                    tallies, resident.n_merges(), shards.FAN
                ).partitionBy(1)
                models = persist(
                    run_phase(
                        _update_cached_models, index, models.union(reduced).coalesce(1)
                    )
                )
            models.checkpoint()
            models.count()
            while len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return spark.createDataFrame(models.mapValues(packed), f"{key} bigint, fits binary")


def _serialize_step_params(step: Step, batches) -> Iterator[pa.RecordBatch]:
    for states in batches:
        step_params = (
            _brief(step, Fits(*deserialize(fits))) for fits in states["fits"]
        )
        column = pa.array(
            (params and packed(params) for params in step_params), pa.binary()
        )
        yield states.drop_columns("fits").append_column("brief", column).drop_null()


def _aggregate_joined_batches(
    step: Step, key: str, batches
) -> Iterator[pa.RecordBatch]:
    blocks = (
        (group_id.as_py(), shard.as_py(), block.as_buffer(), deserialize(params))
        for rows in batches
        for group_id, shard, block, params in zip(*rows.columns)
    )
    for (group_id, shard), tally in _aggregate_blocks(step, blocks):
        yield pa.record_batch(
            {key: [group_id], "shard": np.int32([shard]), "tally": [tally]}
        )


def _merge_tally_group(tallies: pa.Table) -> dict:
    return {"tally": [_merge_tallies(tallies["tally"].to_pylist())]}


def _update_model_state(step: Step, state: pa.Table, tallies: pa.Table) -> dict:
    fits = Fits(*deserialize(state["fits"][0]))
    if tallies.num_rows:
        fits = step.update(fits, Tally.total_of_compact(tallies["tally"].to_pylist()))
    return {"n_shards": state["n_shards"], "fits": [packed(fits)]}


def _run_steps_with_join(
    steps: Sequence[Step], cycle: int, resident: ShardedCorpus, states: DataFrame
) -> DataFrame:
    key = resident.key
    for step in steps:
        params = states.mapInArrow(
            partial(_serialize_step_params, step),
            f"{key} bigint, n_shards int, brief binary",
        )
        joined = resident.documents.where(_step_block_predicate(step, cycle)).join(
            resident.copied_to_shards(params).hint("shuffle_hash"), [key, "shard"]
        )
        tallies = joined.select(key, "shard", "block", "brief").mapInArrow(
            partial(_aggregate_joined_batches, step, key),
            f"{key} bigint, shard int, tally binary",
        )
        reduced = resident.combine(tallies, _merge_tally_group)
        updated = resident.apply_to_groups(
            states,
            reduced,
            partial(_update_model_state, step),
            "n_shards int, fits binary",
        )
        states = drop_size_estimate(materialize(with_shuffle_cleanup(updated)))
    return states


def _fit_from_blocks(
    settings: LdaSettings, fits: Fits, blocks: Iterable[tuple]
) -> Fits:
    """Train a model on all of its `(batch, block)` pairs, which must be sorted by batch."""
    init_steps = build_init_steps(settings) if fits.n_docs == fits.n_new else []
    with tempfile.TemporaryFile() as spill_file:
        offsets = {}
        for batch, batch_blocks in groupby(blocks, itemgetter(0)):
            offsets[batch] = spill_file.tell()
            parts = (
                Documents.from_arrays(*deserialize(block)) for _, block in batch_blocks
            )
            pickle.dump(
                Documents.joined(parts).arrays(), spill_file, pickle.HIGHEST_PROTOCOL
            )

        for step in init_steps + build_training_steps(settings):
            tallies = []
            for batch, offset in offsets.items():
                if (
                    not isinstance(step, OnlineUpdate)
                    or batch == step.iteration % fits.n_batches.item()
                ):
                    spill_file.seek(offset)
                    documents = Documents.from_arrays(*pickle.load(spill_file))
                    tallies.append(step.tally(partial(step.view, fits), documents))
                    if len(tallies) == _MAX_BUFFERED_TALLIES:
                        tallies = [Tally.total(tallies)]
            if tallies:
                fits = step.update(fits, Tally.total(tallies))
    return fits


def _fit_colocated_groups(
    settings: LdaSettings, key: str, batches
) -> Iterator[pa.RecordBatch]:
    entries = (
        (group_id.as_py(), batch.as_py(), block)
        for rows in batches
        for group_id, batch, block in zip(*rows.columns)
    )
    for group_id, group in groupby(entries, itemgetter(0)):
        initial_fits = Fits(*deserialize(next(group)[2]))
        fits = _fit_from_blocks(settings, initial_fits, (entry[1:] for entry in group))
        yield pa.record_batch({key: [group_id], "fits": [packed(fits)]})


def _blocks(
    corpus: ShardedCorpus, settings: LdaSettings, initial_states: DataFrame
) -> DataFrame:
    return corpus.apply(
        initial_states.drop("fits"),
        partial(_encode_shard, settings.seed),
        "n_batches bigint, batch bigint, block binary",
    )


def _run_steps_colocated(
    corpus: ShardedCorpus,
    settings: LdaSettings,
    initial_states: DataFrame,
    n_groups: int,
) -> DataFrame:
    key = corpus.key
    # Assign each group its own task, scheduling the largest groups first.
    tasks = initial_states.selectExpr(
        key, f"row_number() OVER (ORDER BY n_shards DESC, {key}) - 1 AS task"
    )
    # Use batch -1 so that each model sorts before its blocks.
    models = initial_states.selectExpr(key, "-1L AS batch", "fits AS block")
    return (
        models.union(_blocks(corpus, settings, initial_states).select(models.columns))
        .join(F.broadcast(tasks), key)
        .repartitionById(n_groups, "task")
        .select(models.columns)
        .sortWithinPartitions(key, "batch")
        .mapInArrow(
            partial(_fit_colocated_groups, settings, key), f"{key} bigint, fits binary"
        )
    )


def _concat_blocks(batches) -> Iterator[pa.RecordBatch]:
    """Merge consecutive rows that differ only in `block`, which must be the last column."""
    rows = (
        batch.slice(index, 1) for batch in batches for index in range(batch.num_rows)
    )
    for block_key, block_rows in groupby(rows, lambda row: row.drop_columns("block")):
        parts = (
            Documents.from_arrays(*deserialize(row["block"][0])) for row in block_rows
        )
        yield block_key.append_column(
            "block", [packed(Documents.joined(parts).arrays())]
        )


def _run_steps_distributed(
    corpus: ShardedCorpus, settings: LdaSettings, initial_states: DataFrame
) -> DataFrame:
    n_bytes, n_shards, has_new, batch_counts = initial_states.select(
        F.sum(F.length("fits")),
        F.sum("n_shards"),
        F.bool_or("is_new"),
        F.collect_set("n_batches"),
    ).first()
    init_steps = build_init_steps(settings) if has_new else []
    steps = [IndexBatchTerms(), *init_steps, *build_training_steps(settings)]
    blocks = _blocks(corpus, settings, initial_states)

    # A mini-batch is a small fraction of each shard. Once all task slots are in use, coalesce
    # shards to reduce the number of parameter copies and partial aggregates.
    n_slots = initial_states.sparkSession.sparkContext.defaultParallelism
    factor = math.ceil(min(n_shards / n_slots, 1 / settings.batch_fraction))
    stored = replace(
        corpus, documents=materialize(with_shuffle_cleanup(blocks)), n_tasks=n_shards
    )
    stored, states = stored.with_fewer_shards(
        initial_states.select(corpus.key, "n_shards", "fits"), factor
    )
    if n_bytes <= MODEL_BYTES:
        partitioned = stored.dealt_to_tasks(stored.documents).select(blocks.columns)
        if factor > 1:
            sorted_blocks = partitioned.sortWithinPartitions(
                corpus.key, "shard", "batch"
            )
            partitioned = sorted_blocks.mapInArrow(_concat_blocks, blocks.schema)
        run_steps = (
            _steps_by_broadcast
            if corpus.load <= DRIVER_TERMS
            else _run_steps_with_cache
        )
    else:
        partitioned = stored.documents.repartition(stored.n_tasks, corpus.key, "shard")
        run_steps = _run_steps_with_join
    cached = partitioned.select(blocks.columns).persist()
    try:
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        cached.count()
        return run_steps(
            steps, math.lcm(*batch_counts), replace(stored, documents=cached), states
        )
    finally:
        cached.unpersist()


def run_training_steps(
    corpus: ShardedCorpus, settings: LdaSettings, initial_states: DataFrame
) -> DataFrame:
    """Run all training steps and return each group's serialized `fits`.

    `initial_states` must be materialized and contain each group's `n_shards`, `vocabulary`,
    `n_batches`, initial `fits` and `is_new` flag.
    """
    is_small, is_large = (f"n_shards {op} {corpus.most_gathered}" for op in ("<=", ">"))
    n_colocated = corpus.most_gathered and initial_states.where(is_small).count()
    if not n_colocated:
        return _run_steps_distributed(corpus, settings, initial_states)
    states = _run_steps_colocated(
        corpus.where(is_small), settings, initial_states.where(is_small), n_colocated
    )
    if corpus.most_shards <= corpus.most_gathered:
        return states
    distributed_states = _run_steps_distributed(
        corpus.where(is_large), settings, initial_states.where(is_large)
    )
    return states.union(distributed_states.select(states.columns))
