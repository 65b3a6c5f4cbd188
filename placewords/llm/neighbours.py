"""Approximate nearest neighbours by an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of each unit vector are quantised separately, and the pair of centroids is the
vector's cell. A query walks the cells by summed distance and reranks their entries by exact cosine.

The cells grow in number with the table. A directory of bounded length counts the entries of its
slots, which are runs of consecutive cells. Entries lie in slot order and are cut into shards of
equal size, so a crowded cell spans several. Each query travels only to the shards of its cells'
slots, and is scored there only against its own cells. Nothing is broadcast but the centroids and
the directory.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewords.llm.staging import checkpoint_stage
from placewords.llm.words import (
    as_lists,
    lengths_to_offsets,
    concat_ranges,
    sequence_hashes,
)
from placewords.operators.ranking import top_k
from placewords.session import get_parallelism
from placewords.storage import materialize_with_count

_ENTRY_SCHEMA = "vec_id bigint, embedding array<double>, cell bigint"
_PROBE_SCHEMA = (
    "vec_id bigint, embedding array<double>, shard bigint, cells array<bigint>"
)
_KMEANS_TOLERANCE = 1e-3
_ROWS_PER_BATCH = 2048
# The size of a block of distances, or of the cells that a block of queries visits.
_VALUES_PER_BATCH = 1 << 19
# Shards are hashed to tasks, so it takes a few per task to even them out.
_SHARDS_PER_TASK = 4
# A query that found too few neighbours tries again with this many times the cells.
_EXPANSION_FACTOR = 8


@dataclass(frozen=True)
class IndexSettings:
    """How an index is fitted.

    The centroids come from a random sample of at most `sample_rows` vectors. Each half gets enough
    of them for about `entries_per_cell` entries per cell; the default sample has enough vectors for
    that up to three billion entries. `tuning_queries` vectors of the sample are compared with all
    entries, to find how many cells a query must visit for `target_recall`.

    The other sizes never change a result. A task holds one shard at a time. Shards start at
    `shard_entries` vectors and grow with the table up to `shard_bytes`, so that a query is copied
    to few of them. The directory has at most `directory_slots` counts.
    """

    target_recall: float = 0.98
    sample_rows: int = 20_000
    tuning_queries: int = 1000
    entries_per_cell: float = 8
    shard_entries: int = 4096
    shard_bytes: int = 32 << 20
    directory_slots: int = 1 << 20
    seed: int = 0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    finite = "forall(embedding, part -> ifnull(abs(part) < double('inf'), false))"
    return vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS embedding"
    ).where(f"vec_id IS NOT NULL AND {finite} AND exists(embedding, part -> part != 0)")


def _scale_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all vectors, and their offsets.

    Each is scaled by a power of two, which changes no cosine and keeps squares from overflowing.
    """
    values = pc.list_flatten(vectors).to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    offsets = lengths_to_offsets(lengths)
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    return np.ldexp(values, -np.repeat(exponents, lengths)), offsets


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The first `width` numbers of each scaled vector as a row, and the norms of the whole ones."""
    values, offsets = _scale_vectors(vectors)
    lengths = np.minimum(np.diff(offsets), width)
    rows = np.zeros((len(lengths), width))
    rows[np.arange(width) < lengths[:, None]] = values[
        concat_ranges(offsets[:-1], lengths)
    ]
    return rows, np.sqrt(np.add.reduceat(values * values, offsets[:-1]))


def _get_vector_tails(
    vectors: pa.Array | pa.ChunkedArray, width: int
) -> dict[int, np.ndarray]:
    """By row, what `_matrix` leaves out of the few vectors that are longer than `width`."""
    values, offsets = _scale_vectors(vectors)
    longer = np.flatnonzero(np.diff(offsets) > width)
    return {row: values[offsets[row] + width : offsets[row + 1]] for row in longer}


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    rows, norms = _to_matrix(vectors, width)
    return rows / norms[:, None]


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    lengths = (points * points).sum(axis=-1, keepdims=True)
    return lengths - 2 * points @ centroids.T + (centroids * centroids).sum(axis=1)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    parts = np.array_split(
        points, len(points) * len(centroids) // _VALUES_PER_BATCH + 1
    )
    return np.concatenate(
        [_squared_distances(part, centroids).argmin(axis=1) for part in parts]
    )


def _kmeans(points: np.ndarray, count: int) -> np.ndarray:
    """Lloyd's algorithm, started from the first of the points, which come in random order."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centroids = np.unique(points[:count], axis=0)
    error = math.inf
    while True:
        nearest = _nearest_centroids(points, centroids)
        previous = error
        error = np.square(points - centroids[nearest]).sum()
        if error >= previous * (1 - _KMEANS_TOLERANCE):
            return centroids
        sizes = np.bincount(nearest)
        sums = np.column_stack([np.bincount(nearest, column) for column in points.T])
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[int]:
    """The cells `i * len(second) + j` in rising order of `first[i] + second[j]`.

    This is the multi-sequence algorithm: a heap holds the frontier of the pairs not yet visited.
    """
    rows = np.argsort(first)
    columns = np.argsort(second)
    down = first[rows].tolist()
    across = second[columns].tolist()
    row_starts = (rows * len(second)).tolist()
    columns = columns.tolist()
    frontier = [(down[0] + across[0], 0, 0)]
    while frontier:
        _, i, j = heapq.heappop(frontier)
        yield row_starts[i] + columns[j]
        if j + 1 < len(across):
            heapq.heappush(frontier, (down[i] + across[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(down):
            heapq.heappush(frontier, (down[i + 1] + across[0], i + 1, 0))


def steps_to_reach(
    first: np.ndarray, second: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    """After how many steps `cells_by_distance` has surely given each cell, without walking."""
    rows, columns = np.divmod(cells, len(second))
    # The margin outweighs the rounding of the subtraction below, as distances are at most 4.
    reach = first[rows] + second[columns] + 1e-12
    return np.sort(second).searchsorted(reach[:, None] - first, "right").sum(axis=1)


@dataclass(frozen=True)
class _Quantiser:
    """The centroids of the first and of the second half of the unit vectors."""

    first: np.ndarray
    second: np.ndarray

    @property
    def width(self) -> int:
        return 2 * self.first.shape[1]

    def distances(self, direction: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        front, back = np.split(direction, 2)
        return _squared_distances(front, self.first), _squared_distances(
            back, self.second
        )

    def cells(self, directions: np.ndarray) -> np.ndarray:
        front, back = np.hsplit(directions, 2)
        return _nearest_centroids(front, self.first) * len(
            self.second
        ) + _nearest_centroids(back, self.second)


def _assign_cells(quantiser: _Quantiser, batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        directions = _to_unit_vectors(batch["embedding"], quantiser.width)
        yield batch.append_column("cell", pa.array(quantiser.cells(directions)))


def _assign_shards(
    offsets: Broadcast, slot_cells: int, shard_entries: int, batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = batch["cell"].to_numpy() // slot_cells
        start = offsets.value[slots]
        end = offsets.value[slots + 1]
        draws = sequence_hashes([batch["vec_id"].to_numpy()]).view(np.int64)
        shards = (start + draws % (end - start)) // shard_entries
        yield batch.append_column("shard", pa.array(shards))


def _route_to_shards(
    queries: pa.RecordBatch,
    walks: np.ndarray,
    offsets: np.ndarray,
    slot_cells: int,
    size: int,
) -> pa.RecordBatch:
    """A block of queries and their cells, as a row for each query and shard of `size` entries."""
    walks = np.sort(walks)
    start = offsets[walks // slot_cells]
    end = offsets[walks // slot_cells + 1]
    filled = start < end
    first = start[filled] // size
    spanned = (end[filled] - 1) // size - first + 1
    n_shards = offsets[-1] // size + 1
    keys = np.repeat(filled.nonzero()[0], spanned) * n_shards + concat_ranges(
        first, spanned
    )
    cells = np.repeat(walks[filled], spanned)[np.argsort(keys, stable=True)]
    visits, counts = np.unique(keys, return_counts=True)
    return (
        queries.take(visits // n_shards)
        .append_column("shard", pa.array(visits % n_shards))
        .append_column("cells", as_lists(cells, lengths_to_offsets(counts)))
    )


def _plan_probes(
    quantiser: _Quantiser,
    probes: int,
    offsets: Broadcast,
    slot_cells: int,
    size: int,
    batches,
) -> Iterator[pa.RecordBatch]:
    """Walk each query's nearest cells, and address them to their shards block by block."""
    for batch in batches:
        for block in pa.table(batch).to_batches(max(1, _VALUES_PER_BATCH // probes)):
            walks = [
                np.fromiter(
                    islice(cells_by_distance(*quantiser.distances(one)), probes),
                    np.int64,
                )
                for one in _to_unit_vectors(block["embedding"], quantiser.width)
            ]
            if visits := _route_to_shards(
                block, np.array(walks), offsets.value, slot_cells, size
            ):
                yield visits


def _split_by_shard(batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Slices of sorted batches, keyed `2 * shard` for entries and one more for visits."""
    for batch in batches:
        keys = 2 * batch["shard"].to_numpy() + np.asarray(batch["cell"].is_null())
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(keys, prepend=-1)), len(batch)]
        ):
            yield keys[start], batch.slice(start, end - start)


def _search_shard(
    entries: pa.Table, width: int, k: int, visits
) -> Iterator[pa.RecordBatch]:
    ids = entries["vec_id"].to_numpy()
    cell_of = entries["cell"].to_numpy()
    vectors, norms = _to_matrix(entries["embedding"], width)
    tails = _get_vector_tails(entries["embedding"], width)
    for batch in visits:
        found, query_tails = [], _get_vector_tails(batch["embedding"], width)
        queries = zip(
            batch["vec_id"].to_numpy(), *_to_matrix(batch["embedding"], width)
        )
        for place, ((query_id, query, norm), wanted) in enumerate(
            zip(queries, batch["cells"])
        ):
            cells = wanted.values.to_numpy()
            starts = cell_of.searchsorted(cells)
            rows = concat_ranges(starts, cell_of.searchsorted(cells, "right") - starts)
            rows = rows[ids[rows] != query_id]
            # Unlike a matrix product, this sums every row alike, so that equal vectors tie.
            products = np.einsum("ij,j->i", vectors[rows], query)
            if (rest := query_tails.get(place)) is not None:
                for row, tail in tails.items():
                    products[rows == row] += tail[: len(rest)] @ rest[: len(tail)]
            scores = products / (norms[rows] * norm)
            if len(rows) > k:
                contending = scores >= np.partition(scores, -k)[-k]
                rows = rows[contending]
                scores = scores[contending]
            best = np.lexsort((ids[rows], -scores))[:k]
            found.append((np.full(len(best), query_id), ids[rows[best]], scores[best]))
        columns = [np.concatenate(column) for column in zip(*found)]
        yield pa.record_batch(columns, names=["query_id", "vec_id", "score"])


def _rerank(width: int, k: int, batches) -> Iterator[pa.RecordBatch]:
    """Hold one shard's entries at a time, and stream the visits that follow past them."""
    held_key, entries = None, None
    for key, run in groupby(_split_by_shard(batches), lambda keyed: keyed[0]):
        rows = (batch for _, batch in run)
        if key % 2 == 0:
            held_key = key
            entries = pa.Table.from_batches(rows)
        elif key - 1 == held_key:
            yield from _search_shard(entries, width, k, rows)


def _find_partition_top_k(
    asked: Broadcast, k: int, batches
) -> Iterator[pa.RecordBatch]:
    """For each of a few queries, the score and cell of its `k` best among a task's entries."""
    ids, directions = asked.value
    scores = np.full((len(ids), k), -math.inf)
    cells = np.zeros((len(ids), k), np.int64)
    for batch in batches:
        for part in pa.table(batch).to_batches(_ROWS_PER_BATCH):
            cosines = (
                directions @ _to_unit_vectors(part["embedding"], directions.shape[1]).T
            )
            cosines[ids[:, None] == part["vec_id"].to_numpy()] = -math.inf
            scores = np.hstack([scores, cosines])
            cells = np.hstack(
                [cells, np.broadcast_to(part["cell"].to_numpy(), cosines.shape)]
            )
            best = np.argpartition(scores, -k)[:, -k:]
            scores = np.take_along_axis(scores, best, 1)
            cells = np.take_along_axis(cells, best, 1)
    found = scores > -math.inf
    yield pa.record_batch(
        [found.nonzero()[0], scores[found], cells[found]], ["n", "score", "cell"]
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return (
        _filter_valid_vectors(vectors)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


class MultiIndex:
    """An index over every usable row of a table with the columns `vec_id` and `embedding`.

    Rows without an id, and vectors that are null, empty, zero or hold a null or non-finite number,
    take no part, neither as entries nor as queries. Of rows that share an id, the greatest vector
    counts. Shorter vectors are padded with zeros. Longer ones than the median are filed by their
    first numbers and scored by all. Other columns are ignored, and an empty index finds nothing.
    """

    def __init__(self, vectors: DataFrame, settings: IndexSettings = IndexSettings()):
        self.settings = settings
        usable = _filter_valid_vectors(vectors)
        median = "ifnull(percentile_approx(size(embedding), 0.5), 1)"
        n_rows, width = usable.selectExpr(
            "count(*)", f"{median} + {median} % 2"
        ).first()
        drawn = usable.orderBy(F.xxhash64(F.lit(settings.seed), "vec_id"), "embedding")
        sample = drawn.limit(settings.sample_rows).toArrow()
        self._sample_ids = sample["vec_id"].to_numpy()
        self._sample = _to_unit_vectors(sample["embedding"], width)

        count = math.ceil((n_rows / settings.entries_per_cell) ** 0.5)
        first, second = (_kmeans(half, count) for half in np.hsplit(self._sample, 2))
        self._quantiser = _Quantiser(first, second)
        self.n_cells = len(first) * len(second)
        self._entries = checkpoint_stage(
            _deduplicate_vectors(vectors).mapInArrow(
                partial(_assign_cells, self._quantiser), _ENTRY_SCHEMA
            )
        )
        self._slot_cells = -(-self.n_cells // settings.directory_slots)
        slots = self._entries.selectExpr(f"cell div {self._slot_cells} AS slot")
        filled = slots.groupBy("slot").count().toArrow()
        sizes = np.zeros(-(-self.n_cells // self._slot_cells), np.int64)
        sizes[filled["slot"].to_numpy()] = filled["count"].to_numpy()
        self._offsets = vectors.sparkSession.sparkContext.broadcast(
            lengths_to_offsets(sizes)
        )

        even_share = n_rows // (
            _SHARDS_PER_TASK * get_parallelism(vectors.sparkSession)
        )
        fitting = max(1, settings.shard_bytes // (8 * width))
        self.shard_entries = min(max(settings.shard_entries, even_share), fitting)

    def probes_for(self, k: int) -> int:
        """How many cells a query must visit to reach the target recall in the whole table.

        Neighbours lie closer in a larger table, so the share of cells falls as it grows.
        """
        if len(self._sample) <= k:
            return self.n_cells
        tuning = slice(self.settings.tuning_queries)
        context = self._entries.sparkSession.sparkContext
        queries = self._sample[tuning]
        scan = partial(
            _find_partition_top_k,
            context.broadcast((self._sample_ids[tuning], queries)),
            k,
        )
        candidates = self._entries.mapInArrow(
            scan, "n bigint, score double, cell bigint"
        )
        true = top_k(candidates, ["n"], "score DESC, cell", k).groupBy("n")
        visits_needed = [1]
        for place, cells in true.agg(F.collect_list("cell")).collect():
            distances = self._quantiser.distances(queries[place])
            visits_needed.extend(steps_to_reach(*distances, np.array(cells)))
        return int(
            np.quantile(visits_needed, self.settings.target_recall, method="higher")
        )

    def _best_in_cells(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Each query's `k` best among the entries of its `probes` nearest cells."""
        layout = self._offsets, self._slot_cells, self.shard_entries
        plan = partial(_plan_probes, self._quantiser, probes, *layout)
        n_tasks = get_parallelism(queries.sparkSession)
        # A walk costs far more than its query's bytes suggest. Partitioning by the bare id would be
        # dropped as redundant, and the queries would be merged into few tasks by their size.
        visits = queries.repartition(n_tasks, F.xxhash64("vec_id")).mapInArrow(
            plan, _PROBE_SCHEMA
        )
        found = (
            self._entries.mapInArrow(
                partial(_assign_shards, *layout), f"{_ENTRY_SCHEMA}, shard bigint"
            )
            .unionByName(visits, allowMissingColumns=True)
            .repartition(n_tasks, "shard")
            .sortWithinPartitions("shard", F.asc_nulls_last("cell"))
            .mapInArrow(
                partial(_rerank, self._quantiser.width, k),
                "query_id bigint, vec_id bigint, score double",
            )
        )
        ranked = top_k(found, ["query_id"], "score DESC, vec_id", k)
        return ranked.select("query_id", "rank", "vec_id", "score")

    def search(
        self, queries: DataFrame, k: int, probes: int | None = None
    ) -> DataFrame:
        """`query_id, rank, vec_id, score`: the `k` largest cosines found for each query.

        A query never finds its own id, and ties go to the smaller id. It visits `probes` cells, and
        more until it has seen `k` others. With `probes=n_cells` the search is exhaustive.
        """
        if k < 1:
            raise ValueError("k must be positive")
        probes, answers = probes or self.probes_for(k), []
        waiting, n_waiting = materialize_with_count(_deduplicate_vectors(queries))
        while True:
            best = self._best_in_cells(waiting, k, probes)
            best, n_served = materialize_with_count(best, f"int(rank = {k})")
            if n_served == n_waiting or probes >= self.n_cells:
                return reduce(DataFrame.union, answers, best)
            served = best.where(f"rank = {k}").select("query_id").hint("merge")
            answers.append(best.join(served, "query_id", "semi"))
            waiting = waiting.join(served.toDF("vec_id"), "vec_id", "anti")
            (waiting, n_waiting), probes = (
                materialize_with_count(waiting),
                probes * _EXPANSION_FACTOR,
            )

    def recall(self, queries: DataFrame, k: int) -> float:
        """The share of the true neighbours that `search` finds, or 1 if there are none."""
        found = self.search(queries, k).selectExpr("query_id", "vec_id", "1 AS hit")
        true = self.search(queries, k, self.n_cells).join(
            found, ["query_id", "vec_id"], "left"
        )
        return true.selectExpr("ifnull(avg(ifnull(hit, 0)), 1D)").first()[0]
