"""Find near-duplicate links within MinHash buckets that do not go through the bucket's pivot.

Documents in the same cluster (`family`) are already connected, so only cross-cluster pairs matter.
A shingle count filter prunes most documents before any pairs are generated, including the many that
share only a passage. The rest are compared exactly in bounded-size tiles, which skip pairs within a
pivot's largest cluster and each emit at most one link per document.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewords.llm.staging import checkpoint_stage
from placewords.operators.joins import salted_join

# Approximate limits on shingles and documents per block. Each tile compares two blocks.
BLOCK_SHINGLES = 2**18
BLOCK_DOCUMENTS = 512
# Minimum size at which a group of duplicates or of a pivot's members may be salted across tasks.
LARGE_GROUP_SIZE = 512

_COLUMNS_PER_PRODUCT = 2048
_TILE_KEY = ("pivot_id", "low", "high")
_LINK_SCHEMA = "doc_id bigint, other_id bigint"


def _get_cross_cluster_sets(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Return shingle sets and shared `pivots` for documents sharing a pivot with another cluster."""
    cross_cluster_pivots = checkpoint_stage(
        members.groupBy("pivot_id")
        .agg(F.expr("min(family) < max(family) AS mixed"), F.count("*").alias("count"))
        .where("mixed")
    )
    return (
        salted_join(
            members,
            cross_cluster_pivots,
            ["pivot_id"],
            ["doc_id"],
            key_counts=cross_cluster_pivots,
        )
        .groupBy("doc_id")
        .agg(
            F.first("family").alias("family"), F.collect_set("pivot_id").alias("pivots")
        )
        .join(shingle_sets, "doc_id")
    )


def _filter_by_shared_shingles(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Keep the sets that share enough shingles with other clusters for a link to be possible.

    A match must contain at least `percent` percent of a set's shingles. It is no smaller than the
    smallest set containing any one of those shingles, which gives a lower bound on the union size.
    """
    occurrences = shingle_sets.selectExpr(
        "set_id",
        "family",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    shared_shingles = checkpoint_stage(
        occurrences.groupBy("shingle")
        .agg(
            F.expr("min(family) < max(family) AS mixed"),
            F.min("size").alias("smallest_holder"),
            F.count("*").alias("count"),
        )
        .where("mixed")
    )
    min_overlap = f"int((first(size) * {percent} + 99) div 100)"
    min_match_size = (
        f"get(sort_array(collect_list(smallest_holder)), {min_overlap} - 1)"
    )
    can_match = (
        f"count(*) * {100 + percent} >= (first(size) + {min_match_size}) * {percent}"
    )
    candidates = (
        salted_join(
            occurrences,
            shared_shingles,
            ["shingle"],
            ["set_id"],
            key_counts=shared_shingles,
        )
        .groupBy("set_id")
        .agg(F.expr(can_match).alias("possible"))
        .where("possible")
    )
    return shingle_sets.join(candidates, "set_id", "left_semi")


def _replicate_to_tiles(candidates: DataFrame) -> DataFrame:
    """Replicate each set to every tile (`pivot_id, low, high`) that includes its `block`.

    The largest cluster's blocks are numbered last and paired only with other clusters' blocks.
    """
    members = candidates.selectExpr(
        "doc_id", "family", "shingles", "explode(pivots) AS pivot_id"
    )
    block_fraction = (
        f"greatest(size(shingles) / {BLOCK_SHINGLES}, 1 / {BLOCK_DOCUMENTS})"
    )
    block_layout = checkpoint_stage(
        members.groupBy("pivot_id", "family")
        .agg(F.expr(f"sum({block_fraction}) AS fill"), F.count("*").alias("count"))
        .groupBy("pivot_id")
        .agg(
            F.expr("max_by(family, struct(fill, family)) AS main_family"),
            F.expr("ceil(max(fill)) AS main_blocks"),
            F.expr("ceil(sum(fill) - max(fill)) AS other_blocks"),
            F.sum("count").alias("count"),
        )
        .where("other_blocks > 0")
    )
    block = """if(family = main_family, other_blocks + pmod(xxhash64(doc_id), main_blocks),
                  pmod(xxhash64(doc_id), other_blocks))"""
    paired_blocks = (
        "sequence(0, other_blocks + if(family = main_family, 0, main_blocks) - 1)"
    )
    return (
        salted_join(
            members,
            block_layout,
            ["pivot_id"],
            ["doc_id"],
            key_counts=block_layout,
            min_rows=LARGE_GROUP_SIZE,
        )
        .selectExpr("*", f"{block} AS block", f"explode({paired_blocks}) AS partner")
        .selectExpr(
            "pivot_id",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            "block",
            "doc_id",
            "shingles",
        )
    )


def _intersection_sizes(
    shingle_sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles each set indexed by `left` shares with each other set in `right`."""
    rows = pc.list_parent_indices(shingle_sets).to_numpy()
    _, shingle_ids, counts = np.unique(
        shingle_sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    rows = rows[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]]
    n_columns = np.count_nonzero(counts > 1)
    sizes = np.zeros((len(left), len(right)))
    for start in range(0, n_columns, _COLUMNS_PER_PRODUCT):
        incidence = np.zeros(
            (len(shingle_sets), min(n_columns - start, _COLUMNS_PER_PRODUCT)),
            np.float32,
        )
        in_range = (columns >= start) & (columns < start + _COLUMNS_PER_PRODUCT)
        incidence[rows[in_range], columns[in_range] - start] = 1
        sizes += incidence[left] @ incidence[right].T
    return sizes


def _compare_tile(percent: int, tile: pa.Table) -> pa.Table:
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = pc.list_value_length(shingle_sets).to_numpy().astype(np.int64)
    left, right = (
        np.flatnonzero(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    overlap = _intersection_sizes(shingle_sets, left, right)
    rows, columns = np.nonzero(
        100 * overlap >= percent * (sizes[left, None] + sizes[right] - overlap)
    )
    src, dst = left[rows], right[columns]
    # Union-find: merge until each document points to the first row of its component in the tile.
    roots = np.arange(len(tile))
    while (roots[src] != roots[dst]).any():
        edge_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        roots = roots[roots]
    ids = tile["doc_id"].to_numpy()
    return pa.table({"doc_id": ids, "other_id": ids[roots]}).filter(ids != ids[roots])


def find_cross_cluster_links(
    members: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return `doc_id, other_id` edges connecting cross-cluster near-duplicates that share a pivot.

    `members` has `doc_id, pivot_id, family`, and `shingle_sets` has `doc_id, set_id, shingles`.
    """
    candidates = checkpoint_stage(
        _filter_by_shared_shingles(
            checkpoint_stage(_get_cross_cluster_sets(members, shingle_sets)), percent
        )
    )
    # Rows arrive partitioned by pivot. Repartition so one task does not get all of a pivot's tiles.
    tiles = _replicate_to_tiles(candidates).repartition(*_TILE_KEY).groupBy(*_TILE_KEY)
    return tiles.applyInArrow(lambda tile: _compare_tile(percent, tile), _LINK_SCHEMA)
