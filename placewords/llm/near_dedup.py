"""Near-duplicate detection with MinHash LSH.

1. Deduplicate documents with identical shingle sets, keeping one representative of each.
2. Assign the representatives to LSH buckets. Pair each member with its bucket's most central
   member, the pivot, so a bucket of n documents yields n - 1 candidate pairs.
3. Verify candidates with similar enough signatures against their full shingle sets.
4. Two members of a bucket may be similar without being connected through the pivot. `bucket_links`
   finds those links exactly.
5. Compute the duplicate groups as the connected components of all links.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewords.llm.bucket_links import LARGE_GROUP_SIZE, find_cross_cluster_links
from placewords.llm.components import connected_components
from placewords.llm.minhash import Banding
from placewords.llm.staging import checkpoint_stage
from placewords.llm.words import (
    Words,
    as_lists,
    iter_chunks,
    list_sums,
    lengths_to_offsets,
    rows_as_lists,
    select_texts,
)
from placewords.operators.joins import lookup_join, salted_join

_SKETCH_SCHEMA = (
    "doc_id bigint, n_shingles bigint, set_id binary, signature array<smallint>, "
    "buckets array<bigint>"
)
_SET_SCHEMA = "doc_id bigint, set_id binary, shingles array<bigint>"
_PAIR_SCHEMA = "doc_id bigint, pivot_id bigint, centrality bigint, linked boolean"


@dataclass(frozen=True)
class NearDedupSettings:
    """Settings for linking documents whose shingle sets reach `percent` Jaccard similarity.

    The default banding has a false negative probability of 3e-6 at exactly 80 percent similarity,
    and 7e-9 at 85 percent.
    """

    shingle_words: int = 5
    percent: int = 80
    banding: Banding = Banding(bands=32, rows=5)

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    @property
    def least_agreement(self) -> int:
        """Minimum MinHash matches for a pair: five standard deviations below the threshold."""
        n, p = self.banding.n_hashes, self.percent / 100
        return math.floor(n * p - 5 * math.sqrt(n * p * (1 - p)))


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each text's sorted distinct shingle hashes, their offsets, and 128-bit set ids."""
    shingles, offsets = Words.split(pc.ascii_lower(texts)).shingles(shingle_words)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[offsets < len(shingles)]] = True
    shingles, offsets = shingles[is_first], lengths_to_offsets(
        list_sums(is_first, offsets)
    )
    ids = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    return shingles, offsets, pa.array(ids, pa.binary())


def _compute_sketches(settings: NearDedupSettings, batches) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        shingles, offsets, set_ids = _build_shingle_sets(
            chunk["text"], settings.shingle_words
        )
        signatures = settings.banding.signatures(shingles, offsets)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": np.diff(offsets),
                "set_id": set_ids,
                # The low 16 bits are enough to tell whether two MinHash values match.
                "signature": rows_as_lists(signatures.astype(np.int16)),
                "buckets": rows_as_lists(settings.banding.band_keys(signatures)),
            }
        )


def _emit_shingle_sets(
    settings: NearDedupSettings, batches
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        shingles, offsets, set_ids = _build_shingle_sets(
            chunk["text"], settings.shingle_words
        )
        shingle_sets = as_lists(shingles.view(np.int64), offsets)
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "set_id": set_ids, "shingles": shingle_sets}
        )


def _verify_pairs(percent: int, batches) -> Iterator[pa.RecordBatch]:
    def is_similar(left: pa.Array, right: pa.Array) -> bool:
        n_common = len(
            np.intersect1d(left.to_numpy(), right.to_numpy(), assume_unique=True)
        )
        return 100 * n_common >= percent * (len(left) + len(right) - n_common)

    for batch in batches:
        pairs = zip(batch["shingles"], batch["pivot_shingles"])
        linked = pa.array(
            [is_similar(left.values, right.values) for left, right in pairs], pa.bool_()
        )
        yield batch.select(["doc_id", "pivot_id", "centrality"]).append_column(
            "linked", linked
        )


def _generate_pivot_pairs(representatives: DataFrame) -> DataFrame:
    """Return `doc_id, pivot_id` candidates with the pivot's `centrality` and signature `agreement`.

    Centrality is the total size of a document's buckets. It is highest for the text that the rest
    of a group was derived from, which is also the text that most of them are linked to.
    """
    doc_buckets = representatives.selectExpr("doc_id", "explode(buckets) AS bucket")
    bucket_sizes = checkpoint_stage(
        doc_buckets.groupBy("bucket").count().where("count > 1")
    )
    colliding_docs = checkpoint_stage(
        salted_join(
            doc_buckets, bucket_sizes, ["bucket"], ["doc_id"], key_counts=bucket_sizes
        )
        .groupBy("doc_id")
        .agg(
            F.sum("count").alias("centrality"), F.collect_set("bucket").alias("buckets")
        )
        .join(representatives.select("doc_id", "signature"), "doc_id")
    )
    members = colliding_docs.selectExpr(
        "doc_id", "signature", "centrality", "explode(buckets) AS bucket"
    )
    pivot_expr = (
        "max_by(struct(doc_id, signature, centrality), struct(centrality, ~doc_id))"
    )
    pivots = checkpoint_stage(
        members.groupBy("bucket").agg(F.expr(pivot_expr).alias("centre"))
    )
    minhash_matches = (
        "zip_with(first(signature), first(centre.signature), (a, b) -> a = b)"
    )
    return (
        salted_join(
            members.drop("centrality"),
            pivots,
            ["bucket"],
            ["doc_id"],
            key_counts=bucket_sizes,
        )
        .where("doc_id != centre.doc_id")
        .groupBy(
            "doc_id",
            F.col("centre.doc_id").alias("pivot_id"),
            F.col("centre.centrality").alias("centrality"),
            # Keep different texts that share a doc_id in separate groups.
            F.hash("signature", "centre.signature").alias("texts"),
        )
        .agg(F.expr(f"size(array_remove({minhash_matches}, false)) AS agreement"))
        .drop("texts")
    )


def _verify_and_cluster_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Flag whether each pair is `linked`, and add the document's cluster id as `family`.

    The id is its most central linked pivot, or its own id if none. Cluster members are connected.
    """
    passes_prefilter = F.col("agreement") >= settings.least_agreement
    pivot_sets = shingle_sets.selectExpr(
        "doc_id AS pivot_id", "shingles AS pivot_shingles"
    )
    compared = salted_join(
        pairs.where(passes_prefilter).join(shingle_sets.drop("set_id"), "doc_id"),
        pivot_sets,
        ["pivot_id"],
        ["doc_id"],
        key_counts=pairs.groupBy("pivot_id").count(),
        min_rows=LARGE_GROUP_SIZE,
    ).mapInArrow(partial(_verify_pairs, settings.percent), _PAIR_SCHEMA)
    rejected = pairs.where(~passes_prefilter).selectExpr(
        "doc_id", "pivot_id", "centrality", "false"
    )
    best_link = (
        "max(if(linked, struct(centrality, pivot_id), NULL)) OVER (PARTITION BY doc_id)"
    )
    return compared.union(rejected).selectExpr(
        "doc_id",
        "pivot_id",
        "linked",
        f"ifnull(({best_link}).pivot_id, doc_id) AS family",
    )


def _find_similarity_links(
    texts: DataFrame, representatives: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return id pairs that connect all near-duplicate documents with different shingle sets."""
    pairs = checkpoint_stage(_generate_pivot_pairs(representatives))
    candidate_ids = checkpoint_stage(
        pairs.selectExpr("explode(array(doc_id, pivot_id)) AS doc_id").distinct()
    )
    shingle_sets = checkpoint_stage(
        lookup_join(texts, candidate_ids, candidate_ids.count(), ["doc_id"], ["text"])
        .distinct()
        .mapInArrow(partial(_emit_shingle_sets, settings), _SET_SCHEMA)
    )
    members = checkpoint_stage(_verify_and_cluster_pairs(pairs, shingle_sets, settings))
    pivot_links = members.where("linked").select("doc_id", "pivot_id")
    return pivot_links.union(
        find_cross_cluster_links(members, shingle_sets, settings.percent)
    )


def find_near_duplicate_groups(
    documents: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id, kept` for every row of `documents`.

    Words are split on ASCII whitespace, A-Z is lowercased, and shingles are compared by 64-bit
    hash. `component_id` is the smallest id in the connected component, and that document is `kept`.

    A text shorter than the shingle size is a single shingle. Null texts and texts with no words are
    never linked. Rows with a null id are never linked either; they are kept, with a null component.
    Rows that share an id each get an output row but count as one document, with the links of all
    their texts.
    """
    texts = select_texts(documents)
    sketches = checkpoint_stage(
        texts.mapInArrow(partial(_compute_sketches, settings), _SKETCH_SCHEMA)
    )
    valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = checkpoint_stage(
        valid_sketches.groupBy("set_id").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("count"),
            F.first("signature").alias("signature"),
            F.first("buckets").alias("buckets"),
        )
    )
    duplicate_sets = representatives.where("count > 1").selectExpr(
        "set_id", "doc_id AS original_id", "count"
    )
    exact_links = salted_join(
        valid_sketches,
        duplicate_sets,
        ["set_id"],
        ["doc_id"],
        key_counts=duplicate_sets,
        min_rows=LARGE_GROUP_SIZE,
    ).select("doc_id", "original_id")
    components = connected_components(
        exact_links.union(_find_similarity_links(texts, representatives, settings))
    )
    return (
        sketches.join(components, F.col("doc_id") == F.col("node"), "left")
        .selectExpr("doc_id", "n_shingles", "ifnull(component, doc_id) AS component_id")
        .selectExpr("*", "doc_id <=> component_id AS kept")
    )


def drop_near_duplicates(
    documents: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep one document per duplicate group and all rows with a null id, preserving all columns.

    Among rows that share an id, keep the one whose text sorts last in code point order.
    """
    duplicate_ids = (
        find_near_duplicate_groups(documents, settings)
        .where("NOT kept")
        .select("doc_id")
    )
    keyed_docs = documents.selectExpr("doc_id", "struct(*) AS document").where(
        "doc_id IS NOT NULL"
    )
    row_number = "row_number() OVER (PARTITION BY doc_id ORDER BY document.text DESC)"
    ranked = keyed_docs.join(duplicate_ids, "doc_id", "left_anti").selectExpr(
        "document", f"{row_number} AS place"
    )
    return (
        ranked.where("place = 1")
        .select("document.*")
        .union(documents.where("doc_id IS NULL"))
    )
