"""Frequent itemset mining over the terms of each group's documents, with exact counts.

As in Apriori, each pass extends only the frequent itemsets by one term. MLlib's FP-growth has no
maximum itemset size, so a single frequently duplicated 30-word document would produce a billion
itemsets. Documents are never exploded into term pairs either: each shard builds a document bitmap
per term and counts a candidate with a single bitwise AND.
"""

from functools import reduce
from itertools import combinations
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewords.operators.shards import SHARD_TERMS, ShardedCorpus
from placewords.storage import materialize


def build_term_bitmaps(documents: pa.Table, terms: pa.Array) -> dict[str, int]:
    """Map each term to an integer bitmap with bit `d` set if document `d` contains the term."""
    term_ids = (
        pc.index_in(pc.list_flatten(documents["terms"]), terms).fill_null(-1).to_numpy()
    )
    doc_indices = pc.list_parent_indices(documents["terms"]).to_numpy()
    bits = np.zeros((len(terms), documents.num_rows // 8 + 1), np.uint8)
    term_ids, doc_indices = term_ids[term_ids >= 0], doc_indices[term_ids >= 0]
    np.bitwise_or.at(
        bits, (term_ids, doc_indices // 8), (1 << doc_indices % 8).astype(np.uint8)
    )
    bitmaps = (int.from_bytes(row.tobytes(), "little") for row in bits)
    return dict(zip(terms.to_pylist(), bitmaps))


def _count_candidate_itemsets(documents: pa.Table, families: pa.Table) -> dict | None:
    """Count the candidates formed by extending each prefix (`stem`) with two of its `endings`."""
    term_arrays = [
        families[name].combine_chunks().flatten() for name in ("stem", "endings")
    ]
    bitmaps = build_term_bitmaps(documents, pa.concat_arrays(term_arrays).unique())
    itemsets, counts = [], []
    for prefix, suffixes in zip(
        families["stem"].to_pylist(), families["endings"].to_pylist()
    ):
        prefix_bitmap = reduce(and_, (bitmaps[term] for term in prefix), -1)
        matches = [
            (term, bitmap)
            for term in suffixes
            if (bitmap := bitmaps[term] & prefix_bitmap)
        ]
        for (first, first_bitmap), (second, second_bitmap) in combinations(matches, 2):
            if count := (first_bitmap & second_bitmap).bit_count():
                itemsets.append([*prefix, first, second])
                counts.append(count)
    return {"terms": itemsets, "n_docs": counts}


def find_frequent_itemsets(
    tokenized: DataFrame,
    key: str,
    max_size: int,
    min_docs: int,
    min_support: float,
    shard_terms: int = SHARD_TERMS,
) -> DataFrame:
    """Return the key, sorted `terms`, `n_docs` and `support` of each group's frequent itemsets.

    An itemset is frequent if it occurs in at least `min_docs` documents and at least a
    `min_support` fraction of the group. `min_support` also bounds the number of candidates,
    regardless of the number of documents.
    """
    if not 0 < min_support <= 1:
        raise ValueError(
            f"min_support must be above 0 and at most 1, not {min_support}"
        )
    baskets = tokenized.withColumn("terms", F.array_distinct("terms"))
    corpus = ShardedCorpus.of(baskets, key, shard_terms)

    def filter_frequent(counts: DataFrame) -> DataFrame:
        return (
            counts.where(f"n_docs >= {min_docs}")
            .join(corpus.groups, key)
            .where(f"n_docs >= {min_support}BD * group_docs")
            .selectExpr(key, "terms", "n_docs", "n_docs / group_docs AS support")
        )

    level = filter_frequent(
        corpus.documents.select(key, F.explode("terms").alias("term"))
        .groupBy(key, "term")
        .agg(F.array("term").alias("terms"), F.count("*").alias("n_docs"))
    )
    previous_levels = []
    for prefix_size in range(max_size - 1):
        previous_levels.append(materialize(level))
        prefix_groups = (
            previous_levels[-1]
            .groupBy(key, F.slice("terms", 1, prefix_size).alias("stem"))
            .agg(F.expr(f"sort_array(collect_list(terms[{prefix_size}])) AS endings"))
            .where("size(endings) > 1")
        )
        level = filter_frequent(
            corpus.apply(
                prefix_groups,
                _count_candidate_itemsets,
                "terms array<string>, n_docs bigint",
            )
            .groupBy(key, "terms")
            .agg(F.sum("n_docs").alias("n_docs"))
        )
    return reduce(DataFrame.unionByName, previous_levels, level)
