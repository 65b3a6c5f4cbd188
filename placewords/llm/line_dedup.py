"""Deduplicate lines across documents, such as menus, footers and notices.

Lines are shuffled as 128-bit hashes. They are range-partitioned and sorted by hash, document and
position, so a task reads the occurrence to keep first and can stream through the duplicates.
Partitioning on all three columns avoids skew by spreading a very common line over many tasks. The
result is a run-length encoded bitmap per document; use `apply_bitmaps` when the text is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewords.llm.words import as_bytes, iter_chunks, select_texts
from placewords.storage import materialize, with_shuffle_cleanup

_LINE_POSITION_SCHEMA = "doc_id bigint, text_hash bigint, position int"
_TEXT_HASH = "xxhash64(ifnull(string(text), '')) AS text_hash"


@dataclass(frozen=True)
class LineDedupSettings:
    """Settings for cross-document line deduplication.

    A line of at least `min_chars` characters that occurs in at least `min_documents` documents is
    kept in only one of them. `keep_in` selects the one with the smallest or the largest `doc_id`.
    Lines are compared after trimming ASCII whitespace and lowercasing A-Z.
    """

    min_chars: int = 20
    min_documents: int = 3
    keep_in: Literal["smallest", "largest"] = "largest"

    def __post_init__(self):
        if self.min_documents < 1 or self.keep_in not in ("smallest", "largest"):
            raise ValueError(
                "min_documents must be positive, and keep_in smallest or largest"
            )


def _hash_lines(min_chars: int, batches) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        lines = pc.split_pattern(pc.ascii_lower(chunk["text"]), "\n")
        keys = pc.ascii_trim_whitespace(lines.flatten())
        eligible_idx = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        row_idx = pc.list_parent_indices(lines).to_numpy()[eligible_idx]
        digests = map(xxhash.xxh3_128_digest, as_bytes(keys.take(eligible_idx)))
        yield pa.record_batch(
            {
                "line_hash": pa.array(digests, pa.binary()),
                "doc_id": chunk["doc_id"].take(row_idx),
                "text_hash": chunk["text_hash"].take(row_idx),
                "position": (eligible_idx - lines.offsets.to_numpy()[row_idx]).astype(
                    np.int32
                ),
            }
        )


def _collect_partition_boundary_lines(
    lines: DataFrame, settings: LineDedupSettings
) -> dict[bytes, tuple]:
    """Collect the canonical `doc_id` and document count of each line that may span partitions.

    Only a partition's first and last lines can do so, so at most two are collected per partition.
    """
    boundary_hashes = (
        lines.withColumn("part", F.spark_partition_id())
        .groupBy("part")
        .agg(F.array(F.min("line_hash"), F.max("line_hash")).alias("ends"))
        .selectExpr("explode(ends) AS line_hash")
    )
    select_canonical = F.max if settings.keep_in == "largest" else F.min
    line_stats = (
        lines.join(F.broadcast(boundary_hashes), "line_hash", "left_semi")
        .groupBy("line_hash")
        .agg(select_canonical("doc_id"), F.count_distinct("doc_id"))
    )
    return {
        bytes(line_hash): (doc_id, count)
        for line_hash, doc_id, count in line_stats.collect()
    }


def _find_duplicate_lines(
    min_documents: int, borders: Broadcast, batches
) -> Iterator[pa.RecordBatch]:
    """Yield the lines to drop from one sorted partition. Some may be emitted twice."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        hashes = rows["line_hash"]
        doc_ids = rows["doc_id"].to_numpy()
        is_new_line = np.append(True, pc.not_equal(hashes[1:], hashes[:-1]))
        is_new_doc = is_new_line | np.append(True, doc_ids[1:] != doc_ids[:-1])
        starts = np.flatnonzero(is_new_line)
        line_idx = np.cumsum(is_new_line) - 1
        canonical_ids = doc_ids[starts]
        n_documents = np.add.reduceat(is_new_doc, starts)
        for boundary_idx in (0, -1):
            if line_stats := borders.value.get(hashes[starts[boundary_idx]].as_py()):
                canonical_ids[boundary_idx], n_documents[boundary_idx] = line_stats
        drop_mask = (n_documents[line_idx] >= min_documents) & (
            doc_ids != canonical_ids[line_idx]
        )
        yield rows.filter(drop_mask).drop_columns("line_hash")
        # The last line may continue in the next batch. Carry over its first `min_documents`
        # documents, which are enough to decide which occurrences to drop.
        carryover_mask = np.cumsum(is_new_doc[starts[-1] :]) <= min_documents
        carryover = [rows.slice(starts[-1]).filter(carryover_mask)]


def build_keep_bitmaps(
    documents: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Return `doc_id, text_hash, n_lines, n_dropped, keep_runs` for each distinct ID and text.

    `keep_runs` holds alternating run lengths of lines to keep and drop, starting with lines to
    keep: `[0, 1, 4]` drops the first of five. Lines are split on line feeds, and null or empty text
    counts as one empty line. The document that keeps a line keeps all its occurrences of that line.

    Rows that share an ID count as one document. Rows with a null ID are excluded from
    deduplication and keep all their lines.
    """
    texts = select_texts(documents, F.expr(_TEXT_HASH))
    document_order = (
        F.desc("doc_id") if settings.keep_in == "largest" else F.asc("doc_id")
    )
    sort_keys = ["line_hash", document_order, "position"]
    hashed = texts.where("doc_id IS NOT NULL").mapInArrow(
        partial(_hash_lines, settings.min_chars),
        f"line_hash binary, {_LINE_POSITION_SCHEMA}",
    )
    sorted_lines = (
        hashed.distinct()
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    lines = materialize(with_shuffle_cleanup(sorted_lines))
    boundary_stats = documents.sparkSession.sparkContext.broadcast(
        _collect_partition_boundary_lines(lines, settings)
    )
    duplicate_lines = lines.mapInArrow(
        partial(_find_duplicate_lines, settings.min_documents, boundary_stats),
        _LINE_POSITION_SCHEMA,
    )
    line_counts = texts.selectExpr(
        "doc_id", "text_hash", r"size(split(text, '\n')) AS n_lines"
    )
    next_positions_sql = "transform(dropped, position -> position + 1)"
    run_boundaries_sql = f"sort_array(array_except(dropped, {next_positions_sql}) || array_except({next_positions_sql}, dropped))"
    return (
        line_counts.unionByName(duplicate_lines, allowMissingColumns=True)
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max("n_lines").alias("n_lines"),
            F.collect_set("position").alias("dropped"),
        )
        .selectExpr("*", f"{run_boundaries_sql} AS flips")
        .selectExpr(
            "doc_id",
            "text_hash",
            "bigint(n_lines) AS n_lines",
            "bigint(size(dropped)) AS n_dropped",
            "zip_with(flips || array(n_lines), array(0) || flips, (b, a) -> b - a) AS keep_runs",
        )
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return `document, n_lines, n_dropped` per row, with only kept lines in the `document` struct.

    Bitmaps are joined on ID and text hash, so each applies only to the exact text it was built
    from. Unmatched rows keep their text and have null counts.
    """
    rows = documents.selectExpr("struct(*) AS document", _TEXT_HASH).alias("rows")
    join_cond = F.expr(
        "document.doc_id <=> bitmaps.doc_id AND rows.text_hash = bitmaps.text_hash"
    )
    mask_sql = (
        "flatten(transform(keep_runs, (length, i) -> array_repeat(i % 2 = 0, length)))"
    )
    lines_sql = rf"zip_with(split(document.text, '\n'), {mask_sql}, (line, keep) -> if(keep, line, NULL))"
    text = F.expr(rf"if(n_dropped > 0, array_join({lines_sql}, '\n'), document.text)")
    return rows.join(bitmaps.alias("bitmaps"), join_cond, "left").select(
        F.col("document").withField("text", text).alias("document"),
        "n_lines",
        "n_dropped",
    )


def drop_repeated_lines(
    documents: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Deduplicate lines across documents and drop documents that become blank as a result."""
    cleaned = apply_bitmaps(documents, build_keep_bitmaps(documents, settings))
    keep_predicate = r"n_dropped = 0 OR kept.text RLIKE r'[^\x20\x09-\x0D]'"
    # Unlike a filter, which Spark would push below the projection, this rebuilds each text once.
    return cleaned.selectExpr(
        f"inline(filter(array(document), kept -> {keep_predicate}))"
    )
