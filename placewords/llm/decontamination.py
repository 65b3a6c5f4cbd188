"""Detect benchmark items in a corpus, either verbatim or with different numbers, names and units.

Both sides are converted to templates, and their windows are joined by hash. Windows with the same
offset between a document and an item form an alignment, which counts only if its slots are
consistent. Each name in the item must map to a single name in the document, so "Ann" may become
"Bob" throughout but not both "Bob" and "Eve". Numbers and units can be equal by chance, so it is
enough that most of them map consistently. Verbatim windows always count.

A bounded-size Bloom filter drops nearly all non-matching corpus windows before the join. A very
large benchmark raises its false positive rate, which costs time but does not affect results.

A phrase may appear in many items and many documents. Documents with the same windows at the same
relative positions are therefore deduplicated into one window set (`quotation`), which is aligned
with the items only once.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewords.llm.bloom import build_bloom_filter, might_hold
from placewords.llm.staging import checkpoint_stage
from placewords.llm.templates import Templates, tokenize
from placewords.llm.words import CHUNK_BYTES, iter_chunks, select_texts
from placewords.operators.joins import fits_broadcast, lookup_join, salted_join

# Position offset for a document's second tokenization, so the two never share an alignment.
_SECOND_PASS_OFFSET = 2**40

_WINDOW_SCHEMA = "template bigint, position bigint, slots array<bigint>"


@dataclass(frozen=True)
class DecontaminationSettings:
    """Thresholds for benchmark leak detection.

    An item has leaked if matching windows cover at least `leak_tokens` of its tokens, or at least
    the fraction `leak_share` of them.

    A window spans `window_tokens` tokens, or the whole item if it is shorter. Placeholders alone
    carry no signal, so a window with fewer than `min_words` plain words must either match verbatim,
    or still match when extended to that many plain words or to the whole item.

    An alignment's consistency is its number of distinct item values divided by its number of
    distinct substitutions. It must exceed `min_consistency` overall, and equal 1 for names.
    """

    window_tokens: int = 8
    min_words: int = 4
    leak_tokens: int = 13
    leak_share: float = 0.5
    min_consistency: float = 0.5


def _extract_item_windows(
    settings: DecontaminationSettings, batches
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, CHUNK_BYTES // settings.window_tokens):
        for tokens in tokenize(chunk["text"]):
            templates = Templates(tokens, settings.window_tokens, settings.min_words)
            for row_indices, columns in templates.item_windows():
                item_columns = {
                    "item_id": chunk["item_id"].take(row_indices),
                    "size": templates.lengths[row_indices],
                }
                yield pa.record_batch(item_columns | columns)


def _extract_document_windows(
    settings: DecontaminationSettings,
    bloom: Broadcast,
    whole_lengths: Sequence[int],
    widest: int,
    batches,
) -> Iterator[pa.RecordBatch]:
    might_match = partial(might_hold, bloom.value)
    for chunk in iter_chunks(batches):
        for position_offset, tokens in zip(
            (0, _SECOND_PASS_OFFSET), tokenize(chunk["text"])
        ):
            templates = Templates(tokens, settings.window_tokens, settings.min_words)
            for row_indices, columns in templates.document_windows(
                whole_lengths, widest, might_match
            ):
                if len(row_indices):
                    columns["position"] += position_offset
                    yield pa.record_batch(
                        {"doc_id": chunk["doc_id"].take(row_indices)} | columns
                    )


def _deduplicate_window_sets(windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each `doc_id` with a 128-bit window set digest (`quotation`), and each set's windows."""
    # Wrap the id in a struct to make the join key null-safe.
    windows = checkpoint_stage(
        windows.withColumn("holder", F.struct("doc_id")).drop("doc_id")
    )
    doc_stats = checkpoint_stage(
        windows.groupBy("holder").agg(
            F.min("position").alias("start"), F.count("*").alias("count")
        )
    )
    join_windows = partial(
        salted_join,
        windows,
        on=["holder"],
        spread_by=["template", "position"],
        key_counts=doc_stats,
    )
    digest_parts = (
        f"sum(cast(xxhash64({seed}, position - start, template, slots) AS decimal(19)))"
        for seed in (0, 1)
    )
    digest = F.expr(f"struct({', '.join(digest_parts)}) AS quotation")
    doc_digests = checkpoint_stage(
        join_windows(doc_stats).groupBy("holder").agg(digest)
    )
    representatives = doc_digests.groupBy("quotation").agg(
        F.min("holder").alias("holder")
    )
    return doc_digests.select("holder.doc_id", "quotation"), checkpoint_stage(
        join_windows(representatives)
    )


def _match_windows(
    documents: DataFrame, benchmark: DataFrame, settings: DecontaminationSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each document's digest, and the distinct window sets joined to matching item windows."""
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "ifnull(string(text), '') AS text"
    )
    item_windows = checkpoint_stage(
        items.distinct()
        .mapInArrow(
            partial(_extract_item_windows, settings),
            f"item_id bigint, size bigint, {_WINDOW_SCHEMA}, whole boolean",
        )
        .withColumnsRenamed({"position": "item_position", "slots": "item_slots"})
    )
    n_item_windows, whole_lengths, max_width = item_windows.selectExpr(
        "count(*)",
        "collect_set(size) FILTER (WHERE whole)",
        "ifnull(max(size(item_slots)), 0)",
    ).first()
    bloom_blocks = build_bloom_filter(
        item_windows, "template", n_blocks=4 * n_item_windows
    )
    bloom = documents.sparkSession.sparkContext.broadcast(bloom_blocks)
    extract_windows = partial(
        _extract_document_windows, settings, bloom, whole_lengths, max_width
    )
    doc_windows = checkpoint_stage(
        select_texts(documents).mapInArrow(
            extract_windows, f"doc_id bigint, {_WINDOW_SCHEMA}"
        )
    )
    templates = item_windows.select("template").distinct()
    doc_digests, deduplicated_windows = _deduplicate_window_sets(
        lookup_join(
            doc_windows, templates, n_item_windows, ["template"], ["doc_id", "position"]
        )
    )
    return doc_digests, lookup_join(
        deduplicated_windows,
        item_windows,
        n_item_windows,
        ["template"],
        ["quotation", "position"],
    )


def _detect_leaked_items(
    matches: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """Return the items leaked by each window set, counting only consistent or verbatim windows."""
    substitutions = "filter(arrays_zip(item_slots, slots), pair -> pair.slots != 0)"
    positions = "sequence(item_position, item_position + size(slots) - 1)"
    is_consistent = f"""size(array_distinct(names.item_slots)) = size(names)
        AND size(array_distinct(fillings.item_slots)) > {settings.min_consistency}D * size(fillings)
    """
    alignments = (
        matches.groupBy(
            "quotation", "item_id", "size", F.expr("position - item_position AS shift")
        )
        .agg(
            F.expr(
                f"array_distinct(flatten(collect_set({substitutions}))) AS fillings"
            ),
            F.expr(f"flatten(collect_set({positions})) AS matched"),
            F.expr(
                f"flatten(collect_set({positions}) FILTER (WHERE slots = item_slots)) AS copied"
            ),
        )
        .selectExpr("*", "filter(fillings, pair -> pair.slots & 1 = 1) AS names")
        .withColumn("consistent", F.expr(is_consistent))
    )
    covered_tokens = alignments.selectExpr(
        "quotation",
        "item_id",
        "size",
        "stack(2, if(consistent, matched, copied), false, copied, true) AS (tokens, is_copy)",
    ).withColumn("token", F.explode(F.array_distinct("tokens")))
    return (
        covered_tokens.groupBy("quotation", "item_id", "size")
        .agg(
            F.expr("bigint(size(collect_set(token))) AS matched_tokens"),
            F.expr("size(collect_set(token) FILTER (WHERE is_copy)) AS copied_tokens"),
        )
        .withColumn("reparameterised", F.expr("copied_tokens < matched_tokens"))
        .withColumn("coverage", F.expr("matched_tokens / size"))
        .where(
            f"matched_tokens >= {settings.leak_tokens} OR coverage >= {settings.leak_share}D"
        )
        # An item has two sizes if its tokenizations differ. Keep the best match.
        .groupBy("quotation", "item_id")
        .agg(
            F.expr(
                "max(struct(coverage, NOT reparameterised AS is_copy, matched_tokens)) best"
            )
        )
        .selectExpr(
            "quotation",
            "item_id",
            "best.matched_tokens",
            "best.coverage",
            "NOT best.is_copy AS reparameterised",
        )
    )


def _expand_to_documents(
    doc_digests: DataFrame, results_by_digest: DataFrame
) -> DataFrame:
    return salted_join(doc_digests, results_by_digest, ["quotation"], ["doc_id"]).drop(
        "quotation"
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return `doc_id, item_id, matched_tokens, coverage, reparameterised` for each leak.

    `benchmark` has `item_id` and `text`. `coverage` is the fraction of the item's tokens that
    match, and `reparameterised` is true if any of them match only with substituted values. A value
    may span several words on either side. Time and space are linear in the item's length.

    A verbatim copy always matches, however short the item. Items with no plain words match only
    verbatim. An item that is shorter than a window and has fewer than `min_words` plain words
    matches with different names only if its plain words outnumber its capitalised ones.

    Null and empty texts match nothing. Rows with the same `doc_id` are treated as one document, as
    are all rows with a null `doc_id`. Benchmark items are deduplicated.
    """
    doc_digests, matches = _match_windows(documents, benchmark, settings)
    return _expand_to_documents(doc_digests, _detect_leaked_items(matches, settings))


def find_contaminated_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return `doc_id, n_items, item_id, coverage, reparameterised` for each document with a leak.

    This summarizes `find_leaks` without materializing its document-item pairs. `item_id` is the
    item with the highest `coverage`, with ties going to the smallest id.
    """
    doc_digests, matches = _match_windows(documents, benchmark, settings)
    leaks_by_digest = _detect_leaked_items(matches, settings).groupBy("quotation")
    summaries = leaks_by_digest.agg(
        F.count("*").alias("n_items"),
        F.expr("min_by(item_id, struct(-coverage, item_id)) AS item_id"),
        F.max("coverage").alias("coverage"),
        F.bool_or("reparameterised").alias("reparameterised"),
    )
    return _expand_to_documents(doc_digests, summaries)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, preserving all columns."""
    contaminated_ids = checkpoint_stage(
        find_contaminated_documents(documents, benchmark, settings).select("doc_id")
    )
    if fits_broadcast(contaminated_ids.count()):
        contaminated_ids = F.broadcast(contaminated_ids)
    return documents.join(
        contaminated_ids,
        documents["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )
