"""Mix data sources to target weights, with exact word budgets.

Each document gets a random sort key by hashing it with the seed. Each source is range-partitioned
and sorted by that key, and the partition totals convert per-partition running sums into prefix sums
over the whole source. A budget consists of full epochs plus a partial epoch, which ends where the
prefix sum reaches the remainder. Only ids and sizes are shuffled; texts just look up their source's
cutoff.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewords.llm.staging import checkpoint_stage
from placewords.operators.joins import lookup_join
from placewords.operators.ranking import running_sum
from placewords.session import get_parallelism

_SPACE = r"[\x20\x09-\x0D]"
_NOT_SPACE = r"[^\x20\x09-\x0D]"
# Null-safe join key, since equi-joins drop nulls. It sorts in source order with nulls last.
_SOURCE_KEY = "ifnull('0' || string(source), '1') AS source_key"


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return `source, weight`, assigning weights round-robin in code point order, nulls last."""
    sources = documents.selectExpr("source", _SOURCE_KEY).distinct()
    partitioned = sources.repartitionByRange("source_key").withColumn(
        "part", F.spark_partition_id()
    )
    ranked = running_sum(
        checkpoint_stage(partitioned), [], "part", "source_key", {"place": "1"}
    )
    weights = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    weight_index = ((F.col("place") - 1) % len(weight_cycle)).cast("int")
    return ranked.select("source", F.get(weights, weight_index).alias("weight"))


def _solve_words_per_weight(sources: DataFrame, total_words: float) -> float:
    """Find the scale at which the targets `min(weight * scale, capacity)` sum to `total_words`."""
    scale, prev_n_capped = 0.0, None
    while True:
        capped = f"weight * {scale!r}D >= capacity"
        n_capped, capped_words, uncapped_weight = sources.selectExpr(
            f"count_if({capped})",
            f"sum(if({capped}, capacity, 0))",
            f"sum(if({capped}, 0, weight))",
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return scale
        scale = max(scale, (total_words - capped_words) / uncapped_weight)
        prev_n_capped = n_capped


class SourceMix:
    """A mix of `documents`, which must have a `source` column, by a `source, weight` table.

    `share` times the total word count is divided among the sources by weight. Each target is capped
    at `max_epochs` times the source size, and the excess is redistributed to the other sources by
    weight. A source's budget is its target rounded to whole words.

    Words are split on ASCII whitespace, and texts with no words are never sampled. Null is treated
    as a regular source. A source without a positive weight gets no budget, and one with several
    weights uses the maximum. Ids may be null. Duplicate rows are counted separately and tie in the
    random order, so if the cutoff falls on them they each contribute an equal part, rounded down.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: DataFrame,
        share: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
    ):
        if share < 0 or max_epochs < 1:
            raise ValueError(
                "share must not be negative, and max_epochs must be positive"
            )
        self._documents, self._seed = documents, seed
        self._sizes = checkpoint_stage(
            self._measured("bigint(doc_id) AS doc_id", "source")
        )
        weight_expr = (
            "if(weight > 0 AND weight < double('inf'), double(weight), 0D) AS weight"
        )
        weights_by_source = weights.selectExpr(_SOURCE_KEY, weight_expr).groupBy(
            "source_key"
        )
        sources = checkpoint_stage(
            self._sizes.groupBy("source_key")
            .agg(F.sum("size").alias("source_size"))
            .join(
                weights_by_source.agg(F.max("weight").alias("weight")),
                "source_key",
                "left",
            )
            .fillna({"weight": 0.0})
            .selectExpr("*", f"source_size * {max_epochs} AS capacity")
        )
        self._n_sources, total_words = sources.selectExpr(
            "count(*)", "sum(source_size)"
        ).first()
        words_per_weight = _solve_words_per_weight(sources, share * (total_words or 0))
        budgets = sources.selectExpr(
            "source_key",
            "source_size",
            f"least(weight * {words_per_weight!r}D, double(capacity)) AS target",
            "bigint(rint(target)) div greatest(source_size, 1) AS whole_epochs",
            "bigint(rint(target)) % greatest(source_size, 1) AS rest",
        )
        self._budgets = checkpoint_stage(
            budgets.join(self._cuts(budgets), "source_key", "left")
        )

    def _measured(self, *columns: str) -> DataFrame:
        text_expr = "ifnull(string(text), '')"
        return self._documents.selectExpr(
            *columns,
            _SOURCE_KEY,
            f"bigint(regexp_count({text_expr}, r'{_NOT_SPACE}+')) AS size",
            f"shiftrightunsigned(xxhash64({self._seed}L, bigint(doc_id), {text_expr}), 1) AS draw",
        )

    def _by_source(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return lookup_join(df, lookup_df, self._n_sources, ["source_key"], ["draw"])

    def _cuts(self, budgets: DataFrame) -> DataFrame:
        """Find the document where each source's partial epoch ends, and its sampled word count."""
        range_width = (2**63 - 1) // get_parallelism(budgets.sparkSession)
        partitioned = (
            self._sizes.groupBy("source_key", "draw", "size")
            .count()
            .selectExpr("*", f"draw div {range_width} AS part")
        )
        prefix_sums = running_sum(
            partitioned, ["source_key"], "part", "draw, size", {"upto": "size * count"}
        )
        return (
            self._by_source(prefix_sums, budgets.select("source_key", "rest"))
            .selectExpr("*", "rest - (upto - size * count) AS room")
            .where("room >= 0 AND rest < upto")
            .selectExpr(
                "source_key",
                "struct(draw, size) AS cut",
                "room div count AS words_at_cut",
            )
        )

    def _with_taken(self, doc_sizes: DataFrame) -> DataFrame:
        last_epoch_words = """CASE WHEN struct(draw, size) < cut THEN size
                             WHEN struct(draw, size) = cut THEN words_at_cut ELSE 0 END"""
        with_budgets = self._by_source(doc_sizes, self._budgets)
        return with_budgets.selectExpr(
            "*", f"whole_epochs * size + {last_epoch_words} AS taken"
        )

    def allocation(self) -> DataFrame:
        """Return `doc_id, size, source_size, target, taken, source` per row, measured in words."""
        allocated = self._with_taken(self._sizes)
        return allocated.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset, with one row per sampled document and zero-based `epoch`.

        The document at a source's cutoff is truncated after its last sampled word. Any existing
        `epoch` column is overwritten.
        """
        allocated = self._with_taken(self._measured("struct(*) AS document"))
        epochs = "if(taken > 0, sequence(0, int((taken - 1) div size)), NULL)"
        remaining_words = "taken - epoch * size"
        prefix_pattern = (
            f"r'^(?:{_SPACE}*+{_NOT_SPACE}++){{' || ({remaining_words}) || '}}+'"
        )
        truncated_text = f"regexp_extract(document.text, {prefix_pattern}, 0)"
        text = f"if({remaining_words} < size, {truncated_text}, document.text)"
        sampled_doc = (
            F.col("document")
            .withField("text", F.expr(text))
            .withField("epoch", F.col("epoch"))
        )
        exploded = allocated.selectExpr(
            "document", "size", "taken", f"explode({epochs}) AS epoch"
        )
        return exploded.select(sampled_doc.alias("taken")).select("taken.*")
