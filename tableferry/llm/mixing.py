"""Mix sources to target weights with a cap on epochs per source, using built-in Spark functions.

Planning uses only document ids and sizes and produces one row per source. The plan is applied with a
lookup join, so the document text does not need to be shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.execution import checkpoint, checkpoint_with_metrics
from tableferry.functions.columns import quoted, unique_column_name
from tableferry.llm.staging import saved
from tableferry.llm.texts import WORD_PATTERN, text_or_empty
from tableferry.operators.joins import Lookup
from tableferry.operators.ordering import with_position, with_running_total

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Return a weighting that looks up sources by name, using ``default`` for unlisted and null sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = F.create_map(
            *[
                F.lit(item)
                for name, weight in weights.items()
                for item in (name, float(weight))
            ]
        )
        return sources.withColumn(
            "weight", F.coalesce(F.try_element_at(weight_map, "source"), F.lit(default))
        )

    return add_weights


def cycled_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_position(sources, [F.col("source").asc_nulls_last()], "place")
        index = ((F.col("place") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[index]
        ).drop("place")

    return add_weights


@dataclass(frozen=True)
class Mix:
    """A per-source sampling plan.

    Each document gets ``epochs`` copies, plus one more if its sampling hash is at most ``last_draw``.
    """

    sized: DataFrame
    sources: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return one row per planned document.

        The columns are ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.
        """
        joined = Lookup.of(self.sources).join_to(
            self.sized, ["source"], "left", null_safe=True
        )
        copies = _count_copies(F.col("quota"), F.col("draw"))
        with_copies = joined.select(
            "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
        )
        return with_copies.withColumn("taken", F.col("copies") * F.col("size"))

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` unchanged, each repeated its planned number of times."""
        quota_col = unique_column_name(docs, "quota")
        copy_col = unique_column_name(docs, "copy")
        quotas = Lookup.of(
            self.sources.select("source", F.col("quota").alias(quota_col))
        )
        repeats = F.explode(
            F.array_repeat(
                F.lit(True), _count_copies(F.col(quota_col), _sampling_hash(self.seed))
            )
        )
        joined = quotas.join_to(docs, ["source"], "inner", null_safe=True)
        return joined.withColumn(copy_col, repeats).select(*map(quoted, docs.columns))


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mix:
    """Allocate ``budget_share`` of the total word count across the sources of ``docs`` with :func:`water_fill`.

    Every document is included once per full epoch of its source. For the remaining partial epoch,
    documents are ordered by a hash seeded with ``seed`` and the prefix closest to the target is selected,
    so the target is missed by at most half a document.

    Null text has size 0, and a null source is treated as its own source. Rows with the same id and text
    have the same hash and are sampled together. Sources with no words are excluded. Documents are never
    truncated, however long, and empty input produces an empty mix.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    doc_sizes = saved(
        docs.select(
            "doc_id",
            "source",
            word_count.alias("size"),
            _sampling_hash(seed).alias("draw"),
        ),
        "document-sizes",
    )
    sources = checkpoint(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast(
        "int"
    )
    targets = Lookup.of(
        water_fill(weighting(sources), budget_share, max_epochs).withColumn(
            "epochs", epochs
        )
    )

    sizes_by_hash = doc_sizes.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    running_totals = with_running_total(
        sizes_by_hash, ["source", "draw"], "size", "words_so_far"
    )
    # The running total spans all sources, so each remainder is measured from its source's start offset.
    remainders = with_running_total(
        targets.rows, ["source"], "source_size", "source_end"
    ).selectExpr(
        "source",
        "source_end - source_size AS source_start",
        "target - epochs * source_size AS remainder",
    )
    hash_cutoffs = (
        Lookup.of(remainders)
        .join_to(running_totals, ["source"], "inner", null_safe=True)
        .filter("words_so_far - source_start - size / 2 < remainder")
        .groupBy("source")
        .agg(F.max("draw").alias("last_draw"))
    )
    plan = Lookup.of(hash_cutoffs).join_to(
        targets.rows, ["source"], "left", null_safe=True
    )
    quota = F.struct("epochs", "last_draw").alias("quota")
    return Mix(
        doc_sizes, plan.select("source", "source_size", "weight", "target", quota), seed
    )


def water_fill(sources: DataFrame, budget_share: float, max_epochs: int) -> DataFrame:
    """Add a ``target`` column, computed from ``source_size`` and ``weight`` by water-filling.

    Targets start proportional to the weights. Each is capped at ``max_epochs`` times its source's size,
    and the excess is redistributed by weight until no target exceeds its cap. If every source is capped,
    the budget is not reached. Sources with a null or non-positive weight get a target of 0.
    """
    weight = F.greatest("weight", F.lit(0.0))
    cap = max_epochs * F.col("source_size")
    sources, totals = checkpoint_with_metrics(
        sources, words=F.sum("source_size"), weight=F.sum(weight)
    )
    budget = budget_share * (totals["words"] or 0)
    # An uncapped source gets ``remaining_budget * weight / remaining_weight``. Each pass caps at least one more.
    remaining_budget = budget
    remaining_weight = totals["weight"] or 1.0
    prev_num_capped = 0
    while True:
        is_capped = weight * remaining_budget > cap * remaining_weight
        num_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target",
                F.least(
                    cap.cast("double"), weight * remaining_budget / remaining_weight
                ),
            )
        remaining_budget = budget - capped_words
        remaining_weight = uncapped_weight
        prev_num_capped = num_capped


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint"), text_or_empty())


def _count_copies(quota: Column, sampling_hash: Column) -> Column:
    return quota["epochs"] + F.when(sampling_hash <= quota["last_draw"], 1).otherwise(0)
