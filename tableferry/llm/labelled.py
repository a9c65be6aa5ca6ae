"""Draw a bounded sample of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.execution import checkpoint_with_metrics
from tableferry.llm.texts import text_or_empty

MAX_TRAINING_ROWS = 20_000

_SAMPLING_HASH_RANGE = 2**62


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for a deterministic sample of at most ``max_rows`` documents.

    ``labels`` must have ``doc_id`` and ``label`` columns; labels other than 0 or 1 are ignored. Rows are
    deduplicated by id, keeping the highest label and the lexicographically greatest text. Ids are sampled
    first, so only the sampled texts are shuffled.
    """
    eligible_df, metrics = checkpoint_with_metrics(
        labels.select("doc_id", F.col("label").cast("double"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id"),
        count=F.count("*"),
    )
    sample_hash = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(_SAMPLING_HASH_RANGE))
    # Keep the lowest hashes. Prefiltering keeps the final sort small regardless of the number of labels.
    fraction = min(1.0, (2 * max_rows + 100) / max(metrics["count"], 1))
    sampled_df = (
        eligible_df.filter(sample_hash <= int(fraction * _SAMPLING_HASH_RANGE))
        .orderBy(sample_hash, "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
