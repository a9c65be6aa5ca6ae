"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, source mixing and tokenization.

    spark-submit --conf spark.checkpoint.dir=SHARED_DIR corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the session, the previous stage's output, and the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns, regardless
of name, and every stage accepts an empty DataFrame. Documents are never truncated or split: a very long
one is processed by a single task, which needs tens of times the document's size in memory.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from tableferry.llm import jobs
from tableferry.llm.decontamination import decontaminate
from tableferry.llm.simhash import drop_near_duplicates
from tableferry.llm.staging import saved
from tableferry.session import get_session
from tableferry.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string."""
    return jobs.fit_quality_model(spark, sf_dir).keep(docs, jobs.MIN_QUALITY_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate near duplicates, repeated rows and documents with no words, keeping each group's lowest-id row."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose benchmark overlap reaches 5% of their words. Documents with no words are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights. Each document appears zero to three times with its original id."""
    return jobs.plan_source_mix(docs).apply(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token ids for every row, including duplicates, and return each row's location in the token files."""
    return jobs.write_and_summarize_tokens(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    data_dir, output_dir = sys.argv[1:]
    run(get_session("corpus pipeline"), data_dir).write.parquet(output_dir)
