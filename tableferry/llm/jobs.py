"""Predefined jobs over a table directory: ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.decontamination import find_contamination
from tableferry.llm.lm_scoring import fit_language_model
from tableferry.llm.main_text import extract_main_text
from tableferry.llm.mixing import Mix, cycled_weights, plan_mix
from tableferry.llm.nearest_neighbours import build_index
from tableferry.llm.quality_rules import evaluate_quality
from tableferry.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from tableferry.llm.secret_scan import SHAPE_KINDS, scan_secrets
from tableferry.llm.simhash import find_near_duplicate_groups
from tableferry.llm.staging import saved
from tableferry.llm.token_alignment import align_tokenizers
from tableferry.llm.token_store import write_token_store
from tableferry.llm.toxicity import fit_toxicity
from tableferry.llm.whitening import QuantizationGrid, fit_whitening, identity_error
from tableferry.sources.tables import read_table
from tableferry.storage import create_scratch_folder

MIN_TOXIC_SCORE = 0.5
MIN_QUALITY_SCORE = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
ALIGNED_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
QUERY_EVERY = 20
NEIGHBOURS = 20
WHITENING_GRID = QuantizationGrid(scale=1024, offset=100_000)
WHITENED_COMPONENTS = 8


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pattern-matched secrets per document, and list their spans along with those of high-entropy strings."""

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(labels, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SHAPE_KINDS
        ],
        F.sha2(format_spans(filter_spans(*SHAPE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one fifth of the labels for evaluation."""
    docs = _read_documents(spark, data_dir)
    return _scores_to_predictions(
        fit_toxicity(docs, _read_training_labels(spark, data_dir, "toxic")).score(docs),
        MIN_TOXIC_SCORE,
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out one fifth of the labels for evaluation."""
    return _scores_to_predictions(
        fit_quality_model(spark, data_dir).score(_read_documents(spark, data_dir)),
        MIN_QUALITY_SCORE,
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    extracted = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark overlap and summarize the matching items."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each document's offset, length and checksum."""
    return write_and_summarize_tokens(_read_documents(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics per document and flag outliers within each language and source."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_quality(_read_documents(spark, data_dir)).select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix the same size as the corpus."""
    report = plan_source_mix(_read_documents(spark, data_dir)).report()
    return report.select("doc_id", "size", "source_size", "target", "taken", "copies")


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six sevenths of the corpus."""
    held_out = _in_fold(2, 7)
    model = fit_language_model(_read_documents(spark, data_dir), held_out)
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score_corpus().select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the top 20 neighbours by inner product for every 20th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers and report the corpus frequency of its alignment links."""
    tokenizer_paths = [
        _resolve_tokenizer_path(name, tokenizer_dir) for name in ALIGNED_FILES
    ]
    alignment = align_tokenizers(_read_documents(spark, data_dir), *tokenizer_paths)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    groups = alignment.groups().withColumn("groups_sha256", digest).drop("groups")
    support = alignment.support().select(
        "row", "n_best", F.col("count_sum").try_cast("bigint")
    )
    metric_cols = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return groups.join(support, "row").select(
        F.col("doc_id").cast("bigint"), *metric_cols, "groups_sha256"
    )


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's top eight whitened components, and how far their covariance is from the identity."""
    vectors = read_table(spark, data_dir, "embeddings")
    model = fit_whitening(vectors, WHITENED_COMPONENTS, WHITENING_GRID)
    whitened = saved(model.apply(vectors), "whitened")
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint"),
        "whitened",
        F.lit(model.explained).cast("array<double>")[F.col("place")].alias("explained"),
        F.lit(identity_error(whitened, len(model.variances))).alias("identity_error"),
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Fit the quality classifier on the labelled training documents in ``data_dir``."""
    return fit_rule_ensemble(
        _read_documents(spark, data_dir),
        _read_training_labels(spark, data_dir, "quality"),
    )


def plan_source_mix(docs: DataFrame) -> Mix:
    """Plan a mix the same size as ``docs``, with at most three epochs per source."""
    return plan_mix(
        docs, cycled_weights(SOURCE_WEIGHTS), budget_share=1.0, max_epochs=3
    )


def write_and_summarize_tokens(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store to shared scratch storage and read back each document's offset, length and checksum."""
    tokenizer_path = _resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    store = write_token_store(
        docs,
        create_scratch_folder(docs.sparkSession, "tokens").path,
        tokenizer_path,
        END_ID,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _resolve_tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    # TOKENIZER_DIR is a local path, regardless of the cluster's default file system.
    return f"{tokenizer_dir or 'file:' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership using a checksum of ``doc_id``, so assignments stay stable as the corpus grows."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~_in_fold(0, 5))
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _scores_to_predictions(scores: DataFrame, min_score: float) -> DataFrame:
    predicted = (F.col("score") >= min_score).cast("int")
    return scores.select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
