"""Synthetic documents and embeddings, including edge cases that tend to break operators."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import table

_SYLLABLES = "ba ko mi ten sur lo pa nix ver do ga wen".split()
_FUNCTION_WORDS = "the of and to a in is that".split()

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """score label statistics fingerprint key document_key place size quota copy draw found findings spans
n_words kept start tokens part offset count token row held_out quartiles minimum __piece __key_0 a b ids pair groups
shard block cell node rank whitened deviation""".split() + [
    "a.b"
]


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of synthetic words interspersed with function words and line breaks."""
    rng, parts = random.Random(seed), []
    for _ in range(words):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        parts += [rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else synthetic_word]
        parts += rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])
    return "".join(parts).strip()


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "one"),
    (904, "Two  WORDS"),
    (
        905,
        "Ärger İstanbul ΟΔΟΣ 日本語 😀😀 no\u00a0break e\u0301 \u0301x nul\x00here \x1cfield it's <|endoftext|>",
    ),
    (906, "same row twice, same row twice"),
    (906, "same row twice, same row twice"),
    (906, "but another text under that id"),
    (None, "a document without an id"),
    (None, None),
    (-7, "again " * 300),
    (2**63 - 1, prose(1, 200_000)),
]

EDGE_CASE_VECTORS = [
    (900, None),
    (901, []),
    (902, [0.0, -0.0, 0.0]),
    (903, [1.0, None, 1.0]),
    (904, [1.0, math.nan, 1.0]),
    (905, [-math.inf, 1.0, 1.0]),
    (906, [1.0, 2.0, 3.0]),
    (906, [1.0, 2.0, 3.0]),
    (906, [-4.0, 2.0, 3.0]),
    (907, [2.5]),
    (None, [9.0, 9.0, 9.0]),
    (-20, [0.125, -0.5, 1.0, 3.0]),
    (2**63 - 1, [1.0, 2.0, 3.0]),
]


def create_embeddings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (id, vector) rows, with extra columns to expose name collisions."""
    vectors = table(spark, "vec_id bigint, embedding array<float>", *rows)
    return vectors.select(
        "*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS]
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (id, text[, lang[, source]]) rows, with extra columns to expose name collisions."""
    padded = [(*row, None, None)[:4] for row in rows]
    docs = table(
        spark, "doc_id bigint, text string, lang string, source string", *padded
    )
    return docs.select(
        "*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS]
    )


def read_stored_rows(data_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        data_dir / f"{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def tokenize_on_whitespace(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return (text or "").encode().lower().split()
