"""Helpers for passing data between operator steps: staging tables, broadcast models and row keys."""

from __future__ import annotations

import math
import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.texts import text_or_empty
from tableferry.storage import create_scratch_folder


def saved(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` as a new Parquet table in the shared scratch folder and read it back."""
    path = create_scratch_folder(df.sparkSession, label).path
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size along with its code, so executors do not need the package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def is_most_frequent(counts_df: DataFrame, limit: int) -> Column:
    """Return a predicate that selects at most ``limit`` rows with the highest ``count``."""
    # Find the frequency threshold from a coarse histogram to avoid collecting the less frequent rows.
    count_bin = F.floor(8 * F.log2("count"))
    min_bin, cumulative_rows = math.inf, 0
    for bin_index, bin_size in sorted(
        counts_df.groupBy(count_bin).agg(F.count("*")).collect(), reverse=True
    ):
        if (cumulative_rows := cumulative_rows + bin_size) <= limit:
            min_bin = bin_index
    return count_bin >= min_bin


def document_key() -> Column:
    """Return a non-null key that is equal only for rows with the same ``doc_id`` and ``text``."""
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.hex(F.xxhash64(text_or_empty()))
    )


class _PickleByValue:
    """Wrapper that is serialized with cloudpickle and unpickles as the wrapped value.

    Spark would otherwise pickle the class of a broadcast value by reference.
    """

    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
