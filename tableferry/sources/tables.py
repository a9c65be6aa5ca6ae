"""Read tables from a directory where each is a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.execution import parallel_map
from tableferry.storage import Location

_SUFFIX = ".parquet"


def list_tables(spark: SparkSession, data_dir: str) -> list[str]:
    return [
        name.removesuffix(_SUFFIX)
        for name in Location(spark, data_dir).children()
        if name.endswith(_SUFFIX)
    ]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}{_SUFFIX}")


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Return the named tables in the given order. File listing runs in parallel."""
    return dict(
        zip(
            names,
            parallel_map(spark, lambda name: read_table(spark, data_dir, name), names),
            strict=True,
        )
    )
