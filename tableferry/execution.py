"""DataFrame execution helpers: checkpointing, staging, write metrics and concurrent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry.storage import Location, get_shared_folder

DEFAULT_WORKERS = 8

_MAX_ESTIMATE = 2**256

Item = TypeVar("Item")
Result = TypeVar("Result")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that the result survives executor loss.

    A checkpoint inherits its plan's size estimate, which for a join is the product of both sides. In a loop the
    estimate's digit count would double on every iteration, so it is discarded once it exceeds ``_MAX_ESTIMATE``.
    """
    get_shared_folder(spark := rows.sparkSession)
    checkpoint_df = rows.checkpoint()
    if estimate_size_in_bytes(rows) <= _MAX_ESTIMATE:
        return checkpoint_df
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            checkpoint_df._jdf.rdd(), checkpoint_df._jdf.schema()
        ),
        spark,
    )


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return the size estimate that the optimizer uses to choose a join strategy."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def checkpoint_with_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and collect aggregate metrics in the same pass."""
    observation = Observation()
    checkpoint_df = checkpoint(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in measures.items()]
        )
    )
    return checkpoint_df, observation.get


def write_with_metrics(
    rows: DataFrame, write_fn: Callable[[DataFrame], Any], **measures: Column
) -> dict[str, Any]:
    """Write ``rows`` to files with ``write_fn`` and collect aggregate metrics in the same pass."""
    observation = Observation()
    write_fn(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in measures.items()]
        )
    )
    return observation.get


def write_with_count(rows: DataFrame, write_fn: Callable[[DataFrame], Any]) -> int:
    """Write ``rows`` to files with ``write_fn`` and return the number of rows written."""
    return write_with_metrics(rows, write_fn, rows_written=F.count("*"))["rows_written"]


def stage_with_metrics(
    rows: DataFrame, folder: Location, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``rows`` to a new Parquet directory and return a DataFrame backed by it, plus aggregate metrics."""
    metrics = write_with_metrics(
        rows, lambda observed_df: observed_df.write.parquet(folder.path), **measures
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path), metrics


def stage_with_count(rows: DataFrame, folder: Location) -> tuple[DataFrame, int]:
    """Like :func:`stage_with_metrics`, with the row count as the only metric."""
    staged_df, metrics = stage_with_metrics(rows, folder, rows_written=F.count("*"))
    return staged_df, metrics["rows_written"]


def stage(rows: DataFrame, folder: Location) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so that downstream reads benefit from column pruning."""
    return stage_with_count(rows, folder)[0]


def parallel_map(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = DEFAULT_WORKERS,
) -> list[Result]:
    """Submit one Spark job per item concurrently, so that small tables do not leave the cluster idle."""
    items = list(items)
    if workers == 1 or len(items) <= 1:
        return [job(item) for item in items]
    with ThreadPoolExecutor(workers) as pool:
        # Wrap each job separately: Spark mutates the inherited local properties, so jobs must not share them.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order."""
    return parallel_map(spark, lambda step: step(), steps)


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from per-table or per-statement records already held on the driver."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def prepend_literal_columns(rows: DataFrame, **literals: Any) -> DataFrame:
    """Prepend literal columns that identify each row's origin after a union."""
    return rows.select(
        *[F.lit(value).alias(name) for name, value in literals.items()], "*"
    )
