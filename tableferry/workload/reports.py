"""Read, write and summarize conversion reports, which record one status per query."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tableferry.operators.aggregates import percentage
from tableferry.snapshots.csv_files import read_csv, write_csv
from tableferry.sources.deliveries import parse_csv_records

MATCHED = "result_matched"
UNABLE_TO_MATCH = "unable_to_match"
RETRIES_EXHAUSTED = "exhausted_retry"
STATUSES = (MATCHED, UNABLE_TO_MATCH, RETRIES_EXHAUSTED)

# CSV report columns. In DataFrames and JSON, conversion_result is named status.
CSV_STATUS_COLUMN = "conversion_result"
CSV_COLUMNS = (
    "question_id",
    "source_query",
    "converted_query",
    CSV_STATUS_COLUMN,
    "attempts",
    "source_rows",
    "dest_rows",
    "reason",
)


def write_report(report_df: DataFrame, path: str) -> None:
    """Write the report to a new directory, as CSV if ``path`` ends in .csv and as JSON Lines otherwise."""
    if path.endswith(".csv"):
        write_csv(report_df.withColumnRenamed("status", CSV_STATUS_COLUMN), path)
    else:
        report_df.write.json(path, ignoreNullFields=False)


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report written by :func:`write_report`, using the given schema."""
    if not path.endswith(".csv"):
        return spark.read.json(path, schema, mode="FAILFAST")
    csv_schema = StructType(
        [
            StructField(CSV_STATUS_COLUMN, f.dataType) if f.name == "status" else f
            for f in schema
        ]
    )
    return read_csv(spark, path, csv_schema).withColumnRenamed(
        CSV_STATUS_COLUMN, "status"
    )


def parse_delivered_reports(files_df: DataFrame) -> DataFrame:
    """Parse delivered CSV reports into string columns. A file with no records produces one row of nulls."""
    return parse_csv_records(
        files_df, CSV_COLUMNS, keep_empty_files=True
    ).withColumnRenamed(CSV_STATUS_COLUMN, "status")


def summarize_status(
    report_df: DataFrame, group_columns: Sequence[str] = (), counted: str = "*"
) -> DataFrame:
    """Return ``queries``, ``total_queries`` and ``percentage`` per group and status, including zero counts.

    The total is the number of rows where the ``counted`` column is non-null, regardless of status.
    """
    status_counts = [
        F.count_if(F.col("status") == status).alias(status) for status in STATUSES
    ]
    totals_df = report_df.groupBy(*group_columns).agg(
        F.count(counted).alias("total_queries"), *status_counts
    )
    status_percentage = percentage(F.col("queries"), F.col("total_queries")).alias(
        "percentage"
    )
    by_status_df = totals_df.unpivot(
        [*group_columns, "total_queries"], list(STATUSES), "status", "queries"
    )
    return by_status_df.select(
        *group_columns, "status", "queries", "total_queries", status_percentage
    )


def build_next_workload(
    report_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build the workload for the next migration hop, using the matched translations as source queries."""
    matched_df = report_df.filter(F.col("status") == MATCHED)
    return matched_df.select(
        *extra_columns, "question_id", F.col("converted_query").alias("source_query")
    ).fillna("")
