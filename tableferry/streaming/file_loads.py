"""Incrementally ingest delivered CSV files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.execution import create_local_df
from tableferry.operators.constraints import is_rejected
from tableferry.plans.conversions import VALIDATION_COLUMNS, convert_table
from tableferry.plans.plan import TablePlan
from tableferry.sources.deliveries import (
    RECORD_KEY,
    parse_csv_records,
    list_empty_deliveries,
    stream_deliveries,
)
from tableferry.storage import Location
from tableferry.streaming.runs import StreamRun, await_stream, start

_FILE_NAMES_SCHEMA = "folder string, file_name string"


@dataclass(frozen=True)
class FileLoader:
    """Converts records from incoming files according to ``plan`` and appends them under ``output_dir``.

    Loaded records, rejected records and empty files are three partitions of one file sink, so a single
    commit per batch keeps the target, the quarantine and the ledger consistent.
    The plan must preserve the record key columns: folder, file name and record number.
    """

    spark: SparkSession
    plan: TablePlan
    output_dir: str
    progress_dir: str

    def run(self, files_df: DataFrame) -> StreamRun:
        """Load the files in a delivery stream that previous runs have not committed."""
        source_columns = [
            rule.source for rule in self.plan.columns if rule.source not in RECORD_KEY
        ]
        outcome = (
            F.when(F.isnull("record_no"), "empty")
            .when(is_rejected(), "rejected")
            .otherwise("loaded")
        )
        converted_df = convert_table(
            parse_csv_records(files_df, source_columns, keep_empty_files=True),
            self.plan,
        )
        records_df = converted_df.withColumn("outcome", outcome)
        if not self._schema_file.exists():
            self._schema_file.write_json(records_df.schema.jsonValue())
        writer = (
            records_df.writeStream.format("parquet")
            .partitionBy("outcome")
            .option("path", self._records_dir)
        )
        return await_stream(start(writer, self.progress_dir))

    def follow(self, path: str, files_per_batch: int = 1000) -> StreamRun:
        """Call :meth:`run` on the files under a directory. Each file must be fully written when it appears.

        The streaming source skips zero-byte files, so they are added to the ledger from a directory listing.
        """
        empty_files_df = list_empty_deliveries(self.spark, path).select(
            "folder", "file_name"
        )
        empty_files_df.subtract(self._listed_as_empty()).write.mode("append").parquet(
            self._empty_dir.path
        )
        return self.run(stream_deliveries(self.spark, path, files_per_batch))

    def target(self) -> DataFrame:
        return (
            self._records()
            .filter("outcome = 'loaded'")
            .drop("outcome", *VALIDATION_COLUMNS)
        )

    def quarantine(self) -> DataFrame:
        return self._records().filter("outcome = 'rejected'").drop("outcome")

    def ledger(self) -> DataFrame:
        """Return one row per committed file, with its record counts and first rejected record number."""
        records_df = self._records().unionByName(
            self._listed_as_empty(), allowMissingColumns=True
        )
        return records_df.groupBy("folder", "file_name").agg(
            F.count("record_no").alias("records"),
            F.expr("count_if(outcome = 'loaded') AS loaded_rows"),
            F.expr("count_if(outcome = 'rejected') AS rejected_rows"),
            F.expr(
                "min(if(outcome = 'rejected', record_no, NULL)) AS first_bad_record"
            ),
        )

    def _records(self) -> DataFrame:
        return self.spark.read.schema(
            StructType.fromJson(self._schema_file.read_json())
        ).parquet(self._records_dir)

    def _listed_as_empty(self) -> DataFrame:
        if not self._empty_dir.exists():
            return create_local_df(self.spark, [], _FILE_NAMES_SCHEMA)
        return self.spark.read.schema(_FILE_NAMES_SCHEMA).parquet(self._empty_dir.path)

    @property
    def _empty_dir(self) -> Location:
        return Location(self.spark, self.output_dir) / "empty-files"

    @property
    def _records_dir(self) -> str:
        return f"{self.output_dir}/records"

    @property
    def _schema_file(self) -> Location:
        return Location(self.spark, self.output_dir) / "schema.json"
