"""Export a database to a snapshot folder and read it back.

The folder contains ``schema.json``, one data folder per table, and ``manifest.json``. The manifest
is written last, so a missing manifest indicates an incomplete export.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.errors import MissingInputError, VerificationError
from tableferry.execution import write_with_metrics, parallel_map, create_local_df
from tableferry.model import Database, TableSpec
from tableferry.operators.profiling import (
    profile_aggregate,
    profile_schema,
    profile_table,
    profile_tables,
)
from tableferry.snapshots.csv_files import ROWS_PER_FILE, read_csv, write_csv
from tableferry.storage import Location

# Maps each CSV format name to its compression codec.
CSV_FORMATS = {"csv": None, "csv.gz": "gzip", "csv.lz4": "lz4"}

_SCHEMA_FILE = "schema.json"
_MANIFEST_FILE = "manifest.json"
_MANIFEST_SCHEMA = "table_name string, row_count bigint, column_count int, null_cells bigint, total_rows bigint, table_count int"


@dataclass(frozen=True)
class SnapshotTable:
    """Metadata for an exported table. ``profile`` holds the statistics collected during the write."""

    schema: StructType
    spec: TableSpec
    row_count: int
    profile: Sequence[Mapping[str, Any]]


@dataclass(frozen=True)
class Snapshot:
    """A completed export. ``identity`` is unique to each export, even across exports of the same tables."""

    folder: Location
    file_format: str
    tables: Mapping[str, SnapshotTable]
    identity: str

    def read(self, table: str) -> DataFrame:
        """Read a table with its saved schema. Raise if it has no data file, since even an empty table has one."""
        table_dir = self.folder.named(table)
        schema = self.tables[table].schema
        if not table_dir.holds("part-*"):
            raise MissingInputError(
                f"table {table} has no data file in {table_dir.path}"
            )
        if self.file_format in CSV_FORMATS:
            return read_csv(table_dir.spark, table_dir.path, schema)
        return (
            table_dir.spark.read.schema(schema)
            .format(self.file_format)
            .load(table_dir.path)
        )

    def database(self) -> Database:
        specs = {name: table.spec for name, table in self.tables.items()}
        return Database({name: self.read(name) for name in self.tables}, specs)

    def profile(self, measures: Sequence[str]) -> DataFrame:
        """Return the profile of all tables, scanning the files only if a measure was not collected on export."""
        saved_stats = [
            {"table_name": name, **row}
            for name, table in self.tables.items()
            for row in table.profile
        ]
        if not all(measure in row for row in saved_stats for measure in measures):
            return profile_tables(self.database().tables, measures)
        output_columns = [
            "table_name",
            "column_name",
            "ordinal",
            "data_type",
            *measures,
        ]
        records = [[row[name] for name in output_columns] for row in saved_stats]
        return create_local_df(
            self.folder.spark, records, f"table_name string, {profile_schema(measures)}"
        )

    def verify(self) -> DataFrame:
        """Read every file back, validate headers and row counts, and return the manifest."""
        total_rows = sum(table.row_count for table in self.tables.values())

        def verify_table(name: str) -> tuple:
            column_stats = profile_table(
                self.read(name), ["total_rows", "null_cells"]
            ).collect()
            actual = column_stats[0].total_rows
            expected = self.tables[name].row_count
            if actual != expected:
                raise VerificationError(
                    f"the files of {name} hold {actual} rows, not {expected}"
                )
            return (
                name,
                actual,
                len(column_stats),
                sum(row.null_cells for row in column_stats),
                total_rows,
                len(self.tables),
            )

        spark = self.folder.spark
        return create_local_df(
            spark, parallel_map(spark, verify_table, self.tables), _MANIFEST_SCHEMA
        )


def export_snapshot(
    source: Database,
    path: str,
    file_format: str = "csv",
    measures: Sequence[str] = (),
    rows_per_file: int = ROWS_PER_FILE,
) -> Snapshot:
    """Export all tables in full to a new folder, as CSV or another Spark file format.

    The profile ``measures`` are collected during the write to avoid planning a second scan.
    Each CSV file is read by a single task, so use a lower ``rows_per_file`` for tables with wide rows.
    """
    folder = Location(source.spark, path)
    snapshot_id = uuid.uuid4().hex

    def export_table(name: str) -> SnapshotTable:
        def write(df: DataFrame) -> None:
            if file_format in CSV_FORMATS:
                write_csv(
                    df, folder.named(name).path, CSV_FORMATS[file_format], rows_per_file
                )
            else:
                df.write.format(file_format).save(folder.named(name).path)

        table_df = source.tables[name]
        metrics = write_with_metrics(
            table_df,
            write,
            count=F.count("*"),
            profile=profile_aggregate(table_df.schema, measures),
        )
        return SnapshotTable(
            table_df.schema,
            source.spec(name),
            metrics["count"],
            [row.asDict() for row in metrics["profile"]],
        )

    tables = dict(
        zip(
            source.tables,
            parallel_map(source.spark, export_table, source.tables),
            strict=True,
        )
    )
    schemas = {
        name: {"schema": table.schema.jsonValue(), "spec": asdict(table.spec)}
        for name, table in tables.items()
    }
    manifest_entries = {
        name: {
            "rows": table.row_count,
            "location": folder.named(name).path,
            "profile": table.profile,
        }
        for name, table in tables.items()
    }
    (folder / _SCHEMA_FILE).write_json(schemas)
    (folder / _MANIFEST_FILE).write_json(
        {
            "identity": snapshot_id,
            "format": file_format,
            "table_count": len(tables),
            "total_rows": sum(table.row_count for table in tables.values()),
            "tables": manifest_entries,
        }
    )
    return Snapshot(folder, file_format, tables, snapshot_id)


def open_snapshot(spark: SparkSession, path: str) -> Snapshot:
    """Open a completed snapshot, even if it has been moved since the export."""
    folder = Location(spark, path)
    manifest = (folder / _MANIFEST_FILE).read_json()
    schemas = (folder / _SCHEMA_FILE).read_json()
    tables = {
        name: SnapshotTable(
            StructType.fromJson(schemas[name]["schema"]),
            TableSpec.from_dict(schemas[name]["spec"]),
            entry["rows"],
            entry["profile"],
        )
        for name, entry in manifest["tables"].items()
    }
    return Snapshot(folder, manifest["format"], tables, manifest.get("identity", path))
