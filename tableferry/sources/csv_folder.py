"""Read a folder with one CSV export per table, as produced by database tools."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tableferry.model import Database
from tableferry.sources.deliveries import parse_record_cells
from tableferry.sources.split_csv import read_data_records, is_splittable
from tableferry.storage import Location

# If unset, charToEscapeQuoteEscaping would be NUL, which would strip NUL characters from quoted cells.
RFC_4180_READ_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}


def read_csv_folder(spark: SparkSession, path: str) -> Database:
    """Read each ``<table>.csv``, falling back to ``<table>_cleaned.csv``, as string columns named by its header.

    Types are not inferred, since that would turn a code such as 0040 into a number. Empty cells are null,
    short records are padded with nulls and long ones are truncated. An export may be a folder of part files,
    each read by one task, or a single file of any size. Unless it has bare CR line endings, a single file
    is split across tasks, and is rejected if it ends inside a quoted cell.
    """
    folder = Location(spark, path)
    stems = [
        name.removesuffix(".csv") for name in folder.children() if name.endswith(".csv")
    ]
    stem_by_table = {
        stem.removesuffix("_cleaned"): stem for stem in sorted(stems, reverse=True)
    }
    return Database(
        {
            table: _read_export(folder, f"{stem}.csv")
            for table, stem in sorted(stem_by_table.items())
        }
    )


def _read_export(folder: Location, file_name: str) -> DataFrame:
    path = (folder / re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", file_name)).path
    # Spark's multi-line reader would treat an escaped file name as a glob pattern when reading the header.
    schema = (
        folder.spark.read.options(**RFC_4180_READ_OPTIONS)
        .csv(path, multiLine=False)
        .schema
    )
    if (folder / file_name).is_file() and is_splittable(folder.spark, path):
        return parse_record_cells(read_data_records(folder.spark, path), schema.names)
    return (
        folder.spark.read.schema(schema)
        .options(**RFC_4180_READ_OPTIONS)
        .csv(path, mode="PERMISSIVE")
    )
