"""Warehouse access through a user-installed Spark connector, identified by its format name."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry.model import Database
from tableferry.storage import Location

_FILE_FORMATS = frozenset({"avro", "csv", "json", "orc", "parquet", "text", "xml"})
_PUBLISHED_FILE = "_published"


@dataclass(frozen=True)
class Connector:
    """A data source format with its options, such as ``Connector(spark, "bigquery", "project.dataset.")``.

    ``prefix`` is prepended to each table name: a dataset for a warehouse, a folder for a file format.
    Warehouses handle overwrites natively. Files are never deleted: an overwrite is written to
    ``<table>.versions/<number>``, and the table resolves to the latest complete version.
    The schema is saved with each version, since CSV and JSON files do not store one.
    """

    spark: SparkSession
    format_name: str
    prefix: str = ""
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def scan(self, table: str) -> DataFrame:
        """Read a full table with its source schema, including nested columns."""
        reader = self.spark.read.format(self.format_name).options(**self.options)
        if (version_dir := self._current_version(table)) and (
            schema_json := (version_dir / _PUBLISHED_FILE).read_text()
        ):
            reader = reader.schema(StructType.fromJson(json.loads(schema_json)))
        return reader.load(version_dir.path if version_dir else self.prefix + table)

    def database(self, *tables: str) -> Database:
        return Database({table: self.scan(table) for table in tables})

    def write(self, table: str, df: DataFrame, mode: str) -> None:
        """Write with the given Spark save mode. Overwriting replaces both the data and the schema."""
        writer = df.write.format(self.format_name).options(**self.options)
        if mode == "overwrite" and self.holds_files:
            version_dir = self._version_folder(table) / str(
                max(self._versions(table), default=0) + 1
            )
            writer.save(version_dir.path)
            (version_dir / _PUBLISHED_FILE).write_text(df.schema.json())
        else:
            writer.mode(mode).save(self.address(table))

    def address(self, table: str) -> str:
        """Return the path or warehouse identifier of the table's current data."""
        return (
            version_dir.path
            if (version_dir := self._current_version(table))
            else self.prefix + table
        )

    @property
    def holds_files(self) -> bool:
        return not _FILE_FORMATS.isdisjoint(self.format_name.lower().split("."))

    def _current_version(self, table: str) -> Location | None:
        versions = (
            sorted(self._versions(table), reverse=True) if self.holds_files else ()
        )
        version_dirs = (
            self._version_folder(table) / str(version) for version in versions
        )
        return next(
            (
                version_dir
                for version_dir in version_dirs
                if (version_dir / _PUBLISHED_FILE).exists()
            ),
            None,
        )

    def _version_folder(self, table: str) -> Location:
        return Location(self.spark, f"{self.prefix}{table}.versions")

    def _versions(self, table: str) -> list[int]:
        return [
            int(name)
            for name in self._version_folder(table).children()
            if name.isdecimal()
        ]
