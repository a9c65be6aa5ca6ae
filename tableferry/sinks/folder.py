"""Targets that store tables in versioned Parquet folders."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tableferry.errors import MissingInputError, RejectedRowError
from tableferry.execution import write_with_metrics
from tableferry.functions.columns import quoted
from tableferry.model import Database, TableDefinition, TableSpec
from tableferry.operators.constraints import check_primary_key
from tableferry.operators.joins import Lookup
from tableferry.sinks.key_ranges import KeyRanges
from tableferry.sinks.target import DEFAULT_BATCH_SIZE, Target, conform_to, exclude_keys
from tableferry.storage import Location, unescaped

_DEFINITION_FILE = "_table.json"
_IDS_FOLDER = "_ids"


@dataclass(frozen=True)
class _Version:
    """A table version: the data files in its own folder plus the ``carried`` files reused from earlier versions.

    File paths are relative to the table folder, so the table can be relocated.
    """

    home: Location
    name: str
    definition: TableDefinition
    carried: Sequence[str] = ()

    @property
    def folder(self) -> Location:
        return self.home / self.name

    def files(self) -> list[str]:
        return [
            *self.carried,
            *(
                f"{self.name}/{file}"
                for file in self.folder.children()
                if file.startswith("part-")
            ),
        ]

    def read(self, files: Sequence[str] | None = None) -> DataFrame:
        paths = [
            (self.home / name).path
            for name in ([self.name, *self.carried] if files is None else files)
        ]
        return self.home.spark.read.schema(self.definition.schema).parquet(*paths)

    def publish(self) -> None:
        (self.folder / _DEFINITION_FILE).write_json(
            {**self.definition.to_dict(), "carried": self.carried}
        )


class FolderTarget(Target):
    """Stores each table in ``<root>/<table>/v<number>``.

    Replacing a table writes a new version and commits it by writing the definition file last. Readers
    use the latest committed version, so a failed write publishes nothing, a table can be rebuilt from
    itself, and no files are ever deleted. A patch references unchanged files from earlier versions in
    the new definition; files not listed by :meth:`files` are left to the storage retention policy.
    Concurrent writes to the same table are not supported.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root)

    def exists(self, table: str) -> bool:
        return self._latest(table) is not None

    def location(self, table: str) -> Location:
        """Return the folder of the table's current version."""
        return self._current(table).folder

    def files(self, table: str) -> list[str]:
        """Return the paths of all data files in the table's current version."""
        return [
            (self.root.named(table) / file).path
            for file in self._current(table).files()
        ]

    def definition(self, table: str) -> TableDefinition:
        """Return the stored table definition, with the next available ID for an auto-increment key."""
        return self._current(table).definition

    def read(self, table: str) -> DataFrame:
        return self._current(table).read()

    def database(self) -> Database:
        """Return all published tables with their keys."""
        versions = {
            name: self._current(name)
            for name in map(unescaped, self.root.children())
            if self.exists(name)
        }
        specs = {
            name: _to_table_spec(version.definition)
            for name, version in versions.items()
        }
        return Database(
            {name: version.read() for name, version in versions.items()}, specs
        )

    def create(self, table: TableDefinition) -> None:
        self._next_version(table).publish()

    def replace(
        self,
        table: TableDefinition,
        rows: DataFrame,
        batch_size: int = DEFAULT_BATCH_SIZE,
    ) -> int:
        version = self._next_version(table)
        row_count = self._add_files(version, rows, batch_size)
        version.publish()
        return row_count

    def refill(
        self, table: str, rows: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
    ) -> int:
        return self.replace(self.definition(table), rows, batch_size)

    def append(
        self, table: str, rows: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
    ) -> int:
        return self._add_files(self._current(table), rows, batch_size)

    def patch(
        self,
        table: str,
        delete_keys: Lookup,
        rows: DataFrame,
        batch_size: int = DEFAULT_BATCH_SIZE,
    ) -> None:
        """Apply deletes and inserts with copy-on-write: rewrite files containing a deleted key and reuse the rest."""
        current = self._current(table)
        files = current.files()
        affected_files = KeyRanges(
            current.home, current.read, delete_keys.rows.columns
        ).files_with(delete_keys, files)
        version = self._next_version(
            current.definition, carried=sorted(set(files) - set(affected_files))
        )
        retained_df = exclude_keys(current.read(affected_files), delete_keys)
        self._add_files(
            version,
            retained_df.unionByName(conform_to(rows, retained_df.schema)),
            batch_size,
        )
        version.publish()

    def reserve_ids(self, table: str, count: int) -> range:
        """Permanently reserve the next ``count`` auto-increment IDs, or fewer if the ID range runs out."""
        version = self._current(table)
        first_id = version.definition.identity.next_id
        if ids := range(
            first_id, min(first_id + count, version.definition.last_id + 1)
        ):
            _record_max_id(version, ids[-1])
        return ids

    def _add_files(self, version: _Version, rows: DataFrame, batch_size: int) -> int:
        identity = version.definition.identity
        metrics = write_with_metrics(
            conform_to(rows, version.definition.schema),
            lambda df: self._writer(df, batch_size)
            .mode("append")
            .parquet(version.folder.path),
            count=F.count("*"),
            **{"largest_id": F.max(quoted(identity.column))} if identity else {},
        )
        if identity and identity.after(metrics["largest_id"]) != identity:
            _record_max_id(version, metrics["largest_id"])
        return metrics["count"]

    def _writer(self, rows: DataFrame, batch_size: int) -> DataFrameWriter:
        return rows.write

    def _current(self, table: str) -> _Version:
        if (name := self._latest(table)) is None:
            raise MissingInputError(f"the target has no table {table}")
        table_dir = self.root.named(table)
        metadata = (table_dir / name / _DEFINITION_FILE).read_json()
        definition = TableDefinition.from_dict(metadata)
        if definition.identity:
            recorded_ids = [
                int(marker)
                for marker in (table_dir / name / _IDS_FOLDER).children()
                if marker.isdecimal()
            ]
            definition = replace(
                definition,
                identity=definition.identity.after(max(recorded_ids, default=None)),
            )
        return _Version(table_dir, name, definition, metadata.get("carried", ()))

    def _numbers(self, table: str) -> list[int]:
        return sorted(
            int(name[1:])
            for name in self.root.named(table).children()
            if re.fullmatch(r"v\d+", name)
        )

    def _next_version(
        self, table: TableDefinition, carried: Sequence[str] = ()
    ) -> _Version:
        name = _version_name(max(self._numbers(table.name), default=0) + 1)
        return _Version(self.root.named(table.name), name, table, carried)

    def _latest(self, table: str) -> str | None:
        table_dir = self.root.named(table)
        versions_desc = map(_version_name, reversed(self._numbers(table)))
        return next(
            (
                name
                for name in versions_desc
                if (table_dir / name / _DEFINITION_FILE).exists()
            ),
            None,
        )


class BatchFileTarget(FolderTarget):
    """Writes Parquet files of at most one batch each, for loading into a database in small transactions.

    The primary key is validated across the whole table before writing. Spark commits a task's files together,
    so the task is the unit of retry and files from failed attempts are never visible.
    """

    def batches(self, table: str) -> DataFrame:
        """Return the ``file`` and ``row_count`` of each batch."""
        by_file = self.read(table).groupBy(F.col("_metadata.file_name").alias("file"))
        return by_file.agg(F.count("*").alias("row_count"))

    def _add_files(self, version: _Version, rows: DataFrame, batch_size: int) -> int:
        if primary_key := version.definition.primary_key:
            if violation := check_primary_key(
                rows.unionByName(version.read(version.files())), primary_key
            ).first():
                raise RejectedRowError(
                    f"the primary key of {version.definition.name} refuses {violation}"
                )
        return super()._add_files(version, rows, batch_size)

    def _writer(self, rows: DataFrame, batch_size: int) -> DataFrameWriter:
        return rows.write.option("maxRecordsPerFile", batch_size)


def _version_name(number: int) -> str:
    return f"v{number:05d}"


def _record_max_id(version: _Version, max_id: int) -> None:
    (version.folder / _IDS_FOLDER / str(max_id)).write_text("")


def _to_table_spec(table: TableDefinition) -> TableSpec:
    return TableSpec(
        table.primary_key,
        table.foreign_keys,
        auto_increment=table.identity and table.identity.column,
    )
