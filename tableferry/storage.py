"""Small metadata files and directory listings on any file system that Spark can access."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

from tableferry.errors import MigrationError, MissingInputError


@dataclass(frozen=True)
class Location:
    """A file or directory. Files are write-once: this class never overwrites or deletes them."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def named(self, name: str) -> Location:
        """Return the child location for a table name, escaped so it is not treated as a path, glob or hidden file."""
        return self / re.sub(
            r"^_|[^A-Za-z0-9_-]", lambda match: f"~{ord(match[0]):x}~", name
        )

    def fresh(self, prefix: str) -> Location:
        """Return a unique child location. Children with the same prefix sort chronologically."""
        return (
            self
            / f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        )

    def holds(self, pattern: str) -> bool:
        """Return whether any child matches a glob pattern."""
        return bool(self._file_system.globStatus((self / pattern)._hadoop_path))

    def read_bytes(self) -> bytes:
        if not self.exists():
            raise MissingInputError(f"{self.path} does not exist")
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        """Create this file atomically, so readers never see a partial write."""
        if self.exists():
            raise FileExistsError(self.path)
        temp_path = Location(
            self.spark, f"{self.path}.{uuid.uuid4().hex}.draft"
        )._hadoop_path
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._hadoop_path):
            raise MigrationError(f"could not publish {self.path}")

    def read_json(self) -> Any:
        return json.loads(self.read_text())

    def write_json(self, content: Any) -> None:
        self.write_text(json.dumps(content, indent=2, ensure_ascii=False) + "\n")

    def mounted_path(self) -> str | None:
        """Return the local path for this location, or None on a remote file system."""
        uri = self._file_system.makeQualified(self._hadoop_path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    @cached_property
    def _hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def unescaped(child: str) -> str:
    """Return the original table name for a child name escaped by :meth:`Location.named`."""
    return re.sub("~([0-9a-f]+)~", lambda match: chr(int(match[1], 16)), child)


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise MigrationError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tableferry-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return Location(spark, shared_dir)


def create_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique scratch location under the shared directory."""
    return (get_shared_folder(spark) / "tableferry").fresh(prefix)
