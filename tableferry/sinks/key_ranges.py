"""A manifest of per-file min/max keys, used to prune the files that a change has to scan."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.execution import checkpoint_with_metrics, create_local_df
from tableferry.functions.columns import quoted
from tableferry.operators.joins import Lookup
from tableferry.operators.ordering import with_running_total
from tableferry.storage import Location


@dataclass(frozen=True)
class KeyRanges:
    """Key range index for the table at ``home``. ``read`` loads files by their paths relative to ``home``.

    Keys are structs, with nulls sorted first. Files are immutable, so each is indexed only once, during the
    key column scan that the first change requires anyway.
    """

    home: Location
    read: Callable[[Sequence[str]], DataFrame]
    key: Sequence[str]

    def manifest(self) -> DataFrame:
        """Return the ``low`` and ``high`` key of each indexed, non-empty ``file``."""
        schema = (
            StructType()
            .add("file", "string")
            .add("low", self._key_type)
            .add("high", self._key_type)
        )
        return self.home.spark.read.schema(schema).parquet(
            *[self._folder.path] if self._folder.exists() else []
        )

    def files_with(self, keys: Lookup, files: Sequence[str]) -> list[str]:
        """Return the files that contain any of the keys, skipping indexed files whose range covers none of them."""
        if not keys.row_count:
            return []
        indexed = (
            {row.file for row in self.manifest().select("file").collect()}
            if self._folder.exists()
            else set()
        )
        unindexed = set(files) - indexed
        candidates = set(self.candidates(keys.rows)) & set(files) if indexed else set()
        search_keys = replace(
            keys, rows=self._as_keys(keys.rows).withColumn("is_sought", F.lit(True))
        )
        ranges_df = (
            search_keys.join_to(
                self._keys_in(sorted(unindexed | candidates)), ["key"], "left"
            )
            .groupBy("file")
            .agg(
                F.min("key").alias("low"),
                F.max("key").alias("high"),
                F.max("is_sought").alias("holds_any"),
            )
        )
        scanned_df, metrics = checkpoint_with_metrics(
            ranges_df, found=F.collect_set(F.when(F.col("holds_any"), F.col("file")))
        )
        if unindexed:
            unindexed_df = create_local_df(
                self.home.spark, zip(unindexed), "file string"
            )
            scanned_df.drop("holds_any").join(
                unindexed_df, "file", "left_semi"
            ).write.mode("append").parquet(self._folder.path)
        return sorted(metrics["found"])

    def candidates(self, keys_df: DataFrame) -> list[str]:
        """Return the indexed files whose range covers at least one of the keys.

        Keys and range bounds are sorted together, so a running count of the keys gives the number that fall
        within each range. This avoids a cross join of keys and files.
        """
        bounds_df = self.manifest().selectExpr(
            "file", "stack(2, low, -1, high, 1) AS (key, side)"
        )
        events_df = bounds_df.unionByName(
            self._as_keys(keys_df).withColumn("side", F.lit(0)),
            allowMissingColumns=True,
        )
        counts_df = with_running_total(
            events_df.selectExpr("*", "int(side = 0) AS own"),
            ["key", "side"],
            "own",
            "so_far",
        )
        matched_df = (
            counts_df.filter("side <> 0")
            .groupBy("file")
            .agg(F.expr("sum(side * so_far) AS keys"))
            .filter("keys > 0")
        )
        return sorted(row.file for row in matched_df.collect())

    @cached_property
    def _key_type(self) -> StructType:
        return self.read([]).select(*map(quoted, self.key)).schema

    @cached_property
    def _folder(self) -> Location:
        return (
            self.home
            / "_ranges"
            / hashlib.sha256(self._key_type.simpleString().encode()).hexdigest()[:16]
        )

    def _as_keys(self, keys_df: DataFrame) -> DataFrame:
        return keys_df.select(
            F.struct(*map(quoted, self.key)).cast(self._key_type).alias("key")
        )

    def _keys_in(self, files: Sequence[str]) -> DataFrame:
        relative_path = F.substring_index("_metadata.file_path", "/", -2)
        return self.read(files).select(
            relative_path.alias("file"), F.struct(*map(quoted, self.key)).alias("key")
        )
