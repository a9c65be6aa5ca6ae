"""Skew-resistant equi-joins for data where one key accounts for a large fraction of the rows.

Adaptive query execution (AQE) splits skewed partitions only in some plans: never for a full outer
join, and not when one side is already partitioned by the join key, as it is after an aggregation.
These joins salt hot keys explicitly and leave all other keys unchanged.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.execution import checkpoint_with_metrics, estimate_size_in_bytes
from tableferry.functions.columns import column, quoted, unique_column_name

MIN_PIECE_ROWS = 20_000

_HOT_KEYS_PER_PARTITION = 4
_COUNTERS_PER_HOT_KEY = 8
_MAX_SKETCH_SIZE = 1_000_000
_SKETCH_GROUPS = 16
_BYTES_PER_CELL = 16
_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], min_piece_rows: int = MIN_PIECE_ROWS
) -> dict[int, int]:
    """Map the hash of each key that would overload a task to the number of salt buckets it needs.

    A single scan of the key columns builds a fixed number of frequent-item sketches, sized for the
    maximum possible number of hot keys. The estimates affect only how a join is partitioned, never
    its result.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sketch_size = min(
        max(num_partitions, 64) * _HOT_KEYS_PER_PARTITION * _COUNTERS_PER_HOT_KEY,
        _MAX_SKETCH_SIZE,
    )
    sketches = (
        rows.selectExpr(
            f"{_key_hash(keys)} AS key",
            f"spark_partition_id() % {_SKETCH_GROUPS} AS sketch",
        )
        .groupBy("sketch")
        .agg(
            F.count("*"),
            F.expr(
                f"approx_top_k(key, {sketch_size // _COUNTERS_PER_HOT_KEY}, {sketch_size})"
            ),
        )
        .collect()
    )
    key_counts: Counter[int] = Counter()
    for _, _, top_keys in sketches:
        key_counts.update(dict(top_keys))
    rows_per_partition = sum(total for _, total, _ in sketches) / num_partitions
    # Salt buckets are hash-partitioned, so they must be much smaller than a partition to balance the load.
    rows_per_bucket = max(min_piece_rows, rows_per_partition / 16)
    return {
        key: math.ceil(count / rows_per_bucket)
        for key, count in key_counts.items()
        if count > max(min_piece_rows, rows_per_partition / _HOT_KEYS_PER_PARTITION)
    }


def hot_key_condition(
    rows: DataFrame, keys: Sequence[str], min_piece_rows: int = MIN_PIECE_ROWS
) -> Column | None:
    """Return a predicate matching rows with a hot key, or None if there are no hot keys."""
    hashes = ", ".join(f"{key}L" for key in find_hot_keys(rows, keys, min_piece_rows))
    return F.expr(f"{_key_hash(keys)} IN ({hashes})") if hashes else None


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    min_piece_rows: int = MIN_PIECE_ROWS,
) -> DataFrame:
    """Join ``left``, which may be skewed, to ``right``, which has few rows per key.

    ``how`` is inner, left, right or full. Join keys appear once in the output. Rows with a hot key
    are salted by their content and input partition, both of which are stable across task retries,
    and the matching rows in ``right`` are replicated for each salt value. Hot key detection is skipped
    when Spark will auto-broadcast ``right``, since there is no shuffle. Equal collated keys may hash
    differently, so their skew is left to AQE.
    """
    left, right = with_common_key_types(left, right, keys)
    is_collated = any(
        dtype.startswith("string collate")
        for name, dtype in left.dtypes
        if name in keys
    )
    if is_collated or (
        how in ("inner", "left")
        and estimate_size_in_bytes(right) <= _broadcast_limit(left.sparkSession)
    ):
        return _join(left, right, keys, how, null_safe)
    buckets_by_key = find_hot_keys(left, keys, min_piece_rows)
    if not buckets_by_key:
        return _join(left, right, keys, how, null_safe)

    map_entries = ", ".join(f"{key}L, {count}" for key, count in buckets_by_key.items())
    num_buckets_sql = (
        f"coalesce(try_element_at(map({map_entries}), {_key_hash(keys)}), 1)"
    )
    hashable_cols = ", ".join(
        quoted(name) for name, data_type in left.dtypes if "map<" not in data_type
    )
    salt_col = unique_column_name(left, "__piece")
    joined = _join(
        left.withColumn(
            salt_col,
            F.expr(
                f"pmod(hash(spark_partition_id(), {hashable_cols}), {num_buckets_sql})"
            ),
        ),
        right.withColumn(
            salt_col, F.expr(f"explode(sequence(0, {num_buckets_sql} - 1))")
        ),
        [*keys, salt_col],
        "left" if how in ("left", "full") else "inner",
        null_safe,
    ).drop(salt_col)
    if how in ("inner", "left"):
        return joined
    unmatched = _join(
        right, left.select(*map(quoted, keys)).distinct(), keys, "left_anti", null_safe
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table of known size, with few rows per key, for joining to larger tables."""

    rows: DataFrame
    row_count: int
    byte_count: int

    @classmethod
    def of(cls, rows: DataFrame) -> Lookup:
        sizes = [
            f"coalesce(octet_length(string({quoted(name)})), 0) + {_BYTES_PER_CELL}L"
            for name in rows.columns
        ]
        df, metrics = checkpoint_with_metrics(
            rows, count=F.count("*"), bytes=F.expr(f"sum({' + '.join(sizes)})")
        )
        return cls(df, metrics["count"], metrics["bytes"] or 0)

    def join_to(
        self, left: DataFrame, keys: Sequence[str], how: str, *, null_safe: bool = False
    ) -> DataFrame:
        """Run an inner or left join: broadcast if the lookup fits the session's threshold, otherwise salted."""
        if self.byte_count <= _broadcast_limit(left.sparkSession):
            return _join(left, F.broadcast(self.rows), keys, how, null_safe)
        return salted_join(left, self.rows, keys, how, null_safe=null_safe)


def split_large_groups(
    rows: DataFrame, key: str, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows in groups of at most ``max_rows``, and the rows in larger groups (None if there are none)."""
    large_groups = Lookup.of(
        rows.groupBy(key)
        .agg(F.count("*").alias("__size"))
        .filter(F.col("__size") > max_rows)
    )
    if not large_groups.row_count:
        return rows, None
    flagged = large_groups.join_to(rows, [key], "left", null_safe=True)
    return flagged.filter("__size IS NULL").drop("__size"), flagged.filter(
        "__size IS NOT NULL"
    ).drop("__size")


def with_common_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Cast the join keys on both sides to a common type so that equal keys have equal hashes."""
    if not (
        mismatched := [
            quoted(key)
            for key in keys
            if left.schema[key].dataType != right.schema[key].dataType
        ]
    ):
        return left, right
    common_schema = left.select(mismatched).union(right.select(mismatched)).schema
    casts = {
        field.name: column(field.name).cast(field.dataType) for field in common_schema
    }
    return left.withColumns(casts), right.withColumns(casts)


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})"


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    if not null_safe:
        return left.join(right, list(keys), how)
    aliases = {
        key: unique_column_name(left, f"__key_{index}")
        for index, key in enumerate(keys)
    }
    condition = [column(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: F.coalesce(quoted(key), alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def _broadcast_limit(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * _BYTE_UNITS[unit]
