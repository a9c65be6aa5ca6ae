"""Locate differences between two tables without shuffling their rows, using a tree of digests over key buckets.

Every key maps to a 64-bit position. A leaf bucket covers a range of positions, and each level up merges 16 buckets.
A bucket's digest is its row count and the sum of its row hashes, both partially aggregated before the shuffle.
A key whose first column is an integer, date or timestamp uses that value as its position, so mismatches in a key
range fall in few buckets, whose rows can be read without a full scan. Any other key is positioned by its hash.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import compress, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType, TimestampType

from tableferry.execution import stage_with_count, create_local_df
from tableferry.functions.columns import (
    any_null,
    column,
    columns_of_type,
    quoted,
    row_hash,
    unique_column_name,
)
from tableferry.functions.rendering import render
from tableferry.operators.joins import with_common_key_types
from tableferry.storage import create_scratch_folder

LEAF_ROWS = 32
MAX_BUCKETS = 2**19

_LEVEL_BITS = 4
_MAX_SHIFT = 63
_MAX_RANGES = 32


@dataclass(frozen=True)
class MismatchedBuckets:
    """The ``buckets`` whose digests differ, where a bucket is a key's ``position`` shifted right by ``shift`` bits.

    A position is null only for a null key, in which case its bucket is also null.
    """

    position: Column
    shift: int
    buckets: Sequence[int | None]

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Filter either table to the rows in the mismatched buckets. All other rows are identical in both tables."""
        bucket_column = unique_column_name(df, "bucket")
        buckets_df = F.broadcast(
            create_local_df(
                df.sparkSession, zip(self.buckets), f"{bucket_column} bigint"
            )
        )
        join_condition = F.shiftright(self.position, self.shift).eqNullSafe(
            F.col(bucket_column)
        )
        return df.filter(self.coarse_filter).join(
            buckets_df, join_condition, "left_semi"
        )

    @cached_property
    def coarse_filter(self) -> Column:
        """A predicate covering the buckets with a few position ranges, so a scan can skip files or use an index."""
        sorted_buckets = sorted(bucket for bucket in self.buckets if bucket is not None)
        gaps = sorted(
            (gap for gap in pairwise(sorted_buckets) if gap[1] - gap[0] > 1),
            key=lambda gap: gap[0] - gap[1],
        )
        bounds = [
            *sorted_buckets[:1],
            *(bound for gap in sorted(gaps[: _MAX_RANGES - 1]) for bound in gap),
            *sorted_buckets[-1:],
        ]
        range_filters = [
            self.position.between(first << self.shift, ((last + 1) << self.shift) - 1)
            for first, last in zip(bounds[::2], bounds[1::2], strict=True)
        ]
        return reduce(
            or_,
            range_filters,
            self.position.isNull() if None in self.buckets else F.lit(False),
        )


def find_mismatched_buckets(
    source_df: DataFrame,
    target_df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    *,
    leaf_rows: int = LEAF_ROWS,
    max_buckets: int = MAX_BUCKETS,
) -> MismatchedBuckets:
    """Return the buckets whose rows differ between two tables, comparing ``key`` and ``columns``.

    Scans the source key once, then both tables once. Leaf buckets have about ``leaf_rows`` rows. While more than
    ``max_buckets`` differ, they are rolled up a level to bound the data collected and broadcast. Coarser buckets
    include more matching rows but never hide a mismatch. A row with a null in its key cannot be matched and always
    counts as a mismatch. A difference is missed only if 64-bit hashes cancel by chance.
    """
    source_df, target_df = with_common_key_types(source_df, target_df, key)
    position, shift = _plan_leaf_buckets(source_df, key, leaf_rows)
    signed_dfs = [
        _hash_rows(
            df, other_df, key, columns, F.shiftright(position, shift)
        ).withColumn("sign", F.lit(sign))
        for df, other_df, sign in (
            (source_df, target_df, 1),
            (target_df, source_df, -1),
        )
    ]
    digests_df = (
        signed_dfs[0]
        .union(signed_dfs[1])
        .groupBy("bucket")
        .agg(_digests_match("hash").alias("agree"))
    )
    buckets_df, bucket_count = _stage_buckets(
        digests_df.filter("NOT agree").select("bucket")
    )
    while bucket_count > max_buckets and shift < _MAX_SHIFT:
        bits = min(_LEVEL_BITS, _MAX_SHIFT - shift)
        (buckets_df, bucket_count), shift = (
            _stage_buckets(
                buckets_df.selectExpr(f"bucket >> {bits} AS bucket").distinct()
            ),
            shift + bits,
        )
    return MismatchedBuckets(
        position,
        shift,
        buckets_df.toArrow()["bucket"].to_pylist() if bucket_count else [],
    )


def find_matching_columns(
    source_df: DataFrame,
    target_df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
) -> list[str]:
    """Return the ``columns`` whose values match in both tables for every key, scanning each table once.

    Integer widths may differ, but any other type mismatch excludes the column as unverified. A null in a key or an
    empty table excludes all columns. A difference is missed only if 64-bit hashes cancel by chance.
    """
    source_df, target_df = (
        df.withColumns(
            {
                name: column(name).cast("bigint")
                for name in columns_of_type(df, IntegralType)
            }
        )
        for df in (source_df, target_df)
    )
    same_type_columns = {
        name for name, _ in set(source_df.dtypes) & set(target_df.dtypes)
    }
    if not same_type_columns.issuperset(key) or not (
        names := [name for name in columns if name in same_type_columns]
    ):
        return []
    hashes = {
        f"hash_{index}": row_hash(source_df.select(*map(quoted, [*key, name])))
        for index, name in enumerate(names)
    }
    projection = [
        any_null(key).alias("unkeyed"),
        *[value.alias(alias) for alias, value in hashes.items()],
    ]
    signed_dfs = [
        df.select(F.lit(sign).alias("sign"), *projection)
        for df, sign in ((source_df, 1), (target_df, -1))
    ]
    return list(
        compress(
            names,
            signed_dfs[0]
            .union(signed_dfs[1])
            .agg(*map(_digests_match, hashes))
            .first(),
        )
    )


def _digests_match(hashes: str) -> Column:
    # Sum the 32-bit halves separately to avoid decimals. A sum that still overflows is null and counts as a mismatch.
    terms = ("1", f"{hashes} >> 32", f"{hashes} & {2**32 - 1}")
    return F.expr(
        " AND ".join(
            [
                *(f"try_sum(sign * ({term})) <=> 0" for term in terms),
                "NOT bool_or(unkeyed)",
            ]
        )
    )


def _plan_leaf_buckets(
    source_df: DataFrame, key: Sequence[str], leaf_rows: int
) -> tuple[Column, int]:
    """Return the key position expression and the leaf width in bits. Quartiles stop outliers from widening leaves."""
    typed_keys = [column(name).cast(source_df.schema[name].dataType) for name in key]
    if (
        numeric_key := _as_number(typed_keys[0], source_df.schema[key[0]].dataType)
    ) is not None:
        row_count, quartiles = source_df.agg(
            F.count("*"), F.percentile_approx(numeric_key, [0.25, 0.75], 100)
        ).first()
        if (
            quartiles
            and (width := 2 * (quartiles[1] - quartiles[0]) * leaf_rows / row_count)
            >= 1
        ):
            return numeric_key, min(int(math.log2(width)), _MAX_SHIFT)
    else:
        row_count = source_df.count()
    return F.xxhash64(*typed_keys), min(
        64 - (row_count // leaf_rows).bit_length(), _MAX_SHIFT
    )


def _as_number(value: Column, data_type: DataType) -> Column | None:
    if isinstance(data_type, IntegralType):
        return value.cast("bigint")
    if isinstance(data_type, DateType):
        return F.unix_date(value).cast("bigint")
    return F.unix_micros(value) if isinstance(data_type, TimestampType) else None


def _hash_rows(
    df: DataFrame,
    other_df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Hash each row. Columns with mismatched types are hashed as strings, as equal bits need not mean equal values."""
    mismatched_fields = [
        df.schema[name]
        for name in columns
        if dict(df.dtypes)[name] != dict(other_df.dtypes)[name]
    ]
    normalized_df = df.select(
        *map(quoted, dict.fromkeys([*key, *columns]))
    ).withColumns(
        {
            field.name: render(column(field.name), field.dataType)
            for field in mismatched_fields
        }
    )
    return normalized_df.select(
        bucket.alias("bucket"),
        row_hash(normalized_df).alias("hash"),
        any_null(key).alias("unkeyed"),
    )


def _stage_buckets(buckets_df: DataFrame) -> tuple[DataFrame, int]:
    return stage_with_count(
        buckets_df, create_scratch_folder(buckets_df.sparkSession, "digests")
    )
