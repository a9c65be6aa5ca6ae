"""Resume interrupted loads and repair targets that have drifted from the source.

An interrupted parallel load leaves an arbitrary subset of the source rows, so missing rows are derived
from the target's contents rather than an offset. This also makes these operations safe to retry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from tableferry.errors import VerificationError
from tableferry.execution import checkpoint, stage_with_count
from tableferry.functions.columns import NESTED_TYPES, column, quoted
from tableferry.operators.digests import find_mismatched_buckets
from tableferry.operators.joins import Lookup
from tableferry.operators.reconcile import count_copies, require_same_rows
from tableferry.sinks.target import Target
from tableferry.storage import create_scratch_folder

COPIES_PER_CHUNK = 100_000


def resume_rows(
    source_df: DataFrame, target: Target, table: str, key_columns: Sequence[str]
) -> int:
    """Append source rows whose key is missing from the target table, and return the number appended.

    The key must be non-null and unique in the source. Existing target rows are never modified.
    """

    def get_missing_rows() -> DataFrame:
        target_keys_df = target.read(table).select(*map(quoted, key_columns)).distinct()
        return source_df.join(target_keys_df, list(key_columns), "left_anti")

    appended_count = target.append(table, get_missing_rows())
    if not get_missing_rows().isEmpty():
        raise VerificationError(f"{table} still lacks keys of the source")
    return appended_count


def resume_rows_keyless(
    source_df: DataFrame,
    target: Target,
    table: str,
    copies_per_piece: int = COPIES_PER_CHUNK,
) -> DataFrame:
    """Append rows until each occurs at least as often in the target table as in the source.

    Returns each distinct appended row with ``source_copies``, ``copies_before`` and ``appended``.
    To avoid skew, a row's missing copies are spread across tasks in chunks of ``copies_per_piece``.
    """
    missing_counts_df = checkpoint(
        count_copies(source_df, target.read(table))
        .withColumnRenamed("target_copies", "copies_before")
        .withColumn("appended", F.col("source_copies") - F.col("copies_before"))
        .filter("appended > 0")
    )
    columns = [quoted(name) for name in source_df.columns]
    remainders_df = missing_counts_df.selectExpr(
        *columns, f"int(appended % {copies_per_piece}) AS __copies"
    )
    chunks_df = (
        missing_counts_df.filter(F.col("appended") >= copies_per_piece)
        .selectExpr(
            *columns,
            f"explode(sequence(1, appended div {copies_per_piece})) AS __piece",
        )
        .repartition(
            int(source_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *columns,
            "__piece",
        )
        .selectExpr(*columns, f"{copies_per_piece} AS __copies")
    )
    copies_df = remainders_df.unionByName(chunks_df).selectExpr(
        *columns, "explode(array_repeat(true, __copies)) AS __copy"
    )
    target.append(table, copies_df.drop("__copy"))
    return missing_counts_df


def cast_to_sent_schema(target_df: DataFrame, write_schema: StructType) -> DataFrame:
    """Cast target rows to the schema they were written with, since a database may return a different one.

    A value that does not fit the original type raises an error, so it cannot falsely compare equal to another.
    """

    def cast_field(field: StructField) -> Column:
        value = column(field.name)
        stored_type = target_df.schema[field.name].dataType
        if stored_type.simpleString() == field.dataType.simpleString():
            return value
        is_json = isinstance(field.dataType, NESTED_TYPES) and isinstance(
            stored_type, StringType
        )
        cast_value = (
            F.from_json(value, field.dataType)
            if is_json
            else value.try_cast(field.dataType)
        )
        is_valid = (
            cast_value.try_cast(stored_type) == value
            if isinstance(stored_type, NumericType)
            else cast_value.isNotNull()
        )
        error = F.raise_error(
            f"the target's {field.name} holds a value that is no {field.dataType.simpleString()}"
        )
        return (
            F.when(value.isNull() | is_valid, cast_value)
            .otherwise(error)
            .alias(field.name)
        )

    return target_df.select(*map(cast_field, write_schema.toNullable()))


def find_missing_rows(
    source_df: DataFrame, target_df: DataFrame, key_columns: Sequence[str] = ()
) -> DataFrame:
    """Return rows missing from a partially loaded table, by anti join on the key or ``exceptAll`` if there is none."""
    if not key_columns:
        return source_df.exceptAll(cast_to_sent_schema(target_df, source_df.schema))
    target_keys_df = cast_to_sent_schema(
        target_df, source_df.select(*map(quoted, key_columns)).schema
    ).distinct()
    return source_df.join(target_keys_df, list(key_columns), "left_anti").select(
        *map(quoted, source_df.columns)
    )


def sync_target(
    source_df: DataFrame,
    target: Target,
    table: str,
    key_columns: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Patch the target table so that it contains each source row exactly once and no other rows.

    The source must have the table's columns and a non-null, unique key. If a key has exactly one target row
    and it matches the source on ``value_columns``, that row is left unchanged, including its metadata columns.
    Returns every key from either side with its ``action`` and ``rows_before``.

    Only rows in buckets with mismatched digests are joined. A database target modifies only the changed rows,
    a folder target rewrites only files with removed rows, and a table that is already in sync is not written.
    """
    keys = [quoted(name) for name in key_columns]
    expected_df = source_df.select(*keys, *map(quoted, value_columns))
    target_df = cast_to_sent_schema(target.read(table), expected_df.schema)
    mismatches = find_mismatched_buckets(
        source_df, target_df, key_columns, value_columns
    )
    # Partial aggregation collapses each key's rows before the shuffle, so hot keys cannot skew the join.
    target_agg_df = (
        mismatches.rows_of(target_df)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("__before"),
            F.first(F.struct(*map(quoted, value_columns))).alias("__found"),
        )
    )
    action = (
        F.when(F.isnull("__before"), "insert")
        .when(F.isnull("__wanted"), "delete")
        .when(
            (F.col("__before") > 1)
            | ~F.struct(*map(quoted, value_columns)).eqNullSafe(F.col("__found")),
            "replace",
        )
    )
    joined_df = (
        mismatches.rows_of(source_df)
        .withColumn("__wanted", F.lit(True))
        .join(target_agg_df, list(key_columns), "full")
    )
    changes_df = (
        joined_df.withColumn("__action", action)
        .filter("__action IS NOT NULL")
        .drop("__wanted", "__found")
    )
    changes_df, change_count = stage_with_count(
        changes_df, create_scratch_folder(source_df.sparkSession, "merge")
    )
    if change_count:
        upserts_df = changes_df.filter("__action <> 'delete'").drop(
            "__action", "__before"
        )
        target.patch(
            table,
            Lookup.of(changes_df.filter("__action <> 'insert'").select(keys)),
            upserts_df,
        )
        require_same_rows(
            expected_df,
            cast_to_sent_schema(target.read(table), expected_df.schema),
            table,
        )

    unchanged_keys_df = source_df.select(keys).join(
        changes_df.select(keys), list(key_columns), "left_anti"
    )
    changed_keys_df = changes_df.selectExpr(
        *keys, "__action AS action", "coalesce(__before, 0) AS rows_before"
    )
    return changed_keys_df.union(unchanged_keys_df.selectExpr(*keys, "'keep'", "1L"))
