"""Primary key inference and surrogate key generation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.execution import create_local_df
from tableferry.functions.columns import column, quoted, row_hash, text_literal
from tableferry.operators.ordering import with_position
from tableferry.operators.sizing import KEY_NAME_ENDINGS

# 2^13 HLL buckets give a standard error of 1.2%, so a true key is almost never estimated below 90% distinct.
_SKETCH_BITS = 13
_SKETCH_GROUPS = 64
_SHORTLIST_SHARE = 0.9
_SHORTLIST_SLACK = 2


def list_key_candidates(
    columns: Sequence[str], max_columns: int = 1
) -> list[tuple[str, ...]]:
    """List column combinations in order of preference: fewest columns, most key-like names, then leftmost."""
    candidates = [
        combo
        for size in range(1, max_columns + 1)
        for combo in combinations(columns, size)
    ]
    return sorted(
        candidates,
        key=lambda names: (
            len(names),
            -sum(name.lower().endswith(KEY_NAME_ENDINGS) for name in names),
        ),
    )


def shortlist_keys(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's cardinality and flag the columns that may be a key.

    Only HyperLogLog sketches are shuffled, and they are merged in two stages so that no task
    receives a sketch from every partition.
    """
    sketches_sql = ", ".join(
        f"struct({text_literal(name)} AS column_name, count({quoted(name)}) AS filled, "
        f"hll_sketch_agg(nvl2({quoted(name)}, xxhash64({quoted(name)}), NULL), {_SKETCH_BITS}) AS sketch)"
        for name in columns
    )
    per_group = (
        rows.withColumn("__group", F.spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("__group")
        .agg(F.count("*").alias("size"), F.expr(f"array({sketches_sql}) AS sketches"))
        .select("size", F.inline("sketches"))
    )
    # An empty table produces no groups, but every column must still be reported.
    zero_counts = create_local_df(
        rows.sparkSession,
        [(name, 0, 0) for name in columns],
        "column_name string, size bigint, filled bigint",
    )
    per_column = per_group.unionByName(zero_counts, allowMissingColumns=True).groupBy(
        "column_name"
    )
    estimates = per_column.agg(
        F.expr("sum(size) AS total_rows"),
        F.expr("sum(size - filled) AS null_cells"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_estimate"),
    )
    nearly_unique = (
        f"distinct_estimate >= {_SHORTLIST_SHARE} * total_rows - {_SHORTLIST_SLACK}"
    )
    return estimates.withColumn(
        "shortlisted", F.expr(f"total_rows > 0 AND null_cells = 0 AND {nearly_unique}")
    )


def infer_keys(
    rows: DataFrame, columns: Sequence[str], max_columns: int = 1
) -> DataFrame:
    """Check every combination of up to ``max_columns`` columns with exact counts, and propose the best key.

    Returns one row per ``candidate``, with ``null_rows``, ``distinct_values``, ``is_key`` and ``proposed``.
    Candidates are checked in order of size. Any superset of a duplicate-free candidate is also
    duplicate-free, so its distinct count needs no shuffle.
    """
    candidates = list_key_candidates(columns, max_columns)
    total, *counts = rows.agg(
        F.count("*"), *[F.count_if(_all_not_null(names)) for names in candidates]
    ).first()
    non_null, distinct = dict(zip(candidates, counts, strict=True)), {}
    for _, same_size in groupby(candidates, key=len):
        unique_sets = [
            set(names) for names, count in distinct.items() if count == non_null[names]
        ]
        if to_check := [
            names
            for names in same_size
            if not any(subset <= set(names) for subset in unique_sets)
        ]:
            distinct |= _distinct_counts(rows, to_check)
    distinct = non_null | distinct
    keys = [names for names in candidates if 0 < total == distinct[names]]
    return create_local_df(
        rows.sparkSession,
        [
            (
                ",".join(key),
                total - non_null[key],
                distinct[key],
                key in keys,
                key in keys[:1],
            )
            for key in candidates
        ],
        "candidate string, null_rows bigint, distinct_values bigint, is_key boolean, proposed boolean",
    )


def propose_key(rows: DataFrame, columns: Sequence[str]) -> str | None:
    """Return the best single-column key, or None. Shortlisted columns are checked exactly until one is unique."""
    if not columns:
        return None
    shortlisted = {
        row.column_name
        for row in shortlist_keys(rows, columns).filter("shortlisted").collect()
    }
    candidates = [name for name in columns if name in shortlisted]
    return next(
        (
            name
            for (name,) in list_key_candidates(candidates)
            if not has_duplicates(rows, [name])
        ),
        None,
    )


def has_duplicates(rows: DataFrame, key: Sequence[str]) -> bool:
    """Return whether any key value occurs more than once."""
    return (
        not rows.groupBy(*map(quoted, key))
        .agg(F.count("*").alias("__rows"))
        .filter("__rows > 1")
        .isEmpty()
    )


def add_surrogate_key(
    rows: DataFrame, order_by: Sequence[str] = (), name: str = "generated_id"
) -> DataFrame:
    """Add consecutive IDs starting at 1, ordered by ``order_by`` ascending with nulls first.

    Ties are broken by a hash of the whole row, so IDs depend on the table's content and
    not on its partitioning or row order.
    """
    hashed = rows.withColumn("__hash", row_hash(rows))
    numbered = with_position(hashed, [*map(column, order_by), "__hash"], name)
    return numbered.select(*map(quoted, [name, *rows.columns]))


def _distinct_counts(
    rows: DataFrame, candidates: Sequence[tuple[str, ...]]
) -> dict[tuple[str, ...], int]:
    """Count each candidate's distinct values in a single scan, excluding values that contain a null."""
    columns = list(dict.fromkeys(name for names in candidates for name in names))
    grouping_sets = [list(map(quoted, names)) for names in candidates]
    grouped = rows.groupingSets(grouping_sets, *map(quoted, columns)).agg(
        F.grouping_id().alias("__left_out")
    )

    def count_distinct(names: tuple[str, ...]) -> Column:
        grouping_id = int("".join("0" if name in names else "1" for name in columns), 2)
        return F.count_if((F.col("__left_out") == grouping_id) & _all_not_null(names))

    return dict(
        zip(
            candidates,
            grouped.agg(*map(count_distinct, candidates)).first(),
            strict=True,
        )
    )


def _all_not_null(names: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))
