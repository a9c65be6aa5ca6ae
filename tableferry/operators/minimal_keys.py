"""Discovery of all minimal keys of a table, of any width, without testing every column combination.

Every key must include a column from each difference set, the columns in which two rows differ. Candidates are
therefore the minimal hitting sets of the known difference sets, as in Birnick et al., "Hitting Set Enumeration with
Partial Information for Unique Column Combination Discovery" (2020). Spark validates them against all rows, and each
failure yields more difference sets. Only column sets and a sample of hashes are collected to the driver.

The search runs on progressively larger samples, ending with the full table. Each sample is first filtered to the
few rows that collide on a key found in the previous one, and only those rows are shuffled per candidate.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from tableferry.execution import (
    checkpoint,
    stage_with_count,
    stage_with_metrics,
    create_local_df,
)
from tableferry.functions.columns import column, quoted
from tableferry.operators.clash_screening import find_possible_duplicates
from tableferry.operators.hitting_sets import members, minimal_hitting_sets
from tableferry.operators.joins import Lookup
from tableferry.operators.sizing import KEY_NAME_ENDINGS
from tableferry.storage import create_scratch_folder

CANDIDATES_PER_PASS = 128
SAMPLE_ROWS = 4096
MAX_BROADCAST_COLLISIONS = 2**20

_SAMPLE_GROWTH = 16
_MIN_TASK_ROWS = 4096
_COUNTEREXAMPLES_PER_CANDIDATE = 64
_SAMPLED_DIFFERENCES = 4096


def minimal_keys(
    rows: DataFrame,
    *,
    candidates_per_pass: int = CANDIDATES_PER_PASS,
    sample_rows: int = SAMPLE_ROWS,
) -> list[tuple[str, ...]]:
    """Return all unique, non-null column combinations that have no unique proper subset.

    Keys are ranked by fewest columns, most key-like names, then leftmost. Values are compared exactly, except that NaN
    equals NaN and -0.0 equals 0.0. A table that is empty or has duplicate rows has no key. Samples starting
    at about ``sample_rows`` rows prune invalid candidates cheaply and never affect the result.
    """
    total, *non_null_counts = rows.agg(
        F.count("*"), *[F.count(quoted(name)) for name in rows.columns]
    ).first()
    if not (
        fields := [
            field
            for field, count in zip(rows.schema, non_null_counts, strict=True)
            if 0 < count == total
        ]
    ):
        return []
    table = rows.select(
        *[
            _to_comparable(column(f.name), f.dataType).alias(f"c{i}")
            for i, f in enumerate(fields)
        ]
    )
    diff_sets = {2 ** len(fields) - 1} | _neighbour_difference_sets(
        table.sample(min(1.0, sample_rows / total), 0)
    )
    levels = (
        int(math.log(max(total / sample_rows, 1), _SAMPLE_GROWTH)) if sample_rows else 0
    )
    # Each row is processed once per candidate, so even a small table is worth repartitioning.
    max_partitions = max(
        table.rdd.getNumPartitions(), rows.sparkSession.sparkContext.defaultParallelism
    )
    valid_keys: set[int] = set()
    for fraction in (_SAMPLE_GROWTH**-level for level in range(levels, -1, -1)):
        if 0 in diff_sets:
            return []
        sample = table.sample(float(fraction), 0)
        sample, row_count = (
            _find_suspected_duplicates(sample, valid_keys)
            if valid_keys
            else (sample, fraction * total)
        )
        if row_count:
            repartitioned = checkpoint(
                sample.repartition(
                    min(max_partitions, math.ceil(row_count / _MIN_TASK_ROWS))
                )
            )
            valid_keys, diff_sets = _search_minimal_keys(
                repartitioned, diff_sets, candidates_per_pass
            )
    keys = [
        tuple(fields[index].name for index in indices)
        for indices in sorted(map(members, valid_keys))
    ]
    return sorted(
        keys,
        key=lambda key: (
            len(key),
            -sum(name.lower().endswith(KEY_NAME_ENDINGS) for name in key),
        ),
    )


def build_key_report(rows: DataFrame) -> DataFrame:
    """Report the :func:`minimal_keys` as ``key_columns`` and ``width``, flagging the best as ``proposed``."""
    records = [
        (",".join(key), len(key), not rank)
        for rank, key in enumerate(minimal_keys(rows))
    ]
    return create_local_df(
        rows.sparkSession, records, "key_columns string, width int, proposed boolean"
    )


def _find_suspected_duplicates(
    table: DataFrame, keys: set[int]
) -> tuple[DataFrame, int]:
    """Return the rows that may be duplicates on any of ``keys`` or a superset of one, and their count."""
    spark = table.sparkSession
    with_ids = table.withColumn("number", F.monotonically_increasing_id())
    staged, total = stage_with_count(with_ids, create_scratch_folder(spark, "numbered"))
    hashed = staged.selectExpr(
        "number",
        *[
            f"xxhash64({_hash_input_sql(field)}) AS {field.name}"
            for field in table.schema
        ],
    )
    row_ids, count = stage_with_count(
        find_possible_duplicates(hashed, total, keys),
        create_scratch_folder(spark, "suspects"),
    )
    id_lookup = F.broadcast(row_ids) if count <= MAX_BROADCAST_COLLISIONS else row_ids
    return staged.join(id_lookup, "number", "left_semi").drop("number"), count


def _search_minimal_keys(
    table: DataFrame, diff_sets: set[int], candidates_per_pass: int
) -> tuple[set[int], set[int]]:
    """Return the minimal keys of ``table`` that also hit all of ``diff_sets``, and the updated difference sets."""
    valid_keys: set[int] = set()
    while True:
        untested = (
            candidate
            for candidate in minimal_hitting_sets(diff_sets)
            if candidate not in valid_keys
        )
        if not (candidates := list(islice(untested, candidates_per_pass))):
            return valid_keys, diff_sets
        new_sets, possible_duplicates = _validate_candidates(table, candidates)
        # If none are left untested, later candidates are supersets of these, so only colliding rows can collide again.
        if next(untested, None) is None:
            table = possible_duplicates
        valid_keys, diff_sets = (
            valid_keys | set(_filter_viable_candidates(candidates, new_sets)),
            diff_sets | new_sets,
        )


def _validate_candidates(
    table: DataFrame, candidates: Sequence[int], seed: int = 0
) -> tuple[set[int], DataFrame]:
    """Return difference sets that rule out every non-unique candidate, and a superset of the colliding rows.

    On very large tables some fingerprints collide by chance. The affected candidates are retried with a new seed.
    """
    collisions, collision_count, colliding_indices = _clashes(table, candidates, seed)
    if not collision_count:
        return set(), table.limit(0)
    if collision_count <= MAX_BROADCAST_COLLISIONS:
        table = _find_colliding_rows(table, candidates, seed, collisions)
    diff_sets = _collision_difference_sets(table, candidates, seed, collisions)
    if unresolved := _filter_viable_candidates(
        [candidates[index] for index in colliding_indices], diff_sets
    ):
        diff_sets |= _validate_candidates(table, unresolved, seed + 1)[0]
    return diff_sets, table


def _filter_viable_candidates(
    candidates: Sequence[int], diff_sets: set[int]
) -> list[int]:
    return [
        candidate
        for candidate in candidates
        if all(candidate & diff_set for diff_set in diff_sets)
    ]


def _to_comparable(value: Column, data_type: DataType) -> Column:
    """Recursively convert maps to sorted arrays of entries, since Spark cannot hash or order maps."""
    if "map<" not in data_type.simpleString():
        return value
    if isinstance(data_type, MapType):
        return F.sort_array(
            F.map_entries(
                F.transform_values(
                    value, lambda _, v: _to_comparable(v, data_type.valueType)
                )
            )
        )
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _to_comparable(element, data_type.elementType)
        )
    fields = [
        _to_comparable(value[field.name], field.dataType).alias(field.name)
        for field in data_type
    ]
    return F.when(value.isNotNull(), F.struct(*fields))


def _hashes(table: DataFrame, seed: int) -> str:
    return f"array({', '.join(f'xxhash64({seed}, {_hash_input_sql(field)})' for field in table.schema)})"


def _hash_input_sql(field: StructField) -> str:
    """Return a field's SQL hash arguments. Nested values also include their JSON, since hashing skips inner nulls."""
    is_nested = isinstance(field.dataType, ArrayType | StructType)
    return (
        f"{field.name}, replace(to_json({field.name}), '-0.0', '0.0')"
        if is_nested
        else field.name
    )


def _compute_fingerprints(
    table: DataFrame, candidates: Sequence[int], seed: int, *passthrough_cols: str
) -> DataFrame:
    """Emit each row once per ``candidate``, with a ``fingerprint`` hash of that candidate's columns."""
    width = max(candidate.bit_count() for candidate in candidates)
    padded_indices = json.dumps(
        [(members(candidate) * width)[:width] for candidate in candidates]
    )
    # Referencing the hashes here makes Spark compute them once per row rather than once per candidate.
    candidates_sql = f"if(size(hashes) > 0, from_json('{padded_indices}', 'array<array<int>>'), NULL)"
    hash_args = ", ".join(f"hashes[places[{index}]]" for index in range(width))
    return (
        table.selectExpr(
            f"{_hashes(table, seed)} AS hashes",
            f"struct({', '.join(passthrough_cols)}) AS kept",
        )
        .selectExpr("*", f"posexplode({candidates_sql}) AS (candidate, places)")
        .selectExpr("candidate", f"xxhash64({hash_args}) AS fingerprint", "kept.*")
    )


def _clashes(
    table: DataFrame, candidates: Sequence[int], seed: int
) -> tuple[DataFrame, int, list[int]]:
    """Return duplicate fingerprints, their count, and the affected candidates' indices. Other candidates are keys."""
    counts = (
        _compute_fingerprints(table, candidates, seed)
        .groupBy("candidate", "fingerprint")
        .agg(F.count("*").alias("rows"))
    )
    folder = create_scratch_folder(table.sparkSession, "clashes")
    collisions, metrics = stage_with_metrics(
        counts.filter("rows > 1"),
        folder,
        count=F.count("*"),
        of=F.collect_set("candidate"),
    )
    return collisions, metrics["count"], metrics["of"]


def _find_colliding_rows(
    table: DataFrame, candidates: Sequence[int], seed: int, collisions: DataFrame
) -> DataFrame:
    with_ids = _compute_fingerprints(
        table,
        candidates,
        seed,
        *table.columns,
        "monotonically_increasing_id() AS number",
    )
    colliding_rows = with_ids.join(
        F.broadcast(collisions), ["candidate", "fingerprint"], "left_semi"
    )
    return checkpoint(
        colliding_rows.select(*table.columns, "number").distinct().drop("number")
    )


def _collision_difference_sets(
    table: DataFrame, candidates: Sequence[int], seed: int, collisions: DataFrame
) -> set[int]:
    """Return difference sets of colliding rows, compared by value so a hash collision cannot rule out a valid key."""
    rank = F.row_number().over(
        Window.partitionBy("candidate").orderBy("rows", "fingerprint")
    )
    sampled = Lookup.of(
        collisions.withColumn("place", rank).filter(
            F.col("place") <= _COUNTEREXAMPLES_PER_CANDIDATE
        )
    )
    fingerprints = _compute_fingerprints(
        table, candidates, seed, f"struct({', '.join(table.columns)}) AS row"
    )
    grouped = sampled.join_to(
        fingerprints, ["candidate", "fingerprint"], "inner"
    ).groupBy("candidate", "fingerprint")
    return _collect_bitmasks(
        _find_differing_columns(
            grouped.agg(F.min("row").alias("row"), F.max("row").alias("other")),
            table.columns,
        )
    )


def _neighbour_difference_sets(sample: DataFrame) -> set[int]:
    """Return the smallest difference sets between adjacent rows, sorting by each rotation of the column hashes."""
    width = len(sample.columns)
    rotations = sample.selectExpr(
        "struct(*) AS row", f"{_hashes(sample, 0)} AS hashes"
    ).selectExpr("*", f"explode(sequence(1, {width})) AS start")
    window_sql = (
        f"PARTITION BY start ORDER BY slice(concat(hashes, hashes), start, {width})"
    )
    pairs = rotations.selectExpr(
        "row", f"lag(row) OVER ({window_sql}) AS other"
    ).filter("other IS NOT NULL")
    return _collect_bitmasks(
        _find_differing_columns(pairs, sample.columns)
        .sort(F.size("places"), "places")
        .limit(_SAMPLED_DIFFERENCES)
    )


def _find_differing_columns(pairs: DataFrame, columns: Sequence[str]) -> DataFrame:
    indices_sql = ", ".join(
        f"if(row.{name} = other.{name}, -1, {index})"
        for index, name in enumerate(columns)
    )
    return pairs.selectExpr(
        f"array_remove(array({indices_sql}), -1) AS places"
    ).distinct()


def _collect_bitmasks(diff_sets: DataFrame) -> set[int]:
    return {sum(1 << index for index in indices) for (indices,) in diff_sets.collect()}
