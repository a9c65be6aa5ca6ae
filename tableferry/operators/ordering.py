"""Global row numbers, ranks and running totals without moving all rows to a single partition.

A window without a partition key sends the whole table to a single task. These operators instead
range-partition the table, number rows within each partition, and collect only the partition sizes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tableferry.execution import checkpoint, checkpoint_with_metrics
from tableferry.functions.columns import column, integer_array_literal, quoted
from tableferry.functions.dialects import NULLS_ARE_SMALLEST, sort_key
from tableferry.operators.joins import MIN_PIECE_ROWS, Lookup, hot_key_condition

# monotonically_increasing_id stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33


@dataclass(frozen=True)
class MaterializedOrder:
    """Rows checkpointed in their current order, so row numbers stay stable across reads."""

    stamped: DataFrame
    name: str
    row_count: int
    is_gapless: bool

    @classmethod
    def of(cls, sorted_df: DataFrame, name: str) -> MaterializedOrder:
        indexed_df, metrics = checkpoint_with_metrics(
            sorted_df.withColumn(name, F.monotonically_increasing_id()),
            count=F.count("*"),
            last=F.max(column(name)),
        )
        return cls(
            indexed_df,
            name,
            metrics["count"],
            metrics["last"] in (None, metrics["count"] - 1),
        )

    @cached_property
    def numbered(self) -> DataFrame:
        """The rows with 1-based row numbers. Triggers a Spark job if they span multiple partitions."""
        row_id = column(self.name)
        if self.is_gapless:
            return self.stamped.withColumn(self.name, row_id + 1)
        offset_df = _with_range_offsets(
            self.stamped.withColumn("__range", F.shiftright(row_id, _ROW_BITS)),
            F.count("*"),
        )
        position = F.col("__offset") + row_id.bitwiseAND(2**_ROW_BITS - 1) + 1
        return offset_df.withColumn(self.name, position).drop("__range", "__offset")


def with_position(
    rows: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a consecutive, 1-based global row number ordered by ``order_by``.

    Ties are broken by input partition ID, so heavily duplicated sort keys still spread
    across multiple range partitions.
    """
    sorted_df = rows.withColumn("__origin", F.spark_partition_id()).orderBy(
        *order_by, "__origin"
    )
    return MaterializedOrder.of(sorted_df.drop("__origin"), name).numbered


def with_running_total(
    rows: DataFrame, order_by: Sequence[Column | str], amount_col: str, name: str
) -> DataFrame:
    """Add the cumulative sum of the integer ``amount_col`` ordered by ``order_by``, including tied rows."""
    partitioned_df = checkpoint(
        rows.repartitionByRange(*order_by).withColumn("__range", F.spark_partition_id())
    )
    local_sum = F.sum(amount_col).over(Window.partitionBy("__range").orderBy(*order_by))
    offset_df = _with_range_offsets(partitioned_df, F.sum(amount_col))
    return offset_df.withColumn(name, F.col("__offset") + local_sum).drop(
        "__range", "__offset"
    )


def rank_rows(
    rows: DataFrame,
    value_col: str,
    tie_breakers: Sequence[str],
    *,
    descending: bool = False,
    dialect: str = "sqlite",
) -> DataFrame:
    """Add global ``rank``, ``dense_rank`` and ``row_position`` columns ordered by ``value_col``."""
    numbered_df = with_position(
        rows,
        [sort_key(column(value_col), dialect, descending), *tie_breakers],
        "row_position",
    )
    ranks_df = numbered_df.groupBy(quoted(value_col)).agg(
        F.min("row_position").alias("rank")
    )
    return Lookup.of(with_position(ranks_df, ["rank"], "dense_rank")).join_to(
        numbered_df, [value_col], "inner", null_safe=True
    )


def positions_by_dialect(
    rows: DataFrame,
    value_col: str,
    tie_breakers: Sequence[str],
    dialects: Sequence[str],
) -> DataFrame:
    """Return each row once per ``dialect``, with its ``asc_position`` and ``desc_position`` by ``value_col``.

    Ties are ordered by ``tie_breakers`` ascending in both directions. Every ordering contains the same
    runs of equal values, so the data is sorted once and the other positions are derived arithmetically.
    """
    numbered_df = with_position(
        rows, [column(value_col).asc_nulls_first(), *tie_breakers], "__place"
    )
    run_bounds = Lookup.of(
        numbered_df.groupBy(quoted(value_col)).agg(
            F.min("__place").alias("__from"), F.max("__place").alias("__to")
        )
    )
    is_null = column(value_col).isNull()
    counts_df = run_bounds.rows.agg(
        F.max("__to"), F.max(F.when(is_null, F.col("__to")))
    )
    row_count, null_count = (count or 0 for count in counts_df.first())

    asc_position = F.col("__place")
    desc_position = row_count - F.col("__to") + asc_position - F.col("__from") + 1
    nulls_last_shift = F.when(is_null, row_count - null_count).otherwise(-null_count)
    position_structs = []
    for dialect in dialects:
        shift = F.lit(0) if NULLS_ARE_SMALLEST[dialect] else nulls_last_shift
        position_structs.append(
            F.struct(
                F.lit(dialect).alias("dialect"),
                (asc_position + shift).alias("asc_position"),
                (desc_position - shift).alias("desc_position"),
            )
        )
    joined_df = run_bounds.join_to(numbered_df, [value_col], "inner", null_safe=True)
    return joined_df.select(
        *map(quoted, rows.columns), F.inline(F.array(*position_structs))
    )


def top_ranked(
    rows: DataFrame,
    groups: Sequence[str],
    value_col: str,
    n: int,
    name: str = "rank",
    *,
    all_groups_large: bool = False,
    min_piece_rows: int = MIN_PIECE_ROWS,
) -> DataFrame:
    """Return the rows with rank at most ``n`` in their group, by ``value_col`` descending with nulls last.

    Skewed groups are first ranked per input partition. Their final ranks are computed from at most ``n``
    rows per partition and joined back, so even a group in which all rows tie is never sent to a single
    task. ``all_groups_large`` treats every group as skewed and skips the hot key detection pass.
    """
    sort_cols = [column(value_col).desc_nulls_last()]
    group_cols = [quoted(group) for group in groups]
    if isinstance(rows.schema[value_col].dataType, DecimalType):
        # Sorting by the double first gives the same order, but most comparisons avoid decoding a wide decimal.
        sort_cols.insert(0, column(value_col).cast("double").desc_nulls_last())
    group_window = Window.partitionBy(*group_cols).orderBy(sort_cols)
    is_hot_key = (
        F.lit(True)
        if all_groups_large
        else hot_key_condition(rows, groups, min_piece_rows)
    )
    if is_hot_key is None:
        return rows.withColumn(name, F.rank().over(group_window)).filter(
            column(name) <= n
        )

    local_top_df = checkpoint(
        rows.withColumn("__piece", F.when(is_hot_key, F.spark_partition_id()))
        .withColumn(
            name,
            F.rank().over(
                Window.partitionBy(*group_cols, "__piece").orderBy(sort_cols)
            ),
        )
        .filter(column(name) <= n)
        .drop("__piece")
    )
    candidates_df = local_top_df.filter(is_hot_key).drop(name)
    ranks_df = (
        candidates_df.select(
            *group_cols,
            quoted(value_col),
            F.row_number().over(group_window).alias("__place"),
        )
        .filter(F.col("__place") <= n)
        .groupBy(*group_cols, quoted(value_col))
        .agg(F.min("__place").alias(name))
    )
    skewed_top_df = Lookup.of(ranks_df).join_to(
        candidates_df, [*groups, value_col], "inner", null_safe=True
    )
    return local_top_df.filter(~is_hot_key).unionByName(skewed_top_df)


def get_page(
    rows: DataFrame, order_by: Sequence[Column | str], size: int, skip: int = 0
) -> DataFrame:
    """Return ``size`` rows at offset ``skip`` in a total order, with the 1-based row number in ``place``."""
    head_df = rows.orderBy(*order_by).limit(skip + size)
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return head_df.select(row_number.alias("place"), "*").filter(F.col("place") > skip)


def compute_range_offsets(
    partitioned_df: DataFrame, partition_col: str, size: Column
) -> list[int]:
    """Return the total ``size`` of all preceding partitions for each 0-based ID in ``partition_col``."""
    sizes = dict(partitioned_df.groupBy(partition_col).agg(size).collect())
    return list(
        accumulate(
            (
                sizes.get(partition_id) or 0
                for partition_id in range(max(sizes, default=0))
            ),
            initial=0,
        )
    )


def _with_range_offsets(partitioned_df: DataFrame, size: Column) -> DataFrame:
    offsets = integer_array_literal(
        compute_range_offsets(partitioned_df, "__range", size)
    )
    return partitioned_df.withColumn("__offset", offsets[F.col("__range").cast("int")])
