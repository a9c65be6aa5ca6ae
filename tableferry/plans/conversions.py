"""Cleaning steps and parsers available to plans, and the projection that applies a table plan."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions import booleans, nulls, parsing
from tableferry.functions.columns import column, matching_labels, quoted
from tableferry.functions.json_text import to_json_text, valid_json
from tableferry.functions.temporal import wall_clock
from tableferry.functions.text import drop_carriage_returns, strip
from tableferry.operators.constraints import REASONS, is_rejected
from tableferry.plans.plan import TablePlan

MALFORMED = "malformed_values"
VALIDATION_COLUMNS = (REASONS, MALFORMED)
# Extra validation column for keys that can collide under the target's collation: the loaded key a rejected key matches.
COLLIDES_WITH = "collides_with"

STEPS: dict[str, Callable[[Column], Column]] = {
    "strip": strip,
    "drop_carriage_returns": drop_carriage_returns,
    "null_empty": nulls.null_empty,
    "null_empty_or_word": nulls.null_empty_or_word,
    "null_marker": nulls.null_marker,
    "null_padded_marker": nulls.null_padded_marker,
    "null_broad": nulls.null_broad,
    "null_special_float_text": nulls.null_special_float_text,
    "null_non_finite": nulls.null_non_finite,
    "widen_integer": lambda col: col.cast("bigint"),
    "widen_float": lambda col: col.cast("double"),
    "bool_to_bit": booleans.bool_to_bit,
    "utc_wall_clock": wall_clock,
    "to_json": to_json_text,
    "to_text": lambda col: col.cast("string"),
}


class Reader(NamedTuple):
    """Parser for the type ``family``. Invalid input yields null; ``blank`` replaces values nulled by cleaning."""

    parse: Callable[[Column], Column]
    family: str
    blank: int | None = None


READERS = {
    "integer": Reader(parsing.parse_integer, "bigint"),
    "number": Reader(parsing.parse_number, "double"),
    "float": Reader(parsing.parse_float, "double"),
    "exact_number": Reader(parsing.parse_exact_number, "double"),
    "date": Reader(parsing.parse_date, "date"),
    "instant": Reader(parsing.parse_instant, "timestamp"),
    "wall_clock": Reader(parsing.parse_wall_clock, "timestamp_ntz"),
    "truthy": Reader(booleans.is_truthy, "boolean"),
    "flag": Reader(booleans.parse_flag, "boolean"),
    "zero_or_one": Reader(booleans.parse_zero_or_one, "boolean"),
    "bit": Reader(booleans.parse_bit, "tinyint", blank=0),
    "json": Reader(valid_json, "nested"),
    "hex": Reader(parsing.parse_hex, "binary"),
}


def convert_table(df: DataFrame, plan: TablePlan) -> DataFrame:
    """Clean, parse and rename the columns of a batch or streaming DataFrame without dropping rows.

    Two validation columns follow the target columns: the row's rejection reasons and, for
    rejected rows, a JSON object with the raw values that failed to parse.
    """
    clean_cols = {
        f"clean_{i}": reduce(
            lambda col, step: STEPS[step](col), col_plan.steps, column(col_plan.source)
        )
        for i, col_plan in enumerate(plan.columns)
    }
    to_parse = {
        i: col_plan for i, col_plan in enumerate(plan.columns) if col_plan.reader
    }
    raw_cols = {f"raw_{i}": column(col_plan.source) for i, col_plan in to_parse.items()}
    # Use separate projections so that each cleaned and parsed value is evaluated only once.
    staged_df = df.select(
        *[col.alias(name) for name, col in (clean_cols | raw_cols).items()]
    ).withColumns(
        {
            f"value_{i}": _parse_column(READERS[col_plan.reader], i)
            for i, col_plan in to_parse.items()
        }
    )

    aliases = {
        col_plan.name: f"value_{i}" if col_plan.reader else f"clean_{i}"
        for i, col_plan in enumerate(plan.columns)
    }
    reasons, malformed = {}, []
    for i, col_plan in enumerate(plan.columns):
        failed = "false"
        if col_plan.reader and not col_plan.lenient:
            failed = f"clean_{i} IS NOT NULL AND value_{i} IS NULL"
            reasons[f"malformed:{col_plan.name}"] = F.expr(failed)
            malformed.append(
                F.expr(f"if({failed}, raw_{i}, NULL) AS {quoted(col_plan.name)}")
            )
        if col_plan.name in plan.primary_key or col_plan.limits.required:
            violation = (
                "null_key" if col_plan.name in plan.primary_key else "null_value"
            )
            reasons[f"{violation}:{col_plan.name}"] = F.expr(
                f"{aliases[col_plan.name]} IS NULL AND NOT ({failed})"
            )
        if col_plan.limits.max_length is not None:
            reasons[f"too_long:{col_plan.name}"] = (
                F.length(aliases[col_plan.name]) > col_plan.limits.max_length
            )
    malformed_json = (
        F.when(is_rejected(), F.to_json(F.struct(*malformed)))
        if malformed
        else F.lit(None).cast("string")
    )
    return (
        staged_df.withColumn(REASONS, matching_labels(reasons))
        .withColumn(MALFORMED, malformed_json)
        .selectExpr(
            *[f"{alias} AS {quoted(name)}" for name, alias in aliases.items()],
            *VALIDATION_COLUMNS,
        )
    )


def accepted_rows(converted_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the validation columns."""
    return converted_df.filter(~is_rejected()).drop(*VALIDATION_COLUMNS, COLLIDES_WITH)


def _parse_column(reader: Reader, index: int) -> Column:
    parsed = reader.parse(F.col(f"clean_{index}"))
    if reader.blank is None:
        return parsed
    nulled_by_cleaning = F.expr(f"raw_{index} IS NOT NULL AND clean_{index} IS NULL")
    return F.when(
        nulled_by_cleaning, F.lit(reader.blank).cast(reader.family)
    ).otherwise(parsed)
