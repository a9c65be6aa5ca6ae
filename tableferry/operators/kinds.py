"""Type inference for the string columns of an untyped export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.execution import create_local_df
from tableferry.functions import parsing
from tableferry.functions.booleans import parse_flag
from tableferry.functions.columns import quoted
from tableferry.functions.json_text import is_json
from tableferry.functions.nulls import BROAD_NULL_MARKERS, NULL_MARKERS
from tableferry.functions.text import strip

MIN_SHARE = 0.9

_LEADING_ZERO = r"\A[+-]?0[0-9]"
_DIGITS_OF_A_DOUBLE = 17


def infer_kinds(
    df: DataFrame, columns: Sequence[str], min_share: float = MIN_SHARE
) -> DataFrame:
    """Infer each string column's ``kind``: the type that parses the most ``filled_cells``, and at least ``min_share``.

    ``filled_cells`` excludes null markers. ``misfit_cells`` counts values that fail to parse, and
    ``lossy_cells`` counts numeric-looking values that would lose a leading zero or precision. A single lossy
    value rules out numeric types. Boolean columns must contain both true and false, and JSON columns must
    contain an array or an object. Ties resolve to the narrowest type; the fallback is text.
    """
    text, number = F.col("text"), F.col("number")
    cells = (
        df.unpivot([], [quoted(name) for name in columns], "column_name", "cell")
        .select("column_name", strip(F.col("cell")).alias("text"))
        .filter(~text.isin(*BROAD_NULL_MARKERS, *NULL_MARKERS))
        # Add one null row per column so that columns with no values are still reported.
        .unionByName(
            create_local_df(df.sparkSession, zip(columns), "column_name string"),
            allowMissingColumns=True,
        )
        .withColumns(
            {
                "flag": parse_flag(text),
                "integer": parsing.parse_integer(text),
                "json": is_json(text),
            }
        )
        .withColumn("number", parsing.parse_number(text))
    )
    precision = F.length(
        F.regexp_replace(text, r"\A[-+.0]++|[.0]*+(?:[eE].*+)?\z|\.", "")
    )
    inexact = F.when(text.rlike(r"[.eE]"), precision > _DIGITS_OF_A_DOUBLE).otherwise(
        F.abs(number) >= float(2**53)
    )
    loses_zero = number.isNotNull() & text.rlike(_LEADING_ZERO)
    loses_precision = number.isNotNull() & inexact
    lossy_count = F.count_if(loses_zero | (loses_precision & F.isnull("integer")))
    parsed_counts = {
        "boolean": F.when(F.bool_or("flag") & ~F.bool_and("flag"), F.count("flag")),
        "integer": F.when(lossy_count == 0, F.count("integer")),
        "number": F.when(
            F.count_if(loses_zero | loses_precision) == 0, F.count("number")
        ),
        "date": F.count(parsing.parse_date(text)),
        "timestamp": F.count(parsing.parse_instant(text)),
        "json": F.when(
            F.bool_or(F.col("json") & text.rlike(r"\A[\[{]")), F.count_if("json")
        ),
    }

    def build_candidate(kind: str, count: Column, preference: int) -> Column:
        return F.struct(
            count.alias("fitting_cells"),
            F.lit(preference).alias("preference"),
            F.lit(kind).alias("kind"),
        )

    value_count = F.count("text")
    candidates = [
        F.when(
            (count > 0) & (count >= min_share * value_count),
            build_candidate(kind, count, -index),
        )
        for index, (kind, count) in enumerate(parsed_counts.items())
    ]
    best = F.coalesce(
        F.greatest(*candidates), build_candidate("text", value_count, 0)
    ).alias("best")
    stats = cells.groupBy("column_name").agg(
        value_count.alias("filled_cells"), best, lossy_count.alias("lossy_cells")
    )
    invalid_count = (F.col("filled_cells") - F.col("best.fitting_cells")).alias(
        "misfit_cells"
    )
    return stats.select(
        "column_name",
        "filled_cells",
        "best.kind",
        "best.fitting_cells",
        invalid_count,
        "lossy_cells",
    )
