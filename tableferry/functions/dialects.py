"""Expressions that emulate source SQL dialects where their semantics differ from Spark's.

Use these instead of the built-in operators so that a query migrated to Spark returns the same results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.functions.parsing import INTEGER_PATTERN, NUMBER_PATTERN

# Whether each engine sorts nulls first in ascending order.
NULLS_ARE_SMALLEST = {
    "sqlite": True,
    "mysql": True,
    "spanner": True,
    "bigquery": True,
    "postgresql": False,
}

_INT64_MIN = -(2**63)
_INT64_MAX = 2**63 - 1


def sort_key(value: Column, dialect: str, descending: bool = False) -> Column:
    """Return a sort expression with the null ordering of ``dialect``."""
    if NULLS_ARE_SMALLEST[dialect]:
        return value.desc_nulls_last() if descending else value.asc_nulls_first()
    return value.desc_nulls_first() if descending else value.asc_nulls_last()


def text_affinity(number: int) -> Column:
    """Convert a numeric literal to a string, as SQLite does when comparing it with a TEXT column.

    Spark would cast the column instead, failing on 'K' and treating '09' as equal to 9.
    """
    return F.lit(str(number))


def whole_quotient(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, truncating toward zero. Return null on division by zero."""
    return F.call_function(
        "div", dividend.cast("bigint"), F.nullif(divisor.cast("bigint"), F.lit(0))
    )


def real_quotient(dividend: Column, divisor: Column) -> Column:
    """Perform double-precision division. Return null on division by zero."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def _extract_numeric_prefix(text: Column, pattern: str) -> Column:
    prefix = F.regexp_extract(text, rf"\A\s*+({pattern})", 1)
    return F.when(prefix == "", "0").otherwise(prefix)


def lenient_integer(text: Column) -> Column:
    """Emulate SQLite's CAST to INTEGER: parse the integer prefix (0 if none) and clamp it to the int64 range."""
    digits = _extract_numeric_prefix(text, INTEGER_PATTERN)
    overflow_value = F.when(digits.startswith("-"), _INT64_MIN).when(
        text.isNotNull(), _INT64_MAX
    )
    return F.coalesce(digits.try_cast("bigint"), overflow_value)


def lenient_real(text: Column) -> Column:
    """Emulate SQLite's CAST to REAL: parse the numeric prefix as a double (0 if none)."""
    return _extract_numeric_prefix(text, NUMBER_PATTERN).try_cast("double")


def any_element(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Emulate SQL ANY: true if ``predicate`` is true for any element, else null if any result is null, else false."""
    return F.exists(values, predicate)


def all_elements(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Emulate SQL ALL: false if ``predicate`` is false for any element, else null if any result is null, else true."""
    return F.forall(values, predicate)
