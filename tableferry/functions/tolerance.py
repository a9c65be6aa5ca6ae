"""When two cells from different engines count as equal.

Engines print the same answer differently: float noise, padding, case, True for 1. A profile says
which of these differences a route forgives. Under every profile null equals only null, and NaN
and the infinities equal only themselves.
"""

from __future__ import annotations

from collections.abc import Set
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.functions.nulls import is_finite
from tableferry.functions.parsing import parse_number
from tableferry.functions.text import strip

_NUMERIC_KINDS = ("int", "float", "bool")

# A column, or a numpy array inside a task.
Numbers = TypeVar("Numbers")


class Cell(NamedTuple):
    """A cell made ready for comparison: its stripped text, its number if any, its column's kind."""

    text: Column
    number: Column
    kind: Column

    @classmethod
    def of(cls, text: Column, kind: Column) -> Cell:
        return cls(strip(text), parse_number(text), kind)


@dataclass(frozen=True)
class Tolerance:
    """A comparison profile. With ``exact_digits``, two numbers are not rounded to doubles unless one is a float."""

    name: str
    absolute: float
    relative: float = 0.0
    ignore_case: bool = False
    words_match_bits: bool = False
    booleans_are_numbers: bool = False
    numeric_columns_only: bool = False
    empty_results_match: bool = False
    exact_digits: bool = False

    def numbers_close(self, source: Column, target: Column) -> Column:
        """Whether two doubles lie within the tolerance, which scales with the source's size."""
        return self._forgives(F.abs(source - target), source)

    def cells_equal(self, source: Cell, target: Cell) -> Column:
        """Whether two printed cells are equal. Never null."""
        equal = source.text.eqNullSafe(target.text)
        if self.ignore_case:
            equal |= F.lower(source.text) == F.lower(target.text)
        if self.words_match_bits:
            equal |= (_bool_text_to_bit(source.text) == target.text) | (
                source.text == _bool_text_to_bit(target.text)
            )
        distance = self._number(source) - self._number(target)
        if self.exact_digits:
            both_exact = (
                distance.isNotNull()
                & _is_exact_number(source)
                & _is_exact_number(target)
            )
            distance = F.when(
                both_exact, _exact_difference(source.text, target.text)
            ).otherwise(distance)
        return (
            equal | self._forgives(F.abs(distance), self._number(source))
        ).eqNullSafe(True)

    def label_and_numbers(
        self, text: Column, kinds: Set[str]
    ) -> tuple[Column, list[Column]]:
        """A printed cell in a form to group by, for a pair of columns with these ``kinds``.

        Two cells are :meth:`cells_equal` exactly if their labels are equal and all their numbers are close.
        """
        is_numeric = (
            kinds <= set(_NUMERIC_KINDS)
            if self.numeric_columns_only
            else "bool" in kinds
        )
        cell = Cell.of(text, F.lit("bool" if is_numeric else "text"))
        word = F.lower(cell.text) if self.ignore_case else cell.text
        numbers = [self._number(cell)]
        if self.words_match_bits:
            # Each of true, True, 1 and 1.0 equals only the next, so they are put that far apart on a second line.
            bit = _bool_text_to_bit(F.initcap(word) if self.ignore_case else word)
            is_usual = cell.text.isin("True", "False", "1", "0")
            steps = F.when(bit.isNotNull(), is_usual.cast("int")).otherwise(
                3 - is_usual.cast("int")
            )
            number = F.coalesce(numbers[0], bit.cast("double"))
            numbers = [
                number,
                F.when(number.isNotNull(), steps * (0.75 * self.absolute)),
            ]
        return (
            F.struct(
                numbers[0].isNull().alias("is_word"),
                F.when(numbers[0].isNull(), word).alias("word"),
            ),
            numbers,
        )

    def reach(self, magnitude: Numbers) -> Numbers:
        """How far a number may lie from a source number of this magnitude."""
        return magnitude * self.relative + self.absolute

    def allows(self, distance: Numbers, magnitude: Numbers) -> Numbers:
        """Whether a number at this distance from a finite source number of this magnitude is close to it."""
        return (
            distance <= self.reach(magnitude)
            if self.relative
            else distance < self.absolute
        )

    def _forgives(self, distance: Column, source: Column) -> Column:
        is_close = self.allows(distance, F.abs(source))
        return is_finite(source) & is_close if self.relative else is_close

    def _number(self, cell: Cell) -> Column:
        if self.numeric_columns_only:
            bit = _bool_text_to_bit(cell.text).cast("double")
            return F.when(cell.kind.isin(*_NUMERIC_KINDS), F.coalesce(cell.number, bit))
        if self.booleans_are_numbers:
            return F.coalesce(
                cell.number,
                F.when(
                    cell.kind == "bool", _bool_text_to_bit(cell.text).cast("double")
                ),
            )
        return cell.number


def _is_exact_number(cell: Cell) -> Column:
    return (cell.kind != "float") & cell.text.rlike(r"\A[+-]?[0-9]++(?:\.[0-9]*+)?\z")


def _exact_difference(source: Column, target: Column) -> Column:
    """Whole parts and fractions are subtracted apart, since no one decimal type holds all decimals."""
    wholes = [
        F.substring_index(text, ".", 1).try_cast("decimal(38,0)")
        for text in (source, target)
    ]
    fractions = [
        F.regexp_replace(text, r"(?<![.0-9])[0-9]++", "0") for text in (source, target)
    ]
    fractions = [text.try_cast("decimal(31,30)") for text in fractions]
    return F.try_subtract(*wholes).cast("double") + (fractions[0] - fractions[1]).cast(
        "double"
    )


def _bool_text_to_bit(text: Column) -> Column:
    return F.when(text == "True", "1").when(text == "False", "0")


ABS_1E9 = Tolerance("abs_1e9", absolute=1e-9, ignore_case=True)
ABS_1E9_BOOL = Tolerance(
    "abs_1e9_bool", absolute=1e-9, ignore_case=True, words_match_bits=True
)
ABS_1E6 = Tolerance("abs_1e6", absolute=1e-6, booleans_are_numbers=True)
REL_1E4 = Tolerance("rel_1e4", absolute=1e-10, relative=1e-4, ignore_case=True)
TYPED_1E6 = Tolerance(
    "typed_1e6", absolute=1e-6, numeric_columns_only=True, empty_results_match=True
)

TOLERANCES = {
    profile.name: profile
    for profile in (ABS_1E9, ABS_1E9_BOOL, ABS_1E6, REL_1E4, TYPED_1E6)
}
