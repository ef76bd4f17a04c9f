"""Numeric parsing expressions, and arithmetic that returns null on overflow.

Monetary amounts use decimals, never floating point. Nearly all values are plain digits, which are
cast directly as a fast path.
"""

import operator
import sys
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.columns import (
    ColumnOrName,
    null_if_empty,
    reading,
    with_fast_path,
)
from lotline.functions.text import trimmed

SQFT_PER_ACRE = 43_560

# Fits any 64-bit amount with 19 decimal places, which exceeds spreadsheet precision.
EXACT = "decimal(38,19)"

_PLAIN_DIGITS = "[0-9]{1,18}+"
_NUMERAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?0*[0-9]{1,4})?\z"


def _null_if_not_numeric(value: Column) -> Column:
    """Return ``value`` if it is a decimal number, else null. A bare cast would also accept ``12D`` and ``NaN``."""
    return null_if_empty(F.regexp_extract(value, _NUMERAL, 0))


def _strip_commas(cell: Column) -> Column:
    return F.replace(trimmed(cell), F.lit(","))


def _parse_double(cell: Column, cleaned: Column) -> Column:
    parsed = _null_if_not_numeric(cleaned).try_cast("double")
    is_finite = F.abs(parsed) <= sys.float_info.max
    return with_fast_path(
        cell,
        rf"{_PLAIN_DIGITS}(?:\.[0-9]++)?",
        cell.try_cast("double"),
        F.when(is_finite, parsed),
    )


def _parse_long(cell: Column, cleaned: Column) -> Column:
    parsed = _null_if_not_numeric(cleaned).try_cast(EXACT)
    return F.when(cell == "0", 0).otherwise(
        with_fast_path(cell, _PLAIN_DIGITS, cell.try_cast("long"), rounded(parsed))
    )


@reading
def number(cell: Column) -> Column:
    """Parse a double, allowing thousands separators. Malformed input returns null."""
    return _parse_double(cell, _strip_commas(cell))


@reading
def strict_number(cell: Column) -> Column:
    """Parse like ``number``, but return null if the value contains a comma."""
    return _parse_double(cell, trimmed(cell))


@reading
def strict_decimal(cell: Column) -> Column:
    """Parse like ``strict_number``, but return an exact decimal."""
    return with_fast_path(
        cell, _PLAIN_DIGITS, cell, _null_if_not_numeric(trimmed(cell))
    ).try_cast(EXACT)


@reading
def whole(cell: Column) -> Column:
    """Parse like ``number``, but return a long using exact half-even rounding, or null on overflow."""
    return _parse_long(cell, _strip_commas(cell))


@reading
def strict_whole(cell: Column) -> Column:
    """Parse like ``whole``, but return null if the value contains a comma."""
    return _parse_long(cell, trimmed(cell))


@reading
def rounded(value: Column) -> Column:
    """Convert a decimal or double to a long using half-even rounding. Overflow returns null."""
    return F.bround(value).try_cast("long")


def null_if_out_of_range(
    value: Column, low: int, high: Column | int | None = None
) -> Column:
    """Return ``value`` if it is between ``low`` and ``high`` inclusive, else null. No rows are dropped."""
    return F.when(value >= low if high is None else value.between(low, high), value)


def sum_non_null(*amounts: ColumnOrName) -> Column:
    """Return the row-wise sum of the non-null integer amounts, or null if all are null."""
    return F.when(
        F.coalesce(*amounts).isNotNull(), _decimal_sum(amounts).try_cast("long")
    )


def rounded_sum(*amounts: Column) -> Column:
    """Return the row-wise sum of the non-null ``EXACT`` amounts, rounded once at the end, or null if all are null.

    Spark would lose a digit of scale per addition, so quotients and remainders modulo 2 are summed separately.
    """
    quotient_sum = _decimal_sum(
        [F.call_function("div", amount, F.lit(2)) for amount in amounts]
    )
    remainder_sum = _decimal_sum(
        [(amount % 2).cast("decimal(20,19)") for amount in amounts]
    )
    return F.when(
        F.coalesce(*amounts).isNotNull(),
        (quotient_sum * 2 + F.bround(remainder_sum)).try_cast("long"),
    )


def _decimal_sum(amounts: Iterable[ColumnOrName]) -> Column:
    zero = F.lit(0).cast("decimal(1,0)")
    return reduce(operator.add, [F.coalesce(amount, zero) for amount in amounts])


def subtract_exemptions(value: ColumnOrName, exemptions: ColumnOrName) -> Column:
    """Subtract exemptions from a value, with a floor of 0. A null value returns null."""
    difference = F.try_subtract(value, F.coalesce(exemptions, F.lit(0)))
    return F.when(difference < 0, 0).otherwise(difference)


@reading
def total(amount: Column) -> Column:
    """Return the aggregate sum of the non-null amounts, or 0 if there are none."""
    return F.when(F.count(amount) == 0, 0).otherwise(F.try_sum(amount))


def acres_to_sqft(acres: Column) -> Column:
    """Convert acres to square feet, rounded to the nearest integer."""
    return F.rint(acres * SQFT_PER_ACRE).try_cast("long")
