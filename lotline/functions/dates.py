"""Date parsing expressions, independent of the session time zone and time parser policy."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.columns import reading, with_fast_path
from lotline.functions.text import code, trimmed

_YEAR = r"(?!0000)(\d{4})"
_ISO = rf"\A{_YEAR}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_COMPACT = rf"\A{_YEAR}(\d\d)(\d\d)\z"
_MONTH_FIRST = rf"\A(\d\d?)/(\d\d?)/{_YEAR}\z"

# Two-digit years at or above this pivot are parsed as 19xx.
_CENTURY_PIVOT = "69"


def _compact_to_iso(value: Column) -> Column:
    return F.when(value.rlike(_COMPACT), _insert_date_dashes(value))


def _insert_date_dashes(digits: Column) -> Column:
    return F.overlay(F.overlay(digits, F.lit("-"), 7, 0), F.lit("-"), 5, 0)


def _to_iso(cell: Column) -> Column:
    """Convert a supported date format to a castable string. Invalid dates are left for the cast to reject."""

    def normalize_year_first(value: Column) -> Column:
        return _compact_to_iso(value).when(value.rlike(_ISO), value)

    value = trimmed(cell)
    fallback = normalize_year_first(value).when(
        value.rlike(_MONTH_FIRST), F.regexp_replace(value, _MONTH_FIRST, "$3-$1-$2")
    )
    return F.coalesce(normalize_year_first(cell), fallback)


@reading
def date(cell: Column) -> Column:
    """Parse ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss``, ``yyyyMMdd`` or ``M/d/yyyy`` as a date; otherwise return null."""
    return _to_iso(cell).try_cast("date")


@reading
def moment(cell: Column) -> Column:
    """Parse the formats accepted by ``date`` as a timestamp, defaulting to midnight if there is no time."""
    return _to_iso(cell).try_cast("timestamp_ntz")


def normalize_date_formats(cell: Column, formats: Sequence[str]) -> Column:
    """Convert values in the additional ``formats`` (Spark datetime patterns) to a format ``moment`` accepts.

    The built-in formats take precedence. Values that match no format are returned unchanged.
    """
    value = trimmed(cell)
    # Use the CSV parser because it applies a pattern without a time zone and returns null on a mismatch.
    parsed = [
        F.from_csv(
            value, "at timestamp_ntz", {"timestampNTZFormat": fmt, "sep": "\x01"}
        ).at
        for fmt in formats
    ]
    return F.coalesce(
        F.substring(F.coalesce(moment(cell), *parsed).cast("string"), 1, 19), cell
    )


@reading
def compact_date(cell: Column) -> Column:
    """Parse exactly eight digits as ``yyyyMMdd``, including spreadsheet exports such as ``20190304.0``."""
    return _compact_to_iso(code(cell)).try_cast("date")


@reading
def short_date(cell: Column) -> Column:
    """Parse up to six digits as ``YYMMDD`` (1969 to 2068), restoring dropped leading zeros."""
    value = trimmed(cell)
    digits = with_fast_path(
        cell, r"\d{6}", cell, F.when(value.rlike(r"\A\d{1,6}\z"), F.lpad(value, 6, "0"))
    )
    century = F.when(digits >= _CENTURY_PIVOT, "19").otherwise("20")
    return _insert_date_dashes(F.concat(century, digits)).try_cast("date")
