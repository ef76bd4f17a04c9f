"""Join key normalization for parcel numbers and tax rate areas."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.columns import null_if_empty, reading, with_fast_path


def parcel_number(widths: Mapping[str, int]) -> Column:
    """Concatenate cleaned segment columns with dashes, zero-padding each to its width without truncating.

    The result is null if any segment is null.
    """
    parts = []
    for segment, width in widths.items():
        parts += [
            F.lit("-"),
            F.lpad(segment, F.greatest(F.length(segment), F.lit(width)), "0"),
        ]
    return F.concat(*parts[1:])


@reading
def parcel_key(cell: Column) -> Column:
    """Return the uppercased ASCII letters and digits of a parcel number, or null if it has none."""
    fallback = null_if_empty(F.upper(F.regexp_replace(cell, "[^0-9A-Za-z]+", "")))
    return with_fast_path(cell, "[0-9][0-9-]*+", F.replace(cell, F.lit("-")), fallback)


@reading
def rate_area_key(cell: Column) -> Column:
    """Return the digits of a tax rate area, or null if it has none. Zeros are neither added nor stripped."""
    return null_if_empty(F.regexp_replace(cell, "[^0-9]+", ""))
