"""String normalization expressions for plain text, codes, title case and party names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.columns import (
    ColumnOrName,
    null_if_empty,
    reading,
    with_fast_path,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = " \t\n\v\f\r" + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

# Placeholders that exports use for a missing address component.
NULL_TOKENS = ("nan", "none", "<na>", "nat")

# Printable ASCII with no leading or trailing space.
_TRIMMED_ASCII = "[!-~][ -~]*+(?<! )"


@reading
def trimmed(cell: Column) -> Column:
    """Strip leading and trailing whitespace. The result may be an empty string."""
    return F.btrim(cell, F.lit(WHITE_SPACE))


@reading
def text(cell: Column) -> Column:
    """Return the trimmed value, or null if it is empty. Leading zeros and case are preserved."""
    return with_fast_path(cell, _TRIMMED_ASCII, cell, null_if_empty(trimmed(cell)))


@reading
def code(cell: Column) -> Column:
    """Trim a code and strip the ``.0`` that spreadsheets append to numeric values."""
    return null_if_empty(F.regexp_replace(trimmed(cell), r"\.0\z", ""))


@reading
def squeezed(cell: Column) -> Column:
    """Trim the value and collapse consecutive whitespace into a single space."""
    return null_if_empty(F.trim(F.regexp_replace(cell, r"(?U)\s+", " ")))


@reading
def title(cell: Column) -> Column:
    """Text with each run of letters capitalised: ``O'Kran-Élda 42Nd``.

    ``initcap`` only starts a word after a space, so each run is lent one and gives it back afterwards.
    """
    spaced = F.regexp_replace(trimmed(cell), r"\p{L}+", " $0")
    fallback = null_if_empty(F.regexp_replace(F.initcap(spaced), r" (?=\p{L})", ""))
    return with_fast_path(
        cell, "(?:[0-9]++ )?[A-Za-z][A-Za-z ]*+(?<! )", F.initcap(cell), fallback
    )


@reading
def party(cell: Column) -> Column:
    """Normalize a party name for matching: uppercase it, remove ``.`` and ``,``, and collapse whitespace."""
    fallback = squeezed(F.regexp_replace(F.upper(cell), "[.,]", ""))
    return with_fast_path(cell, "[A-Z]++(?: [A-Z&]++)*+", cell, fallback)


@reading
def piece(cell: Column) -> Column:
    """Return the trimmed value, or null if it is empty or in ``NULL_TOKENS`` (case-insensitive)."""
    value = trimmed(cell)
    fallback = F.when(~F.lower(value).isin("", *NULL_TOKENS), value)
    return with_fast_path(
        cell, rf"(?!(?i:{'|'.join(NULL_TOKENS)})\z){_TRIMMED_ASCII}", cell, fallback
    )


def concat_non_null(*columns: ColumnOrName) -> Column:
    """Concatenate the non-null values with single spaces, returning null if there are none."""
    return null_if_empty(F.concat_ws(" ", *columns))
