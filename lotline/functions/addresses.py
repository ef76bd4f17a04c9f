"""Address standardization for matching records across sources."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.columns import (
    ColumnOrName,
    null_if_empty,
    reading,
    with_fast_path,
)
from lotline.functions.numbers import strict_decimal
from lotline.functions.text import concat_non_null, piece, text

# Maps street suffix and directional variants to their standard abbreviations.
ABBREVIATIONS = {
    "AVENUE": "AVE",
    "AV": "AVE",
    "BOULEVARD": "BLVD",
    "BL": "BLVD",
    "BLV": "BLVD",
    "CIRCLE": "CIR",
    "CI": "CIR",
    "COURT": "CT",
    "DRIVE": "DR",
    "HIGHWAY": "HWY",
    "LANE": "LN",
    "LP": "LOOP",
    "PARKWAY": "PKWY",
    "PW": "PKWY",
    "PLACE": "PL",
    "PZ": "PLZ",
    "ROAD": "RD",
    "SQUARE": "SQ",
    "STREET": "ST",
    "TERRACE": "TER",
    "TE": "TER",
    "TRAIL": "TRL",
    "TR": "TRL",
    "WY": "WAY",
    "NORTH": "N",
    "NORTHEAST": "NE",
    "EAST": "E",
    "SOUTHEAST": "SE",
    "SOUTH": "S",
    "SOUTHWEST": "SW",
    "WEST": "W",
    "NORTHWEST": "NW",
}


@cache
def _build_abbreviation_map() -> Column:
    return F.map_from_arrays(
        F.lit(list(ABBREVIATIONS)), F.lit(list(ABBREVIATIONS.values()))
    )


def _abbreviate_token(token: Column) -> Column:
    """Abbreviate a known token. Map lookups are linear and most tokens miss, so check set membership first."""
    return F.when(
        token.isin(*ABBREVIATIONS), F.try_element_at(_build_abbreviation_map(), token)
    ).otherwise(token)


def _tokens(cell: Column, pattern: str) -> Column:
    return F.regexp_extract_all(F.upper(cell), F.lit(pattern), 0)


@reading
def _normalize_city(cell: Column) -> Column:
    fallback = null_if_empty(F.array_join(_tokens(cell, r"[\p{L}\p{N}_]+"), " "))
    return with_fast_path(cell, "[A-Z]++(?: [A-Z]++)*+", cell, fallback)


def standardize_address(
    *street_parts: ColumnOrName,
    city: ColumnOrName,
    state: ColumnOrName,
    zip_code: ColumnOrName
) -> Column:
    """Format an address as uppercase ``NUMBER STREET, CITY, ST ZIP``, stripping punctuation and abbreviating suffixes.

    Street tokens are abbreviated regardless of position; city names never are. Empty fields are
    omitted, and the result is null if the street parts contain no tokens.
    """
    tokens = _tokens(F.concat_ws(" ", *street_parts), r"[\p{L}\p{N}_/]+")
    street = null_if_empty(F.array_join(F.transform(tokens, _abbreviate_token), " "))
    state_zip = concat_non_null(F.upper(text(state)), zip5(zip_code))
    return F.concat(
        street, F.concat_ws(", ", F.lit(""), _normalize_city(city), state_zip)
    )


def get_leading_fields(address: ColumnOrName, count: int) -> Column:
    """Return the first ``count`` comma-separated fields of a standardized address."""
    return F.substring_index(address, ",", count)


@reading
def zip5(cell: Column) -> Column:
    """Return the first five digits of a ZIP code, or null if it has none. Shorter codes are not padded."""
    return with_fast_path(
        cell,
        "[0-9]{5}",
        cell,
        null_if_empty(F.substring(F.regexp_replace(cell, "[^0-9]+", ""), 1, 5)),
    )


@reading
def house_number(cell: Column) -> Column:
    """Normalize integer house numbers (``0221`` and ``221.0`` become ``221``) and keep other values as text."""
    value = strict_decimal(cell)
    fallback = F.when(value == F.floor(value), F.floor(value).cast("string")).otherwise(
        piece(cell)
    )
    return with_fast_path(
        cell, r"[1-9][0-9]*+(?:\.0)?", F.substring_index(cell, ".", 1), fallback
    )
