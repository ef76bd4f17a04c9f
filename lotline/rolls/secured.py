"""Clean Sacramento's secured roll: real property, with one raw row per parcel and year."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.addresses import standardize_address
from lotline.functions.dates import date
from lotline.functions.keys import parcel_key, parcel_number
from lotline.functions.numbers import sum_non_null, whole
from lotline.functions.text import text, title
from lotline.operators.fields import apply_fields, reorder_columns
from lotline.rolls.legends import build_code_lookup, with_labels
from lotline.sources.layouts import LAYOUTS

COUNTY = "sacramento"

# Widths of the parcel number segments: map book, page, parcel and sub-parcel.
SEGMENT_WIDTHS = {"mapb": 3, "pg": 4, "pcl": 3, "psub": 4}

# Mappings from raw amount and date columns to output columns.
VALUE_COLUMNS = {
    "land": "land_value",
    "im": "improvement_value",
    "fixture": "fixture_value",
    "pp": "personal_property_value",
}
EXEMPTION_COLUMNS = {"ho_ex": "homeowner_exemption", "ex": "other_exemption"}
DATES = {"recording_date": "last_ownership_transfer_date", "value_dt": "value_date"}

# The published column order.
COLUMNS = """
    row_no county roll_year roll_type apn apn_normalized mapb pg pcl psub address situs_number situs_street
    situs_city situs_zip land_value improvement_value fixture_value personal_property_value
    total_assessed_value value_date homeowner_exemption other_exemption tax_rate_area zoning land_use_code
    land_use_desc valuation_approach units neighborhood owner_name owner_code care_of mail_address mail_city
    mail_state mail_zip last_ownership_transfer_date recording_page deed_type action_code
""".split()

# Land use code prefixes by valuation approach. All other codes map to ``special``.
VACANT_LETTER = "I"
HOUSE_PREFIXES = ("A1", "A2", "A3", "A4", "AT")
MULTI_UNIT_PREFIXES = ("AD", "AE", "AF", "AG", "AH", "AJ", "AK", "AL", "AM", "AN", "AR")
COMMERCIAL_LETTERS = ("B", "C", "D", "F", "G")
MAX_UNITS_FOR_COMPARABLES = 4


def clean(raw_df: DataFrame, use_prefixes_df: DataFrame | None = None) -> DataFrame:
    """Cast and standardize the raw columns without dropping rows. ``raw_df`` must have a ``roll_year`` column.

    ``land_use_desc`` is added only if ``use_prefixes_df`` is provided. All other steps are projections.
    """
    roll_df = apply_fields(
        raw_df, _fields(), LAYOUTS["secured_roll"].columns
    ).withColumns(_derived_fields())
    roll_df = roll_df.withColumn("apn_normalized", parcel_key("apn"))
    if use_prefixes_df is not None:
        roll_df = with_land_use_description(roll_df, use_prefixes_df)
    return reorder_columns(roll_df, COLUMNS)


@cache
def _fields() -> dict[str, Column]:
    text_columns = """tax_rate_area situs_number situs_zip owner_code mail_state mail_zip zoning land_use_code
        recording_page deed_type action_code""".split()
    title_case_columns = (
        "situs_street",
        "situs_city",
        "care_of",
        "mail_address",
        "mail_city",
    )
    return {
        **{name: text(name) for name in (*SEGMENT_WIDTHS, *text_columns)},
        **{name: title(name) for name in title_case_columns},
        **{
            target: whole(source)
            for source, target in (VALUE_COLUMNS | EXEMPTION_COLUMNS).items()
        },
        **{target: date(source) for source, target in DATES.items()},
        "neighborhood": text("ngh"),
        "owner_name": title("owner"),
        "address": standardize_address(
            "situs_number",
            "situs_street",
            city="situs_city",
            state=F.lit("CA"),
            zip_code="situs_zip",
        ),
    }


@cache
def _derived_fields() -> dict[str, Column]:
    use_code = F.upper("land_use_code")
    return {
        "county": F.lit(COUNTY),
        "roll_type": F.lit("secured"),
        "apn": parcel_number(SEGMENT_WIDTHS),
        "total_assessed_value": sum_non_null(*VALUE_COLUMNS.values()),
        "units": parse_unit_count(use_code),
        "valuation_approach": valuation_approach(use_code),
    }


@cache
def mailing_address() -> Column:
    """Return the standardized mailing address of a raw row."""
    return standardize_address(
        "mail_address", city="mail_city", state="mail_state", zip_code="mail_zip"
    )


def parse_unit_count(use_code: Column) -> Column:
    """Parse the dwelling unit count from characters 3-5 of a land use code (``AF047M`` gives 47). Zero becomes null."""
    digits = F.substring(use_code, 3, 3)
    return F.when(digits.rlike(r"\A0*[1-9][0-9]*\z"), digits.try_cast("long"))


def valuation_approach(use_code: Column) -> Column:
    """Map an uppercase land use code to ``cma`` (comparable sales), ``income``, ``land`` or ``special``."""
    letter = F.substring(use_code, 1, 1)
    prefix = F.substring(use_code, 1, 2)
    is_multi_unit = prefix.isin(*MULTI_UNIT_PREFIXES)
    is_small_multi_unit = is_multi_unit & (
        parse_unit_count(use_code) <= MAX_UNITS_FOR_COMPARABLES
    )
    return (
        F.when(prefix.isin(*HOUSE_PREFIXES) | is_small_multi_unit, "cma")
        .when(is_multi_unit | letter.isin(*COMMERCIAL_LETTERS), "income")
        .when(letter == VACANT_LETTER, "land")
        .when(use_code.isNotNull(), "special")
    )


def with_land_use_description(
    roll_df: DataFrame, use_prefixes_df: DataFrame
) -> DataFrame:
    """Add ``land_use_desc`` using a longest-prefix match on ``land_use_code``."""
    lookup_df = build_code_lookup(
        use_prefixes_df, text("code"), {"entry": F.struct(text("descr").alias("label"))}
    )
    match_columns = {length: f"_entry_{length}" for length in (3, 2, 1)}
    for length, name in match_columns.items():
        prefix = F.substring(F.upper("land_use_code"), 1, length)
        roll_df = with_labels(
            roll_df, prefix, lookup_df.withColumnRenamed("entry", name)
        )
    return roll_df.withColumn(
        "land_use_desc", F.coalesce(*match_columns.values()).label
    ).drop(*match_columns.values())
