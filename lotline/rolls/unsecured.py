"""Clean Sacramento's unsecured roll: business property, boats and aircraft, with one raw row per account."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.addresses import house_number, standardize_address
from lotline.functions.keys import parcel_key, parcel_number
from lotline.functions.numbers import sum_non_null, whole
from lotline.functions.text import code, concat_non_null, piece, text, title
from lotline.operators.fields import apply_fields, reorder_columns
from lotline.rolls import secured
from lotline.sources.layouts import LAYOUTS

# Widths of the host parcel's number segments, followed by the account segment.
SEGMENT_WIDTHS = {**secured.SEGMENT_WIDTHS, "parsu": 4}

# Mappings from raw amount columns to output columns.
VALUES = {
    "land_value": "land_value",
    "imp_value": "improvement_value",
    "fixt_value": "fixture_value",
    "pprop_value": "personal_property_value",
    "boat_value": "boat_value",
    "acft_value": "aircraft_value",
}
EXEMPTIONS = {
    "ho_ex": "homeowner_exemption",
    "church_ex": "church_exemption",
    "vet_ex": "vet_exemption",
}

# The published column order.
COLUMNS = """
    row_no tax_rate_area class_code land_value improvement_value fixture_value personal_property_value
    boat_value aircraft_value homeowner_exemption church_exemption vet_exemption dba_name care_of situs_number
    situs_city situs_state situs_zip mail_city mail_state mail_zip mail_po_box boat_number aircraft_number
    is_secured parsu mapb pg pcl psub county roll_type roll_year assessment_year apn apn_normalized
    situs_street situs_unit address mail_address total_assessed_value
""".split()


def clean(raw_df: DataFrame) -> DataFrame:
    """Cast the raw columns and build addresses in one projection. ``raw_df`` must have a ``roll_year`` column."""
    typed_df = apply_fields(
        raw_df.withColumns(_address_line_fields()),
        _fields(),
        (*LAYOUTS["unsecured_roll"].columns, *_address_line_fields()),
    )
    return reorder_columns(
        typed_df.withColumns(_derived_fields()).withColumn(
            "apn_normalized", parcel_key("apn")
        ),
        COLUMNS,
    )


def host_parcel_key() -> Column:
    """Return the key of the real property parcel where a cleaned account is located."""
    return parcel_key(parcel_number(secured.SEGMENT_WIDTHS))


@cache
def _address_line_fields() -> dict[str, Column]:
    """Build street lines. The county puts the post-directional before the suffix for mail, and after it for situs."""
    situs_columns = ("situs_pre_dir", "situs_street", "situs_suffix", "situs_post_dir")
    mail_columns = (
        "mail_pre_dir",
        "mail_street",
        "mail_post_dir",
        "mail_suffix",
        "mail_unit_ind",
        "mail_unit_numb",
    )
    return {
        "_situs_line": concat_non_null(*map(piece, situs_columns)),
        "_mail_line": concat_non_null(
            house_number("mail_st_numb"), *map(piece, mail_columns)
        ),
    }


@cache
def _fields() -> dict[str, Column]:
    return {
        **{name: text(name) for name in (*SEGMENT_WIDTHS, "situs_state", "mail_state")},
        **{
            name: code(name)
            for name in (
                "class_code",
                "situs_zip",
                "mail_zip",
                "mail_po_box",
                "is_secured",
            )
        },
        **{
            name: title(name)
            for name in ("dba_name", "care_of", "situs_city", "mail_city")
        },
        **{target: whole(source) for source, target in (VALUES | EXEMPTIONS).items()},
        "tax_rate_area": text("tra"),
        "boat_number": text("boat_num"),
        "aircraft_number": text("acft_num"),
        "situs_number": code("situs_st_numb"),
        "situs_street": title("_situs_line"),
        "situs_unit": concat_non_null(
            piece("situs_unit_ind"), piece("situs_unit_numb")
        ),
        "mail_address": title("_mail_line"),
        "address": standardize_address(
            house_number("situs_st_numb"),
            "_situs_line",
            city="situs_city",
            state="situs_state",
            zip_code="situs_zip",
        ),
    }


@cache
def _derived_fields() -> dict[str, Column]:
    return {
        "county": F.lit(secured.COUNTY),
        "roll_type": F.lit("unsecured"),
        "assessment_year": F.col("roll_year"),
        "apn": parcel_number(SEGMENT_WIDTHS),
        "total_assessed_value": sum_non_null(*VALUES.values()),
    }
