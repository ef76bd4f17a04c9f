"""Placer's secured roll, assembled from assessment, value, deed, building and code tables."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.addresses import standardize_address
from lotline.functions.columns import decode, alias_columns
from lotline.functions.dates import date
from lotline.functions.keys import parcel_key
from lotline.functions.numbers import (
    acres_to_sqft,
    number,
    rounded,
    rounded_sum,
    strict_decimal,
    strict_number,
    whole,
    null_if_out_of_range,
)
from lotline.functions.text import squeezed, text, title
from lotline.operators.fields import apply_fields
from lotline.operators.ranking import first_per_key
from lotline.rolls.legends import build_code_lookup, with_labels
from lotline.sources.layouts import LAYOUTS

COUNTY = "placer"

# Map books at or above this number cover business and other property that is not real estate.
FIRST_NON_REAL_MAP_BOOK = 800

EARLIEST_YEAR_BUILT = 1850

# Maps raw value columns to output column names.
VALUE_COLUMNS = {
    "land": "land_value",
    "structure": "improvement_value",
    "growing": "growing_value",
    "fixtures": "fixture_value",
    "pp": "personal_property_value",
}

# Property type by land use code, falling back to the use category for unlisted codes.
TYPE_BY_CODE = {
    "00": "vacant",
    "01": "single_family",
    "02": "duplex",
    "03": "triplex",
    "04": "condo",
    "05": "apartment",
    "06": "timeshare",
    "08": "mobile_home",
    "09": "mobile_home",
    "10": "vacant",
    "16": "single_family",
}
TYPE_BY_CATEGORY = {
    "1": "agriculture",
    "2": "commercial",
    "3": "industrial",
    "4": "residential_other",
}

# Each rule is (valuation approach, land use codes, use categories). The first matching rule applies.
VALUATION_APPROACH_RULES = (
    ("land", ("00", "07", "10", "20", "30", "50"), ()),
    ("special", ("06", "51", "60", "89"), ("1",)),
    ("income", ("05",), ("2", "3")),
    ("cma", ("01", "02", "03", "04", "08", "09", "16"), ()),
)

# Cooling and fireplace codes are not in the county's code lists. The label "None" means no fireplace.
COOLING_LABELS = {
    "CENTRALAC": "Central AC",
    "ROOMWALL": "Room/Wall",
    "E": "Evaporative",
    "W": "Window",
}
FIREPLACE_LABELS = {
    "0": "None",
    "N": "None",
    "1": "1 Fireplace",
    "2": "2 Fireplaces",
    "3": "3 Fireplaces",
    "4": "4 Fireplaces",
    "5": "5 Fireplaces",
    "6": "6 or more Fireplaces",
    "F": "Fireplace",
    "W": "Wood Stove",
    "P": "Pellet Stove",
    "B": "Fireplace and Wood Stove",
}

# The published column order.
COLUMNS = """
    row_no county roll_year roll_type apn apn_normalized situs_city street_num street_name situs_unit address
    owner_name land_use_code land_use_desc property_type taxability_status on_tax_roll tax_rate_area lot_acres
    lot_sqft land_value improvement_value growing_value fixture_value personal_property_value
    total_assessed_value homeowner_exemption other_exemption last_ownership_transfer_date last_sale_date
    last_sale_price last_sale_grantor last_sale_grantee is_group_sale sale_group_id year_built
    living_area_sqft garage_sqft bedrooms bathrooms pool heating cooling building_type units view fireplace
    valuation_approach
""".split()

# Intermediate columns that are dropped before publishing.
WORKING_COLUMNS = (
    "asmt",
    "is_active_real",
    "community_code",
    "zip",
    "taxability_code",
    "reported_net",
    "building_row_no",
)


def assessments(asmt_master: DataFrame) -> DataFrame:
    """Parse all assessments into typed columns. ``is_active_real`` flags active real property."""
    return apply_fields(
        asmt_master, _assessment_fields(), LAYOUTS["asmt_master"].columns
    )


@cache
def _assessment_fields() -> dict[str, Column]:
    map_book = strict_number(F.substring(text("asmt"), 1, 3))
    acres = F.when(number("acres") > 0, number("acres"))
    return {
        "county": F.lit(COUNTY),
        "roll_type": F.lit("secured"),
        "asmt": text("asmt"),
        "is_active_real": text("asmtstatus").isin("A", "a")
        & (map_book < FIRST_NON_REAL_MAP_BOOK),
        "apn": text("feeparcel"),
        "apn_normalized": parcel_key("feeparcel"),
        "community_code": F.upper(
            F.substring(F.regexp_replace("community", "[^A-Za-z]+", ""), 1, 3)
        ),
        "street_num": text("streetnum"),
        "street_name": squeezed(
            F.concat_ws(" ", "streetdirection", "street", "streettype")
        ),
        "situs_unit": text("spaceapt"),
        "zip": F.col("zip"),
        "owner_name": title("assesseename"),
        "land_use_code": text("landuse1"),
        "taxability_code": text("taxabilityfull"),
        "tax_rate_area": text("tra"),
        "lot_acres": acres,
        "lot_sqft": acres_to_sqft(acres),
        "last_ownership_transfer_date": date("currentdocdate"),
    }


def filter_active_real_property(df: DataFrame) -> DataFrame:
    """Filter the output of ``assessments`` to active real property with a non-null parcel key."""
    return df.filter("is_active_real AND apn_normalized IS NOT NULL")


def with_address(df: DataFrame, communities: DataFrame) -> DataFrame:
    """Add each assessment's city, looked up by community code, and its standardized address."""
    city_lookup = build_code_lookup(
        communities, text("code"), {"situs_city": text("descr")}
    )
    return with_labels(df, F.col("community_code"), city_lookup).withColumn(
        "address", _address()
    )


@cache
def _address() -> Column:
    street_parts = ("street_num", "street_name", "situs_unit")
    return standardize_address(
        *street_parts, city="situs_city", state=F.lit("CA"), zip_code="zip"
    )


def classify(
    df: DataFrame, land_use: DataFrame, taxability: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Decode land use and taxability, and derive property type and valuation approach."""
    use_labels = {"land_use_desc": text("descr"), "_category": text("usecategory")}
    roll_flag = text("transfertotxroll")
    tax_labels = {
        "taxability_status": text("descr"),
        "on_tax_roll": F.when(roll_flag.isin("0", "1"), roll_flag == "1"),
    }
    land_use_lookup = build_code_lookup(
        land_use, text("landusecode"), use_labels, scope
    )
    taxability_lookup = build_code_lookup(
        taxability, text("taxabilitycode"), tax_labels, scope
    )
    df = with_labels(df, F.col("land_use_code"), land_use_lookup, scope)
    df = with_labels(df, F.col("taxability_code"), taxability_lookup, scope)
    return df.withColumns(_classification_fields()).drop("_category")


@cache
def _classification_fields() -> dict[str, Column]:
    code = F.col("land_use_code")
    category = F.col("_category")
    matches = [
        F.when(code.isin(*codes) | category.isin(*categories), approach)
        for approach, codes, categories in VALUATION_APPROACH_RULES
    ]
    return {
        "property_type": F.coalesce(
            decode(code, TYPE_BY_CODE), decode(category, TYPE_BY_CATEGORY)
        ),
        "valuation_approach": F.when(
            code.isNotNull(), F.coalesce(*matches, F.lit("special"))
        ),
    }


def certified_values(raw_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the values from each assessment's first row. The total is summed before rounding."""
    typed_df = raw_df.withColumns(
        {"asmt": text("asmt"), **{name: strict_decimal(name) for name in VALUE_COLUMNS}}
    )
    return first_per_key(
        typed_df.select(*scope, "row_no", "asmt", *_value_fields()), "asmt", scope
    ).drop("row_no")


@cache
def _value_fields() -> list[Column]:
    return alias_columns(
        {
            **{field: rounded(name) for name, field in VALUE_COLUMNS.items()},
            "total_assessed_value": rounded_sum(*map(F.col, VALUE_COLUMNS)),
            "homeowner_exemption": whole("hox"),
            "other_exemption": whole("otherexemption"),
            "reported_net": whole("netvalue"),
        }
    )


def buildings(prop_char: DataFrame) -> DataFrame:
    """Parse all buildings, setting out-of-range values to null. ``prop_char`` must have a ``roll_year``."""
    return apply_fields(
        prop_char, _building_fields(), LAYOUTS["prop_char"].columns
    ).drop("roll_year")


@cache
def _building_fields() -> dict[str, Column]:
    return {
        "asmt": text("asmt"),
        "ranking_size": F.coalesce(strict_number("buildingsf"), F.lit(-1.0)),
        "year_built": null_if_out_of_range(
            whole("yearbuilt"), EARLIEST_YEAR_BUILT, F.col("roll_year")
        ),
        "living_area_sqft": whole("buildingsf"),
        "garage_sqft": whole("garagesf"),
        "bedrooms": null_if_out_of_range(whole("bedrooms"), 0),
        "bathrooms": null_if_out_of_range(number("baths"), 0)
        + F.greatest(number("halfbaths"), F.lit(0.0)) / 2,
        "pool": text("pool"),
        "building_type": text("buildingtype"),
        "units": whole("units"),
        "heating_code": F.upper(text("heating")),
        "view_code": F.upper(text("viewcode")),
        "cooling": decode(F.upper(text("cooling")), COOLING_LABELS),
        "fireplace": decode(F.upper(text("fireplace")), FIREPLACE_LABELS),
    }


def select_main_structures(
    buildings_df: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Select each assessment's largest building, breaking ties by highest ``row_no``. Buildings are never summed."""
    largest_df = first_per_key(
        buildings_df, "asmt", scope, [F.desc("ranking_size"), F.desc("row_no")]
    )
    return largest_df.withColumnRenamed("row_no", "building_row_no").drop(
        "ranking_size"
    )


def with_amenities(
    buildings_df: DataFrame, field_codes: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Replace heating and view codes with labels from the county's per-field code list.

    Section headings and entries that only repeat the field name are excluded from the lookup.
    """
    label = text("descr")
    for field, resource_id in {"heating": "Heating", "view": "ViewCode"}.items():
        is_placeholder = label.contains("Structure") | (
            F.upper(label) == resource_id.upper()
        )
        entries = field_codes.filter(
            (text("resourceid") == resource_id) & ~is_placeholder.eqNullSafe(True)
        )
        lookup_df = build_code_lookup(
            entries, F.upper(text("code")), {field: label}, scope
        )
        buildings_df = with_labels(
            buildings_df, F.col(f"{field}_code"), lookup_df, scope
        )
    return buildings_df.drop("heating_code", "view_code")
