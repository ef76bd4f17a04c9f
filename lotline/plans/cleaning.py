"""Jobs that cast and standardize a single raw table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lotline.functions.dates import compact_date, date
from lotline.functions.keys import parcel_key
from lotline.operators import joins
from lotline.operators.ranking import first_per_key
from lotline.plans.datasets import DataDir, Datasets
from lotline.rolls import assembled, deeds, rates, secured, shapes
from lotline.sources.tables import filter_by_year

logger = logging.getLogger(__name__)


def clean_secured_roll(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the typed secured roll, with each row's parcel key, address, total value and land use class."""
    data = Datasets(spark, data_dir)
    return secured.clean(data.raw("secured_roll"), data.code_lists["use_prefix"])


def normalize_addresses(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each secured row's property and mailing address, normalized for matching across sources."""
    return Datasets(spark, data_dir).secured_roll.select(
        "row_no", "address", "mailing_address"
    )


def classify_land_use(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each secured row's land use description, unit count and valuation approach."""
    return clean_secured_roll(spark, data_dir).select(
        "row_no", "land_use_desc", "units", "valuation_approach"
    )


def parse_compact_dates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse eight-digit recording dates, and flag those that only the compact date parser recovers."""
    recorded_on = compact_date("recording_date")
    recovered = recorded_on.isNotNull() & date("recording_date").isNull()
    raw = Datasets(spark, data_dir).raw("secured_roll")
    return raw.select(
        "row_no", recorded_on.alias("recorded_on"), recovered.alias("recovered")
    )


def clean_characteristics(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return one typed row of building and lot details per parcel. Log an error if no input row has a parcel key."""
    data = Datasets(spark, data_dir)
    if (
        data.raw("parcel_characteristics")
        .filter(parcel_key("parcel_number").isNotNull())
        .isEmpty()
    ):
        logger.error(
            "parcel_characteristics: validation failed: no row has a parcel key"
        )
    return data.characteristics


def clean_transfers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each Sacramento parcel's selected sale for the roll year."""
    return Datasets(spark, data_dir).chosen_sales


def clean_tax_rates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return one row per tax rate area, with its total rate and its levies as JSON."""
    return rates.serialize_levies(Datasets(spark, data_dir).rate_areas)


def extract_levies(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Explode each tax rate area into its individual levies."""
    return rates.explode_levies(Datasets(spark, data_dir).rate_areas)


def shapes_to_geojson(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Convert each parcel's geometry to GeoJSON.

    Geometries that cannot be decoded become null and are logged with their parcel; ``undecodable_outlines`` lists them.
    """
    return shapes.convert_to_geojson(Datasets(spark, data_dir).shapes)


def add_missing_columns(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Enrich the roll from each parcel's first deed, without overwriting the roll's zoning and neighborhood."""
    data = Datasets(spark, data_dir)
    roll = filter_by_year(data.secured_roll, data.roll_year).select(
        "row_no", "apn_normalized", "zoning", "neighborhood"
    )
    first_deeds = first_per_key(data.sacramento_deeds, "parcel_key").selectExpr(
        "parcel_key AS apn_normalized", "zoning", "neighborhood", "use_code", "situs"
    )
    return joins.add_missing_columns(roll, first_deeds, ["apn_normalized"])


def assessment_base(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return Placer's active real property assessments, with parcel key, city, address and lot size."""
    data = Datasets(spark, data_dir)
    columns = """row_no asmt apn apn_normalized situs_city street_num street_name situs_unit address owner_name
        tax_rate_area lot_acres lot_sqft last_ownership_transfer_date"""
    return assembled.with_address(
        data.placer_base, data.code_lists["community"]
    ).select(columns.split())


def classify_assessments(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Classify each Placer assessment by land use, property type, taxability and valuation approach."""
    data = Datasets(spark, data_dir)
    columns = "row_no land_use_code land_use_desc property_type taxability_status on_tax_roll valuation_approach"
    classified = assembled.classify(
        data.assessments, data.code_lists["land_use"], data.code_lists["taxability"]
    )
    return classified.select(columns.split())


def assessment_values(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each Placer assessment's certified values, total value and exemptions."""
    return Datasets(spark, data_dir).certified_values.drop("reported_net")


def assessment_best_sale(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each Placer assessment's selected sale for the roll year."""
    data = Datasets(spark, data_dir)
    return deeds.select_best_sales(data.placer_deeds, "asmt", data.cutoff)


def assessment_main_structure(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each Placer assessment's largest building, with invalid values removed."""
    columns = "asmt building_row_no year_built living_area_sqft garage_sqft bedrooms bathrooms pool building_type units"
    return assembled.select_main_structures(Datasets(spark, data_dir).buildings).select(
        columns.split()
    )


def decode_amenities(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Decode each Placer building's heating, view, cooling and fireplace codes to labels."""
    data = Datasets(spark, data_dir)
    decoded = assembled.with_amenities(data.buildings, data.code_lists["scoped"])
    return decoded.select("row_no", "heating", "view", "cooling", "fireplace")
