"""Sacramento's building and lot characteristics."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame

from lotline.functions.columns import alias_columns
from lotline.functions.keys import parcel_key
from lotline.functions.numbers import number, whole
from lotline.functions.text import text
from lotline.operators.ranking import first_per_key


def clean(raw_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Parse raw columns and keep the first row per parcel. Codes are not decoded and no values are masked."""
    typed_df = raw_df.select(*scope, "row_no", *_fields())
    return first_per_key(typed_df, "apn_normalized", scope).drop("row_no")


@cache
def _fields() -> list[Column]:
    return alias_columns(
        {
            "apn_normalized": parcel_key("parcel_number"),
            "quality_class": text("quality_class"),
            "condition": text("condition"),
            "year_built": whole("effective_year"),
            "stories": whole("number_of_stories"),
            "roof_cover": text("roof_cover"),
            "slab": text("slab_floor"),
            "heating_cooling": text("central_air_conditioning"),
            "bedrooms": whole("number_of_bedrooms"),
            "bathrooms": number("number_of_bathrooms"),
            "dining_rooms": whole("dining_room"),
            "utility_rooms": whole("utility_room"),
            "supplemental_rooms": whole("supplemental_rooms"),
            "total_rooms": number("total_number_of_rooms"),
            "lot_sqft": whole("square_footage"),
            "lot_acres": number("acres"),
            "first_floor_sqft": whole("first_floor_area"),
            "second_floor_sqft": whole("second_floor_area"),
            "basement_sqft": whole("finish_basement_area"),
            "garage_sqft": whole("garage_area"),
            "converted_garage_sqft": whole("converted_garage_area"),
            "total_addition_sqft": whole("total_addition_area"),
            "living_area_sqft": whole("area_4_modification"),
            "garage": whole("number_of_parking_stalls"),
            "pool_year": whole("pool_date"),
            "transfer_tax_amount": whole("irs_stamp_amount"),
            "transfer_tax_code": text("irs_stamp_code"),
        }
    )
