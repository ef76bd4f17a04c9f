"""Estimate a building's living area from its room counts, age and type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.models.features import (
    fit_linear,
    clipped_exp,
    holdout_split,
    with_features,
)
from lotline.workspace import materialize

# Room counts are also crossed with building type, since a bathroom implies a different size in a house than a shop.
_BATHS = "least(floor(bathrooms), 12)"
_BEDROOMS = "least(bedrooms, 12)"
_CATEGORICAL_FEATURES = (
    "building_type",
    f"if(bathrooms IS NULL, NULL, {_BATHS})",
    f"concat(building_type, ' ', if(bathrooms IS NULL, -1, {_BATHS}))",
    f"concat(building_type, ' ', if(bedrooms IS NULL, -1, {_BEDROOMS}))",
    "year_built DIV 25",
    "garage_sqft > 0",
    "floor(log2(units))",
)


def estimate_living_area(buildings: DataFrame) -> DataFrame:
    """Return each building's ``recorded_sqft`` and ``predicted_sqft``, using a regression on log area.

    One fifth of the buildings with a recorded area are held out as ``test`` to measure prediction error.
    """
    labeled_df = buildings.withColumn(
        "recorded_sqft", F.expr("if(living_area_sqft > 0, living_area_sqft, NULL)")
    )
    split_df = labeled_df.withColumn("split", holdout_split("recorded_sqft", "missing"))
    features_df = with_features(split_df, _CATEGORICAL_FEATURES, slots=512)
    dataset = materialize(
        features_df.select("row_no", "split", "recorded_sqft", "features")
    )
    regression = fit_linear(dataset.filter("split = 'train'"), F.log("recorded_sqft"))
    predicted_sqft = F.round(clipped_exp(F.col("prediction")), 1)
    return regression.transform(dataset).select(
        "row_no", "split", "recorded_sqft", predicted_sqft.alias("predicted_sqft")
    )
