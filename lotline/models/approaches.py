"""Predict a parcel's valuation approach from attributes other than its land use code."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.analytics.names import LEGAL_FORMS
from lotline.models.features import holdout_split, with_features
from lotline.workspace import materialize

# Default prediction when there are no labeled parcels to train on.
FALLBACK_APPROACH = "special"

# Correlated attributes are combined into one feature so that naive Bayes does not double-count them.
_CATEGORICAL_FEATURES = (
    "regexp_extract(zoning, '^[A-Za-z]{1,4}', 0)",
    "concat_ws(' ', string(improvement_value > 0), string(bedrooms > 0), string(floor(log2(living_area_sqft))))",
    "floor(log(4, land_value))",
    "homeowner_exemption > 0",
    "other_exemption > 0",
    "fixture_value > 0 OR personal_property_value > 0",
    f"regexp_extract(owner_party, ' ({'|'.join((*LEGAL_FORMS, 'TRUST'))})$')",
)


def predict_approach(parcels: DataFrame) -> DataFrame:
    """Return each parcel's ``predicted_approach`` and ``confidence`` alongside the approach derived from its code.

    Naive Bayes only aggregates counts, so it trains in one pass and the model is independent of partitioning.
    One fifth of the labeled parcels are held out as ``test``.
    """
    base_columns = ["apn_normalized", "split", "valuation_approach"]
    split_df = parcels.withColumn(
        "split", holdout_split("valuation_approach", "unlabeled")
    )
    dataset = materialize(
        with_features(split_df, _CATEGORICAL_FEATURES, slots=4096).select(
            *base_columns, "features"
        )
    )
    train_df = dataset.filter("split = 'train'")
    classes = sorted(
        row[0] for row in train_df.select("valuation_approach").distinct().collect()
    )
    if not classes:
        return dataset.select(
            *base_columns,
            F.lit(FALLBACK_APPROACH).alias("predicted_approach"),
            F.lit(0.0).alias("confidence"),
        )
    label = F.array_position(F.lit(classes), F.col("valuation_approach")) - 1
    classifier = NaiveBayes(smoothing=0.01).fit(train_df.withColumn("label", label))
    return classifier.transform(dataset).select(
        *base_columns,
        F.get(F.lit(classes), F.col("prediction").cast("int")).alias(
            "predicted_approach"
        ),
        F.round(F.array_max(vector_to_array(F.col("probability"))), 6).alias(
            "confidence"
        ),
    )
