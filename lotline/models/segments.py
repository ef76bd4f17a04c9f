"""Sorting homes into market segments of similar size and age."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.rolls.assembled import EARLIEST_YEAR_BUILT
from lotline.workspace import materialize

PROFILES_PER_TASK = 200_000

_FEATURE_COLUMNS = ("bedrooms", "bathrooms", "year_built", "log_area")


def segment_homes(
    homes: DataFrame, roll_year: int, count: int = 8, seed: int = 1
) -> DataFrame:
    """The k-means ``segment`` of each home that has rooms and a plausible year, on standardised traits.

    Homes are first reduced to their distinct profiles, weighted by how many have each, and the
    iterations run on those. The profiles are laid out by their own values, so the seeded start does not
    depend on the cluster or on how the input was split. With no more profiles than segments, each is one.
    """
    described = homes.filter(
        F.col("year_built").between(EARLIEST_YEAR_BUILT, roll_year)
    ).selectExpr(
        "apn_normalized",
        "bedrooms",
        "bathrooms",
        "year_built",
        "ln(living_area_sqft) AS log_area",
    )
    # Bathrooms are the one trait that can be large enough to overflow a variance.
    bounded = F.expr("least(greatest(bathrooms, -1e18), 1e18)")
    described = materialize(described.dropna().withColumn("bathrooms", bounded))
    profiles = described.groupBy(*_FEATURE_COLUMNS).count()
    n_profiles = profiles.count()
    if n_profiles <= count:
        own_segments = profiles.withColumn(
            "segment", F.row_number().over(Window.orderBy(*_FEATURE_COLUMNS)) - 1
        )
        return described.join(own_segments, list(_FEATURE_COLUMNS)).selectExpr(
            "apn_normalized", "bigint(segment) AS segment"
        )

    moments = [
        F.struct(F.round(F.avg(trait), 8), F.round(F.stddev_pop(trait), 8))
        for trait in _FEATURE_COLUMNS
    ]
    scales = zip(_FEATURE_COLUMNS, described.agg(*moments).first())
    features = array_to_vector(
        F.array(
            [
                (F.col(trait) - mean) / (spread or 1.0)
                for trait, (mean, spread) in scales
            ]
        )
    )
    laid_out = profiles.repartition(
        math.ceil(n_profiles / PROFILES_PER_TASK), *_FEATURE_COLUMNS
    ).sortWithinPartitions(*_FEATURE_COLUMNS)
    clustering = KMeans(k=count, seed=seed, maxIter=50, tol=1e-3, weightCol="count")
    model = clustering.fit(laid_out.withColumn("features", features))
    return model.transform(described.withColumn("features", features)).selectExpr(
        "apn_normalized", "bigint(prediction) AS segment"
    )
