"""Exact medians without collecting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.operators.joins import lookup_join

SKETCH_ACCURACY = 10_000


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Return ``keys, n, median`` over the non-null values, averaging the middle two for an even count.

    A mergeable quantile sketch first gives guaranteed lower and upper bounds on the median. Clamping values
    to these bounds preserves the median, and lets map-side aggregation reduce a group to two counts plus a
    fraction of its rows on the order of ``1 / accuracy``. Only the distinct values within the bounds are ranked.

    ``df`` is read twice. Null keys form their own group.
    """
    values = df.select(*keys, F.col(value_col).cast("double").alias("_value")).filter(
        "_value IS NOT NULL"
    )
    margin = min(0.5, 2 / accuracy)
    bounds = values.groupBy(*keys).agg(
        F.percentile_approx("_value", [0.5 - margin, 0.5 + margin], accuracy).alias(
            "_bracket"
        )
    )
    clamped = F.least(F.greatest("_value", F.col("_bracket")[0]), F.col("_bracket")[1])
    counts = (
        lookup_join(values, bounds, keys, "inner", match_nulls=True)
        .groupBy(*keys, clamped.alias("_value"))
        .agg(F.count("*").alias("_count"))
    )
    window = Window.partitionBy(*keys)
    ranked = counts.withColumns(
        {
            "_through": F.sum("_count").over(window.orderBy("_value")),
            "n": F.sum("_count").over(window),
        }
    )
    midpoint_offset = 2 * F.col("_through") - F.col("n")
    lower = F.min(F.when(midpoint_offset >= 0, F.col("_value")))
    upper = F.min(F.when(midpoint_offset > 0, F.col("_value")))
    return ranked.groupBy(*keys, "n").agg(((lower + upper) / 2).alias("median"))
