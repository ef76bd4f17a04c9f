"""Profile a delivery's columns and measure year-over-year data drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.text import text
from lotline.workspace import materialize_as_parquet


def to_format_pattern(value: Column) -> Column:
    """Convert a value to its format pattern: each ASCII digit becomes ``9`` and each run of letters a single ``A``."""
    return F.regexp_replace(F.translate(value, "012345678", "9" * 9), r"\p{L}+", "A")


def profile_columns_by_year(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute blank count, distinct count, most frequent pattern and year-over-year shift per year and column.

    A shift is the total variation distance between two years' value or pattern distributions, with blank treated as
    its own value. Values are pre-aggregated before the shuffle, and each value's counts for all years are stored in
    one row, so years are compared without a join.
    """
    row_counts = dict(sorted(raw.groupBy("roll_year").count().collect()))
    year_indices = range(len(row_counts))
    cells = raw.select(
        "roll_year",
        F.posexplode(F.array(*map(text, columns))).alias("position", "value"),
    )
    counts_array = F.array(
        *[F.count_if(F.col("roll_year") == year) for year in row_counts]
    ).cast("array<long>")
    value_counts = materialize_as_parquet(
        cells.groupBy("position", "value").agg(counts_array.alias("n")), "values"
    )
    yearly_counts = [F.get("n", index) for index in year_indices]
    by_pattern = value_counts.groupBy(
        "position", to_format_pattern(F.col("value")).alias("value")
    )
    pattern_counts = by_pattern.agg(F.array(*map(F.sum, yearly_counts)).alias("n"))

    def to_yearly_array(
        exprs: Sequence[Column], element_type: str, name: str
    ) -> Column:
        return F.array(*exprs).cast(f"array<{element_type}>").alias(name)

    shares = [
        count / n_rows for count, n_rows in zip(yearly_counts, row_counts.values())
    ]
    distances = [
        F.sum(F.abs(shares[index] - shares[index - 1])) / 2 if index else F.lit(None)
        for index in year_indices
    ]
    shifts = [F.when(distance > 1, 1).otherwise(distance) for distance in distances]
    has_value = F.isnotnull("value")
    top_patterns = [
        F.min(F.when(has_value & (count > 0), F.struct(-count, "value")))["value"]
        for count in yearly_counts
    ]
    value_stats = value_counts.groupBy("position").agg(
        to_yearly_array(
            [F.sum(F.when(has_value, 0).otherwise(count)) for count in yearly_counts],
            "long",
            "n_blank",
        ),
        to_yearly_array(
            [F.count_if(has_value & (count > 0)) for count in yearly_counts],
            "long",
            "n_distinct",
        ),
        to_yearly_array(shifts, "double", "value_shift"),
    )
    pattern_stats = pattern_counts.groupBy("position").agg(
        to_yearly_array(top_patterns, "string", "top_pattern"),
        to_yearly_array(shifts, "double", "pattern_shift"),
    )
    metric_cols = [
        "n_rows",
        "n_blank",
        "n_distinct",
        "top_pattern",
        "value_shift",
        "pattern_shift",
    ]
    literal_cols = [
        to_yearly_array(map(F.lit, row_counts), "long", "roll_year"),
        to_yearly_array(map(F.lit, row_counts.values()), "long", "n_rows"),
    ]
    profile = value_stats.join(pattern_stats, "position").select("*", *literal_cols)
    yearly_profile = profile.select(
        "position", F.inline(F.arrays_zip("roll_year", *metric_cols))
    )
    return yearly_profile.select(
        "roll_year",
        F.get(F.lit(list(columns)), "position").alias("column_name"),
        *metric_cols,
    )
