"""Track parcel changes between roll years. Assumes at most one row per parcel per year."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.columns import concat_matching_names
from lotline.functions.numbers import total

# Fields compared between years, as a mapping from reported name to source column.
TRACKED_FIELDS = {
    "owner": "owner_party",
    "address": "address",
    "land_use_code": "land_use_code",
    "tax_rate_area": "tax_rate_area",
    "total_assessed_value": "total_assessed_value",
}

# California's cap on annual assessment increases, unless there is a new owner or new construction.
INFLATION_CAP_PCT = 2

# Dollars by which a total may exceed the cap because each of its components was rounded.
ROUNDING_TOLERANCE = 2

_CHANGE_SCHEMA = "struct<roll_year:bigint, change_kind:string, changed_fields:string, old_value:bigint, new_value:bigint>"


def detect_yearly_changes(yearly_parcels: DataFrame, years: Sequence[int]) -> DataFrame:
    """Detect parcels ``added``, ``removed`` or ``changed`` between successive roll years in ``years``."""
    sorted_years = F.lit(sorted(years)).cast("array<bigint>")
    parcel_window = Window.partitionBy("apn_normalized").orderBy("step")
    history = yearly_parcels.withColumn(
        "step", F.array_position(sorted_years, F.col("roll_year"))
    ).select(
        "*",
        F.lag(F.struct("step", *TRACKED_FIELDS.values()))
        .over(parcel_window)
        .alias("before"),
        F.lead("step").over(parcel_window).alias("next_step"),
    )
    year_position = F.col("step")
    year = F.col("roll_year")
    value = F.col("total_assessed_value")
    changed_fields = concat_matching_names(
        {
            name: F.expr(f"NOT {column} <=> before.{column}")
            for name, column in TRACKED_FIELDS.items()
        }
    )
    update = _build_change_struct(
        year, "changed", changed_fields, F.col("before.total_assessed_value"), value
    )
    current_year_change = F.when(
        F.col("before.step") == year_position - 1,
        F.when(changed_fields.isNotNull(), update),
    ).when(year_position > 1, _build_change_struct(year, "added", None, None, value))
    is_removed = (year_position < len(years)) & ~F.col("next_step").eqNullSafe(
        year_position + 1
    )
    next_year_removal = F.when(
        is_removed,
        _build_change_struct(
            F.get(sorted_years, year_position), "removed", None, value, None
        ),
    )
    return history.select(
        "apn_normalized",
        F.inline(F.array_compact(F.array(current_year_change, next_year_removal))),
    ).select(
        "roll_year",
        "apn_normalized",
        "change_kind",
        "changed_fields",
        "old_value",
        "new_value",
    )


def _build_change_struct(*values: Column | str | None) -> Column:
    return F.struct(*map(F.lit, values)).cast(_CHANGE_SCHEMA)


def build_value_bridge(
    changes: DataFrame, inflation_cap_pct: int = INFLATION_CAP_PCT
) -> DataFrame:
    """Aggregate value changes from ``detect_yearly_changes`` into a parcel count and net change per year and cause.

    A year's causes sum to the change in its roll total. Null values are treated as 0.
    """
    cause_sql = f"""
        CASE WHEN change_kind != 'changed' THEN change_kind
             WHEN old_value IS NULL OR new_value IS NULL THEN 'value_missing'
             WHEN find_in_set('owner', changed_fields) > 0 THEN 'new_owner'
             WHEN new_value < old_value THEN 'decline'
             WHEN new_value - {ROUNDING_TOLERANCE} <= old_value * (1 + {inflation_cap_pct} * 0.01) THEN 'inflation'
             ELSE 'above_cap' END AS cause"""
    value_delta = F.try_subtract(F.zeroifnull("new_value"), F.zeroifnull("old_value"))
    return (
        changes.filter("NOT old_value <=> new_value")
        .groupBy("roll_year", F.expr(cause_sql))
        .agg(F.count("*").alias("n_parcels"), total(value_delta).alias("value_change"))
    )


def build_ownership_periods(
    yearly_parcels: DataFrame, latest_year: int | None
) -> DataFrame:
    """Collapse each parcel's consecutive years under the same owner into periods with opening and closing values."""
    owner_keys = ["apn_normalized", "owner_party"]
    # Gaps and islands: the year minus its row number is constant within a run of consecutive years.
    period_id = F.col("roll_year") - F.row_number().over(
        Window.partitionBy(owner_keys).orderBy("roll_year")
    )
    periods = (
        yearly_parcels.withColumn("spell", period_id)
        .groupBy(*owner_keys, "spell")
        .agg(
            F.min("roll_year").alias("from_year"),
            F.max("roll_year").alias("to_year"),
            (F.max("roll_year") == F.lit(latest_year)).alias("is_current"),
            F.min_by("total_assessed_value", "roll_year").alias("opening_value"),
            F.max_by("total_assessed_value", "roll_year").alias("closing_value"),
        )
    )
    return periods.select(
        "apn_normalized",
        "from_year",
        "to_year",
        "owner_party",
        "is_current",
        "opening_value",
        "closing_value",
    )
