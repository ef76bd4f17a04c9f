"""A unified schema for the three rolls, and the value and tax aggregates built on it."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.numbers import subtract_exemptions, sum_non_null, total
from lotline.functions.text import title
from lotline.operators.joins import lookup_join
from lotline.operators.ranking import first_per_key
from lotline.rolls.unsecured import host_parcel_key

COMMON_COLUMNS = """
    county roll_type apn_normalized roll_year address situs_number situs_street situs_city owner_name
    tax_rate_area land_use_desc valuation_approach on_tax_roll land_value improvement_value
    total_assessed_value exemptions
""".split()

SUBTOTAL_LEVELS = ("county", "roll_type", "situs_city", "valuation_approach")
GRID_CELLS_PER_DEGREE = (16, 128, 1024)
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def union_rolls(
    secured: DataFrame, unsecured: DataFrame, assembled: DataFrame
) -> DataFrame:
    """Union the rolls into ``COMMON_COLUMNS`` and ``net_value``, keeping each roll's first row per parcel or account."""
    rolls = (
        secured,
        unsecured.withColumnRenamed("dba_name", "owner_name"),
        assembled.withColumns(
            {"situs_number": F.col("street_num"), "situs_street": title("street_name")}
        ),
    )
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(_select_common_columns, rolls),
    )
    deduplicated = first_per_key(unioned, "apn_normalized", ["county", "roll_type"])
    return deduplicated.select(
        *COMMON_COLUMNS,
        subtract_exemptions("total_assessed_value", "exemptions").alias("net_value"),
    )


def _select_common_columns(roll: DataFrame) -> DataFrame:
    exemptions = sum_non_null(
        *[name for name in roll.columns if name.endswith("_exemption")]
    )
    common_cols = [name for name in roll.columns if name in COMMON_COLUMNS]
    return roll.select(
        "row_no", *common_cols, F.coalesce(exemptions, F.lit(0)).alias("exemptions")
    )


def compute_subtotals(
    unified: DataFrame, levels: Sequence[str] = SUBTOTAL_LEVELS
) -> DataFrame:
    """Roll up counts and values by each prefix of ``levels``; ``depth`` distinguishes subtotals from null groups.

    Rows are aggregated once at the finest grain and only that result is rolled up. The grand total is
    returned even when the rolls are empty.
    """
    measures = {
        "assessed_value": "total_assessed_value",
        "exemptions": "exemptions",
        "net_value": "net_value",
    }
    base_totals = unified.groupBy(*levels).agg(
        F.count("*").alias("n_parcels"),
        *[total(column).alias(name) for name, column in measures.items()],
    )
    totals_by_depth = base_totals.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.lit(len(levels))))
    )
    grand_total = unified.sparkSession.range(1).toDF("depth")
    group_keys = [
        F.when(F.col("depth") > index, F.col(name)).alias(name)
        for index, name in enumerate(levels)
    ]
    return (
        totals_by_depth.unionByName(grand_total, allowMissingColumns=True)
        .groupBy("depth", *group_keys)
        .agg(*[total(name).alias(name) for name in ("n_parcels", *measures)])
    )


def compute_tax_bills(unified: DataFrame, rate_areas: DataFrame) -> DataFrame:
    """Add each row's tax rate, ``bill_status`` and ``tax_due``, using exact decimals rounded to cents.

    Rates are percentages, so multiplying dollars by the rate gives cents.
    """
    with_rates = lookup_join(
        unified,
        rate_areas.select("tax_rate_area", "total_tax_rate_pct"),
        ["tax_rate_area"],
    )
    status_sql = """
        CASE WHEN NOT on_tax_roll THEN 'not_billed'
             WHEN net_value IS NULL THEN 'no_value'
             WHEN total_tax_rate_pct IS NULL THEN 'no_rate'
             ELSE 'billed' END"""
    cents_sql = "round(cast(net_value AS decimal(19,0)) * try_cast(total_tax_rate_pct AS decimal(18,13)))"
    tax_due_sql = (
        f"try_cast(if(NOT on_tax_roll, 0, {cents_sql} * 0.01) AS decimal(20,2))"
    )
    return with_rates.withColumns(
        {"bill_status": F.expr(status_sql), "tax_due": F.expr(tax_due_sql)}
    )


def compute_levy_revenue(bills: DataFrame, levies: DataFrame) -> DataFrame:
    """Compute each levy's tax base and revenue by county. Bills are pre-aggregated by area before the join."""
    area_totals = (
        bills.filter("bill_status = 'billed'")
        .groupBy("county", "tax_rate_area")
        .agg(F.count("*").alias("bills"), total("net_value").alias("base"))
    )
    rates = levies.groupBy("tax_rate_area", "levy_name").agg(
        F.sum("rate_pct").alias("rate_pct")
    )
    return (
        area_totals.join(rates, "tax_rate_area")
        .groupBy("county", "levy_name")
        .agg(
            F.count("*").alias("n_areas"),
            F.sum("bills").alias("n_bills"),
            total("base").alias("tax_base"),
            F.expr("sum(base * rate_pct / 100) AS revenue"),
        )
    )


def aggregate_accounts_by_parcel(accounts: DataFrame, parcels: DataFrame) -> DataFrame:
    """Aggregate unsecured accounts by host parcel and join the parcel's secured value."""
    account_totals = accounts.groupBy(host_parcel_key().alias("parcel_key")).agg(
        F.count("*").alias("n_accounts"),
        F.expr("count_if(boat_value > 0) AS n_boats"),
        F.expr("count_if(aircraft_value > 0) AS n_aircraft"),
        total("total_assessed_value").alias("unsecured_value"),
    )
    host_parcels = parcels.selectExpr(
        "apn_normalized AS parcel_key",
        "true AS host_found",
        "total_assessed_value AS secured_value",
    )
    return (
        account_totals.join(host_parcels, "parcel_key", "left")
        .fillna({"host_found": False})
        .withColumn("combined_value", sum_non_null("unsecured_value", "secured_value"))
    )


def aggregate_values_by_grid_cell(
    parcels: DataFrame,
    points: DataFrame,
    resolutions: Sequence[int] = GRID_CELLS_PER_DEGREE,
) -> DataFrame:
    """Aggregate parcel counts and values by grid cell at each of the ``resolutions``, in cells per degree."""
    parcels_by_resolution = parcels.join(points, "apn_normalized").withColumn(
        "cells_per_degree", F.explode(F.lit(list(resolutions)).cast("array<bigint>"))
    )
    return parcels_by_resolution.groupBy(
        "cells_per_degree",
        F.expr("floor(longitude * cells_per_degree) AS cell_x"),
        F.expr("floor(latitude * cells_per_degree) AS cell_y"),
    ).agg(
        F.count("*").alias("n_parcels"),
        total("total_assessed_value").alias("total_value"),
        total("land_value").alias("land_value"),
    )


def compute_value_quantiles(
    yearly_parcels: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate ``QUANTILES`` of assessed value by year and approach, with rank error at most ``1 / accuracy``."""
    aggregated = (
        yearly_parcels.filter("total_assessed_value IS NOT NULL")
        .groupBy("roll_year", "valuation_approach")
        .agg(
            F.count("*").alias("n_parcels"),
            F.percentile_approx(
                "total_assessed_value", list(QUANTILES.values()), accuracy
            ).alias("_values"),
        )
    )
    quantile_cols = {
        name: F.col("_values")[index] for index, name in enumerate(QUANTILES)
    }
    return aggregated.withColumns(quantile_cols).drop("_values")
