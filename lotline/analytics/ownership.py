"""Ownership analytics. Parcels can be heavily skewed toward one owner, so owners are only ever aggregated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.addresses import get_leading_fields
from lotline.functions.numbers import total
from lotline.operators.graphs import connected_components
from lotline.operators.joins import lookup_join
from lotline.workspace import materialize


def get_top_owners(real_property: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` owners by assessed value, with their share of the total (including null owners)."""
    owner_totals = real_property.groupBy("owner_party").agg(
        F.count("*").alias("n_parcels"),
        F.size(F.collect_set("county")).cast("long").alias("n_counties"),
        total("total_assessed_value").alias("total_value"),
    )
    owner_totals = materialize(owner_totals)
    sort_order = [F.desc("total_value"), "owner_party"]
    return (
        owner_totals.filter("owner_party IS NOT NULL")
        .orderBy(sort_order)
        .limit(top_n)
        .select(
            "owner_party",
            F.row_number()
            .over(Window.orderBy(sort_order))
            .cast("long")
            .alias("owner_rank"),
            "n_parcels",
            "n_counties",
            "total_value",
            F.try_divide(
                "total_value", owner_totals.agg(total("total_value")).scalar()
            ).alias("value_share"),
        )
    )


def summarize_absentee_ownership(yearly_parcels: DataFrame) -> DataFrame:
    """Count parcels by owner mailing location and compute the absentee share per year and neighborhood."""
    is_on_site = _is_mailing_address_on_site()
    mailing_category = (
        F.when(is_on_site.isNull(), "unknown")
        .when(is_on_site, "on_site")
        .when(F.upper("mail_state") != "CA", "out_of_state")
        .otherwise("in_state")
    )
    categories = ("unknown", "on_site", "in_state", "out_of_state")
    counts = (
        yearly_parcels.withColumn("mailed", mailing_category)
        .groupBy("roll_year", "neighborhood")
        .agg(
            *[
                F.count_if(F.col("mailed") == category).alias(f"n_{category}")
                for category in categories
            ]
        )
    )
    n_absentee = F.col("n_in_state") + F.col("n_out_of_state")
    return counts.withColumn(
        "absentee_share", F.try_divide(n_absentee, n_absentee + F.col("n_on_site"))
    )


def find_duplicate_exemptions(yearly_parcels: DataFrame) -> DataFrame:
    """Find homeowner exemptions whose owner claims more than one in the same year."""
    claims = yearly_parcels.filter(
        "homeowner_exemption > 0 AND owner_party IS NOT NULL"
    ).select(
        "roll_year",
        "apn_normalized",
        "owner_party",
        "homeowner_exemption",
        _is_mailing_address_on_site().alias("mail_on_site"),
    )
    claimant_keys = ["roll_year", "owner_party"]
    duplicate_counts = (
        claims.groupBy(claimant_keys)
        .agg(F.count("*").alias("n_claims"))
        .filter("n_claims > 1")
    )
    return lookup_join(claims, duplicate_counts, claimant_keys, "inner").select(
        "roll_year",
        "apn_normalized",
        "owner_party",
        "n_claims",
        "homeowner_exemption",
        "mail_on_site",
    )


def estimate_distinct_owners(roll: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Estimate distinct owners by tax rate area and year. A null key denotes all areas or all years.

    One HyperLogLog sketch is built per area and year, and the totals are unions of those sketches.
    """
    sketches = (
        roll.filter("tax_rate_area IS NOT NULL AND owner_party IS NOT NULL")
        .groupBy("tax_rate_area", "roll_year")
        .agg(F.hll_sketch_agg("owner_party", log2_registers).alias("sketch"))
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.cube("tax_rate_area", "roll_year").agg(estimate.alias("n_owners"))


def assign_portfolios(parcels: DataFrame) -> DataFrame:
    """Assign each parcel to a portfolio: a connected component of shared owner names and mailing addresses.

    The graph has one edge per distinct (name, address) pair rather than one per pair of parcels.
    """
    name_node = F.concat(F.lit("n"), "owner_party")
    address_node = F.concat(F.lit("a"), "mailing_address")
    parcel_nodes = parcels.select(
        "apn_normalized",
        "owner_party",
        "total_assessed_value",
        F.coalesce(
            name_node, address_node, F.concat(F.lit("p"), "apn_normalized")
        ).alias("node"),
        address_node.alias("address_node"),
    )
    parcel_nodes = materialize(parcel_nodes)
    components = connected_components(
        parcel_nodes.selectExpr("node AS a", "address_node AS b").distinct()
    )
    members = lookup_join(parcel_nodes, components, ["node"]).withColumn(
        "component", F.coalesce("component", "node")
    )
    portfolios = members.groupBy("component").agg(
        F.min("apn_normalized").alias("portfolio_id"),
        F.count("*").alias("n_parcels"),
        F.count_distinct("owner_party").alias("n_names"),
        total("total_assessed_value").alias("portfolio_value"),
    )
    return lookup_join(
        members.select("apn_normalized", "component"), portfolios, ["component"]
    ).drop("component")


def _is_mailing_address_on_site() -> Column:
    return get_leading_fields("address", 1) == get_leading_fields("mailing_address", 1)
