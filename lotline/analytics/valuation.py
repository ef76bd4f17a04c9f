"""Sales-based parcel valuation and assessment quality checks.

These functions expect parcels enriched with building details and their selected sale. A parcel counts as
sold only if it was sold individually, because a group sale's price also covers other parcels.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.operators.joins import lookup_join
from lotline.operators.medians import exact_median
from lotline.operators.ranking import top_n_per_key
from lotline.workspace import materialize

# Scales a median absolute deviation to a standard deviation (Iglewicz and Hoaglin, 1993).
MAD_TO_Z = 0.6745


def homes(parcels: DataFrame) -> DataFrame:
    """Filter to parcels that are valued by comparable sales and have a positive living area."""
    return parcels.filter("valuation_approach = 'cma' AND living_area_sqft > 0")


def compute_ratio_study(parcels: DataFrame) -> DataFrame:
    """Compute the level, dispersion and price-related differential of assessment-to-sale-price ratios.

    Returns one row per neighborhood and one for the county. Outliers are not trimmed.
    """
    sales = parcels.filter("NOT is_group_sale AND total_assessed_value > 0").selectExpr(
        "neighborhood",
        "double(total_assessed_value) AS value",
        "double(last_sale_price) AS price",
        "total_assessed_value / last_sale_price AS ratio",
    )
    scopes = F.expr(
        "explode(map('neighborhood', neighborhood, 'county', NULL)) AS (scope, neighborhood)"
    )
    group_keys = ["scope", "neighborhood"]
    ratios = (
        materialize(sales)
        .select(scopes, "value", "price", "ratio")
        .filter("scope = 'county' OR neighborhood IS NOT NULL")
    )
    return (
        lookup_join(
            ratios,
            exact_median(ratios, group_keys, "ratio"),
            group_keys,
            "inner",
            match_nulls=True,
        )
        .groupBy(group_keys)
        .agg(
            F.expr("count(*) AS n_sales"),
            F.expr("max(median) AS median_ratio"),
            F.expr("avg(ratio) AS mean_ratio"),
            F.expr("100 * avg(abs(ratio - median)) / max(median) AS dispersion"),
            F.expr("avg(ratio) / (sum(value) / sum(price)) AS price_differential"),
        )
    )


def estimate_values_from_comps(
    all_homes: DataFrame, max_comps: int = 5, size_tolerance: float = 0.25
) -> DataFrame:
    """Estimate each home's value from the median price per square foot of the neighborhood sales closest in size.

    This avoids joining homes directly to sales. Homes of the same size share the same candidates, which can
    only come from the nearest few sizes with sales, so the search runs on each neighborhood's distinct sizes.
    One extra candidate is kept throughout because a sold home is excluded from its own comparables.
    """
    size_keys = ["neighborhood", "sqft"]
    n_candidates = max_comps + 1
    subjects = all_homes.selectExpr(
        "apn_normalized",
        "neighborhood",
        "living_area_sqft AS sqft",
        "-unix_date(last_sale_date) AS age",
        "if(NOT is_group_sale, last_sale_price / living_area_sqft, NULL) AS unit_price",
    )
    subjects = materialize(subjects)
    eligible_homes = subjects.filter("neighborhood IS NOT NULL")
    # The step column is the running count of sizes that have sales, up to and including the current size.
    sales_by_size = (
        top_n_per_key(
            eligible_homes,
            size_keys,
            [F.isnull("unit_price"), "age", "apn_normalized"],
            n_candidates,
        )
        .groupBy(size_keys)
        .agg(
            F.expr(
                "collect_list((sqft, age, apn_normalized, unit_price)) FILTER (WHERE unit_price > 0) AS sales"
            )
        )
        .withColumn(
            "step",
            F.count_if(F.size("sales") > 0).over(
                Window.partitionBy("neighborhood").orderBy("sqft")
            ),
        )
    )
    size_window = (
        Window.partitionBy("neighborhood")
        .orderBy("sqft")
        .rowsBetween(-max_comps, max_comps)
    )
    similar_sales = sales_by_size.filter(F.size("sales") > 0).select(
        "neighborhood",
        "step",
        F.flatten(F.collect_list("sales").over(size_window)).alias("nearby"),
    )
    sort_key_sql = (
        "(abs(sale.sqft - sqft) AS gap, sale.age, sale.apn_normalized, sale.unit_price)"
    )
    candidates_sql = f"slice(sort_array(transform(nearby, sale -> {sort_key_sql})), 1, {n_candidates}) AS candidates"
    size_ranks = sales_by_size.selectExpr(*size_keys, "greatest(step, 1) AS step")
    candidates = size_ranks.join(similar_sales, ["neighborhood", "step"]).selectExpr(
        *size_keys, candidates_sql
    )
    valid_comps = F.filter(
        "candidates",
        lambda sale: (sale.apn_normalized != F.col("apn_normalized"))
        & (sale.gap <= F.col("sqft") * size_tolerance),
    )
    with_comps = lookup_join(subjects, candidates, size_keys).withColumn(
        "comps", F.slice(valid_comps, 1, max_comps)
    )
    n_comps = F.coalesce(F.array_size("comps"), F.lit(0))
    prices = F.sort_array("comps.unit_price")
    median = (
        F.get(prices, F.shiftright(n_comps - 1, 1))
        + F.get(prices, F.shiftright(n_comps, 1))
    ) / 2
    return with_comps.select(
        "apn_normalized",
        n_comps.cast("long").alias("n_comps"),
        F.when(n_comps > 0, F.array_join("comps.apn_normalized", ",")).alias(
            "comp_keys"
        ),
        (F.col("sqft") * median).alias("estimated_value"),
    )


def find_appeal_candidates(
    estimates: DataFrame, bills: DataFrame, min_comps: int = 3, margin: float = 0.1
) -> DataFrame:
    """Find billed homes assessed above their ``estimate_values_from_comps`` value by more than ``margin`` plus a cent.

    Tax savings are limited to the part of the excess value that exemptions do not already cover.
    """
    billed = bills.filter("bill_status = 'billed'")
    is_overassessed = (
        F.col("total_assessed_value") - (1 + margin) * F.col("estimated_value") > 0.01
    )
    return (
        estimates.filter(F.col("n_comps") >= min_comps)
        .join(billed, "apn_normalized")
        .filter(is_overassessed)
        .withColumn(
            "excess_value", F.col("total_assessed_value") - F.col("estimated_value")
        )
        .selectExpr(
            "apn_normalized",
            "total_assessed_value",
            "n_comps",
            "comp_keys",
            "estimated_value",
            "excess_value",
            "tax_due",
            "least(excess_value, net_value) * total_tax_rate_pct / 100 AS tax_saving",
        )
    )


def estimate_vacant_land_values(parcels: DataFrame, min_sales: int = 3) -> DataFrame:
    """Value each lot at its neighborhood's median unit price, falling back to city, then county, if sales are too few."""
    lots = parcels.filter("valuation_approach = 'land' AND lot_sqft > 0").selectExpr(
        "apn_normalized",
        "lot_sqft",
        "map('neighborhood', neighborhood, 'city', situs_city, 'county', county) AS areas",
        "if(NOT is_group_sale, last_sale_price / lot_sqft, NULL) AS unit_price",
    )
    lots_by_area = (
        materialize(lots)
        .select("*", F.posexplode("areas").alias("width", "basis", "area"))
        .drop("areas")
    )
    median_prices = exact_median(lots_by_area, ["basis", "area"], "unit_price").filter(
        F.col("n") >= min_sales
    )
    most_specific_area = F.expr(
        "min((width, basis, n, median)) FILTER (WHERE n IS NOT NULL) AS best"
    )
    return (
        lookup_join(lots_by_area, median_prices, ["basis", "area"])
        .groupBy("apn_normalized", "lot_sqft")
        .agg(most_specific_area)
        .selectExpr(
            "apn_normalized",
            "coalesce(best.basis, 'none') AS basis",
            "coalesce(best.n, 0) AS n_sales",
            "best.median AS price_per_sqft",
            "best.median * lot_sqft AS estimated_value",
        )
    )


def find_assessment_outliers(
    all_homes: DataFrame, min_homes: int = 10, threshold: float = 3.5
) -> DataFrame:
    """Find homes whose assessed value per square foot is a neighborhood outlier by modified z-score."""
    assessed = all_homes.filter(
        "neighborhood IS NOT NULL AND total_assessed_value > 0"
    ).selectExpr(
        "apn_normalized",
        "neighborhood",
        "total_assessed_value / living_area_sqft AS value_per_sqft",
    )
    assessed = materialize(assessed)
    group_keys = ["neighborhood"]
    medians = exact_median(assessed, group_keys, "value_per_sqft").filter(
        F.col("n") >= min_homes
    )
    medians = materialize(
        medians.selectExpr("neighborhood", "median AS neighborhood_median")
    )
    deviation = F.col("value_per_sqft") - F.col("neighborhood_median")
    with_medians = lookup_join(assessed, medians, group_keys, "inner")
    neighborhood_mad = exact_median(
        with_medians.withColumn("deviation", F.abs(deviation)), group_keys, "deviation"
    )
    return (
        lookup_join(with_medians, neighborhood_mad, group_keys, "inner")
        .select(
            *with_medians.columns,
            F.try_divide(MAD_TO_Z * deviation, "median").alias("score"),
        )
        .filter(F.abs("score") > threshold)
    )


def stratified_sample(
    parcels: DataFrame,
    strata: Sequence[str],
    sampling_interval: int = 50,
    seed: int = 0,
    block_bits: int = 12,
) -> DataFrame:
    """Sample exactly ``1 / sampling_interval`` of each stratum, rounded up, adding ``stratum_size`` and ``weight``.

    The parcels with the smallest key hashes are selected, so the sample is unbiased and deterministic. Row counts
    per block of hash values identify the blocks that contain them; only those blocks are sorted, each independently.
    """
    key_hash = F.xxhash64(F.lit(seed), "apn_normalized")
    hashed_parcels = parcels.select(
        "apn_normalized",
        *strata,
        key_hash.alias("ticket"),
        F.shiftright(key_hash, 64 - block_bits).alias("block"),
    )
    block_keys = [*strata, "block"]
    stratum_window = Window.partitionBy(*strata)
    selected_blocks = (
        hashed_parcels.groupBy(block_keys)
        .count()
        .withColumns(
            {
                "stratum_size": F.sum("count").over(stratum_window),
                "earlier": F.sum("count").over(stratum_window.orderBy("block"))
                - F.col("count"),
            }
        )
        .withColumn(
            "quota",
            F.expr(f"(stratum_size + {sampling_interval - 1}) DIV {sampling_interval}"),
        )
        .filter("earlier < quota")
    )
    rank = F.col("earlier") + F.row_number().over(
        Window.partitionBy(block_keys).orderBy("ticket", "apn_normalized")
    )
    return (
        lookup_join(
            hashed_parcels, selected_blocks, block_keys, "inner", match_nulls=True
        )
        .withColumn("place", rank)
        .filter("place <= quota")
        .selectExpr(
            "apn_normalized", *strata, "stratum_size", "stratum_size / quota AS weight"
        )
    )
