"""Property market analytics based on deeds. The data may be heavily skewed toward a single parcel or buyer."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.numbers import total
from lotline.operators.graphs import find_chain_roots
from lotline.operators.joins import lookup_join
from lotline.operators.medians import exact_median
from lotline.operators.ranking import first_per_group
from lotline.operators.sequences import with_previous_value
from lotline.workspace import materialize


def allocate_group_prices(ledger: DataFrame, weights: DataFrame) -> DataFrame:
    """Allocate each multi-parcel deal's price across its parcels using ``weights(county, parcel_key, weight)``.

    A deal in which any parcel lacks a positive weight is split evenly instead.
    """
    deal_keys = ["county", "document_id"]
    deal_parcels = (
        ledger.where("is_group_sale AND document_id IS NOT NULL")
        .groupBy(*deal_keys, "parcel_key")
        .agg(F.max("price").alias("price"))
    )
    weighted_parcels = lookup_join(deal_parcels, weights, ["county", "parcel_key"])
    deals = weighted_parcels.groupBy(deal_keys).agg(
        F.count("*").alias("n_parcels"),
        F.max("price").alias("deal_price"),
        F.expr("if(count_if(weight > 0) = count(*), 'value', 'equal') AS basis"),
        F.expr("sum(double(weight)) AS deal_weight"),
    )
    return lookup_join(weighted_parcels, deals, deal_keys, "inner").selectExpr(
        *deal_keys,
        "parcel_key",
        "n_parcels",
        "deal_price",
        "basis",
        "if(basis = 'value', double(deal_price) * weight / deal_weight, deal_price / n_parcels) AS allocated_price",
    )


def join_roll_as_of_sale(sales: DataFrame, yearly_parcels: DataFrame) -> DataFrame:
    """As-of join each sale to its parcel's latest roll from the sale year or earlier."""
    next_year = F.lead("roll_year").over(
        Window.partitionBy("apn_normalized").orderBy("roll_year")
    )
    rolls = yearly_parcels.select(
        F.col("apn_normalized").alias("parcel_key"),
        "roll_year",
        next_year.alias("superseded_in"),
        "total_assessed_value",
        "owner_party",
    )
    as_of_condition = F.expr(
        "year(sale_date) >= roll_year AND (superseded_in IS NULL OR year(sale_date) < superseded_in)"
    )
    return lookup_join(
        sales, rolls, ["parcel_key"], condition=as_of_condition
    ).selectExpr(
        "row_no",
        "parcel_key",
        "sale_date",
        "price",
        "roll_year",
        "total_assessed_value AS assessed_value",
        "if(is_group_sale, NULL, try_subtract(price, total_assessed_value)) AS value_step",
        "seller = owner_party AS seller_on_roll",
    )


def compute_monthly_trend(ledger: DataFrame, trailing_months: int = 3) -> DataFrame:
    """Aggregate single-parcel sales by county and month: exact median, trailing median and year-over-year ratio."""
    sales = ledger.where("NOT is_group_sale").select(
        "county", F.trunc("sale_date", "month").alias("month"), "price"
    )
    sales = materialize(sales)
    # Emit each sale once for its own month and once for each trailing window that includes it.
    periods = [(0, False), *[(offset, True) for offset in range(trailing_months)]]
    stacked_periods = F.stack(
        F.lit(len(periods)), *[F.lit(part) for period in periods for part in period]
    )
    expanded_sales = sales.select("*", stacked_periods.alias("ahead", "pooled"))
    expanded_sales = expanded_sales.withColumn(
        "sale_month", F.add_months("month", "ahead")
    )
    medians = (
        exact_median(expanded_sales, ["county", "sale_month", "pooled"], "price")
        .groupBy("county", "sale_month")
        .agg(
            F.expr("max(median) FILTER (WHERE NOT pooled) AS median_price"),
            F.expr("max(median) FILTER (WHERE pooled) AS trailing_median"),
        )
    )
    volumes = sales.groupBy("county", F.col("month").alias("sale_month")).agg(
        F.count("*").alias("n_sales"), total("price").alias("total_price")
    )
    month_index = F.year("sale_month") * 12 + F.month("sale_month")
    prior_year_window = (
        Window.partitionBy("county").orderBy(month_index).rangeBetween(-12, -12)
    )
    return volumes.join(medians, ["county", "sale_month"]).withColumn(
        "year_ratio",
        F.col("median_price") / F.max("median_price").over(prior_year_window),
    )


def with_previous_sale(ledger: DataFrame) -> DataFrame:
    """Return single-parcel sales with a ``previous`` struct: the date, price and buyer of the parcel's prior sale."""
    sale = F.struct("sale_date", "price", "buyer")
    return with_previous_value(
        ledger.where("NOT is_group_sale"), ["county", "parcel_key"], "sale_date", sale
    )


def find_quick_resales(ledger: DataFrame, within_days: int = 365) -> DataFrame:
    """Find sales in which a parcel's previous buyer resold it at most ``within_days`` days after buying it."""
    resales = with_previous_sale(ledger).where("previous.buyer = seller")
    return resales.selectExpr(
        "county",
        "row_no",
        "parcel_key",
        "seller AS trader",
        "previous.sale_date AS bought_on",
        "sale_date AS sold_on",
        "bigint(datediff(sale_date, previous.sale_date)) AS days_held",
        "previous.price AS bought_for",
        "price AS sold_for",
        "price - previous.price AS gain",
    ).where(F.col("days_held") <= within_days)


def compute_repeat_sales_index(ledger: DataFrame) -> DataFrame:
    """Compute a quarterly price index per county using the Bailey, Muth and Nourse (1963) repeat-sales regression.

    Spark aggregates consecutive sale pairs to a count and a sum per pair of quarters, the regression's sufficient
    statistics. The size of each county's problem is therefore bounded by the number of quarters, not of sales.
    """
    sale_pairs = with_previous_sale(ledger).selectExpr(
        "county",
        "trunc(previous.sale_date, 'quarter') AS bought",
        "trunc(sale_date, 'quarter') AS sold",
        "ln(price / previous.price) AS growth",
    )
    quarter_pair_stats = (
        sale_pairs.where("bought < sold")
        .groupBy("county", "bought", "sold")
        .agg(F.count("*").alias("pairs"), F.sum("growth").alias("growth"))
    )
    return quarter_pair_stats.groupBy("county").applyInPandas(
        _fit_index,
        "county string, quarter_start date, n_pairs bigint, price_index double",
    )


def _fit_index(moves: pd.DataFrame) -> pd.DataFrame:
    """Solve the normal equations for one county, using its latest quarter as the base period (index = 100)."""
    quarters, quarter_indices = np.unique(
        np.concatenate([moves.bought, moves.sold]), return_inverse=True
    )
    buy_idx, sell_idx = quarter_indices.reshape(2, -1)
    pair_counts = np.zeros((len(quarters), len(quarters)))
    pair_counts[buy_idx, sell_idx] = pair_counts[sell_idx, buy_idx] = moves.pairs
    net_growth = np.bincount(sell_idx, moves.growth, len(quarters)) - np.bincount(
        buy_idx, moves.growth, len(quarters)
    )

    connected = frontier = np.arange(len(quarters)) == len(quarters) - 1
    while frontier.any():
        frontier = pair_counts[frontier].any(axis=0) & ~connected
        connected = connected | frontier
    free_idx = np.flatnonzero(connected)[:-1]
    laplacian = np.diag(pair_counts.sum(axis=1)) - pair_counts
    log_index = np.zeros(len(quarters))
    log_index[free_idx] = np.linalg.solve(
        laplacian[np.ix_(free_idx, free_idx)], net_growth[free_idx]
    )
    return pd.DataFrame(
        {
            "county": moves.county.iloc[0],
            "quarter_start": quarters,
            "n_pairs": pair_counts.sum(axis=1).astype("int64"),
            "price_index": pd.Series(100 * np.exp(log_index)).where(connected),
        }
    )


def find_frequent_buyers(deeds: DataFrame, share_denominator: int = 1_000) -> DataFrame:
    """Find buyers named in at least ``1 / share_denominator`` of deeds with a non-null buyer, using exact counts."""
    counts = (
        deeds.groupBy("buyer")
        .agg(F.count("buyer").alias("n_deeds"))
        .where("n_deeds > 0")
    )
    return counts.where(
        F.col("n_deeds") * share_denominator >= counts.agg(F.sum("n_deeds")).scalar()
    )


def build_title_chains(deeds: DataFrame) -> DataFrame:
    """Build chains of title by linking each deed to the latest earlier deed that conveyed the parcel to its grantor.

    Each deed is exploded into a grantor event and a grantee event. Within each parcel and party name, a grantor
    event links to the last grantee event before it, which avoids a pairwise join of deeds.
    """
    valid_deeds = deeds.where("parcel_key IS NOT NULL AND event_date IS NOT NULL")
    unique_deeds = first_per_group(
        valid_deeds, ["parcel_key", "event_date", "event_pg", "seller", "buyer"]
    )
    order_cols = ["parcel_key", "event_date", "row_no"]
    events = unique_deeds.select(
        *order_cols, F.posexplode(F.array("seller", "buyer")).alias("takes", "name")
    )
    grantee_row_no = F.expr("if(takes = 1 AND name IS NOT NULL, row_no, NULL)")
    linked_events = with_previous_value(
        events, ["parcel_key", "name"], "event_date", grantee_row_no, ties=["takes"]
    )
    chains = find_chain_roots(
        linked_events.where("takes = 0").select(*order_cols, "previous"),
        "row_no",
        "previous",
        order_cols,
    )
    first_deeds = chains.groupBy("parcel_key").agg(
        F.expr("min_by(row_no, (event_date, row_no)) AS first_row_no")
    )
    return lookup_join(chains, first_deeds, ["parcel_key"]).selectExpr(
        "row_no",
        "parcel_key AS apn_normalized",
        "previous AS previous_row_no",
        "root AS root_row_no",
        "depth",
        "previous IS NULL AND row_no != first_row_no AS is_break",
    )
