"""Screening for non-market sales, whose prices do not reflect market value."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.analytics.names import LEGAL_FORMS, is_firm, surname
from lotline.functions.columns import concat_matching_names
from lotline.operators.joins import lookup_join
from lotline.operators.medians import exact_median
from lotline.workspace import materialize

# Match lenders and parties selling on behalf of a debtor or a deceased owner. A single keyword is not enough,
# since LOAN, BANK and SHERIFF are also personal names.
_LENDER_PATTERN = "BANK|MORTGAGE|LOANS?|SAVINGS|LENDING"
_INSTITUTION_PATTERN = "|".join(
    (*LEGAL_FORMS, "NA|FSB|ASSN|ASSOCIATION|NATIONAL|FEDERAL|SERVICING")
)
DISTRESSED_NAME_PATTERN = (
    rf"(?U)\A(?=.*\b(?:{_LENDER_PATTERN})\b).*\b(?:{_INSTITUTION_PATTERN})\b"
    r"|\A(?:[^ &]+ ){2,}(?:BANK|MORTGAGE|SAVINGS|LENDING)\z"
    r"|\b(?:BANK OF|SAVINGS (?:BANK|(?:&|AND) LOAN)|CREDIT UNION)\b"
    r"|\b(?:ESTATE OF|SHERIFF OF|COUNTY SHERIFF|RECEIVER|BANKRUPTCY)\b"
)

# Keywords that identify an organization whose name has no legal form suffix.
ORGANIZATION_KEYWORDS = (
    "ASSN",
    "ASSOCIATION",
    "AUTHORITY",
    "BANK",
    "CHURCH",
    "CITY",
    "COUNTY",
    "DISTRICT",
    "SCHOOL",
    "STATE",
)

# Baseline log-odds that a sale with no indicators is non-market: about one in fifty.
BASE_LOG_ODDS = -4.0

# Log-odds contribution of each indicator. The weights are set by hand and tested against reviewed sales.
WEIGHTS = {
    "same_party": 6.0,
    "same_surname": 4.5,
    "distressed_party": 4.5,
    "sold_in_shares": 5.0,
    "partial_transfer_tax": 0.7,
    "nominal_price": 6.0,
}

# A price is not penalized if it is within these multiples of the expected price, or within this many median
# absolute deviations for its property type. The log-odds rise steeply outside those bounds.
USUAL_PRICE_RANGE = (0.8, 2.0)
USUAL_DEVIATIONS = 3
LOW_PRICE_SLOPE, HIGH_PRICE_SLOPE = 10.0, 5.0

NOMINAL_PRICE = 2_000
MAX_WHOLE_SALES_PER_YEAR = 8
MIN_PEERS = 5


def score_nonmarket_sales(ledger: DataFrame, parcels: DataFrame) -> DataFrame:
    """Compute each sale's ``nonmarket_score`` from 0 to 1, along with its ``reasons`` and ``likely_kind``.

    ``ledger`` must include ``tax_code``, and ``parcels`` must include building details. Each price is compared with
    same-year sales of similar parcels, unless that year has too few sales. A group sale's price covers the whole
    transaction, so it skips the comparison and is scored on the other indicators only.
    """
    ledger = materialize(ledger.withColumn("year", F.year("sale_date")))
    ratio = F.when(~F.col("is_group_sale"), F.col("price") / F.col("expected_price"))
    tolerance = F.exp(USUAL_DEVIATIONS * F.col("scatter"))
    low = F.least(F.lit(USUAL_PRICE_RANGE[0]), 1 / tolerance)
    high = F.greatest(F.lit(USUAL_PRICE_RANGE[1]), tolerance)
    seller, buyer = F.col("seller"), F.col("buyer")
    are_distinct_persons = (seller != buyer) & _is_person(seller) & _is_person(buyer)
    indicators = {
        "same_party": seller == buyer,
        "same_surname": are_distinct_persons & (surname(seller) == surname(buyer)),
        "distressed_party": seller.rlike(DISTRESSED_NAME_PATTERN)
        | buyer.rlike(DISTRESSED_NAME_PATTERN),
        "sold_in_shares": F.col("n_sales") > MAX_WHOLE_SALES_PER_YEAR,
        "partial_transfer_tax": F.col("tax_code") == "PART",
        "nominal_price": (F.col("price") < NOMINAL_PRICE)
        & F.coalesce(ratio < low, F.lit(True)),
    }
    log_odds_terms = [
        F.when(condition, WEIGHTS[name]).otherwise(0.0)
        for name, condition in indicators.items()
    ]
    log_odds_terms.append(LOW_PRICE_SLOPE * F.greatest(F.log(low / ratio), F.lit(0.0)))
    log_odds_terms.append(
        HIGH_PRICE_SLOPE * F.greatest(F.log(ratio / high), F.lit(0.0))
    )
    score = 1 / (1 + F.exp(-reduce(operator.add, log_odds_terms, F.lit(BASE_LOG_ODDS))))
    likely_kind = (
        F.when(indicators["same_party"] | indicators["same_surname"], "family")
        .when(indicators["distressed_party"], "distress")
        .when(
            indicators["sold_in_shares"] | indicators["partial_transfer_tax"],
            "partial_interest",
        )
        .otherwise("unexplained_price")
    )
    is_nonmarket = F.col("nonmarket_score") >= 0.5
    return (
        lookup_join(
            ledger, _estimate_expected_prices(ledger, parcels), ["parcel_key", "year"]
        )
        .withColumn("nonmarket_score", F.round(score, 4))
        .select(
            "row_no",
            "parcel_key",
            "document_id",
            "sale_date",
            "price",
            "is_group_sale",
            F.round("expected_price").alias("expected_price"),
            "nonmarket_score",
            is_nonmarket.alias("is_nonmarket"),
            F.when(is_nonmarket, likely_kind).alias("likely_kind"),
            concat_matching_names(
                {**indicators, "low_price": ratio < low, "high_price": ratio > high}
            ).alias("reasons"),
        )
    )


def _is_person(name: Column) -> Column:
    return ~is_firm(name) & ~name.rlike(
        rf"(?U)\b(?:{'|'.join(ORGANIZATION_KEYWORDS)})\b"
    )


def _estimate_expected_prices(ledger: DataFrame, parcels: DataFrame) -> DataFrame:
    """Return ``n_sales``, ``expected_price`` and ``scatter`` (median absolute log residual) per parcel and sale year.

    The expected price is the parcel's size (falling back to assessed value) times the year's median unit price for
    its property type, times its neighborhood's premium over those medians. Each parcel contributes one observation
    per year, regardless of how often it sold.
    """
    yearly_sales = ledger.groupBy("parcel_key", "year").agg(
        F.count("*").alias("n_sales"),
        F.expr("avg(price) FILTER (WHERE NOT is_group_sale) AS mean_price"),
    )
    size_sql = "nullif(greatest(if(valuation_approach = 'land', lot_sqft, living_area_sqft), 0), 0)"
    parcel_features = parcels.selectExpr(
        "apn_normalized AS parcel_key",
        "neighborhood",
        f"if({size_sql} IS NULL, 'assessed', coalesce(valuation_approach, '')) AS kind",
        f"coalesce({size_sql}, nullif(greatest(total_assessed_value, 0), 0)) AS size",
    )
    yearly_sales = materialize(
        yearly_sales.join(parcel_features, "parcel_key", "left").withColumn(
            "unit_price", F.expr("mean_price / size")
        )
    )

    def with_median(
        df: DataFrame, group_keys: list[str], value_col: str, output_col: str
    ) -> DataFrame:
        medians = exact_median(df, group_keys, value_col).filter(
            F.col("n") >= MIN_PEERS
        )
        return lookup_join(
            df,
            medians.select(*group_keys, F.col("median").alias(output_col)),
            group_keys,
        )

    with_price_level = with_median(
        yearly_sales, ["kind", "year"], "unit_price", "level"
    )
    relative_prices = materialize(
        with_price_level.withColumn("relative", F.expr("unit_price / level"))
    )
    with_premium = with_median(
        relative_prices, ["kind", "neighborhood"], "relative", "premium"
    ).fillna({"premium": 1.0})
    residuals = materialize(
        with_premium.withColumn("miss", F.expr("abs(ln(relative / premium))"))
    )
    return with_median(residuals, ["kind"], "miss", "scatter").selectExpr(
        "parcel_key",
        "year",
        "n_sales",
        "size * level * premium AS expected_price",
        "scatter",
    )
