"""Deed and property market analysis jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.analytics import agreement, market, screening
from lotline.plans.datasets import DataDir, Datasets
from lotline.rolls import assembled, deeds


def sale_ledger(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the deduplicated priced sales of both counties in a common schema."""
    return Datasets(spark, data_dir).ledger


def allocate_group_prices(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Allocate each multi-parcel sale's total price across its parcels by assessed value."""
    datasets = Datasets(spark, data_dir)
    sacramento_values = datasets.parcels.select(
        "county", "apn_normalized", "total_assessed_value"
    )
    placer_values = datasets.certified_values.select(
        F.lit(assembled.COUNTY), "asmt", "total_assessed_value"
    )
    return market.allocate_group_prices(
        datasets.ledger,
        sacramento_values.union(placer_values).toDF("county", "parcel_key", "weight"),
    )


def assessed_value_at_sale(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Join each Sacramento sale to the roll as of its sale date to show the expected reassessment."""
    datasets = Datasets(spark, data_dir)
    return market.join_roll_as_of_sale(
        datasets.sacramento_ledger, datasets.yearly_parcels
    )


def monthly_price_trend(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute monthly sale count and median price by county, with a rolling median and year-over-year ratio."""
    return market.compute_monthly_trend(Datasets(spark, data_dir).ledger)


def quick_resales(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find parcels resold by their buyer within a year and compute the gain."""
    return market.find_quick_resales(Datasets(spark, data_dir).ledger)


def repeat_sales_index(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Fit a quarterly price index for each county using parcels that sold more than once."""
    return market.compute_repeat_sales_index(Datasets(spark, data_dir).ledger)


def frequent_buyers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find buyers named on at least 0.1% of all deeds across both counties."""
    datasets = Datasets(spark, data_dir)
    return market.find_frequent_buyers(
        datasets.sacramento_deeds.select("buyer").union(
            datasets.placer_deeds.select("buyer")
        )
    )


def title_chains(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each Sacramento deed's position in its parcel's chain of title, flagging breaks in the chain."""
    return market.build_title_chains(Datasets(spark, data_dir).sacramento_deeds)


def flag_nonmarket_sales(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Score each priced Sacramento sale by its likelihood of being a family, distressed or partial-interest sale."""
    datasets = Datasets(spark, data_dir)
    sales = deeds.ledger(
        deeds.priced_sales(datasets.sacramento_deeds, keep=["tax_code"])
    )
    return screening.score_nonmarket_sales(
        sales, datasets.parcels_with(datasets.characteristics)
    )


def measure_sale_screening(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute precision and recall of ``flag_nonmarket_sales`` against appraiser reviews, for threshold tuning."""
    reviews = Datasets(spark, data_dir).raw("sale_reviews")
    return agreement.evaluate_sale_screening(
        flag_nonmarket_sales(spark, data_dir), reviews
    )
