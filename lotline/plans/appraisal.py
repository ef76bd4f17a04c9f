"""Jobs that estimate parcel values and evaluate their assessments."""

from pyspark.sql import DataFrame, SparkSession

from lotline.analytics import totals, valuation
from lotline.models import approaches, prices, segments, sizes
from lotline.plans.datasets import DataDir, Datasets
from lotline.rolls import secured
from lotline.workspace import new_scratch_path


def sales_ratio_study(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure assessment level and uniformity against sale prices, by neighborhood and countywide."""
    data = Datasets(spark, data_dir)
    return valuation.compute_ratio_study(data.parcels_with(data.chosen_sales))


def comparable_sales_value(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate each home's value from the five sales in its neighborhood that are closest in size."""
    return valuation.estimate_values_from_comps(Datasets(spark, data_dir).homes)


def appeal_candidates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find homes assessed well above their comparable sales value, with the annual tax an appeal would save."""
    data = Datasets(spark, data_dir)
    real_property = data.unified.filter(
        f"county = '{secured.COUNTY}' AND roll_type = 'secured'"
    )
    bills = totals.compute_tax_bills(real_property, data.rate_areas)
    return valuation.find_appeal_candidates(
        valuation.estimate_values_from_comps(data.homes), bills
    )


def vacant_land_value(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate each vacant lot's value from land sales, falling back to a wider area when sales are sparse."""
    data = Datasets(spark, data_dir)
    return valuation.estimate_vacant_land_values(
        data.parcels_with(data.characteristics, data.chosen_sales)
    )


def assessment_outliers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find homes whose assessed value per square foot is an outlier for their neighborhood."""
    data = Datasets(spark, data_dir)
    return valuation.find_assessment_outliers(
        valuation.homes(data.parcels_with(data.characteristics))
    )


def audit_sample(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Draw a reproducible 2% sample of parcels for field review, stratified by city and valuation approach."""
    return valuation.stratified_sample(
        Datasets(spark, data_dir).parcels, ["situs_city", "valuation_approach"]
    )


def predict_sale_prices(
    spark: SparkSession, data_dir: DataDir, output_root: str | None = None
) -> DataFrame:
    """Predict each home's market value with a saved model trained on pre-cutoff sales, alongside any later price."""
    data = Datasets(spark, data_dir)
    model_path = output_root or new_scratch_path(spark, "price-model")
    return prices.backtest(data.homes, data.sacramento_ledger, data.cutoff, model_path)


def impute_living_area(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate each Placer building's living area from its rooms, age and type, to impute missing values."""
    return sizes.estimate_living_area(Datasets(spark, data_dir).buildings)


def infer_valuation_approach(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Predict a valuation approach for each parcel, for use where the land use code is blank."""
    data = Datasets(spark, data_dir)
    return approaches.predict_approach(data.parcels_with(data.characteristics))


def market_segments(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Cluster homes into eight segments by size and age, to serve as pools of comparable sales."""
    data = Datasets(spark, data_dir)
    return segments.segment_homes(
        valuation.homes(data.parcels_with(data.characteristics)), data.roll_year
    )
