"""Geospatial jobs over parcel polygons and label points."""

from pyspark.sql import DataFrame, SparkSession

from lotline.analytics import boundaries, dissolve, proximity, totals
from lotline.plans.datasets import DataDir, Datasets
from lotline.rolls.shapes import select_valid_points


def measure_parcels(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each parcel's bounding box and area, and compare the area with the recorded lot size."""
    datasets = Datasets(spark, data_dir)
    return boundaries.compare_lot_areas(datasets.shapes, datasets.characteristics)


def adjacent_parcels(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find pairs of parcels that share a boundary."""
    return boundaries.find_adjacent_pairs(Datasets(spark, data_dir).shapes)


def locate_points(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the polygons containing each label point, to detect incorrect coordinates."""
    return proximity.find_containing_polygons(Datasets(spark, data_dir).shapes)


def value_grid(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate both counties' parcel counts and assessed values by grid cell at three resolutions."""
    datasets = Datasets(spark, data_dir)
    parcels_df = datasets.real_property(
        datasets.placer_valued, "total_assessed_value", "land_value"
    )
    return totals.aggregate_values_by_grid_cell(
        parcels_df, select_valid_points(datasets.shapes)
    )


def nearest_sales(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find each home's three nearest recent sales within 500 metres, regardless of neighborhood."""
    return proximity.find_nearest_sales(Datasets(spark, data_dir).homes_on_map)


def dissolve_rate_areas(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Dissolve parcel polygons by tax rate area, returning one row for each map tile the area touches."""
    datasets = Datasets(spark, data_dir)
    parcels_df = datasets.real_property(datasets.placer_base, "tax_rate_area")
    return dissolve.dissolve(parcels_df, datasets.shapes, ["county", "tax_rate_area"])


def land_assemblages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find groups of contiguous parcels with the same owner."""
    datasets = Datasets(spark, data_dir)
    return boundaries.find_assemblages(datasets.parcels, datasets.shapes)


def repair_rate_areas(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Propose a tax rate area for each parcel with no matching rate, from the nearest rated parcel by adjacency."""
    datasets = Datasets(spark, data_dir)
    return boundaries.propose_rate_areas(
        datasets.parcels, datasets.rate_areas, datasets.shapes
    )
