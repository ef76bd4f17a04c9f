"""Jobs that read and validate the delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.plans.datasets import DataDir, Datasets
from lotline.sources import deliveries


def read_csv_deliveries(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the raw cell values of every CSV file."""
    return deliveries.explode_cells(
        deliveries.read_file_lines(Datasets(spark, data_dir).files, "csv")
    )


def read_workbook_deliveries(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the cells of one sheet per workbook as strings. Unreadable workbooks are logged and skipped."""
    return deliveries.explode_cells(
        deliveries.read_file_lines(Datasets(spark, data_dir).files, "xlsx")
    )


def read_pipe_deliveries(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the cells of pipe-delimited files, except value and building files, which have dedicated readers."""
    files_df = Datasets(spark, data_dir).files.filter(
        ~F.col("layout").isin("certified_values", "prop_char")
    )
    return deliveries.explode_cells(deliveries.read_file_lines(files_df, "pipe"))


def read_positional_values(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the certified value files by column position, because their header line is malformed."""
    return deliveries.extract_layout_table(
        deliveries.read_file_lines(Datasets(spark, data_dir).files, "pipe"),
        "certified_values",
    )


def read_projected_buildings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read only the required columns of the building files, keeping ragged rows."""
    lines_df = deliveries.read_file_lines(Datasets(spark, data_dir).files, "pipe")
    return deliveries.extract_layout_table(lines_df, "prop_char")


def check_delivery_headers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Validate each file against its layout and return the result with any missing columns."""
    return deliveries.validate_files(Datasets(spark, data_dir).files).select(
        "file_path", "verdict", "absent_columns"
    )
