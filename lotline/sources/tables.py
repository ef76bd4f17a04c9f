"""Read raw tables that are already stored as Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.dates import normalize_date_formats
from lotline.operators.fields import prevent_inlining
from lotline.sources.layouts import DATE_COLUMNS, LAYOUTS

# Session config for tables with too few row groups to use the whole cluster: the number of partitions to
# repartition into before parsing. If unset, reads never shuffle.
READ_PARTITIONS_CONF = "spark.lotline.readPartitions"

# Small lookup tables that are never worth repartitioning.
_LOOKUP_TABLES = ("code_lists", "tax_rates")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the raw table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read a Parquet table with its layout's schema, raising ``HeaderError`` if the columns do not match.

    If ``row_no`` is missing, it is derived from the file path and row index.
    """
    df = LAYOUTS[layout].conform(spark.read.parquet(path))
    if "row_no" not in df.columns:
        df = df.withColumn(
            "row_no", F.struct("_metadata.file_path", "_metadata.row_index")
        )
    return df if layout in _LOOKUP_TABLES else repartition_if_configured(df, "row_no")


def repartition_if_configured(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition by ``unique_column`` if ``READ_PARTITIONS_CONF`` is set; otherwise return ``df`` unchanged."""
    num_partitions = df.sparkSession.conf.get(READ_PARTITIONS_CONF, None)
    return df.repartition(int(num_partitions), unique_column) if num_partitions else df


def filter_by_year(df: DataFrame, roll_year: int) -> DataFrame:
    """Filter to one roll year. If there is no ``roll_year`` column, assign that year to every row."""
    if "roll_year" in df.columns:
        return df.filter(f"roll_year = {roll_year:d}")
    return df.selectExpr("*", f"{roll_year:d}L AS roll_year")


def with_date_forms(
    df: DataFrame, layout: str, extra_formats: Sequence[str]
) -> DataFrame:
    """Normalize raw dates written in ``extra_formats`` so that the cleaning step can parse them."""
    date_columns = DATE_COLUMNS.get(layout, ()) if extra_formats else ()
    return prevent_inlining(
        df.withColumns(
            {
                name: normalize_date_formats(F.col(name), extra_formats)
                for name in date_columns
            }
        ),
        *date_columns,
    )


def list_roll_years(df: DataFrame) -> list[int]:
    """Return the distinct roll years in ascending order."""
    return sorted(row.roll_year for row in df.select("roll_year").distinct().collect())
