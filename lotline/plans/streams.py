"""Streaming jobs that replay stored tables, stopping and restarting once during the replay."""

from pyspark.sql import DataFrame, SparkSession

from lotline.operators.joins import add_missing_columns
from lotline.plans.datasets import DataDir, Datasets
from lotline.streaming import deeds
from lotline.streaming.jobs import replay
from lotline.streaming.landing import LandingZone
from lotline.workspace import materialize, new_scratch_path


def stream_delivery_files(
    spark: SparkSession, data_dir: DataDir, output_root: str | None = None
) -> DataFrame:
    """Ingest each source file exactly once and return the ledger of loaded and rejected files."""
    root = output_root or new_scratch_path(spark, "landing")
    return replay(LandingZone(spark, root).job, root, Datasets(spark, data_dir).files)


def stream_best_sale(
    spark: SparkSession, data_dir: DataDir, output_root: str | None = None
) -> DataFrame:
    """Incrementally update a table of each parcel's best sale as deeds arrive."""
    datasets = Datasets(spark, data_dir)
    root = output_root or new_scratch_path(spark, "best-sales")
    return replay(
        lambda stream: deeds.best_sales(stream, root, datasets.cutoff),
        root,
        datasets.raw("transfer_list"),
    )


def stream_enriched_transfers(
    spark: SparkSession, data_dir: DataDir, output_root: str | None = None
) -> DataFrame:
    """Deduplicate deeds and enrich each with its parcel's address, assessed value and tax rate."""
    datasets = Datasets(spark, data_dir)
    root = output_root or new_scratch_path(spark, "enriched-transfers")
    parcels_with_rates = add_missing_columns(
        datasets.parcels, datasets.rate_areas, ["tax_rate_area"]
    )
    # Every micro-batch re-reads the static side of the join, so materialize it to clean it only once.
    parcels = materialize(
        parcels_with_rates.select(
            "apn_normalized", "address", "total_assessed_value", "total_tax_rate_pct"
        )
    )
    return replay(
        lambda stream: deeds.enriched_transfers(stream, parcels, root),
        root,
        datasets.raw("transfer_list"),
    )


def stream_neighborhood_activity(
    spark: SparkSession, data_dir: DataDir, output_root: str | None = None
) -> DataFrame:
    """Aggregate deed counts and sale volume by neighborhood over sliding four-week windows."""
    root = output_root or new_scratch_path(spark, "activity")
    transfers = Datasets(spark, data_dir).raw("transfer_list")
    return replay(
        lambda stream: deeds.neighborhood_activity(stream, root), root, transfers
    )


def stream_group_deals(
    spark: SparkSession, data_dir: DataDir, output_root: str | None = None
) -> DataFrame:
    """Track whether all expected parcels of each multi-parcel sale have been received."""
    root = output_root or new_scratch_path(spark, "group-deals")
    return replay(
        lambda stream: deeds.group_deals(stream, root),
        root,
        Datasets(spark, data_dir).raw("transfer_list"),
    )


def stream_buying_sprees(
    spark: SparkSession, data_dir: DataDir, output_root: str | None = None
) -> DataFrame:
    """Detect buyers who acquire many parcels in quick succession across both counties' deed streams."""
    datasets = Datasets(spark, data_dir)
    root = output_root or new_scratch_path(spark, "sprees")
    tables = datasets.raw("transfer_list"), datasets.raw("transfer_history")
    return replay(lambda *streams: deeds.buying_sprees(*streams, root), root, *tables)
