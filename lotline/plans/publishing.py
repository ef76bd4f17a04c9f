"""Jobs that write rolls to storage and return the written output."""

import dataclasses
import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.analytics import lookups
from lotline.plans.cleaning import clean_secured_roll
from lotline.plans.datasets import DataDir, Datasets
from lotline.publishing import catalog, ingest, years
from lotline.rolls import secured
from lotline.sinks.roll_store import RollStore
from lotline.sinks.versioned import VersionedTable
from lotline.workspace import new_scratch_path, create_small_df

logger = logging.getLogger(__name__)

# Source name for secured rolls that are cleaned but not enriched.
CLEANED_SOURCE = "sacramento_cleaned"


def curate_secured_roll(
    spark: SparkSession, data_dir: DataDir, output_root: str | None = None
) -> DataFrame:
    """Publish Sacramento's secured roll with each parcel's geometry, building characteristics, sale and tax rate."""
    return _curate_and_publish(spark, data_dir, output_root, "sacramento")


def curate_unsecured_roll(
    spark: SparkSession, data_dir: DataDir, output_root: str | None = None
) -> DataFrame:
    """Publish Sacramento's roll of business property, boats and aircraft."""
    return _curate_and_publish(
        spark, data_dir, output_root, "sacramento_2026_unsecured"
    )


def curate_assembled_roll(
    spark: SparkSession, data_dir: DataDir, output_root: str | None = None
) -> DataFrame:
    """Publish Placer's roll, assembled from its assessment, value, deed, building and code tables."""
    return _curate_and_publish(spark, data_dir, output_root, "placer")


def run_source_catalog(
    spark: SparkSession, data_dir: DataDir, output_root: str | None = None
) -> DataFrame:
    """Exercise the catalog: rebuild all sources, then a single source, then request an unknown source.

    Returns one row per call and source, with whether it was written and its stored row count after the call.
    """
    datasets = Datasets(spark, data_dir)
    store = _create_store(spark, output_root)
    sources = _load_default_catalog(datasets)
    results = []
    for call_no, source_filter in enumerate(
        (None, "sacramento_2026_unsecured", "nowhere"), start=1
    ):
        try:
            report = catalog.run_catalog(
                spark, datasets.path, store.root, source_filter, sources
            )
            written, status_code = report.written, report.status_code
        except catalog.UnknownSourceError as exc:
            logger.warning("refused: %s", exc)
            written, status_code = {}, None
        row_counts = dict(
            store.read("source_name string").groupBy("source_name").count().collect()
        )
        results += [
            (call_no, name, name in written, status_code, row_counts.get(name, 0))
            for name in sources
        ]
    schema = "call_no bigint, source_name string, written boolean, status_code bigint, rows_stored bigint"
    return create_small_df(spark, results, schema)


def ingest_delivered_sources(
    spark: SparkSession, data_dir: DataDir, output_root: str | None = None
) -> DataFrame:
    """Ingest each source's delivered files into a published roll and return the status per source."""
    datasets = Datasets(spark, data_dir)
    store = _create_store(spark, output_root)
    ingest.ingest(datasets.files, datasets.raw("code_lists"), store)
    return ingest.summarize_stored_sources(store)


def resume_stopped_ingest(
    spark: SparkSession, data_dir: DataDir, output_root: str | None = None
) -> DataFrame:
    """Simulate a recovery: stop ingestion after the first batch, resume it, and return the stored rows."""
    datasets = Datasets(spark, data_dir)
    store = _create_store(spark, output_root)
    half_source_count = max(
        1, math.ceil(datasets.files.select("source_name").distinct().count() / 2)
    )
    ingest_args = (datasets.files, datasets.raw("code_lists"), store)
    ingest.ingest(
        *ingest_args,
        resume=True,
        sources_per_batch=min(half_source_count, ingest.SOURCES_PER_BATCH),
        stop_after_batches=1,
    )
    ingest.ingest(*ingest_args, resume=True)
    return store.read_finished(
        "source_name string, county string, roll_year bigint, roll_type string, apn_normalized string, "
        "address string, total_assessed_value bigint, last_sale_price bigint"
    )


def backfill_roll_years(
    spark: SparkSession, data_dir: DataDir, output_root: str | None = None
) -> DataFrame:
    """Publish every delivered year of the secured roll, skipping only years that fail validation."""
    return years.backfill(
        clean_secured_roll(spark, data_dir),
        _create_store(spark, output_root),
        CLEANED_SOURCE,
    )


def write_sorted_roll(
    spark: SparkSession, data_dir: DataDir, output_root: str | None = None
) -> DataFrame:
    """Write the cleaned secured roll sorted by key, without validation, and return each row's stored position."""
    datasets = Datasets(spark, data_dir)
    store = _create_store(spark, output_root)
    roll_df = secured.clean(
        datasets.raw("secured_roll"), datasets.code_lists["use_prefix"]
    )
    roll_df = roll_df.withColumn("source_name", F.lit(CLEANED_SOURCE))
    store.write(roll_df)
    stored_df = store.read_positions(roll_df.schema).filter(
        F.col("source_name") == CLEANED_SOURCE
    )
    return stored_df.select("row_no", "roll_year", "apn_normalized", "stored_position")


def quarantine_bad_rows(
    spark: SparkSession, data_dir: DataDir, output_root: str | None = None
) -> DataFrame:
    """Publish the valid rows of every secured roll year and write the rest under ``_quarantine``."""
    datasets = Datasets(spark, data_dir)
    store = _create_store(spark, output_root)
    use_prefixes_df = datasets.code_lists["use_prefix"]
    quarantine_root = f"{store.root}/_quarantine/rows"
    return years.quarantine(
        datasets.raw("secured_roll"),
        use_prefixes_df,
        store,
        CLEANED_SOURCE,
        quarantine_root,
    )


def merge_roll_years(
    spark: SparkSession, data_dir: DataDir, output_root: str | None = None
) -> DataFrame:
    """Upsert each yearly roll into the current parcel table, marking parcels no longer present as inactive."""
    datasets = Datasets(spark, data_dir)
    table = VersionedTable(
        spark, output_root or new_scratch_path(spark, "current-parcels")
    )
    return years.merge_years(datasets.yearly_parcels, datasets.years, table)


def unify_rolls(
    spark: SparkSession, data_dir: DataDir, output_root: str | None = None
) -> DataFrame:
    """Write the three rolls as one parcel table with a common schema, partitioned by county and year."""
    unified_df = Datasets(spark, data_dir).unified
    output_path = output_root or new_scratch_path(spark, "unified")
    unified_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        output_path, "overwrite", ["county", "roll_year"]
    )
    return (
        spark.read.schema(unified_df.schema)
        .parquet(output_path)
        .select(unified_df.columns)
    )


def lookup_parcels_by_key(
    spark: SparkSession, data_dir: DataDir, output_root: str | None = None
) -> DataFrame:
    """Look up each deed's parcel number in a stored copy of the roll sorted by key."""
    datasets = Datasets(spark, data_dir)
    store = _create_store(spark, output_root)
    partition = (secured.COUNTY, datasets.roll_year, "sacramento_lookup")
    roll_df = secured.clean(datasets.current("secured_roll")).select(
        "county",
        "roll_year",
        F.lit(partition[2]).alias("source_name"),
        "row_no",
        "apn_normalized",
        *lookups.RESULT_FIELDS,
    )
    store.write(roll_df, [partition])
    requests_df = datasets.raw("transfer_list").select("row_no", "parcel_number")
    return lookups.lookup_by_key(
        requests_df, store.read_source(partition, roll_df.schema)
    )


def _curate_and_publish(
    spark: SparkSession, data_dir: DataDir, output_root: str | None, name: str
) -> DataFrame:
    datasets = Datasets(spark, data_dir)
    source = _load_default_catalog(datasets)[name]
    return catalog.publish_and_read(
        catalog.curate(spark, source, datasets.path),
        source,
        _create_store(spark, output_root),
    )


def _load_default_catalog(datasets: Datasets) -> dict[str, catalog.Source]:
    """Load the default catalog, overriding each source's roll year and cutoff with those of ``datasets``."""
    sources = catalog.load_catalog().items()
    return {
        name: dataclasses.replace(
            source, roll_year=datasets.roll_year, cutoff=datasets.cutoff
        )
        for name, source in sources
    }


def _create_store(spark: SparkSession, output_root: str | None) -> RollStore:
    return RollStore(spark, output_root or new_scratch_path(spark, "rolls"))
