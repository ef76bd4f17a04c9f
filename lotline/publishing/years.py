"""Multi-year publishing of the secured roll: backfill, quarantine and the current parcel table."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.columns import concat_matching_names, null_if_empty
from lotline.functions.numbers import total
from lotline.operators.joins import (
    broadcast_if_small,
    lookup_join,
    disable_broadcast,
    split_by_possible_match,
)
from lotline.parallel import run_concurrently
from lotline.rolls import rules, secured
from lotline.sinks.roll_store import PARTITION_COLUMNS, RollStore
from lotline.sinks.versioned import VersionedTable
from lotline.sources.tables import list_roll_years
from lotline.workspace import materialize, materialize_as_parquet

logger = logging.getLogger(__name__)

# The fields that the current parcel table keeps from each parcel's latest year.
CURRENT_FIELDS = ("owner_name", "address", "land_use_code", "total_assessed_value")
CURRENT_SCHEMA = (
    "apn_normalized string, first_year bigint, last_year bigint, is_active boolean, "
    "owner_name string, address string, land_use_code string, total_assessed_value bigint"
)


def backfill(roll: DataFrame, store: RollStore, source_name: str) -> DataFrame:
    """Write each year of a cleaned secured roll that passes validation, and return a report for all years.

    All years are validated in one aggregation and written in one job. Existing partitions are left
    unchanged for years that fail validation or are missing from ``roll``.
    """
    failed_rules = F.sort_array(F.collect_list(F.when(~F.col("passed"), F.col("rule"))))
    validation_df = (
        rules.build_secured_validator(roll)
        .report(["roll_year"])
        .groupBy("roll_year", F.col("rows_checked").alias("rows_read"))
        .agg(null_if_empty(F.array_join(failed_rules, ",")).alias("broken_rules"))
    )
    validation_df = materialize(validation_df)
    valid_years = []
    for result in validation_df.collect():
        if result.broken_rules:
            logger.warning(
                "%s %d: held back: %s",
                source_name,
                result.roll_year,
                result.broken_rules,
            )
        else:
            valid_years.append(result.roll_year)
    is_valid_year = F.col("roll_year").isin(valid_years)
    valid_df = roll.filter(is_valid_year).withColumn("source_name", F.lit(source_name))
    store.write(valid_df, [(secured.COUNTY, year, source_name) for year in valid_years])
    written_df = store.read(valid_df.schema).filter(
        is_valid_year & (F.col("source_name") == source_name)
    )
    totals = written_df.groupBy("roll_year").agg(
        F.count("*").alias("n"), total("total_assessed_value").alias("value")
    )
    return validation_df.join(totals, "roll_year", "left").select(
        "roll_year",
        "rows_read",
        F.when(is_valid_year, "written").otherwise("failed").alias("status"),
        "broken_rules",
        F.coalesce("n", F.lit(0)).alias("rows_stored"),
        F.when(is_valid_year, F.col("value")).otherwise(0).alias("total_value"),
    )


def find_invalid_rows(roll: DataFrame) -> DataFrame:
    """Return ``row_no, apn_normalized, disposition, reasons`` for cleaned rows that must not be published.

    Rows that violate a rule are marked ``rejected``. Among the remaining rows, all but the first for each
    year and parcel are marked ``duplicate``.
    """
    key_cols = ["roll_year", "apn_normalized"]
    reasons = concat_matching_names(
        {
            rule: F.expr(cond)
            for rule, cond in sorted(rules.secured_violation_conditions().items())
        }
    )
    checked_df = materialize_as_parquet(
        roll.select("row_no", *key_cols, reasons.alias("reasons")), "judged"
    )
    valid_df = checked_df.filter("reasons IS NULL")
    rejected_df = checked_df.filter("reasons IS NOT NULL")
    dup_keys = (
        valid_df.groupBy(key_cols)
        .agg(F.min("row_no").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    dup_df = lookup_join(
        valid_df,
        disable_broadcast(dup_keys),
        key_cols,
        "left_semi",
        condition=F.expr("row_no > first"),
    )
    return rejected_df.unionByName(dup_df).selectExpr(
        "row_no",
        "apn_normalized",
        "if(reasons IS NULL, 'duplicate', 'rejected') AS disposition",
        "reasons",
    )


def quarantine(
    raw_df: DataFrame,
    use_prefixes: DataFrame,
    store: RollStore,
    source_name: str,
    quarantine_root: str,
) -> DataFrame:
    """Publish the valid rows of a raw secured roll and quarantine invalid rows with their raw values.

    Returns every row's ``disposition`` and ``reasons``, read back from both stores. Only potentially invalid
    rows are joined to the validation results, so most of the roll is shuffled just once, to sort it by key.
    """
    invalid_df = materialize_as_parquet(
        find_invalid_rows(secured.clean(raw_df)), "unsound"
    )
    years = list_roll_years(raw_df)
    valid_df, candidates = split_by_possible_match(raw_df, invalid_df, ["row_no"])
    false_positives = candidates.join(
        disable_broadcast(invalid_df), "row_no", "left_anti"
    )
    accepted_df = secured.clean(
        valid_df.unionByName(false_positives), broadcast_if_small(use_prefixes)
    )
    excluded_df = candidates.join(disable_broadcast(invalid_df), "row_no").withColumn(
        "county", F.lit(secured.COUNTY)
    )

    def overwrite_partitions(target: tuple[RollStore, DataFrame]) -> DataFrame:
        target_store = target[0]
        df = target[1].withColumn("source_name", F.lit(source_name))
        keys = materialize_as_parquet(
            df.select(*PARTITION_COLUMNS, "apn_normalized", "row_no"), "keys"
        )
        target_store.write(
            df, [(secured.COUNTY, year, source_name) for year in years], keys
        )
        written_df = target_store.read(df.schema)
        return written_df.filter(
            F.col("roll_year").isin(years) & (F.col("source_name") == source_name)
        )

    targets = [
        (store, accepted_df),
        (RollStore(store.spark, quarantine_root), excluded_df),
    ]
    published, quarantined = run_concurrently(
        store.spark, overwrite_partitions, targets
    )
    id_cols = ["row_no", "roll_year", "apn_normalized"]
    return quarantined.select(*id_cols, "disposition", "reasons").union(
        published.selectExpr(*id_cols, "'accepted'", "NULL")
    )


def merge_year(current_df: DataFrame, parcels: DataFrame, roll_year: int) -> DataFrame:
    """Upsert a later year's parcels into the current parcel table, marking missing parcels as inactive."""
    updates_df = parcels.select(
        "apn_normalized", F.struct(*CURRENT_FIELDS).alias("_new")
    )
    is_active = F.isnotnull("_new")
    year = F.lit(roll_year).cast("long")
    return current_df.join(updates_df, "apn_normalized", "full").select(
        "apn_normalized",
        F.coalesce("first_year", year).alias("first_year"),
        F.when(is_active, year).otherwise(F.col("last_year")).alias("last_year"),
        is_active.alias("is_active"),
        *[
            F.when(is_active, F.col(f"_new.{name}")).otherwise(F.col(name)).alias(name)
            for name in CURRENT_FIELDS
        ],
    )


def merge_years(
    yearly_parcels: DataFrame, years: Iterable[int], table: VersionedTable
) -> DataFrame:
    """Merge the given years in ascending order into ``table``, and return its latest version.

    Each merge is committed with its year as the version, and the previous version stays readable. Years
    up to the latest committed one are skipped, so a restart resumes where the last run stopped.
    """
    latest_version = table.versions()[-1:]
    for year in sorted(years):
        if not latest_version or year > latest_version[0]:
            parcels = yearly_parcels.filter(F.col("roll_year") == year)
            table.commit(
                year,
                merge_year(table.read(CURRENT_SCHEMA, latest_version), parcels, year),
            )
            latest_version = [year]
    return table.read(CURRENT_SCHEMA, latest_version)
