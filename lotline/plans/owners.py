"""Ownership analysis and entity resolution jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.analytics import agreement, names, ownership
from lotline.functions.text import party
from lotline.plans.datasets import DataDir, Datasets
from lotline.rolls.unsecured import host_parcel_key


def top_owners(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the top 100 real property owners by assessed value across both counties."""
    datasets = Datasets(spark, data_dir)
    return ownership.get_top_owners(
        datasets.real_property(
            datasets.placer_valued, "owner_party", "total_assessed_value"
        )
    )


def absentee_ownership(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count parcels whose mailing address differs from the situs address, by neighborhood and year."""
    return ownership.summarize_absentee_ownership(
        Datasets(spark, data_dir).yearly_parcels
    )


def repeated_homeowner_exemptions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List claims for audit where an owner has the homeowner exemption on more than one parcel."""
    return ownership.find_duplicate_exemptions(Datasets(spark, data_dir).yearly_parcels)


def approx_distinct_owners(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the number of distinct owners in each tax rate area, by year and overall."""
    return ownership.estimate_distinct_owners(Datasets(spark, data_dir).secured_roll)


def owner_portfolios(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group parcels into portfolios linked by shared owner names and mailing addresses."""
    return ownership.assign_portfolios(Datasets(spark, data_dir).parcels)


def similar_owner_names(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find all pairs of owner names with an edit distance of one, across both counties."""
    datasets = Datasets(spark, data_dir)
    owners_df = datasets.secured_roll.select("owner_party").union(
        datasets.assessments.select("owner_party")
    )
    return names.find_single_edit_pairs(
        owners_df.toDF("name").groupBy("name").agg(F.count("*").alias("rows"))
    )


def resolve_owner_identities(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Resolve every owner, buyer, seller and business name in the deliveries to a person or company."""
    datasets = Datasets(spark, data_dir)
    accounts_df = datasets.unsecured_roll.withColumn("host", host_parcel_key())
    return names.resolve_identities(
        names.extract_mentions(
            datasets.secured_roll,
            "secured_roll",
            ["owner_party"],
            ["apn_normalized", "mailing_address"],
        ),
        names.extract_mentions(
            accounts_df,
            "unsecured_roll",
            [party("dba_name"), party("care_of")],
            ["host"],
        ),
        names.extract_mentions(
            datasets.assessments, "asmt_master", ["owner_party"], ["asmt"]
        ),
        names.extract_mentions(
            datasets.sacramento_deeds,
            "transfer_list",
            ["seller", "buyer"],
            ["parcel_key"],
        ),
        names.extract_mentions(
            datasets.placer_deeds,
            "transfer_history",
            ["seller", "buyer"],
            ["parcel_key"],
        ),
    )


def measure_identity_resolution(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report whether ``resolve_owner_identities`` agrees with each manually labeled name pair."""
    reviews_df = Datasets(spark, data_dir).raw("name_reviews")
    return agreement.evaluate_entity_resolution(
        resolve_owner_identities(spark, data_dir), reviews_df
    )
