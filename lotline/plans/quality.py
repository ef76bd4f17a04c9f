"""Data quality reports on the source data. ``gates.validate_datasets`` uses the same rules to block publishing."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.analytics import audits, drift
from lotline.functions.dates import date
from lotline.functions.keys import parcel_key, rate_area_key
from lotline.functions.numbers import whole
from lotline.functions.text import text
from lotline.operators.gates import build_validation_report
from lotline.operators.joins import add_missing_columns
from lotline.plans.datasets import DataDir, Datasets
from lotline.rolls import assembled, deeds, rates, rules, secured, shapes
from lotline.sources.layouts import LAYOUTS
from lotline.sources.tables import filter_by_year


def check_rolls(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the violations of each publishing rule for every secured roll year and the unsecured roll."""
    datasets = Datasets(spark, data_dir)
    result_columns = ["rule", "rows_checked", "violations", "passed"]
    secured_report = rules.build_secured_validator(datasets.secured_roll).report(
        ["roll_type", "roll_year"]
    )
    unsecured_report = rules.build_unsecured_validator(datasets.unsecured_roll).report()
    return secured_report.drop("dataset").union(
        unsecured_report.select(
            F.lit("unsecured"), F.lit(datasets.roll_year), *result_columns
        )
    )


def check_side_tables(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Validate characteristics, sales and rates. The sale rules also run on all deeds, for information only."""
    datasets = Datasets(spark, data_dir)
    all_transfers = deeds.select_last_sale_columns(
        datasets.sacramento_deeds, "apn_normalized"
    )
    return build_validation_report(
        [
            rules.build_characteristics_validator(datasets.characteristics),
            rules.build_sales_validator(datasets.chosen_sales, datasets.cutoff),
            rules.build_sales_validator(
                all_transfers, datasets.cutoff, "all_transfers"
            ),
            rules.build_rates_validator(datasets.rate_areas),
        ]
    )


def check_assembled_roll(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Validate the assembled roll with and without the active real property filter."""
    datasets = Datasets(spark, data_dir)
    assessments = add_missing_columns(
        datasets.assessments,
        deeds.select_best_sales(datasets.placer_deeds, "asmt", datasets.cutoff),
        ["asmt"],
    )
    reports = {
        scope: rules.build_assembled_validator(roll, datasets.cutoff)
        .report()
        .drop("dataset")
        for scope, roll in {
            "roll": assembled.filter_active_real_property(assessments),
            "unfiltered": assessments,
        }.items()
    }
    return _union_reports("scope", reports)


def reconcile_tax_rates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Check whether each tax rate area's levies sum to its published rate."""
    return rates.reconcile_levies(Datasets(spark, data_dir).rate_areas)


def reconcile_net_values(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find assessments whose reported net value does not match their components less exemptions."""
    return audits.find_net_value_mismatches(Datasets(spark, data_dir).certified_values)


def enrichment_coverage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report each side table's join match rate and unused key count against each county's roll."""
    datasets = Datasets(spark, data_dir)
    shared_joins = {
        "shapes": ("apn_normalized", datasets.raw("parcel_shapes").select("apn")),
        "rates": (
            "tax_rate_area",
            datasets.raw("tax_rates").select(rate_area_key("tra")),
        ),
    }
    sacramento_joins = {
        "characteristics": (
            "apn_normalized",
            datasets.raw("parcel_characteristics").select(parcel_key("parcel_number")),
        ),
        "sales": (
            "apn_normalized",
            deeds.filter_qualifying_sales(
                datasets.sacramento_deeds, datasets.cutoff
            ).select("parcel_key"),
        ),
    }
    placer_joins = {
        "values": ("asmt", datasets.raw("certified_values").select(text("asmt"))),
        "sales": (
            "asmt",
            deeds.filter_qualifying_sales(
                datasets.placer_deeds, datasets.cutoff
            ).select("parcel_key"),
        ),
        "buildings": ("asmt", datasets.raw("prop_char").select(text("asmt"))),
    }
    reports = {
        secured.COUNTY: audits.compute_join_coverage(
            filter_by_year(datasets.secured_roll, datasets.roll_year),
            shared_joins | sacramento_joins,
        ),
        assembled.COUNTY: audits.compute_join_coverage(
            datasets.placer_base, shared_joins | placer_joins
        ),
    }
    return _union_reports("county", reports)


def coercion_losses(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the raw amounts and dates that become null when parsed, by year and column."""
    parse_exprs = {
        name: whole(name) for name in secured.VALUE_COLUMNS | secured.EXEMPTION_COLUMNS
    }
    parse_exprs |= {name: date(name) for name in secured.DATES}
    return audits.audit_parse_failures(
        Datasets(spark, data_dir).raw("secured_roll"), parse_exprs, ["roll_year"]
    )


def profile_roll_drift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Profile each raw column by year and measure year-over-year drift, which header checks cannot detect."""
    return drift.profile_columns_by_year(
        Datasets(spark, data_dir).raw("secured_roll"), LAYOUTS["secured_roll"].columns
    )


def side_table_key_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find side table join keys with duplicate rows, conflicting rows or no matching parcel."""
    datasets = Datasets(spark, data_dir)
    sacramento_keys = filter_by_year(datasets.secured_roll, datasets.roll_year).select(
        "apn_normalized"
    )
    audit_specs = {
        "parcel_characteristics": (
            "parcel_number",
            parcel_key("parcel_number"),
            sacramento_keys,
        ),
        "certified_values": ("asmt", text("asmt"), datasets.assessments.select("asmt")),
        "parcel_shapes": (
            "apn",
            F.col("apn"),
            sacramento_keys.union(datasets.assessments.select("apn_normalized")),
        ),
    }
    return _union_reports(
        "table_name",
        {
            name: audits.audit_join_keys(datasets.raw(name), *spec)
            for name, spec in audit_specs.items()
        },
    )


def undecodable_outlines(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find raw geometries that cannot be decoded, flagging those that would be published for their parcel."""
    return shapes.find_undecodable_shapes(
        Datasets(spark, data_dir).raw("parcel_shapes")
    )


def unposted_deeds(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find parcels whose tax bill would go to someone other than the buyer on their latest deed."""
    datasets = Datasets(spark, data_dir)
    return audits.find_unposted_deeds(
        datasets.parcels, datasets.sacramento_deeds, datasets.cutoff
    )


def _union_reports(label: str, reports: dict[str, DataFrame]) -> DataFrame:
    labeled_reports = [
        report.select(F.lit(name).alias(label), "*") for name, report in reports.items()
    ]
    return reduce(DataFrame.unionByName, labeled_reports)
