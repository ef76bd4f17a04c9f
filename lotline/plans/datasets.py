"""Lazy DataFrames shared across jobs, built from one directory of raw tables."""

import datetime
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lotline.analytics import totals, valuation
from lotline.functions.text import party
from lotline.operators.joins import add_missing_columns
from lotline.operators.ranking import first_per_key
from lotline.rolls import (
    assembled,
    characteristics,
    deeds,
    rates,
    secured,
    shapes,
    unsecured,
)
from lotline.rolls.legends import split_code_lists
from lotline.sources.deliveries import read_file_table
from lotline.sources.tables import (
    filter_by_year,
    read_table,
    list_roll_years,
    table_path,
)

CURRENT_ROLL_YEAR = 2026


@dataclass(frozen=True)
class TableFolder:
    """A directory of raw tables, with the roll year and cutoff date to apply when reading it."""

    path: str
    roll_year: int = CURRENT_ROLL_YEAR
    cutoff: datetime.date = deeds.DEFAULT_CUTOFF


# Job input location. A plain path defaults to the current roll year and its cutoff date.
DataDir = str | TableFolder


class Datasets:
    """Raw tables stored as ``<data_dir>/<layout>.parquet``, each opened on first access."""

    def __init__(self, spark: SparkSession, data_dir: DataDir):
        folder = (
            data_dir if isinstance(data_dir, TableFolder) else TableFolder(data_dir)
        )
        self.spark = spark
        self.path = folder.path
        self.roll_year = folder.roll_year
        self.cutoff = folder.cutoff
        self._opened: dict[str, DataFrame] = {}

    def raw(self, layout: str) -> DataFrame:
        """Return a raw table, validated against its layout."""
        if layout not in self._opened:
            self._opened[layout] = read_table(
                self.spark, table_path(self.path, layout), layout
            )
        return self._opened[layout]

    def current(self, layout: str) -> DataFrame:
        """Return a raw table filtered to the configured roll year."""
        return filter_by_year(self.raw(layout), self.roll_year)

    @cached_property
    def files(self) -> DataFrame:
        """The table of delivered files."""
        return read_file_table(self.spark, table_path(self.path, "delivery_files"))

    @cached_property
    def code_lists(self) -> dict[str, DataFrame]:
        """County code lookup tables, keyed by list name."""
        return split_code_lists(self.raw("code_lists"))

    @cached_property
    def years(self) -> list[int]:
        """The years present in the secured roll."""
        return list_roll_years(self.raw("secured_roll"))

    @cached_property
    def secured_roll(self) -> DataFrame:
        """The cleaned secured roll for all years, with ``owner_party`` and ``mailing_address``."""
        match_columns = {
            "owner_party": party("owner"),
            "mailing_address": secured.mailing_address(),
        }
        return secured.clean(self.raw("secured_roll").withColumns(match_columns))

    @cached_property
    def yearly_parcels(self) -> DataFrame:
        """The secured roll deduplicated by parcel and year, keeping the first row."""
        return first_per_key(self.secured_roll, "apn_normalized", ["roll_year"])

    @cached_property
    def parcels(self) -> DataFrame:
        """The secured roll for the configured year, deduplicated by parcel, keeping the first row."""
        return first_per_key(
            filter_by_year(self.secured_roll, self.roll_year), "apn_normalized"
        )

    @cached_property
    def unsecured_roll(self) -> DataFrame:
        """The cleaned unsecured roll."""
        return unsecured.clean(self.current("unsecured_roll"))

    @cached_property
    def characteristics(self) -> DataFrame:
        """Sacramento building and lot characteristics, one row per parcel."""
        return characteristics.clean(self.raw("parcel_characteristics"))

    @cached_property
    def sacramento_deeds(self) -> DataFrame:
        """All parsed rows of the Sacramento transfer list."""
        return deeds.parse_transfer_list(self.raw("transfer_list"))

    @cached_property
    def placer_deeds(self) -> DataFrame:
        """All parsed rows of the Placer transfer history."""
        return deeds.parse_transfer_history(self.raw("transfer_history"))

    @cached_property
    def chosen_sales(self) -> DataFrame:
        """The best qualifying sale for each Sacramento parcel."""
        return deeds.select_best_sales(
            self.sacramento_deeds, "apn_normalized", self.cutoff
        )

    @cached_property
    def sacramento_ledger(self) -> DataFrame:
        """Deduplicated priced sales for Sacramento."""
        return deeds.ledger(deeds.priced_sales(self.sacramento_deeds), self.cutoff)

    @cached_property
    def ledger(self) -> DataFrame:
        """Deduplicated priced sales for both counties."""
        sales_df = deeds.priced_sales(self.sacramento_deeds).unionByName(
            deeds.priced_sales(self.placer_deeds)
        )
        return deeds.ledger(sales_df, self.cutoff)

    @cached_property
    def rate_areas(self) -> DataFrame:
        """Each tax rate area with its rate and levies."""
        return rates.rate_areas(self.raw("tax_rates"))

    @cached_property
    def shapes(self) -> DataFrame:
        """The first geometry for each parcel, as undecoded bytes."""
        return shapes.deduplicate_shapes(self.raw("parcel_shapes"))

    @cached_property
    def assessments(self) -> DataFrame:
        """All Placer assessments, with typed columns and ``owner_party``."""
        return assembled.assessments(
            self.current("asmt_master").withColumn("owner_party", party("assesseename"))
        )

    @cached_property
    def placer_base(self) -> DataFrame:
        """The active real property assessments that form the Placer roll."""
        return assembled.filter_active_real_property(self.assessments)

    @cached_property
    def certified_values(self) -> DataFrame:
        """Certified values for each Placer assessment."""
        return assembled.certified_values(self.raw("certified_values"))

    @cached_property
    def placer_valued(self) -> DataFrame:
        """The Placer roll joined with its certified values."""
        return add_missing_columns(self.placer_base, self.certified_values, ["asmt"])

    @cached_property
    def buildings(self) -> DataFrame:
        """All Placer buildings, with typed columns."""
        return assembled.buildings(self.current("prop_char"))

    @cached_property
    def unified(self) -> DataFrame:
        """The union of all three rolls for the configured year, in a common schema."""
        code_lists = self.code_lists
        placer_df = assembled.classify(
            self.placer_valued, code_lists["land_use"], code_lists["taxability"]
        )
        return totals.union_rolls(
            secured.clean(self.current("secured_roll"), code_lists["use_prefix"]),
            self.unsecured_roll,
            assembled.with_address(placer_df, code_lists["community"]),
        )

    @cached_property
    def homes(self) -> DataFrame:
        """Homes in the configured roll year, with their building characteristics and best sale."""
        return valuation.homes(
            self.parcels_with(self.characteristics, self.chosen_sales)
        )

    @cached_property
    def homes_on_map(self) -> DataFrame:
        """``homes`` with label point coordinates, which are null if missing or invalid."""
        return add_missing_columns(
            self.homes, shapes.select_valid_points(self.shapes), ["apn_normalized"]
        )

    def parcels_with(self, *lookup_dfs: DataFrame) -> DataFrame:
        """Left join ``parcels`` with each lookup table on ``apn_normalized``."""
        enriched_df = self.parcels
        for lookup_df in lookup_dfs:
            enriched_df = enriched_df.join(lookup_df, "apn_normalized", "left")
        return enriched_df

    def real_property(self, placer_df: DataFrame, *columns: str) -> DataFrame:
        """Select ``columns`` for both counties' parcels in the roll year; ``placer_df`` is the Placer roll."""
        selected_columns = ["row_no", "county", "apn_normalized", *columns]
        combined_df = (
            filter_by_year(self.secured_roll, self.roll_year)
            .select(selected_columns)
            .unionByName(placer_df.select(selected_columns))
        )
        return first_per_key(combined_df, "apn_normalized", ["county"]).drop("row_no")
