"""Code lists and lookup helpers for mapping codes to labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.workspace import create_small_df

# The code column name for each code list that is also provided as a file.
CODE_COLUMNS = {
    "land_use": "landusecode",
    "taxability": "taxabilitycode",
    "scoped": "code",
    "community": "code",
    "use_prefix": "code",
}

# Sacramento County's land use prefixes (one to three characters). The county provides no file for them.
USE_PREFIXES = {
    "A": "Residential (Other)",
    "A1": "Single Family Residence",
    "A1A": "Single Family Residence",
    "A1B": "Single Family Residence",
    "A1C": "Single Family Residence (Rural, <2 ac)",
    "A1D": "Single Family Residence (Rural, 2-5 ac)",
    "A1E": "Single Family Residence (Rural, >5 ac)",
    "A1F": "Condominium",
    "A1G": "Planned Unit Development",
    "A1H": "Row House",
    "A1J": "Half Plex",
    "A2": "Two Family",
    "A2A": "Two Family (2 Single Family)",
    "A2B": "Duplex",
    "A2X": "Condominium (Two Family)",
    "A2Y": "PUD (Two Family)",
    "A3": "Three Family",
    "A3A": "Three Family (3 Single Family)",
    "A3B": "Three Family (1 Single Family)",
    "A3C": "Triplex",
    "A4": "Four Family",
    "A4A": "Four Family (4 Single Family)",
    "A4B": "Four Family (1 SF + 1 Triplex)",
    "A4C": "Four Family (2 SF + 1 Duplex)",
    "A4D": "Four Family (2 Duplexes)",
    "A4E": "Fourplex",
    "AD": "Residential Conversion",
    "AE": "Low-rise Apartment",
    "AF": "High-rise Apartment",
    "AG": "Apartment Court (>4 units)",
    "AH": "Mobile Home Park",
    "AJ": "Hotel",
    "AK": "Boarding House",
    "AL": "Rooming House",
    "AM": "Sorority/Fraternity House",
    "AN": "Motel",
    "AQ": "Common Area (Condo/PUD)",
    "AR": "Bed & Breakfast Inn",
    "AT": "Mobile Home",
    "B": "Retail/Commercial",
    "C": "Office",
    "D": "Personal Care/Health",
    "E": "Church/Welfare",
    "F": "Recreational",
    "G": "Industrial",
    "H": "Agriculture",
    "I": "Vacant Land",
    "M": "Miscellaneous",
    "W": "Public/Utilities",
}

# Placer County's community codes mapped to city names. The county provides no file for them.
COMMUNITIES = {
    "ALP": "Alpine Meadows",
    "ALT": "Alta",
    "APP": "Applegate",
    "AUB": "Auburn",
    "BAX": "Baxter",
    "BIC": "Bickford Ranch",
    "CAR": "Carnelian Bay",
    "COL": "Colfax",
    "DUT": "Dutch Flat",
    "ELV": "Elverta",
    "EMI": "Emigrant Gap",
    "FOR": "Foresthill",
    "GOL": "Gold Run",
    "GRA": "Granite Bay",
    "HOM": "Homewood",
    "IOW": "Iowa Hill",
    "KIN": "Kings Beach",
    "LIN": "Lincoln",
    "LOO": "Loomis",
    "MEA": "Meadow Vista",
    "NEW": "Newcastle",
    "NOR": "Norden",
    "OLY": "Olympic Valley",
    "PEN": "Penryn",
    "PLE": "Pleasant Grove",
    "PLO": "Roseville",
    "ROC": "Rocklin",
    "ROS": "Roseville",
    "SHE": "Sheridan",
    "SOD": "Soda Springs",
    "TAC": "Tahoe City",
    "TAH": "Tahoma",
    "TAV": "Tahoe Vista",
    "TRU": "Truckee",
    "WEI": "Weimar",
}


def split_code_lists(code_lists: DataFrame) -> dict[str, DataFrame]:
    """Split the combined code lists by name, renaming each code column to match its file layout."""
    return {
        name: code_lists.filter(f"list_name = '{name}'").withColumnRenamed(
            "code", code_col
        )
        for name, code_col in CODE_COLUMNS.items()
    }


def build_default_code_lists(spark: SparkSession) -> dict[str, DataFrame]:
    """Build the two code lists that no county provides, as defaults for sources without their own."""
    return {
        name: create_small_df(
            spark,
            [(row_no, *entry) for row_no, entry in enumerate(labels.items())],
            "row_no bigint, code string, descr string",
        )
        for name, labels in {
            "use_prefix": USE_PREFIXES,
            "community": COMMUNITIES,
        }.items()
    }


def build_code_lookup(
    entries: DataFrame,
    code: Column,
    labels: Mapping[str, Column],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build a lookup table with one row of ``labels`` per ``_code``, keeping the last entry for duplicate codes."""
    return entries.groupBy(*scope, code.alias("_code")).agg(
        *[F.max_by(label, "row_no").alias(name) for name, label in labels.items()]
    )


def with_labels(
    df: DataFrame, code: Column, lookup_df: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Left join the labels from a ``build_code_lookup`` table on ``code``. Unknown codes get null labels.

    Spark knows the lookup is unique by code, so it eliminates the join from queries that use no label column.
    """
    return (
        df.withColumn("_code", code)
        .join(lookup_df, [*scope, "_code"], "left")
        .drop("_code")
    )
