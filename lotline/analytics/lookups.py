"""Batch lookups against a roll, by parcel number or by address."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.addresses import get_leading_fields
from lotline.functions.keys import parcel_key
from lotline.operators.fields import with_column_no_inline
from lotline.operators.joins import lookup_join

RESULT_FIELDS = ("apn", "address", "owner_name", "total_assessed_value")


def lookup_by_key(
    requests: DataFrame, roll: DataFrame, fields: Sequence[str] = RESULT_FIELDS
) -> DataFrame:
    """Look up the first roll row matching each request's ``parcel_number``, ignoring punctuation.

    ``n_matches`` is the number of roll rows with that key.
    """
    roll_lookup = roll.groupBy("apn_normalized").agg(
        F.count("*").alias("n_matches"),
        *[F.min_by(name, "row_no").alias(name) for name in fields],
    )
    keyed_requests = requests.withColumn(
        "apn_normalized", parcel_key("parcel_number")
    ).drop("parcel_number")
    return lookup_join(keyed_requests, roll_lookup, ["apn_normalized"]).fillna(
        {"n_matches": 0}
    )


def lookup_by_address(requests: DataFrame, parcels: DataFrame) -> DataFrame:
    """Match each request's standardized ``address`` at the best available level: ``full``, ``street_city`` or ``none``.

    Parcels are aggregated per address before the join, so an address shared by many parcels does not fan out.
    """
    address = F.col("address")
    keys_by_level = {
        "full": address,
        "street_city": F.when(address.contains(","), get_leading_fields(address, 2)),
    }
    match_keys = F.create_map(
        *[part for level, key in keys_by_level.items() for part in (F.lit(level), key)]
    )
    candidates = (
        parcels.select("apn_normalized", F.explode(match_keys).alias("_level", "_key"))
        .groupBy("_level", "_key")
        .agg(
            F.expr(
                "struct(_level AS match_level, count(*) AS n_matches, min(apn_normalized) AS parcel_key)"
            )
        )
    )
    matched = with_column_no_inline(requests, "address", address)
    for level, key in keys_by_level.items():
        keyed_requests = matched.withColumns({"_level": F.lit(level), "_key": key})
        matched = lookup_join(
            keyed_requests,
            candidates.toDF("_level", "_key", f"_{level}"),
            ["_level", "_key"],
        )
    best_matches = matched.withColumn(
        "_best", F.coalesce(*[f"_{level}" for level in keys_by_level])
    )
    return best_matches.select(*requests.columns, "_best.*").fillna(
        {"match_level": "none", "n_matches": 0}
    )
