"""Data quality audits for issues that cleaning and joins hide: parse failures, conflicting keys and unmatched rows."""

import datetime
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.numbers import subtract_exemptions, sum_non_null
from lotline.functions.text import text
from lotline.operators.ranking import first_per_key


def audit_parse_failures(
    raw: DataFrame, parsed_columns: Mapping[str, Column], group_cols: Sequence[str]
) -> DataFrame:
    """Count blank, parsed and unparseable values per raw column, and report the most frequent unparseable value."""
    cells = [
        F.struct(
            F.lit(name).alias("column_name"),
            text(name).alias("cell"),
            value.isNotNull().alias("parsed"),
        )
        for name, value in parsed_columns.items()
    ]
    counts = (
        raw.select(*group_cols, F.inline(F.array(*cells)))
        .groupBy(
            *group_cols,
            "column_name",
            "parsed",
            F.expr("if(parsed, NULL, cell) AS lost")
        )
        .agg(F.count("*").alias("n"))
    )
    return counts.groupBy(*group_cols, "column_name").agg(
        F.expr("sum(if(NOT parsed AND lost IS NULL, n, 0)) AS n_blank"),
        F.expr("sum(if(parsed, n, 0)) AS n_parsed"),
        F.expr("sum(if(lost IS NOT NULL, n, 0)) AS n_lost"),
        F.expr("min_by(lost, (-n, lost)) FILTER (WHERE lost IS NOT NULL) AS top_lost"),
    )


def audit_join_keys(
    side_table: DataFrame, key_column: str, key_expr: Column, known_keys: DataFrame
) -> DataFrame:
    """Find join keys in a raw side table that are duplicated or missing from the single-column ``known_keys``.

    ``n_versions`` is the number of distinct rows for a key, and ``kept_row_no`` is the row a join would use.
    """
    value_cols = side_table.drop("row_no", key_column).columns
    versions = (
        side_table.groupBy(key_expr.alias("side_key"), *value_cols)
        .agg(F.count("*").alias("copies"), F.min("row_no").alias("first_row_no"))
        .filter("side_key IS NOT NULL")
    )
    key_stats = versions.groupBy("side_key").agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.min("first_row_no").alias("kept_row_no"),
    )
    key_lookup = (
        known_keys.toDF("side_key").distinct().withColumn("is_orphan", F.lit(False))
    )
    return (
        key_stats.join(key_lookup, "side_key", "left")
        .fillna({"is_orphan": True})
        .filter("n_rows > 1 OR is_orphan")
    )


def compute_join_coverage(
    roll: DataFrame, side_tables: Mapping[str, tuple[str, DataFrame]]
) -> DataFrame:
    """Compute the share of roll rows each side table matches and the number of its keys that are unused.

    ``side_tables`` maps each name to the roll's join key column and a single-column DataFrame of the side table's
    keys. All side tables are measured in one aggregation, with no join.
    """
    roll_keys = F.create_map(
        *[part for name, (key, _) in side_tables.items() for part in (F.lit(name), key)]
    )
    key_occurrences = [
        roll.select(
            F.explode(roll_keys).alias("enrichment", "key"),
            F.expr("1 AS n_rows"),
            F.expr("false AS listed"),
        ),
        # Add a placeholder row per side table so it is reported even when both it and the roll are empty.
        roll.sparkSession.range(1).select(
            F.explode(F.lit(list(side_tables))), F.lit(None), F.lit(0), F.lit(False)
        ),
        *[
            keys.toDF("key").select(F.lit(name), "key", F.lit(0), F.isnotnull("key"))
            for name, (_, keys) in side_tables.items()
        ],
    ]
    key_stats = (
        reduce(DataFrame.union, key_occurrences)
        .groupBy("enrichment", "key")
        .agg(F.sum("n_rows").alias("n_rows"), F.bool_or("listed").alias("listed"))
    )
    return (
        key_stats.groupBy("enrichment")
        .agg(
            F.expr("sum(n_rows) AS roll_rows"),
            F.expr("count_if(listed) AS side_keys"),
            F.expr("sum(if(listed, n_rows, 0)) AS matched_rows"),
            F.expr("count_if(listed AND n_rows = 0) AS unused_keys"),
        )
        .withColumn("matched_share", F.try_divide("matched_rows", "roll_rows"))
    )


def find_net_value_mismatches(
    certified_values: DataFrame, tolerance: int = 1
) -> DataFrame:
    """Find assessments whose reported net value does not match total minus exemptions within ``tolerance``."""
    computed_net = subtract_exemptions(
        "total_assessed_value", sum_non_null("homeowner_exemption", "other_exemption")
    )
    comparison = certified_values.select(
        "asmt", "reported_net", computed_net.alias("computed_net")
    ).withColumn("difference", F.try_subtract("reported_net", "computed_net"))
    is_match = F.col("difference").between(-tolerance, tolerance) | F.expr(
        "reported_net <=> computed_net"
    )
    return comparison.filter(~is_match.eqNullSafe(True))


def find_unposted_deeds(
    parcels: DataFrame, deeds: DataFrame, cutoff: datetime.date
) -> DataFrame:
    """Find parcels whose owner on the roll is not the buyer on their latest deed before ``cutoff``.

    The ``finding`` is ``seller_on_roll`` if the deed was never posted, ``misspelt`` if owner and buyer are
    within an edit distance of 2, ``no_owner`` if the owner is null, and ``other_owner`` otherwise.
    """
    latest_deeds = first_per_key(
        deeds.filter(F.col("event_date") < cutoff),
        "parcel_key",
        order=[F.desc("event_date"), F.desc("row_no")],
    ).selectExpr(
        "parcel_key AS apn_normalized",
        "row_no AS deed_row_no",
        "event_date",
        "seller",
        "buyer",
    )
    finding_sql = """
        CASE WHEN owner_party IS NULL THEN 'no_owner'
             WHEN owner_party = seller THEN 'seller_on_roll'
             WHEN levenshtein(owner_party, buyer, 2) >= 0 THEN 'misspelt'
             ELSE 'other_owner' END"""
    return (
        latest_deeds.join(
            parcels.select("apn_normalized", "owner_party"), "apn_normalized"
        )
        .filter("buyer IS NOT NULL AND NOT buyer <=> owner_party")
        .withColumn("finding", F.expr(finding_sql))
    )
