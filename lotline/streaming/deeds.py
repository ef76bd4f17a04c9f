"""Structured Streaming jobs over raw deed records."""

import dataclasses
import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.numbers import total
from lotline.operators.joins import lookup_join
from lotline.rolls import deeds
from lotline.sinks.versioned import VersionedTable
from lotline.streaming.jobs import StreamJob, build_upsert_job
from lotline.workspace import materialize

# Maximum gap between consecutive purchases in a spree, and the minimum number of parcels per spree.
MAX_GAP_DAYS = 14
MIN_SPREE_PARCELS = 3


def best_sales(
    transfer_list: DataFrame, root: str, cutoff: datetime.date = deeds.DEFAULT_CUTOFF
) -> StreamJob:
    """Build a job that upserts each parcel's top-ranked sale and its count of qualifying rows.

    State per parcel is limited to one deed and a count, regardless of how many deeds the parcel has.
    """
    sales = deeds.filter_qualifying_sales(
        deeds.parse_transfer_list(transfer_list), cutoff
    )
    deed = F.struct(
        "row_no",
        "event_date",
        "price",
        "grantor",
        "grantee",
        "is_group_sale",
        "document_id",
    )
    rank_key = F.struct(
        ~F.col("is_group_sale"), "event_time", "exact_price", F.bitwise_not("row_no")
    )
    best_df = sales.groupBy("parcel_key").agg(
        F.max_by(deed, rank_key).alias("deed"), F.count("*").alias("n_qualifying")
    )
    output_df = deeds.select_last_sale_columns(
        best_df.select("*", "deed.*"), "apn_normalized", ["row_no", "n_qualifying"]
    )
    return build_upsert_job(
        output_df.select(*output_df.drop("n_qualifying").columns, "n_qualifying"),
        ["apn_normalized"],
        root,
    )


def enriched_transfers(
    transfer_list: DataFrame, parcels: DataFrame, root: str
) -> StreamJob:
    """Build a job that deduplicates deeds, enriches them from ``parcels`` (one row per join key) and appends them.

    A stream-static join would shuffle the entire roll on every micro-batch. Joining inside ``foreachBatch`` lets
    Spark determine the batch size first and broadcast the batch's join keys when it is small.
    """
    deduplicated_deeds = (
        deeds.parse_transfer_list(transfer_list)
        .selectExpr(
            "parcel_key AS apn_normalized", "event_date", "event_pg", "price", "buyer"
        )
        .dropna(subset=["apn_normalized", "event_date"])
        .dropDuplicates()
    )
    table = VersionedTable(transfer_list.sparkSession, f"{root}/table")

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        matched_parcels = parcels.selectExpr("true AS on_roll", "*").join(
            batch_df, "apn_normalized", "left_semi"
        )
        return lookup_join(batch_df, matched_parcels, ["apn_normalized"]).fillna(
            {"on_roll": False}
        )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            batch_df.persist().count()
            table.commit_batch(enrich_batch(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    writer = deduplicated_deeds.writeStream.foreachBatch(append_batch)
    return StreamJob(
        table.spark,
        writer,
        root,
        lambda: table.read(enrich_batch(deduplicated_deeds).schema),
    )


def neighborhood_activity(
    transfer_list: DataFrame, root: str, window_weeks: int = 4
) -> StreamJob:
    """Build a job that aggregates deeds and individual sales per neighborhood over sliding windows.

    A window starts every Monday. Boundaries are computed from dates so the session time zone cannot shift them.
    """
    week_start = F.date_sub("event_date", F.weekday("event_date"))
    window_starts = F.explode(
        F.array(*[F.date_sub(week_start, 7 * offset) for offset in range(window_weeks)])
    )
    activity_df = (
        deeds.parse_transfer_list(transfer_list)
        .filter("event_date IS NOT NULL")
        .withColumn(
            "sale_price", F.expr("if(is_sale AND NOT is_group_sale, price, NULL)")
        )
        .withColumn("window_start", window_starts)
        .groupBy("neighborhood", "window_start")
        .agg(
            F.count("*").alias("n_transfers"),
            F.count("sale_price").alias("n_sales"),
            total("sale_price").alias("total_price"),
            F.max("sale_price").alias("max_price"),
        )
    )
    return build_upsert_job(activity_df, ["neighborhood", "window_start"], root)


def group_deals(transfer_list: DataFrame, root: str) -> StreamJob:
    """Build a job that tracks each multi-parcel deal's expected and observed parcel counts.

    A deal's status is ``open``, ``complete`` or ``excess``. Each input row is split into a parcel membership row
    and a deal terms row, which are deduplicated before aggregation. This distributes a deal's parcels across
    state store keys instead of collecting them into a single set.
    """
    stacked_cols = F.expr(
        "stack(2, parcel_key, NULL, NULL, NULL, further_parcels, price) AS (parcel, further, price)"
    )
    deals = (
        deeds.parse_transfer_list(transfer_list)
        .filter("is_group_sale AND document_id IS NOT NULL")
        .select(F.col("document_id").alias("sale_group_id"), stacked_cols)
        .dropDuplicates()
        .groupBy("sale_group_id")
        .agg(
            F.expr("try_add(ceil(max(further)), 1) AS expected_parcels"),
            F.count("parcel").alias("seen_parcels"),
            F.max("price").alias("deal_price"),
        )
    )
    status_sql = """
        CASE WHEN seen_parcels = expected_parcels THEN 'complete'
             WHEN seen_parcels > expected_parcels THEN 'excess'
             ELSE 'open' END"""
    return build_upsert_job(
        deals.withColumn("deal_status", F.expr(status_sql)), ["sale_group_id"], root
    )


def buying_sprees(
    transfer_list: DataFrame, transfer_history: DataFrame, root: str
) -> StreamJob:
    """Build a job that sessionizes each buyer's purchases from both county feeds into sprees.

    Dates are bucketed into periods too short to contain a gap over ``MAX_GAP_DAYS``. State holds the first and last
    purchase date per buyer, period and parcel, so a batch updates only its own keys, regardless of history length
    or buyer skew. Periods are merged on read, which allows a late-arriving purchase to merge two sprees.
    """
    feeds = (
        deeds.parse_transfer_list(transfer_list),
        deeds.parse_transfer_history(transfer_history),
    )
    purchases = DataFrame.unionByName(*map(deeds.priced_sales, feeds)).filter(
        "buyer IS NOT NULL"
    )
    key_cols = ["buyer", "period", "county", "parcel_key"]
    period_purchases = (
        purchases.withColumn(
            "period", F.floor(F.unix_date("sale_date") / (MAX_GAP_DAYS + 1))
        )
        .groupBy(key_cols)
        .agg(
            F.min("sale_date").alias("first_day"), F.max("sale_date").alias("last_day")
        )
    )
    job = build_upsert_job(period_purchases, key_cols, root)
    return dataclasses.replace(
        job, result=lambda: _merge_periods_into_sprees(materialize(job.result()))
    )


def _merge_periods_into_sprees(period_purchases: DataFrame) -> DataFrame:
    """Merge each buyer's periods into sprees. Window partition size is bounded by the number of calendar periods."""
    buyer_window = Window.partitionBy("buyer").orderBy("period")
    is_within_gap = (
        F.datediff("first_day", F.lag("last_day").over(buyer_window)) <= MAX_GAP_DAYS
    )
    periods = (
        period_purchases.groupBy("buyer", "period")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .withColumn(
            "opens_on", F.when(is_within_gap, None).otherwise(F.col("first_day"))
        )
        .select(
            "buyer", "period", F.max("opens_on").over(buyer_window).alias("first_date")
        )
    )
    return (
        lookup_join(period_purchases, periods, ["buyer", "period"], "inner")
        .groupBy("buyer", "first_date")
        .agg(
            F.max("last_day").alias("last_date"),
            F.count_distinct("county", "parcel_key").alias("n_parcels"),
            F.size(F.collect_set("county")).cast("long").alias("n_counties"),
        )
        .filter(F.col("n_parcels") >= MIN_SPREE_PARCELS)
    )
