"""Normalize both counties' deeds to a common schema and select one sale per parcel.

Each county's parser maps its raw columns and flags priced sales. Downstream logic uses the shared
columns: ``parcel_key, event_date, price, is_sale, is_group_sale, document_id``, title-cased names
(``grantor, grantee``), normalized party names (``seller, buyer``), and the two columns used to rank
sales, ``event_time`` and ``exact_price``.
"""

import datetime
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.columns import alias_columns
from lotline.functions.dates import date, moment, short_date
from lotline.functions.keys import parcel_key
from lotline.functions.numbers import strict_number, strict_whole, whole
from lotline.functions.text import party, text, title
from lotline.operators.fields import apply_fields
from lotline.operators.ranking import first_per_group, first_per_key
from lotline.sources.layouts import LAYOUTS

# Only sales strictly before this date qualify for the roll year.
DEFAULT_CUTOFF = datetime.date(2026, 1, 15)

# Sacramento's transfer tax codes that imply a price, and its sentinel value for an unknown price.
PRICED_TAX_CODES = ("FULL", "PART", "UNKN")
PLACEHOLDER_PRICE = 9

# Placer's document code for an arm's-length sale.
SALE_DOCUMENT_CODE = "01"


def parse_transfer_list(raw_df: DataFrame) -> DataFrame:
    """Parse Sacramento's deeds. A transaction is identified by its unparsed date and recorder's page."""
    typed_df = apply_fields(
        raw_df, _transfer_list_fields(), LAYOUTS["transfer_list"].columns
    )
    is_sale = F.col("tax_code").isin(*PRICED_TAX_CODES) & (
        F.col("price") > PLACEHOLDER_PRICE
    )
    return typed_df.withColumns(
        {
            "is_sale": is_sale,
            "event_time": F.col("event_date"),
            "exact_price": F.col("price"),
        }
    )


@cache
def _transfer_list_fields() -> dict[str, Column]:
    return {
        "county": F.lit("sacramento"),
        "parcel_key": parcel_key("parcel_number"),
        "event_date": short_date("event_dt"),
        "event_pg": text("event_pg"),
        "document_id": F.concat(text("event_dt"), text("event_pg")),
        "price": whole("stamp_conv"),
        "tax_code": F.upper(text("tax_code")),
        "further_parcels": strict_number("multi_parcel"),
        "is_group_sale": F.coalesce(strict_number("multi_parcel") > 0, F.lit(False)),
        "neighborhood": text("nbr"),
        **{name: text(name) for name in ("zoning", "use_code", "situs")},
        **_name_fields("grantor", "grantee"),
    }


def parse_transfer_history(raw_df: DataFrame) -> DataFrame:
    """Parse Placer's deeds, keyed by assessment. Time of day and cents are preserved for ranking."""
    return apply_fields(
        raw_df, _transfer_history_fields(), LAYOUTS["transfer_history"].columns
    )


@cache
def _transfer_history_fields() -> dict[str, Column]:
    return {
        "county": F.lit("placer"),
        "parcel_key": text("asmt"),
        "event_date": date("eventdate"),
        "event_time": moment("eventdate"),
        "document_id": text("docnum"),
        "price": strict_whole("salespricedtt"),
        "exact_price": strict_number("salespricedtt"),
        "is_sale": (text("doccode") == SALE_DOCUMENT_CODE)
        & (strict_number("salespricedtt") > 0),
        "is_group_sale": text("isgroupsale").eqNullSafe("1"),
        **_name_fields("transferorname", "transfereename"),
    }


def _name_fields(seller: str, buyer: str) -> dict[str, Column]:
    return {
        "grantor": title(seller),
        "grantee": title(buyer),
        "seller": party(seller),
        "buyer": party(buyer),
    }


def filter_qualifying_sales(
    deeds: DataFrame, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return priced sales that are dated before the cutoff and have a non-null parcel key."""
    return deeds.filter(
        F.col("is_sale")
        & (F.col("event_date") < cutoff)
        & F.col("parcel_key").isNotNull()
    )


def select_best_sales(
    deeds: DataFrame,
    key: str,
    cutoff: datetime.date = DEFAULT_CUTOFF,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Select the top-ranked qualifying sale per parcel, with the parcel key aliased to ``key``.

    Individual sales rank above group sales, whose price covers the whole transaction. Ties are broken
    by latest event time, then highest price, then lowest ``row_no``.
    """
    order_by = ["is_group_sale", F.desc("event_time"), F.desc("exact_price"), "row_no"]
    return select_last_sale_columns(
        first_per_key(
            filter_qualifying_sales(deeds, cutoff), "parcel_key", scope, order_by
        ),
        key,
        scope,
    )


def select_last_sale_columns(
    deeds: DataFrame, key: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select deed columns, aliased to the sale column names of the published roll."""
    return deeds.select(F.col("parcel_key").alias(key), *keep, *_last_sale_fields())


@cache
def _last_sale_fields() -> list[Column]:
    return alias_columns(
        {
            "last_sale_date": F.col("event_date"),
            "last_sale_price": F.col("price"),
            "last_sale_grantor": F.col("grantor"),
            "last_sale_grantee": F.col("grantee"),
            "is_group_sale": F.col("is_group_sale"),
            "sale_group_id": F.when(F.col("is_group_sale"), F.col("document_id")),
        }
    )


def priced_sales(deeds: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return all priced sales with a date and parcel key, without applying the cutoff or deduplicating."""
    sales = deeds.filter(
        "is_sale AND price > 0 AND event_date IS NOT NULL AND parcel_key IS NOT NULL"
    )
    return sales.selectExpr(
        "county",
        "row_no",
        "parcel_key",
        "event_date AS sale_date",
        "price",
        "is_group_sale",
        "document_id",
        "seller",
        "buyer",
        *keep,
    )


def ledger(sales: DataFrame, cutoff: datetime.date = DEFAULT_CUTOFF) -> DataFrame:
    """Deduplicate the output of ``priced_sales``, keeping the first occurrence, and add a ``before_cutoff`` flag."""
    deduplicated_df = first_per_group(
        sales, ["county", "parcel_key", "sale_date", "price", "document_id"]
    )
    return deduplicated_df.withColumn("before_cutoff", F.col("sale_date") < cutoff)
