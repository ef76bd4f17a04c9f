"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.columns import ColumnOrName
from lotline.operators.fields import prevent_inlining

DELIVERY_ORDER = ("row_no",)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task sends at most ``n`` rows for a
    hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName] = DELIVERY_ORDER
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``. Null keys compare equal."""
    return top_n_per_key(df, keys, order, 1, "_rank").drop("_rank")


def first_per_key(
    df: DataFrame,
    key: str,
    scope: Sequence[str] = (),
    order: Sequence[ColumnOrName] = DELIVERY_ORDER,
) -> DataFrame:
    """Return the first row per non-null ``key`` within ``scope``. Its nulls are never filled from later rows."""
    non_null_df = prevent_inlining(df, key).filter(F.isnotnull(key))
    return first_per_group(non_null_df, [*scope, key], order)
