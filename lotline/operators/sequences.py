"""Previous-value lookups over event histories with heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each day's events are further split into blocks of 2 ** BLOCK_BITS row numbers.
BLOCK_BITS = 20


def with_previous_value(
    events: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value: Column,
    *,
    ties: Sequence[str] = (),
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add ``previous``: the last non-null ``value`` among the key's earlier events.

    Events are ordered by ``date_col``, ``row_no`` and then ``ties``. A window partitioned only by key would
    sort a hot key in a single task, so its history is split into blocks of one day and a bounded range of
    row numbers. Each block is scanned independently, and only its first row enters the per-key window
    that carries the last value forward between blocks.
    """
    sort_cols = ["row_no", *ties]
    block_window = Window.partitionBy(*keys, date_col, "_block").orderBy(*sort_cols)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    scanned = events.withColumns(
        {"_block": F.shiftright("row_no", block_bits), "_value": value}
    ).withColumns(
        {
            "_in_block": _last_preceding_value("_value", block_window),
            "_block_end": F.last("_value", ignorenulls=True).over(full_block_window),
            "_leads": F.row_number().over(block_window) == 1,
        }
    )
    # Salt all but the first row of each block by row number to keep them out of the key's window partition.
    key_window = Window.partitionBy(
        *keys, F.when(~F.col("_leads"), F.col("row_no"))
    ).orderBy(date_col, "_block")
    propagated = scanned.withColumn(
        "_carried",
        F.when(F.col("_leads"), _last_preceding_value("_block_end", key_window)),
    )
    previous = F.coalesce("_in_block", F.first("_carried").over(full_block_window))
    return propagated.select(*events.columns, previous.alias("previous"))


def _last_preceding_value(column: str, window) -> Column:
    return F.last(column, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
