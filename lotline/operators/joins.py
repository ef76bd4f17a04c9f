"""Helpers for joining large tables to lookup tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with up to this many rows does not cause a straggler task.
HOT_KEY_ROW_THRESHOLD = 100_000

MAX_BROADCAST_ROWS = 1_000_000

# Maximum number of 64-bit words in the Bloom filter of ``split_by_possible_match``.
BITMAP_WORDS = 1 << 18


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup_df`` with few rows per key.

    No broadcast is forced: Spark broadcasts the lookup table if it is small enough and shuffles otherwise.
    A table that was just aggregated is already partitioned by its key, and adaptive query execution cannot
    split a skewed partition of a join that reuses that partitioning. Wrapping the lookup table's join keys
    in an identity expression gives it its own shuffle, which allows the split.
    """
    key_aliases = {key: f"_side_{key}" for key in on}
    rekeyed = lookup_df.withColumns(
        {alias: F.greatest(key, key) for key, alias in key_aliases.items()}
    ).drop(*on)
    join_conditions = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if match_nulls
            else F.col(key) == F.col(alias)
        )
        for key, alias in key_aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return df.join(rekeyed, join_conditions, how).drop(*key_aliases.values())


def add_missing_columns(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], hot_keys: bool = True
) -> DataFrame:
    """Add the columns that ``df`` lacks from a ``lookup_df`` with one row per key.

    Preserves the rows, column order and existing values of ``df``, including nulls. If ``df`` is known to have no
    hot keys, set ``hot_keys`` to false so that the join reuses the partitioning of the aggregated lookup table.
    """
    existing_cols = df.columns
    missing_cols = [name for name in lookup_df.columns if name not in existing_cols]
    if hot_keys:
        return lookup_join(df, lookup_df.select(*on, *missing_cols), on)
    return df.join(lookup_df.select(*on, *missing_cols), list(on), "left").select(
        *existing_cols, *missing_cols
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count ``df`` and add a broadcast hint if it has at most ``max_rows`` rows.

    Intended for tables with a few fixed-width columns. Spark's own threshold covers tables of any width, and is
    too conservative when the other side of the join holds full texts.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint so that the next join shuffles both tables, regardless of their estimated size.

    Spark estimates sizes from compressed files, keeps the estimate across a checkpoint and ignores the rows that
    ``explode`` adds. It can therefore mistake millions of rows for a small table and collect them on one machine.
    """
    return df.hint("merge")


def split_by_possible_match(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    max_words: int = BITMAP_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows with no match in ``lookup_df`` and rows that may have one.

    Only the possible matches then need a join. The lookup keys, whose types must match those in ``df``, are hashed
    into a Bloom filter of bounded size. With many millions of keys it saturates, which only adds false positives.
    """
    n_words = min(max(lookup_df.count(), 1), max_words)
    word_idx = F.expr(f"pmod(shiftright(_hash, 24), {n_words})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in range(0, 24, 6)
        )
    )
    df, lookup_df = (
        table.withColumn("_hash", F.xxhash64(*on)) for table in (df, lookup_df)
    )
    bloom_filter = lookup_df.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = df.join(F.broadcast(bloom_filter), word_idx == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    temp_cols = ("_hash", "_word", "_bits")
    return joined.filter(~may_match).drop(*temp_cols), joined.filter(may_match).drop(
        *temp_cols
    )


def has_hot_key(
    df: DataFrame, keys: Sequence[str], threshold: int = HOT_KEY_ROW_THRESHOLD
) -> bool:
    """Return whether any combination of ``keys``, including nulls, has more than ``threshold`` rows."""
    return not df.groupBy(*keys).count().filter(F.col("count") > threshold).isEmpty()
