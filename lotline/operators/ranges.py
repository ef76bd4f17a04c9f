"""Range partitioning that avoids evaluating the input twice."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 50


def compute_range_boundaries(
    keys_df: DataFrame, sort_key: Column, n_rows: int, n_ranges: int
) -> Column:
    """Return a constant, ascending array of ``sort_key`` structs that splits ``keys_df`` into even ranges.

    ``repartitionByRange`` finds its boundaries by running the whole plan an extra time. ``keys_df`` can be any
    cheaper table with the same keys, and only the key columns are computed. The sample size is bounded by the
    number of ranges.
    """
    values = keys_df.select(sort_key.alias("value"))
    sample, sample_size = [], SAMPLES_PER_RANGE * n_ranges
    if n_ranges > 1:
        sampled_df = values.filter(
            F.pmod(F.xxhash64("value"), F.lit(n_rows)) < sample_size
        )
        sample = (
            sampled_df.orderBy("value")
            .limit(2 * sample_size)
            .select(F.to_json("value"))
            .collect()
        )
    bounds = [
        sample[len(sample) * index // n_ranges][0]
        for index in range(1, n_ranges)
        if sample
    ]
    return F.from_json(
        F.lit(f"[{','.join(bounds)}]"),
        f"array<{values.schema['value'].dataType.simpleString()}>",
    )


def find_range_index(value: Column, bounds: Column, n_ranges: int) -> Column:
    """Count the ``bounds`` less than or equal to ``value`` using binary search.

    ``bounds`` must be ascending and have fewer than ``n_ranges`` elements.
    """

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds, index + step - 1) <= value, index + step).otherwise(
            index
        )

    return F.aggregate(
        F.lit([1 << power for power in reversed(range(n_ranges.bit_length()))]),
        F.lit(0),
        advance,
    )
