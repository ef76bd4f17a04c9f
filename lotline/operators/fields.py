"""Apply a field mapping to a raw table."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apply_fields(
    raw_df: DataFrame, fields: Mapping[str, Column], source_columns: Collection[str]
) -> DataFrame:
    """Replace ``source_columns`` with ``fields`` in a single projection; other columns pass through."""
    return raw_df.withColumns(dict(fields)).drop(
        *[name for name in source_columns if name not in fields]
    )


def reorder_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move ``columns`` to the front, skipping any that are missing from the DataFrame."""
    existing = df.columns
    return df.select(
        [
            *filter(existing.__contains__, columns),
            *[n for n in existing if n not in columns],
        ]
    )


def with_column_no_inline(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column while preventing Spark from inlining its expression downstream.

    Spark inlines an ordinary column's expression into filters and lambdas, which re-evaluate it. Generator
    output is never inlined, so the expression is wrapped in a single-element array and exploded.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def prevent_inlining(df: DataFrame, *names: str) -> DataFrame:
    """Apply ``with_column_no_inline`` to existing columns."""
    return reduce(
        lambda acc, name: with_column_no_inline(acc, name, F.col(name)), names, df
    )
