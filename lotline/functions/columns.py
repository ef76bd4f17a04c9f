"""Small helpers shared by the column expressions."""

from collections.abc import Callable, Mapping
from functools import cache, wraps

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def reading(build: Callable[[Column], Column]) -> Callable[[ColumnOrName], Column]:
    """Decorate a ``Column -> Column`` function so that it also accepts a column name.

    Columns are immutable, so expressions are cached by column name. A roll has hundreds of them, and
    every step in building one is a JVM call.
    """
    build_cached = cache(lambda name: build(F.col(name)))

    @wraps(build)
    def wrapper(cell: ColumnOrName) -> Column:
        return build_cached(cell) if isinstance(cell, str) else build(cell)

    return wrapper


def null_if_empty(value: Column) -> Column:
    """Replace the empty string with null.

    ``nullif`` would reference ``value`` twice, doubling the cost at each level of nesting.
    """
    return F.get(F.array_remove(F.array(value), ""), 0)


def with_fast_path(
    cell: Column, clean_pattern: str, fast_path: Column, fallback: Column
) -> Column:
    """Return ``fast_path`` if ``cell`` fully matches ``clean_pattern``, otherwise ``fallback``.

    Both expressions must agree on matching values. Nearly all values match, and one anchored regex is much
    cheaper than the trimming and replacing it avoids. Null input returns null.
    """
    return F.when(cell.rlike(rf"\A{clean_pattern}\z"), fast_path).when(
        cell.isNotNull(), fallback
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda in ``body`` reuses it."""
    return F.transform(F.array(value), body)[0]


def decode(code: Column, labels: Mapping[str, str]) -> Column:
    """Look up the label for ``code`` in a small static mapping. Unknown codes return null."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values()))), code
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or null if there are none."""
    return null_if_empty(
        F.concat_ws(
            ",", *[F.when(condition, name) for name, condition in conditions.items()]
        )
    )
