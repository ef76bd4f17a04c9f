"""Parse the tax rate schedule: the total rate and component levies of each tax rate area."""

from collections.abc import Sequence
from decimal import Decimal
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.columns import alias_columns
from lotline.functions.keys import rate_area_key
from lotline.functions.numbers import number, strict_number
from lotline.functions.text import trimmed
from lotline.operators.ranking import first_per_key

# Maximum allowed difference, in percentage points, between an area's levy sum and its total rate.
LEVY_TOLERANCE = Decimal("0.0001")

# Casting a double to decimal recovers the value as written, so sums in this type are exact.
_RATE_DECIMAL_TYPE = "decimal(36,18)"


def rate_areas(raw_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Parse the first row of each area into ``tax_rate_area, total_tax_rate_pct, levies``.

    ``levies`` is an array of ``struct(name, rate_pct)`` in source order.
    """
    return first_per_key(
        raw_df.withColumn("_area", rate_area_key("tra")), "_area", scope
    ).select(*scope, *_fields())


@cache
def _fields() -> list[Column]:
    def parse_levy(component: Column) -> Column:
        name = F.regexp_extract(component, r"(?s)\A(.*)=", 1)
        return F.struct(
            trimmed(F.ltrim(trimmed(name), F.lit("*"))).alias("name"),
            strict_number(F.substring_index(component, "=", -1)).alias("rate_pct"),
        )

    components = F.filter(
        F.split("components", ";"), lambda component: component.contains("=")
    )
    return alias_columns(
        {
            "tax_rate_area": F.col("_area"),
            "total_tax_rate_pct": number("total_rate_pct"),
            "levies": F.filter(
                F.transform(components, parse_levy),
                lambda levy: levy.rate_pct.isNotNull(),
            ),
        }
    )


def serialize_levies(areas_df: DataFrame) -> DataFrame:
    """Convert ``rate_areas`` output to the roll format: levies as a JSON string, or null if there are none."""
    levies_json = F.when(F.array_size("levies") > 0, F.to_json("levies"))
    return areas_df.withColumn("tax_rate_components", levies_json).drop("levies")


def explode_levies(areas_df: DataFrame) -> DataFrame:
    """Return one row per levy: ``tax_rate_area, levy_no, levy_name, rate_pct``."""
    return areas_df.select(
        "tax_rate_area", F.posexplode("levies").alias("position", "levy")
    ).selectExpr(
        "tax_rate_area",
        "position + 1L AS levy_no",
        "levy.name AS levy_name",
        "levy.rate_pct",
    )


def reconcile_levies(areas_df: DataFrame) -> DataFrame:
    """Replace ``levies`` with ``n_levies``, ``levy_sum_pct`` and ``is_off``, which flags a mismatch with the total."""
    return areas_df.withColumns(_reconciliation_fields()).drop("levies")


@cache
def _reconciliation_fields() -> dict[str, Column]:
    """Build the reconciliation columns using exact decimals, falling back to doubles only on overflow."""
    levy_count = F.coalesce(F.array_size("levies"), F.lit(0)).cast("long")

    def sum_levies(data_type: str) -> Column:
        def add_rate(acc: Column, levy: Column) -> Column:
            return (acc + levy.rate_pct.try_cast(data_type)).try_cast(data_type)

        return F.when(
            levy_count > 0, F.aggregate("levies", F.lit(0).cast(data_type), add_rate)
        )

    sums = {
        data_type: sum_levies(data_type) for data_type in (_RATE_DECIMAL_TYPE, "double")
    }
    diffs = [
        F.abs(levy_sum - F.col("total_tax_rate_pct").try_cast(data_type))
        for data_type, levy_sum in sums.items()
    ]
    return {
        "n_levies": levy_count,
        "levy_sum_pct": F.coalesce(*sums.values()),
        "is_off": F.coalesce(*[diff > LEVY_TOLERANCE for diff in diffs]),
    }
