"""Data quality rules that rolls and lookup tables must pass before they are published or joined."""

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame

from lotline.operators.gates import (
    DatasetValidator,
    ValidationRule,
    build_row_rules,
    build_uniqueness_rule,
)
from lotline.operators.ranking import first_per_key
from lotline.rolls import assembled, rates, secured, unsecured
from lotline.rolls.deeds import DEFAULT_CUTOFF

# A few areas have incomplete levy lists. A mismatch percentage above this threshold indicates a bad delivery.
MAX_LEVY_MISMATCH_PCT = 1


def secured_violation_conditions() -> dict[str, str]:
    """Map each rule name to the SQL predicate that flags a violation in the cleaned secured roll."""
    return _roll_violation_conditions(
        (secured.VALUE_COLUMNS | secured.EXEMPTION_COLUMNS).values()
    )


def build_secured_validator(roll_df: DataFrame) -> DatasetValidator:
    """Build a validator requiring a parcel number, a county and no negative amounts. Duplicates are allowed."""
    return DatasetValidator(
        "roll", roll_df, build_row_rules(secured_violation_conditions())
    )


def build_unsecured_validator(roll_df: DataFrame) -> DatasetValidator:
    """Build a validator like ``build_secured_validator``, using the unsecured roll's amount columns."""
    return DatasetValidator(
        "roll",
        roll_df,
        build_row_rules(
            _roll_violation_conditions(
                (unsecured.VALUES | unsecured.EXEMPTIONS).values()
            )
        ),
    )


def build_assembled_validator(
    roll_df: DataFrame, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DatasetValidator:
    """Build a validator requiring one row per parcel, the expected county and valid sale fields where present."""
    conditions = {
        "wrong_county": f"county IS DISTINCT FROM '{assembled.COUNTY}'",
        **_sale_violation_conditions(cutoff),
    }
    return DatasetValidator(
        "roll",
        roll_df,
        [*build_row_rules(conditions), build_uniqueness_rule("duplicate_apn", "apn")],
    )


def build_characteristics_validator(characteristics_df: DataFrame) -> DatasetValidator:
    """Build a validator requiring at least one non-null parcel key."""
    no_keys_rule = ValidationRule(
        "no_keys", "count(apn_normalized) = 0", violations_when_empty=1
    )
    return DatasetValidator("characteristics", characteristics_df, [no_keys_rule])


def build_sales_validator(
    sales_df: DataFrame, cutoff: datetime.date = DEFAULT_CUTOFF, dataset: str = "sales"
) -> DatasetValidator:
    """Build a validator requiring one sale per parcel, dated before the cutoff, with no zero or negative price."""
    conditions = {
        "missing_date": "last_sale_date IS NULL",
        **_sale_violation_conditions(cutoff),
    }
    return DatasetValidator(
        dataset,
        sales_df,
        [
            *build_row_rules(conditions),
            build_uniqueness_rule("duplicate_key", "apn_normalized"),
        ],
    )


def build_rates_validator(areas_df: DataFrame) -> DatasetValidator:
    """Build a validator requiring one rate per area and, for areas with levies, a matching levy sum."""
    conditions = {
        "missing_key": "tax_rate_area IS NULL",
        "missing_rate": "total_tax_rate_pct IS NULL",
    }
    mismatch_rule = ValidationRule(
        "levy_mismatch", "count_if(is_off)", "count(is_off)", MAX_LEVY_MISMATCH_PCT
    )
    rules = [
        *build_row_rules(conditions),
        build_uniqueness_rule("duplicate_key", "tax_rate_area"),
        mismatch_rule,
    ]
    return DatasetValidator("rates", rates.reconcile_levies(areas_df), rules)


def build_shapes_validator(decoded_df: DataFrame) -> DatasetValidator:
    """Build a validator requiring the geometry in each parcel's first row, if present, to be decodable."""
    return DatasetValidator(
        "shapes",
        first_per_key(decoded_df, "apn"),
        build_row_rules({"undecodable_outline": "undecodable"}),
    )


def _roll_violation_conditions(amount_columns: Iterable[str]) -> dict[str, str]:
    negative_conditions = {
        f"negative_{name}": f"{name} < 0"
        for name in (*amount_columns, "total_assessed_value")
    }
    return {
        "missing_apn": "apn IS NULL",
        "missing_county": "county IS NULL",
        **negative_conditions,
    }


def _sale_violation_conditions(cutoff: datetime.date) -> dict[str, str]:
    return {
        "missing_key": "apn_normalized IS NULL",
        "non_positive_price": "last_sale_price <= 0",
        "late_sale": f"last_sale_date >= DATE '{cutoff.isoformat()}'",
        "orphan_group_id": "sale_group_id IS NOT NULL AND is_group_sale IS NOT TRUE",
    }
