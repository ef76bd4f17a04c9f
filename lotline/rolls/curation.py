"""Build an enriched roll and its validators from a source's raw tables.

To support another county, write a ``curate_*`` function and register a ``RollKind`` for it in ``ROLL_KINDS``.
"""

import datetime
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from lotline.operators.fields import reorder_columns
from lotline.operators.gates import DatasetValidator
from lotline.operators.joins import add_missing_columns, has_hot_key
from lotline.rolls import (
    assembled,
    characteristics,
    deeds,
    rates,
    rules,
    secured,
    shapes,
    unsecured,
)
from lotline.workspace import materialize, materialize_as_parquet

# Raw tables and code lists by layout name. Each table has a ``roll_year`` and a ``row_no``.
Inputs = Mapping[str, DataFrame]

_KEY_COLUMNS = ("county", "roll_year", "row_no", "apn_normalized", "asmt")


@dataclass
class Curation:
    """A roll's rows and the validators, keyed by input layout, that must pass before publishing.

    Validators compute only the columns they check. Enrichment never adds or drops rows, so the narrow ``keys``
    are materialized up front to plan joins and output files. Full rows are computed only once, at write time.
    """

    rows: DataFrame
    keys: DataFrame
    gates: dict[str, DatasetValidator] = field(default_factory=dict)
    scope: Sequence[str] = ()
    _hot: dict[tuple[str, ...], bool] = field(default_factory=dict)

    @classmethod
    def of(cls, roll: DataFrame, scope: Sequence[str]) -> "Curation":
        """Create a ``Curation`` from a cleaned roll."""
        key_cols = [name for name in roll.columns if name in (*scope, *_KEY_COLUMNS)]
        return cls(roll, materialize(roll.select(key_cols)), scope=scope)

    def add(self, lookup_df: DataFrame, join_key: str, scoped: bool = True) -> None:
        """Enrich the roll from a lookup table with one row per key. If ``scoped``, also join on the scope columns."""
        join_cols = (*self.scope, join_key) if scoped else (join_key,)
        if join_cols not in self._hot:
            self._hot[join_cols] = join_key not in self.keys.columns or has_hot_key(
                self.keys, join_cols
            )
        self.rows = add_missing_columns(
            self.rows, lookup_df, join_cols, self._hot[join_cols]
        )


def curate_secured(
    inputs: Inputs,
    cutoff: datetime.date = deeds.DEFAULT_CUTOFF,
    scope: Sequence[str] = (),
) -> Curation:
    """Build the secured roll, enriched with shapes, characteristics, sales and tax rates where provided."""
    roll = secured.clean(inputs["secured_roll"], inputs["use_prefix"])
    curation = Curation.of(roll, scope)
    curation.gates["secured_roll"] = rules.build_secured_validator(roll)
    _add_shapes(curation, inputs)
    if "parcel_characteristics" in inputs:
        characteristics_df = characteristics.clean(
            inputs["parcel_characteristics"], scope
        )
        curation.gates["parcel_characteristics"] = (
            rules.build_characteristics_validator(characteristics_df)
        )
        curation.add(characteristics_df, "apn_normalized")
    if "transfer_list" in inputs:
        sales = deeds.select_best_sales(
            deeds.parse_transfer_list(inputs["transfer_list"]),
            "apn_normalized",
            cutoff,
            scope,
        )
        curation.gates["transfer_list"] = rules.build_sales_validator(sales, cutoff)
        curation.add(sales, "apn_normalized")
    _add_rates(curation, inputs)
    return curation


def curate_unsecured(
    inputs: Inputs,
    cutoff: datetime.date = deeds.DEFAULT_CUTOFF,
    scope: Sequence[str] = (),
) -> Curation:
    """Build the unsecured roll. It has no sales, so ``cutoff`` is ignored."""
    roll = unsecured.clean(inputs["unsecured_roll"])
    curation = Curation.of(roll, scope)
    curation.gates["unsecured_roll"] = rules.build_unsecured_validator(roll)
    _add_rates(curation, inputs)
    return curation


def curate_assembled(
    inputs: Inputs,
    cutoff: datetime.date = deeds.DEFAULT_CUTOFF,
    scope: Sequence[str] = (),
) -> Curation:
    """Build the assembled roll by joining active real property to its values, sale and main building."""
    curation = Curation.of(
        assembled.filter_active_real_property(
            assembled.assessments(inputs["asmt_master"])
        ),
        scope,
    )
    transfers = deeds.parse_transfer_history(inputs["transfer_history"])
    curation.add(deeds.select_best_sales(transfers, "asmt", cutoff, scope), "asmt")
    # The validator only checks keys and sales; later joins change neither those columns nor the row count.
    curation.gates["asmt_master"] = rules.build_assembled_validator(
        curation.rows, cutoff
    )
    curation.add(assembled.certified_values(inputs["certified_values"], scope), "asmt")
    structures = assembled.select_main_structures(
        assembled.buildings(inputs["prop_char"]), scope
    )
    curation.add(assembled.with_amenities(structures, inputs["scoped"], scope), "asmt")
    enriched_df = assembled.classify(
        curation.rows, inputs["land_use"], inputs["taxability"], scope
    )
    enriched_df = assembled.with_address(enriched_df, inputs["community"])
    curation.rows = reorder_columns(
        enriched_df.drop(*assembled.WORKING_COLUMNS), assembled.COLUMNS
    )
    _add_shapes(curation, inputs)
    _add_rates(curation, inputs)
    return curation


def _add_shapes(curation: Curation, inputs: Inputs) -> None:
    """Join shapes on parcel key only, as all sources share them. They are decoded once for validation and the join."""
    if "parcel_shapes" in inputs:
        decoded_df = materialize_as_parquet(
            shapes.decode_shapes(inputs["parcel_shapes"]), "outlines"
        )
        curation.gates["parcel_shapes"] = rules.build_shapes_validator(decoded_df)
        lookup_df = shapes.deduplicate_shapes(decoded_df).withColumnRenamed(
            "apn", "apn_normalized"
        )
        curation.add(lookup_df, "apn_normalized", scoped=False)


def _add_rates(curation: Curation, inputs: Inputs) -> None:
    if "tax_rates" in inputs:
        rate_areas = rates.rate_areas(inputs["tax_rates"], curation.scope)
        curation.gates["tax_rates"] = rules.build_rates_validator(rate_areas)
        curation.add(rates.serialize_levies(rate_areas), "tax_rate_area")


@dataclass(frozen=True)
class RollKind:
    """A source kind: its county, required layouts (primary first), optional layouts and curation function."""

    name: str
    county: str
    needs: tuple[str, ...]
    may_have: tuple[str, ...]
    curate: Callable[..., Curation]


ROLL_KINDS = {
    kind.name: kind
    for kind in (
        RollKind(
            "secured",
            secured.COUNTY,
            needs=("secured_roll",),
            may_have=("parcel_characteristics", "transfer_list", "tax_rates"),
            curate=curate_secured,
        ),
        RollKind(
            "unsecured",
            secured.COUNTY,
            needs=("unsecured_roll",),
            may_have=(),
            curate=curate_unsecured,
        ),
        RollKind(
            "assembled",
            assembled.COUNTY,
            needs=(
                "asmt_master",
                "certified_values",
                "transfer_history",
                "prop_char",
                "land_use",
                "taxability",
                "scoped",
            ),
            may_have=(),
            curate=curate_assembled,
        ),
    )
}
