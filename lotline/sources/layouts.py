"""Expected columns and header validation for each source layout."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ingestion metadata columns, which are not part of the source record.
METADATA_COLUMNS = ("row_no", "roll_year")

# Prefix that spreadsheet exports use to name columns with no header.
UNNAMED_PREFIX = "unnamed"


class HeaderError(ValueError):
    """Raised when a table's columns do not match its layout."""


class HeaderMatchMode(Enum):
    """How a header is validated against a layout."""

    EXACT = "the same names in the same order"
    SUBSET = "all the names, in any order, extras allowed"
    POSITION = "the header is ignored and columns are taken by position"


@dataclass(frozen=True)
class Layout:
    """The expected schema of a raw table. Column names are trimmed and compared case-insensitively."""

    name: str
    columns: tuple[str, ...]
    match: HeaderMatchMode = HeaderMatchMode.SUBSET
    drops_unnamed: bool = False
    keeps_long_lines: bool = False
    types: Mapping[str, str] = field(default_factory=dict)

    def check(self, header: Sequence[str]) -> None:
        """Raise ``HeaderError``, listing the missing columns, if ``header`` does not match the layout."""
        names = [name.strip().lower() for name in header]
        if self.drops_unnamed:
            names = [
                name for name in names if name and not name.startswith(UNNAMED_PREFIX)
            ]
        missing = sorted(set(self.columns) - set(names))
        if self.match is HeaderMatchMode.EXACT and tuple(names) != self.columns:
            unexpected = sorted(set(names) - set(self.columns))
            raise HeaderError(
                f"{self.name}: header drift (absent: {missing}, unexpected: {unexpected})"
            )
        if missing:
            raise HeaderError(f"{self.name}: missing columns {', '.join(missing)}")

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate a DataFrame's columns and select only the declared ones, cast to their declared types.

        ``row_no`` and ``roll_year`` pass through if present.
        """
        names = [name.strip().lower() for name in df.columns]
        self.check([name for name in names if name not in METADATA_COLUMNS])
        target_types = {
            name: df.dtypes[names.index(name)][1]
            for name in METADATA_COLUMNS
            if name in names
        }
        target_types |= {name: self.types.get(name, "string") for name in self.columns}
        if df.dtypes == list(target_types.items()):
            return df
        positional_df = df.toDF(*[f"_{position}" for position in range(len(names))])
        return positional_df.select(
            [
                F.col(f"_{names.index(name)}").cast(dtype).alias(name)
                for name, dtype in target_types.items()
            ]
        )


def _build_layout(
    name: str, columns: str, match: HeaderMatchMode = HeaderMatchMode.SUBSET, **options
) -> Layout:
    return Layout(name, tuple(columns.split()), match, **options)


# The expected header of each county file, in source column order.
LAYOUTS = {
    layout.name: layout
    for layout in (
        _build_layout(
            "secured_roll",
            """mapb pg pcl psub tax_rate_area situs_number situs_city situs_street situs_zip owner_code owner
            mail_address mail_city mail_state mail_zip care_of zoning land_use_code recording_date
            recording_page deed_type land im fixture pp ho_ex ex value_dt ngh action_code""",
            HeaderMatchMode.EXACT,
        ),
        _build_layout(
            "unsecured_roll",
            """mapb pg pcl psub parsu class_code tra situs_st_numb situs_pre_dir situs_street situs_suffix
            situs_post_dir situs_unit_ind situs_unit_numb situs_city situs_state situs_zip dba_name care_of
            mail_st_numb mail_pre_dir mail_street mail_post_dir mail_suffix mail_unit_ind mail_unit_numb
            mail_city mail_state mail_zip mail_po_box foreign_add1 foreign_add2 foreign_add3 church_ex vet_ex
            ho_ex land_value imp_value fixt_value pprop_value boat_value acft_value boat_num acft_num
            is_secured""",
            HeaderMatchMode.EXACT,
            drops_unnamed=True,
        ),
        _build_layout(
            "parcel_characteristics",
            """parcel_number quality_class condition effective_year number_of_stories roof_cover slab_floor
            central_air_conditioning number_of_bedrooms number_of_bathrooms dining_room utility_room
            supplemental_rooms total_number_of_rooms square_footage acres first_floor_area second_floor_area
            finish_basement_area garage_area converted_garage_area total_addition_area area_4_modification
            number_of_parking_stalls pool_date irs_stamp_amount irs_stamp_code""",
        ),
        _build_layout(
            "transfer_list",
            """parcel_number event_dt event_pg multi_parcel stamp_conv tax_code zoning use_code nbr grantee
            grantor situs""",
        ),
        _build_layout(
            "tax_rates", "county fiscal_year tra total_rate_pct is_unitary components"
        ),
        _build_layout(
            "parcel_shapes",
            "apn longitude latitude geometry",
            types={"longitude": "double", "latitude": "double", "geometry": "binary"},
        ),
        _build_layout(
            "asmt_master",
            """asmtstatus asmt feeparcel community streetdirection street streettype streetnum spaceapt zip
            assesseename landuse1 taxabilityfull acres tra currentdocdate""",
        ),
        _build_layout(
            "certified_values",
            "asmt taxyear land structure growing fixtures pp netvalue hox otherexemption",
            HeaderMatchMode.POSITION,
        ),
        _build_layout(
            "transfer_history",
            "asmt eventdate doccode salespricedtt isgroupsale docnum transferorname transfereename",
        ),
        _build_layout(
            "prop_char",
            """asmt yearbuilt buildingsf garagesf bedrooms baths halfbaths pool heating cooling buildingtype
            units viewcode fireplace""",
            keeps_long_lines=True,
        ),
        _build_layout("land_use", "landusecode descr usecategory"),
        _build_layout("taxability", "taxabilitycode descr transfertotxroll"),
        _build_layout("scoped", "resourceid code descr"),
        _build_layout("sale_reviews", "parcel_number document_id finding"),
        _build_layout("name_reviews", "name_a name_b finding"),
        _build_layout(
            "code_lists", "list_name resourceid code descr usecategory transfertotxroll"
        ),
    )
}

# Date columns, whose values may use any of the accepted formats.
DATE_COLUMNS = {
    "secured_roll": ("recording_date", "value_dt"),
    "asmt_master": ("currentdocdate",),
    "transfer_history": ("eventdate",),
}

# The layouts that arrive as workbooks or text files.
_TABLE_ONLY_LAYOUTS = ("parcel_shapes", "code_lists", "sale_reviews", "name_reviews")
FILE_LAYOUTS = {
    name: LAYOUTS[name] for name in LAYOUTS if name not in _TABLE_ONLY_LAYOUTS
}
