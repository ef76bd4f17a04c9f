"""Expected results of the publishing jobs, as DuckDB SQL over the raw tables."""

from lotline.plans import cleaning_sql as cleaned
from lotline.plans.cells_sql import (
    address,
    code,
    exact,
    build_select_list,
    first,
    key,
    parcel_number,
    sum_non_null,
    text,
    title,
    whole,
)


def _clean_address_part(cell: str) -> str:
    return (
        f"if(lower({text(cell)}) IN ('nan', 'none', '<na>', 'nat'), NULL, {text(cell)})"
    )


def _build_address_line(columns: str, prefix_expr: str = "NULL") -> str:
    return f"nullif(concat_ws(' ', {prefix_expr}, {', '.join(map(_clean_address_part, columns.split()))}), '')"


def _format_house_number(cell: str) -> str:
    return f"if({exact(cell)} % 1 = 0, {exact(cell)}::HUGEINT::VARCHAR, {_clean_address_part(cell)})"


_SITUS_LINE = _build_address_line(
    "situs_pre_dir situs_street situs_suffix situs_post_dir"
)
_MAIL_LINE = _build_address_line(
    "mail_pre_dir mail_street mail_post_dir mail_suffix mail_unit_ind mail_unit_numb",
    _format_house_number("mail_st_numb"),
)
_UNSECURED_VALUES = "land_value, improvement_value, fixture_value, personal_property_value, boat_value, aircraft_value"

CURATE_UNSECURED_ROLL = f"""
    WITH typed AS (
        SELECT row_no, {build_select_list(text, "mapb pg pcl psub parsu tra>tax_rate_area situs_state mail_state")},
            {build_select_list(text, "boat_num>boat_number acft_num>aircraft_number")},
            {build_select_list(code, "class_code situs_st_numb>situs_number situs_zip mail_zip mail_po_box is_secured")},
            {build_select_list(title, "dba_name care_of situs_city mail_city situs_line>situs_street mail_line>mail_address")},
            {build_select_list(whole, "land_value imp_value>improvement_value fixt_value>fixture_value boat_value")},
            {build_select_list(whole, "pprop_value>personal_property_value acft_value>aircraft_value")},
            {build_select_list(whole, "ho_ex>homeowner_exemption church_ex>church_exemption vet_ex>vet_exemption")},
            {_build_address_line("situs_unit_ind situs_unit_numb")} AS situs_unit,
            {address("house, situs_line", "situs_city", "situs_state", "situs_zip")} AS address
        FROM (SELECT *, {_SITUS_LINE} AS situs_line, {_MAIL_LINE} AS mail_line,
                  {_format_house_number("situs_st_numb")} AS house
              FROM unsecured_roll))
    SELECT *, 'sacramento' AS county, 'unsecured' AS roll_type, 2026::BIGINT AS roll_year,
        2026::BIGINT AS assessment_year, {parcel_number(mapb=3, pg=4, pcl=3, psub=4, parsu=4)} AS apn,
        {key("apn")} AS apn_normalized, TRY_CAST({sum_non_null(_UNSECURED_VALUES)} AS BIGINT) AS total_assessed_value
    FROM typed"""

_POINTS = f"SELECT apn AS apn_normalized, longitude, latitude FROM ({cleaned.DEDUPLICATED_SHAPES})"

SECURED_ROLL_WITHOUT_OUTLINES = f"""
    SELECT * FROM ({cleaned.CLEAN_SECURED_ROLL})
    LEFT JOIN ({_POINTS}) USING (apn_normalized)
    LEFT JOIN ({cleaned.CLEAN_CHARACTERISTICS}) USING (apn_normalized)
    LEFT JOIN ({cleaned.CLEAN_TRANSFERS}) USING (apn_normalized)
    LEFT JOIN ({cleaned.CLEAN_TAX_RATES}) USING (tax_rate_area)
    WHERE roll_year = 2026"""

ASSEMBLED_ROLL_WITHOUT_OUTLINES = f"""
    SELECT * EXCLUDE (asmt, building_row_no), 'placer' AS county, 'secured' AS roll_type, 2026::BIGINT AS roll_year
    FROM ({cleaned.ASSESSMENT_BASE})
    JOIN ({cleaned.CLASSIFY_ASSESSMENTS}) USING (row_no)
    LEFT JOIN ({cleaned.ASSESSMENT_VALUES}) USING (asmt)
    LEFT JOIN ({cleaned.ASSESSMENT_BEST_SALE}) USING (asmt)
    LEFT JOIN ({cleaned.ASSESSMENT_MAIN_STRUCTURE}) USING (asmt)
    LEFT JOIN (SELECT * RENAME row_no AS building_row_no FROM ({cleaned.DECODE_AMENITIES})) USING (building_row_no)
    LEFT JOIN ({_POINTS}) USING (apn_normalized)
    LEFT JOIN ({cleaned.CLEAN_TAX_RATES}) USING (tax_rate_area)"""


def build_roll_violation_conditions(extra_amount_columns: str) -> dict[str, str]:
    """Map each validation rule to its SQL violation condition, covering the standard and extra amount columns."""
    amount_columns = f"""land_value improvement_value fixture_value personal_property_value total_assessed_value
        homeowner_exemption {extra_amount_columns}"""
    negative_amount_conditions = {
        f"negative_{column}": f"{column} < 0" for column in amount_columns.split()
    }
    return {
        "missing_apn": "apn IS NULL",
        "missing_county": "county IS NULL",
        **negative_amount_conditions,
    }


SECURED_VIOLATION_CONDITIONS = build_roll_violation_conditions("other_exemption")


def _broken_rules(agg_function: str) -> str:
    rule_exprs = [
        f"if({agg_function}({condition}), '{rule}', NULL)"
        for rule, condition in sorted(SECURED_VIOLATION_CONDITIONS.items())
    ]
    return f"nullif(concat_ws(',', {', '.join(rule_exprs)}), '')"


BACKFILL_ROLL_YEARS = f"""
    SELECT roll_year, count(*) AS rows_read, {_broken_rules("bool_or")} AS broken_rules,
        if(broken_rules IS NULL, 'written', 'failed') AS status, if(broken_rules IS NULL, count(*), 0) AS rows_stored,
        if(broken_rules IS NULL, coalesce(sum(total_assessed_value), 0), 0)::BIGINT AS total_value
    FROM ({cleaned.SECURED_ROWS}) GROUP BY roll_year"""

WRITE_SORTED_ROLL = f"""
    SELECT row_no, roll_year, apn_normalized,
        row_number() OVER (PARTITION BY roll_year ORDER BY apn_normalized NULLS LAST, row_no) AS stored_position
    FROM ({cleaned.SECURED_ROWS})"""

QUARANTINE_BAD_ROWS = f"""
    SELECT row_no, roll_year, apn_normalized, reasons,
        CASE WHEN reasons IS NOT NULL THEN 'rejected'
             WHEN row_no = min(row_no) OVER (PARTITION BY roll_year, apn_normalized, reasons) THEN 'accepted'
             ELSE 'duplicate' END AS disposition
    FROM (SELECT *, {_broken_rules("")} AS reasons FROM ({cleaned.SECURED_ROWS}))"""

MERGE_ROLL_YEARS = f"""
    SELECT apn_normalized, min(roll_year) OVER parcel AS first_year, roll_year AS last_year,
        roll_year = (SELECT max(roll_year) FROM secured_roll) AS is_active,
        owner_name, address, land_use_code, total_assessed_value
    FROM ({cleaned.YEARLY_PARCELS})
    WINDOW parcel AS (PARTITION BY apn_normalized) QUALIFY roll_year = max(roll_year) OVER parcel"""

LOOKUP_PARCELS_BY_KEY = f"""
    WITH roll AS (
        SELECT *, count(*) OVER (PARTITION BY apn_normalized) AS n FROM ({cleaned.SECURED_ROWS})
        WHERE roll_year = 2026)
    SELECT t.row_no, {key("parcel_number")} AS apn_normalized, coalesce(n, 0) AS n_matches,
        apn, address, owner_name, total_assessed_value
    FROM transfer_list t
    LEFT JOIN ({first("FROM roll", "apn_normalized")}) r ON r.apn_normalized = {key("parcel_number")}"""

_SHARED_COLUMNS = """row_no, county, roll_type, apn_normalized, roll_year, address, situs_city, tax_rate_area,
    land_value, improvement_value, total_assessed_value"""
_ALL_ROLLS = f"""
    SELECT {_SHARED_COLUMNS}, situs_number, situs_street, owner_name, land_use_desc, valuation_approach,
        {sum_non_null("0, homeowner_exemption, other_exemption")}::BIGINT AS exemptions
    FROM ({cleaned.CLEAN_SECURED_ROLL}) WHERE roll_year = 2026
    UNION ALL BY NAME
    SELECT {_SHARED_COLUMNS}, situs_number, situs_street, dba_name AS owner_name,
        {sum_non_null("0, homeowner_exemption, church_exemption, vet_exemption")}::BIGINT AS exemptions
    FROM ({CURATE_UNSECURED_ROLL})
    UNION ALL BY NAME
    SELECT {_SHARED_COLUMNS}, street_num AS situs_number, {title("street_name")} AS situs_street, owner_name,
        land_use_desc, valuation_approach, on_tax_roll,
        {sum_non_null("0, homeowner_exemption, other_exemption")}::BIGINT AS exemptions
    FROM ({ASSEMBLED_ROLL_WITHOUT_OUTLINES})"""

UNIFY_ROLLS = f"""
    SELECT * EXCLUDE row_no,
        if(total_assessed_value < exemptions, 0, total_assessed_value - exemptions) AS net_value
    FROM ({first(_ALL_ROLLS, "apn_normalized, county, roll_type")})"""
