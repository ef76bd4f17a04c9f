"""DuckDB reference queries that compute the quality jobs' expected output from the raw tables."""

from lotline.plans import cleaning_sql as cleaned
from lotline.plans.cells_sql import CUTOFF, date, key, text, whole
from lotline.plans.publishing_sql import (
    CURATE_UNSECURED_ROLL,
    SECURED_VIOLATION_CONDITIONS,
    build_roll_violation_conditions,
)
from lotline.sources.layouts import LAYOUTS


def _build_report_sql(
    group_columns: str, source_sql: str, count_exprs: dict[str, str]
) -> str:
    counts_sql = ", ".join(
        f"({expr})::BIGINT AS {rule}" for rule, expr in count_exprs.items()
    )
    totals_sql = f"SELECT {group_columns}, count(*) AS rows_checked, {counts_sql} FROM ({source_sql}) GROUP BY ALL"
    return f"""
        SELECT *, violations = 0 AS passed
        FROM ({totals_sql}) UNPIVOT (violations FOR rule IN ({", ".join(count_exprs)}))"""


def _count_violations(conditions: dict[str, str]) -> dict[str, str]:
    return {
        rule: f"count(*) FILTER ({condition})" for rule, condition in conditions.items()
    }


_UNSECURED_VIOLATION_CONDITIONS = build_roll_violation_conditions(
    "boat_value aircraft_value church_exemption vet_exemption"
)

CHECK_ROLLS = f"""
    {_build_report_sql("roll_type, roll_year", cleaned.SECURED_ROWS, _count_violations(SECURED_VIOLATION_CONDITIONS))}
    UNION ALL
    {_build_report_sql("'unsecured', 2026", CURATE_UNSECURED_ROLL, _count_violations(_UNSECURED_VIOLATION_CONDITIONS))}"""

RECONCILE_TAX_RATES = f"""
    SELECT tax_rate_area, total_tax_rate_pct, count(rate_pct) AS n_levies, sum(rate_pct) AS levy_sum_pct,
        coalesce(abs(sum(rate_pct::DECIMAL(30,12)) - TRY_CAST(total_tax_rate_pct AS DECIMAL(30,12))) > 0.0001,
            levy_sum_pct != total_tax_rate_pct) AS is_off
    FROM ({cleaned.CLEAN_TAX_RATES}) LEFT JOIN ({cleaned.EXTRACT_LEVIES}) USING (tax_rate_area)
    GROUP BY tax_rate_area, total_tax_rate_pct"""

_SALE_VIOLATION_CONDITIONS = {
    "missing_key": "apn_normalized IS NULL",
    "non_positive_price": "last_sale_price <= 0",
    "late_sale": f"last_sale_date >= {CUTOFF}",
    "orphan_group_id": "sale_group_id IS NOT NULL AND is_group_sale IS NOT TRUE",
}
_SALE_RULES = _count_violations(
    _SALE_VIOLATION_CONDITIONS | {"missing_date": "last_sale_date IS NULL"}
) | {"duplicate_key": "count(apn_normalized) - count(DISTINCT apn_normalized)"}
_RATE_RULES = {
    "missing_key": "count(*) - count(tax_rate_area)",
    "duplicate_key": "count(tax_rate_area) - count(DISTINCT tax_rate_area)",
    "missing_rate": "count(*) - count(total_tax_rate_pct)",
}
_ALL_TRANSFERS = f"SELECT parcel_key AS apn_normalized, {cleaned.LAST_SALE} FROM ({cleaned.SACRAMENTO_DEEDS})"

CHECK_SIDE_TABLES = f"""
    {_build_report_sql("'characteristics' AS dataset", cleaned.CLEAN_CHARACTERISTICS, {"no_keys": "count(*) = 0"})}
    UNION ALL {_build_report_sql("'sales'", cleaned.CLEAN_TRANSFERS, _SALE_RULES)}
    UNION ALL {_build_report_sql("'all_transfers'", _ALL_TRANSFERS, _SALE_RULES)}
    UNION ALL {_build_report_sql("'rates'", cleaned.CLEAN_TAX_RATES, _RATE_RULES)}
    UNION ALL
    SELECT 'rates', count(is_off) AS checked, 'levy_mismatch', count(*) FILTER (is_off) AS n, n * 100 <= checked
    FROM ({RECONCILE_TAX_RATES})"""

_ASSEMBLED = f"""
    SELECT *, 'placer' AS county
    FROM ({cleaned.ASSESSMENTS}) LEFT JOIN ({cleaned.ASSESSMENT_BEST_SALE}) USING (asmt)"""
_ASSEMBLED_RULES = _count_violations(
    _SALE_VIOLATION_CONDITIONS | {"wrong_county": "county != 'placer'"}
) | {"duplicate_apn": "count(apn) - count(DISTINCT apn)"}

CHECK_ASSEMBLED_ROLL = f"""
    {_build_report_sql("'roll' AS scope", f"{_ASSEMBLED} WHERE on_roll", _ASSEMBLED_RULES)}
    UNION ALL {_build_report_sql("'unfiltered'", _ASSEMBLED, _ASSEMBLED_RULES)}"""

RECONCILE_NET_VALUES = f"""
    SELECT asmt, reported_net, computed_net, reported_net - computed_net AS difference
    FROM (
        SELECT *, total_assessed_value - coalesce(homeowner_exemption, 0) - coalesce(other_exemption, 0) AS rest,
            if(rest < 0, 0, rest) AS computed_net
        FROM ({cleaned.VALUES_WITH_NET}))
    WHERE abs(difference) > 1 OR (reported_net IS NULL) != (computed_net IS NULL)"""


def _build_coverage_sql(
    county: str, enrichment: str, join_key: str, side_sql: str
) -> str:
    return f"""
        SELECT '{county}' AS county, '{enrichment}' AS enrichment, count(r.row_no) AS roll_rows,
            count(DISTINCT s.{join_key}) AS side_keys, count(r.row_no) FILTER (s.{join_key} NOTNULL) AS matched_rows,
            count(*) FILTER (r.row_no IS NULL) AS unused_keys, matched_rows / nullif(roll_rows, 0) AS matched_share
        FROM {county} r FULL JOIN ({side_sql}) s ON r.{join_key} = s.{join_key}"""


_SHAPE_KEYS = f"SELECT apn AS apn_normalized FROM ({cleaned.DEDUPLICATED_SHAPES})"

ENRICHMENT_COVERAGE = f"""
    WITH sacramento AS (FROM ({cleaned.SECURED_ROWS}) WHERE roll_year = 2026),
        placer AS ({cleaned.ASSESSMENT_BASE})
    {_build_coverage_sql("sacramento", "shapes", "apn_normalized", _SHAPE_KEYS)}
    UNION ALL {_build_coverage_sql("sacramento", "characteristics", "apn_normalized", cleaned.CLEAN_CHARACTERISTICS)}
    UNION ALL {_build_coverage_sql("sacramento", "sales", "apn_normalized", cleaned.CLEAN_TRANSFERS)}
    UNION ALL {_build_coverage_sql("sacramento", "rates", "tax_rate_area", cleaned.CLEAN_TAX_RATES)}
    UNION ALL {_build_coverage_sql("placer", "shapes", "apn_normalized", _SHAPE_KEYS)}
    UNION ALL {_build_coverage_sql("placer", "values", "asmt", cleaned.ASSESSMENT_VALUES)}
    UNION ALL {_build_coverage_sql("placer", "sales", "asmt", cleaned.ASSESSMENT_BEST_SALE)}
    UNION ALL {_build_coverage_sql("placer", "buildings", "asmt", cleaned.ASSESSMENT_MAIN_STRUCTURE)}
    UNION ALL {_build_coverage_sql("placer", "rates", "tax_rate_area", cleaned.CLEAN_TAX_RATES)}"""

_COLUMN_PARSERS = dict.fromkeys(
    ("land", "im", "fixture", "pp", "ho_ex", "ex"), whole
) | {
    "recording_date": date,
    "value_dt": date,
}
_CELLS = " UNION ALL ".join(
    f"""SELECT roll_year, '{name}' AS column_name, {text(name)} AS cell, {parser(name)} IS NOT NULL AS parsed
        FROM secured_roll"""
    for name, parser in _COLUMN_PARSERS.items()
)

COERCION_LOSSES = f"""
    SELECT roll_year, column_name, count(*) FILTER (cell IS NULL) AS n_blank, count(*) FILTER (parsed) AS n_parsed,
        count(cell) FILTER (NOT parsed) AS n_lost,
        first(cell ORDER BY copies DESC, cell) FILTER (cell IS NOT NULL AND NOT parsed) AS top_lost
    FROM (SELECT *, count(*) OVER (PARTITION BY roll_year, column_name, cell) AS copies FROM ({_CELLS}))
    GROUP BY ALL"""


def _build_key_audit_sql(
    table: str, key_column: str, key_expr: str, known_keys_sql: str
) -> str:
    return f"""
        SELECT '{table}' AS table_name, side_key, sum(copies)::BIGINT AS n_rows, count(*) AS n_versions,
            min(first_row_no) AS kept_row_no, (side_key IN ({known_keys_sql})) IS NOT TRUE AS is_orphan
        FROM (SELECT {key_expr} AS side_key, * EXCLUDE (row_no, {key_column}), count(*) AS copies,
                  min(row_no) AS first_row_no
              FROM {table} GROUP BY ALL)
        WHERE side_key IS NOT NULL GROUP BY side_key"""


SIDE_TABLE_KEY_AUDIT = f"""
    WITH roll AS (SELECT apn_normalized FROM ({cleaned.PARCELS}))
    SELECT * FROM (
        {_build_key_audit_sql("parcel_characteristics", "parcel_number", key("parcel_number"), "FROM roll")}
        UNION ALL {_build_key_audit_sql("certified_values", "asmt", text("asmt"), f"SELECT {text('asmt')} FROM asmt_master")}
        UNION ALL
        {_build_key_audit_sql("parcel_shapes", "apn", "apn", f"FROM roll UNION SELECT {key('feeparcel')} FROM asmt_master")})
    WHERE n_rows > 1 OR is_orphan"""

_CELLS = " UNION ALL ".join(
    f"SELECT roll_year, '{name}' AS column_name, {text(name)} AS cell FROM secured_roll"
    for name in LAYOUTS["secured_roll"].columns
)


def _build_drift_sql(column: str) -> str:
    return f"""
        SELECT roll_year, column_name, sum(abs(difference)) / 2 AS shift FROM (
            SELECT y.roll_year, column_name, {column}, count(*) FILTER (c.roll_year = y.roll_year) / y.n_rows
                - count(*) FILTER (c.roll_year = y.earlier) / y.n_earlier AS difference
            FROM years y JOIN cells c ON c.roll_year IN (y.roll_year, y.earlier)
            GROUP BY y.roll_year, column_name, {column}, y.n_rows, y.n_earlier)
        GROUP BY ALL"""


PROFILE_ROLL_DRIFT = rf"""
    WITH cells AS (
        SELECT *, regexp_replace(regexp_replace(cell, '[0-9]', '9', 'g'), '\pL+', 'A', 'g') AS shape FROM ({_CELLS})),
    years AS (
        SELECT roll_year, count(*) AS n_rows, lag(roll_year) OVER (ORDER BY roll_year) AS earlier,
            lag(count(*)) OVER (ORDER BY roll_year) AS n_earlier
        FROM secured_roll GROUP BY roll_year),
    profile AS (
        SELECT roll_year, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_blank,
            count(DISTINCT cell) AS n_distinct, first(shape ORDER BY alike DESC, shape) AS top_pattern
        FROM (SELECT *, count(shape) OVER (PARTITION BY roll_year, column_name, shape) AS alike FROM cells)
        GROUP BY ALL)
    SELECT profile.*, v.shift AS value_shift, p.shift AS pattern_shift FROM profile
    JOIN ({_build_drift_sql("cell")}) v USING (roll_year, column_name)
    JOIN ({_build_drift_sql("shape")}) p USING (roll_year, column_name)"""
