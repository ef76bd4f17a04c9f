"""DuckDB reference queries that compute the reporting jobs' expected output from the raw tables."""

from lotline.plans.cells_sql import first, key, parcel_number
from lotline.plans.cleaning_sql import (
    CLEAN_TAX_RATES,
    EXTRACT_LEVIES,
    PARCELS,
    YEARLY_PARCELS,
)
from lotline.plans.publishing_sql import CURATE_UNSECURED_ROLL, UNIFY_ROLLS

ROLL_TOTALS = f"""
    SELECT 4 - bit_count(grouping(county, roll_type, situs_city, valuation_approach))::BIGINT AS depth,
        county, roll_type, situs_city, valuation_approach, count(*) AS n_parcels,
        coalesce(sum(total_assessed_value), 0)::BIGINT AS assessed_value,
        coalesce(sum(exemptions), 0)::BIGINT AS exemptions, coalesce(sum(net_value), 0)::BIGINT AS net_value
    FROM ({UNIFY_ROLLS}) GROUP BY ROLLUP (county, roll_type, situs_city, valuation_approach)"""

_BILLS = f"""
    SELECT county, roll_type, apn_normalized, tax_rate_area, net_value, total_tax_rate_pct,
        CASE WHEN NOT on_tax_roll THEN 'not_billed' WHEN net_value IS NULL THEN 'no_value'
             WHEN total_tax_rate_pct IS NULL THEN 'no_rate' ELSE 'billed' END AS bill_status,
        if(bill_status = 'not_billed', 0, round(net_value * total_tax_rate_pct::DECIMAL(14,10) * 0.01, 2))
            ::DECIMAL(20,2) AS tax_due
    FROM ({UNIFY_ROLLS}) LEFT JOIN ({CLEAN_TAX_RATES}) USING (tax_rate_area)"""

ESTIMATE_TAX_BILLS = f"SELECT * EXCLUDE tax_rate_area FROM ({_BILLS})"

LEVY_REVENUE = f"""
    WITH levies AS (
        SELECT *, levy_no = min(levy_no) OVER (PARTITION BY tax_rate_area, levy_name) AS is_first
        FROM ({EXTRACT_LEVIES}))
    SELECT county, levy_name, count(DISTINCT tax_rate_area) AS n_areas, count(*) FILTER (is_first) AS n_bills,
        (sum(net_value) FILTER (is_first))::BIGINT AS tax_base, sum(net_value * rate_pct / 100) AS revenue
    FROM ({_BILLS}) JOIN levies USING (tax_rate_area) WHERE bill_status = 'billed' GROUP BY ALL"""

UNSECURED_BY_HOST_PARCEL = f"""
    WITH hosted AS (
        SELECT {key(parcel_number(mapb=3, pg=4, pcl=3, psub=4))} AS parcel_key, count(*) AS n_accounts,
            count(*) FILTER (boat_value > 0) AS n_boats, count(*) FILTER (aircraft_value > 0) AS n_aircraft,
            coalesce(sum(total_assessed_value), 0)::BIGINT AS unsecured_value
        FROM ({first(CURATE_UNSECURED_ROLL, "apn_normalized")}) GROUP BY ALL)
    SELECT hosted.*, apn_normalized IS NOT NULL AS host_found, total_assessed_value AS secured_value,
        unsecured_value + coalesce(total_assessed_value, 0) AS combined_value
    FROM hosted LEFT JOIN ({PARCELS}) ON apn_normalized = parcel_key"""

LOOKUP_PARCELS_BY_ADDRESS = f"""
    WITH matches AS (
        SELECT u.row_no, u.address, p.apn_normalized,
            CASE WHEN p.address = u.address THEN 'full' WHEN p.address NOTNULL THEN 'street_city' ELSE 'none' END
                AS match_level
        FROM ({CURATE_UNSECURED_ROLL}) u
        LEFT JOIN ({PARCELS}) p ON string_split(p.address, ',')[:2] = string_split(u.address, ',')[:2]
        QUALIFY match_level = min(match_level) OVER (PARTITION BY u.row_no))
    SELECT row_no, address, match_level, count(apn_normalized) AS n_matches, min(apn_normalized) AS parcel_key
    FROM matches GROUP BY ALL"""

ROLL_YEAR_CHANGES = f"""
    WITH parcels AS ({YEARLY_PARCELS}),
    years AS (SELECT roll_year, lead(roll_year) OVER (ORDER BY roll_year) AS next_year
              FROM (SELECT DISTINCT roll_year FROM secured_roll)),
    earlier AS (FROM parcels JOIN years USING (roll_year) WHERE next_year IS NOT NULL),
    later AS (FROM parcels WHERE roll_year IN (SELECT next_year FROM years))
    SELECT * FROM (
        SELECT coalesce(b.roll_year, a.next_year) AS roll_year,
            coalesce(b.apn_normalized, a.apn_normalized) AS apn_normalized,
            CASE WHEN a.row_no IS NULL THEN 'added' WHEN b.row_no IS NULL THEN 'removed' ELSE 'changed' END
                AS change_kind,
            if(change_kind = 'changed', concat_ws(',',
                if(a.owner_party IS DISTINCT FROM b.owner_party, 'owner', NULL),
                if(a.address IS DISTINCT FROM b.address, 'address', NULL),
                if(a.land_use_code IS DISTINCT FROM b.land_use_code, 'land_use_code', NULL),
                if(a.tax_rate_area IS DISTINCT FROM b.tax_rate_area, 'tax_rate_area', NULL),
                if(a.total_assessed_value IS DISTINCT FROM b.total_assessed_value, 'total_assessed_value', NULL)
            ), NULL) AS changed_fields,
            a.total_assessed_value AS old_value, b.total_assessed_value AS new_value
        FROM earlier a FULL JOIN later b ON a.apn_normalized = b.apn_normalized AND a.next_year = b.roll_year)
    WHERE changed_fields IS DISTINCT FROM ''"""

ROLL_VALUE_BRIDGE = f"""
    SELECT roll_year,
        CASE WHEN change_kind IN ('added', 'removed') THEN change_kind
             WHEN new_value - old_value IS NULL THEN 'value_missing'
             WHEN changed_fields LIKE 'owner%' THEN 'new_owner'
             WHEN new_value < old_value THEN 'decline'
             WHEN 100 * (new_value - 2) > 102 * old_value THEN 'above_cap'
             ELSE 'inflation' END AS cause,
        count(*) AS n_parcels, sum(coalesce(new_value, 0) - coalesce(old_value, 0))::BIGINT AS value_change
    FROM ({ROLL_YEAR_CHANGES}) WHERE old_value IS DISTINCT FROM new_value GROUP BY ALL"""

PARCEL_OWNER_HISTORY = f"""
    WITH marked AS (
        SELECT *, lag(roll_year) OVER parcel IS DISTINCT FROM roll_year - 1
            OR lag(owner_party) OVER parcel IS DISTINCT FROM owner_party AS opens
        FROM ({YEARLY_PARCELS}) WINDOW parcel AS (PARTITION BY apn_normalized ORDER BY roll_year)),
    spells AS (
        SELECT *, max(if(opens, roll_year, NULL)) OVER (PARTITION BY apn_normalized ORDER BY roll_year) AS from_year
        FROM marked)
    SELECT apn_normalized, from_year, max(roll_year) AS to_year, owner_party,
        to_year = (SELECT max(roll_year) FROM secured_roll) AS is_current,
        first(total_assessed_value ORDER BY roll_year) AS opening_value,
        last(total_assessed_value ORDER BY roll_year) AS closing_value
    FROM spells GROUP BY apn_normalized, from_year, owner_party"""
