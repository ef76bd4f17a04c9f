"""DuckDB reference queries for the appraisal jobs, run against the raw tables."""

from lotline.plans.cleaning_sql import CLEAN_CHARACTERISTICS, CLEAN_TRANSFERS, PARCELS
from lotline.plans.reporting_sql import ESTIMATE_TAX_BILLS

ENRICHED_PARCELS = f"""
    SELECT * FROM ({PARCELS})
    LEFT JOIN ({CLEAN_CHARACTERISTICS}) USING (apn_normalized) LEFT JOIN ({CLEAN_TRANSFERS}) USING (apn_normalized)"""

HOMES = f"{ENRICHED_PARCELS} WHERE valuation_approach = 'cma' AND living_area_sqft > 0"

SALES_RATIO_STUDY = f"""
    WITH sold AS (
        SELECT neighborhood, total_assessed_value AS assessed, last_sale_price AS price, assessed / price AS ratio
        FROM ({ENRICHED_PARCELS}) WHERE NOT is_group_sale AND total_assessed_value > 0),
    scoped AS (
        SELECT 'neighborhood' AS scope, * FROM sold WHERE neighborhood IS NOT NULL
        UNION ALL SELECT 'county', * REPLACE (NULL AS neighborhood) FROM sold)
    SELECT scope, neighborhood, count(*) AS n_sales, median_ratio, avg(ratio) AS mean_ratio,
        100 * avg(abs(ratio - median_ratio)) / median_ratio AS dispersion,
        mean_ratio / (sum(assessed) / sum(price)) AS price_differential
    FROM (SELECT *, median(ratio) OVER (PARTITION BY scope, neighborhood) AS median_ratio FROM scoped)
    GROUP BY scope, neighborhood, median_ratio"""

COMPARABLE_SALES_VALUE = f"""
    WITH homes AS MATERIALIZED ({HOMES}),
    ranked AS (
        SELECT h.apn_normalized, h.living_area_sqft AS area, s.apn_normalized AS comp,
            s.last_sale_price / s.living_area_sqft AS unit_price,
            row_number() OVER (PARTITION BY h.apn_normalized
                ORDER BY abs(s.living_area_sqft - h.living_area_sqft), s.last_sale_date DESC, s.apn_normalized) AS place
        FROM homes h LEFT JOIN (FROM homes WHERE NOT is_group_sale) s
            ON s.neighborhood = h.neighborhood AND s.apn_normalized != h.apn_normalized
            AND abs(s.living_area_sqft - h.living_area_sqft) <= h.living_area_sqft / 4)
    SELECT apn_normalized, count(comp) AS n_comps, string_agg(comp, ',' ORDER BY place) AS comp_keys,
        area * median(unit_price) AS estimated_value
    FROM ranked WHERE place <= 5 GROUP BY apn_normalized, area"""

VACANT_LAND_VALUE = f"""
    WITH lots AS (
        SELECT *, if(NOT is_group_sale, last_sale_price / lot_sqft, NULL) AS unit_price
        FROM ({ENRICHED_PARCELS}) WHERE valuation_approach = 'land' AND lot_sqft > 0)
    SELECT apn_normalized,
        CASE WHEN neighborhood NOTNULL AND count(unit_price) OVER near >= 3 THEN 'neighborhood'
             WHEN situs_city NOTNULL AND count(unit_price) OVER town >= 3 THEN 'city'
             WHEN count(unit_price) OVER () >= 3 THEN 'county' ELSE 'none' END AS basis,
        CASE basis WHEN 'neighborhood' THEN count(unit_price) OVER near WHEN 'city' THEN count(unit_price) OVER town
             WHEN 'county' THEN count(unit_price) OVER () ELSE 0 END AS n_sales,
        CASE basis WHEN 'neighborhood' THEN median(unit_price) OVER near WHEN 'city' THEN median(unit_price) OVER town
             WHEN 'county' THEN median(unit_price) OVER () END AS price_per_sqft,
        price_per_sqft * lot_sqft AS estimated_value
    FROM lots WINDOW near AS (PARTITION BY neighborhood), town AS (PARTITION BY situs_city)"""

ASSESSMENT_OUTLIERS = f"""
    SELECT apn_normalized, neighborhood, value_per_sqft, median(value_per_sqft) OVER near AS neighborhood_median,
        0.6745 * (value_per_sqft - neighborhood_median) / nullif(mad(value_per_sqft) OVER near, 0) AS score
    FROM (SELECT *, total_assessed_value / living_area_sqft AS value_per_sqft FROM ({HOMES}))
    WHERE neighborhood IS NOT NULL AND total_assessed_value > 0
    WINDOW near AS (PARTITION BY neighborhood) QUALIFY count(*) OVER near >= 10 AND abs(score) > 3.5"""

APPEAL_CANDIDATES = f"""
    SELECT apn_normalized, total_assessed_value, n_comps, comp_keys, estimated_value,
        total_assessed_value - estimated_value AS excess_value, tax_due,
        least(excess_value, net_value) * total_tax_rate_pct / 100 AS tax_saving
    FROM ({COMPARABLE_SALES_VALUE}) JOIN ({ESTIMATE_TAX_BILLS}) USING (apn_normalized)
    JOIN (SELECT apn_normalized, total_assessed_value FROM ({PARCELS})) USING (apn_normalized)
    WHERE county = 'sacramento' AND roll_type = 'secured' AND bill_status = 'billed'
        AND n_comps >= 3 AND total_assessed_value - 1.1 * estimated_value > 0.01"""
