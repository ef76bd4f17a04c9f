"""DuckDB reference queries that compute the deed streams' expected final output from the raw tables."""

from lotline.plans.cleaning_sql import (
    BEST_SACRAMENTO_SALES,
    CLEAN_TAX_RATES,
    LAST_SALE,
    PARCELS,
    SACRAMENTO_DEEDS,
)
from lotline.plans.sales_sql import PRICED_SALES

STREAM_BEST_SALE = f"""
    SELECT parcel_key AS apn_normalized, row_no, {LAST_SALE}, n_qualifying FROM ({BEST_SACRAMENTO_SALES})"""

STREAM_ENRICHED_TRANSFERS = f"""
    SELECT DISTINCT parcel_key AS apn_normalized, event_date, event_pg, price, buyer,
        p.apn_normalized IS NOT NULL AS on_roll, address, total_assessed_value, total_tax_rate_pct
    FROM ({SACRAMENTO_DEEDS})
    LEFT JOIN ({PARCELS}) p ON p.apn_normalized = parcel_key
    LEFT JOIN ({CLEAN_TAX_RATES}) USING (tax_rate_area)
    WHERE parcel_key IS NOT NULL AND event_date IS NOT NULL"""

STREAM_NEIGHBORHOOD_ACTIVITY = f"""
    SELECT neighborhood, window_start, count(*) AS n_transfers, count(sale_price) AS n_sales,
        coalesce(sum(sale_price), 0)::BIGINT AS total_price, max(sale_price) AS max_price
    FROM (SELECT neighborhood, if(is_sale AND NOT is_group_sale, price, NULL) AS sale_price,
              date_trunc('week', event_date)::DATE - unnest([0, 7, 14, 21]) AS window_start
          FROM ({SACRAMENTO_DEEDS}) WHERE event_date IS NOT NULL)
    GROUP BY ALL"""

STREAM_GROUP_DEALS = f"""
    SELECT document_id AS sale_group_id, 1 + TRY_CAST(ceil(max(further_parcels)) AS BIGINT) AS expected_parcels,
        count(DISTINCT parcel_key) AS seen_parcels, max(price) AS deal_price,
        ['open', 'complete', 'excess'][2 + sign(seen_parcels - 1 - ceil(max(further_parcels)))] AS deal_status
    FROM ({SACRAMENTO_DEEDS}) WHERE is_group_sale AND document_id IS NOT NULL GROUP BY document_id"""

STREAM_BUYING_SPREES = f"""
    WITH marked AS (
        SELECT *, count(*) OVER (PARTITION BY buyer ORDER BY sale_date
            RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) = 0 AS opens
        FROM ({PRICED_SALES}) WHERE buyer IS NOT NULL),
    sprees AS (
        SELECT *, max(if(opens, sale_date, NULL)) OVER (PARTITION BY buyer ORDER BY sale_date) AS first_date
        FROM marked)
    SELECT buyer, first_date, max(sale_date) AS last_date, count(DISTINCT (county, parcel_key)) AS n_parcels,
        count(DISTINCT county) AS n_counties
    FROM sprees GROUP BY buyer, first_date HAVING n_parcels >= 3"""
