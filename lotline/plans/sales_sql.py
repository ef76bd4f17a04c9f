"""DuckDB reference queries that compute the sales jobs' expected output from the raw tables."""

from lotline.plans.cells_sql import CUTOFF, first
from lotline.plans.cleaning_sql import (
    ASSESSMENT_VALUES,
    PARCELS,
    PLACER_DEEDS,
    SACRAMENTO_DEEDS,
    YEARLY_PARCELS,
)

_DEEDS = f"({SACRAMENTO_DEEDS}) UNION ALL BY NAME ({PLACER_DEEDS})"

PRICED_SALES = f"""
    SELECT county, row_no, parcel_key, event_date AS sale_date, price, is_group_sale, document_id, seller, buyer,
        event_date < {CUTOFF} AS before_cutoff
    FROM ({_DEEDS}) WHERE is_sale AND price > 0 AND event_date IS NOT NULL AND parcel_key IS NOT NULL"""

SALE_LEDGER = first(PRICED_SALES, "county, parcel_key, sale_date, price, document_id")

ALLOCATE_GROUP_PRICES = f"""
    WITH sold AS (
        SELECT county, document_id, parcel_key, max(price) AS price FROM ({SALE_LEDGER})
        WHERE is_group_sale AND document_id IS NOT NULL GROUP BY ALL),
    weights AS (
        SELECT county, apn_normalized AS parcel_key, total_assessed_value AS weight FROM ({PARCELS})
        UNION ALL SELECT 'placer', asmt, total_assessed_value FROM ({ASSESSMENT_VALUES}))
    SELECT county, document_id, parcel_key, count(*) OVER deal AS n_parcels, max(price) OVER deal AS deal_price,
        if(min(coalesce(weight, 0)) OVER deal > 0, 'value', 'equal') AS basis,
        deal_price * if(basis = 'value', weight / sum(weight) OVER deal, 1 / n_parcels) AS allocated_price
    FROM sold LEFT JOIN weights USING (county, parcel_key) WINDOW deal AS (PARTITION BY county, document_id)"""

ASSESSED_VALUE_AT_SALE = f"""
    SELECT s.row_no, parcel_key, sale_date, price, roll_year, total_assessed_value AS assessed_value,
        if(is_group_sale, NULL, price - total_assessed_value) AS value_step, seller = owner_party AS seller_on_roll
    FROM ({SALE_LEDGER}) s
    LEFT JOIN ({YEARLY_PARCELS}) p ON apn_normalized = parcel_key AND roll_year <= year(sale_date)
    WHERE s.county = 'sacramento' QUALIFY row_number() OVER (PARTITION BY s.row_no ORDER BY roll_year DESC) = 1"""

MONTHLY_PRICE_TREND = f"""
    WITH sales AS (
        SELECT county, date_trunc('month', sale_date)::DATE AS sale_month, price FROM ({SALE_LEDGER})
        WHERE NOT is_group_sale),
    months AS (
        SELECT county, sale_month, count(*) AS n_sales, sum(price)::BIGINT AS total_price,
            median(price) AS median_price
        FROM sales GROUP BY ALL)
    SELECT m.*, m.median_price / earlier.median_price AS year_ratio,
        (SELECT median(price) FROM sales s
         WHERE s.county = m.county AND datediff('month', s.sale_month, m.sale_month) BETWEEN 0 AND 2)
            AS trailing_median
    FROM months m
    LEFT JOIN months earlier ON earlier.county = m.county AND earlier.sale_month + INTERVAL 1 YEAR = m.sale_month"""

QUICK_RESALES = f"""
    SELECT county, row_no, parcel_key, seller AS trader, lag(sale_date) OVER parcel AS bought_on,
        sale_date AS sold_on, sold_on - bought_on AS days_held, lag(price) OVER parcel AS bought_for,
        price AS sold_for, sold_for - bought_for AS gain
    FROM ({SALE_LEDGER}) WHERE NOT is_group_sale
    WINDOW parcel AS (PARTITION BY county, parcel_key ORDER BY sale_date, row_no)
    QUALIFY days_held <= 365 AND lag(buyer) OVER parcel = seller"""

FREQUENT_BUYERS = f"""
    SELECT buyer, count(*) AS n_deeds FROM ({_DEEDS}) WHERE buyer IS NOT NULL
    GROUP BY buyer QUALIFY n_deeds * 1000 >= sum(n_deeds) OVER ()"""

TITLE_CHAINS = f"""
    WITH RECURSIVE deeds AS MATERIALIZED (
        FROM ({first(SACRAMENTO_DEEDS, "parcel_key, event_date, event_pg, seller, buyer")})
        WHERE event_date IS NOT NULL),
    links AS MATERIALIZED (
        SELECT d.row_no, d.parcel_key, d.event_date, last(e.row_no ORDER BY e.event_date, e.row_no) AS previous_row_no
        FROM deeds d LEFT JOIN deeds e ON e.parcel_key = d.parcel_key AND e.buyer = d.seller
            AND (e.event_date, e.row_no) < (d.event_date, d.row_no)
        GROUP BY ALL),
    chains AS (
        SELECT row_no, row_no AS root_row_no, 0::BIGINT AS depth FROM links WHERE previous_row_no IS NULL
        UNION ALL
        SELECT l.row_no, root_row_no, depth + 1 FROM chains c JOIN links l ON l.previous_row_no = c.row_no)
    SELECT row_no, parcel_key AS apn_normalized, previous_row_no, root_row_no, depth,
        previous_row_no IS NULL AND row_number() OVER (PARTITION BY parcel_key ORDER BY event_date, row_no) > 1
            AS is_break
    FROM links JOIN chains USING (row_no)"""
