"""Expected results of the label point jobs, as DuckDB SQL over the raw tables."""

from lotline.plans.appraisal_sql import HOMES
from lotline.plans.cleaning_sql import DEDUPLICATED_SHAPES
from lotline.plans.owners_sql import REAL_PROPERTY

_VALID_POINTS = f"""
    SELECT apn AS apn_normalized, longitude, latitude FROM ({DEDUPLICATED_SHAPES})
    WHERE abs(longitude) <= 180 AND abs(latitude) <= 90 AND NOT (longitude = 0 AND latitude = 0)"""

VALUE_GRID = f"""
    SELECT cells_per_degree, floor(longitude * cells_per_degree)::BIGINT AS cell_x,
        floor(latitude * cells_per_degree)::BIGINT AS cell_y, count(*) AS n_parcels,
        coalesce(sum(total_assessed_value), 0)::BIGINT AS total_value,
        coalesce(sum(land_value), 0)::BIGINT AS land_value
    FROM (SELECT *, unnest([16, 128, 1024])::BIGINT AS cells_per_degree
          FROM ({REAL_PROPERTY}) JOIN ({_VALID_POINTS}) USING (apn_normalized))
    GROUP BY ALL"""

NEAREST_SALES = f"""
    WITH homes AS MATERIALIZED (
        SELECT apn_normalized, is_group_sale, last_sale_price, radians(longitude) AS lon, radians(latitude) AS lat
        FROM ({HOMES}) JOIN ({_VALID_POINTS}) USING (apn_normalized)),
    pairs AS (
        SELECT h.apn_normalized, s.apn_normalized AS sale_key, s.last_sale_price,
            floor(0.5 + 2 * 6371008.8 * asin(sqrt(least(1,
                sin((s.lat - h.lat) / 2) ** 2 + cos(h.lat) * cos(s.lat) * sin((s.lon - h.lon) / 2) ** 2
            ))))::BIGINT AS distance_m
        FROM homes h JOIN homes s ON s.lat BETWEEN h.lat - 0.0001 AND h.lat + 0.0001
        WHERE NOT s.is_group_sale AND s.apn_normalized != h.apn_normalized)
    SELECT *, row_number() OVER (PARTITION BY apn_normalized ORDER BY distance_m, sale_key) AS sale_rank
    FROM pairs WHERE distance_m <= 500 QUALIFY sale_rank <= 3"""
