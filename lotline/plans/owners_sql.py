"""Expected results of the ownership jobs, as DuckDB SQL over the raw tables."""

from lotline.plans.cells_sql import first
from lotline.plans.cleaning_sql import (
    ASSESSMENT_VALUES,
    ASSESSMENTS,
    PARCELS,
    YEARLY_PARCELS,
)

_HOLDING_COLUMNS = "apn_normalized, owner_party, land_value, total_assessed_value"

REAL_PROPERTY = f"""
    SELECT county, {_HOLDING_COLUMNS} FROM ({PARCELS})
    UNION ALL
    SELECT 'placer', {_HOLDING_COLUMNS}
    FROM ({first(f"FROM ({ASSESSMENTS}) WHERE on_roll", "apn_normalized")})
    LEFT JOIN ({ASSESSMENT_VALUES}) USING (asmt)"""

TOP_OWNERS = f"""
    WITH owners AS (
        SELECT owner_party, count(*) AS n_parcels, count(DISTINCT county) AS n_counties,
            coalesce(sum(total_assessed_value), 0)::BIGINT AS total_value,
            total_value / nullif(sum(total_value) OVER (), 0) AS value_share
        FROM ({REAL_PROPERTY}) GROUP BY owner_party)
    SELECT *, row_number() OVER (ORDER BY total_value DESC, owner_party) AS owner_rank
    FROM owners WHERE owner_party IS NOT NULL QUALIFY owner_rank <= 100"""

_MAILING_MATCHES_SITUS = (
    "string_split(address, ',')[1] = string_split(mailing_address, ',')[1]"
)

ABSENTEE_OWNERSHIP = f"""
    SELECT roll_year, neighborhood, count(*) FILTER (on_site IS NULL) AS n_unknown,
        count(*) FILTER (on_site) AS n_on_site,
        count(*) FILTER (NOT on_site AND coalesce(upper(mail_state), 'CA') = 'CA') AS n_in_state,
        count(*) FILTER (NOT on_site AND upper(mail_state) != 'CA') AS n_out_of_state,
        avg((NOT on_site)::INT) AS absentee_share
    FROM (SELECT *, {_MAILING_MATCHES_SITUS} AS on_site FROM ({YEARLY_PARCELS})) GROUP BY ALL"""

REPEATED_HOMEOWNER_EXEMPTIONS = f"""
    SELECT roll_year, apn_normalized, owner_party, count(*) OVER (PARTITION BY roll_year, owner_party) AS n_claims,
        homeowner_exemption, {_MAILING_MATCHES_SITUS} AS mail_on_site
    FROM ({YEARLY_PARCELS}) WHERE homeowner_exemption > 0 AND owner_party IS NOT NULL QUALIFY n_claims > 1"""
