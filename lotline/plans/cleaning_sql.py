"""Expected results of the cleaning jobs, as DuckDB SQL over the raw tables."""

from lotline.plans.cells_sql import (
    CUTOFF,
    address,
    code,
    date,
    decode_labels,
    exact,
    build_select_list,
    first,
    half_even,
    key,
    parse_timestamp,
    number,
    parcel_number,
    party,
    collapse_whitespace,
    parse_strict_number,
    sum_non_null,
    text,
    title,
    trim_whitespace,
    whole,
)
from lotline.rolls.assembled import (
    COOLING_LABELS,
    FIREPLACE_LABELS,
    TYPE_BY_CATEGORY,
    TYPE_BY_CODE,
)


def _build_code_lookup_sql(
    list_name: str, code_expr: str = text("code"), predicate: str = "true"
) -> str:
    entries_sql = f"""
        SELECT row_no, {code_expr} AS code, {build_select_list(text, "descr usecategory transfertotxroll resourceid")}
        FROM code_lists WHERE list_name = '{list_name}'"""
    return first(
        f"SELECT * FROM ({entries_sql}) WHERE {predicate}", "code", "row_no DESC"
    )


# All secured roll rows, including the normalized owner name and mailing address used as match keys.
SECURED_ROWS = f"""
    WITH typed AS (
        SELECT row_no, 'sacramento' AS county, roll_year, 'secured' AS roll_type,
            {build_select_list(text, "mapb pg pcl psub tax_rate_area situs_number situs_zip owner_code mail_state mail_zip")},
            {build_select_list(text, "zoning land_use_code recording_page deed_type action_code ngh>neighborhood")},
            {build_select_list(title, "situs_street situs_city owner>owner_name care_of mail_address mail_city")},
            {build_select_list(date, "recording_date>last_ownership_transfer_date value_dt>value_date")},
            {build_select_list(whole, "land>land_value im>improvement_value fixture>fixture_value")},
            {build_select_list(whole, "pp>personal_property_value ho_ex>homeowner_exemption ex>other_exemption")},
            {address("situs_number, situs_street", "situs_city", "'CA'", "situs_zip")} AS address,
            {address("mail_address", "mail_city", "mail_state", "mail_zip")} AS mailing_address,
            {party("owner")} AS owner_party
        FROM secured_roll)
    SELECT *, {parcel_number(mapb=3, pg=4, pcl=3, psub=4)} AS apn, {key("apn")} AS apn_normalized,
        TRY_CAST({sum_non_null("land_value, improvement_value, fixture_value, personal_property_value")} AS BIGINT)
            AS total_assessed_value,
        nullif(TRY_CAST(regexp_extract(land_use_code[3:5], '^[0-9]+$') AS BIGINT), 0) AS units,
        CASE WHEN land_use_code IS NULL THEN NULL
             WHEN regexp_matches(upper(land_use_code), '^I') THEN 'land'
             WHEN regexp_matches(upper(land_use_code), '^([HEMW]|AQ)') THEN 'special'
             WHEN regexp_matches(upper(land_use_code), '^A[1234T]') THEN 'cma'
             WHEN regexp_matches(upper(land_use_code), '^A[DEFGHJKLMNR]') THEN if(units <= 4, 'cma', 'income')
             WHEN regexp_matches(upper(land_use_code), '^[BCDFG]') THEN 'income'
             ELSE 'special' END AS valuation_approach
    FROM typed"""

YEARLY_PARCELS = first(SECURED_ROWS, "apn_normalized, roll_year")
PARCELS = f"SELECT * FROM ({YEARLY_PARCELS}) WHERE roll_year = 2026"

CLEAN_SECURED_ROLL = f"""
    WITH prefixes AS ({_build_code_lookup_sql("use_prefix")})
    SELECT r.* EXCLUDE (owner_party, mailing_address),
        CASE WHEN p3.code NOTNULL THEN p3.descr WHEN p2.code NOTNULL THEN p2.descr ELSE p1.descr END
            AS land_use_desc
    FROM ({SECURED_ROWS}) r
    LEFT JOIN prefixes p3 ON p3.code = upper(land_use_code)[:3]
    LEFT JOIN prefixes p2 ON p2.code = upper(land_use_code)[:2]
    LEFT JOIN prefixes p1 ON p1.code = upper(land_use_code)[:1]"""

NORMALIZE_ADDRESSES = f"SELECT row_no, address, mailing_address FROM ({SECURED_ROWS})"

CLASSIFY_LAND_USE = f"SELECT row_no, land_use_desc, units, valuation_approach FROM ({CLEAN_SECURED_ROLL})"

PARSE_COMPACT_DATES = f"""
    SELECT row_no,
        if(digits NOT LIKE '0000%', try_strptime(digits, '%Y%m%d')::DATE, NULL) AS recorded_on,
        recorded_on IS NOT NULL AND {date("recording_date")} IS NULL AS recovered
    FROM (SELECT *, regexp_extract({code("recording_date")}, '^[0-9]{{8}}$') AS digits FROM secured_roll)"""

_CHARACTERISTIC_ROWS = f"""
    SELECT row_no, {key("parcel_number")} AS apn_normalized,
        {build_select_list(text, "quality_class condition roof_cover slab_floor>slab irs_stamp_code>transfer_tax_code")},
        {build_select_list(text, "central_air_conditioning>heating_cooling")},
        {build_select_list(number, "number_of_bathrooms>bathrooms total_number_of_rooms>total_rooms acres>lot_acres")},
        {build_select_list(whole, "effective_year>year_built number_of_stories>stories number_of_bedrooms>bedrooms")},
        {build_select_list(whole, "dining_room>dining_rooms utility_room>utility_rooms supplemental_rooms")},
        {build_select_list(whole, "number_of_parking_stalls>garage pool_date>pool_year square_footage>lot_sqft")},
        {build_select_list(whole, "first_floor_area>first_floor_sqft second_floor_area>second_floor_sqft")},
        {build_select_list(whole, "finish_basement_area>basement_sqft garage_area>garage_sqft")},
        {build_select_list(whole, "converted_garage_area>converted_garage_sqft total_addition_area>total_addition_sqft")},
        {build_select_list(whole, "area_4_modification>living_area_sqft irs_stamp_amount>transfer_tax_amount")}
    FROM parcel_characteristics"""

CLEAN_CHARACTERISTICS = (
    f"SELECT * EXCLUDE row_no FROM ({first(_CHARACTERISTIC_ROWS, 'apn_normalized')})"
)

SACRAMENTO_DEEDS = f"""
    SELECT 'sacramento' AS county, row_no, {key("parcel_number")} AS parcel_key,
        try_strptime(lpad(nullif(regexp_extract({trim_whitespace("event_dt")}, '^[0-9]{{1,6}}$'), ''), 6, '0'), '%y%m%d')::DATE
            AS event_date,
        {whole("stamp_conv")} AS price, {parse_strict_number("multi_parcel")} AS further_parcels,
        coalesce(further_parcels > 0, false) AS is_group_sale,
        upper({text("tax_code")}) IN ('FULL', 'PART', 'UNKN') AND price > 9 AS is_sale,
        {text("event_dt")} || {text("event_pg")} AS document_id,
        {build_select_list(party, "grantor>seller grantee>buyer")}, {build_select_list(title, "grantor grantee")},
        {build_select_list(text, "event_pg zoning use_code nbr>neighborhood situs")}
    FROM transfer_list"""

PLACER_DEEDS = f"""
    SELECT 'placer' AS county, row_no, {build_select_list(text, "asmt>parcel_key docnum>document_id")},
        {parse_timestamp("eventdate")} AS event_time, event_time::DATE AS event_date,
        {parse_strict_number("salespricedtt")} AS exact_price, {half_even(exact("salespricedtt"))} AS price,
        coalesce({text("isgroupsale")} = '1', false) AS is_group_sale,
        {text("doccode")} = '01' AND exact_price > 0 AS is_sale,
        {build_select_list(party, "transferorname>seller transfereename>buyer")},
        {build_select_list(title, "transferorname>grantor transfereename>grantee")}
    FROM transfer_history"""

LAST_SALE = """
    event_date AS last_sale_date, price AS last_sale_price, grantor AS last_sale_grantor,
    grantee AS last_sale_grantee, is_group_sale, if(is_group_sale, document_id, NULL) AS sale_group_id"""

BEST_SACRAMENTO_SALES = first(
    f"""SELECT *, count(*) OVER (PARTITION BY parcel_key) AS n_qualifying
        FROM ({SACRAMENTO_DEEDS}) WHERE is_sale AND event_date < {CUTOFF}""",
    "parcel_key",
    "is_group_sale, event_date DESC, price DESC, row_no",
)

CLEAN_TRANSFERS = (
    f"SELECT parcel_key AS apn_normalized, {LAST_SALE} FROM ({BEST_SACRAMENTO_SALES})"
)

_BEST_PLACER_SALES = first(
    f"SELECT * FROM ({PLACER_DEEDS}) WHERE is_sale AND event_date < {CUTOFF}",
    "parcel_key",
    "is_group_sale, event_time DESC, exact_price DESC, row_no",
)

ASSESSMENT_BEST_SALE = (
    f"SELECT parcel_key AS asmt, {LAST_SALE} FROM ({_BEST_PLACER_SALES})"
)

_RATE_AREAS = first(
    "SELECT *, nullif(regexp_replace(tra, '[^0-9]', '', 'g'), '') AS tax_rate_area FROM tax_rates",
    "tax_rate_area",
)

EXTRACT_LEVIES = f"""
    WITH pieces AS (
        SELECT tax_rate_area, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
        FROM (SELECT *, string_split(components, ';') AS parts FROM ({_RATE_AREAS}))),
    split AS (SELECT *, regexp_extract(piece, '(?s)^(.*)=([^=]*)$', ['label', 'rate']) AS part FROM pieces)
    SELECT tax_rate_area, row_number() OVER (PARTITION BY tax_rate_area ORDER BY place) AS levy_no,
        {trim_whitespace(f"ltrim({trim_whitespace('part.label')}, '*')")} AS levy_name, {parse_strict_number("part.rate")} AS rate_pct
    FROM split WHERE rate_pct IS NOT NULL"""

CLEAN_TAX_RATES = f"""
    SELECT tax_rate_area, {number("total_rate_pct")} AS total_tax_rate_pct, tax_rate_components
    FROM ({_RATE_AREAS}) LEFT JOIN (
        SELECT tax_rate_area,
            to_json(list({{'name': levy_name, 'rate_pct': rate_pct}} ORDER BY levy_no))::VARCHAR
                AS tax_rate_components
        FROM ({EXTRACT_LEVIES}) GROUP BY ALL) USING (tax_rate_area)"""

ADD_MISSING_COLUMNS = f"""
    SELECT r.row_no, r.apn_normalized, r.zoning, r.neighborhood, d.use_code, d.situs
    FROM ({SECURED_ROWS}) r
    LEFT JOIN ({first(SACRAMENTO_DEEDS, "parcel_key")}) d ON d.parcel_key = r.apn_normalized
    WHERE roll_year = 2026"""

# All Placer assessments, with an on_roll flag.
ASSESSMENTS = f"""
    WITH typed AS (
        SELECT m.row_no, town.descr AS situs_city, zip, {key("feeparcel")} AS apn_normalized,
            {build_select_list(text, "asmt feeparcel>apn streetnum>street_num spaceapt>situs_unit tra>tax_rate_area")},
            {collapse_whitespace("concat_ws(' ', streetdirection, street, streettype)")} AS street_name,
            {title("assesseename")} AS owner_name, {party("assesseename")} AS owner_party,
            if({number("acres")} > 0, {number("acres")}, NULL) AS lot_acres,
            {date("currentdocdate")} AS last_ownership_transfer_date,
            upper({text("asmtstatus")}) = 'A' AND {parse_strict_number(text("asmt") + "[:3]")} < 800
                AND apn_normalized IS NOT NULL AS on_roll
        FROM asmt_master m LEFT JOIN ({_build_code_lookup_sql("community")}) town
            ON town.code = upper(regexp_replace(community, '[^A-Za-z]', '', 'g'))[:3])
    SELECT * EXCLUDE zip, TRY_CAST(round_even(lot_acres * 43560, 0) AS BIGINT) AS lot_sqft,
        {address("street_num, street_name, situs_unit", "situs_city", "'CA'", "zip")} AS address
    FROM typed"""

ASSESSMENT_BASE = (
    f"SELECT * EXCLUDE (on_roll, owner_party) FROM ({ASSESSMENTS}) WHERE on_roll"
)

CLASSIFY_ASSESSMENTS = f"""
    SELECT m.row_no, land_use_code, used.descr AS land_use_desc, taxed.descr AS taxability_status,
        {decode_labels("land_use_code", TYPE_BY_CODE, decode_labels("used.usecategory", TYPE_BY_CATEGORY))} AS property_type,
        CASE taxed.transfertotxroll WHEN '1' THEN true WHEN '0' THEN false END AS on_tax_roll,
        CASE WHEN land_use_code IS NULL THEN NULL
             WHEN land_use_code IN ('00', '07', '10', '20', '30', '50') THEN 'land'
             WHEN land_use_code IN ('06', '51', '60', '89') OR used.usecategory = '1' THEN 'special'
             WHEN land_use_code = '05' OR used.usecategory IN ('2', '3') THEN 'income'
             WHEN land_use_code IN ('01', '02', '03', '04', '08', '09', '16') THEN 'cma'
             ELSE 'special' END AS valuation_approach
    FROM (SELECT row_no, {build_select_list(text, "landuse1>land_use_code taxabilityfull")} FROM asmt_master) m
    LEFT JOIN ({_build_code_lookup_sql("land_use")}) used ON used.code = land_use_code
    LEFT JOIN ({_build_code_lookup_sql("taxability")}) taxed ON taxed.code = taxabilityfull"""

_VALUE_ROWS = f"""
    SELECT row_no, {text("asmt")} AS asmt, {build_select_list(exact, "land structure growing fixtures pp")},
        {build_select_list(whole, "netvalue>reported_net hox>homeowner_exemption otherexemption>other_exemption")}
    FROM certified_values"""

VALUES_WITH_NET = f"""
    SELECT asmt, {build_select_list(half_even, "land>land_value structure>improvement_value growing>growing_value")},
        {build_select_list(half_even, "fixtures>fixture_value pp>personal_property_value")},
        {half_even(sum_non_null("land, structure, growing, fixtures, pp"))} AS total_assessed_value,
        homeowner_exemption, other_exemption, reported_net
    FROM ({first(_VALUE_ROWS, "asmt")})"""

ASSESSMENT_VALUES = f"SELECT * EXCLUDE reported_net FROM ({VALUES_WITH_NET})"

_BUILDINGS = f"""
    SELECT row_no, coalesce({parse_strict_number("buildingsf")}, -1) AS ranking_size,
        {build_select_list(text, "asmt pool buildingtype>building_type")}, {build_select_list(number, "baths halfbaths")},
        {build_select_list(whole, "yearbuilt buildingsf>living_area_sqft garagesf>garage_sqft bedrooms units")}
    FROM prop_char"""

ASSESSMENT_MAIN_STRUCTURE = f"""
    SELECT asmt, row_no AS building_row_no, if(yearbuilt BETWEEN 1850 AND 2026, yearbuilt, NULL) AS year_built,
        living_area_sqft, garage_sqft, if(bedrooms >= 0, bedrooms, NULL) AS bedrooms,
        if(baths >= 0, baths + if(halfbaths >= 0, halfbaths / 2, 0), NULL) AS bathrooms,
        pool, building_type, units
    FROM ({first(_BUILDINGS, "asmt", "ranking_size DESC, row_no DESC")})"""


def _build_scoped_lookup_sql(resource_id: str) -> str:
    is_placeholder = "contains(descr, 'Structure') OR upper(descr) = upper(resourceid)"
    return _build_code_lookup_sql(
        "scoped",
        f"upper({text('code')})",
        f"resourceid = '{resource_id}' AND ({is_placeholder}) IS NOT TRUE",
    )


DECODE_AMENITIES = f"""
    SELECT b.row_no, heat.descr AS heating, outlook.descr AS "view",
        {decode_labels(f"upper({text('b.cooling')})", COOLING_LABELS)} AS cooling,
        {decode_labels(f"upper({text('b.fireplace')})", FIREPLACE_LABELS)} AS fireplace
    FROM prop_char b
    LEFT JOIN ({_build_scoped_lookup_sql("Heating")}) heat ON heat.code = upper({text("b.heating")})
    LEFT JOIN ({_build_scoped_lookup_sql("ViewCode")}) outlook ON outlook.code = upper({text("b.viewcode")})"""

DEDUPLICATED_SHAPES = first("FROM parcel_shapes", "apn")
