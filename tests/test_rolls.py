"""Row-level tests for each county's cleaning and validation rules. All names and amounts are synthetic."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from lotline.operators.gates import ValidationError, validate_datasets
from lotline.rolls import (
    assembled,
    characteristics,
    deeds,
    rates,
    rules,
    secured,
    unsecured,
)
from lotline.rolls.curation import curate_assembled
from lotline.rolls.legends import build_default_code_lists
from lotline.sources.layouts import LAYOUTS, HeaderError
from tests.support import collect_by_key, has, make_parcel, raw, rows

day = datetime.date.fromisoformat


@pytest.fixture(scope="module")
def lists(spark):
    return build_default_code_lists(spark)


def test_cleans_secured_row(spark, lists):
    situs = {
        "situs_number": "221",
        "situs_street": "JIBBOOM ST",
        "situs_city": "SACRAMENTO",
        "situs_zip": "95811",
    }
    cells = make_parcel(
        0,
        **situs,
        land="490338",
        im="612928",
        fixture="",
        tax_rate_area="03169",
        value_dt="2014-05-15",
    )
    roll_df = secured.clean(raw(spark, "secured_roll", cells, {}), lists["use_prefix"])
    assert roll_df.columns == secured.COLUMNS
    populated_row, blank_row = sorted(rows(roll_df), key=lambda row: row["row_no"])
    has(
        populated_row,
        apn="001-0011-001-0000",
        apn_normalized="00100110010000",
        tax_rate_area="03169",
    )
    has(
        populated_row,
        address="221 JIBBOOM ST, SACRAMENTO, CA 95811",
        situs_street="Jibboom St",
    )
    has(
        populated_row,
        total_assessed_value=1103266,
        fixture_value=None,
        value_date=day("2014-05-15"),
    )
    has(
        blank_row,
        county="sacramento",
        apn=None,
        address=None,
        total_assessed_value=None,
    )


def test_land_use_lookup_matches_longest_prefix(spark, lists):
    expected = {
        "A1F00A": ("Condominium", None, "cma"),
        "a1z00a": ("Single Family Residence", None, "cma"),
        "AD002A": ("Residential Conversion", 2, "cma"),
        "AD004A": ("Residential Conversion", 4, "cma"),
        "AD005A": ("Residential Conversion", 5, "income"),
        "AF047M": ("High-rise Apartment", 47, "income"),
        "AF000M": ("High-rise Apartment", None, "income"),
        "AE3": ("Low-rise Apartment", 3, "cma"),
        "AQ": ("Common Area (Condo/PUD)", None, "special"),
        "AZ": ("Residential (Other)", None, "special"),
        "BAB00A": ("Retail/Commercial", None, "income"),
        "I": ("Vacant Land", None, "land"),
        "ZZ": (None, None, "special"),
        None: (None, None, None),
    }
    roll_df = secured.clean(
        raw(spark, "secured_roll", *[{"land_use_code": c} for c in expected]),
        lists["use_prefix"],
    )
    assert (
        collect_by_key(
            roll_df, "land_use_code", "land_use_desc", "units", "valuation_approach"
        )
        == expected
    )


def test_cleans_unsecured_row(spark):
    situs = {
        "situs_st_numb": "221.0",
        "situs_pre_dir": "nan",
        "situs_street": "JIBBOOM",
        "situs_suffix": "ST",
    }
    locality = {"situs_city": "SACRAMENTO", "situs_state": "CA", "situs_zip": "95811.0"}
    unit = {"situs_unit_ind": "STE", "situs_unit_numb": "5.0"}
    mail = {
        "mail_st_numb": "0012",
        "mail_street": "OAK",
        "mail_suffix": "AVE",
        "mail_post_dir": "N",
    }
    cells = make_parcel(
        0,
        **situs,
        **locality,
        **unit,
        **mail,
        parsu="2",
        class_code="20.0",
        pprop_value="462",
        roll_year=2025,
    )
    roll_df = unsecured.clean(raw(spark, "unsecured_roll", cells))
    assert roll_df.columns == unsecured.COLUMNS
    [row] = rows(roll_df)
    has(
        row,
        apn="001-0011-001-0000-0002",
        apn_normalized="001001100100000002",
        class_code="20",
    )
    has(
        row,
        situs_number="221",
        situs_street="Jibboom St",
        situs_unit="STE 5.0",
        mail_address="12 Oak N Ave",
    )
    has(
        row,
        address="221 JIBBOOM ST, SACRAMENTO, CA 95811",
        total_assessed_value=462,
        assessment_year=2025,
    )


def test_conform_normalizes_headers_and_drops_extra_columns(spark):
    raw_df = raw(spark, "unsecured_roll", make_parcel(0))
    dirty_df = raw_df.toDF(
        *[f" {name.upper()} " for name in raw_df.columns]
    ).withColumn("Unnamed: 45", F.lit("x"))
    assert rows(
        LAYOUTS["unsecured_roll"].conform(dirty_df.withColumn(" ", F.lit("y")))
    ) == rows(raw_df)


def test_rejects_header_that_does_not_match_layout():
    expected = LAYOUTS["secured_roll"].columns
    for drifted_header in (["WRONG"], [*expected, "extra"], expected[::-1]):
        with pytest.raises(HeaderError, match="header drift"):
            LAYOUTS["secured_roll"].check(drifted_header)
    with pytest.raises(HeaderError, match="missing columns components, county"):
        LAYOUTS["tax_rates"].check(
            ["TRA", "total_rate_pct", "fiscal_year", "is_unitary"]
        )
    LAYOUTS["tax_rates"].check(["notes", *reversed(LAYOUTS["tax_rates"].columns)])


def test_characteristics_keep_first_row_per_parcel(spark):
    first_row = {
        "number_of_bedrooms": "3",
        "number_of_bathrooms": "2.5",
        "acres": "0.14",
        "area_4_modification": "1104",
    }
    raw_df = raw(
        spark,
        "parcel_characteristics",
        {"parcel_number": "001-0040-012-0000", "quality_class": "D50", **first_row},
        {"parcel_number": "00100400120000", "garage_area": "400"},
        {"parcel_number": " - "},
    )
    [row] = rows(characteristics.clean(raw_df))
    has(
        row,
        bedrooms=3,
        bathrooms=2.5,
        lot_acres=0.14,
        living_area_sqft=1104,
        quality_class="D50",
        garage_sqft=None,
    )
    with pytest.raises(ValidationError, match="no_keys"):
        validate_datasets(
            rules.build_characteristics_validator(
                characteristics.clean(raw_df.filter("row_no = 3"))
            )
        )


def make_transfer(parcel_number, event_date, price, **cells):
    defaults = {"event_pg": "0992", "multi_parcel": "0", "tax_code": "FULL"}
    return {
        **defaults,
        "parcel_number": parcel_number,
        "event_dt": event_date,
        "stamp_conv": price,
        **cells,
    }


def chosen(spark, *transfers, **options):
    transfers_df = deeds.parse_transfer_list(raw(spark, "transfer_list", *transfers))
    return deeds.select_best_sales(transfers_df, "apn_normalized", **options)


def test_only_priced_sales_before_cutoff_qualify(spark):
    transfers = [
        make_transfer("resold", "251101", "300000"),
        make_transfer("resold", "260201", "900000"),
        make_transfer("eve", "260114", "10", tax_code=" part"),
        make_transfer("cutoff", "260115", "500000"),
        make_transfer("gift", "251101", "500000", tax_code="NONE"),
        make_transfer("placeholder", "251101", "9", tax_code="UNKN"),
        make_transfer("old", "990101", "80000"),
        make_transfer(None, "251101", "500000"),
    ]
    prices = {"RESOLD": 300000, "EVE": 10, "OLD": 80000}
    assert (
        collect_by_key(chosen(spark, *transfers), "apn_normalized", "last_sale_price")
        == prices
    )
    later_cutoff_df = chosen(spark, *transfers, cutoff=day("2027-01-15"))
    assert collect_by_key(
        later_cutoff_df, "apn_normalized", "last_sale_price"
    ) == prices | {"RESOLD": 900000, "CUTOFF": 500000}


def test_best_sale_prefers_individual_then_latest_date_then_highest_price_then_first_row(
    spark,
):
    sales_df = chosen(
        spark,
        make_transfer("A", "251201", "9000000", multi_parcel="3"),
        make_transfer("A", "250601", "400000", multi_parcel=None, grantor="SMITH JOHN"),
        make_transfer("B", "251220", "700000", multi_parcel="3"),
        make_transfer("C", "251220", "100", grantor="cheap"),
        make_transfer("C", "251220", "200", grantor="first"),
        make_transfer("C", "251220", "200", grantor="second"),
        make_transfer("C", "251219", "900", grantor="older"),
    )
    assert collect_by_key(
        sales_df,
        "apn_normalized",
        "last_sale_price",
        "last_sale_grantor",
        "is_group_sale",
        "sale_group_id",
    ) == {
        "A": (400000, "Smith John", False, None),
        "B": (700000, None, True, "2512200992"),
        "C": (200, "First", False, None),
    }
    validate_datasets(rules.build_sales_validator(sales_df))
    corrupted_df = sales_df.withColumns(
        {"last_sale_date": F.lit(day("2026-01-15")), "sale_group_id": F.lit("X")}
    )
    with pytest.raises(ValidationError) as exc_info:
        validate_datasets(rules.build_sales_validator(corrupted_df.union(corrupted_df)))
    assert exc_info.value.broken == {
        "sales.duplicate_key": 3,
        "sales.late_sale": 6,
        "sales.orphan_group_id": 4,
    }


def test_levies_are_parsed_in_order(spark):
    components = "*COUNTY WIDE 1%=1.000000; note; ** ZONE=2 = 5e-4 ;BAD=1,5;=0"
    raw_df = raw(
        spark,
        "tax_rates",
        {"tra": "54-319", "total_rate_pct": "1.0005", "components": components},
        {"tra": "54319", "total_rate_pct": "9"},
        {"tra": "005-001", "components": "see notes"},
        {"tra": "Total"},
    )
    components_by_area = collect_by_key(
        rates.serialize_levies(rates.rate_areas(raw_df)),
        "tax_rate_area",
        "tax_rate_components",
    )
    levies = [("COUNTY WIDE 1%", 1.0), ("ZONE=2", 0.0005), ("", 0.0)]
    assert json.loads(components_by_area.pop("54319")) == [
        {"name": name, "rate_pct": rate} for name, rate in levies
    ]
    assert components_by_area == {"005001": None}


@pytest.mark.parametrize(("n_off", "passes"), [(1, True), (2, False)])
def test_rates_validator_tolerates_levy_mismatch_in_one_percent_of_areas(
    spark, n_off, passes
):
    totals = ["1.30011"] * n_off + ["1.3001"] * (100 - n_off)
    areas = [
        {"tra": str(n), "total_rate_pct": t, "components": "A=1.1;B=0.2"}
        for n, t in enumerate(totals)
    ]
    raw_df = raw(spark, "tax_rates", *areas, {"tra": "500", "total_rate_pct": "1"})
    report = collect_by_key(
        rules.build_rates_validator(rates.rate_areas(raw_df)).report(),
        "rule",
        "rows_checked",
        "violations",
        "passed",
    )
    assert report["levy_mismatch"] == (100, n_off, passes)


def make_assessment(asmt, **cells):
    defaults = {
        "asmtstatus": "A",
        "feeparcel": asmt,
        "community": "AUB",
        "landuse1": "01",
        "taxabilityfull": "NM",
    }
    return {**defaults, "asmt": asmt, **cells}


def make_deed(asmt, event_date, price, **cells):
    return {
        "asmt": asmt,
        "eventdate": event_date,
        "salespricedtt": price,
        "doccode": "01",
        "isgroupsale": "0",
        **cells,
    }


def assemble(spark, code_lists, **tables):
    tables = {
        "land_use": [
            {"landusecode": "01", "descr": "Superseded", "usecategory": "1"},
            {"landusecode": "01 ", "descr": "House", "usecategory": "4"},
            {"landusecode": "16", "descr": "House on a trade lot", "usecategory": "2"},
            {"landusecode": "40", "descr": "Field", "usecategory": "1"},
        ],
        "taxability": [
            {"taxabilitycode": "NM", "descr": "Normal", "transfertotxroll": "1"}
        ],
        **dict.fromkeys(
            ["certified_values", "transfer_history", "prop_char", "scoped"], []
        ),
        **tables,
    }
    return curate_assembled(
        code_lists
        | {name: raw(spark, name, *records) for name, records in tables.items()}
    )


def test_assembles_row_from_source_tables(spark, lists):
    situs = {
        "streetnum": "12",
        "streetdirection": " ",
        "street": "Old  Mill",
        "streettype": "TR",
        "spaceapt": "B",
    }
    curation = assemble(
        spark,
        lists,
        asmt_master=[
            make_assessment(
                "001",
                feeparcel="001-010",
                community="king;",
                acres="0.25",
                zip="96143",
                **situs,
            )
        ],
        certified_values=[
            {
                "asmt": "001",
                "land": "200000.4",
                "structure": "300000.4",
                "pp": "1,200",
                "hox": "7,000",
            },
            {"asmt": "001", "land": "1"},
        ],
        transfer_history=[
            make_deed("001", "2025-12-20 09:00:00", "999000"),
            make_deed("001", "2025-12-20 15:00:00", "450000"),
            make_deed("001", "2026-01-02", "8000000", isgroupsale="1"),
            make_deed("001", "2026-02-01", "700000"),
        ],
        prop_char=[
            {"asmt": "001", "buildingsf": "2000", "bedrooms": "9"},
            {
                "asmt": "001",
                "buildingsf": "2000",
                "bedrooms": "4",
                "baths": "2",
                "halfbaths": "1",
                "heating": "w",
            },
            {"asmt": "001", "buildingsf": "9,000", "bedrooms": "1"},
        ],
        scoped=[
            {"resourceid": "Heating", "code": "W", "descr": "Wall unit"},
            {"resourceid": "Heating", "code": "W", "descr": "Wall - Structure note"},
            {"resourceid": "Heating", "code": "W", "descr": "HEATING"},
            {"resourceid": "Roof", "code": "W", "descr": "Wood shake"},
        ],
    )
    assert curation.rows.columns == assembled.COLUMNS
    [row] = rows(curation.rows)
    has(
        row,
        apn_normalized="001010",
        street_name="Old Mill TR",
        address="12 OLD MILL TRL B, KINGS BEACH, CA 96143",
    )
    has(
        row,
        land_use_desc="House",
        property_type="single_family",
        valuation_approach="cma",
        on_tax_roll=True,
    )
    has(
        row,
        land_value=200000,
        personal_property_value=None,
        total_assessed_value=500001,
        homeowner_exemption=7000,
    )
    has(
        row,
        last_sale_date=day("2025-12-20"),
        last_sale_price=450000,
        is_group_sale=False,
        sale_group_id=None,
    )
    has(
        row,
        lot_sqft=10890,
        living_area_sqft=2000,
        bedrooms=4,
        bathrooms=2.5,
        heating="Wall unit",
    )


def test_assembled_roll_includes_only_active_real_property(spark, lists):
    curation = assemble(
        spark,
        lists,
        asmt_master=[
            make_assessment("799001", asmtstatus=" a", landuse1="16", acres="0"),
            make_assessment("001002", landuse1="40", taxabilityfull="nm"),
            make_assessment("800001"),
            make_assessment("001003", asmtstatus="I"),
            make_assessment("001004", feeparcel="--"),
            make_assessment("X01005"),
        ],
        transfer_history=[
            make_deed("001002", "3/1/2025", "5", isgroupsale="1", docnum="2025R1")
        ],
    )
    columns = (
        "property_type",
        "valuation_approach",
        "on_tax_roll",
        "lot_sqft",
        "is_group_sale",
        "sale_group_id",
    )
    assert collect_by_key(curation.rows, "apn", *columns) == {
        "799001": ("single_family", "income", True, None, None, None),
        "001002": ("agriculture", "special", None, None, True, "2025R1"),
    }
    validate_datasets(*curation.gates.values())


def test_assembled_validator_rejects_duplicate_apn(spark, lists):
    curation = assemble(
        spark,
        lists,
        asmt_master=[make_assessment("001"), make_assessment("002", feeparcel="001")],
    )
    with pytest.raises(ValidationError, match="duplicate_apn"):
        validate_datasets(*curation.gates.values())


def test_assembled_validator_reports_late_sale_and_orphan_group_id(spark, lists):
    # The roll is deliberately corrupted after assembly.
    roll_df = assemble(spark, lists, asmt_master=[make_assessment("001")]).rows
    corrupted_df = roll_df.withColumns(
        {"last_sale_date": F.lit(day("2026-01-15")), "sale_group_id": F.lit("R1")}
    )
    with pytest.raises(ValidationError) as exc_info:
        validate_datasets(rules.build_assembled_validator(corrupted_df))
    assert exc_info.value.broken == {"roll.late_sale": 1, "roll.orphan_group_id": 1}


def test_invalid_building_values_become_null(spark):
    raw_df = raw(
        spark,
        "prop_char",
        {
            "yearbuilt": "1849",
            "bedrooms": "-1",
            "baths": "-1",
            "halfbaths": "1",
            "fireplace": "0",
        },
        {
            "yearbuilt": "1850",
            "bedrooms": "0",
            "baths": "1",
            "halfbaths": "-1",
            "fireplace": "w",
        },
        {"yearbuilt": "2026", "baths": "2", "fireplace": "1"},
        {"yearbuilt": "2026", "roll_year": 2025, "halfbaths": "1", "fireplace": "Z"},
    )
    assert collect_by_key(
        assembled.buildings(raw_df),
        "row_no",
        "year_built",
        "bedrooms",
        "bathrooms",
        "fireplace",
    ) == {
        1: (None, None, None, "None"),
        2: (1850, 0, 1.0, "Wood Stove"),
        3: (2026, None, 2.0, "1 Fireplace"),
        4: (None, None, None, None),
    }
