"""Report tests on small datasets with hand-calculated results. All names and amounts are synthetic."""

import datetime
from collections import Counter
from decimal import Decimal

import pytest

from lotline.plans import (
    appraisal,
    cleaning,
    maps,
    owners,
    publishing,
    quality,
    sales,
    streams,
)
from tests.support import key, make_parcel, rows, write_tables

day = datetime.date.fromisoformat


@pytest.fixture
def expect(spark):
    """Return a helper that asserts a job's selected columns match the expected rows, ignoring row order."""

    def assert_job_output(
        job, data_dir: str, columns: str, expected: list[tuple], condition: str = "true"
    ) -> None:
        def round_floats(values) -> tuple:
            return tuple(
                round(value, 6) if isinstance(value, float) else value
                for value in values
            )

        actual = rows(job(spark, data_dir).filter(condition).select(columns.split()))
        assert Counter(round_floats(row.values()) for row in actual) == Counter(
            map(round_floats, expected)
        )

    return assert_job_output


def make_deed(parcel_id: int, event_date: str, price, **cells) -> dict:
    return {
        "parcel_number": key(parcel_id),
        "event_dt": event_date,
        "stamp_conv": str(price),
        "tax_code": "FULL",
        **cells,
    }


def make_assessment(asmt: str, **cells) -> dict:
    return {"asmtstatus": "A", "asmt": asmt, "feeparcel": asmt, **cells}


def make_size_records(
    sizes: dict[int, int], column: str = "area_4_modification"
) -> list[dict]:
    return [
        {"parcel_number": key(parcel_id), column: str(size)}
        for parcel_id, size in sizes.items()
    ]


@pytest.fixture(scope="module")
def county(tmp_path_factory) -> str:
    situs = {
        "situs_number": "1",
        "situs_street": "Elm Street",
        "situs_city": "ash",
        "situs_zip": "95001",
    }
    homeowner = {
        "owner": "Doe, Ann",
        "ho_ex": "50",
        "tax_rate_area": "01001",
        "ngh": "N",
    }
    offsite_mail = {"mail_address": "9 Far Rd"}
    return write_tables(
        tmp_path_factory.mktemp("county"),
        secured_roll=[
            make_parcel(1, land="100", mail_address="1 ELM ST.", **homeowner, **situs),
            make_parcel(1, land="999", **homeowner),
            make_parcel(
                2,
                land="30",
                im="10",
                mail_state="nv",
                **homeowner | {"owner": "doe  ann"},
                **situs,
                **offsite_mail,
            ),
            make_parcel(3, tax_rate_area="01001", ho_ex="50", owner="DOE ANN"),
            make_parcel(
                4,
                land="60",
                tax_rate_area="1001",
                ngh="N",
                mail_state="ca",
                situs_street="Oak Rd",
                **offsite_mail,
            ),
        ],
        unsecured_roll=[
            make_parcel(
                1,
                parsu="1",
                boat_value="7",
                tra="01001",
                situs_st_numb="1.0",
                situs_street="ELM st",
            )
            | {
                "situs_city": "ASH",
                "situs_state": "CA",
                "situs_zip": "95001",
                "dba_name": "ann's boats",
            },
            make_parcel(
                1,
                parsu="2",
                acft_value="3",
                situs_st_numb="1",
                situs_street="Elm St",
                situs_city="Ash",
            ),
            make_parcel(9, parsu="1", boat_value="0", situs_street="Oak Rd"),
        ],
        asmt_master=[
            make_assessment(
                "001",
                assesseename="DOE ANN",
                tra="01001",
                taxabilityfull="9",
                street="9TH",
            ),
            make_assessment("800"),
        ],
        certified_values=[{"asmt": "001", "land": "200"}, {"asmt": "777"}],
        code_lists=[{"list_name": "taxability", "code": "9", "transfertotxroll": "0"}],
        tax_rates=[
            {
                "tra": "01-001",
                "total_rate_pct": "1.01",
                "components": "*BASE=1; BOND=0.004; BOND=0.006",
            }
        ],
        parcel_shapes=[
            {"apn": key(1), "longitude": -0.01, "latitude": 0.01},
            {"apn": key(2), "longitude": 0.0, "latitude": 0.0},
            {"apn": "001", "longitude": -0.0625, "latitude": 0.0},
        ],
        parcel_characteristics=[
            *make_size_records({1: 5}),
            *make_size_records({1: 5}),
            *make_size_records({1: 6, 2: 5, 8: 5}),
        ],
        transfer_list=[
            {"parcel_number": parcel_number}
            for parcel_number in ("001-0011 001-0001", "1-0011-001-0001", None)
        ],
    )


def test_unifies_rolls_across_counties(expect, county):
    expected = [
        ("secured", key(1), "Elm Street", "Doe, Ann", 100, 50, 50),
        ("secured", key(2), "Elm Street", "Doe  Ann", 40, 50, 0),
        ("secured", key(3), None, "Doe Ann", None, 50, None),
        ("secured", key(4), "Oak Rd", None, 60, 0, 60),
        ("secured", "001", "9Th", "Doe Ann", 200, 0, 200),
    ]
    columns = "roll_type apn_normalized situs_street owner_name total_assessed_value exemptions net_value"
    expect(publishing.unify_rolls, county, columns, expected, "roll_type = 'secured'")


def test_key_lookup_ignores_punctuation_but_not_leading_zeros(expect, county):
    expected = [(1, 2, 100), (2, 0, None), (3, 0, None)]
    expect(
        publishing.lookup_parcels_by_key,
        county,
        "row_no n_matches total_assessed_value",
        expected,
    )


def test_value_share_denominator_includes_parcels_with_null_owner(expect, county):
    columns = "owner_party owner_rank n_parcels n_counties total_value value_share"
    expect(owners.top_owners, county, columns, [("DOE ANN", 1, 4, 2, 340, 0.85)])


def test_classifies_absentee_ownership(expect, county):
    columns = (
        "neighborhood n_unknown n_on_site n_in_state n_out_of_state absentee_share"
    )
    expect(
        owners.absentee_ownership,
        county,
        columns,
        [("N", 0, 1, 1, 1, 2 / 3), (None, 1, 0, 0, 0, None)],
    )


def test_exemption_claim_count_ignores_duplicate_parcel_rows(expect, county):
    expected = [(key(1), 3, True), (key(2), 3, False), (key(3), 3, None)]
    expect(
        owners.repeated_homeowner_exemptions,
        county,
        "apn_normalized n_claims mail_on_site",
        expected,
    )


def test_grid_cells_round_toward_negative_infinity(expect, county):
    expected = [
        (16, -1, 0, 300),
        (128, -2, 1, 100),
        (128, -8, 0, 200),
        (1024, -11, 10, 100),
        (1024, -64, 0, 200),
    ]
    expect(
        maps.value_grid, county, "cells_per_degree cell_x cell_y total_value", expected
    )


def test_coverage_counts_duplicate_rows_and_unused_keys(expect, county):
    sacramento = [
        ("shapes", 5, 3, 3, 1),
        ("characteristics", 5, 3, 3, 1),
        ("sales", 5, 0, 0, 0),
        ("rates", 5, 1, 4, 0),
    ]
    placer = [
        ("shapes", 1, 3, 1, 2),
        ("values", 1, 2, 1, 1),
        ("sales", 1, 0, 0, 0),
        ("buildings", 1, 0, 0, 0),
    ]
    columns = "enrichment roll_rows side_keys matched_rows unused_keys"
    expect(
        quality.enrichment_coverage,
        county,
        columns,
        [*sacramento, *placer, ("rates", 1, 1, 1, 0)],
    )


def test_key_audit_reports_duplicate_and_orphan_keys(expect, county):
    expected = [
        (key(1), 3, 2, 1, False),
        (key(8), 1, 1, 5, True),
        ("777", 1, 1, 2, True),
    ]
    expect(
        quality.side_table_key_audit,
        county,
        "side_key n_rows n_versions kept_row_no is_orphan",
        expected,
    )


@pytest.fixture(scope="module")
def market(tmp_path_factory) -> str:
    def make_parties(seller: str, buyer: str) -> dict:
        return {"grantor": seller, "grantee": buyer, "event_pg": "1"}

    group_sale = {"multi_parcel": "1", "event_pg": "5"}
    return write_tables(
        tmp_path_factory.mktemp("market"),
        secured_roll=[
            make_parcel(1, roll_year=2025, land="80", owner="b"),
            make_parcel(1, land="10"),
            make_parcel(2, land="30"),
        ],
        transfer_list=[
            make_deed(1, "240115", 100, **make_parties("A", "B")),
            make_deed(1, "240115", 100, **make_parties("A", "B")),
            make_deed(1, "250114", 150, **make_parties("B.", "C")),
            make_deed(1, "260115", 120, **make_parties("C", "D")),
            make_deed(3, "250120", 250),
            make_deed(3, "250301", 900),
            make_deed(3, "250302", 9),
            make_deed(1, "260601", 380, **group_sale),
            make_deed(2, "260601", 400, **group_sale),
            make_deed(2, "260602", 50, **group_sale),
            make_deed(4, "260602", 50, **group_sale),
        ],
        transfer_history=[
            {
                "asmt": "7",
                "eventdate": "1/2/2025",
                "doccode": "01",
                "salespricedtt": price,
                "transfereename": "c,",
            }
            for price in ("0.5", "2.5")
        ],
    )


def test_sale_ledger_deduplicates_priced_sales(expect, market):
    expected = [
        (1, 100, True),
        (3, 150, True),
        (4, 120, False),
        (5, 250, True),
        (6, 900, True),
        (2, 2, True),
    ]
    expect(
        sales.sale_ledger,
        market,
        "row_no price before_cutoff",
        expected,
        "NOT is_group_sale",
    )


def test_group_price_is_allocated_by_value_or_equally_if_any_value_is_missing(
    expect, market
):
    expected = [
        (key(1), "value", 100),
        (key(2), "value", 300),
        (key(2), "equal", 25),
        (key(4), "equal", 25),
    ]
    expect(
        sales.allocate_group_prices,
        market,
        "parcel_key basis allocated_price",
        expected,
    )


def test_sale_joins_to_latest_roll_as_of_sale_year(expect, market):
    expected = [
        (1, None, None, None),
        (3, 2025, 70, True),
        (4, 2026, 110, None),
        (8, 2026, None, None),
    ]
    columns = "row_no roll_year value_step seller_on_roll"
    expect(
        sales.assessed_value_at_sale,
        market,
        columns,
        expected,
        f"parcel_key = '{key(1)}'",
    )


def test_trailing_median_uses_three_calendar_month_window(expect, market):
    metrics_by_month = {"2024-01": (100, 100, None), "2025-01": (200, 200, 2)}
    metrics_by_month |= {"2025-03": (900, 250, None), "2026-01": (120, 120, 0.6)}
    expected = [
        (day(f"{month}-01"), *metrics) for month, metrics in metrics_by_month.items()
    ]
    columns = "sale_month median_price trailing_median year_ratio"
    expect(
        sales.monthly_price_trend, market, columns, expected, "county = 'sacramento'"
    )


def test_quick_resales_include_day_365_and_exclude_day_366(expect, market):
    expect(
        sales.quick_resales, market, "row_no trader days_held gain", [(3, "B", 365, 50)]
    )


def test_frequent_buyers_count_duplicate_and_unpriced_deeds(expect, market, tmp_path):
    expect(
        sales.frequent_buyers, market, "buyer n_deeds", [("B", 2), ("C", 3), ("D", 1)]
    )
    high_cardinality_dir = write_tables(
        tmp_path, transfer_list=[{"grantee": f"P{max(n, 2)}"} for n in range(3000)]
    )
    expect(sales.frequent_buyers, high_cardinality_dir, "buyer n_deeds", [("P2", 3)])


def test_title_chain_breaks_at_null_seller(expect, market):
    expected = [
        (1, None, 1, 0, False),
        (3, 1, 1, 1, False),
        (4, 3, 1, 2, False),
        (8, None, 8, 0, True),
    ]
    columns = "row_no previous_row_no root_row_no depth is_break"
    expect(
        sales.title_chains, market, columns, expected, f"apn_normalized = '{key(1)}'"
    )


def test_activity_windows_start_on_mondays(expect, tmp_path):
    sunday_deed = make_deed(1, "250105", 100)
    monday_deed = make_deed(2, "250106", 70, multi_parcel="1")
    window_starts = [
        "2024-12-09",
        "2024-12-16",
        "2024-12-23",
        "2024-12-30",
        "2025-01-06",
    ]
    metrics = [(1, 1, 100, 100), *[(2, 1, 100, 100)] * 3, (1, 0, 0, None)]
    expected = [(day(start), *values) for start, values in zip(window_starts, metrics)]
    columns = "window_start n_transfers n_sales total_price max_price"
    data_dir = write_tables(tmp_path, transfer_list=[sunday_deed, monday_deed])
    expect(streams.stream_neighborhood_activity, data_dir, columns, expected)


@pytest.fixture(scope="module")
def street(tmp_path_factory) -> str:
    """Write appraisal data: homes 1-4 are 1,000 sq ft each; homes 5-8 sold at 100, 200, 400 and 900 per sq ft."""
    land_values = {
        1: "220000",
        2: "220001",
        3: "300000",
        4: "300000",
        5: "75000",
        6: "100000",
        7: "1000000",
    }
    overrides = {3: {"ex": "290000"}, 4: {"tax_rate_area": None}}
    return write_tables(
        tmp_path_factory.mktemp("street"),
        secured_roll=[
            make_parcel(
                n,
                ngh="N",
                land_use_code="A1",
                land=land_values.get(n),
                tax_rate_area="1",
            )
            | overrides.get(n, {})
            for n in range(1, 9)
        ],
        parcel_characteristics=make_size_records(
            {1: 1000, 2: 1000, 3: 1000, 4: 1000, 5: 750, 6: 1000, 7: 1250, 8: 1251}
        ),
        transfer_list=[
            make_deed(5, "250101", 75_000),
            make_deed(6, "250101", 200_000),
            make_deed(7, "250102", 500_000),
            make_deed(8, "250101", 1_125_900),
            make_deed(1, "260115", 5_000_000),
            make_deed(2, "250101", 5_000_000, multi_parcel="1"),
        ],
        tax_rates=[{"tra": "1", "total_rate_pct": "2"}],
    )


def test_comparables_are_within_25_percent_of_living_area(expect, street):
    expected = [
        (3, f"{key(6)},{key(7)},{key(5)}", 200_000),
        (2, f"{key(7)},{key(5)}", 250_000),
        (0, None, None),
    ]
    parcel_filter = f"apn_normalized IN {key(1), key(6), key(5)}"
    expect(
        appraisal.comparable_sales_value,
        street,
        "n_comps comp_keys estimated_value",
        expected,
        parcel_filter,
    )


def test_appeal_requires_excess_above_10_percent_and_caps_saving_at_tax_due(
    expect, street
):
    expected = [
        (key(2), 20_001, Decimal("4400.02"), 400.02),
        (key(3), 100_000, 200, 200),
    ]
    expect(
        appraisal.appeal_candidates,
        street,
        "apn_normalized excess_value tax_due tax_saving",
        expected,
    )


def test_sales_ratio_study_metrics(expect, street):
    metrics = (3, 1, 3.5 / 3, 50, 3.5 / 3 / (1175 / 775))
    columns = "scope n_sales median_ratio mean_ratio dispersion price_differential"
    expect(
        appraisal.sales_ratio_study,
        street,
        columns,
        [("neighborhood", *metrics), ("county", *metrics)],
    )


def test_land_value_uses_narrowest_area_with_at_least_three_sales(expect, tmp_path):
    locations = [("N", "Ash")] * 3 + [("M", "Ash"), (None, None)]
    data_dir = write_tables(
        tmp_path,
        secured_roll=[
            make_parcel(n, ngh=ngh, situs_city=city, land_use_code="IA")
            for n, (ngh, city) in enumerate(locations)
        ],
        parcel_characteristics=make_size_records(
            dict.fromkeys(range(5), 100), "square_footage"
        ),
        transfer_list=[
            make_deed(n, "250101", price)
            for n, price in enumerate((100, 200, 400, 800, 1600))
        ],
    )
    expected = [("neighborhood", 3, 200)] * 3 + [("city", 4, 300), ("county", 5, 400)]
    expect(
        appraisal.vacant_land_value, data_dir, "basis n_sales estimated_value", expected
    )


def test_outlier_detection_requires_ten_homes_and_nonzero_dispersion(expect, tmp_path):
    values_by_neighborhood = {
        "A": [8, 9, 9, 10, 10, 10, 10, 11, 15, 16],
        "few": [9, 10, 11, 12] * 2 + [99],
        "flat": [10] * 9 + [99],
    }
    homes = [
        (ngh, str(value))
        for ngh, land_values in values_by_neighborhood.items()
        for value in land_values
    ]
    data_dir = write_tables(
        tmp_path,
        secured_roll=[
            make_parcel(n, ngh=ngh, land=value, land_use_code="A1")
            for n, (ngh, value) in enumerate(homes)
        ],
        parcel_characteristics=make_size_records(dict.fromkeys(range(len(homes)), 1)),
    )
    expect(
        appraisal.assessment_outliers,
        data_dir,
        "apn_normalized neighborhood_median score",
        [(key(9), 10, 4.047)],
    )


def test_parse_failures_count_only_nonblank_unparseable_values(expect, tmp_path):
    data_dir = write_tables(
        tmp_path,
        secured_roll=[
            {"land": value} for value in (None, " ", "1,5", "b", " b", "$5", "$5")
        ],
    )
    columns = "n_blank n_parsed n_lost top_lost"
    expect(
        quality.coercion_losses,
        data_dir,
        columns,
        [(2, 1, 4, "$5")],
        "column_name = 'land'",
    )


def test_net_value_reconciliation_has_one_dollar_tolerance(expect, tmp_path):
    reported_net = {"a": "91", "b": "92", "c": None}
    records = [
        {"asmt": asmt, "land": "100", "hox": "10", "netvalue": net}
        for asmt, net in reported_net.items()
    ]
    records += [{"asmt": "d", "land": "5", "hox": "10", "netvalue": "0"}, {"asmt": "e"}]
    expected = [("b", 92, 90, 2), ("c", None, 90, None)]
    columns = "asmt reported_net computed_net difference"
    expect(
        quality.reconcile_net_values,
        write_tables(tmp_path, certified_values=records),
        columns,
        expected,
    )


def test_assessment_values_are_rounded_only_once(expect, tmp_path):
    cases = {
        ("101.49999999999999", None): (101, 101),
        ("2.50000000000001", None): (3, 3),
        ("1.25", "1.25"): (1, 2),
        ("1.25", "1.250000000000000001"): (1, 3),
        ("-2.5", "6"): (-2, 4),
        ("9223372036854775806.4", "0.7"): (2**63 - 2, 2**63 - 1),
        ("9223372036854775807", "1"): (2**63 - 1, None),
    }
    records = [
        {"asmt": str(n), "land": land, "pp": personal_property}
        for n, (land, personal_property) in enumerate(cases)
    ]
    data_dir = write_tables(tmp_path, certified_values=records)
    expect(
        cleaning.assessment_values,
        data_dir,
        "land_value total_assessed_value",
        list(cases.values()),
    )


def test_drift_is_measured_against_previous_available_year(expect, tmp_path):
    zoning_by_year = {
        2020: ["Ré-1", "B2", "B2", None],
        2023: [" B2", "Ré-7"],
        2024: [" "],
    }
    records = [
        {"roll_year": year, "zoning": code}
        for year, codes in zoning_by_year.items()
        for code in codes
    ]
    expected = [
        (2020, 4, 1, 2, "A9", None, None),
        (2023, 2, 0, 2, "A-9", 0.5, 0.25),
        (2024, 1, 1, 0, None, 1, 1),
    ]
    columns = (
        "roll_year n_rows n_blank n_distinct top_pattern value_shift pattern_shift"
    )
    data_dir = write_tables(tmp_path / "some", secured_roll=records)
    expect(
        quality.profile_roll_drift,
        data_dir,
        columns,
        expected,
        "column_name = 'zoning'",
    )
    expect(quality.profile_roll_drift, write_tables(tmp_path / "none"), columns, [])


def test_logs_when_characteristics_have_no_parcel_keys(expect, tmp_path, caplog):
    data_dir = write_tables(tmp_path, parcel_characteristics=[{"parcel_number": "--"}])
    expect(cleaning.clean_characteristics, data_dir, "apn_normalized", [])
    assert "no row has a parcel key" in caplog.text
