"""Tests for the price index, non-market sale screening, quantiles and sampling."""

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from lotline.analytics.valuation import stratified_sample
from lotline.plans import appraisal, cleaning_sql, sales, sales_sql
from tests.support import (
    assert_same_rows,
    collect_by_key,
    reference_components,
    key,
    make_parcel,
    rows,
    write_tables,
)


def test_price_index_matches_least_squares_fit(spark, rough_dir, rough_sql):
    ledger = rough_sql(f"""
        SELECT *, date_trunc('quarter', sale_date)::DATE AS quarter FROM ({sales_sql.SALE_LEDGER})
        WHERE NOT is_group_sale ORDER BY county, parcel_key, sale_date, row_no""")
    pairs_by_county = defaultdict(list)
    for a, b in itertools.pairwise(ledger):
        if (a["county"], a["parcel_key"]) == (b["county"], b["parcel_key"]) and a[
            "quarter"
        ] != b["quarter"]:
            pairs_by_county[a["county"]].append(
                (a["quarter"], b["quarter"], math.log(b["price"] / a["price"]))
            )
    expected = []
    for county, pairs in pairs_by_county.items():
        pair_counts = Counter(q for pair in pairs for q in pair[:2])
        components = reference_components(pair[:2] for pair in pairs)
        quarters = sorted(pair_counts)
        design_matrix = [
            [(quarter == sold) - (quarter == bought) for quarter in quarters]
            for bought, sold, _ in pairs
        ]
        log_levels = np.linalg.lstsq(design_matrix, [pair[2] for pair in pairs])[0]
        for quarter, log_level in zip(quarters, log_levels):
            index = (
                100 * math.exp(log_level - log_levels[-1])
                if components[quarter] == components[quarters[-1]]
                else None
            )
            expected.append(
                dict(
                    county=county,
                    quarter_start=quarter,
                    n_pairs=pair_counts[quarter],
                    price_index=index,
                )
            )
    assert_same_rows(rows(sales.repeat_sales_index(spark, rough_dir)), expected)


def make_sale(parcel_id: int, sale_date: str, price: int, **overrides) -> dict:
    return {
        "parcel_number": key(parcel_id),
        "event_dt": sale_date,
        "stamp_conv": str(price),
        "tax_code": "FULL",
        **overrides,
    }


def test_price_index_is_null_for_quarters_disconnected_from_latest(spark, tmp_path):
    deeds = [
        make_sale(1, "990101", 50),
        make_sale(1, "990401", 60),
        make_sale(2, "250101", 100),
        make_sale(2, "250701", 125),
    ]
    index_df = sales.repeat_sales_index(
        spark, write_tables(tmp_path, transfer_list=deeds)
    ).orderBy("quarter_start")
    assert [row.price_index for row in index_df.collect()] == [
        None,
        None,
        pytest.approx(80),
        100,
    ]


def test_screening_classifies_nonmarket_sales(spark, tmp_path):
    # Synthetic deeds: ten arm's-length sales, then one of each suspicious type.
    deeds = [
        make_sale(
            n,
            "250601",
            380_000 + 5_000 * n,
            grantor=f"SELLER{n} A",
            grantee=f"BUYER{n} B",
        )
        for n in range(10)
    ]
    deeds += [
        make_sale(10, "250601", 300_000, grantor="TORVIK ANNA", grantee="Torvik, Jon"),
        make_sale(
            11, "250601", 330_000, grantor="FIRST VALLEY BANK", grantee="BANKS MARA"
        ),
        make_sale(12, "250601", 200_000, tax_code="PART"),
        make_sale(13, "250601", 40_000),
        make_sale(14, "250601", 9_000_000, multi_parcel="20"),
        make_sale(99, "250601", 400_000),
    ]
    data_dir = write_tables(
        tmp_path,
        secured_roll=[make_parcel(n, ngh="N1", land_use_code="A1A") for n in range(15)],
        parcel_characteristics=[
            {"parcel_number": key(n), "area_4_modification": "2000"} for n in range(15)
        ],
        transfer_list=deeds,
    )
    scored_sales = collect_by_key(sales.flag_nonmarket_sales(spark, data_dir), "row_no")
    assert len(scored_sales) == len(deeds) and all(
        0 <= row["nonmarket_score"] <= 1 for row in scored_sales.values()
    )
    flagged_sales = {
        row_no: row["likely_kind"]
        for row_no, row in scored_sales.items()
        if row["is_nonmarket"]
    }
    assert flagged_sales == {
        11: "family",
        12: "distress",
        13: "partial_interest",
        14: "unexplained_price",
    }


def test_screening_avoids_false_positives_on_names_and_old_prices(spark, tmp_path):
    parties = [
        ("NGUYEN LOAN T", "OAK ANN"),
        ("SACRAMENTO HOMES LLC", "SACRAMENTO COUNTY"),
        ("SHERIFF AL", "BANK BO"),
    ]
    parties += [("ELM AL", "OAK ANN")] * 27
    dates_and_prices = (
        [("250301", "400000")] * 23 + [("950301", "90000")] * 6 + [("750301", "20000")]
    )
    deeds = [
        {
            "parcel_number": key(n),
            "grantor": grantor,
            "grantee": grantee,
            "event_dt": sale_date,
            "stamp_conv": price,
            "tax_code": "FULL",
        }
        for n, ((grantor, grantee), (sale_date, price)) in enumerate(
            zip(parties, dates_and_prices)
        )
    ]
    data_dir = write_tables(
        tmp_path,
        secured_roll=[make_parcel(n, ngh="N1", land_use_code="A1A") for n in range(30)],
        parcel_characteristics=[
            {"parcel_number": key(n), "area_4_modification": "2000"} for n in range(30)
        ],
        transfer_list=deeds,
    )
    assert (
        sales.flag_nonmarket_sales(spark, data_dir)
        .filter("is_nonmarket OR reasons IS NOT NULL")
        .collect()
        == []
    )


def test_screening_precision_and_recall_against_appraiser_labels(spark, large_dir):
    [metrics] = rows(
        sales.measure_sale_screening(spark, large_dir).filter("threshold = 0.5")
    )
    assert (
        metrics["n_reviewed"] > 2000
        and metrics["precision"] >= 0.8
        and metrics["recall"] >= 0.7
    )


def test_audit_sample_is_proportional_to_stratum_size(spark, rough_dir, rough_sql):
    stratum_by_apn = collect_by_key(
        rough_sql(cleaning_sql.PARCELS),
        "apn_normalized",
        "situs_city",
        "valuation_approach",
    )
    stratum_sizes = Counter(stratum_by_apn.values())
    sample = collect_by_key(appraisal.audit_sample(spark, rough_dir), "apn_normalized")
    assert Counter(stratum_by_apn[apn] for apn in sample) == {
        stratum: math.ceil(size / 50) for stratum, size in stratum_sizes.items()
    }
    assert all(
        row["stratum_size"] == stratum_sizes[stratum_by_apn[apn]]
        for apn, row in sample.items()
    )
    assert sum(row["weight"] for row in sample.values()) == pytest.approx(
        len(stratum_by_apn)
    )


def test_stratified_sample_is_uniform_and_independent_of_partitioning(spark):
    parcels_df = spark.range(50_000).selectExpr(
        "format_string('%08d', id) AS apn_normalized", "string(NULL) AS city"
    )
    samples = [
        set(
            collect_by_key(
                stratified_sample(
                    parcels_df.repartition(n_partitions), ["city"], block_bits=bits
                ),
                "apn_normalized",
            )
        )
        for n_partitions, bits in ((1, 12), (7, 3))
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 1_000
    assert 450 < sum(int(apn) < 25_000 for apn in samples[0]) < 550
