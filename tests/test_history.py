"""Tests for assessment roll history and reconciliation against deeds. All names are fictional."""

import itertools

from lotline.plans import quality
from tests.support import collect_by_key, key, make_parcel, write_tables


def test_reports_mismatch_between_owner_and_latest_buyer(spark, tmp_path):
    owners = ["Peña, Buyer", "OLD SELLER", "PENA BUYR", None, "SOMEONE ELSE"]
    deeds = [
        {
            "parcel_number": key(number),
            "event_dt": event_date,
            "grantor": "OLD SELLER",
            "grantee": buyer,
        }
        for number in range(len(owners))
        for event_date, buyer in (
            ("250601", "PEÑA BUYER"),
            ("240601", "OLD SELLER"),
            ("260115", "TOO LATE"),
        )
    ]
    roll = [
        make_parcel(number, owner=owner)
        for number, owner in enumerate([*owners, "NEVER SOLD"])
    ]
    result_df = quality.unposted_deeds(
        spark, write_tables(tmp_path, secured_roll=roll, transfer_list=deeds)
    )
    expected_findings = ["seller_on_roll", "misspelt", "no_owner", "other_owner"]
    assert collect_by_key(result_df, "apn_normalized", "finding") == {
        key(number): finding for number, finding in enumerate(expected_findings, 1)
    }
