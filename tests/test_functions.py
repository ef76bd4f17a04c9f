"""Tests for the column functions that parse and normalize raw values."""

import datetime
import re
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotline.functions.addresses import house_number, standardize_address, zip5
from lotline.functions.dates import compact_date, date, moment, short_date
from lotline.functions.keys import parcel_key, parcel_number, rate_area_key
from lotline.functions.numbers import (
    subtract_exemptions,
    number,
    strict_number,
    strict_whole,
    sum_non_null,
    total,
    whole,
)
from lotline.functions.text import WHITE_SPACE, code, party, piece, text, title
from tests.support import make_df

day = datetime.date.fromisoformat

PARSING_CASES = {
    text: {
        "03169": "03169",
        "  x\t": "x",
        "\xa0a  b\u2003": "a  b",
        "": None,
        " \n": None,
    },
    code: {
        "20.0": "20",
        " 95811.0 ": "95811",
        "03169": "03169",
        "1.00": "1.00",
        "1.0.0": "1.0",
        ".0": None,
    },
    title: {
        "JIBBOOM ST": "Jibboom St",
        " cross  roads inn ": "Cross  Roads Inn",
        "O'KRAN-ÉLDA 42ND": "O'Kran-Élda 42Nd",
        "A&B CO., #5": "A&B Co., #5",
        "\tX\tY": "X\tY",
        "": None,
    },
    party: {
        " Smith,  John  J. ": "SMITH JOHN J",
        "peña\xa0\tl.l.c.": "PEÑA LLC",
        ". ,": None,
    },
    piece: {" N ": "N", "NaT": None, "none": None, "<NA>": None, "NANCY": "NANCY"},
    whole: {
        "1,234": 1234,
        "462.0": 462,
        "0": 0,
        " -7\xa0": -7,
        "2.5": 2,
        "3.5": 4,
        "-0.5": 0,
        "1e3": 1000,
        "9007199254740993": 9007199254740993,
        "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(
            [
                "9223372036854775808",
                "1e999999999",
                "",
                "abc",
                "12D",
                "$5",
                "NAN",
                "1 2",
                "١٢",
            ]
        ),
    },
    strict_whole: {"1,200": None, "1200.5": 1200},
    number: {
        "1,234.5": 1234.5,
        ".5": 0.5,
        "+5.": 5.0,
        "2E-2": 0.02,
        "1e999": None,
        "Infinity": None,
        "1f": None,
    },
    strict_number: {"1,200": None, " 0.14 ": 0.14},
    date: {
        **dict.fromkeys(
            ["2014-05-15", " 2014-05-15 23:59:59", "20140515", "5/15/2014"],
            day("2014-05-15"),
        ),
        "2011-12-30": day("2011-12-30"),
        "0001-01-01": day("0001-01-01"),
        **dict.fromkeys(
            [
                "2014-02-30",
                "2014-5-15",
                "140515",
                "20140515.0",
                "2014-05-15 25:00:00",
                "00000101",
            ]
        ),
    },
    moment: {
        "2011-12-30 12:42:00": datetime.datetime(2011, 12, 30, 12, 42),
        "7/30/2025": datetime.datetime(2025, 7, 30),
    },
    compact_date: {
        **dict.fromkeys(["20190304", " 20190304.0 "], day("2019-03-04")),
        **dict.fromkeys(
            ["2019-03-04", "20190230", "00000304", "2019034", "20190304.00"]
        ),
    },
    short_date: {
        "251220": day("2025-12-20"),
        "690101": day("1969-01-01"),
        "681231": day("2068-12-31"),
        "50607 ": day("2005-06-07"),
        "229": day("2000-02-29"),
        **dict.fromkeys(["251320", "2512201", "PEND", "0", ""]),
    },
    parcel_key: {
        "001-0011-001-0000": "00100110010000",
        " a1 b-é": "A1B",
        "--": None,
        "": None,
    },
    rate_area_key: {"54-319": "54319", "005-001": "005001", "Total": None},
    zip5: {"95811.0": "95811", "95811-1234": "95811", "958": "958", "none": None},
    house_number: {
        "221.0": "221",
        "0221": "221",
        "221B": "221B",
        "2.5": "2.5",
        "1,200": "1,200",
        "NaN": None,
    },
}


def read(spark, parser, values):
    return [
        row[0]
        for row in make_df(spark, "cell string", *zip(values))
        .select(parser("cell"))
        .collect()
    ]


@pytest.mark.parametrize("reading", PARSING_CASES, ids=lambda parser: parser.__name__)
def test_parser_returns_expected_values(spark, reading):
    cases = {**PARSING_CASES[reading], None: None}
    assert dict(zip(cases, read(spark, reading, cases))) == cases


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("abÉñZ 19.,'-&#\t\xa0", max_size=12), min_size=40, max_size=60))
def test_title_case_matches_python(spark, values):
    assert read(spark, title, values) == [
        value.strip(WHITE_SPACE).title() or None for value in values
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0123559.,-+ ", max_size=8), min_size=40, max_size=60))
def test_integer_parsing_matches_decimal_rounding(spark, values):
    matches = [
        re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", value.strip().replace(",", ""))
        for value in values
    ]
    expected = [
        match and int(Decimal(match[0]).to_integral(ROUND_HALF_EVEN))
        for match in matches
    ]
    assert read(spark, whole, values) == expected


def test_format_parcel_number_pads_without_truncating(spark):
    segments_df = make_df(
        spark, "book string, page string", ("1", "11"), ("12345", "0011"), ("1", None)
    )
    formatted = segments_df.select(parcel_number({"book": 3, "page": 4})).collect()
    assert [row[0] for row in formatted] == ["001-0011", "12345-0011", None]


@pytest.mark.parametrize(
    ("parts", "expected"),
    [
        (
            ("432", None, "42nd Street", "Sacramento", "CA", "95819"),
            "432 42ND ST, SACRAMENTO, CA 95819",
        ),
        (
            ("7", "1/2", "North Court St.", "Peña/West", " ca", "95811.0"),
            "7 1/2 N CT ST, PEÑA WEST, CA 95811",
        ),
        (("221", None, None, None, None, None), "221"),
        (("221", "", "Oak Wy", "--", None, "958"), "221 OAK WAY, 958"),
        ((None, None, " . ", "Sacramento", "CA", "95811"), None),
    ],
)
def test_standardize_address(spark, parts, expected):
    df = make_df(
        spark,
        "number string, sub string, street string, city string, state string, zip string",
        parts,
    )
    address = standardize_address(
        "number", "sub", "street", city="city", state="state", zip_code="zip"
    )
    assert df.select(address).first()[0] == expected


def test_sums_skip_nulls_and_return_null_on_overflow(spark):
    amounts_df = make_df(
        spark, "a long, b long", (5, None), (None, None), (3, 7), (2**63 - 1, 1)
    )
    assert amounts_df.select(
        sum_non_null("a", "b"), subtract_exemptions("a", "b")
    ).collect() == [
        (5, 5),
        (None, None),
        (10, 0),
        (None, 2**63 - 2),
    ]
    assert amounts_df.agg(
        total("a"), total("b"), total(F.lit(None).cast("long"))
    ).first() == (None, 8, 0)
