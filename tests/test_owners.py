"""Tests for owner portfolios, name matching and distinct owner counts. All names are fictional."""

import itertools
import random
from collections import Counter, defaultdict

from lotline.analytics.names import find_single_edit_pairs
from lotline.plans import cleaning_sql, owners
from lotline.session import temporarily
from tests.executions import executions
from tests.support import (
    collect_by_key,
    make_df,
    reference_components,
    key,
    make_parcel,
    write_tables,
)


def test_portfolios_group_parcels_by_shared_owner_or_mailing_address(
    spark, rough_dir, rough_sql
):
    parcels = collect_by_key(rough_sql(cleaning_sql.PARCELS), "apn_normalized")
    first_apn_by_key, edges = {}, []
    for apn, row in parcels.items():
        match_keys = [
            (column, row[column])
            for column in ("apn_normalized", "owner_party", "mailing_address")
        ]
        edges += [
            (apn, first_apn_by_key.setdefault(match_key, apn))
            for match_key in match_keys
            if match_key[1] is not None
        ]
    parcels_by_portfolio = defaultdict(list)
    for apn, portfolio in reference_components(edges).items():
        parcels_by_portfolio[portfolio].append(parcels[apn])
    expected = []
    for portfolio, members in parcels_by_portfolio.items():
        owner_names = {row["owner_party"] for row in members} - {None}
        total_value = sum(row["total_assessed_value"] or 0 for row in members)
        expected += [
            (
                row["apn_normalized"],
                portfolio,
                len(members),
                len(owner_names),
                total_value,
            )
            for row in members
        ]
    assert sorted(owners.owner_portfolios(spark, rough_dir).collect()) == sorted(
        expected
    )


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer))
    )


def test_finds_all_pairs_at_edit_distance_one(spark):
    rng = random.Random(8)
    long_name = "HOLDINGS " * 300
    name_counts = Counter(
        "".join(rng.choices("AÉ 𝒳", k=rng.randint(1, 6))) for _ in range(700)
    )
    name_counts.update(
        [
            long_name,
            long_name + "S",
            "X" + long_name[1:],
            long_name[:1350] + long_name[1351:],
        ]
    )
    expected = [
        (a, b, name_counts[a], name_counts[b])
        for a, b in itertools.combinations(sorted(name_counts), 2)
        if is_one_edit_apart(a, b)
    ]
    pairs_df = find_single_edit_pairs(
        make_df(spark, "name string, rows long", *name_counts.items(), (None, 3))
    )
    assert sorted(pairs_df.collect()) == expected


def test_similar_owner_names_match_reference(spark, rough_dir, rough_sql):
    expected = rough_sql(
        f"""
        WITH names AS MATERIALIZED (
            SELECT owner_party AS name, count(*) AS n
            FROM (SELECT owner_party FROM ({cleaning_sql.SECURED_ROWS})
                  UNION ALL SELECT owner_party FROM ({cleaning_sql.ASSESSMENTS}))
            GROUP BY ALL)
        SELECT a.name AS a, b.name AS b, a.n AS rows_a, b.n AS rows_b
        FROM names a JOIN names b ON a.name < b.name AND abs(length(a.name) - length(b.name)) <= 1
        WHERE a.name[:2] = b.name[:2] OR a.name[-2:] = b.name[-2:] OR length(a.name) < 6"""
    )
    expected = [
        tuple(pair.values())
        for pair in expected
        if is_one_edit_apart(pair["a"], pair["b"])
    ]
    assert expected and sorted(
        owners.similar_owner_names(spark, rough_dir).collect()
    ) == sorted(expected)


def test_identity_resolution_requires_more_than_name_similarity(spark, tmp_path):
    parcel_owners = [
        (1, "PEÑA ORCHARDS, L.L.C."),
        (2, "Peña Orchards LLC"),
        (3, "VELDSHAW MARA K"),
        (3, "VELDSHAW MARA K"),
        (4, "VELDSHAW MIRA K"),
        (5, "TORVIK JON SR"),
        (6, "FUND 11 LP"),
        (6, "FUND 12 LP"),
    ]
    data_dir = write_tables(
        tmp_path,
        secured_roll=[
            make_parcel(parcel_id, owner=owner) for parcel_id, owner in parcel_owners
        ],
        unsecured_roll=[make_parcel(9, parsu="1", dba_name="the pena orchards llc")],
        asmt_master=[{"assesseename": "VELDSHAW MARA K ET AL"}],
        transfer_list=[
            {
                "parcel_number": key(3),
                "grantor": "VELDSHW MARA K",
                "grantee": "VELDSHAW MARA L",
            },
            {
                "parcel_number": key(5),
                "grantor": "TORVIK JON SR",
                "grantee": "TORVIK JON JR",
            },
        ],
    )
    resolved = collect_by_key(owners.resolve_owner_identities(spark, data_dir), "name")
    assert {
        name: row["identity"]
        for name, row in resolved.items()
        if name != row["identity"]
    } == {
        "THE PENA ORCHARDS LLC": "PEÑA ORCHARDS LLC",
        "VELDSHW MARA K": "VELDSHAW MARA K",
        "VELDSHAW MARA K ET AL": "VELDSHAW MARA K",
    }
    assert len(resolved) == 11
    assert resolved["PEÑA ORCHARDS LLC"]["identity_kind"] == "firm"
    assert [
        resolved["TORVIK JON SR"][column] for column in ("n_mentions", "seen_in")
    ] == [2, "secured_roll,transfer_list"]


def test_approx_distinct_owner_counts_are_within_tolerance(spark, rough_dir, rough_sql):
    exact_counts = rough_sql(
        f"""
        SELECT tax_rate_area, roll_year, count(DISTINCT owner_party) AS n FROM ({cleaning_sql.SECURED_ROWS})
        WHERE tax_rate_area NOTNULL AND owner_party NOTNULL GROUP BY CUBE (tax_rate_area, roll_year)"""
    )
    estimates = {
        row[:2]: row.n_owners
        for row in owners.approx_distinct_owners(spark, rough_dir).collect()
    }
    assert len(estimates) == len(exact_counts)
    for row in exact_counts:
        assert (
            abs(estimates[row["tax_rate_area"], row["roll_year"]] - row["n"])
            <= 0.03 * row["n"]
        )


def test_identity_resolution_precision_and_recall_against_clerk_labels(
    spark, large_dir
):
    outcomes = Counter(
        owners.measure_identity_resolution(spark, large_dir)
        .select("finding", "outcome")
        .collect()
    )
    true_positives = outcomes["SAME", "agreed"]
    assert true_positives / (true_positives + outcomes["DIFFERENT", "merged"]) >= 0.98
    assert true_positives / (true_positives + outcomes["SAME", "missed"]) >= 0.9


def broadcasts_on_size_estimate(spark, job, data_dir: str) -> bool:
    """Return whether a job broadcasts any table before its actual size is known at runtime."""
    with temporarily(
        spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    ), executions(spark) as captured_executions:
        assert job(spark, data_dir).collect()
    return any(
        "BroadcastExchange" in execution.plan for execution in captured_executions
    )


def test_similar_names_are_not_broadcast(spark, tiny_dir):
    assert not broadcasts_on_size_estimate(spark, owners.similar_owner_names, tiny_dir)


def test_name_mentions_are_not_broadcast(spark, tiny_dir):
    assert not broadcasts_on_size_estimate(
        spark, owners.resolve_owner_identities, tiny_dir
    )


def test_labeled_name_pairs_are_not_broadcast(spark, tiny_dir):
    assert not broadcasts_on_size_estimate(
        spark, owners.measure_identity_resolution, tiny_dir
    )
