"""Tests for the generic operators against plain Python, using small block and chunk sizes to cover every code path."""

import datetime
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lotline.operators.gates import (
    DatasetValidator,
    ValidationRule,
    ValidationError,
    validate_datasets,
    build_row_rules,
    build_uniqueness_rule,
)
from lotline.operators.graphs import (
    find_chain_roots,
    connected_components,
    find_nearest_sources,
)
from lotline.operators.joins import add_missing_columns
from lotline.operators.medians import exact_median
from lotline.operators.ranking import first_per_key
from lotline.operators.sequences import with_previous_value
from tests.support import collect_by_key, make_df, reference_components


def test_first_per_key_keeps_entire_first_row_and_drops_null_keys(spark):
    df = make_df(
        spark,
        "row_no long, k string, v string",
        (9, "a", "late"),
        (2, "a", None),
        (5, None, "x"),
    )
    assert collect_by_key(
        first_per_key(df.repartition(3), "k"), "k", "row_no", "v"
    ) == {"a": (2, None)}


def test_add_missing_columns_preserves_existing_data(spark):
    roll_df = make_df(
        spark, "zoning string, k string", (None, "a"), ("R1", "a"), ("R2", None)
    )
    lookup_df = make_df(
        spark,
        "k string, zoning string, use string",
        ("a", "C9", "shop"),
        (None, "C8", "none"),
    )
    enriched_df = add_missing_columns(roll_df, lookup_df, ["k"])
    assert enriched_df.columns == ["zoning", "k", "use"]
    assert collect_by_key(enriched_df, "zoning", "use") == {
        None: "shop",
        "R1": "shop",
        "R2": None,
    }


def test_validation_error_lists_all_failed_rules(spark):
    df = make_df(spark, "k string, v long", ("a", -1), ("a", -2), (None, None))
    rules = [
        *build_row_rules({"negative": "v < 0", "huge": "v > 9"}),
        build_uniqueness_rule("repeat", "k"),
    ]
    with pytest.raises(ValidationError, match=r"t\.negative \(2\); t\.repeat \(1\)"):
        validate_datasets(DatasetValidator("t", df, rules))


def test_validator_checks_expected_groups_with_no_rows(spark):
    validator = DatasetValidator(
        "t",
        make_df(spark, "g string", ("full",)),
        [ValidationRule("empty", "count(*) = 0", violations_when_empty=1)],
    )
    report_df = validator.report(
        ["g"], expected=make_df(spark, "g string", ("full",), ("bare",))
    )
    assert collect_by_key(report_df, "g", "rows_checked", "passed") == {
        "full": (1, True),
        "bare": (0, False),
    }


@pytest.mark.parametrize("accuracy", [3, 20, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(accuracy)
    values_by_key = {
        "hot": [rng.lognormvariate(0, 2) for _ in range(20_000)],
        "ties": [float(rng.randrange(3)) for _ in range(1_000)],
        "split": [0.0, 10.0] * 500,
        None: [-1.0, 4.0],
        **{
            f"of {count}": [rng.random() for _ in range(count)]
            for count in range(1, 60)
        },
    }
    pairs = [
        (key, value)
        for key, values in values_by_key.items()
        for value in (*values, None)
    ] + [("blank", None)]
    medians_df = exact_median(
        make_df(spark, "k string, v double", *pairs).repartition(7),
        ["k"],
        "v",
        accuracy,
    )
    assert collect_by_key(medians_df, "k", "n", "median") == {
        key: (len(v), statistics.median(v)) for key, v in values_by_key.items()
    }


def test_previous_value_is_carried_across_blocks(spark):
    rng = random.Random(1)
    events = [
        (
            rng.choice(["hot", "hot", "a", None]),
            datetime.date(2025, 1, rng.randint(1, 6)),
            row_no,
        )
        for row_no in rng.sample(range(-300, 300), 400)
    ]
    expected, latest_by_key = {}, {}
    for key, _, row_no in sorted(events, key=lambda event: event[1:]):
        expected[row_no] = latest_by_key.get(key)
        if row_no % 9 == 0:
            latest_by_key[key] = row_no
    value_expr = F.expr("if(row_no % 9 = 0, row_no, NULL)")
    result_df = with_previous_value(
        make_df(spark, "k string, d date, row_no long", *events),
        ["k"],
        "d",
        value_expr,
        block_bits=5,
    )
    assert collect_by_key(result_df, "row_no", "previous") == expected


@pytest.mark.parametrize("chunk_rows", [1, 40, 10_000])
def test_connected_components_on_path_star_and_random_graphs(spark, chunk_rows):
    rng = random.Random(2)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((n, n + 1) for n in range(300, 360)),
        *((999, n) for n in range(400, 600)),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1200, 1400)) for _ in range(200)
    ]
    edges_df = make_df(spark, "a long, b long", *edges, (5000, 5000), (5001, None))
    assert collect_by_key(
        connected_components(edges_df, chunk_rows), "node", "component"
    ) == reference_components(edges)


@pytest.mark.parametrize("chunk_rows", [1, 25, 10_000])
def test_find_chain_roots_returns_root_and_depth(spark, chunk_rows):
    rng = random.Random(3)
    parents = {0: None, **{n: n - 1 for n in range(1, 150)}}
    parents |= {n: rng.choice([None, rng.randrange(n)]) for n in range(150, 300)}
    expected = {}
    for node, parent in parents.items():
        expected[node] = (
            (node, 0)
            if parent is None
            else (expected[parent][0], expected[parent][1] + 1)
        )
    roots_df = find_chain_roots(
        make_df(spark, "n long, p long", *parents.items()), "n", "p", ["n"], chunk_rows
    )
    assert collect_by_key(roots_df, "n", "root", "depth") == expected


@pytest.mark.parametrize("chunk_rows", [45, 10_000])
def test_nearest_source_minimizes_hops_and_breaks_ties_by_smallest_id(
    spark, chunk_rows
):
    rng = random.Random(4)
    links = (
        [[n, n + 1] for n in range(60)]
        + [rng.sample(range(100, 130), 3) for _ in range(14)]
        + [[200, 201]]
    )
    sources = {0, 60, 100, 115}
    neighbors = defaultdict(set)
    for link in links:
        for node in link:
            neighbors[node] |= set(link)
    visited, hops = {source: (0, source) for source in sources}, 0
    while frontier := {
        n for n in neighbors if n not in visited and neighbors[n] & visited.keys()
    }:
        hops += 1
        visited |= {
            n: (hops, min(visited[m][1] for m in neighbors[n] & visited.keys()))
            for n in frontier
        }
    memberships = [
        (node, link_id, node in sources)
        for link_id, link in enumerate(links)
        for node in link
    ]
    result_df = find_nearest_sources(
        make_df(spark, "node long, link long, is_source boolean", *memberships),
        chunk_rows,
    )
    assert collect_by_key(result_df, "node", "hops", "source") == {
        n: label for n, label in visited.items() if n not in sources
    }
