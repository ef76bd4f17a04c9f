"""Tests for polygon and point operations against brute-force reference implementations."""

import itertools
import json
import math
import random
import struct
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from lotline.analytics import boundaries, proximity
from lotline.analytics.dissolve import dissolve
from lotline.analytics.tracing import trace_polygons
from lotline.functions.geometry import EARTH_RADIUS_M, FEET_PER_DEGREE
from lotline.plans import cleaning, cleaning_sql, maps, quality
from lotline.plans.datasets import Datasets
from lotline.rolls.shapes import deduplicate_shapes
from lotline.sources.wkb import decode
from tests.support import (
    assert_same_rows,
    make_box_ring,
    collect_by_key,
    make_df,
    reference_components,
    raw,
    rows,
    encode_wkb,
    write_tables,
)

SAMPLE_GEOMETRIES = {
    "Point": ([-121.123456789012345, 38.1], 1),
    "LineString": ([[0.0, 0.0], [1e-7, 2.0]], 2),
    "Polygon": ([make_box_ring(0, 0, 4, 4), make_box_ring(1, 1, 2, 2)], 10),
    "MultiPoint": ([[1.0, 2.0], [3.0, 4.0]], 2),
    "MultiLineString": ([[[0.0, 0.0], [1.0, 1.0]], []], 2),
    "MultiPolygon": ([[make_box_ring(0, 0, 1, 1)], [make_box_ring(2, 2, 3, 3)]], 10),
}


def test_every_geometry_type_round_trips_in_both_byte_orders(spark, tmp_path):
    expected = {
        geom_type: ({"type": geom_type, "coordinates": coords}, n)
        for geom_type, (coords, n) in SAMPLE_GEOMETRIES.items()
    }
    collection = {
        "type": "GeometryCollection",
        "geometries": [shape for shape, _ in expected.values()],
    }
    expected["GeometryCollection"] = (collection, 27)
    contents = {
        geom_type: coords for geom_type, (coords, _) in SAMPLE_GEOMETRIES.items()
    }
    contents["GeometryCollection"] = list(contents.items())
    shapes = [
        {
            "apn": geom_type + byte_order,
            "geometry": encode_wkb(geom_type, contents[geom_type], byte_order),
        }
        for geom_type in contents
        for byte_order in "<>"
    ]
    decoded = rows(
        cleaning.shapes_to_geojson(spark, write_tables(tmp_path, parcel_shapes=shapes))
    )
    assert len(decoded) == 14
    for row in decoded:
        assert row["geometry_type"] == row["apn"][:-1]
        assert (json.loads(row["geometry"]), row["n_points"]) == expected[
            row["geometry_type"]
        ]


def test_malformed_or_unsupported_wkb_is_reported(spark, tmp_path):
    square = encode_wkb("Polygon", [make_box_ring(0, 0, 1, 1)])
    # Deliberately invalid WKB: none of these is a single, complete 2D geometry.
    invalid_wkbs = [
        b"",
        square[:-1],
        square + b"\0",
        b"\2" + square[1:],
        struct.pack("<BI3d", 1, 1001, 1, 2, 3),
        struct.pack("<BII", 1, 2, 2**32 - 1),
        struct.pack("<BII", 1, 4, 1) + square,
        struct.pack("<BII", 1, 7, 1) * 5_000,
        encode_wkb("Point", (math.inf, 0)),
    ]
    shapes = [
        {"apn": str(index), "geometry": wkb} for index, wkb in enumerate(invalid_wkbs)
    ]
    data_dir = write_tables(
        tmp_path,
        parcel_shapes=[*shapes, {"apn": "none"}, {"apn": "none", "geometry": b"late"}],
    )
    assert set(
        collect_by_key(
            cleaning.shapes_to_geojson(spark, data_dir), "apn", "geometry", "n_points"
        ).values()
    ) == {(None, None)}
    blocks_roll_by_apn = collect_by_key(
        quality.undecodable_outlines(spark, data_dir), "apn", "blocks_roll"
    )
    assert blocks_roll_by_apn == {"none": False} | {
        shape["apn"]: True for shape in shapes
    }


def decode_polygons(wkb: bytes | None) -> list:
    shape = (decode(wkb) or [{}])[0]
    return {
        "Polygon": [shape.get("coordinates")],
        "MultiPolygon": shape.get("coordinates"),
    }.get(shape.get("type"), [])


def signed_area(ring) -> Fraction:
    vertices = [tuple(map(Fraction, vertex)) for vertex in ring]
    return (
        sum(
            a[0] * b[1] - b[0] * a[1]
            for a, b in zip(vertices, vertices[1:] + vertices[:1])
        )
        / 2
    )


def area(polygons) -> Fraction:
    return sum(
        abs(signed_area(ring)) * (-1 if index else 1)
        for rings in polygons
        for index, ring in enumerate(rings)
    )


def locate_point_in_ring(ring, x, y) -> str:
    """Classify a point as "in", "on" or "out" of a ring using exact arithmetic."""
    x, y, crossings = Fraction(x), Fraction(y), 0
    for (x1, y1), (x2, y2) in itertools.pairwise(
        tuple(map(Fraction, vertex)) for vertex in [*ring, ring[0]]
    ):
        if (
            (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1)
            and (x - x1) * (x - x2) <= 0
            and (y - y1) * (y - y2) <= 0
        ):
            return "on"
        crossings += (y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)
    return "in" if crossings % 2 else "out"


def count_shared_edges(shapes: list[dict]) -> Counter:
    apns_by_edge = defaultdict(set)
    for shape in shapes:
        for ring in itertools.chain(*decode_polygons(shape["geometry"])):
            for a, b in itertools.pairwise(ring):
                if a != b:
                    apns_by_edge[frozenset((a, b))].add(shape["apn"])
    return Counter(
        pair
        for apns in apns_by_edge.values()
        for pair in itertools.combinations(sorted(apns), 2)
    )


def reference_placements(shapes: list[dict]) -> dict:
    parts = [
        (s["apn"], rings, *zip(*rings[0]))
        for s in shapes
        for rings in decode_polygons(s["geometry"])
        if any(rings)
    ]
    parts_with_bounds = [
        (apn, rings, min(xs), max(xs), min(ys), max(ys)) for apn, rings, xs, ys in parts
    ]
    placements = {}
    for shape in shapes:
        x, y = shape["longitude"], shape["latitude"]
        if None in (x, y) or not (abs(x) <= 180 and abs(y) <= 90) or x == y == 0:
            placements[shape["apn"]] = ("unlocated", 0, None)
            continue
        containing_apns = {
            apn
            for apn, rings, west, east, south, north in parts_with_bounds
            if west <= x <= east and south <= y <= north
            if [locate_point_in_ring(ring, x, y) for ring in rings]
            == ["in"] + ["out"] * (len(rings) - 1)
        }
        placement = (
            "own"
            if shape["apn"] in containing_apns
            else "other" if containing_apns else "none"
        )
        placements[shape["apn"]] = (
            placement,
            len(containing_apns),
            min(containing_apns, default=None),
        )
    return placements


@pytest.fixture(scope="module")
def delivered_shapes(rough_sql):
    return rough_sql(cleaning_sql.DEDUPLICATED_SHAPES)


@pytest.fixture(scope="module")
def awkward_shapes():
    geometries = {
        "ring": encode_wkb(
            "Polygon", [make_box_ring(1, 1, 5, 5), make_box_ring(2, 2, 3, 3)]
        ),
        "plug": encode_wkb("Polygon", [make_box_ring(2, 2, 3, 3)[::-1]], ">"),
        "flat 1": encode_wkb("Polygon", [make_box_ring(5, 1, 6, 5)]),
        "flat 2": encode_wkb("Polygon", [make_box_ring(5, 1, 6, 5)]),
        "flat 3": encode_wkb(
            "MultiPolygon",
            [
                [make_box_ring(5, 1, 6, 5)],
                [make_box_ring(5, 1, 6, 5)],
                [make_box_ring(-9, -9, -8, -8)],
            ],
        ),
        "corner": encode_wkb("Polygon", [[(6, 5), (6, 5), (8, 5), (6, 7), (6, 5)]]),
        "west of zero": encode_wkb("Polygon", [make_box_ring(-1, 6, -0.0, 7)]),
        "east of zero": encode_wkb("Polygon", [make_box_ring(0.0, 6, 1, 7)]),
        "county": encode_wkb("Polygon", [make_box_ring(-1e9, 0.25, 1e9, 6.25)]),
        "speck": encode_wkb(
            "Polygon", [make_box_ring(4 - 1e-9, 4 - 1e-9, 4 + 1e-9, 4 + 1e-9)]
        ),
        "empty": encode_wkb("Polygon", []),
        "no vertices": encode_wkb("Polygon", [[]]),
        "fence": encode_wkb("LineString", make_box_ring(1, 1, 5, 5)),
        "bundle": encode_wkb(
            "GeometryCollection", [("Polygon", [make_box_ring(1, 1, 5, 5)])]
        ),
    }
    shapes = [
        {"apn": apn, "longitude": 5.5, "latitude": 2.5, "geometry": wkb}
        for apn, wkb in geometries.items()
    ]
    points = [
        *itertools.product([n / 2 for n in range(-2, 18)], repeat=2),
        (-8.5, -8.5),
        (181, 1),
        (math.nan, 1),
    ]
    return shapes + [
        {"apn": f"{x} {y}", "longitude": x, "latitude": y, "geometry": None}
        for x, y in points
    ]


@pytest.mark.parametrize("given", ["awkward_shapes", "delivered_shapes"])
def test_adjacency_and_point_in_polygon_match_reference(spark, request, given):
    shapes = request.getfixturevalue(given)
    shapes_df = deduplicate_shapes(raw(spark, "parcel_shapes", *shapes))
    pairs = boundaries.find_adjacent_pairs(shapes_df, flats_per_block=1).collect()
    assert sorted(pairs) == sorted(
        (*pair, n_edges) for pair, n_edges in count_shared_edges(shapes).items()
    )
    assert collect_by_key(
        proximity.find_containing_polygons(shapes_df),
        "apn",
        "placement",
        "n_holders",
        "first_holder",
    ) == reference_placements(shapes)


def test_parcel_measurements_match_reference(
    spark, rough_dir, rough_sql, delivered_shapes
):
    lot_sqft_by_apn = collect_by_key(
        rough_sql(cleaning_sql.CLEAN_CHARACTERISTICS), "apn_normalized", "lot_sqft"
    )
    expected = []
    for shape in delivered_shapes:
        if polygons := decode_polygons(shape["geometry"]):
            xs, ys = zip(
                *(vertex for rings in polygons for ring in rings for vertex in ring)
            )
            area_sqft = (
                area(polygons)
                * FEET_PER_DEGREE**2
                * math.cos(math.radians((min(ys) + max(ys)) / 2))
            )
            bounds = {
                "min_lon": min(xs),
                "min_lat": min(ys),
                "max_lon": max(xs),
                "max_lat": max(ys),
            }
            lot_sqft = lot_sqft_by_apn.get(shape["apn"])
            ratio = area_sqft / lot_sqft if lot_sqft and lot_sqft > 0 else None
            expected.append(
                {
                    "apn": shape["apn"],
                    **bounds,
                    "area_sqft": area_sqft,
                    "lot_sqft": lot_sqft,
                    "area_ratio": ratio,
                }
            )
    assert_same_rows(rows(maps.measure_parcels(spark, rough_dir)), expected)


def test_assemblages_group_adjacent_parcels_with_same_owner(
    spark, rough_dir, rough_sql, delivered_shapes
):
    parcels = collect_by_key(rough_sql(cleaning_sql.PARCELS), "apn_normalized")
    owner_by_apn = {apn: row["owner_party"] for apn, row in parcels.items()}

    def has_same_owner(a, b):
        return owner_by_apn.get(a) is not None and owner_by_apn[a] == owner_by_apn.get(
            b
        )

    group_by_apn = reference_components(
        pair for pair in count_shared_edges(delivered_shapes) if has_same_owner(*pair)
    )
    land_values = defaultdict(list)
    for apn, group in group_by_apn.items():
        land_values[group].append(parcels[apn]["land_value"] or 0)
    expected = [
        (
            apn,
            group,
            owner_by_apn[apn],
            len(land_values[group]),
            sum(land_values[group]),
        )
        for apn, group in group_by_apn.items()
    ]
    assert expected and sorted(
        maps.land_assemblages(spark, rough_dir).collect()
    ) == sorted(expected)


def test_rate_area_proposals_use_nearest_parcel_with_valid_area(
    spark, rough_dir, rough_sql, delivered_shapes
):
    area_by_apn = collect_by_key(
        rough_sql(cleaning_sql.PARCELS), "apn_normalized", "tax_rate_area"
    )
    rates_by_area = collect_by_key(
        rough_sql(cleaning_sql.CLEAN_TAX_RATES), "tax_rate_area"
    )
    neighbors = defaultdict(set)
    for a, b in count_shared_edges(
        [shape for shape in delivered_shapes if shape["apn"] in area_by_apn]
    ):
        neighbors[a].add(b)
        neighbors[b].add(a)

    def find_nearest_donor(start):
        visited, frontier = {start}, {start}
        for hops in itertools.count(1):
            frontier = {
                neighbor for apn in frontier for neighbor in neighbors[apn]
            } - visited
            visited |= frontier
            if not frontier:
                return None, None, None
            if donors := [apn for apn in frontier if area_by_apn[apn] in rates_by_area]:
                return hops, min(donors), area_by_apn[min(donors)]

    proposals = collect_by_key(
        maps.repair_rate_areas(spark, rough_dir),
        "apn_normalized",
        "hops",
        "donor_key",
        "proposed_area",
    )
    assert proposals == {
        apn: find_nearest_donor(apn)
        for apn, area_code in area_by_apn.items()
        if area_code not in rates_by_area
    }


@pytest.mark.parametrize("sheet_degrees", [4, 20])
def test_dissolved_areas_cover_exactly_their_parcels(spark, sheet_degrees):
    rng = random.Random(5)
    area_by_cell = {(x, y): rng.choice("AAB") for x in range(12) for y in range(12)}
    parcel_cells = [
        (f"{x} {y} {unit}", (x, y))
        for x, y in area_by_cell
        for unit in range(rng.choice([1, 1, 3]))
    ]
    shapes = [
        {
            "apn": apn,
            "geometry": encode_wkb(
                "Polygon", [make_box_ring(x, y, x + 1, y + 1)[:: rng.choice([1, -1])]]
            ),
        }
        for apn, (x, y) in parcel_cells
    ]
    parcels_df = make_df(
        spark,
        "apn_normalized string, area string",
        *[(apn, area_by_cell[cell]) for apn, cell in parcel_cells],
    )
    dissolved = rows(
        dissolve(
            parcels_df, raw(spark, "parcel_shapes", *shapes), ["area"], sheet_degrees
        )
    )
    assert len(dissolved) == 2 * math.ceil(12 / sheet_degrees) ** 2
    for name in "AB":
        tiles = [row for row in dissolved if row["area"] == name]
        polygons = [
            polygon
            for row in tiles
            for polygon in json.loads(row["geometry"])["coordinates"]
        ]
        cells = {cell for cell, area_name in area_by_cell.items() if area_name == name}
        edges = [
            ((x, y), neighbor)
            for x, y in cells
            for neighbor in ((x, y), (x + 1, y), (x, y + 1))
            if neighbor in cells
        ]
        edges = [
            (a, b)
            for a, b in edges
            if all(i // sheet_degrees == j // sheet_degrees for i, j in zip(a, b))
        ]
        assert (
            sum(row["n_polygons"] for row in tiles)
            == len(polygons)
            == len(set(reference_components(edges).values()))
        )
        assert area(polygons) == len(cells)
        for exterior, *holes in polygons:
            assert signed_area(exterior) > 0 and all(
                signed_area(hole) < 0 for hole in holes
            )
            assert all(
                len(set(map(tuple, ring))) == len(ring) - 1
                for ring in (exterior, *holes)
            )
        for x, y in area_by_cell:
            inside = (
                sum(
                    locate_point_in_ring(ring, x + 0.5, y + 0.5) == "in"
                    for rings in polygons
                    for ring in rings
                )
                % 2
            )
            assert inside == ((x, y) in cells)


@pytest.mark.parametrize("sheet_degrees", [0.375, 10])
def test_dissolve_unions_overlapping_and_nested_polygons(spark, sheet_degrees):
    cases = {
        "overlapping": ([[make_box_ring(0, 0, 1, 1)], [make_box_ring(0, 0, 2, 1)]], 2),
        "nested": (
            [[make_box_ring(0, 0, 2, 1)], [make_box_ring(0.2, 0.2, 0.8, 0.8)]],
            2,
        ),
        "crossing": (
            [[make_box_ring(-1, 0, 2, 1)], [make_box_ring(0, -1, 1, 2)[::-1]]],
            5,
        ),
        "island": (
            [
                [make_box_ring(0, 0, 5, 5), make_box_ring(1, 1, 4, 4)],
                [make_box_ring(2, 2, 3, 3)],
            ],
            17,
        ),
        "flat": ([[make_box_ring(0, 0, 0, 1)], [[]]], 0),
    }
    parcels = [
        (f"{name} {n}", name, rings)
        for name, (polygons, _) in cases.items()
        for n, rings in enumerate(polygons)
    ]
    shapes_df = raw(
        spark,
        "parcel_shapes",
        *[
            {"apn": apn, "geometry": encode_wkb("Polygon", rings)}
            for apn, _, rings in parcels
        ],
    )
    parcels_df = make_df(
        spark, "apn_normalized string, area string", *[parcel[:2] for parcel in parcels]
    )
    areas = Counter()
    for row in rows(dissolve(parcels_df, shapes_df, ["area"], sheet_degrees)):
        areas[row["area"]] += area(json.loads(row["geometry"])["coordinates"])
    assert dict(areas) == {
        name: expected_area
        for name, (_, expected_area) in cases.items()
        if expected_area
    }


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.lists(st.tuples(*[st.integers(0, 6)] * 2), min_size=3, max_size=3),
        min_size=1,
        max_size=7,
    )
)
@example([[(0, 0), (1, 0), (2, 6)]])
def test_trace_polygons_unions_arbitrary_triangles(triangles):
    triangles, windings = [
        ring if signed_area(ring) > 0 else ring[::-1] for ring in triangles
    ], Counter()
    for a, b in (
        edge
        for ring in triangles
        for edge in zip(ring, [*ring[1:], ring[0]])
        if edge[0] != edge[1]
    ):
        windings[min(a, b), max(a, b)] += 1 if a < b else -1
    polygons = trace_polygons(windings)
    assert all(has_valid_winding(*rings) for rings in polygons)
    xs = [n + Fraction("0.371") for n in range(6)]
    ys = [Fraction(n, 2) + Fraction("0.113") for n in range(12)]
    for x, y in itertools.product(xs, ys):
        # Containment is undefined for a point on an edge, so sample both sides of it instead.
        on_edge = any(locate_point_in_ring(ring, x, y) == "on" for ring in triangles)
        for sample_x in (x - 1e-6, x + 1e-6) if on_edge else (x,):
            assert count_containing_polygons(polygons, sample_x, y) == any(
                locate_point_in_ring([*ring, ring[0]], sample_x, y) == "in"
                for ring in triangles
            )


def has_valid_winding(exterior, *holes) -> bool:
    return signed_area(exterior) > 0 and all(signed_area(hole) < 0 for hole in holes)


def count_containing_polygons(polygons, x: float, y: float) -> int:
    """Count the polygons that contain a point. The point must not lie on an edge."""

    def is_inside(ring) -> bool:
        spanning_edges = [
            (a, b) for a, b in itertools.pairwise(ring) if (a[1] > y) != (b[1] > y)
        ]
        return (
            sum(
                x < a[0] + (y - a[1]) / (b[1] - a[1]) * (b[0] - a[0])
                for a, b in spanning_edges
            )
            % 2
            == 1
        )

    return sum(
        is_inside(exterior) and not any(map(is_inside, holes))
        for exterior, *holes in polygons
    )


def test_dissolved_rate_areas_contain_their_parcels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    polygons_by_area = defaultdict(list)
    for row in rows(maps.dissolve_rate_areas(spark, data_dir)):
        polygons = json.loads(row["geometry"])["coordinates"]
        assert all(has_valid_winding(*rings) for rings in polygons)
        assert (row["n_polygons"], row["n_holes"]) == (
            len(polygons),
            sum(len(rings) - 1 for rings in polygons),
        )
        polygons_by_area[row["county"], row["tax_rate_area"]] += polygons
    datasets = Datasets(spark, data_dir)
    rng = random.Random(7)
    geometry_by_apn = collect_by_key(datasets.shapes, "apn", "geometry")
    n_checked = 0
    for row in rows(
        datasets.real_property(datasets.placer_base, "tax_rate_area").dropna()
    ):
        for rings in decode_polygons(geometry_by_apn.get(row["apn_normalized"])):
            x, y = (rng.uniform(min(values), max(values)) for values in zip(*rings[0]))
            if count_containing_polygons([rings], x, y):
                assert (
                    count_containing_polygons(
                        polygons_by_area[row["county"], row["tax_rate_area"]], x, y
                    )
                    == 1
                ), row
                n_checked += 1
    assert n_checked > 3000


def test_nearest_sales_handle_dense_clusters_antimeridian_and_pole(spark):
    rng = random.Random(6)
    points = [(-121.5, 38.5)] * 150
    for stddev in (1e-5, 1e-3, 2e-2):
        points += [
            (rng.gauss(-121.5, stddev), rng.gauss(38.5, stddev)) for _ in range(150)
        ]
    points += [
        (rng.choice([1, -1]) * (180 - rng.random() / 200), rng.random() / 200)
        for _ in range(60)
    ]
    points += [(rng.uniform(-180, 180), 90 - rng.random() / 100) for _ in range(60)]
    homes = [
        (f"{rng.random():.9f}", *point, rng.choice([False, True, None]), 100)
        for point in points
    ]

    def haversine_distance_m(a, b):
        lon1, lat1, lon2, lat2 = map(math.radians, (*a[1:3], *b[1:3]))
        haversine = (
            math.sin((lat2 - lat1) / 2) ** 2
            + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        )
        return math.floor(2 * EARTH_RADIUS_M * math.asin(math.sqrt(haversine)) + 0.5)

    expected = []
    for home in homes:
        nearest_sales = sorted(
            (haversine_distance_m(home, sale), sale[0])
            for sale in homes
            if sale[3] is False and sale is not home
        )[:3]
        expected += [
            (home[0], rank, apn, distance_m, 100)
            for rank, (distance_m, apn) in enumerate(nearest_sales, 1)
            if distance_m <= 500
        ]
    schema = "apn_normalized string, longitude double, latitude double, is_group_sale boolean, last_sale_price long"
    unlocated_homes = [(apn, 0.0, 0.0, False, 100) for apn in "ab"]
    assert sorted(
        proximity.find_nearest_sales(
            make_df(spark, schema, *homes, *unlocated_homes)
        ).collect()
    ) == sorted(expected)
