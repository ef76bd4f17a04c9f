"""Dissolve parcel outlines by group, tiled by map sheet.

With exterior rings and holes oriented in opposite directions, the winding number tells whether a point is inside a
group, even where outlines overlap or are nested. It is preserved by the two steps that Spark runs on all rows:
clipping every ring to a fixed grid of sheets, and summing the windings of identical edges, which cancels edges shared
by neighbors. A task then only has to trace polygons from one group's boundary on one sheet.
"""

import json
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lotline.analytics.boundaries import EDGE_COLUMNS, add_bounds_and_area
from lotline.analytics.tracing import Point, trace_polygons, twice_area
from lotline.sources import wkb

# Coordinates are stored as integer nanodegrees (about 0.1 mm), so that geometric predicates are exact.
UNITS_PER_DEGREE = 10**9

# The 7.5-minute grid of topographic maps.
SHEET_DEGREES = 0.125


def dissolve(
    parcels: DataFrame,
    shapes: DataFrame,
    group_cols: Sequence[str],
    sheet_degrees: float = SHEET_DEGREES,
) -> DataFrame:
    """Union parcel outlines into one GeoJSON MultiPolygon per group and map sheet.

    A sheet's south-west corner is ``sheet_x, sheet_y`` times ``sheet_degrees``. Parcels with a null in ``group_cols``
    and shapes with zero area or out-of-range coordinates are excluded.
    """
    sheet_size = round(sheet_degrees * UNITS_PER_DEGREE)
    sheet_keys = [*group_cols, "sheet_x", "sheet_y"]
    winding_cols = ["sheet_x", "sheet_y", *EDGE_COLUMNS, "winding"]

    def clip_and_sum_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windings, first_row_by_group = Counter(), {}
            groups = zip(*(batch[name].to_pylist() for name in group_cols))
            for row, (group, wkb_bytes) in enumerate(
                zip(groups, batch["geometry"].to_pylist())
            ):
                for edge, winding in _edges_by_sheet(
                    wkb.polygons(wkb_bytes) or [], sheet_size
                ):
                    windings[first_row_by_group.setdefault(group, row), edge] += winding
            if nonzero_edges := [
                (row, *edge, winding)
                for (row, edge), winding in windings.items()
                if winding
            ]:
                rows, *columns = map(pa.array, zip(*nonzero_edges))
                yield pa.record_batch(
                    [*batch.select(group_cols).take(rows).columns, *columns],
                    names=[*group_cols, *winding_cols],
                )

    @F.arrow_udf(f"polygons {wkb.POLYGONS_TYPE.simpleString()}, geometry string")
    def trace_boundaries(boundaries: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"polygons": to_arrow_type(wkb.POLYGONS_TYPE), "geometry": pa.string()}
        )
        return pa.array(
            [_build_multipolygon(boundary.as_py()) for boundary in boundaries],
            result_type,
        )

    parcel_groups = parcels.dropna(subset=list(group_cols)).selectExpr(
        *group_cols, "apn_normalized AS apn"
    )
    outlines = (
        parcel_groups.join(shapes.select("apn", "geometry"), "apn")
        .drop("apn")
        .distinct()
    )
    edges = outlines.mapInArrow(
        clip_and_sum_edges,
        outlines.selectExpr(
            *group_cols, *[f"0L AS {name}" for name in winding_cols]
        ).schema,
    )
    boundary_edges = (
        edges.groupBy(*sheet_keys, *EDGE_COLUMNS)
        .agg(F.sum("winding").alias("winding"))
        .where("winding != 0")
    )
    traced = boundary_edges.groupBy(sheet_keys).agg(
        trace_boundaries(F.collect_list(F.array(*EDGE_COLUMNS, "winding"))).alias(
            "traced"
        )
    )
    return add_bounds_and_area(
        traced.select(*sheet_keys, F.inline(F.array("traced")))
    ).selectExpr(
        *sheet_keys,
        "bigint(size(polygons)) AS n_polygons",
        "bigint(size(flatten(polygons)) - size(polygons)) AS n_holes",
        "area_sqft",
        "geometry",
    )


def _edges_by_sheet(polygons: list, sheet_size: int) -> Iterator[tuple[tuple, int]]:
    """Yield each clipped edge with its sheet and winding.

    Edges start at their smaller endpoint. The winding is 1 if the polygon's interior is on the left, otherwise -1.
    """
    if any(
        abs(x) > 180 or abs(y) > 90
        for rings in polygons
        for ring in rings
        for x, y in ring
    ):
        return
    for rings in polygons:
        for ring_no, raw_ring in enumerate(rings):
            ring = [
                (round(x * UNITS_PER_DEGREE), round(y * UNITS_PER_DEGREE))
                for x, y in raw_ring
            ]
            orientation = 1 if (twice_area(ring) > 0) == (ring_no == 0) else -1
            for sheet_x, strip in _clip_ring_to_grid(ring, 0, sheet_size):
                for sheet_y, clipped in _clip_ring_to_grid(strip, 1, sheet_size):
                    for a, b in zip(clipped, [*clipped[1:], clipped[0]]):
                        if a != b:
                            yield (sheet_x, sheet_y, *min(a, b), *max(a, b)), (
                                orientation if a < b else -orientation
                            )


def _clip_ring_to_grid(
    ring: list[Point], axis: int, sheet_size: int
) -> Iterator[tuple[int, list[Point]]]:
    """Split a ring into grid strips along ``axis``, yielding each index and its part, closed along the grid lines."""
    if not ring:
        return
    first, last = (
        bound_fn(point[axis] for point in ring) // sheet_size for bound_fn in (min, max)
    )
    for index in range(first, last):
        grid_line, vertices = (index + 1) * sheet_size, []
        for a, b in zip(ring, [*ring[1:], ring[0]]):
            vertices.append(a)
            if (a[axis] - grid_line) * (b[axis] - grid_line) < 0:
                vertices.append(
                    tuple(
                        a[i]
                        + (b[i] - a[i]) * (grid_line - a[axis]) // (b[axis] - a[axis])
                        for i in (0, 1)
                    )
                )
        yield index, [point for point in vertices if point[axis] <= grid_line]
        ring = [point for point in vertices if point[axis] >= grid_line]
    yield last, ring


def _build_multipolygon(boundary: list[list[int]]) -> dict:
    polygons = trace_polygons(
        {((x1, y1), (x2, y2)): winding for x1, y1, x2, y2, winding in boundary}
    )
    coordinates = [
        [
            [
                (float(x / UNITS_PER_DEGREE), float(y / UNITS_PER_DEGREE))
                for x, y in ring
            ]
            for ring in rings
        ]
        for rings in polygons
    ]
    geojson = json.dumps(
        {"type": "MultiPolygon", "coordinates": coordinates}, separators=(",", ":")
    )
    return {"polygons": coordinates, "geometry": geojson}
