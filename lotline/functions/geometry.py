"""Planar and spherical geometry over arrays of ``struct(x, y)`` vertices, in degrees.

A ring is an array of vertices, a polygon is an array of rings with the exterior ring first, and an outline
is an array of polygons (a multipolygon).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.columns import ColumnOrName, reading

FEET_PER_DEGREE = 364_813
EARTH_RADIUS_M = 6_371_008.8


def get_ring_segments(ring: Column, close: bool = True) -> Column:
    """Pair consecutive vertices as ``struct(a, b)``. The last pairs with the first if ``close``, else with null."""
    next_vertices = F.slice(ring, 2, F.size(ring))
    if close:
        next_vertices = F.concat(next_vertices, F.slice(ring, 1, 1))
    return F.arrays_zip(ring.alias("a"), next_vertices.alias("b"))


@reading
def signed_area(ring: Column) -> Column:
    """Compute a ring's area in square degrees with the shoelace formula; counter-clockwise is positive.

    Coordinates are taken relative to the first vertex. Otherwise, floating-point error in their
    products would dominate an area as small as a parcel's.
    """
    origin = F.get(ring, 0)

    def add_cross_product(acc: Column, segment: Column) -> Column:
        a, b = segment.a, segment.b
        return acc + (
            (a.x - origin.x) * (b.y - origin.y) - (b.x - origin.x) * (a.y - origin.y)
        )

    return F.aggregate(get_ring_segments(ring), F.lit(0.0), add_cross_product) / 2


@reading
def plane_area(outline: Column) -> Column:
    """Compute an outline's area in square degrees: exterior rings minus holes, regardless of winding order."""

    def compute_ring_areas(polygon: Column) -> Column:
        return F.transform(
            polygon,
            lambda ring, index: F.abs(signed_area(ring)) * (1 - 2 * F.signum(index)),
        )

    return F.aggregate(
        F.flatten(F.transform(outline, compute_ring_areas)),
        F.lit(0.0),
        lambda acc, area: acc + area,
    )


def compute_bounds(vertices: Column) -> dict[str, Column]:
    """Compute the bounding box of an array of vertices. The bounds are null for an empty array."""
    return {
        "min_lon": F.array_min(vertices.x),
        "min_lat": F.array_min(vertices.y),
        "max_lon": F.array_max(vertices.x),
        "max_lat": F.array_max(vertices.y),
    }


def square_degrees_to_sqft(square_degrees: Column, latitude: Column) -> Column:
    """Convert a planar area from square degrees to square feet at the given latitude."""
    return square_degrees * FEET_PER_DEGREE**2 * F.cos(F.radians(latitude))


def contains_point(polygon: Column, x: Column, y: Column) -> Column:
    """Check whether a point is strictly inside a polygon, excluding its holes and all boundaries."""

    def update_location(location: Column, segment: Column) -> Column:
        """Cast a ray east: each crossing flips outside (1) and inside (-1); a point on the segment gives 0."""
        a, b = segment.a, segment.b
        cross_product = (b.x - a.x) * (y - a.y) - (b.y - a.y) * (x - a.x)
        in_x_range = x.between(F.least(a.x, b.x), F.greatest(a.x, b.x))
        in_y_range = y.between(F.least(a.y, b.y), F.greatest(a.y, b.y))
        ray_crosses = ((a.y > y) != (b.y > y)) & ((cross_product > 0) == (b.y > a.y))
        return (
            F.when(in_y_range & in_x_range & (cross_product == 0), 0)
            .when(ray_crosses, -location)
            .otherwise(location)
        )

    def is_on_interior_side(ring: Column, index: Column) -> Column:
        return F.aggregate(
            get_ring_segments(ring), F.lit(1), update_location
        ) == F.when(index == 0, -1).otherwise(1)

    return F.array_min(F.transform(polygon, is_on_interior_side))


def to_cartesian(longitude: ColumnOrName, latitude: ColumnOrName) -> dict[str, Column]:
    """Convert a point to geocentric ``x, y, z`` in metres, avoiding antimeridian and polar edge cases."""
    lon = F.radians(longitude)
    lat = F.radians(latitude)
    return {
        "x": EARTH_RADIUS_M * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_M * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_M * F.sin(lat),
    }


def chord_to_great_circle_m(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle distance, both in metres."""
    return 2 * EARTH_RADIUS_M * F.asin(chord_m / (2 * EARTH_RADIUS_M))
