"""Spatial searches implemented as equi-joins on grids with adaptive cell sizes."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions import geometry
from lotline.operators.joins import lookup_join
from lotline.operators.ranking import top_n_per_key
from lotline.parallel import get_shuffle_partitions
from lotline.rolls.shapes import (
    convert_to_polygons,
    deduplicate_outlines,
    has_valid_coordinates,
    with_outline_id,
)
from lotline.workspace import materialize

# The finest grid for outlines has cells of 2 ** FINEST_DEGREE_LEVEL degrees, under a centimetre.
FINEST_DEGREE_LEVEL = -24

# The finest grid for sales has cells of 2 ** FINEST_METRE_LEVEL metres.
FINEST_METRE_LEVEL = 2

_POINT_COLUMNS = ["longitude", "latitude"]
_AXES = ("x", "y", "z")


def find_containing_polygons(shapes: DataFrame) -> DataFrame:
    """Find the outlines that contain each shape's label point and report whether its own is among them.

    Each distinct polygon is indexed at the finest grid level whose cells fit its bounding box, so it overlaps
    at most four cells. Each point is looked up at every level in use, which keeps the candidate set small
    for both city lots and large ranches.
    """
    shapes = materialize(shapes)
    polygons = (
        convert_to_polygons(deduplicate_outlines(shapes))
        .withColumn("polygon", F.explode("polygons"))
        .withColumns(geometry.compute_bounds(F.get("polygon", 0)))
        .selectExpr(
            "outline_id AS holder",
            "n_shapes",
            "first_apn",
            "polygon",
            "greatest(min_lon, -181) AS west",
            "greatest(min_lat, -91) AS south",
            "least(max_lon, 181) AS east",
            "least(max_lat, 91) AS north",
        )
        .filter("size(get(polygon, 0)) > 2 AND west < east AND south < north")
        .withColumn(
            "level",
            _get_grid_level(
                "greatest(east - west, north - south)", FINEST_DEGREE_LEVEL
            ),
        )
    )
    polygons = materialize(polygons)
    levels = [row.level for row in polygons.select("level").distinct().collect()]
    polygon_index = _explode_grid_cells(
        polygons, {"cell_x": ("west", "east"), "cell_y": ("south", "north")}
    )
    points = (
        with_outline_id(shapes.filter(has_valid_coordinates()))
        .withColumn("level", F.explode(F.lit(levels).cast("array<int>")))
        .withColumns(
            {
                "cell_x": _get_cell_index("longitude"),
                "cell_y": _get_cell_index("latitude"),
            }
        )
    )
    in_bbox = F.expr(
        "longitude > west AND longitude < east AND latitude > south AND latitude < north"
    )
    matches = (
        points.join(polygon_index, ["level", "cell_x", "cell_y"])
        .filter(
            F.when(
                in_bbox,
                geometry.contains_point(
                    F.col("polygon"), F.col("longitude"), F.col("latitude")
                ),
            )
        )
        .selectExpr(
            "apn", "holder", "holder <=> outline_id AS is_own", "n_shapes", "first_apn"
        )
        .distinct()
        .groupBy("apn")
        .agg(
            F.bool_or("is_own").alias("in_own"),
            F.sum("n_shapes").alias("n"),
            F.min("first_apn").alias("first"),
        )
    )
    placement = F.when(~has_valid_coordinates(), "unlocated").otherwise(
        F.expr(
            "CASE in_own WHEN true THEN 'own' WHEN false THEN 'other' ELSE 'none' END"
        )
    )
    return shapes.join(matches, "apn", "left").select(
        "apn",
        placement.alias("placement"),
        F.expr("coalesce(n, 0) AS n_holders"),
        F.col("first").alias("first_holder"),
    )


def find_nearest_sales(
    homes: DataFrame, k: int = 3, max_distance_m: int = 500
) -> DataFrame:
    """Find the ``k`` nearest other sold homes for each geocoded home, ranked by rounded metres and then by key.

    Searching the full radius would approach a cross join in dense areas. Instead, a grid cell with
    enough sales gives an upper bound on the search radius of any point in it, and the search runs at
    the grid level that fits that radius. Homes with identical coordinates share one search, which keeps
    one extra candidate because a sold home is excluded from its own neighbors.
    """
    n_candidates = k + 1
    geocoded = homes.filter(has_valid_coordinates()).selectExpr(
        "apn_normalized",
        *_POINT_COLUMNS,
        "if(NOT is_group_sale, last_sale_price, NULL) AS last_sale_price",
    )
    geocoded = materialize(geocoded)
    cartesian_cols = geometry.to_cartesian(*_POINT_COLUMNS)
    levels = F.explode(
        F.sequence(
            F.lit(FINEST_METRE_LEVEL),
            F.lit(math.ceil(math.log2(2 * (max_distance_m + 2)))),
        )
    )
    cell_cols = {f"cell_{axis}": _get_cell_index(axis) for axis in _AXES}
    cell_keys = ["level", *cell_cols]

    sold_homes = top_n_per_key(
        geocoded.filter("last_sale_price IS NOT NULL"),
        _POINT_COLUMNS,
        ["apn_normalized"],
        n_candidates,
    )
    sales = (
        sold_homes.withColumns(cartesian_cols)
        .withColumn("level", levels)
        .withColumns(cell_cols)
    )
    extents = [
        F.expr(f"{agg_func}({axis}) AS {agg_func}_{axis}")
        for axis in _AXES
        for agg_func in ("min", "max")
    ]
    dense_cells = (
        sales.groupBy(cell_keys)
        .agg(F.count("*").alias("n"), *extents)
        .filter(F.col("n") >= n_candidates)
    )

    points = geocoded.select(_POINT_COLUMNS).distinct().withColumns(cartesian_cols)
    max_corner_distance = _euclidean_norm(
        [
            F.expr(f"greatest({axis} - min_{axis}, max_{axis} - {axis})")
            for axis in _AXES
        ]
    )
    # Pad the radius to include sales that tie with the farthest candidate after distances are rounded.
    search_radius = F.least(F.min(max_corner_distance), F.lit(max_distance_m)) + 1.01
    query_points = (
        lookup_join(
            points.withColumn("level", levels).withColumns(cell_cols),
            dense_cells,
            cell_keys,
        )
        .groupBy(*_POINT_COLUMNS, *_AXES)
        .agg(search_radius.alias("reach"))
        .withColumn("level", _get_grid_level("2 * reach", FINEST_METRE_LEVEL))
        .repartition(get_shuffle_partitions(homes.sparkSession), *_POINT_COLUMNS)
    )
    query_cells = _explode_grid_cells(
        query_points,
        {f"cell_{axis}": (f"{axis} - reach", f"{axis} + reach") for axis in _AXES},
    )
    sales_index = sales.selectExpr(
        *cell_keys,
        "apn_normalized AS sale_key",
        "last_sale_price",
        "struct(x, y, z) AS sale",
    )
    chord_length = _euclidean_norm([F.expr(f"{axis} - sale.{axis}") for axis in _AXES])
    candidates = (
        query_cells.join(sales_index, cell_keys)
        .filter(chord_length <= F.col("reach"))
        .withColumn(
            "distance_m", F.floor(geometry.chord_to_great_circle_m(chord_length) + 0.5)
        )
        .filter(F.col("distance_m") <= max_distance_m)
    )
    nearest_sales = (
        top_n_per_key(
            candidates, _POINT_COLUMNS, ["distance_m", "sale_key"], n_candidates
        )
        .groupBy(_POINT_COLUMNS)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("distance_m", "sale_key", "last_sale_price"))
            ).alias("sales")
        )
    )
    neighbors = F.slice(
        F.filter("sales", lambda sale: sale.sale_key != F.col("apn_normalized")), 1, k
    )
    return (
        lookup_join(geocoded, nearest_sales, _POINT_COLUMNS, "inner")
        .select("apn_normalized", F.posexplode(neighbors).alias("position", "sale"))
        .selectExpr(
            "apn_normalized",
            "position + 1L AS sale_rank",
            "sale.sale_key",
            "sale.distance_m",
            "sale.last_sale_price",
        )
    )


def _get_grid_level(width: str, min_level: int) -> Column:
    """Return the finest grid level whose cell size, ``2 ** level``, is at least ``width``."""
    return F.expr(f"int(greatest(ceil(log2({width})), {min_level}))")


def _get_cell_index(coordinate: str) -> Column:
    return F.expr(f"floor(({coordinate}) / pow(2, level))")


def _explode_grid_cells(df: DataFrame, bounds: dict[str, tuple[str, str]]) -> DataFrame:
    """Explode each row into one row per grid cell that its bounding box intersects at its ``level``."""
    for name, (low, high) in bounds.items():
        df = df.withColumn(
            name, F.explode(F.sequence(_get_cell_index(low), _get_cell_index(high)))
        )
    return df


def _euclidean_norm(offsets: list[Column]) -> Column:
    x, y, z = offsets
    return F.sqrt(x * x + y * y + z * z)
