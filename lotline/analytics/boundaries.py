"""Spatial analysis of parcel outlines: area, adjacency and contiguous assemblages.

Adjacent parcels share exact vertices, so adjacency is an equi-join on edges and needs no spatial predicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions import geometry
from lotline.functions.numbers import total
from lotline.operators.graphs import connected_components, find_nearest_sources
from lotline.operators.joins import lookup_join
from lotline.rolls.shapes import (
    convert_to_polygons,
    deduplicate_outlines,
    with_outline_id,
)
from lotline.workspace import materialize

# Coordinates of an edge's two endpoints, smaller endpoint first.
EDGE_COLUMNS = ["x1", "y1", "x2", "y2"]

STACKED_PARCELS_PER_BLOCK = 1_000

# The graph search orders parcels by grid cells of this size, so most neighbors are processed in the same task.
SEARCH_CELL_DEGREES = 0.125


def add_bounds_and_area(outlines: DataFrame) -> DataFrame:
    """Add the bounding box and ``area_sqft`` of ``polygons``, dropping rows that have no vertices."""
    with_bounds = outlines.withColumns(
        geometry.compute_bounds(F.flatten(F.flatten("polygons")))
    ).filter("min_lon IS NOT NULL")
    mid_lat = (F.col("min_lat") + F.col("max_lat")) / 2
    return with_bounds.withColumn(
        "area_sqft",
        geometry.square_degrees_to_sqft(geometry.plane_area("polygons"), mid_lat),
    )


def compare_lot_areas(shapes: DataFrame, characteristics: DataFrame) -> DataFrame:
    """Return each outline's bounding box, computed area, recorded lot size and computed-to-recorded ``area_ratio``."""
    lot_sizes = characteristics.selectExpr("apn_normalized AS apn", "lot_sqft")
    return (
        add_bounds_and_area(convert_to_polygons(shapes.select("apn", "geometry")))
        .drop("polygons")
        .join(lot_sizes, "apn", "left")
        .withColumn(
            "area_ratio", F.expr("if(lot_sqft > 0, area_sqft / lot_sqft, NULL)")
        )
    )


def explode_edges(df: DataFrame) -> DataFrame:
    """Replace ``geometry`` with ``EDGE_COLUMNS``, returning one row per polygon edge, including edges of holes."""
    return _explode_ring_edges(
        _explode_rings(convert_to_polygons(df)), close=False
    ).select(*df.drop("geometry").columns, *EDGE_COLUMNS)


def find_adjacent_pairs(
    shapes: DataFrame, flats_per_block: int = STACKED_PARCELS_PER_BLOCK
) -> DataFrame:
    """Return each pair of adjacent parcels with the number of edges they share.

    Edges are joined once per distinct outline. Stacked parcels (units with the same outline) are joined back only
    at the end, so the cost is proportional to the output size. Outlines with many stacked parcels are salted into
    blocks to spread their pairs across tasks and reduce skew.
    """
    outlines = deduplicate_outlines(shapes).withColumn(
        "blocks", F.ceil(F.col("n_shapes") / flats_per_block)
    )
    edges = explode_edges(
        outlines.select("outline_id", "blocks", "geometry")
    ).distinct()
    adjacent_outlines = (
        edges.toDF("one", "_blocks", *EDGE_COLUMNS)
        .join(edges.toDF("other", "blocks", *EDGE_COLUMNS), EDGE_COLUMNS)
        .filter("one <= other")
        .groupBy("one", "other", "blocks")
        .agg(F.count("*").alias("n_edges"))
    )
    members = with_outline_id(shapes).select("outline_id", "apn")
    salted = lookup_join(
        members,
        outlines.filter("blocks > 1").select("outline_id", "blocks"),
        ["outline_id"],
    ).selectExpr(
        "outline_id AS other",
        "pmod(xxhash64(apn), coalesce(blocks, 1)) AS block",
        "apn AS other_apn",
    )
    return (
        lookup_join(members.toDF("one", "one_apn"), adjacent_outlines, ["one"], "inner")
        .withColumn("block", F.expr("explode(sequence(0, blocks - 1))"))
        .join(salted, ["other", "block"])
        .filter("one != other OR one_apn < other_apn")
        .selectExpr(
            "least(one_apn, other_apn) AS apn_a",
            "greatest(one_apn, other_apn) AS apn_b",
            "n_edges",
        )
    )


def find_assemblages(parcels: DataFrame, shapes: DataFrame) -> DataFrame:
    """Find parcels that belong to a contiguous group of two or more with the same owner.

    On each shared edge, a parcel is linked only to the same-owner parcel with the smallest key, not to all of them.
    """
    owned_parcels = parcels.filter("owner_party IS NOT NULL").selectExpr(
        "apn_normalized AS node", "owner_party", "land_value"
    )
    owned_parcels = materialize(owned_parcels)
    edges = explode_edges(
        owned_parcels.join(shapes.selectExpr("apn AS node", "geometry"), "node").drop(
            "land_value"
        )
    )
    edges = materialize(edges)
    join_keys = ["owner_party", *EDGE_COLUMNS]
    shared_edges = (
        edges.groupBy(join_keys)
        .agg(F.min("node").alias("b"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    links = lookup_join(edges, shared_edges, join_keys, "inner").selectExpr(
        "node AS a", "b"
    )
    members = connected_components(links).join(owned_parcels, "node")
    component_totals = members.groupBy("component").agg(
        F.count("*").alias("n_parcels"),
        total("land_value").alias("assemblage_land_value"),
    )
    return lookup_join(members, component_totals, ["component"]).selectExpr(
        "node AS apn_normalized",
        "component AS assemblage_id",
        "owner_party",
        "n_parcels",
        "assemblage_land_value",
    )


def propose_rate_areas(
    parcels: DataFrame, rate_areas: DataFrame, shapes: DataFrame
) -> DataFrame:
    """For each parcel with no tax rate, propose the rate area of the nearest rated parcel by adjacency hops."""
    known_areas = rate_areas.selectExpr("tax_rate_area", "true AS is_source")
    nodes = lookup_join(
        parcels.selectExpr("apn_normalized AS node", "tax_rate_area"),
        known_areas,
        ["tax_rate_area"],
    )
    nodes = materialize(nodes.fillna({"is_source": False}))
    node_shapes = nodes.drop("tax_rate_area").join(
        shapes.selectExpr("apn AS node", "geometry"), "node"
    )
    unrated_edges = materialize(explode_edges(node_shapes.filter("NOT is_source")))
    source_edges = explode_edges(node_shapes.filter("is_source")).join(
        unrated_edges.select(EDGE_COLUMNS).distinct(), EDGE_COLUMNS, "left_semi"
    )
    # Identify each edge by a 128-bit key built from two 64-bit hashes.
    edge_hash = F.unhex(
        F.concat(
            *[
                F.lpad(F.hex(F.xxhash64(F.lit(seed), *EDGE_COLUMNS)), 16, "0")
                for seed in (0, 1)
            ]
        )
    )
    grid_cell = F.array(
        *[F.floor(F.col(axis) / SEARCH_CELL_DEGREES) for axis in ("x1", "y1")]
    )
    memberships = unrated_edges.unionByName(source_edges).select(
        "node", edge_hash.alias("link"), "is_source", grid_cell.alias("place")
    )
    nearest = find_nearest_sources(memberships)
    proposals = lookup_join(
        nearest,
        nodes.selectExpr("node AS source", "tax_rate_area AS proposed_area"),
        ["source"],
    )
    return (
        nodes.filter("NOT is_source")
        .join(proposals, "node", "left")
        .selectExpr(
            "node AS apn_normalized", "hops", "source AS donor_key", "proposed_area"
        )
    )


def _explode_rings(outlines: DataFrame) -> DataFrame:
    polygons = outlines.select(
        "*", F.posexplode("polygons").alias("polygon_no", "polygon")
    )
    return polygons.select("*", F.posexplode("polygon").alias("ring_no", "ring")).drop(
        "polygons", "polygon"
    )


def _explode_ring_edges(rings: DataFrame, close: bool) -> DataFrame:
    """Explode rings into one row per edge, with its endpoints in ``EDGE_COLUMNS``.

    ``ascends`` is true if the original edge starts at its smaller endpoint. Adding 0 normalizes -0.0 to 0.0.
    """
    segments = rings.select(
        "*", F.inline(geometry.get_ring_segments(F.col("ring"), close))
    ).filter("a != b")
    return segments.selectExpr(
        *rings.drop("ring").columns,
        "a < b AS ascends",
        "least(a, b).x + 0 AS x1",
        "least(a, b).y + 0 AS y1",
        "greatest(a, b).x + 0 AS x2",
        "greatest(a, b).y + 0 AS y2",
    )
