"""Decode, deduplicate and validate parcel geometries and label points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.operators.joins import lookup_join
from lotline.operators.ranking import first_per_key
from lotline.sources import wkb


def deduplicate_shapes(raw_df: DataFrame) -> DataFrame:
    """Keep the first row per ``apn`` (compared without normalization), even if its geometry is null."""
    return first_per_key(raw_df, "apn").select(
        "apn", "longitude", "latitude", "geometry"
    )


def convert_to_geojson(shapes_df: DataFrame) -> DataFrame:
    """Convert ``geometry`` to a GeoJSON string, and add ``geometry_type`` and ``n_points``."""
    decoded_df = shapes_df.withColumn("_decoded", wkb.geojson("geometry", label="apn"))
    return decoded_df.select("apn", "longitude", "latitude", "_decoded.*")


def decode_shapes(raw_df: DataFrame) -> DataFrame:
    """Decode ``geometry`` to a GeoJSON string, keeping all rows and flagging failures as ``undecodable``."""
    geojson_df = raw_df.withColumn(
        "_text", wkb.geojson("geometry", label="apn")["geometry"]
    )
    is_undecodable = F.isnotnull("geometry") & F.isnull("_text")
    return geojson_df.withColumns(
        {"undecodable": is_undecodable, "geometry": F.col("_text")}
    ).drop("_text")


def find_undecodable_shapes(raw_df: DataFrame) -> DataFrame:
    """Report the rows whose geometry cannot be decoded. ``blocks_roll`` is true for a parcel's first row."""
    undecodable_df = raw_df.filter(wkb.is_undecodable("geometry"))
    first_rows_df = raw_df.groupBy("apn").agg(F.min("row_no").alias("first_row_no"))
    return lookup_join(undecodable_df, first_rows_df, ["apn"]).selectExpr(
        "row_no",
        "apn",
        "bigint(length(geometry)) AS n_bytes",
        "row_no <=> first_row_no AS blocks_roll",
    )


def convert_to_polygons(shapes_df: DataFrame) -> DataFrame:
    """Convert ``geometry`` to ``polygons``, each an array of rings of vertices. Other geometry types become null."""
    return wkb.with_polygons(shapes_df, "geometry")


def with_outline_id(shapes_df: DataFrame) -> DataFrame:
    """Add ``outline_id``, a hash shared by shapes with byte-identical geometries."""
    return shapes_df.withColumn("outline_id", F.unhex(F.sha2("geometry", 224)))


def deduplicate_outlines(shapes_df: DataFrame) -> DataFrame:
    """Return distinct geometries with ``n_shapes`` and ``first_apn``. Units in a building may share a geometry."""
    outlines_df = (
        shapes_df.filter("geometry IS NOT NULL")
        .groupBy("geometry")
        .agg(F.count("*").alias("n_shapes"), F.min("apn").alias("first_apn"))
    )
    return with_outline_id(outlines_df)


def has_valid_coordinates() -> Column:
    """Return whether the label point's coordinates are in range and not the (0, 0) placeholder. Never null."""
    return F.expr(
        "coalesce(abs(longitude) <= 180 AND abs(latitude) <= 90 AND (longitude != 0 OR latitude != 0), false)"
    )


def select_valid_points(shapes_df: DataFrame) -> DataFrame:
    """Select ``apn_normalized, longitude, latitude`` for shapes with valid coordinates."""
    return shapes_df.filter(has_valid_coordinates()).selectExpr(
        "apn AS apn_normalized", "longitude", "latitude"
    )
