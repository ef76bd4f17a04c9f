"""Decode 2D well-known binary (WKB) geometry, which Spark has no built-in function for."""

import json
import logging
import math
import struct
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from lotline.functions.columns import ColumnOrName

# Geometry type codes and their GeoJSON names.
TYPE_NAMES = {
    1: "Point",
    2: "LineString",
    3: "Polygon",
    4: "MultiPoint",
    5: "MultiLineString",
    6: "MultiPolygon",
    7: "GeometryCollection",
}

GEOJSON_SCHEMA = (
    StructType()
    .add("geometry", StringType())
    .add("geometry_type", StringType())
    .add("n_points", LongType())
)

# An array of polygons. Each polygon is a list of rings (exterior first), and each ring is a list of vertices.
POLYGONS_TYPE = ArrayType(
    ArrayType(ArrayType(StructType().add("x", DoubleType()).add("y", DoubleType())))
)


def geojson(content: ColumnOrName, label: ColumnOrName) -> Column:
    """Convert WKB to GeoJSON as ``struct(geometry, geometry_type, n_points)``; null for null or invalid input.

    Executors log the ``label`` of each value that cannot be decoded.
    """

    @F.arrow_udf(GEOJSON_SCHEMA)
    def wkb_to_geojson(values: pa.Array, labels: pa.Array) -> pa.Array:
        to_json = json.JSONEncoder(separators=(",", ":"), check_circular=False).encode
        shapes = map(decode, values.to_pylist())
        results = pa.array(
            [
                shape and (to_json(shape[0]), shape[0]["type"], shape[1])
                for shape in shapes
            ],
            to_arrow_type(GEOJSON_SCHEMA),
        )
        if failed_labels := labels.filter(
            pc.and_(values.is_valid(), results.is_null())
        ).to_pylist():
            logging.getLogger(__name__).warning(
                "outlines that cannot be decoded: %s", failed_labels
            )
        return results

    return wkb_to_geojson(content, label)


def is_undecodable(content: ColumnOrName) -> Column:
    """Return true where the value is non-null and cannot be decoded as WKB."""

    @F.arrow_udf(BooleanType())
    def wkb_is_undecodable(values: pa.Array) -> pa.Array:
        return pa.array(
            [
                value is not None and decode(value) is None
                for value in values.to_pylist()
            ],
            pa.bool_(),
        )

    return wkb_is_undecodable(content)


def with_polygons(df: DataFrame, content: str) -> DataFrame:
    """Replace the WKB column ``content`` with ``polygons``; null unless it holds a Polygon or MultiPolygon."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = pa.array(
                map(polygons, batch[content].to_pylist()), to_arrow_type(POLYGONS_TYPE)
            )
            yield batch.drop_columns(content).append_column("polygons", decoded)

    return df.mapInArrow(
        decode_batches,
        StructType(list(df.drop(content).schema)).add("polygons", POLYGONS_TYPE),
    )


def polygons(content: bytes | None) -> list | None:
    """Return the polygons of a WKB Polygon or MultiPolygon, or None for any other input."""
    shape = (decode(content) or [{}])[0]
    if shape.get("type") == "Polygon":
        return [shape["coordinates"]]
    return shape["coordinates"] if shape.get("type") == "MultiPolygon" else None


def decode(content: bytes | None) -> tuple[dict, int] | None:
    """Return the GeoJSON object and its point count, or None unless the bytes encode exactly one geometry."""
    if content is None:
        return None
    reader = _WkbReader(content)
    try:
        shape = reader.geometry()
    except (struct.error, LookupError, ValueError, RecursionError):
        return None
    return (shape, reader.n_points) if reader.offset == len(content) else None


class _WkbReader:
    def __init__(self, content: bytes):
        self.content = content
        self.offset = 0
        self.n_points = 0

    def geometry(self) -> dict:
        byte_order = "><"[self.content[self.offset]]
        self.offset += 1
        geometry_type = TYPE_NAMES[self.integer(byte_order)]
        if geometry_type == "Point":
            return {"type": geometry_type, "coordinates": self.point(byte_order)}
        count = self.integer(byte_order)
        if geometry_type == "LineString":
            return {
                "type": geometry_type,
                "coordinates": self.points(byte_order, count),
            }
        if geometry_type == "Polygon":
            rings = [
                self.points(byte_order, self.integer(byte_order)) for _ in range(count)
            ]
            return {"type": geometry_type, "coordinates": rings}
        members = [self.geometry() for _ in range(count)]
        if geometry_type == "GeometryCollection":
            return {"type": geometry_type, "geometries": members}
        if any(geometry_type != "Multi" + member["type"] for member in members):
            raise ValueError(f"a {geometry_type} with a member of another type")
        return {
            "type": geometry_type,
            "coordinates": [member["coordinates"] for member in members],
        }

    def integer(self, byte_order: str) -> int:
        self.offset += 4
        return struct.unpack_from(byte_order + "I", self.content, self.offset - 4)[0]

    def point(self, byte_order: str) -> tuple:
        """Read one point. WKB encodes an empty point as two NaNs."""
        x, y = struct.unpack_from(byte_order + "2d", self.content, self.offset)
        if math.isnan(x) and math.isnan(y):
            self.offset += 16
            return ()
        return self.points(byte_order, 1)[0]

    def points(self, byte_order: str, count: int) -> list[tuple[float, float]]:
        values = struct.unpack_from(
            f"{byte_order}{2 * count}d", self.content, self.offset
        )
        if not all(map(math.isfinite, values)):
            raise ValueError("a coordinate that JSON cannot spell")
        self.offset += 16 * count
        self.n_points += count
        return list(zip(values[::2], values[1::2]))
