"""Helpers for building small test inputs and comparing results regardless of row order."""

import io
import json
import math
import struct
import zipfile
from collections import defaultdict
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from lotline.sources.layouts import LAYOUTS
from lotline.sources.wkb import TYPE_NAMES

TABLES = """secured_roll unsecured_roll parcel_characteristics transfer_list parcel_shapes asmt_master certified_values
    transfer_history prop_char tax_rates code_lists delivery_files""".split()

FILE_COLUMNS = "file_path source_name source_kind roll_year layout file_format sheet file_bytes".split()
JSON_COLUMNS = ("geometry", "tax_rate_components")

_TYPES = {
    "row_no": pa.int64(),
    "roll_year": pa.int64(),
    "longitude": pa.float64(),
    "latitude": pa.float64(),
    "geometry": pa.binary(),
    "file_bytes": pa.binary(),
}


def make_arrow_table(table_name: str, records, with_year: bool = False) -> pa.Table:
    """Build a raw Arrow table from partial records, with sequential row numbers and nulls for omitted fields."""
    if table_name == "delivery_files":
        columns = FILE_COLUMNS
    else:
        columns = [
            "row_no",
            *["roll_year"] * (with_year or table_name == "secured_roll"),
            *LAYOUTS[table_name].columns,
        ]
    assert all(set(record) <= set(columns) for record in records)
    with_defaults = [
        {"row_no": row_no, "roll_year": 2026, **record}
        for row_no, record in enumerate(records, 1)
    ]
    return pa.Table.from_pylist(
        with_defaults,
        pa.schema([(column, _TYPES.get(column, pa.string())) for column in columns]),
    )


def raw(spark, table_name: str, *records):
    """Build a raw DataFrame with ``make_arrow_table``, including the ``roll_year`` column."""
    return spark.createDataFrame(make_arrow_table(table_name, records, with_year=True))


def make_df(spark, schema: str, *records):
    """Create a DataFrame from tuples without starting Python workers."""
    names = [column.split()[0] for column in schema.split(",")]
    return spark.createDataFrame(
        pa.table(dict(zip(names, map(list, zip(*records))))), schema
    )


def write_tables(data_dir: Path, **tables) -> str:
    """Write every raw table as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def connect_duckdb(data_dir):
    """Open a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def query(connection, statement: str) -> list[dict]:
    cursor = connection.execute(statement)
    names = [column[0] for column in cursor.description]
    return [dict(zip(names, values)) for values in cursor.fetchall()]


def rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(result, key_column: str, *columns: str) -> dict:
    """Index a result by a unique key. Values are full rows, scalars for one column, or tuples for several."""
    records = result if isinstance(result, list) else rows(result)
    by_key = {
        row[key_column]: tuple(row[column] for column in columns) or row
        for row in records
    }
    assert len(by_key) == len(records), f"{key_column} repeats"
    return (
        {row_key: value[0] for row_key, value in by_key.items()}
        if len(columns) == 1
        else by_key
    )


def has(row: dict, **expected) -> None:
    assert {name: row[name] for name in expected} == expected


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, comparing floats with a 1e-9 tolerance and JSON by parsed value."""
    assert len(actual) == len(expected)

    def normalize_row(row: dict) -> dict:
        return {
            name: json.loads(row[name] or "null") if name in JSON_COLUMNS else row[name]
            for name in sorted(row)
        }

    def sort_key(row: dict) -> tuple:
        exact_values = [
            str(value)
            for value in row.values()
            if not isinstance(value, float | list | dict)
        ]
        return exact_values, [
            value for value in row.values() if isinstance(value, float)
        ]

    for actual_row, expected_row in zip(
        *[
            sorted(map(normalize_row, records), key=sort_key)
            for records in (actual, expected)
        ]
    ):
        for name, value in actual_row.items():
            if isinstance(value, float) and isinstance(expected_row.get(name), float):
                actual_row[name] = (
                    expected_row[name]
                    if math.isclose(
                        value, expected_row[name], rel_tol=1e-9, abs_tol=1e-9
                    )
                    else value
                )
        assert actual_row == expected_row


def reference_components(edges) -> dict:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbors, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    for root in sorted(neighbors):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return component_ids


def encode_wkb(geometry_type: str, content, byte_order: str = "<") -> bytes:
    """Encode a geometry as WKB from GeoJSON coordinates, or from (geometry_type, content) pairs for a collection."""

    def pack_with_count(items) -> bytes:
        return struct.pack(f"{byte_order}I", len(items)) + b"".join(items)

    def pack_points(points) -> bytes:
        return pack_with_count(
            [struct.pack(f"{byte_order}2d", *point) for point in points]
        )

    header = struct.pack(
        f"{byte_order}BI",
        byte_order == "<",
        list(TYPE_NAMES.values()).index(geometry_type) + 1,
    )
    if geometry_type == "Point":
        return header + pack_points([content])[4:]
    if geometry_type == "LineString":
        return header + pack_points(content)
    if geometry_type == "Polygon":
        return header + pack_with_count([pack_points(ring) for ring in content])
    members = (
        content
        if geometry_type == "GeometryCollection"
        else [(geometry_type.removeprefix("Multi"), part) for part in content]
    )
    return header + pack_with_count(
        [encode_wkb(*member, byte_order) for member in members]
    )


def make_box_ring(
    west: float, south: float, east: float, north: float
) -> list[list[float]]:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def make_workbook(
    sheets: dict[str, str | list],
    shared_strings=(),
    formats=(),
    book_settings: str = "",
) -> bytes:
    """Build an XLSX workbook from sheets of text rows or row XML. Style n (1-based) uses ``formats[n - 1]``."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def render_cell(value) -> str:
        return (
            "<c/>"
            if value is None
            else f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        )

    format_ids = [
        fmt if isinstance(fmt, int) else 164 + index
        for index, fmt in enumerate(formats)
    ]
    custom_formats_xml = "".join(
        f"<numFmt numFmtId='{n}' formatCode='{code}'/>"
        for n, code in zip(format_ids, formats)
        if n >= 164
    )
    styles_xml = "".join(f'<xf numFmtId="{n}"/>' for n in (0, *format_ids))
    parts = {
        (
            "sharedStrings",
            "strings",
        ): f"<sst {main_xmlns}>{''.join(f'<si>{item}</si>' for item in shared_strings)}</sst>",
        (
            "styles",
            "styles",
        ): f"<styleSheet {main_xmlns}><numFmts>{custom_formats_xml}</numFmts><cellXfs>{styles_xml}</cellXfs></styleSheet>",
    }
    for index, content in enumerate(sheets.values()):
        if not isinstance(content, str):
            content = "".join(
                f"<row>{''.join(map(render_cell, row))}</row>" for row in content
            )
        parts["worksheet", f"sheet{index}"] = (
            f"<worksheet {main_xmlns}><sheetData>{content}</sheetData></worksheet>"
        )
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="sheet{index}"/>'
        for index, name in enumerate(sheets)
    )
    rels_xml = "".join(
        f'<Relationship Id="{n}" Type="{rels_ns}/{part_type}" Target="/xl/{n}.xml"/>'
        for part_type, n in parts
    )
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        workbook_xml = f'<workbook {main_xmlns} xmlns:r="{rels_ns}">{book_settings}<sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        for (_, name), part in parts.items():
            archive.writestr(f"xl/{name}.xml", part)
    return content.getvalue()


def make_file_content(layout: str, file_format: str, *records: dict) -> bytes:
    """Serialize partial records as a well-formed file in the given layout and format."""
    columns = LAYOUTS[layout].columns
    table = [
        [name.upper() for name in columns],
        *[[record.get(name) for name in columns] for record in records],
    ]
    if file_format == "xlsx":
        return make_workbook({"Roll": table})
    separator, encoding = ("|", "latin-1") if file_format == "pipe" else (",", "utf-8")
    quoted = [
        ['"' + (value or "").replace('"', '""') + '"' for value in row] for row in table
    ]
    return "".join(separator.join(row) + "\r\n" for row in quoted).encode(encoding)


def make_file_row(
    path: str, layout: str, file_format: str, content: bytes, **overrides
) -> dict:
    """Build a ``delivery_files`` row. The source name defaults to the first path component."""
    defaults = {
        "file_path": path,
        "source_name": path.split("/")[0],
        "source_kind": "secured",
    }
    return {
        **defaults,
        "layout": layout,
        "file_format": file_format,
        "file_bytes": content,
        **overrides,
    }


def make_parcel(sub_number: int, **cells) -> dict:
    """Build a raw secured roll row whose parcel key is ``key(sub_number)``."""
    return {"mapb": "1", "pg": "11", "pcl": "1", "psub": str(sub_number), **cells}


def key(sub_number: int) -> str:
    return f"0010011001{sub_number:04}"
