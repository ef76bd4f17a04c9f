"""Standard-library reference parsers for individual delivery files, used to verify the Spark readers."""

import csv
import io
import zipfile

from lotline.sources.delimited import MISSING_VALUES
from lotline.sources.layouts import FILE_LAYOUTS
from lotline.sources.workbooks import iter_sheet_rows


def parse(file: dict) -> tuple[list, dict[int, list]] | None:
    """Return the trimmed header and the records keyed by row number, or None if the file is unreadable."""
    try:
        header, records = {
            "csv": _read_csv,
            "pipe": _read_pipe_delimited,
            "xlsx": _read_sheet,
        }[file["file_format"]](file)
    except (LookupError, ValueError, csv.Error, zipfile.BadZipFile):
        return None
    normalized = {
        n: [None if cell in MISSING_VALUES else cell for cell in cells]
        for n, cells in records.items()
    }
    if file["file_format"] == "pipe":
        normalized = {
            n: [(cell or "").strip() or None for cell in cells]
            for n, cells in normalized.items()
        }
    return [(name or "").strip() or None for name in header], normalized


def verdict(file: dict) -> tuple[str, str | None]:
    if file["file_format"] not in ("csv", "pipe", "xlsx"):
        return "unsupported", None
    if (parsed := parse(file)) is None:
        return "unreadable", None
    expected, actual = list(FILE_LAYOUTS[file["layout"]].columns), [
        (name or "").lower() for name in parsed[0]
    ]
    if file["layout"] == "unsecured_roll":
        actual = [name for name in actual if name and not name.startswith("unnamed")]
    missing_columns = ",".join(sorted(set(expected) - set(actual))) or None
    if file["layout"].endswith("secured_roll") and actual != expected:
        return "header drift", missing_columns
    return "missing columns" if missing_columns else "ok", missing_columns


def table(file: dict) -> dict[int, dict]:
    """Return a valid file's records keyed by row number, projected to its layout's columns."""
    header, records = parse(file)
    names = [(name or "").lower() for name in header]
    column_indices = {
        name: names.index(name) for name in FILE_LAYOUTS[file["layout"]].columns
    }
    return {
        n: {
            name: dict(enumerate(cells)).get(index)
            for name, index in column_indices.items()
        }
        for n, cells in records.items()
    }


def _read_csv(file: dict):
    content = io.StringIO(file["file_bytes"].decode("utf-8-sig"), newline="")
    header, *records = filter(None, csv.reader(content, strict=True))
    if any(len(record) > len(header) for record in records):
        raise ValueError("over-long record")
    return header, dict(enumerate(records, 1))


def _read_pipe_delimited(file: dict):
    lines = file["file_bytes"].decode("latin-1").replace("\r\n", "\n").split("\n")
    if file["layout"] == "certified_values":
        lines[0] = "|".join(FILE_LAYOUTS["certified_values"].columns)
    header, *records = [
        next(csv.reader([line], delimiter="|")) for line in lines if line
    ]
    allow_extra_fields = file["layout"] == "prop_char"
    return header, {
        n: cells
        for n, cells in enumerate(records, 1)
        if allow_extra_fields or len(cells) <= len(header)
    }


def _read_sheet(file: dict):
    sheet = dict(iter_sheet_rows(file["file_bytes"], file["sheet"]))
    return sheet.pop(1, []), {row_no - 1: cells for row_no, cells in sheet.items()}
