"""Read one sheet of each XLSX workbook as text on the executors. Spark has no built-in XLSX data source."""

import io
import logging
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import lru_cache
from itertools import batched
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PAGES_PER_BATCH = 32

_PAGE_COLUMNS = (
    "problem string, header array<string>, page_no int, "
    "records array<struct<record_no: bigint, record: string, cells: array<string>>>"
)

# IDs of the built-in date and time number formats.
DATE_FORMAT_IDS = {*range(14, 23), *range(45, 48)}

_ESCAPE = re.compile("_x(00[0-9A-Fa-f]{2})_")

# Exceptions raised while parsing a truncated or corrupt archive.
WORKBOOK_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    OSError,
    RuntimeError,
    LookupError,
    ValueError,
    ArithmeticError,
)


def read_sheet_pages(files: DataFrame, page_size: int) -> DataFrame:
    """Parse rows with ``file_path``, ``sheet`` and ``file_bytes`` into pages of that sheet's records.

    Keeps the file's other columns and adds ``problem, header, page_no, records``. Record 0 represents the file
    itself; an unreadable file yields only that record, with the error in ``problem``. Corruption may only be
    detected at the end of a sheet, so its pages (at most 1,048,576 rows in total) are buffered as Arrow arrays.
    """
    schema = StructType(
        [*files.drop("sheet", "file_bytes").schema, *StructType.fromDDL(_PAGE_COLUMNS)]
    )
    *metadata_fields, records_field = to_arrow_schema(schema)
    metadata_schema = pa.schema(metadata_fields)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        workbooks = (
            batch.slice(index, 1).to_pylist()[0]
            for batch in batches
            for index in range(len(batch))
        )
        pages = (
            page
            for workbook in workbooks
            for page in _iter_pages(page_size, records_field.type, **workbook)
        )
        for page_batch in batched(pages, PAGES_PER_BATCH):
            metadata, record_arrays = zip(*page_batch)
            yield pa.RecordBatch.from_pylist(metadata, metadata_schema).append_column(
                records_field, pa.concat_arrays(record_arrays)
            )

    return files.mapInArrow(read_batches, schema)


def _iter_pages(
    page_size: int,
    page_type: pa.DataType,
    file_bytes: bytes,
    sheet: str | int | None,
    **file_metadata,
) -> Iterator[tuple[dict, pa.Array]]:
    header, problem, header_record = [], None, (0, None, None)

    def iter_records() -> Iterator[tuple]:
        yield header_record
        for row_number, cells in iter_sheet_rows(file_bytes, sheet):
            if row_number == 1:
                header.extend(cells)
            else:
                yield row_number - 1, None, cells

    try:
        pages = [
            pa.array([page], page_type) for page in batched(iter_records(), page_size)
        ]
    except WORKBOOK_READ_ERRORS as error:
        pages, header, problem = (
            [pa.array([[header_record]], page_type)],
            [],
            f"unreadable workbook: {error}",
        )
        logging.getLogger(__name__).warning(
            "%s: %s", file_metadata["file_path"], problem
        )
    for page_no, page in enumerate(pages):
        yield {
            **file_metadata,
            "problem": problem,
            "header": header,
            "page_no": page_no,
        }, page


def iter_sheet_rows(
    content: bytes, sheet: str | int | None = None
) -> Iterator[tuple[int, list[str | None]]]:
    """Yield each row's number and cells. ``sheet`` is a name, a zero-based index, or None for the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        book = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        parts = _read_relationships(archive)
        reader, row_number = _CellReader(archive, book, parts), 0
        for row in _iter_elements(
            archive, parts[_find_sheet_id(book, sheet)], f"{reader.namespace}row"
        ):
            previous, row_number = row_number, int(row.get("r", row_number + 1))
            if row_number <= previous:
                raise ValueError(f"row {row_number} follows row {previous}")
            yield row_number, reader.cells(row)


class _CellReader:
    """Converts cells to text using the workbook's shared strings and styles."""

    def __init__(
        self, archive: zipfile.ZipFile, book: ElementTree.Element, parts: dict[str, str]
    ):
        self.namespace = book.tag.removesuffix("workbook")
        self._c, self._v, self._is, self._r, self._t = (
            self.namespace + tag for tag in ("c", "v", "is", "r", "t")
        )
        shared_strings = _iter_elements(
            archive, parts.get("sharedStrings"), f"{self.namespace}si"
        )
        self._strings = [self._joined(item) for item in shared_strings]
        self._date_styles = _date_styles(archive, parts.get("styles"))
        self._from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in book.iterfind("{*}workbookPr")
        )

    def cells(self, row: ElementTree.Element) -> list[str | None]:
        values = []
        for cell in row.findall(self._c):
            if (
                skipped := _column_number(cell.get("r", "").rstrip("0123456789"))
                - len(values)
                - 1
            ) > 0:
                values += [None] * skipped
            values.append(self._text(cell))
        return values

    def _text(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        value = cell.findtext(self._v)
        if cell_type == "inlineStr":
            return "".join(map(self._joined, cell.findall(self._is)))
        if not value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "n":
            is_date = cell.get("s", "0") in self._date_styles
            return (
                is_date and _serial_to_date(float(value), self._from_1904)
            ) or _format_number(value)
        if cell_type == "d":
            return (
                datetime.fromisoformat(value)
                .replace(tzinfo=None)
                .isoformat(" ", "seconds")
            )
        return str(value == "1") if cell_type == "b" else value

    def _joined(self, item: ElementTree.Element) -> str:
        """Concatenate a string item's rich text runs and decode ``_x000D_``-style escapes."""
        text = item.findtext(self._t, "")
        for run in item.findall(self._r):
            text += run.findtext(self._t, "")
        return (
            _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)
            if "_x" in text
            else text
        )


def _read_relationships(archive: zipfile.ZipFile) -> dict[str, str]:
    """Map each workbook relationship's ID and type to its target archive member."""
    parts = {}
    for relationship in ElementTree.fromstring(
        archive.read("xl/_rels/workbook.xml.rels")
    ):
        member = posixpath.normpath(
            posixpath.join("xl", relationship.attrib["Target"])
        ).lstrip("/")
        parts[relationship.attrib["Id"]] = parts[
            posixpath.basename(relationship.attrib["Type"])
        ] = member
    return parts


def _find_sheet_id(book: ElementTree.Element, sheet: str | int | None) -> str:
    for position, entry in enumerate(book.iterfind("{*}sheets/{*}sheet")):
        if sheet in (None, position, entry.get("name")):
            return {name.rpartition("}")[2]: value for name, value in entry.items()}[
                "id"
            ]
    raise LookupError(f"no sheet {sheet!r}")


def _iter_elements(
    archive: zipfile.ZipFile, member: str | None, tag: str
) -> Iterator[ElementTree.Element]:
    if member is None:
        return
    with archive.open(member) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag == tag:
                yield element
                element.clear()


def _date_styles(archive: zipfile.ZipFile, member: str | None) -> set[str]:
    """Return the indexes of the cell styles that use a date format."""
    if member is None:
        return set()
    styles = ElementTree.fromstring(archive.read(member))
    format_ids = DATE_FORMAT_IDS | {
        int(custom_format.attrib["numFmtId"])
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt")
        if re.search(
            "[ymdhs]",
            re.sub(
                r'"[^"]*"|\[[^]]*]|[\\_*].',
                "",
                custom_format.attrib["formatCode"].lower(),
            ),
        )
    }
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if int(style.get("numFmtId", 0)) in format_ids
    }


@lru_cache(maxsize=1 << 14)
def _column_number(letters: str) -> int:
    number = 0
    for letter in letters[:3]:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _format_number(value: str) -> str:
    """Return the shortest decimal that round-trips to the stored double, with no exponent or trailing ``.0``."""
    number = float(value)
    if number.is_integer() and abs(number) < 2**53:
        return str(int(number))
    return format(Decimal(repr(number)).normalize(), "f")


def _serial_to_date(days: float, uses_1904_epoch: bool) -> str | None:
    """Format an Excel serial date. Excel counts a nonexistent 1900-02-29, so earlier dates use an epoch a day later."""
    epoch = (
        datetime(1904, 1, 1)
        if uses_1904_epoch
        else datetime(1899, 12, 31 if days < 60 else 30)
    )
    try:
        return (epoch + timedelta(seconds=round(days * 86_400))).isoformat(
            " ", "seconds"
        )
    except OverflowError:
        return None
