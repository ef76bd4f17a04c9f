"""Column expressions for parsing CSV and pipe-delimited text into records and cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.text import text, trimmed

# Null markers used in exports. They apply only to file input and are matched case-sensitively, before trimming.
MISSING_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# All quantifiers are possessive, so matching takes linear time and constant stack space regardless of file size.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CSV_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,\n]*+'


def unless_missing(cell: Column) -> Column:
    """Replace any of the ``MISSING_VALUES`` with null."""
    return F.when(~cell.isin(*MISSING_VALUES), cell)


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8 and strip any byte order mark. Return null for invalid UTF-8."""
    return F.regexp_replace(
        F.try_validate_utf8(content.cast("string")), r"\A\x{FEFF}", ""
    )


def decode_latin1(content: Column) -> Column:
    """Decode bytes as Latin-1."""
    return F.decode(content, "ISO-8859-1")


def lines(content: Column) -> Column:
    """Split text on LF or CRLF and drop empty lines."""
    return F.array_remove(F.split(content, r"\r?\n"), "")


def split_csv_records(content: Column) -> Column:
    """Split CSV text into non-empty records, allowing quoted cells to span lines.

    CRLF-terminated records keep their trailing CR, which ``cells`` strips.
    """
    records = F.regexp_extract_all(
        content, F.lit(rf"{_CSV_CELL_PATTERN}(?:,{_CSV_CELL_PATTERN})*+"), 0
    )
    return F.array_remove(F.array_remove(records, ""), "\r")


def is_valid_csv(content: Column, max_cells: Column) -> Column:
    """Return whether every quote is closed and no record has more than ``max_cells`` cells."""
    record_pattern = F.concat(
        F.lit(rf"{_CSV_CELL_PATTERN}(?:,{_CSV_CELL_PATTERN}){{0,"),
        (max_cells - 1).cast("string"),
        F.lit("}+"),
    )
    return F.rlike(
        content, F.concat(F.lit(r"\A(?:"), record_pattern, F.lit(r"(?:\n|\z))*+\z"))
    )


def has_unclosed_quote(record: Column) -> Column:
    """Return whether the last cell of a CSV record has an unclosed quote."""
    return record.rlike(rf'\A(?:{_CSV_CELL_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z')


def cells(record: Column, separator: str) -> Column:
    """Split a record into unquoted, otherwise unchanged cells. An unclosed quote extends to the end of the record."""
    record = F.rtrim(record, F.lit("\r"))
    # The pattern strips simple enclosing quotes, so ``_unquote`` only has to handle the rare remaining cases.
    simple_open_quote_pattern = rf'"(?=[^"]*+"(?:[{separator}]|\z))'
    cell_pattern = rf'[{separator}](?:{simple_open_quote_pattern})?+((?<=")[^"]*+|(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^{separator}]*+)'
    extracted_cells = F.regexp_extract_all(
        F.concat(F.lit(separator), record), F.lit(cell_pattern), 1
    )
    split_cells = F.split(record, f"\\{separator}")
    return F.when(
        record.contains('"'), F.transform(extracted_cells, _unquote)
    ).otherwise(split_cells)


def parse_pipe_header(record: Column) -> Column:
    """Parse a pipe-delimited header into column names, stripping surrounding whitespace and stray quotes."""
    return F.transform(
        cells(record, "|"), lambda name: text(F.btrim(trimmed(name), F.lit('"')))
    )


def parse_pipe_values(record: Column) -> Column:
    """Parse a pipe-delimited record into trimmed values. Missing and blank values become null."""
    return F.transform(cells(record, "|"), lambda cell: text(unless_missing(cell)))


def _unquote(cell: Column) -> Column:
    unquoted = F.regexp_replace(cell, rf'\A"({_QUOTED_CONTENT_PATTERN})"?', "$1")
    return F.when(
        cell.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(cell)
