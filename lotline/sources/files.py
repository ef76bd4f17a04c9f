"""Read raw tables directly from workbooks and text files on any file system Spark supports.

Each reader takes a file, directory or glob, validates every file's header against the layout, and
returns the layout's columns as strings with a ``row_no`` that orders rows by file and position. Headers and
cells are parsed with the same rules that ``deliveries`` applies to file tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.text import text
from lotline.operators.joins import lookup_join
from lotline.sources import delimited, deliveries
from lotline.sources.layouts import LAYOUTS, HeaderError, HeaderMatchMode
from lotline.sources.tables import read_table
from lotline.workspace import materialize, materialize_as_parquet


def read_csv(
    spark: SparkSession, path: str, layout: str, multiline: bool = True
) -> DataFrame:
    """Read UTF-8 CSV files.

    Short records are padded. A record that is too long, is not UTF-8 or has an unclosed quote fails the read.
    Pass ``multiline=False`` if no cell contains a line break, so Spark can split large files across tasks.
    """
    content = _read_records(spark, path, ",", multiline).withColumn(
        "record", delimited.decode_utf8(F.col("record"))
    )
    records = materialize_as_parquet(
        content.filter("record IS DISTINCT FROM ''"), "records"
    )
    record = F.col("record")
    header = F.transform(delimited.cells(record, ","), lambda name: text(name))
    lines = _parse_data_lines(records, header, path, layout, "csv")
    error_reason = (
        F.when(record.isNull(), "is not UTF-8")
        .when(delimited.has_unclosed_quote(record), "ends inside quotes")
        .when(F.size("cells") > F.size("header"), "is longer than the header")
    )
    raise_error = F.raise_error(
        F.format_string("%s: a record %s", "file_path", error_reason)
    )
    validated = lines.withColumn(
        "fields", F.when(error_reason.isNull(), F.col("fields")).otherwise(raise_error)
    )
    return deliveries.extract_layout_table(validated, layout, ["row_no"])


def read_pipe(
    spark: SparkSession, path: str, layout: str, multiline: bool = False
) -> DataFrame:
    """Read pipe-delimited Latin-1 files, which Spark splits across tasks by line.

    With ``multiline``, quoted cells may span lines, and one task streams each file to find record boundaries. A
    positional layout is always read by line, because its header contains an unclosed quote.
    """
    is_positional = LAYOUTS[layout].match is HeaderMatchMode.POSITION
    content = _read_records(spark, path, "|", multiline and not is_positional)
    records = materialize_as_parquet(
        content.withColumn("record", delimited.decode_latin1(F.col("record"))),
        "records",
    )
    if is_positional:
        header = F.lit(list(LAYOUTS[layout].columns))
    else:
        records = records.filter("record != ''")
        header = delimited.parse_pipe_header(F.col("record"))
    return deliveries.extract_layout_table(
        _parse_data_lines(records, header, path, layout, "pipe"), layout, ["row_no"]
    )


def read_workbooks(
    spark: SparkSession, path: str, layout: str, sheet: str | int = 0
) -> DataFrame:
    """Read one sheet from each workbook, selected by name or zero-based index.

    Workbooks are not splittable, so each is decoded once by a single task and its rows are then repartitioned.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("path AS file_path", "content AS file_bytes")
    )
    lines = deliveries.read_file_lines(
        files.select(
            "*", F.lit(sheet).alias("sheet"), *_file_metadata_columns(layout, "xlsx")
        ),
        "xlsx",
    )
    numbered = lines.drop("header", "cells").withColumn(
        "row_no", F.struct("file_path", "record_no")
    )
    decoded = materialize(numbered)
    _require_valid_headers(deliveries.select_headers(decoded), path)
    return deliveries.extract_layout_table(decoded, layout, ["row_no"])


READERS = {
    "parquet": read_table,
    "csv": read_csv,
    "pipe": read_pipe,
    "xlsx": read_workbooks,
}


def read_input(
    spark: SparkSession, path: str, layout: str, file_format: str, **options
) -> DataFrame:
    """Read a raw table with the reader for ``file_format``."""
    if file_format not in READERS:
        raise ValueError(
            f"unsupported format {file_format!r}; known are {', '.join(READERS)}"
        )
    return READERS[file_format](spark, path, layout, **options)


def _read_records(
    spark: SparkSession, path: str, separator: str, multiline: bool
) -> DataFrame:
    """Return ``file_path, row_no, record``, where ``record`` is the raw bytes without the line ending.

    Positions are only comparable within one scan, so the result must be materialized before it is reused.
    """
    if multiline:
        # Use Spark's parser only to find record boundaries. Multi-cell records land in the corrupt record column as is.
        options = {
            "sep": separator,
            "escape": '"',
            "lineSep": "\n",
            "encoding": "ISO-8859-1",
            "columnPruning": False,
        }
        reader = spark.read.options(
            multiLine=True, columnNameOfCorruptRecord="raw", **options
        )
        scan = reader.schema("sole string, raw string").csv(path)
        requoted = F.concat(
            F.lit('"'),
            F.replace(F.rtrim("sole", F.lit("\r")), F.lit('"'), F.lit('""')),
            F.lit('"'),
        )
        record = F.encode(
            F.coalesce("raw", F.nullif(requoted, F.lit('""')), F.lit("")), "ISO-8859-1"
        )
    else:
        scan = spark.read.text(path, lineSep="\n")
        record = F.col("value").cast("binary")
    position = F.monotonically_increasing_id().alias("position")
    row_no = F.struct("_metadata.file_path", "_metadata.file_block_start", position)
    numbered = scan.select(
        "_metadata.file_path", row_no.alias("row_no"), record.alias("record")
    )
    return numbered.withColumn(
        "record",
        F.expr("substring(record, 1, length(record) - int(endswith(record, X'0D')))"),
    )


def _parse_data_lines(
    records: DataFrame, header: Column, path: str, layout: str, file_format: str
) -> DataFrame:
    """Validate the ``header`` parsed from each file's first record, and return the remaining records as lines."""
    first_record = F.min_by("record", "row_no").alias("record")
    first_records = records.groupBy("file_path").agg(
        F.min("row_no").alias("first"), first_record
    )
    headers = first_records.select(
        "file_path",
        "first",
        header.alias("header"),
        *_file_metadata_columns(layout, file_format),
    )
    files = materialize_as_parquet(
        deliveries.validate_headers(
            headers.withColumn("problem", F.when(F.isnull("header"), "not UTF-8"))
        ),
        "headers",
    )
    _require_valid_headers(files, path)
    data_records = lookup_join(records, files, ["file_path"], "inner").filter(
        "row_no != first"
    )
    return deliveries.parse_records(
        data_records.selectExpr(
            "*", "1 AS record_no", "cast(NULL AS array<string>) AS cells"
        )
    )


def _file_metadata_columns(layout: str, file_format: str) -> list[Column]:
    return [F.lit(layout).alias("layout"), F.lit(file_format).alias("file_format")]


def _require_valid_headers(headers: DataFrame, path: str) -> None:
    results = headers.select(
        "file_path", "verdict", F.coalesce("problem", "absent_columns")
    )
    first_result = results.orderBy(F.col("verdict") == "ok", "file_path").first()
    if first_result is None:
        raise HeaderError(f"{path}: no header")
    if first_result.verdict != "ok":
        raise HeaderError(": ".join(filter(None, first_result)))
