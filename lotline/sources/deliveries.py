"""Parse source files, stored one per row, into headers and records.

A *file table* has ``FILE_SCHEMA``. A task decodes a file, validates its header and splits it into *pages* of
records. The pages are repartitioned across the cluster, so that one large file does not cause task skew, and
only then exploded into *lines*: one row per record, plus a record 0 that represents the file itself.
"""

from collections.abc import Callable, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.columns import decode, let, alias_columns, null_if_empty
from lotline.functions.text import text
from lotline.operators.fields import with_column_no_inline
from lotline.parallel import get_shuffle_partitions
from lotline.sources import delimited
from lotline.sources.layouts import (
    FILE_LAYOUTS,
    UNNAMED_PREFIX,
    Layout,
    HeaderMatchMode,
)
from lotline.sources.tables import repartition_if_configured
from lotline.sources.workbooks import read_sheet_pages

FILE_SCHEMA = (
    "file_path string, source_name string, source_kind string, roll_year bigint, "
    "layout string, file_format string, sheet string, file_bytes binary"
)
RECORDS_PER_PAGE = 1_000


def read_file_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of source files."""
    return repartition_if_configured(
        spark.read.schema(FILE_SCHEMA).parquet(path), "file_path"
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Validate each file and return one row per file, dropping ``sheet`` and ``file_bytes`` and adding:

    * ``problem``: the read error, if any;
    * ``header``: the trimmed column names, null where blank;
    * the columns from ``validate_headers``, with a ``verdict`` of ``unsupported`` for an unknown format.
    """
    return _read_pages(files).filter("page_no = 0").drop("page_no", "records")


def read_file_lines(files: DataFrame, format_filter: str | None = None) -> DataFrame:
    """Read the lines of all files, or of those matching ``format_filter``. An unreadable file yields only record 0.

    Each line has the columns from ``validate_files``, its ``record_no``, its ``cells`` (null where missing) and
    the columns added by ``parse_records``.
    """
    pages = _read_pages(files, format_filter).repartition(
        get_shuffle_partitions(files.sparkSession), "file_path", "page_no"
    )
    return parse_records(pages.select("*", F.inline("records"))).drop(
        "page_no", "records", "record"
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Split each ``record`` of validated files into ``cells``, unless already split, and add ``fields``.

    A pipe-delimited line with more fields than its header is dropped, unless the layout allows it. ``fields`` holds
    the values in layout column order. It is null if the file is not ``ok``, and for a line with no values, except
    in a pipe-delimited file with fixed columns.
    """
    has_extra_cells = F.expr(
        "(file_format = 'pipe' AND array_size(cells) > array_size(header)) IS TRUE"
    )
    should_keep = ~has_extra_cells | _layout_matches(
        lambda layout: layout.keeps_long_lines
    )
    return (
        with_column_no_inline(records, "cells", _parse_cells())
        .filter(should_keep)
        .withColumn("fields", _extract_layout_fields())
        .drop("positions")
    )


def validate_headers(files: DataFrame) -> DataFrame:
    """Validate each file's ``header`` against its ``layout``.

    ``verdict`` is the first match among ``unreadable`` (``problem`` is set), ``header drift``
    (exact layouts), ``missing columns`` (other layouts) and ``ok``; a positional layout's header is not
    checked. ``absent_columns`` lists the missing columns, and ``positions`` holds the zero-based index of
    each layout column, using the first occurrence of a duplicate name.
    """
    return files.withColumns(_header_validation_fields())


def select_headers(lines: DataFrame) -> DataFrame:
    """Return the header line (record 0) of each file."""
    return lines.filter("record_no = 0")


def explode_cells(lines: DataFrame) -> DataFrame:
    """Return one row per non-null cell: ``file_path, record_no, column_no, column_name, cell``."""
    exploded = lines.select(
        "file_path",
        "record_no",
        "header",
        F.posexplode("cells").alias("position", "cell"),
    )
    return exploded.filter("cell IS NOT NULL").selectExpr(
        "file_path",
        "record_no",
        "position + 1L AS column_no",
        "get(header, position) AS column_name",
        "cell",
    )


def extract_layout_table(
    lines: DataFrame,
    layout: str,
    passthrough_columns: Sequence[str] = ("file_path", "record_no"),
) -> DataFrame:
    """Return one layout's records as string columns, preceded by ``passthrough_columns``."""
    layout_lines = lines.filter((F.col("layout") == layout) & F.isnotnull("fields"))
    return layout_lines.select(*passthrough_columns, *_field_columns(layout))


def stage_lines(
    lines: DataFrame, staging_dir: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write lines to Parquet and read them back, so files are decoded once however many tables they feed.

    Headers and each layout's records go to separate ``part`` partitions, so ``select_staged_headers`` and
    ``extract_staged_table`` can prune the rest.
    """
    layout_partition = F.when(
        F.col("layout").isin(*FILE_LAYOUTS), F.col("layout")
    ).otherwise("others")
    staged = lines.filter("record_no = 0 OR fields IS NOT NULL").drop("header", "cells")
    staged = staged.withColumn(
        "part", F.when(F.col("record_no") == 0, "headers").otherwise(layout_partition)
    )
    staged.write.parquet(staging_dir, partitionBy=[*partition_by, "part"])
    return lines.sparkSession.read.schema(staged.schema).parquet(staging_dir)


def select_staged_headers(staged: DataFrame) -> DataFrame:
    """Return each file's header line from the staged ``headers`` partition."""
    return staged.filter("part = 'headers'")


def extract_staged_table(
    staged: DataFrame,
    layout: str,
    passthrough_columns: Sequence[str] = ("file_path", "record_no"),
) -> DataFrame:
    """Apply ``extract_layout_table`` to the layout's staged partition."""
    return extract_layout_table(
        staged.filter(F.col("part") == layout), layout, passthrough_columns
    )


def _read_pages(files: DataFrame, format_filter: str | None = None) -> DataFrame:
    """Read files into validated pages. Each entry in ``records`` holds an unparsed ``record`` or parsed ``cells``."""
    readers = {
        "csv": _read_csv_pages,
        "pipe": _read_pipe_pages,
        "xlsx": _read_workbook_pages,
    }
    page_dfs = [
        readers[name](files.filter(F.col("file_format") == name))
        for name in ([format_filter] if format_filter else readers)
    ]
    validated = validate_headers(reduce(DataFrame.unionByName, page_dfs))
    if format_filter:
        return validated
    unsupported_files = files.filter(~F.col("file_format").isin(*readers)).drop(
        "sheet", "file_bytes"
    )
    unsupported_pages = unsupported_files.selectExpr(
        "*",
        "file_format AS problem",
        "'unsupported' AS verdict",
        "0 AS page_no",
        "array(struct(0L AS record_no)) AS records",
    )
    return validated.unionByName(unsupported_pages, allowMissingColumns=True)


def _read_csv_pages(files: DataFrame) -> DataFrame:
    return _read_text_pages(files, _csv_parsing_steps())


def _read_pipe_pages(files: DataFrame) -> DataFrame:
    return _read_text_pages(files, _pipe_parsing_steps())


def _read_workbook_pages(files: DataFrame) -> DataFrame:
    return read_sheet_pages(files, RECORDS_PER_PAGE).withColumn(
        "header", F.transform("header", lambda name: text(name))
    )


@cache
def _csv_parsing_steps() -> dict[str, Column]:
    content = F.col("_content")
    header = F.col("header")
    return {
        "_content": delimited.decode_utf8(F.col("file_bytes")),
        "_records": delimited.split_csv_records(content),
        "header": F.transform(
            delimited.cells(F.get("_records", 0), ","), lambda name: text(name)
        ),
        "problem": F.when(content.isNull(), "not UTF-8")
        .when(header.isNull(), "no header")
        .when(
            ~delimited.is_valid_csv(content, F.size(header)),
            "an open quote or an over-long record",
        ),
    }


@cache
def _pipe_parsing_steps() -> dict[str, Column]:
    """Build the pipe parsing expressions. Positional layouts always replace the first line with their own header."""
    content = delimited.decode_latin1(F.col("file_bytes"))
    first_line_pattern = F.lit(r"\A(?=[\r\n]*+[^\r\n])[^\n]*")
    repaired = F.regexp_replace(
        content, first_line_pattern, F.array_join(_expected_columns(), "|")
    )
    return {
        "_records": delimited.lines(
            F.when(_is_positional(), repaired).otherwise(content)
        ),
        "header": delimited.parse_pipe_header(F.get("_records", 0)),
        "problem": F.when(F.isnull("header"), "no header"),
    }


def _read_text_pages(files: DataFrame, steps: dict[str, Column]) -> DataFrame:
    file_columns = [*files.drop("sheet", "file_bytes").columns, "problem", "header"]
    for name, expr in steps.items():
        files = files.withColumn(name, expr)
    page_size = RECORDS_PER_PAGE
    pages_sql = f"transform(sequence(1, size(_records), {page_size}), start -> slice(_records, start, {page_size}))"
    record_sql = f"(bigint(page_no) * {page_size} + place AS record_no, record, cast(NULL AS array<string>) AS cells)"
    pages = files.selectExpr(
        *file_columns,
        f"posexplode(if(problem IS NULL, {pages_sql}, array(array('')))) AS (page_no, page)",
    )
    return pages.selectExpr(
        *file_columns,
        "page_no",
        f"transform(page, (record, place) -> {record_sql}) AS records",
    )


@cache
def _parse_cells() -> Column:
    record = F.col("record")
    untrimmed = F.transform(
        F.coalesce("cells", delimited.cells(record, ",")), delimited.unless_missing
    )
    values = F.when(
        F.col("file_format") == "pipe", delimited.parse_pipe_values(record)
    ).otherwise(untrimmed)
    return F.when(F.col("record_no") > 0, values)


@cache
def _header_validation_fields() -> dict[str, Column]:
    names = F.transform("header", lambda name: F.coalesce(F.lower(name), F.lit("")))
    named_columns = F.filter(
        names, lambda name: (name != "") & ~name.startswith(UNNAMED_PREFIX)
    )
    actual_columns = F.when(
        _layout_matches(lambda layout: layout.drops_unnamed), named_columns
    ).otherwise(names)
    missing = null_if_empty(
        F.array_join(F.sort_array(F.array_except(_expected_columns(), names)), ",")
    )
    requires_exact_match = _layout_matches(
        lambda layout: layout.match is HeaderMatchMode.EXACT
    )
    verdict = (
        F.when(F.isnotnull("problem"), "unreadable")
        .when(_is_positional(), "ok")
        .when(
            requires_exact_match & (actual_columns != _expected_columns()),
            "header drift",
        )
        .when(missing.isNotNull(), "missing columns")
        .otherwise("ok")
    )
    matched_positions = let(
        names,
        lambda header: F.transform(
            _expected_columns(), lambda name: F.array_position(header, name) - 1
        ),
    )
    return {
        "verdict": verdict,
        "absent_columns": F.when(F.isnull("problem") & ~_is_positional(), missing),
        "positions": F.when(
            _is_positional(), F.transform(_expected_columns(), lambda _, index: index)
        ).otherwise(matched_positions),
    }


@cache
def _extract_layout_fields() -> Column:
    has_fixed_columns = _is_positional() | _layout_matches(
        lambda layout: layout.keeps_long_lines
    )
    is_record = (has_fixed_columns & (F.col("file_format") == "pipe")) | F.exists(
        "cells", lambda cell: cell.isNotNull()
    )
    fields = F.transform("positions", lambda position: F.get("cells", position))
    return F.when(F.expr("record_no > 0 AND verdict = 'ok'") & is_record, fields)


@cache
def _field_columns(layout: str) -> list[Column]:
    return alias_columns(
        {
            name: F.get("fields", index)
            for index, name in enumerate(FILE_LAYOUTS[layout].columns)
        }
    )


@cache
def _expected_columns() -> Column:
    """The column names of each row's layout; none for an unknown layout."""
    columns_by_layout = {
        name: " ".join(layout.columns) for name, layout in FILE_LAYOUTS.items()
    }
    return F.coalesce(
        F.split(decode(F.col("layout"), columns_by_layout), " "), F.array()
    )


def _is_positional() -> Column:
    return _layout_matches(lambda layout: layout.match is HeaderMatchMode.POSITION)


def _layout_matches(predicate: Callable[[Layout], bool]) -> Column:
    return F.col("layout").isin(
        [name for name, layout in FILE_LAYOUTS.items() if predicate(layout)]
    )
