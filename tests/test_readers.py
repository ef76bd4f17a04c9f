"""Tests for the XLSX, CSV and pipe-delimited readers. The malformed inputs are synthetic."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotline.plans import files as jobs
from lotline.session import temporarily
from lotline.sources import deliveries
from lotline.sources.files import read_input
from lotline.sources.layouts import LAYOUTS, HeaderError
from lotline.sources.workbooks import iter_sheet_rows
from tests import plain_files
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_file_row,
    make_file_content,
    raw,
    rows,
    read_table_rows,
    make_workbook,
)


def read_sheet(*args) -> dict:
    return dict(iter_sheet_rows(*args))


def open_delivery_files(spark, file_format, contents, layout="scoped"):
    files = [
        make_file_row(path, layout, file_format, content)
        for path, content in contents.items()
    ]
    return deliveries.read_file_lines(raw(spark, "delivery_files", *files), file_format)


def cells(lines_df):
    return {
        (r.file_path, r.record_no, r.column_name): r.cell
        for r in deliveries.explode_cells(lines_df).collect()
    }


def get_unreadable_paths(lines_df):
    return {
        row.file_path
        for row in deliveries.select_headers(lines_df)
        .filter("verdict = 'unreadable'")
        .collect()
    }


def test_csv_cell_values_are_preserved(spark):
    valid_csv = '\ufeff a ,,"c"\r\n\r\n007," x,\r\n""y"" ",NA\n\nsix 5" pipe\r\n"NA", NA ,"é"'.encode()
    malformed_files = {
        "empty": b"\n",
        "latin": b"a\n\xe9",
        "open": b'a\n"x\ny\n',
        "long": b"a,b\n1,2\n1,2,\n",
    }
    lines_df = open_delivery_files(
        spark, "csv", {"sound": valid_csv, **malformed_files}
    )
    assert get_unreadable_paths(lines_df) == set(malformed_files)
    assert cells(lines_df) == {
        ("sound", 1, "a"): "007",
        ("sound", 1, None): ' x,\r\n"y" ',
        ("sound", 2, "a"): 'six 5" pipe',
        ("sound", 3, None): " NA ",
        ("sound", 3, "c"): "é",
    }


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('ab ,"\n|é', max_size=5), min_size=2, max_size=3),
        min_size=20,
        max_size=30,
    )
)
def test_csv_round_trip(spark, records):
    content = io.StringIO()
    csv.writer(content).writerows([list("xyz"), *records])
    expected = {
        ("f", n, name): cell
        for n, row in enumerate(records, 1)
        for name, cell in zip("xyz", row)
        if cell
    }
    assert (
        cells(open_delivery_files(spark, "csv", {"f": content.getvalue().encode()}))
        == expected
    )


def test_large_files_and_cells_are_not_truncated(spark):
    long_cell = 'say "x",\n' * 50_000
    content = "a,b\n" + '1,"2"\n' * 100_000 + '"' + long_cell.replace('"', '""') + '"\n'
    cells_df = deliveries.explode_cells(
        open_delivery_files(spark, "csv", {"f": content.encode()})
    )
    assert cells_df.selectExpr("count(*)", "max_by(cell, record_no)").first() == (
        200_001,
        long_cell,
    )
    partition_counts_df = (
        cells_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 50_000


def test_pipe_lines_with_extra_fields_are_skipped_but_counted(spark):
    content = (
        b'"A "| "B"\r\n"x|""y"""|\xa0Pe\xf1a \n\n1|2|3\nshort\n" "|NULL\n"open|end\n'
    )
    lines_df = open_delivery_files(spark, "pipe", {"f": content, "empty": b"\r\n"})
    assert get_unreadable_paths(lines_df) == {"empty"}
    assert cells(lines_df) == {
        ("f", 1, "A"): 'x|"y"',
        ("f", 1, "B"): "Peña",
        ("f", 3, "A"): "short",
        ("f", 5, "A"): "open|end",
    }


def test_positional_file_ignores_its_first_line(spark):
    body = b"001|2026| 5 \n" + b"|" * 10 + b"\n|\n"
    lines_df = open_delivery_files(
        spark,
        "pipe",
        {"quote": b'"Asmt|Tax\n' + body, "blank": b"\n" + body},
        "certified_values",
    )
    df = deliveries.extract_layout_table(lines_df, "certified_values").select(
        "file_path", "record_no", "asmt", "land", "hox"
    )
    expected = [(1, "001", "5", None), (3, None, None, None)]
    assert set(df.collect()) == {
        (path, *record) for path in ("quote", "blank") for record in expected
    }


def test_building_columns_are_resolved_by_name(spark):
    header = "|".join(
        ["Remarks", *reversed(LAYOUTS["prop_char"].columns), "FIREPLACE "]
    ).upper()
    contents = {
        "wide": f"{header}\nr|W{'|' * 12}|001|later|surplus\nr|1\n".encode(),
        "lacking": b"Asmt\n001\n",
    }
    df = deliveries.extract_layout_table(
        open_delivery_files(spark, "pipe", contents, "prop_char"), "prop_char"
    )
    assert collect_by_key(df, "record_no", "asmt", "fireplace") == {
        1: ("001", "W"),
        2: (None, "1"),
    }


def test_workbook_cells_are_converted_to_strings():
    expected_by_xml = {
        '<c t="s"><v>0</v></c>': " 007 ",
        '<c t="s"><v>1</v></c>': "rich text",
        '<c t="inlineStr"><is><t>a_x000D_b</t></is></c>': "a\rb",
        '<c t="str"><f>A1</f><v>formula</v></c>': "formula",
        '<c t="e"><v>#REF!</v></c>': None,
        '<c t="b"><v>1</v></c>': "True",
        "<c><v>221.0</v></c>": "221",
        "<c><v>0.14000000000000001</v></c>": "0.14",
        "<c><v>1E-7</v></c>": "0.0000001",
        "<c><v>1.2E+20</v></c>": "120000000000000000000",
        '<c s="1"><v>41774</v></c>': "2014-05-15 00:00:00",
        '<c s="2"><v>41774.529166666667</v></c>': "2014-05-15 12:42:00",
        '<c s="3"><v>12</v></c>': "12",
    }
    sheet = (
        f'<row>{"".join(expected_by_xml)}</row><row r="7"><c r="AB7"><v>1</v></c></row>'
    )
    shared_strings = [
        "<t> 007 </t>",
        "<r><t>rich </t></r><r><t>text</t></r><rPh><t>reading aid</t></rPh>",
    ]
    content = make_workbook(
        {"Notes": [["x"]], "Roll": sheet},
        shared_strings,
        [14, "yyyy-mm-dd hh:mm", '0 "days";[Red]0'],
    )
    assert (
        read_sheet(content, "Roll")
        == read_sheet(content, 1)
        == {1: [*expected_by_xml.values()], 7: [None] * 27 + ["1"]}
    )
    assert read_sheet(content) == {1: ["x"]}


def test_workbook_supports_1904_date_system():
    sheets = {"Roll": '<row><c s="1"><v>1</v></c></row>'}
    content = make_workbook(
        sheets, formats=[14], book_settings='<workbookPr date1904="1"/>'
    )
    assert read_sheet(content) == {1: ["1904-01-02 00:00:00"]}


def test_corrupt_workbook_yields_no_rows_and_does_not_fail_the_read(spark):
    valid_workbook = make_workbook(
        {"Roll": [[" A "], ["N/A", "beyond"], *[[str(n)] for n in range(2, 2501)]]}
    )
    unclosed_row_workbook = make_workbook(
        {"Roll": "<row><c><v>1</v></c></row>" * 9 + "<row>"}
    )
    corrupt_files = {
        "cut": valid_workbook[:-30],
        "text": b"a,b",
        "late": unclosed_row_workbook,
    }
    lines_df = open_delivery_files(
        spark, "xlsx", {"sound": valid_workbook, **corrupt_files}
    )
    assert get_unreadable_paths(lines_df) == set(corrupt_files)
    assert cells(lines_df) == {("sound", 1, None): "beyond"} | {
        ("sound", n, "A"): str(n) for n in range(2, 2501)
    }


def test_header_validation(spark):
    def make_header_file(layout, transform=list):
        return (
            layout,
            "csv",
            ",".join(transform(LAYOUTS[layout].columns)).upper().encode(),
        )

    cases = {
        "exact": (make_header_file("secured_roll"), "ok", None),
        "swapped": (make_header_file("secured_roll", reversed), "header drift", None),
        "renamed": (
            make_header_file(
                "secured_roll", lambda names: ["book", "page", *names[2:]]
            ),
            "header drift",
            "mapb,pg",
        ),
        "stray": (
            make_header_file(
                "unsecured_roll", lambda names: [" ", *names, "Unnamed: 45"]
            ),
            "ok",
            None,
        ),
        "extra": (
            make_header_file("tax_rates", lambda names: ["note", *reversed(names)]),
            "ok",
            None,
        ),
        "short": (
            make_header_file("tax_rates", lambda names: names[1:-1]),
            "missing columns",
            "components,county",
        ),
        "positional": (("certified_values", "pipe", b'"junk'), "ok", None),
        "unknown layout": (("minutes", "csv", b"a"), "ok", None),
        "fixed width": (("secured_roll", "txt", b"a"), "unsupported", None),
        "empty": (("certified_values", "pipe", b""), "unreadable", None),
    }
    files_df = raw(
        spark,
        "delivery_files",
        *[make_file_row(path, *case[0]) for path, case in cases.items()],
    )
    results_df = deliveries.validate_files(files_df)
    assert collect_by_key(results_df, "file_path", "verdict", "absent_columns") == {
        path: case[1:] for path, case in cases.items()
    }


@pytest.mark.parametrize(
    ("job", "file_format"),
    [
        (jobs.read_csv_deliveries, "csv"),
        (jobs.read_pipe_deliveries, "pipe"),
        (jobs.read_workbook_deliveries, "xlsx"),
    ],
)
def test_cell_readers_match_reference_parser(spark, large_dir, job, file_format):
    expected = {
        (
            file["file_path"],
            record_no,
            column_no,
            dict(enumerate(parsed[0], 1)).get(column_no),
            cell,
        )
        for file in read_table_rows(large_dir, "delivery_files")
        if file["file_format"] == file_format
        and file["layout"] not in ("certified_values", "prop_char")
        if (parsed := plain_files.parse(file))
        for record_no, record in parsed[1].items()
        for column_no, cell in enumerate(record, 1)
        if cell is not None
    }
    actual = [tuple(row.values()) for row in rows(job(spark, large_dir))]
    assert len(actual) == len(expected) and set(actual) == expected


@pytest.mark.parametrize(
    ("job", "layout"),
    [
        (jobs.read_positional_values, "certified_values"),
        (jobs.read_projected_buildings, "prop_char"),
    ],
)
def test_table_readers_match_reference_parser(spark, large_dir, job, layout):
    expected = [
        {"file_path": file["file_path"], "record_no": record_no, **record}
        for file in read_table_rows(large_dir, "delivery_files")
        if file["layout"] == layout and plain_files.verdict(file)[0] == "ok"
        for record_no, record in plain_files.table(file).items()
    ]
    assert_same_rows(rows(job(spark, large_dir)), expected)


def test_header_validation_matches_reference_parser(spark, large_dir):
    expected = {
        file["file_path"]: plain_files.verdict(file)
        for file in read_table_rows(large_dir, "delivery_files")
    }
    assert (
        collect_by_key(
            jobs.check_delivery_headers(spark, large_dir),
            "file_path",
            "verdict",
            "absent_columns",
        )
        == expected
    )


@pytest.fixture
def small_splits(spark):
    with temporarily(spark, {"spark.sql.files.maxPartitionBytes": "2048"}):
        yield


@pytest.mark.parametrize(
    ("file_format", "options"),
    [
        ("csv", {}),
        ("csv", {"multiline": False}),
        ("pipe", {}),
        ("xlsx", {"sheet": "Roll"}),
    ],
)
def test_read_input_preserves_row_order_across_splits(
    spark, tmp_path, small_splits, file_format, options
):
    records = [
        {"resourceid": 'Peña, "x"|y', "code": f"{n:04}", "descr": "N/A"}
        for n in range(500)
    ]
    (tmp_path / "a").write_bytes(
        make_file_content("scoped", file_format, *records[:100])
    )
    (tmp_path / "b").write_bytes(
        make_file_content("scoped", file_format, *records[100:])
    )
    df = read_input(spark, str(tmp_path), "scoped", file_format, **options)
    assert rows(df.orderBy("row_no").drop("row_no")) == [
        {**record, "descr": None} for record in records
    ]


@pytest.mark.parametrize("file_format", ["csv", "pipe", "xlsx"])
def test_read_input_rejects_mismatched_header(spark, tmp_path, file_format):
    (tmp_path / "file").write_bytes(
        make_file_content("scoped", file_format, {"code": "1"})
    )
    with pytest.raises(HeaderError, match="missing columns.*landusecode"):
        read_input(spark, str(tmp_path / "file"), "land_use", file_format)


def test_read_input_handles_ragged_rows(spark, tmp_path):
    def write_and_read(name, content, layout, file_format, *columns):
        (tmp_path / name).write_bytes(content)
        return (
            read_input(spark, str(tmp_path / name), layout, file_format)
            .orderBy("row_no")
            .select(*columns)
            .collect()
        )

    short_row_csv = b"\xef\xbb\xbf Code ,descr,resourceid,\n1\n"
    assert write_and_read("short", short_row_csv, "scoped", "csv", "code", "descr") == [
        ("1", None)
    ]
    assert write_and_read(
        "wide", b"\ncode|descr|resourceid\n1|a|r|x\n2\n", "scoped", "pipe", "code"
    ) == [("2",)]
    assert write_and_read(
        "values", b'"Asmt|Tax\n001|2026|5\n', "certified_values", "pipe", "asmt", "land"
    ) == [("001", "5")]
    with pytest.raises(Exception, match="longer than the header"):
        write_and_read(
            "long", b"code,descr,resourceid\n1,a,r,x\n", "scoped", "csv", "code"
        )
    with pytest.raises(ValueError, match="unsupported format"):
        write_and_read("other", b"", "scoped", "dbf")


@pytest.mark.parametrize(
    ("layout", "file_format", "contents"),
    [
        (
            "scoped",
            "csv",
            [
                b"code,descr,resourceid\n" * 2 + b",,\n",
                b'DESCR,Code,ResourceID,x\r\n5" a,"b""",NA,\r\n',
            ],
        ),
        ("scoped", "csv", [b'code,descr,resourceid\r\n"a\r\nb"\r\n\r\nc']),
        (
            "scoped",
            "pipe",
            [
                b"code|descr|resourceid\n" * 2 + b"||\n",
                b"\nDESCR|CODE|RESOURCEID\r\n\xf1| 1 \r\n",
            ],
        ),
        (
            "certified_values",
            "pipe",
            [b"001|2026|5\n001|2026|5\n002|2026|7\n||\n", b"\n003\n"],
        ),
    ],
)
def test_read_input_matches_delivery_table_reader(
    spark, tmp_path, layout, file_format, contents
):
    for name, content in zip("ab", contents):
        (tmp_path / name).write_bytes(content)
    delivery_df = deliveries.extract_layout_table(
        open_delivery_files(spark, file_format, dict(zip("ab", contents)), layout),
        layout,
    )
    expected = rows(
        delivery_df.orderBy("file_path", "record_no").drop("file_path", "record_no")
    )
    disk_df = read_input(spark, str(tmp_path), layout, file_format)
    assert (
        len(expected) >= 2
        and rows(disk_df.orderBy("row_no").drop("row_no")) == expected
    )


def test_quoted_line_breaks_in_pipe_files_require_multiline_option(spark, tmp_path):
    long_cell = "ñ\n" * 700_000 + "end"
    (tmp_path / "a").write_bytes(
        f'code|descr|resourceid\n1|"a &\nb"|r\n2|"{long_cell}"|r\n3|c|r|too many'.encode(
            "latin-1"
        )
    )
    multiline_df = read_input(spark, str(tmp_path), "scoped", "pipe", multiline=True)
    assert collect_by_key(multiline_df, "code", "descr") == {
        "1": "a &\nb",
        "2": long_cell,
    }
    assert (
        read_input(spark, str(tmp_path), "scoped", "pipe")
        .orderBy("row_no")
        .first()
        .descr
        == "a &"
    )


@pytest.mark.parametrize(
    ("record", "fault"),
    [(b"\xf1,a", "not UTF-8"), (b'1,"open\n', "ends inside quotes")],
)
def test_read_input_fails_on_malformed_csv_record(spark, tmp_path, record, fault):
    (tmp_path / "a").write_bytes(b"code,descr,resourceid\n" + record)
    with pytest.raises(Exception, match=fault):
        read_input(spark, str(tmp_path), "scoped", "csv").collect()
