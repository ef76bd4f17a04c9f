"""Tests for publishing rolls: storage layout, reruns, failures and restarts."""

import json
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotline import cli
from lotline.plans import cleaning_sql, publishing, publishing_sql, quality_sql
from lotline.plans.datasets import Datasets
from lotline.publishing import catalog, ingest, years
from lotline.rolls.curation import ROLL_KINDS
from lotline.rolls.legends import CODE_COLUMNS
from lotline.session import temporarily
from lotline.sinks.roll_store import RollStore
from lotline.sinks.versioned import VersionedTable
from tests import plain_files
from tests.support import (
    TABLES,
    make_arrow_table,
    assert_same_rows,
    make_box_ring,
    collect_by_key,
    make_file_row,
    make_file_content,
    has,
    key,
    make_parcel,
    query,
    raw,
    rows,
    read_table_rows,
    encode_wkb,
    write_tables,
)


def list_parquet_files(directory) -> list[Path]:
    return sorted(Path(directory).rglob("*.parquet"))


def assert_every_source_is_sorted(root) -> None:
    source_dirs = list(Path(root).rglob("source_name=*"))
    assert source_dirs
    for source_dir in source_dirs:
        columns = [
            pq.ParquetFile(path).read(["apn_normalized"])[0]
            for path in list_parquet_files(source_dir)
        ]
        keys = [apn or "~" for column in columns for apn in column.to_pylist()]
        assert keys == sorted(keys), source_dir


def make_skewed_roll(spark, source_name: str, num_rows: int):
    """Build a roll in which a third of the rows share one key and a few have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN '5' WHEN id % 50 != 1 THEN string(hash(id)) END AS apn_normalized"
    roll_df = spark.range(num_rows).selectExpr(
        "'c' AS county", "2026L AS roll_year", "-id AS row_no", key_expr
    )
    return roll_df.withColumn("source_name", F.lit(source_name))


def test_rolls_are_sorted_across_files_in_bounded_row_groups(spark, tmp_path):
    store = RollStore(spark, str(tmp_path), row_group_rows=500)
    roll_df = make_skewed_roll(spark, "s", 20_000)
    with temporarily(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        store.write(roll_df)
    files = [
        pq.ParquetFile(path) for path in list_parquet_files(store.path("c", 2026, "s"))
    ]
    assert max(file.metadata.num_rows for file in files) < 5_000
    assert (
        max(
            file.metadata.row_group(n).num_rows
            for file in files
            for n in range(file.num_row_groups)
        )
        == 500
    )
    sort_keys = [
        (r["apn_normalized"] or "~", r["row_no"])
        for file in files
        for r in file.read().to_pylist()
    ]
    assert sort_keys == sorted(sort_keys)
    positions = collect_by_key(
        store.read_positions(roll_df.schema), "row_no", "stored_position"
    )
    assert positions == {
        row_no: position for position, (_, row_no) in enumerate(sort_keys, 1)
    }


def test_wide_roll_is_read_and_sorted_in_bounded_partitions_on_one_core(
    spark, tmp_path
):
    make_skewed_roll(spark, "s", 400_000).write.option(
        "parquet.block.row.count.limit", 10_000
    ).parquet(f"{tmp_path}/in")
    extra_columns = {f"cell_{n}": F.col("row_no").cast("string") for n in range(40)}
    roll_df = spark.read.parquet(f"{tmp_path}/in").withColumns(
        {**extra_columns, "reader": F.spark_partition_id()}
    )
    single_core_conf = {
        "spark.sql.shuffle.partitions": 1,
        "spark.sql.files.minPartitionNum": 1,
        "spark.sql.files.openCostInBytes": 0,
    }
    with temporarily(spark, single_core_conf):
        RollStore(spark, f"{tmp_path}/out").write(roll_df)
    files = [
        pq.ParquetFile(path).read(["row_no", "reader"]).to_pydict()
        for path in list_parquet_files(tmp_path / "out")
    ]
    assert max(len(file["row_no"]) for file in files) < 160_000
    assert (
        max(
            Counter(
                partition_id for file in files for partition_id in file["reader"]
            ).values()
        )
        < 160_000
    )
    assert sorted(-row_no for file in files for row_no in file["row_no"]) == list(
        range(400_000)
    )
    assert_every_source_is_sorted(tmp_path / "out")


def test_rerun_overwrites_only_its_source_partition(spark, tmp_path):
    store = RollStore(spark, str(tmp_path))
    special_name = "a/b=c: 100% [é]*"

    def count_by_source():
        return dict(
            store.read("source_name string").groupBy("source_name").count().collect()
        )

    assert count_by_source() == {}
    store.write(
        make_skewed_roll(spark, "007", 5).union(
            make_skewed_roll(spark, special_name, 7)
        )
    )
    store.write(make_skewed_roll(spark, "007", 3).union(make_skewed_roll(spark, "", 2)))
    assert count_by_source() == {"007": 3, special_name: 7, "": 2}
    for name, count in count_by_source().items():
        assert make_skewed_roll(spark, name, 1).select(store.path_column()).first()[
            0
        ] == store.path("c", 2026, name)
        assert store.read_source(("c", 2026, name), "row_no bigint").count() == count
    with pytest.raises(Exception, match="lost"):
        store.write(
            make_skewed_roll(spark, "007", 9).withColumn(
                "x", F.expr("if(row_no < -7, raise_error('lost'), 1)")
            )
        )
    store.write(
        make_skewed_roll(spark, special_name, 0), expected=[("c", 2026, special_name)]
    )
    assert count_by_source() == {"007": 3, "": 2}


def test_catalog_rebuilds_all_or_one_source_and_rejects_unknown_name(
    spark, tiny_dir, tmp_path
):
    calls = rows(publishing.run_source_catalog(spark, tiny_dir, str(tmp_path)))
    assert_every_source_is_sorted(tmp_path)
    row_counts = {
        "sacramento": sum(
            row["roll_year"] == 2026
            for row in read_table_rows(tiny_dir, "secured_roll")
        ),
        "sacramento_2026_unsecured": len(read_table_rows(tiny_dir, "unsecured_roll")),
        "placer": Datasets(spark, tiny_dir).placer_base.count(),
    }
    expected_by_call = {
        1: (set(row_counts), 200),
        2: ({"sacramento_2026_unsecured"}, 200),
        3: (set(), None),
    }
    assert {tuple(row.values()) for row in calls} == {
        (call_no, name, name in names, status, row_count)
        for call_no, (names, status) in expected_by_call.items()
        for name, row_count in row_counts.items()
    }


FILE_CATALOG = """
[[source]]
name = "homes"
kind = "secured"
roll_year = 2027
cutoff = 2027-01-15
inputs.secured_roll = { path = "roll 2027.xlsx", sheet = "Roll" }
inputs.transfer_list = "deeds.csv"
inputs.parcel_shapes = "shapes.parquet"
inputs.tax_rates = { path = "rates.txt", format = "pipe" }

[[source]]
name = "boats"
kind = "unsecured"
roll_year = 2027
inputs.unsecured_roll = "boats.csv"
"""


def test_cli_builds_file_catalog_and_skips_failing_source(spark, tmp_path, capsys):
    sale = {
        "parcel_number": key(1),
        "event_dt": "261220",
        "stamp_conv": "450000",
        "tax_code": "FULL",
    }
    contents = {
        "catalog.toml": FILE_CATALOG.encode(),
        "roll 2027.xlsx": make_file_content(
            "secured_roll",
            "xlsx",
            make_parcel(1, land_use_code="A1F", tax_rate_area="03169"),
        ),
        "deeds.csv": make_file_content("transfer_list", "csv", sale),
        "rates.txt": make_file_content(
            "tax_rates", "pipe", {"tra": "03-169", "total_rate_pct": "1.1"}
        ),
        "boats.csv": make_file_content(
            "unsecured_roll", "csv", make_parcel(1, boat_value="-5")
        ),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    shapes = make_arrow_table(
        "parcel_shapes", [{"apn": key(1), "geometry": encode_wkb("Point", (1.5, 2.0))}]
    )
    pq.write_table(shapes.drop_columns("row_no"), tmp_path / "shapes.parquet")
    command = [
        "build",
        "--catalog",
        f"{tmp_path}/catalog.toml",
        str(tmp_path),
        f"{tmp_path}/out",
    ]

    assert cli.main(command) == 0
    response = json.loads(capsys.readouterr().out)
    assert response["written"] == [
        f"{tmp_path}/out/county=sacramento/roll_year=2027/source_name=homes"
    ]
    assert all(
        rule in response["failed"]["boats"]
        for rule in ("missing_apn", "negative_boat_value")
    )
    [row] = rows(spark.read.parquet(f"{tmp_path}/out"))
    has(
        row, land_use_desc="Condominium", last_sale_price=450000, total_tax_rate_pct=1.1
    )
    assert json.loads(row["geometry"]) == {"type": "Point", "coordinates": [1.5, 2.0]}

    assert cli.main([*command, "--source", "boats"]) == 1
    assert json.loads(capsys.readouterr().out)["status_code"] == 500
    with pytest.raises(SystemExit):
        cli.main([*command, "--source", "nowhere"])


def test_cli_publishes_directory_with_custom_options(spark, tmp_path, capsys):
    assessment = {
        "asmtstatus": "A",
        "asmt": "001",
        "feeparcel": "001",
        "currentdocdate": "2011-12-30T10:00:00",
    }
    records = {"asmt_master": [{**assessment, "assesseename": "ANN &\nBO"}]}
    (tmp_path / "in").mkdir()
    for layout in ROLL_KINDS["assembled"].needs:
        (tmp_path / f"in/{layout}_1.txt").write_bytes(
            make_file_content(layout, "pipe", *records.get(layout, []))
        )
    options = [
        "--year",
        "2025",
        "--quoted-line-breaks",
        "--date-form",
        "yyyy-MM-dd'T'HH:mm:ss",
    ]
    command = ["publish", f"{tmp_path}/in", f"{tmp_path}/out", *options]
    assert cli.main(command) == 0
    response = json.loads(capsys.readouterr().out)
    has(
        response,
        path=f"{tmp_path}/out/county=placer/roll_year=2025/source_name=placer",
        rows_written=1,
    )

    (tmp_path / "in/asmt_master_2.txt").write_bytes(
        make_file_content("asmt_master", "pipe", assessment)
    )
    assert cli.main(command) == 1 and "duplicate_apn" in capsys.readouterr().out
    [row] = rows(spark.read.parquet(response["path"]))
    assert (row["owner_name"], str(row["last_ownership_transfer_date"])) == (
        "Ann &\nBo",
        "2011-12-30",
    )


def test_example_file_catalog_matches_default_table_catalog(spark, tiny_dir, tmp_path):
    example_catalog = catalog.load_catalog(
        Path(__file__).parents[1] / "examples/county_files.toml"
    )
    for layout, input_spec in [
        item for source in example_catalog.values() for item in source.inputs.items()
    ]:
        path = tmp_path / input_spec.path.replace("*", "1")
        path.parent.mkdir(parents=True, exist_ok=True)
        if layout == "parcel_shapes":
            path.write_bytes(Path(tiny_dir, "parcel_shapes.parquet").read_bytes())
        elif layout in CODE_COLUMNS:
            entries = [
                entry
                for entry in read_table_rows(tiny_dir, "code_lists")
                if entry["list_name"] == layout
            ]
            path.write_bytes(
                make_file_content(
                    layout,
                    "pipe",
                    *[{**e, CODE_COLUMNS[layout]: e["code"]} for e in entries],
                )
            )
        else:
            records = [
                record
                for record in read_table_rows(tiny_dir, layout)
                if record.get("roll_year", 2026) == 2026
            ]
            path.write_bytes(
                make_file_content(layout, input_spec.file_format, *records)
            )
    report = catalog.run_catalog(
        spark, str(tmp_path), f"{tmp_path}/out", catalog=example_catalog
    )
    assert not report.failed
    # Exclude decoded columns: the example uses the built-in code lists, while the tables supply their own.
    decoded_columns = {
        "sacramento": ["land_use_desc"],
        "placer": ["situs_city", "address"],
    }
    for name, source in catalog.load_catalog().items():
        actual_df = spark.read.parquet(report.written[name].path).drop(
            "row_no", *decoded_columns.get(name, [])
        )
        assert_same_rows(
            rows(actual_df),
            rows(catalog.curate(spark, source, tiny_dir).rows[actual_df.columns]),
        )


def test_undecodable_geometry_blocks_write_but_returns_rows(spark, tmp_path, caplog):
    input_dir = write_tables(
        tmp_path / "in",
        asmt_master=[{"asmtstatus": "A", "asmt": "001", "feeparcel": "001"}],
        parcel_shapes=[
            {
                "apn": "001",
                "geometry": encode_wkb("Polygon", [make_box_ring(0, 0, 1, 1)])[:-1],
            }
        ],
    )
    assert (
        publishing.curate_assembled_roll(spark, input_dir, f"{tmp_path}/out").count()
        == 1
    )
    assert "shapes.undecodable_outline (1)" in caplog.text
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("path", "location"),
    [
        ("a/b.csv", "root/a/b.csv"),
        ("/b.csv", "/b.csv"),
        ("s3a://x/b.csv", "s3a://x/b.csv"),
        ("D:/b.csv", "D:/b.csv"),
    ],
)
def test_only_relative_paths_resolve_against_source_root(path, location):
    assert catalog.Input.parse(path).location("root/") == location


def reference_curate_source(
    files: list[dict], code_lists: list[dict]
) -> tuple[str, list[dict]]:
    """Return one source's expected status and roll, using the reference file parser and the jobs' SQL."""
    kind = ROLL_KINDS[files[0]["source_kind"]]
    year = files[0]["roll_year"]
    verdicts = {plain_files.verdict(file)[0] for file in files}
    layouts = {file["layout"] for file in files}
    if verdicts & {"unsupported", "unreadable"} or not layouts >= set(kind.needs):
        return "unreadable", []
    if verdicts != {"ok"}:
        return "bad_header", []
    tables = defaultdict(
        list,
        code_lists=[entry for entry in code_lists if entry["list_name"] not in layouts],
    )
    for file in files:
        for record in plain_files.table(file).values():
            if (layout := file["layout"]) in CODE_COLUMNS:
                tables["code_lists"].append(
                    {
                        "list_name": layout,
                        "code": record.pop(CODE_COLUMNS[layout]),
                        **record,
                    }
                )
            else:
                tables[layout].append(record)
    connection = duckdb.connect()
    for name in TABLES:
        connection.from_arrow(make_arrow_table(name, tables[name])).create(name)
    roll_sql, validation_sql = {
        "secured": (
            f"FROM ({cleaning_sql.SECURED_ROWS}) LEFT JOIN ({cleaning_sql.CLEAN_TRANSFERS}) USING (apn_normalized) "
            f"LEFT JOIN ({cleaning_sql.CLEAN_TAX_RATES}) USING (tax_rate_area)",
            f"SELECT passed FROM ({quality_sql.CHECK_ROLLS}) UNION "
            f"SELECT passed FROM ({quality_sql.CHECK_SIDE_TABLES}) WHERE dataset != 'all_transfers'",
        ),
        "unsecured": (publishing_sql.CURATE_UNSECURED_ROLL, quality_sql.CHECK_ROLLS),
        "assembled": (
            publishing_sql.ASSEMBLED_ROLL_WITHOUT_OUTLINES,
            f"FROM ({quality_sql.CHECK_ASSEMBLED_ROLL}) WHERE scope = 'roll'",
        ),
    }[kind.name]
    if not all(rule["passed"] for rule in query(connection, validation_sql)):
        return "invalid", []
    return "written", [
        {**row, "roll_year": year} for row in query(connection, roll_sql)
    ]


@pytest.fixture(scope="module")
def sources_one_by_one(rough_dir):
    files_by_source = defaultdict(list)
    for file in sorted(
        read_table_rows(rough_dir, "delivery_files"), key=lambda file: file["file_path"]
    ):
        files_by_source[file["source_name"]].append(file)
    return {
        name: reference_curate_source(files, read_table_rows(rough_dir, "code_lists"))
        for name, files in files_by_source.items()
    }


def test_bulk_ingest_matches_per_source_reference(spark, rough_dir, sources_one_by_one):
    def compute_metrics(roll):
        non_null_counts = [
            sum(row.get(name) is not None for row in roll)
            for name in ("last_sale_price", "total_tax_rate_pct")
        ]
        return (
            len(roll),
            sum(row["total_assessed_value"] or 0 for row in roll),
            *non_null_counts,
        )

    assert {
        tuple(row)
        for row in publishing.ingest_delivered_sources(spark, rough_dir).collect()
    } == {
        (name, status, *(compute_metrics(roll) if status == "written" else [None] * 4))
        for name, (status, roll) in sources_one_by_one.items()
    }


def test_resumed_ingest_matches_uninterrupted_ingest(
    spark, rough_dir, sources_one_by_one, tmp_path
):
    resumed_df = publishing.resume_stopped_ingest(spark, rough_dir, str(tmp_path))
    assert_every_source_is_sorted(tmp_path)
    expected = [
        {
            column: {**row, "source_name": name}.get(column)
            for column in resumed_df.columns
        }
        for name, (_, roll) in sources_one_by_one.items()
        for row in roll
    ]
    assert_same_rows(rows(resumed_df), expected)


def make_accounts_file(path: str, *boat_values: str, **overrides) -> dict:
    content = make_file_content(
        "unsecured_roll",
        "csv",
        *[make_parcel(1, parsu="1", boat_value=value) for value in boat_values],
    )
    return make_file_row(
        path,
        "unsecured_roll",
        "csv",
        content,
        **{"source_kind": "unsecured", **overrides},
    )


def test_ingested_roll_is_sorted_regardless_of_input_order(spark, tmp_path):
    descending_csv = make_file_content(
        "secured_roll", "csv", *[make_parcel(number) for number in range(2_500, 0, -1)]
    )
    files_df = raw(
        spark,
        "delivery_files",
        *[
            make_file_row(f"{name}/a", "secured_roll", "csv", descending_csv)
            for name in "xy"
        ],
    )
    ingest.ingest(files_df, None, RollStore(spark, str(tmp_path)))
    assert_every_source_is_sorted(tmp_path)


@pytest.mark.parametrize(
    "job",
    [
        publishing.backfill_roll_years,
        publishing.quarantine_bad_rows,
        publishing.lookup_parcels_by_key,
    ],
)
def test_yearly_jobs_write_sorted_rolls(spark, tmp_path, job):
    descending_parcels = [make_parcel(number // 2) for number in range(60, 0, -1)]
    job(
        spark,
        write_tables(tmp_path / "in", secured_roll=descending_parcels),
        f"{tmp_path}/out",
    )
    assert_every_source_is_sorted(tmp_path / "out")


def test_sources_succeed_or_fail_independently(spark, tmp_path):
    def make_csv_file(source, layout, *records):
        return make_file_row(
            f"{source}/{layout}",
            layout,
            "csv",
            make_file_content(layout, "csv", *records),
        )

    def make_characteristics_file(path, bedrooms):
        record = {"parcel_number": key(1), "number_of_bedrooms": bedrooms}
        return make_file_row(
            path,
            "parcel_characteristics",
            "xlsx",
            make_file_content("parcel_characteristics", "xlsx", record),
        )

    files = [
        *[
            make_csv_file(source, "secured_roll", make_parcel(1, land="5"))
            for source in ("bare", "split", "keyless", "drifted")
        ],
        {**make_characteristics_file("split/b", "4"), "roll_year": 1999},
        {**make_characteristics_file("split/a", "3"), "roll_year": 2025},
        make_csv_file("empty", "secured_roll"),
        make_csv_file("keyless", "parcel_characteristics"),
        make_file_row("drifted/rates", "tax_rates", "csv", b"tra\n"),
        make_csv_file("headless", "tax_rates"),
        make_accounts_file("strange/a", "1", source_kind="mineral"),
    ]
    store = RollStore(spark, str(tmp_path))
    outcomes = collect_by_key(
        ingest.ingest(raw(spark, "delivery_files", *files), None, store), "source_name"
    )
    assert collect_by_key(
        ingest.summarize_stored_sources(store),
        "source_name",
        "status",
        "n_rows",
        "total_value",
        "rows_with_sale",
    ) == {
        "bare": ("written", 1, 5, 0),
        "split": ("written", 1, 5, 0),
        "empty": ("written", 0, 0, 0),
        "keyless": ("invalid", None, None, None),
        "drifted": ("bad_header", None, None, None),
        "headless": ("unreadable", None, None, None),
        "strange": ("unreadable", None, None, None),
    }
    has(outcomes["keyless"], reason="characteristics.no_keys", path=None)
    has(outcomes["headless"], reason="no file for secured_roll")
    has(outcomes["split"], path=store.path("sacramento", 2025, "split"))
    assert spark.read.parquet(outcomes["split"]["path"]).first().bedrooms == 3


def test_every_failed_source_is_logged_with_its_reason(spark, tmp_path, caplog):
    files_df = raw(
        spark,
        "delivery_files",
        *[make_accounts_file(f"s{n}/a", "-1") for n in range(300)],
    )
    ingest.ingest(files_df, None, RollStore(spark, str(tmp_path)))
    assert all(
        f"s{n}: invalid: roll.negative_boat_value" in caplog.text for n in range(300)
    )


def test_crash_before_commit_hides_batch_and_resume_reprocesses_only_that_batch(
    spark, tmp_path, monkeypatch
):
    files_df = raw(
        spark,
        "delivery_files",
        *[make_accounts_file(f"s{n}/a", "1", "2") for n in range(4)],
    )
    store = RollStore(spark, str(tmp_path))

    def count_committed_rows():
        committed_df = store.read_finished(
            "county string, roll_year bigint, source_name string"
        )
        return dict(committed_df.groupBy("source_name").count().collect())

    def simulate_crash(*_):
        raise ConnectionError("stopped")

    first_batch = ingest.ingest(
        files_df, None, store, sources_per_batch=2, stop_after_batches=1
    ).collect()
    first_batch_files = [list_parquet_files(outcome.path) for outcome in first_batch]
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(RollStore, "record", simulate_crash)
        ingest.ingest(files_df, None, store, resume=True)
    assert len(first_batch) == 2 and count_committed_rows() == {
        outcome.source_name: 2 for outcome in first_batch
    }

    ingest.ingest(files_df, None, store, resume=True)
    assert count_committed_rows() == {f"s{n}": 2 for n in range(4)}
    assert [
        list_parquet_files(outcome.path) for outcome in first_batch
    ] == first_batch_files

    ingest.ingest(
        raw(
            spark,
            "delivery_files",
            make_accounts_file("s0/a"),
            make_accounts_file("s1/a", "-1"),
        ),
        None,
        store,
    )
    assert count_committed_rows() == {"s1": 2, "s2": 2, "s3": 2}


def test_quarantine_keeps_raw_values_and_is_cleared_by_valid_rerun(spark, tmp_path):
    invalid_dir = write_tables(
        tmp_path / "a",
        secured_roll=[
            make_parcel(1, land=" -5 "),
            make_parcel(1, land="6"),
            make_parcel(1),
            {},
        ],
    )
    assert collect_by_key(
        publishing.quarantine_bad_rows(spark, invalid_dir, f"{tmp_path}/out"),
        "row_no",
        "disposition",
        "reasons",
    ) == {
        1: ("rejected", "negative_land_value,negative_total_assessed_value"),
        2: ("accepted", None),
        3: ("duplicate", None),
        4: ("rejected", "missing_apn"),
    }
    assert collect_by_key(
        spark.read.parquet(f"{tmp_path}/out/_quarantine/rows"), "row_no", "land"
    ) == {1: " -5 ", 3: None, 4: None}
    valid_dir = write_tables(tmp_path / "b", secured_roll=[make_parcel(1)])
    rerun_df = publishing.quarantine_bad_rows(spark, valid_dir, f"{tmp_path}/out")
    assert collect_by_key(rerun_df, "row_no", "disposition") == {1: "accepted"}


def test_failed_backfill_year_preserves_existing_data(spark, tmp_path):
    first_dir = write_tables(
        tmp_path / "a",
        secured_roll=[make_parcel(1, roll_year=y, land="1") for y in range(2024, 2027)],
    )
    second_dir = write_tables(
        tmp_path / "b",
        secured_roll=[
            make_parcel(1, roll_year=2025, land="-1"),
            make_parcel(1, land="9"),
        ],
    )
    publishing.backfill_roll_years(spark, first_dir, f"{tmp_path}/out")
    report_df = publishing.backfill_roll_years(spark, second_dir, f"{tmp_path}/out")
    assert collect_by_key(report_df, "roll_year", "status", "total_value") == {
        2025: ("failed", 0),
        2026: ("written", 9),
    }
    assert collect_by_key(
        spark.read.parquet(f"{tmp_path}/out"), "roll_year", "land_value"
    ) == {2024: 1, 2025: 1, 2026: 9}


def test_merge_resumes_after_interruption_and_is_idempotent(spark, tmp_path):
    owners_by_year = {
        2023: [(1, "A"), (2, "B"), (3, "C")],
        2025: [(1, "D")],
        2026: [(1, None), (2, "E")],
    }
    roll = [
        make_parcel(number, owner=owner, roll_year=year)
        for year, owners in owners_by_year.items()
        for number, owner in owners
    ]
    parcels_df = Datasets(
        spark, write_tables(tmp_path / "in", secured_roll=roll)
    ).yearly_parcels
    table = VersionedTable(spark, f"{tmp_path}/out")
    years.merge_years(parcels_df, [2023], table)
    (tmp_path / "out/version_2025_stopped").mkdir()
    (tmp_path / "out/version_2025_stopped/part-0.parquet").write_bytes(b"half written")
    assert years.merge_years(parcels_df, [], table).count() == 3

    merged = collect_by_key(
        years.merge_years(parcels_df, owners_by_year, table),
        "apn_normalized",
        "first_year",
        "last_year",
        "owner_name",
    )
    assert merged == {
        key(1): (2023, 2026, None),
        key(2): (2023, 2026, "E"),
        key(3): (2023, 2023, "C"),
    }
    files_before = list_parquet_files(tmp_path / "out")
    years.merge_years(parcels_df, owners_by_year, table)
    assert list_parquet_files(tmp_path / "out") == files_before
