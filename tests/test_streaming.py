"""Streaming tests for late-arriving data, restarts and micro-batch replay."""

import datetime

import pyarrow.parquet as pq
import pytest

from lotline.sinks.versioned import UpsertTable, VersionedTable
from lotline.sources.deliveries import read_file_table
from lotline.sources.layouts import FILE_LAYOUTS
from lotline.streaming import deeds
from lotline.streaming.jobs import replay
from lotline.streaming.landing import LandingZone
from lotline.workspace import glob_paths, get_shared_dir
from tests import plain_files
from tests.executions import executions
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    collect_by_key,
    make_file_row,
    make_file_content,
    make_df,
    raw,
    rows,
    read_table_rows,
)


class FileStreamSource:
    """A streaming source for one raw table, backed by a directory of Parquet files."""

    def __init__(self, spark, source_dir, table_name):
        source_dir.mkdir()
        self.folder, self.table = source_dir, table_name
        self.stream = spark.readStream.schema(
            spark.createDataFrame(make_arrow_table(table_name, [])).schema
        ).parquet(str(source_dir))

    def add(self, *records):
        pq.write_table(
            make_arrow_table(self.table, records),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


def make_deed(row_no, parcel_number, event_date, **cells):
    defaults = {
        "event_pg": "7",
        "stamp_conv": "100",
        "tax_code": "FULL",
        "grantee": "Made Up Buyer",
    }
    return {
        **defaults,
        "row_no": row_no,
        "parcel_number": parcel_number,
        "event_dt": event_date,
        **cells,
    }


def crash_after_commit(monkeypatch, job):
    """Fail a job between the sink commit and the checkpoint commit, so Spark replays the batch on restart."""
    original_commit = VersionedTable.commit

    def commit_and_crash(*args):
        original_commit(*args)
        raise ConnectionError("lost")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(VersionedTable, "commit", commit_and_crash)
        job.drain()


def test_late_individual_sale_replaces_group_sale_and_replay_is_idempotent(
    spark, tmp_path, monkeypatch
):
    source = FileStreamSource(spark, tmp_path / "in", "transfer_list")
    job = deeds.best_sales(source.stream, f"{tmp_path}/job")
    source.add(
        make_deed(1, "A", "251201", multi_parcel="2"), make_deed(5, "B", "250101")
    )
    job.drain()
    assert collect_by_key(job.result(), "apn_normalized", "row_no") == {"A": 1, "B": 5}
    source.add(
        make_deed(9, "A", "990101"),
        make_deed(3, "B", "250101"),
        make_deed(10, "C", "260115"),
    )
    crash_after_commit(monkeypatch, job)
    source.add(make_deed(11, "B", "240101"))
    job.drain()
    assert collect_by_key(job.result(), "apn_normalized", "row_no", "n_qualifying") == {
        "A": (9, 2),
        "B": (3, 3),
    }


def test_duplicate_deed_is_emitted_once_despite_batch_replay(
    spark, tmp_path, monkeypatch
):
    source = FileStreamSource(spark, tmp_path / "in", "transfer_list")
    parcels_df = make_df(spark, "apn_normalized string", ("A",))
    job = deeds.enriched_transfers(source.stream, parcels_df, f"{tmp_path}/job")
    source.add(make_deed(1, "A", "250101", event_pg=None), make_deed(2, "B", "PEND"))
    crash_after_commit(monkeypatch, job)
    source.add(make_deed(3, "a", "250101", event_pg=" "), make_deed(4, "B", "690101"))
    job.drain()
    assert collect_by_key(job.result(), "apn_normalized", "on_roll") == {
        "A": True,
        "B": False,
    }


def test_group_deal_status_updates_across_batches(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", "transfer_list")
    job = deeds.group_deals(source.stream, f"{tmp_path}/job")
    for parcel_numbers, status in (
        (["A", None], "open"),
        (["a", "B"], "complete"),
        (["C"], "excess"),
    ):
        source.add(
            *[
                make_deed(1, parcel_number, "PEND", multi_parcel="0.5")
                for parcel_number in parcel_numbers
            ]
        )
        job.drain()
        assert collect_by_key(
            job.result(), "sale_group_id", "expected_parcels", "deal_status"
        ) == {"PEND7": (2, status)}


def test_late_purchase_in_other_county_merges_two_buyer_sessions(
    spark, tmp_path, monkeypatch
):
    list_source = FileStreamSource(spark, tmp_path / "a", "transfer_list")
    history_source = FileStreamSource(spark, tmp_path / "b", "transfer_history")
    job = deeds.buying_sprees(
        list_source.stream, history_source.stream, f"{tmp_path}/job"
    )
    list_source.add(
        *[make_deed(n, str(n), "250101" if n < 3 else "250129") for n in range(6)],
        make_deed(7, "0", "250129"),
    )
    job.drain()
    assert sorted(collect_by_key(job.result(), "first_date", "n_parcels").values()) == [
        3,
        4,
    ]
    late_purchase = {
        "eventdate": "2025-01-15",
        "doccode": "01",
        "salespricedtt": "5",
        "transfereename": "MADE UP BUYER",
    }
    history_source.add({"asmt": "0", **late_purchase})
    crash_after_commit(monkeypatch, job)
    job.drain()
    assert job.result().collect() == [
        ("MADE UP BUYER", datetime.date(2025, 1, 1), datetime.date(2025, 1, 29), 7, 2)
    ]


def test_purchase_batch_does_not_rescan_history(spark, tmp_path):
    list_source = FileStreamSource(spark, tmp_path / "a", "transfer_list")
    history_source = FileStreamSource(spark, tmp_path / "b", "transfer_history")
    job = deeds.buying_sprees(
        list_source.stream, history_source.stream, f"{tmp_path}/job"
    )
    list_source.add(
        *[
            make_deed(n, str(n), "250101", grantee=f"Buyer {n // 2}")
            for n in range(2000)
        ]
    )
    job.drain()
    list_source.add(
        make_deed(9000, "9000", "250115", grantee="Buyer 7"),
        make_deed(9001, "9001", "250116", grantee="Buyer 8"),
    )
    with executions(spark) as captured_executions:
        query = job.start(availableNow=True)
        query.awaitTermination()
    assert (
        captured_executions
        and sum(execution.rows_scanned for execution in captured_executions) <= 2
    )
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    with executions(spark) as captured_executions:
        assert collect_by_key(job.result(), "buyer", "n_parcels") == {"BUYER 7": 3}
    assert sum(execution.rows_scanned for execution in captured_executions) == 2002


def test_upserts_are_preserved_across_snapshots(spark, tmp_path):
    batches = [
        [("a", 1), (None, 1)],
        [("a", 2), ("a", 3)],
        [("b", 4)],
        [(None, 5)],
        [("b", 6)],
    ]
    batch_dfs = [make_df(spark, "k string, v long", *batch) for batch in batches]
    table = UpsertTable(
        spark, str(tmp_path), batch_dfs[0].schema, ["k"], batches_per_snapshot=2
    )
    assert table.read().isEmpty()
    for batch_id, batch in enumerate(batch_dfs):
        table.upsert(batch, batch_id)
    table.upsert(batch_dfs[0], 4)
    assert sorted(table.read().collect(), key=lambda row: row.v) == [
        ("a", 2),
        ("a", 3),
        (None, 5),
        ("b", 6),
    ]


def test_each_valid_file_is_ingested_exactly_once(spark, rough_dir, tmp_path):
    landing_zone = LandingZone(spark, str(tmp_path))
    files = read_table_rows(rough_dir, "delivery_files")
    ingestion_log_df = replay(
        landing_zone.job,
        str(tmp_path),
        read_file_table(spark, f"{rough_dir}/delivery_files.parquet"),
    )
    status_by_path = {file["file_path"]: plain_files.verdict(file)[0] for file in files}
    records_by_path = {
        file["file_path"]: plain_files.table(file)
        for file in files
        if status_by_path[file["file_path"]] == "ok"
    }
    assert collect_by_key(ingestion_log_df, "file_path", "verdict", "n_records") == {
        path: (status, len(records_by_path.get(path, ())))
        for path, status in status_by_path.items()
    }
    for layout in FILE_LAYOUTS:
        expected = [
            {"file_path": file["file_path"], "record_no": record_no, **record}
            for file in files
            if file["layout"] == layout
            for record_no, record in records_by_path.get(file["file_path"], {}).items()
        ]
        assert_same_rows(rows(landing_zone.records(layout)), expected)


def test_file_batch_replay_is_idempotent(spark, tmp_path):
    landing_zone = LandingZone(spark, str(tmp_path))
    content = make_file_content("scoped", "pipe", {"code": "1"})
    files_df = raw(
        spark,
        "delivery_files",
        *[make_file_row(path, "scoped", "pipe", content) for path in "ab"],
    )
    landing_zone.land(files_df, 0)
    landing_zone.land(files_df, 0)
    assert collect_by_key(landing_zone.records("scoped"), "file_path", "code") == {
        "a": "1",
        "b": "1",
    }
    assert glob_paths(spark, f"{get_shared_dir(spark)}/lotline/landing-batch-*") == []
