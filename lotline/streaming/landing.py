"""Streaming ingestion of delivered files into landing tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.parallel import run_concurrently
from lotline.sinks.versioned import VersionedTable
from lotline.sources import deliveries
from lotline.sources.layouts import FILE_LAYOUTS
from lotline.streaming.jobs import StreamJob
from lotline.workspace import scratch_folder

LEDGER_SCHEMA = "file_path string, layout string, verdict string, n_records bigint"


class LandingZone:
    """One string-typed landing table per layout, plus a ledger of every loaded or rejected file.

    A batch's ledger entry is written after its records and acts as the commit marker that makes them visible.
    A retried batch writes only the tables that the first attempt did not commit.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        self._ledger = VersionedTable(spark, f"{root}/ledger")

    def job(self, files_df: DataFrame) -> StreamJob:
        """Build a job that ingests a stream of files. The job's result is the ledger."""
        return StreamJob(
            self._spark,
            files_df.writeStream.foreachBatch(self.land),
            self._root,
            self.ledger,
        )

    def land(self, files_df: DataFrame, batch_id: int) -> None:
        """Decode a micro-batch of files once and append the records from files with a valid header."""
        if self._ledger.has(batch_id):
            return
        decoded_df = deliveries.read_file_lines(
            files_df.select("file_path", "layout", "file_format", "sheet", "file_bytes")
        )
        lines_df = decoded_df.select(
            "file_path", "layout", "record_no", "verdict", "fields"
        )
        with scratch_folder(self._spark, "landing-batch") as staging_dir:
            self._append(deliveries.stage_lines(lines_df, staging_dir), batch_id)

    def ledger(self) -> DataFrame:
        """Return one row per file with its layout, header validation result and ingested record count."""
        return self._ledger.read(LEDGER_SCHEMA)

    def records(self, layout: str) -> DataFrame:
        """Read the landing table for ``layout``, including each record's ``file_path`` and ``record_no``."""
        columns_ddl = ", ".join(
            f"{name} string" for name in FILE_LAYOUTS[layout].columns
        )
        return self._table(layout).read(
            f"file_path string, record_no bigint, {columns_ddl}",
            self._ledger.versions(),
        )

    def _append(self, staged_df: DataFrame, batch_id: int) -> None:
        layout_rows = (
            staged_df.filter(F.col("part").isin(*FILE_LAYOUTS))
            .select("layout")
            .distinct()
            .collect()
        )
        run_concurrently(
            self._spark,
            lambda layout: self._table(layout).commit_batch(
                deliveries.extract_staged_table(staged_df, layout), batch_id
            ),
            [row.layout for row in layout_rows],
        )
        ledger_df = staged_df.groupBy("file_path", "layout", "verdict").agg(
            F.count("fields").alias("n_records")
        )
        self._ledger.commit(batch_id, ledger_df)

    def _table(self, layout: str) -> VersionedTable:
        return VersionedTable(self._spark, f"{self._root}/landing/{layout}")
