"""Utilities for starting, draining and replaying streaming jobs."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lotline.parallel import run_concurrently
from lotline.session import temporarily
from lotline.sinks.versioned import UpsertTable, VersionedTable
from lotline.workspace import glob_paths

# Streaming state is never evicted, so store it on disk rather than on the JVM heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer, its root directory for checkpoints and output, and a function to read its result."""

    spark: SparkSession
    writer: DataStreamWriter
    root: str
    result: Callable[[], DataFrame]

    def start(self, **trigger_options) -> StreamingQuery:
        """Start the query, resuming from its checkpoint, if any. Options are passed to ``DataStreamWriter.trigger``.

        The first run fixes the number of state partitions at the session's shuffle partition count, and uses the
        RocksDB state store unless the session configures a provider.
        """
        missing_conf = {
            key: value
            for key, value in ROCKSDB_STATE_CONF.items()
            if self.spark.conf.get(key, None) is None
        }
        with temporarily(self.spark, missing_conf):
            return (
                self.writer.option("checkpointLocation", f"{self.root}/progress")
                .trigger(**trigger_options)
                .start()
            )

    def drain(self) -> None:
        """Process all available input, then stop."""
        self.start(availableNow=True).awaitTermination()


def build_upsert_job(
    aggregated_df: DataFrame, key_cols: Sequence[str], root: str
) -> StreamJob:
    """Build a job that upserts a streaming aggregation into a table, writing only the keys changed in each batch."""
    table = UpsertTable(
        aggregated_df.sparkSession, f"{root}/table", aggregated_df.schema, key_cols
    )
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return StreamJob(aggregated_df.sparkSession, writer, root, table.read)


def replay(
    build_job: Callable[..., StreamJob], root: str, *source_dfs: DataFrame
) -> DataFrame:
    """Replay static DataFrames, one stream each, through the job created by ``build_job`` and return its result.

    Rows are hash-partitioned into three batches on their first column, so they arrive heavily out of
    order. The job processes the first two and stops. It is then rebuilt and resumes from its checkpoint
    to process the third, simulating recovery from an outage.

    Batches are staged under ``root``. A rerun with the same root resumes without delivering any batch twice.
    """
    for num_batches in (REPLAY_BATCHES - 1, REPLAY_BATCHES):
        job = build_job(
            *[
                _stage_replay_batches(df, f"{root}/inbox_{index}", num_batches)
                for index, df in enumerate(source_dfs)
            ]
        )
        job.drain()
    return job.result()


def _stage_replay_batches(df: DataFrame, input_dir: str, num_batches: int) -> DataFrame:
    """Ensure ``num_batches`` batches are staged in ``input_dir`` and return a stream reading about one per trigger."""
    spark = df.sparkSession
    staging_table = VersionedTable(spark, input_dir)
    batch_id_col = F.pmod(F.xxhash64(df.columns[0]), F.lit(REPLAY_BATCHES))
    pending_ids = sorted(set(range(num_batches)) - set(staging_table.versions()))
    run_concurrently(
        spark,
        lambda batch_id: staging_table.commit(
            batch_id, df.filter(batch_id_col == batch_id)
        ),
        pending_ids,
    )
    files_per_trigger = max(
        1, math.ceil(len(glob_paths(spark, f"{input_dir}/*/part-*")) / num_batches)
    )
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", files_per_trigger
    )
    return reader.parquet(input_dir, recursiveFileLookup=True)
