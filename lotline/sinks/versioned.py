"""Versioned tables that commit whole Parquet directories atomically, so readers never see partial writes."""

import posixpath
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from lotline.workspace import glob_paths, read_parquet_dirs

BATCHES_PER_SNAPSHOT = 16


@dataclass(frozen=True)
class VersionedTable:
    """Append-only table of numbered, immutable versions under ``root``.

    Each write attempt uses its own directory and is committed once Spark writes the ``_SUCCESS`` marker.
    """

    spark: SparkSession
    root: str

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return sorted(self._folders())

    def has(self, version: int) -> bool:
        """Return whether ``version`` is committed."""
        return bool(self._folders(version))

    def commit(self, version: int, df: DataFrame) -> None:
        """Write ``df`` as ``version``, which must not already be committed."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.root}/version_{version}_{uuid.uuid4().hex}")

    def commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch as a version unless it is a replay. Compatible with ``foreachBatch``."""
        if self.has(batch_id):
            # The batch is already committed, but it must still be evaluated for the streaming state to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.commit(batch_id, batch_df)

    def read(
        self, schema: StructType | str, versions: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the given versions (all by default), skipping any that are not committed."""
        version_dirs = self._folders()
        selected_versions = (
            version_dirs.keys() if versions is None else version_dirs.keys() & versions
        )
        return read_parquet_dirs(
            self.spark, [version_dirs[version] for version in selected_versions], schema
        )

    def _folders(self, version: int | str = "*") -> dict[int, str]:
        success_markers = glob_paths(
            self.spark, f"{self.root}/version_{version}_*/_SUCCESS"
        )
        return {
            int(path.split("_")[-2]): path
            for path in map(posixpath.dirname, success_markers)
        }


class UpsertTable:
    """Merge-on-read table for streaming upserts. A batch's rows for a key replace all earlier rows for that key.

    Each batch is stored as its own version, so write cost scales with batch size and replays are
    idempotent. By default, every 16 batches are compacted into a snapshot, every 16 snapshots into a
    larger one, and so on. This tiered compaction keeps write and read amplification logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ):
        self._changes = VersionedTable(spark, f"{root}/changes")
        self._snapshots = VersionedTable(spark, f"{root}/snapshots")
        self._schema = StructType(list(schema)).add("_batch", LongType())
        self._keys = keys
        self._batches_per_snapshot = batches_per_snapshot

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch and write a snapshot if one is due. Compatible with ``foreachBatch``."""
        self._changes.commit_batch(
            batch_df.withColumn("_batch", F.lit(batch_id).cast("long")), batch_id
        )
        if (span := self._span(batch_id)) > 1 and not self._snapshots.has(batch_id):
            self._snapshots.commit(batch_id, self._merged(since=batch_id + 1 - span))

    def read(self) -> DataFrame:
        """Read the table as of its last committed batch."""
        return self._merged().drop("_batch")

    def _span(self, batch_id: int) -> int:
        """Return the number of batches covered by the snapshot ending at ``batch_id``."""
        span = 1
        while (batch_id + 1) % (span * self._batches_per_snapshot) == 0:
            span *= self._batches_per_snapshot
        return span

    def _merged(self, since: int = 0) -> DataFrame:
        committed_snapshots = set(self._snapshots.versions())
        snapshot_ids = []
        change_ids = []
        batch_id = max(self._changes.versions(), default=-1)
        while batch_id >= since:
            (snapshot_ids if batch_id in committed_snapshots else change_ids).append(
                batch_id
            )
            batch_id -= self._span(batch_id) if batch_id in committed_snapshots else 1
        df = self._changes.read(self._schema, change_ids).unionByName(
            self._snapshots.read(self._schema, snapshot_ids)
        )
        recency_rank = F.rank().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("_batch"))
        )
        return df.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")
