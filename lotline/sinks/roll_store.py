"""Store published rolls as key-sorted Parquet, partitioned by county, year and source."""

import logging
import math
import re
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, StructType

from lotline.operators.fields import prevent_inlining
from lotline.operators.joins import lookup_join
from lotline.operators.ranges import find_range_index, compute_range_boundaries
from lotline.operators.ranking import first_per_group, first_per_key
from lotline.parallel import get_shuffle_partitions, run_concurrently
from lotline.session import temporarily
from lotline.sinks.versioned import VersionedTable
from lotline.workspace import exists, materialize, read_parquet_dirs

logger = logging.getLogger(__name__)

PARTITION_COLUMNS = ("county", "roll_year", "source_name")
ROW_GROUP_ROWS = 100_000

# Target in-memory size of each task's partition. A sort that exceeds its memory spills to disk.
RANGE_PARTITION_BYTES = 128 << 20

_MIN_SCAN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"

# By default, Spark launches one file listing task per source directory, up to 10,000 for each year.
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# A source's partition column values.
PartitionKey = tuple[str, int, str]

LEDGER_SCHEMA = (
    "source_name string, county string, roll_year bigint, status string, reason string, path string, "
    "finished_at timestamp"
)

# Characters that Spark escapes as %XX in partition directory names, and its placeholder for empty values.
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class RollStore:
    """Partitioned Parquet store for rolls under ``root/county=.../roll_year=.../source_name=...``.

    Each roll is sorted by ``apn_normalized`` across its files, so a key lookup can use row group
    statistics to prune the scan to a single row group.
    """

    spark: SparkSession
    root: str
    row_group_rows: int = ROW_GROUP_ROWS

    def path(self, county: str, roll_year: int, source_name: str) -> str:
        """Return the partition directory of a source."""
        escaped_name = (
            re.sub(
                _ESCAPED_CHARS_PATTERN,
                lambda match: f"%{ord(match[0]):02X}",
                source_name,
            )
            or _DEFAULT_PARTITION_NAME
        )
        return f"{self.root.rstrip('/')}/county={county}/roll_year={roll_year}/source_name={escaped_name}"

    def path_column(self) -> Column:
        """Return a column expression that computes ``path`` from the partition columns."""
        escaped_chars = F.transform(
            F.split(
                F.regexp_replace("source_name", r"\A\z", _DEFAULT_PARTITION_NAME), ""
            ),
            lambda char: F.when(
                char.rlike(_ESCAPED_CHARS_PATTERN),
                F.format_string("%%%02X", F.ascii(char)),
            ).otherwise(char),
        )
        parts = (
            F.lit(self.root.rstrip("/")),
            "county",
            "roll_year",
            F.array_join(escaped_chars, ""),
        )
        return F.format_string("%s/county=%s/roll_year=%d/source_name=%s", *parts)

    def write(
        self,
        rolls_df: DataFrame,
        expected: Collection[PartitionKey] = (),
        keys_df: DataFrame | None = None,
    ) -> None:
        """Overwrite only the source partitions that have rows in ``rolls_df`` or are listed in ``expected``.

        Rows are range-partitioned by source, key and ``row_no``, which also splits skewed keys. Range boundaries
        are computed from those columns alone, using ``keys_df`` if provided. Spark stages the files and
        commits a source's directory only after all tasks have succeeded.

        The range count scales with row count and width to keep partition size stable. The input is scanned in at
        least as many partitions, because a task that shuffles into hundreds of ranges also buffers its rows in memory.
        """
        keys_df = (
            materialize(rolls_df.select(*PARTITION_COLUMNS, "apn_normalized", "row_no"))
            if keys_df is None
            else keys_df
        )
        row_counts = {
            row[:-1]: row[-1]
            for row in keys_df.groupBy(*PARTITION_COLUMNS).count().collect()
        }
        n_rows = sum(row_counts.values())
        min_partitions = math.ceil(
            n_rows * _estimate_row_bytes(rolls_df.schema) / RANGE_PARTITION_BYTES
        )
        n_ranges = max(min_partitions, self._busy_ranges(n_rows, len(row_counts)), 1)
        sort_columns = [
            *PARTITION_COLUMNS,
            F.isnull("apn_normalized").alias("keyless"),
            "apn_normalized",
            "row_no",
        ]
        partition_id = find_range_index(
            F.struct(*sort_columns),
            compute_range_boundaries(
                keys_df, F.struct(*sort_columns), n_rows, n_ranges
            ),
            n_ranges,
        )
        options = {
            "partitionOverwriteMode": "dynamic",
            "parquet.block.row.count.limit": self.row_group_rows,
        }
        # Hide constant partition columns from the optimizer. Otherwise Spark drops them from the sort, treats the
        # writer's required ordering as unmet, and replaces this sort with one on the partition columns alone.
        sorted_df = (
            prevent_inlining(rolls_df, *PARTITION_COLUMNS)
            .repartitionById(n_ranges, partition_id)
            .sortWithinPartitions(*sort_columns)
        )
        scan_partitions = int(
            self.spark.conf.get(_MIN_SCAN_PARTITIONS_CONF, None)
            or self.spark.sparkContext.defaultParallelism
        )
        with temporarily(
            self.spark,
            (
                {_MIN_SCAN_PARTITIONS_CONF: min_partitions}
                if min_partitions > scan_partitions
                else {}
            ),
        ):
            sorted_df.write.options(**options).parquet(
                self.root, "overwrite", list(PARTITION_COLUMNS)
            )
        empty_df = rolls_df.drop(*PARTITION_COLUMNS).limit(0)
        empty_partitions = [
            partition for partition in expected if partition not in row_counts
        ]
        run_concurrently(
            self.spark,
            lambda partition: empty_df.write.parquet(
                self.path(*partition), "overwrite"
            ),
            empty_partitions,
        )
        for partition in (*row_counts, *empty_partitions):
            logger.info("wrote %s", self.path(*partition))

    def read_source(
        self, partition: PartitionKey, schema: StructType | str
    ) -> DataFrame:
        """Read one source's partition without listing the files of other partitions."""
        return self._read(self.path(*partition), schema, basePath=self.root)

    def read(self, schema: StructType | str) -> DataFrame:
        """Read all stored rolls using ``schema``. Columns missing from a roll are null for its rows."""
        return self._read(self.root, schema)

    def read_positions(self, schema: StructType) -> DataFrame:
        """Read all rolls and add ``stored_position``, the 1-based row index within each source in file name order."""
        if not exists(self.spark, self.root):
            return self.read(schema).withColumn(
                "stored_position", F.lit(None).cast("long")
            )
        df = self.read(schema).select("*", "_metadata.file_name", "_metadata.row_index")
        file_keys = [*PARTITION_COLUMNS, "file_name"]
        cumulative_count = F.sum("count").over(
            Window.partitionBy(*PARTITION_COLUMNS).orderBy("file_name")
        )
        offsets_df = (
            df.groupBy(file_keys)
            .count()
            .select(*file_keys, (cumulative_count - F.col("count")).alias("_offset"))
        )
        position = F.col("_offset") + F.col("row_index") + 1
        return lookup_join(df, offsets_df, file_keys, "inner").select(
            *schema.names, position.alias("stored_position")
        )

    def record(self, outcomes_df: DataFrame) -> None:
        """Append the outcomes of finished sources to the ledger. Call only after their rolls are committed."""
        entries_df = outcomes_df.withColumn("finished_at", F.current_timestamp()).to(
            StructType.fromDDL(LEDGER_SCHEMA)
        )
        entries_df.write.parquet(
            f"{self._entries_folder(self._generation())}/{uuid.uuid4().hex}"
        )

    def ledger(self) -> DataFrame:
        """Read the ledger, which retains at least the latest outcome per source partition and status."""
        generation = self._generation()
        entries_df = self._read(
            self._entries_folder(generation), LEDGER_SCHEMA, recursiveFileLookup=True
        )
        return self._summaries.read(LEDGER_SCHEMA, [generation]).union(entries_df)

    def compact_ledger(self) -> None:
        """Compact the ledger into one summary so reads list only newer entries. Must not run during ingestion."""
        generation = self._generation()
        if exists(self.spark, self._entries_folder(generation)):
            latest_df = first_per_group(
                self.ledger(), [*PARTITION_COLUMNS, "status"], [F.desc("finished_at")]
            )
            self._summaries.commit(generation + 1, latest_df)

    def outcomes(self) -> DataFrame:
        """Return the latest outcome for each source."""
        return first_per_key(
            self.ledger(), "source_name", order=[F.desc("finished_at")]
        )

    def read_finished(self, schema: StructType | str) -> DataFrame:
        """Read only the sources marked as written in the ledger, excluding those still in progress."""
        written_df = (
            self.ledger().filter("status = 'written'").select(*PARTITION_COLUMNS)
        )
        return lookup_join(
            self.read(schema), written_df, PARTITION_COLUMNS, "left_semi"
        )

    def _busy_ranges(self, n_rows: int, n_sources: int) -> int:
        """Return a range count that maximizes parallelism while giving each a source or a tenth of a row group."""
        return min(
            get_shuffle_partitions(self.spark),
            n_sources + 10 * n_rows // self.row_group_rows,
        )

    @property
    def _summaries(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root.rstrip('/')}/_ledger/summaries")

    def _generation(self) -> int:
        return max(self._summaries.versions(), default=0)

    def _entries_folder(self, generation: int) -> str:
        return f"{self.root.rstrip('/')}/_ledger/outcomes{generation or ''}"

    def _read(self, path: str, schema: StructType | str, **options) -> DataFrame:
        with temporarily(
            self.spark, {_LISTING_PARALLELISM_CONF: get_shuffle_partitions(self.spark)}
        ):
            df = read_parquet_dirs(
                self.spark,
                [path] if exists(self.spark, path) else [],
                schema,
                **options,
            )
        return df.fillna({"source_name": ""}) if "source_name" in df.columns else df


def _estimate_row_bytes(schema: StructType) -> int:
    """Estimate a row's in-memory size from the schema, since measuring it would compute the roll twice."""
    return sum(
        8 if isinstance(field.dataType, NumericType | DateType | BooleanType) else 24
        for field in schema
    )
