"""Shared cluster storage for checkpoints, staging tables and default output locations.

Everything is stored under ``spark.checkpoint.dir``, so it survives executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotline.session import temporarily

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Shuffle files are not reused once a table is written, so clean them up without waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="lotline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/lotline/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from ``new_scratch_path`` and delete it recursively on exit."""
    scratch_path = new_scratch_path(spark, purpose)
    try:
        yield scratch_path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, scratch_path)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint and truncate its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark size statistics for join planning.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, purpose)
    with temporarily(spark, SHUFFLE_CLEANUP_CONF):
        df.write.option("parquet.block.size", 32 << 20).parquet(
            scratch_path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(scratch_path)


def read_parquet_dirs(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str, **options
) -> DataFrame:
    """Read the columns in ``schema`` from Parquet directories. Return an empty DataFrame if ``paths`` is empty."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if paths:
        return (
            spark.read.schema(struct_type)
            .options(**options)
            .parquet(*paths)
            .select(struct_type.names)
        )
    return create_small_df(spark, [], struct_type)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow avoids Python workers and gives Spark size statistics."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``, which may be on any Hadoop-compatible file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
