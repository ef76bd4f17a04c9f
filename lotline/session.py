"""SparkSession setup and the default configuration the jobs rely on."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed partitions even if the next join on the same key then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every Column operation doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single enriched roll generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Reference counts and original values of active overrides, keyed by (session, setting).
_holders = Counter()
_originals = {}
_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("lotline").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporarily(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override SQL settings. If contexts overlap, the last to exit restores the original value."""
    with _lock:
        for name in settings:
            _originals.setdefault((spark, name), spark.conf.get(name, None))
            _holders[spark, name] += 1
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        with _lock:
            for name in settings:
                _holders[spark, name] -= 1
                if not _holders[spark, name]:
                    del _holders[spark, name]
                    _restore_conf(spark, name, _originals.pop((spark, name)))


def _restore_conf(spark: SparkSession, name: str, value: str | None) -> None:
    if value is None:
        spark.conf.unset(name)
    else:
        spark.conf.set(name, value)
