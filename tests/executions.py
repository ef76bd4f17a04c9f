"""Capture query plans and scan metrics for a block of code from Spark's SQL status store."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass


@dataclass(frozen=True)
class ExecutionMetrics:
    plan: str
    rows_scanned: int


@contextmanager
def executions(spark) -> Iterator[list[ExecutionMetrics]]:
    """Yield a list that is populated on exit with metrics for each SQL execution in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def run_marker_query() -> int:
        spark.range(1).collect()
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    captured, start_id = [], run_marker_query()
    yield captured
    for execution_id in range(start_id + 1, run_marker_query()):
        metrics_text = status_store.executionMetrics(execution_id).mkString("\n")
        counts_by_id = dict(re.findall(r"(?m)^(\d+) -> ([\d,]+)$", metrics_text))
        scans = [
            node
            for node in as_java(status_store.planGraph(execution_id).allNodes())
            if node.name().startswith("Scan parquet")
        ]
        row_metrics = [
            m
            for node in scans
            for m in as_java(node.metrics())
            if m.name() == "number of output rows"
        ]
        rows_scanned = sum(
            int(counts_by_id.get(str(metric.accumulatorId()), "0").replace(",", ""))
            for metric in row_metrics
        )
        captured.append(
            ExecutionMetrics(
                status_store.execution(execution_id).get().physicalPlanDescription(),
                rows_scanned,
            )
        )
