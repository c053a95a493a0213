"""Helpers for counting the rows that a job reads, shuffles and writes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def without_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a new session with automatic broadcast joins disabled, so small tables are joined like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def collect_row_metrics(df: DataFrame) -> Counter:
    """Execute `df` and return row counts for file scans (`read`), shuffles (`shuffled`) and output (`written`)."""
    fresh_df = df.select("*")
    output_count = len(fresh_df.collect())
    plan = fresh_df._jdf.queryExecution().executedPlan()
    return Counter(
        read=_sum_plan_metric(plan, "FileSourceScanExec", "numOutputRows"),
        shuffled=_sum_plan_metric(plan, "ShuffleExchangeExec", "shuffleRecordsWritten"),
        written=output_count,
    )


@contextmanager
def traffic() -> Iterator[Counter]:
    """Yield a counter that accumulates `collect_row_metrics` for every Parquet write in the block."""
    metrics = Counter()
    original_write = DataFrameWriter.parquet
    lock = Lock()

    def write_with_metrics(writer, *args, **kwargs):
        with lock:
            metrics.update(collect_row_metrics(writer._df))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", write_with_metrics):
        yield metrics


def _sum_plan_metric(node, target_type: str, metric_name: str) -> int:
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return _sum_plan_metric(node.executedPlan(), target_type, metric_name)
    if node_type.endswith("QueryStageExec"):
        return _sum_plan_metric(node.plan(), target_type, metric_name)
    node_value = (
        node.metrics().apply(metric_name).value() if node_type == target_type else 0
    )
    children = (node.children().apply(i) for i in range(node.children().size()))
    return node_value + sum(
        _sum_plan_metric(child, target_type, metric_name) for child in children
    )
