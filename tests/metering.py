"""Collect Spark task input, shuffle and output metrics from a temporary event log."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

# Vectored reads are not counted in the bytes-read metric.
_VECTORED_IO_KEY = "parquet.hadoop.vectored.io.enabled"


@dataclass
class TaskMetrics:
    """Metrics summed across all tasks."""

    rows_read: int = 0
    bytes_read: int = 0
    rows_shuffled: int = 0
    bytes_written: int = 0


@contextmanager
def metered(spark: SparkSession) -> Iterator[TaskMetrics]:
    """Collect metrics for all tasks the application runs during the block. The result is populated on exit."""
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    metrics = TaskMetrics()
    conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            log_uri,
            conf,
            spark_context.hadoopConfiguration(),
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty(60_000)
        spark_context.addSparkListener(listener)
        spark.conf.set(_VECTORED_IO_KEY, "false")
        try:
            yield metrics
        finally:
            spark.conf.unset(_VECTORED_IO_KEY)
            spark_context.listenerBus().waitUntilEmpty(60_000)
            spark_context.removeSparkListener(listener)
            listener.stop()
        for line in (Path(log_dir) / "events").read_bytes().splitlines():
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"') and (
                task := json.loads(line).get("Task Metrics")
            ):
                metrics.rows_read += task["Input Metrics"]["Records Read"]
                metrics.bytes_read += task["Input Metrics"]["Bytes Read"]
                metrics.rows_shuffled += task["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics.bytes_written += task["Output Metrics"]["Bytes Written"]
