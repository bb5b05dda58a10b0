"""Spark session setup, and shared scratch storage used to truncate the lineage of long query plans."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import lru_cache
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from launchwatch.sources.folders import NO_SUCCESS_MARKER_OPTIONS, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression makes plans noticeably slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each cycle or micro-batch runs hundreds of generated classes. These two settings let the next one reuse them.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# These apply unless overridden by the caller or the cluster configuration.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state grows with the number of keys, so store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Unlike the default INT96, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

T = TypeVar("T")

_scoped_scratch: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_scratch", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the recommended settings. These settings do not affect results."""
    builder = SparkSession.builder.appName("launchwatch").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in DEFAULT_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder accessible to all executors. It is deleted when the application ends."""
    scratch = _get_scratch_root(spark)
    name = f"{prefix}-{uuid.uuid4().hex}"
    scratch.make(name)
    return f"{scratch.path}/{name}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. DataFrames created inside the block must not be used afterwards."""
    scratch = TemporaryFolder(spark, _get_shared_folder(spark))
    token = _scoped_scratch.set(scratch)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        scratch.discard()


def materialize(
    rows: DataFrame,
    partition_by: str | None = None,
    session: SparkSession | None = None,
) -> DataFrame:
    """Write ``rows`` to shared Parquet files and read them back, in another ``session`` if one is given.

    The result has no lineage, survives executor loss and has size statistics that help plan downstream joins.
    """
    spark = session or rows.sparkSession
    path = f"{_get_scratch_root(spark).path}/rows-{uuid.uuid4().hex}"
    rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(
        path, partitionBy=partition_by
    )
    return spark.read.schema(rows.schema).parquet(path)


def concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def _get_scratch_root(spark: SparkSession) -> TemporaryFolder:
    return _scoped_scratch.get() or _get_session_scratch(
        spark, _get_shared_folder(spark)
    )


@lru_cache(maxsize=8)
def _get_session_scratch(spark: SparkSession, shared_folder: str) -> TemporaryFolder:
    return TemporaryFolder(spark, shared_folder)


def _get_shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()
