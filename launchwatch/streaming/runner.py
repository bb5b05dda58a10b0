"""Helpers for reading input files as streams and writing streams to a ``TableStore``.

Records can arrive arbitrarily late and must still be processed, so no stream sets a watermark. Instead, each reduces
its input to a result that is independent of arrival order. None uses Spark's state store: they compare each
micro-batch with persisted tables, reading only the rows for the batch's keys.

Each batch is written in one atomic commit and batch processing is idempotent, so a stream can be stopped
at any time.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from launchwatch.session import materialize, create_scratch_folder, scratch_scope
from launchwatch.sources.folders import Folder
from launchwatch.sources.ranges import LookupKeys
from launchwatch.sources.store import TableStore
from launchwatch.sources.tables import Table


def read_stream(
    spark: SparkSession, table: Table, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream, using the table's declared schema."""
    if not Folder(spark, folder).exists():
        raise NotADirectoryError(
            f"a stream needs a folder for files to land in, which {folder} is not"
        )
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_as_stream(
    store: TableStore,
    table: Table,
    columns: Sequence[str] | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Replay an existing input table as a stream of about ``num_batches`` micro-batches.

    A table with enough files is streamed in place. Otherwise it is first copied and partitioned by ``seq`` range;
    passing only the required ``columns`` keeps that copy small.
    """
    df = store.read(table)
    folder = store.input_path(table)
    columns = columns or table.columns
    num_files = len(df.inputFiles())
    if num_files < num_batches:
        min_seq, max_seq = get_column_bounds(df, "seq")
        partition_col = F.expr(
            f"(CAST(seq AS decimal(20)) - ({min_seq})) * {num_batches} DIV {max(max_seq - min_seq, 0) + 1} AS part"
        )
        folder = f"{create_scratch_folder(store.spark, table.name)}/data"
        df.select(*columns, partition_col).write.parquet(folder, partitionBy="part")
        num_files = len(Folder(store.spark, folder).find("part=*/*.parquet"))
    return read_stream(
        store.spark, table, folder, math.ceil(num_files / num_batches)
    ).select(*columns)


def get_column_bounds(df: DataFrame, column: str) -> tuple[int, int]:
    """Return the minimum and maximum of an integer column, or the empty range (1, 0) if there are no rows."""
    return tuple(
        df.selectExpr(
            f"coalesce(min({column}), 1)", f"coalesce(max({column}), 0)"
        ).first()
    )


def first_deliveries(store: TableStore, seen: Table, batch: DataFrame) -> DataFrame:
    """Deduplicate a batch by ``seq`` and drop rows whose ``seq`` is already in the ``seen`` table.

    Sequence numbers are looked up by key, so redelivering one old row does not load every later one. They mostly
    increase, so the range filter prunes the scan even when there are too many keys to push down.
    """
    processed = store.lookup(seen, LookupKeys(batch, "seq")).filter(
        F.col("seq").between(*get_column_bounds(batch, "seq"))
    )
    return batch.dropDuplicates(["seq"]).join(processed, "seq", "left_anti")


def start_stream(
    store: TableStore,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], None],
    every: str | None = None,
    condense: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Call ``write_batch`` on each micro-batch of ``stream_df``, resuming from the checkpoint for ``name``.

    The stream stops once it has caught up, unless ``every`` sets a trigger interval such as '1 minute'. Each batch
    is materialized, after ``condense`` if given, so ``write_batch`` can reuse it without recomputation.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        # The streaming query's own session disables adaptive query execution, and with it skew join optimization.
        with scratch_scope(store.spark):
            write_batch(
                materialize(condense(batch) if condense else batch, session=store.spark)
            )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.output.path}/streams/{name}")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
