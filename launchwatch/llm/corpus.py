"""Document and word definitions, and DataFrame helpers shared by the corpus operators."""

import re
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from launchwatch.functions.reuse import evaluate_once
from launchwatch.session import materialize, create_scratch_folder, scratch_scope
from launchwatch.sources.folders import TemporaryFolder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each text batch is copied several times during transfer to a Python worker, mostly off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
# Per session: the config to restore, and a reference count of open ``settling`` contexts across all threads.
_active_checkpoints: dict[SparkSession, tuple[dict[str, str], int]] = {}
_checkpoint_lock = threading.Lock()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``NAME.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def clean_text(column: str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id`` as a long, the cleaned non-null ``text``, and ``extra_cols`` as strings."""
    return docs.select(
        F.col("doc_id").cast("long"),
        clean_text().alias("text"),
        *(F.col(name).cast("string") for name in extra_cols),
    )


def words(text: Column | str = "text") -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def deduplicate_by_id(input_df: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row that sorts last for each id and dropping null ids.

    Rows are compared column by column, skipping maps and variants, which are not orderable. In the common case of
    unique ids, the only cost is a check of the id column.
    """
    input_df = input_df.filter("doc_id IS NOT NULL")
    if input_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return input_df
    sort_cols = [
        f"`{name.replace('`', '``')}`"
        for name, dtype in input_df.dtypes
        if not re.search(r"map<|variant", dtype)
    ]
    return (
        input_df.groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), F.struct(*sort_cols)).alias("row"))
        .select("row.*")
    )


def join_texts(
    docs: DataFrame,
    metadata_df: DataFrame,
    on: str | list[str] | Column = "doc_id",
    how: str = "inner",
) -> DataFrame:
    """Join documents to narrow metadata rows on a join key that is not skewed.

    The metadata grows with the corpus, so it is never broadcast. A shuffle hash join with the metadata as the
    build side avoids sorting the text.
    """
    return docs.join(metadata_df.hint("shuffle_hash"), on, how)


def exclude_rows(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_df`` on ``doc_id`` (null-safe) and ``text_hash``."""
    excluded_df = excluded_df.select(F.struct("doc_id", "text_hash").alias("row"))
    join_key = F.struct(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.xxhash64(clean_text()).alias("text_hash"),
    )
    return join_texts(docs, excluded_df, join_key == excluded_df["row"], "left_anti")


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to decide how to partition their work."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def checkpoint_to_scratch(input_df: DataFrame) -> DataFrame:
    """Write ``input_df`` to the shared scratch folder, clean up its upstream shuffle files, and read it back."""
    with settling(input_df.sparkSession):
        return materialize(input_df)


@contextmanager
def settling(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each write and limit the Arrow batch size for Python tasks."""
    with _checkpoint_lock:
        saved_conf, ref_count = _active_checkpoints.get(spark) or (
            {key: spark.conf.get(key) for key in _CHECKPOINT_CONF},
            0,
        )
        _active_checkpoints[spark] = saved_conf, ref_count + 1
        for key, value in _CHECKPOINT_CONF.items():
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _checkpoint_lock:
            if (ref_count := _active_checkpoints.pop(spark)[1]) > 1:
                _active_checkpoints[spark] = saved_conf, ref_count - 1
            else:
                for key, value in saved_conf.items():
                    spark.conf.set(key, value)


@contextmanager
def staged(
    docs: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> Iterator[DataFrame]:
    """Run the stages in order, materializing each output, and yield a result that is valid only inside the context.

    A stage's scratch data is deleted once its output is written. That output is deleted once the next is written.
    """
    spark, previous_folder = docs.sparkSession, None
    staging_dir = create_scratch_folder(spark, "stages")
    for stage in stages:
        folder = TemporaryFolder(spark, staging_dir)
        with scratch_scope(spark):
            output_df = stage(docs)
            with settling(spark):
                output_df.write.parquet(folder.path, mode="append")
        if previous_folder:
            previous_folder.discard()
        docs = spark.read.schema(output_df.schema).parquet(folder.path)
        previous_folder = folder
    yield docs
    if previous_folder:
        previous_folder.discard()


def with_computed_columns(input_df: DataFrame, **columns: Column | str) -> DataFrame:
    """Add columns in order, evaluating each once per row even if a later lambda or filter references it."""
    for name, expression in columns.items():
        input_df = input_df.withColumn(
            name,
            evaluate_once(
                F.expr(expression) if isinstance(expression, str) else expression
            ),
        )
    return input_df


def with_offsets(
    input_df: DataFrame, order_by: Sequence[Column | str], **sum_exprs: str
) -> DataFrame:
    """Add an exclusive prefix sum of each named SQL expression, ordered by ``order_by``, which must have no ties.

    Each task sums one range partition, which is then offset by the totals of the preceding partitions. The
    partitions are checkpointed first, so a retried task cannot see different ranges from those that were totalled.
    """
    partitioned_df = checkpoint_to_scratch(
        input_df.repartitionByRange(*order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    # One row per shuffle partition.
    totals = partitioned_df.groupBy("_range").agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items())
    )
    totals = {row["_range"]: row for row in totals.collect()}
    preceding_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = {}
    for name, expr in sum_exprs.items():
        partition_offsets = [0]
        for index in range(max(totals, default=0)):
            partition_offsets.append(
                partition_offsets[-1] + (totals[index][name] if index in totals else 0)
            )
        partition_offset = F.expr(
            f"array({', '.join(f'{offset}L' for offset in partition_offsets)})[_range]"
        )
        offsets[name] = partition_offset + F.coalesce(
            F.sum(F.expr(expr)).over(preceding_window), F.lit(0)
        )
    return partitioned_df.withColumns(offsets).drop("_range")
