"""Read and write the landing page's sign-up log: UTF-8 text with semicolon-terminated entries."""

from pyspark.sql import DataFrame, SparkSession

from launchwatch.session import concurrently
from launchwatch.sources.folders import Folder, TemporaryFolder

TERMINATOR = ";"

# Where each run records the seq values it logged. The underscore prefix hides them from text readers.
_LOGGED_SEQS_PATH = "_logged/seqs"

# Readers strip a file's leading byte order mark (BOM), so add an extra one if the first entry itself starts with one.
_IS_FIRST_ROW_IN_FILE = (
    "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)"
)
_ENTRY_EXPR = rf"if({_IS_FIRST_ROW_IN_FILE} AND startswith(email, '\uFEFF'), '\uFEFF' || email, email)"


def append_signups(signups_df: DataFrame, path: str) -> None:
    """Append unlogged submissions verbatim. Null emails are dropped; empty and duplicate emails are kept.

    A run's entries and their ``seq`` values are published atomically, as one new subdirectory of the log.
    """
    spark = signups_df.sparkSession
    log_dir = Folder(signups_df.sparkSession, path)
    pending_df = signups_df.filter("email IS NOT NULL").select("seq", "email")
    if logged_seq_paths := log_dir.find(f"run-*/{_LOGGED_SEQS_PATH}"):
        pending_df = pending_df.join(
            spark.read.parquet(*logged_seq_paths), "seq", "left_anti"
        )
    pending_df = pending_df.distinct()
    staging_dir = TemporaryFolder(spark, path, "_draft")
    try:
        concurrently(
            spark,
            lambda: pending_df.selectExpr(_ENTRY_EXPR)
            .write.mode("append")
            .text(staging_dir.path, lineSep=TERMINATOR),
            lambda: pending_df.select("seq").write.parquet(
                f"{staging_dir.path}/{_LOGGED_SEQS_PATH}"
            ),
        )
        # Even an empty entry writes a terminator, so zero bytes means there are no entries.
        if any(Folder(spark, file).size() for file in staging_dir.find("part-*")):
            log_dir.rename(staging_dir.name, f"run-{len(logged_seq_paths) + 1:08d}")
    finally:
        staging_dir.discard()


def read_signup_log(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per ``entry``. The format has no escaping, so a submission containing a semicolon is split."""
    return spark.read.text(path, lineSep=TERMINATOR, recursiveFileLookup=True).toDF(
        "entry"
    )
