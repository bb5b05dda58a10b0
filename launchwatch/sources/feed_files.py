"""Read and write raw feed pages as JSON Lines files, partitioned by feed day.

Each line holds one page: its delivery sequence number, observation timestamp and unmodified response body.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchwatch.sources.responses import feed_pages

_SCHEMA = (
    "seq bigint, observed_at timestamp, body string, broken_line string, feed_day date"
)
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def land_feed_pages(responses_df: DataFrame, path: str) -> None:
    """Append the feed responses to ``path``. It is safe to land the same page twice."""
    feed_pages(responses_df).write.partitionBy("feed_day").json(
        path, mode="append", timestampFormat=_TIMESTAMP_FORMAT
    )


def read_feed_pages(
    spark: SparkSession,
    path: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Read the pages in an inclusive date range, scanning only the matching partitions. Both bounds are optional.

    A corrupt record has a null ``body``, and its raw text is returned in ``broken_line``.
    """
    df = spark.read.json(
        path,
        _SCHEMA,
        timestampFormat=_TIMESTAMP_FORMAT,
        columnNameOfCorruptRecord="broken_line",
    )
    if first_day:
        df = df.filter(F.col("feed_day") >= first_day)
    if last_day:
        df = df.filter(F.col("feed_day") <= last_day)
    return df.withColumn("body", F.expr("if(broken_line IS NULL, body, NULL)"))
