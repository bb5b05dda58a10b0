"""An archive of deduplicated polls, partitioned by feed day.

Archiving a day again writes a new version, ``feed_day=DATE/edition=N``, which supersedes the previous one.
Versions are published by rename, so readers never see a missing or partially written partition.
"""

import re
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from launchwatch.functions.days import get_feed_date
from launchwatch.rules import FEED_TIME_ZONE
from launchwatch.sources.folders import Folder
from launchwatch.sources.tables import POST_POLLS


def archive_polls(polls_df: DataFrame, archive_dir: str) -> None:
    """Archive complete feed days. Partitions for days that are not in ``polls_df`` are left unchanged."""
    archive = Folder(polls_df.sparkSession, archive_dir)
    staging_name = f"_draft-{uuid.uuid4().hex}"
    deduplicated_df = POST_POLLS.checked(polls_df).dropDuplicates(["feed_day", "seq"])
    deduplicated_df.write.parquet(
        f"{archive.path}/{staging_name}", partitionBy="feed_day"
    )
    latest_versions = _get_latest_versions(archive, "*")
    for path in archive.find(f"{staging_name}/feed_day=*"):
        partition = path.rsplit("/", 1)[1]
        archive.make(partition)
        archive.rename(
            f"{staging_name}/{partition}",
            f"{partition}/edition={latest_versions.get(partition, 0) + 1}",
        )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all archived polls."""
    return _read_days(spark, archive_dir, "*")


def read_days_ago(
    spark: SparkSession,
    archive_dir: str,
    as_of: datetime,
    days_ago: int = 0,
    time_zone: str = FEED_TIME_ZONE,
) -> DataFrame:
    """Read the polls for one feed day, without reading or listing any other partition."""
    return _read_days(
        spark, archive_dir, get_feed_date(as_of, time_zone, days_ago).isoformat()
    )


def _read_days(spark: SparkSession, archive_dir: str, day_glob: str) -> DataFrame:
    archive = Folder(spark, archive_dir)
    paths = [
        f"{archive.path}/{day}/edition={version}"
        for day, version in _get_latest_versions(archive, day_glob).items()
    ]
    if not paths:
        return POST_POLLS.empty(spark)
    reader = spark.read.schema(POST_POLLS.schema).option("basePath", archive.path)
    return reader.parquet(*paths).selectExpr(*POST_POLLS.columns)


def _get_latest_versions(archive: Folder, day_glob: str) -> dict[str, int]:
    """Return the latest version number of each partition whose date matches ``day_glob``."""
    matches = (
        re.search(r"([^/]+)/edition=(\d+)$", path)
        for path in archive.find(f"feed_day={day_glob}/edition=*")
    )
    return dict(sorted((match[1], int(match[2])) for match in matches))
