"""Shared pytest fixtures for the Spark session and input folders."""

import pytest

from launchwatch.operators import timeline
from launchwatch.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_input

# Planning dominates the run time of small queries, and is fastest with only the C1 JIT compiler tier.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Yield a Spark session in a time zone far from both UTC and the feed's, since no result may depend on it."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration values for the duration of the test."""
    original_conf = {}

    def override_conf(**overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session", autouse=True)
def small_slices():
    """Lower the minimum slice size so that small test tables exercise the hot key code path."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(timeline, "MIN_SLICE_ROWS", 1)
        yield


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Return an input folder of small tables with many ties, nulls, duplicates and malformed strings."""
    return write_input(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Return an input folder of empty tables."""
    return write_input(tmp_path_factory.mktemp("empty"))
