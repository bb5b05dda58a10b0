"""Check that task code is serialized with the job, so corpus queries run on executors that cannot import the package."""

import os
import subprocess
import sys
from pathlib import Path

import launchwatch
from tests.conftest import JAVA_OPTIONS
from tests.support import sample_dir

APPLICATION_SCRIPT = """
import inspect
import sys
from importlib.util import find_spec

root, data_dir, java_options = sys.argv[1:]
sys.path.insert(0, root)

from launchwatch.llm import queries
from launchwatch.llm.corpus import read_table
from launchwatch.llm.decontamination import drop_contaminated
from launchwatch.session import build_session, concurrently

spark = build_session("local[4]", {"spark.sql.shuffle.partitions": "2", "spark.driver.extraJavaOptions": java_options})
assert spark.sparkContext.range(1).map(lambda _: find_spec("launchwatch") is None).first()


def clean_documents(spark, data_dir):
    return drop_contaminated(*(read_table(spark, data_dir, name) for name in ("documents", "benchmark")))


functions = [clean_documents, *(each for _, each in inspect.getmembers(queries, inspect.isfunction))]
runs = [each for each in functions if list(inspect.signature(each).parameters) == ["spark", "data_dir"]]
print(*map(len, concurrently(spark, *(lambda run=run: run(spark, data_dir).collect() for run in runs))))
"""


def test_queries_run_without_package_on_executors(tmp_path):
    args = [
        Path(launchwatch.__file__).parent.parent,
        sample_dir("sf0.001"),
        JAVA_OPTIONS,
    ]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    result = subprocess.run(
        [sys.executable, "-c", APPLICATION_SCRIPT, *args],
        cwd=tmp_path,
        env=env,
        capture_output=True,
        text=True,
    )
    assert result.returncode == 0, result.stderr[-3000:]
    row_counts = list(map(int, result.stdout.splitlines()[-1].split()))
    assert len(row_counts) == 14 and all(row_counts)
