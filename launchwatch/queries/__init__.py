"""Every job and report as a function of ``(spark, data_dir)`` that returns its result as a DataFrame.

``data_dir`` is read-only. A query that runs a job or a stream is a dry run: it writes to a scratch folder and
returns that output. To persist the tables, use ``launchwatch.plans`` or ``launchwatch.streaming`` with your own
output folder.

The ``sql`` folder holds the equivalent DuckDB SQL for each query with an exact result; see ``statements``.
"""
