"""Compare lookups on range-partitioned tables with filtering the full table. All rows are synthetic."""

import pytest
from pyspark.sql import functions as F

from launchwatch.sources import ranges
from launchwatch.sources.ranges import AfterTimestamp, LookupKeys
from launchwatch.sources.store import TableStore, append, replace, supersede
from launchwatch.sources.tables import COMPANIES, Table
from tests.support import assert_rows_equal, at_hour, create_df, write_input

VISITS = Table(
    "visits",
    {"id": "bigint", "owner": "bigint", "url": "string", "seen_at": "timestamp"},
    ("id",),
    sorted_by=("owner", "url", "seen_at"),
    rising=("id", "seen_at"),
)
EDGE_CASE_URLS = ("", 'it\'s \\ "é" ${x}', "x" * 300 + "a", "x" * 300 + "b", "y" * 5000)


@pytest.fixture(scope="module")
def visits(spark, tmp_path_factory):
    """Return a store with a range-partitioned table skewed toward one owner, and the table's expected rows."""
    data_dir = str(tmp_path_factory.mktemp("visits"))
    store = TableStore(spark, data_dir, data_dir)
    rows = {
        n: (n, 7 if n % 3 == 0 else (n - 3000) * 2**40, f"u/{n}", at_hour(n - 5990))
        for n in range(6000)
    }
    rows |= {
        -n: (-n, (None, -(2**63), 2**63 - 1)[n % 3], url, None)
        for n, url in enumerate([None, *EDGE_CASE_URLS], 1)
    }
    updates = {n: (*rows[n][:3], at_hour(5 - n)) for n in (1, 5995, *range(100, 1500))}
    deletes = [rows[n] for n in (2, 5996)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ranges, "UNRANGED_BYTES", 10_000)
        patch.setattr(ranges, "RANGE_BYTES", 15_000)
        store.commit(replace(VISITS, create_df(spark, VISITS.schema, rows.values())))
        store.commit(
            supersede(
                VISITS,
                *(
                    create_df(spark, VISITS.schema, changes)
                    for changes in (updates.values(), deletes)
                ),
            )
        )
        store.commit(
            append(
                VISITS, create_df(spark, VISITS.schema, [(9000, 7, "u/1", at_hour(2))])
            )
        )
    return store, [
        *(row for row in (rows | updates).values() if row not in deletes),
        (9000, 7, "u/1", at_hour(2)),
    ]


@pytest.mark.parametrize(
    ("column", "keys", "most_files"),
    [
        ("owner", [], 0),
        ("owner", [-2999 * 2**40, -2998 * 2**40, -(2**63), 2**63 - 1, None, 5], 3),
        ("owner", [n * 2**40 for n in range(-2990, -2950)], 1),
        ("owner", [n * 2**40 for n in (*range(-3000, -2800), *range(2800, 3000))], 2),
        ("owner", [7] * 300, 6),
        ("url", ["u/1", "u/2", "u/none", *EDGE_CASE_URLS[:3]], 3),
        ("url", EDGE_CASE_URLS[3:], 1),
        ("url", [f"u/{n}" for n in range(0, 6000, 7)], 99),
    ],
)
def test_lookup_prunes_files_and_matches_full_scan(
    spark, visits, column, keys, most_files
):
    store, rows = visits
    result_df = store.lookup(
        VISITS,
        LookupKeys(create_df(spark, f"key {VISITS.types[column]}", zip(keys)), "key"),
        by=column,
    )
    non_null_keys = set(keys) - {None}
    assert_rows_equal(
        result_df,
        [row for row in rows if row[VISITS.columns.index(column)] in non_null_keys],
    )
    assert sum("visits.whole" in file for file in result_df.inputFiles()) <= most_files


def test_timestamp_lookup_handles_rows_updated_across_cutoff(visits):
    store, _ = visits
    result_df = store.lookup(VISITS, AfterTimestamp(at_hour(0)), by="seen_at")
    assert_rows_equal(
        result_df.select("id"), zip([1, 5991, 5992, 5993, 5994, 5997, 5998, 5999, 9000])
    )


def test_range_layout_reads_as_regular_table_and_splits_hot_key_across_files(
    spark, visits
):
    store, rows = visits
    assert_rows_equal(store.read(VISITS), rows)
    assert store.greatest(VISITS) == {"id": 9000, "seen_at": at_hour(9)}
    snapshot_df = spark.read.parquet(*store.output.find("commits/*/visits.whole"))
    rows_per_file = [
        row["count"]
        for row in snapshot_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert (
        sum(rows_per_file) == 6006
        and len(rows_per_file) >= 8
        and max(rows_per_file) < 1200
    )


def test_bookmark_survives_consolidation_but_not_overwrite_or_config_change(
    spark, tmp_path
):
    store = TableStore(
        spark, write_input(tmp_path / "in", companies=[(1, "a")]), str(tmp_path / "out")
    )

    def commit(write_op, company_id, **options):
        store.commit(
            write_op(
                COMPANIES, create_df(spark, COMPANIES.schema, [(company_id, "new")])
            ),
            **options,
        )

    assert store.changed_since("job=1", COMPANIES) is None
    commit(append, 2, bookmark="job=1")
    commit(supersede, 1)
    assert_rows_equal(store.changed_since("job=1", COMPANIES), [(1, "new")])
    store.commit(bookmark="job=1", even_if_empty=True)
    store.consolidate([COMPANIES])
    assert store.changed_since("job=1", COMPANIES).isEmpty()
    assert store.changed_since("job=2", COMPANIES) is None
    commit(replace, 3)
    assert store.changed_since("job=1", COMPANIES) is None
