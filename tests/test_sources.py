"""Tests for reading and writing tables, feed files, the poll archive and the sign-up log."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from launchwatch.session import (
    concurrently,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from launchwatch.sources.feed_files import land_feed_pages, read_feed_pages
from launchwatch.sources.poll_archive import archive_polls, read_archive, read_days_ago
from launchwatch.sources.responses import feed_posts, usable_documents
from launchwatch.sources.signup_log import append_signups, read_signup_log
from launchwatch.sources.store import TableStore, append, replace, supersede
from launchwatch.sources.tables import (
    API_RESPONSES,
    COMPANIES,
    COUNT_SOURCES,
    POST_POLLS,
    SIGNUPS,
    STAKEHOLDER_ATTEMPTS,
)
from tests.support import (
    assert_rows_equal,
    at_hour,
    to_multiset,
    create_df,
    write_input,
)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(
        spark,
        write_input(tmp_path / "in", companies=[(1, "a"), (2, "b")]),
        str(tmp_path / "out"),
    )


def create_companies_df(spark, *rows):
    return create_df(spark, COMPANIES.schema, rows)


def test_unwritten_stored_table_reads_as_empty(store):
    sources_df = store.read(COUNT_SOURCES)
    assert sources_df.dtypes == list(COUNT_SOURCES.types.items())
    assert sources_df.count() == 0


def test_missing_landed_table_raises(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        TableStore(spark, str(tmp_path)).read(POST_POLLS)


@pytest.mark.parametrize(
    "schema",
    [
        "company_id int, doc string",
        "company_id bigint",
        f"{COMPANIES.schema}, more int",
    ],
)
def test_replace_rejects_schema_mismatch(spark, schema):
    with pytest.raises(ValueError, match="table companies needs"):
        replace(COMPANIES, create_df(spark, schema, []))


def test_incremental_writes_accumulate_until_consolidated(spark, store):
    expected = {1: "a", 2: "b"}
    writes = [
        (supersede, 1, "c"),
        (append, 3, ""),
        (supersede, 3, None),
        (supersede, 3, "d"),
        (supersede, 2, "e"),
    ]
    for operation, key, doc in [*writes, (append, 4, "f")]:
        store.commit(operation(COMPANIES, create_companies_df(spark, (key, doc))))
        expected[key] = doc
        assert_rows_equal(store.read(COMPANIES), expected.items())
    assert len(store.output.find("commits/*/companies.whole")) == 1
    for _ in range(2):
        store.consolidate([COMPANIES, COUNT_SOURCES])
        assert_rows_equal(store.read(COMPANIES), expected.items())
        assert store.superseded_folders() == store.output.find("commits/0000000[1-6]/*")


def test_empty_change_writes_nothing(spark, store):
    store.commit(append(COMPANIES, create_companies_df(spark, (3, "c"))))
    store.commit(supersede(COMPANIES, create_companies_df(spark)))
    store.commit(
        append(COMPANIES, create_companies_df(spark)),
        append(STAKEHOLDER_ATTEMPTS, spark.range(1).toDF("company_id")),
    )
    written_paths = [
        path.split("commits/")[1] for path in store.output.find("commits/*/*")
    ]
    assert written_paths == [
        "00000001/companies.whole",
        "00000002/stakeholder_attempts.whole",
    ]


def test_commit_is_atomic_across_tables(spark, store):
    failing_df = spark.range(1).select(
        F.raise_error("disk full").cast("bigint").alias("company_id")
    )
    with pytest.raises(Exception, match="disk full"):
        store.commit(
            replace(COMPANIES, create_companies_df(spark, (9, "z"))),
            append(STAKEHOLDER_ATTEMPTS, failing_df),
        )
    assert_rows_equal(store.read(COMPANIES), [(1, "a"), (2, "b")])
    store.commit(append(COMPANIES, create_companies_df(spark, (3, "c"))))
    assert store.read(COMPANIES).count() == 3


def test_output_folder_is_complete_input_for_next_run(spark, store, tmp_path):
    store.commit(append(COMPANIES, create_companies_df(spark, (3, "c"))))
    assert_rows_equal(
        TableStore(spark, store.output.path).read(COMPANIES),
        [(1, "a"), (2, "b"), (3, "c")],
    )
    assert TableStore(spark, str(tmp_path / "in")).read(COMPANIES).count() == 2


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [files] = concurrently(spark, lambda: materialize(spark.range(3)).inputFiles())
    assert files and not any(Path(urlparse(file).path).exists() for file in files)
    assert outer_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")


def test_signup_log_preserves_existing_entries_and_deduplicates_submissions(
    spark, tmp_path
):
    # The email addresses are synthetic test data.
    first_batch = [
        (1, at_hour(0), "a@x.example"),
        (1, at_hour(0), "a@x.example"),
        (2, at_hour(0), ""),
        (3, at_hour(0), None),
    ]
    second_batch = [
        (4, at_hour(1), "b;c"),
        (5, at_hour(1), "é\r\n;"),
        (6, at_hour(1), "a@x.example"),
    ]
    for rows in ([], first_batch, first_batch + second_batch, second_batch):
        append_signups(create_df(spark, SIGNUPS.schema, rows), str(tmp_path))
    expected = ["a@x.example", "", "b", "c", "é\r\n", "", "a@x.example"]
    assert_rows_equal(read_signup_log(spark, str(tmp_path)), zip(expected))


def test_signup_log_preserves_submitted_byte_order_mark_at_file_start(spark, tmp_path):
    append_signups(
        create_df(
            spark,
            SIGNUPS.schema,
            [(1, at_hour(0), "\ufeffa"), (2, at_hour(0), "\ufeffb")],
        ),
        str(tmp_path),
    )
    assert_rows_equal(
        read_signup_log(spark, str(tmp_path)), [("\ufeffa",), ("\ufeffb",)]
    )


def test_rearchiving_day_overwrites_only_its_partition(spark, tmp_path):
    def create_polls_df(*seq_day_pairs):
        rows = [
            {"seq": seq, "observed_at": at_hour(0), "feed_day": date(2024, 3, day)}
            for seq, day in seq_day_pairs
        ]
        return create_df(spark, POST_POLLS.schema, rows)

    archive_dir = str(tmp_path)
    archive_polls(create_polls_df((1, 10), (1, 10), (2, 11)), archive_dir)
    archive_polls(create_polls_df((2, 11), (3, 11)), archive_dir)
    assert to_multiset(read_archive(spark, archive_dir)) == to_multiset(
        create_polls_df((1, 10), (2, 11), (3, 11))
    )

    yesterday_df = read_days_ago(spark, archive_dir, at_hour(20), days_ago=1)
    assert to_multiset(yesterday_df) == to_multiset(create_polls_df((1, 10)))
    assert all("feed_day=2024-03-10" in path for path in yesterday_df.inputFiles())
    assert read_days_ago(spark, archive_dir, at_hour(20), days_ago=5).isEmpty()


def test_feed_files_round_trip_bodies_and_timestamps(spark, tmp_path):
    body = json.dumps({"posts": [{"name": 'é"\n'}]}, indent=1)
    timestamp = at_hour(1 / 7)
    rows = [
        (1, timestamp, "posts", "2024-03-10", body),
        (2, timestamp, "posts", "2024-03-11", None),
        (3, timestamp, "user", "1", ""),
    ]
    land_feed_pages(create_df(spark, API_RESPONSES.schema, rows), str(tmp_path))
    assert {path.name for path in tmp_path.glob("feed_day=*")} == {
        "feed_day=2024-03-10",
        "feed_day=2024-03-11",
    }
    pages_df = read_feed_pages(spark, str(tmp_path), last_day=date(2024, 3, 10))
    assert_rows_equal(pages_df, [(1, timestamp, body, None, date(2024, 3, 10))])


def test_malformed_or_string_encoded_json_yields_no_document_or_product(spark):
    # These response bodies are intentionally malformed.
    page = r'{"posts": ["{\"id\": 1}", {"id": 2}, " {\"id\": 3}", "\u007b\"id\": 4}"]}'
    bodies = [
        ("user", '{"id":2},null] junk'),
        ("posts", '{"posts":[{"id":5}]},null] junk'),
        ("posts", page),
    ]
    rows = [
        (seq, at_hour(0), endpoint, "2024-03-10", body)
        for seq, (endpoint, body) in enumerate(bodies)
    ]
    responses_df = create_df(spark, API_RESPONSES.schema, rows)
    assert usable_documents(responses_df, "user").isEmpty()
    assert_rows_equal(
        feed_posts(responses_df).select("post_index", "product_id"),
        enumerate([None, 2, None, None]),
    )
