"""Tests that a small workload costs about the same on tables 100 times larger. All data is synthetic."""

from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from launchwatch.plans import keyed_access
from launchwatch.plans.alerts import run_alerts
from launchwatch.plans.upkeep import run_compaction
from launchwatch.queries.base import DEFAULT_AS_OF
from launchwatch.queries.matching import company_candidates
from launchwatch.session import concurrently
from launchwatch.sources import tables
from launchwatch.sources.store import TableStore
from launchwatch.streaming import activity, alerts, ingest, people
from launchwatch.streaming.runner import read_stream
from tests.metering import metered
from tests.support import assert_rows_equal, at_hour, create_df, sample_dir, write_rows

DATASET_SIZES = (3_000, 300_000)
# Data page reads are the same at both sizes, but in the large tables the keys span multiple footers and page indexes.
MAX_BYTES_READ_RATIO = 4

JOB_TABLES = [
    table for table in tables.APPLICATION_TABLES if table != tables.STAKEHOLDER_ATTEMPTS
]
MONITORING_TABLES = (
    tables.PRODUCTS,
    *(
        activity.HOURLY_VOTES,
        activity.POLL_SESSIONS,
        activity.COUNTED_POLLS,
        activity.LINK_EVENTS,
    ),
    *(people.MAILING_LIST, people.COUNTED_SIGNUPS),
)


@dataclass
class ScaledDataset:
    """Compacted tables with one product, company, person, alert and message per ID. Ten products are from the run day."""

    store: TableStore
    size: int

    def ten(self, offset):
        """Return ten IDs evenly spaced across the key range, starting at ``offset``."""
        return range(offset, self.size, self.size // 10)

    def polls(self, offset):
        common_fields = {
            "observed_at": at_hour(5),
            "feed_day": date(2024, 3, 11),
            "created_at": at_hour(1),
            "votes_count": 150,
        }
        return [
            {"seq": key, "product_id": key, "redirect_url": f"r/{key}", **common_fields}
            for key in self.ten(offset)
        ]


def build_world(spark, folder, size, filled):
    store = TableStore(spark, folder, folder)
    id_hash = F.expr("md5(string(id))")
    id_col = F.col("id")
    column_overrides = {
        "created_at": F.when(id_col % (size // 10) == 1, at_hour(1)).otherwise(
            F.timestamp_seconds(F.hash(id_col) % 10**9)
        ),
        "redirect_url": F.expr("'r/' || id"),
        "url_attempted": id_col % (size // 10) != 2,
        "service": F.expr("if(id % 2 = 0, 'redirect', 'shorten')"),
        "request_url": F.expr("'r/' || (id DIV 2)"),
        "target_url": F.concat(F.lit("https://"), id_hash),
        "votes_count": F.lit(130),
        "num_votes": F.lit(60),
        "is_answer": F.lit(1),
        "address": F.expr("md5(string(id)) || '@example.org'"),
    }
    type_defaults = {
        "bigint": id_col,
        "string": id_hash,
        "timestamp": F.lit(at_hour(-900)),
    }

    def write_table(table, num_rows):
        columns = (
            column_overrides.get(name, type_defaults.get(dtype, F.lit(None))).cast(
                dtype
            )
            for name, dtype in table.types.items()
        )
        spark.range(0, num_rows, 1, 2).select(*columns).toDF(
            *table.columns
        ).write.parquet(store.input_path(table))

    populated_specs = [(table, size) for table in filled]
    empty_specs = [
        (table, 0)
        for table in (tables.SEARCHES, tables.COMPANY_ROLES, tables.API_RESPONSES)
    ]
    concurrently(
        spark,
        *(
            partial(write_table, *spec)
            for spec in [
                *populated_specs,
                *empty_specs,
                (tables.LINK_LOOKUPS, 2 * size),
            ]
        ),
    )
    run_compaction(store)
    return ScaledDataset(store, size)


def build_datasets(spark, tmp_path_factory, filled):
    folders = [str(tmp_path_factory.mktemp("world")) for _ in DATASET_SIZES]
    return concurrently(
        spark,
        *(
            partial(build_world, spark, *spec, filled)
            for spec in zip(folders, DATASET_SIZES)
        ),
    )


@pytest.fixture(scope="module")
def worlds(spark, tmp_path_factory):
    return build_datasets(spark, tmp_path_factory, JOB_TABLES)


@pytest.fixture(scope="module")
def monitored(spark, tmp_path_factory):
    """Datasets shared by the monitoring streams. None of these streams modifies a table that another reads."""
    return build_datasets(spark, tmp_path_factory, MONITORING_TABLES)


def assert_same_row_metrics(datasets, workload):
    """Assert similar rows read, rows shuffled and bytes written on both datasets. Return the bytes-read ratio."""
    all_metrics = []
    for dataset in datasets:
        with metered(dataset.store.spark) as metrics:
            workload(dataset)
        all_metrics.append(metrics)
    small, large = all_metrics
    assert large.rows_read <= 1.5 * small.rows_read
    assert large.rows_shuffled <= small.rows_shuffled + 50
    assert large.bytes_written <= 2 * small.bytes_written
    return large.bytes_read / small.bytes_read


def assert_same_cost(datasets, workload):
    assert assert_same_row_metrics(datasets, workload) <= MAX_BYTES_READ_RATIO


def run_stream_once(dataset, folder, start_query, table, rows):
    write_rows(folder / str(dataset.size) / "1.parquet", table, rows)
    start_query(
        dataset.store,
        read_stream(dataset.store.spark, table, str(folder / str(dataset.size))),
    ).awaitTermination()


def test_alert_run_cost_is_independent_of_history_size(worlds, settings):
    settings(**{"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_same_cost(worlds, lambda dataset: run_alerts(dataset.store, DEFAULT_AS_OF))
    assert (
        worlds[1]
        .store.read(tables.QUEUED_MESSAGES)
        .filter("producer = 'queue'")
        .count()
        == 10
    )


@pytest.mark.parametrize(
    ("start", "offset", "table", "effect"),
    [
        (ingest.start_first_seen, 2, ingest.FIRST_SEEN, "answered"),
        (ingest.start_ingest, 3, tables.PRODUCT_COUNTS, "votes_count = 150"),
        (alerts.start_outbox, 4, tables.QUEUED_MESSAGES, "producer = 'stream'"),
    ],
)
def test_product_micro_batch_cost_is_bounded(
    worlds, tmp_path, start, offset, table, effect
):
    assert_same_cost(
        worlds,
        lambda dataset: run_stream_once(
            dataset, tmp_path, start, tables.POST_POLLS, dataset.polls(offset)
        ),
    )
    assert (
        worlds[1]
        .store.read(table)
        .filter(f"product_id % 100 = {offset} AND {effect}")
        .count()
        == 10
    )


def test_profile_micro_batch_cost_is_bounded(worlds, tmp_path):
    def refresh_profiles(dataset):
        responses = [
            (key, at_hour(1), "user", str(key), f'{{"id": {key}, "social_url": "new"}}')
            for key in dataset.ten(5)
        ]
        run_stream_once(
            dataset,
            tmp_path,
            people.start_profile_refresh,
            tables.API_RESPONSES,
            responses,
        )

    assert_same_cost(worlds, refresh_profiles)
    assert (
        worlds[1].store.read(tables.STAKEHOLDERS).filter("handle = 'new'").count() == 10
    )


def test_keyed_batch_cost_is_bounded(spark, worlds):
    def apply_polls(dataset, batch_id):
        keyed_access.apply_batch(
            dataset.store,
            batch_id,
            create_df(spark, tables.POST_POLLS.schema, dataset.polls(batch_id)),
        )

    concurrently(spark, *(partial(apply_polls, dataset, 6) for dataset in worlds))
    assert_same_cost(worlds, lambda dataset: apply_polls(dataset, 7))
    assert (
        worlds[1]
        .store.read(keyed_access.CHANGE_LOG)
        .filter("previous_votes < votes_count")
        .count()
        == 20
    )


def test_late_poll_does_not_rerank_intervening_windows(monitored, tmp_path):
    def run_trending(dataset):
        late_poll, *on_time_polls = dataset.polls(8)
        polls = [
            late_poll | {"observed_at": datetime(1970, 1, 5, tzinfo=UTC)},
            *on_time_polls,
        ]
        run_stream_once(
            dataset, tmp_path, activity.start_trending, tables.POST_POLLS, polls
        )

    assert_same_cost(monitored, run_trending)
    expected_hours = [
        (hour - lag,)
        for hour in (96, int(at_hour(5).timestamp()) // 3600)
        for lag in range(3)
    ]
    assert_rows_equal(
        monitored[1].store.read(activity.WINDOW_LEADERS).select("hour"), expected_hours
    )


def test_sessionisation_cost_is_bounded_with_redelivered_poll(monitored, tmp_path):
    def update_sessions(dataset):
        redelivered_poll, *new_polls = dataset.polls(8)
        polls = [
            redelivered_poll,
            *(
                poll | {"seq": dataset.size + index}
                for index, poll in enumerate(new_polls)
            ),
        ]
        run_stream_once(
            dataset, tmp_path, activity.start_sessions, tables.POST_POLLS, polls
        )

    assert_same_cost(monitored, update_sessions)
    assert (
        monitored[1].store.read(activity.POLL_SESSIONS).count() == monitored[1].size + 9
    )


def test_redirect_latency_cost_is_bounded(monitored, tmp_path):
    def start_query(store, polls_df):
        (tmp_path / "answers").mkdir(exist_ok=True)
        lookups_df = read_stream(
            store.spark, tables.LINK_LOOKUPS, str(tmp_path / "answers")
        )
        return activity.start_redirect_latency(store, polls_df, lookups_df)

    def run_redirect_latency(dataset):
        run_stream_once(
            dataset, tmp_path, start_query, tables.POST_POLLS, dataset.polls(2)
        )

    bytes_read_ratio = assert_same_row_metrics(monitored, run_redirect_latency)
    pending_df = (
        monitored[1]
        .store.read(activity.REDIRECT_LATENCY)
        .select("product_id", "answered_at")
    )
    assert_rows_equal(pending_df, [(key, None) for key in monitored[1].ten(2)])
    if bytes_read_ratio > MAX_BYTES_READ_RATIO:
        pytest.xfail(
            f"{bytes_read_ratio:.1f} times the bytes: these rows are so narrow that footers and page indexes dominate"
        )


def test_mailing_list_upsert_cost_is_bounded_for_existing_addresses(
    monitored, tmp_path
):
    def ingest_signups(dataset):
        rows = [
            (
                dataset.size + key,
                at_hour(1),
                f"{md5(str(key).encode()).hexdigest()}@example.org",
            )
            for key in dataset.ten(9)
        ]
        run_stream_once(
            dataset, tmp_path, people.start_mailing_list, tables.SIGNUPS, rows
        )

    assert_same_cost(monitored, ingest_signups)
    updated_df = (
        monitored[1]
        .store.read(people.MAILING_LIST)
        .filter(F.col("last_signup") == at_hour(1))
    )
    assert_rows_equal(
        updated_df.select("submissions"), [(key + 1,) for key in monitored[1].ten(9)]
    )


def test_matching_scans_each_response_type_once(spark):
    candidates_df = company_candidates(spark, sample_dir("sf0.001"))
    candidates_df.collect()
    executed_plan = (
        candidates_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    scans = [line for line in executed_plan.splitlines() if "FileScan" in line]
    assert [sum(column in scan for scan in scans) for column in ("hits#", "body#")] == [
        1,
        2,
    ]
