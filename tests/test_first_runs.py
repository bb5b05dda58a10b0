"""Tests that an initial run over large tables avoids unnecessary shuffling and tasks. All data is synthetic."""

import re

import pytest

from launchwatch.operators import joins
from launchwatch.plans.ingest import run_ingest
from launchwatch.sources.tables import POST_POLLS, PRODUCT_LINKS, PRODUCTS, STAKEHOLDERS
from launchwatch.steps.outbox import attach_recipients
from tests.metering import metered
from tests.support import LandingZone, assert_rows_equal, at_hour, create_df

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_ingest_does_not_shuffle_polls_unused_by_listings(spark, settings, tmp_path):
    settings(**NO_BROADCAST_CONF)
    landing = LandingZone(spark, tmp_path)
    feed_day = at_hour(0).date()
    base_rows = (
        {"seq": seq, "observed_at": at_hour(-seq), "feed_day": feed_day}
        for seq in range(20_000)
    )
    landing.deliver(
        POST_POLLS,
        *(
            row | {"product_id": row["seq"] % 50, "tagline": str(row["seq"])}
            for row in base_rows
        ),
    )
    store = landing.store()
    with metered(spark) as metrics:
        run_ingest(store)
    assert_rows_equal(
        store.read(PRODUCTS).select("product_id", "tagline"),
        [(key, str(19_950 + key)) for key in range(50)],
    )
    assert metrics.rows_shuffled < 2_000


@pytest.mark.parametrize(
    ("words", "most_kept"), [(1, 20_000), (64, 2_000), (1 << 19, 510)]
)
def test_key_prefilter_has_no_false_negatives_even_when_saturated(
    spark, settings, monkeypatch, words, most_kept
):
    settings(**NO_BROADCAST_CONF)
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df = spark.range(-10_000, 10_000).selectExpr("nullif(id, 1) AS seq")
    retained_keys = sorted(
        row.seq or 0
        for row in joins.prefilter_by_keys(
            df, "seq", df.filter("pmod(seq, 40) = 20")
        ).collect()
    )
    assert [seq for seq in retained_keys if seq % 40 == 20] == list(
        range(-9_980, 10_000, 40)
    )
    assert len(retained_keys) <= most_kept


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_small_alert_batch_uses_default_parallelism_instead_of_shuffle_partitions(
    spark, settings, broadcast_limit
):
    settings(
        **{
            "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
            "spark.sql.shuffle.partitions": "600",
        }
    )
    stakeholders_df = create_df(
        spark,
        STAKEHOLDERS.schema,
        [(1, 7, 1, None, "ann"), (2, 7, 2, None, "bo"), (3, 8, 1, None, "ann")],
    )
    links_df = create_df(spark, PRODUCT_LINKS.schema, [(1, 1, 7), (2, 1, 8)])
    recipients_df = attach_recipients(
        create_df(spark, "product_id bigint", [(1,)]),
        links_df,
        lambda _: stakeholders_df,
    )
    partition_counts = re.findall(
        r"(\d+)\), REPARTITION_BY_NUM",
        recipients_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert set(map(int, partition_counts)) == {spark.sparkContext.defaultParallelism}
    assert_rows_equal(recipients_df, [(1, "ann"), (1, "bo")])
