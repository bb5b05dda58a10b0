"""Tests for the physical plans that Spark generates for the queries."""

import re

import pytest

from launchwatch.queries.catalog import all_queries
from tests.support import sample_dir


def get_executed_plan(spark, query_name):
    return (
        all_queries()[query_name](spark, sample_dir("sf0.001"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings(
        **{
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def test_date_and_min_vote_filters_are_pushed_down(spark):
    plan = get_executed_plan(spark, "alerts_due")
    assert "GreaterThan(created_at," in plan and "GreaterThan(votes_count,50)" in plan
    assert "tagline" not in plan


@pytest.mark.parametrize(
    "name",
    ["pending_work", "time_to_tier", "vote_drops", "vote_velocity", "missed_alerts"],
)
def test_unused_poll_text_column_is_pruned(spark, name):
    assert "tagline" not in get_executed_plan(spark, name)


@pytest.mark.parametrize(
    "name",
    ["response_scan", "social_handles", "response_health", "poster_track_record"],
)
def test_json_is_parsed_once(spark, name):
    assert get_executed_plan(spark, name).count("from_json(") == 1


def test_partial_aggregation_precedes_single_shuffle(spark):
    plan = get_executed_plan(spark, "time_to_tier")
    assert plan.count("Exchange") == 1 and "partial_min" in plan.split("Exchange")[1]


def test_top_n_limit_is_applied_before_shuffle(spark):
    assert re.search(
        r"WindowGroupLimit.*Partial", get_executed_plan(spark, "daily_leaderboard")
    )


@pytest.mark.parametrize(
    "name",
    ["company_candidates", "render_messages", "threshold_sweep", "launch_rollup"],
)
def test_plan_has_no_cross_join_single_partition_python_udf_or_broadcast(spark, name):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|Broadcast",
        get_executed_plan(spark, name),
    )
