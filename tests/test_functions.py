"""Tests for column expressions, using hand-picked inputs."""

from collections import Counter
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from launchwatch.functions import days, text, urls
from launchwatch.functions.documents import parse_json_object
from launchwatch.functions.messages import pick_template, render_message
from launchwatch.functions.tiers import vote_tier
from launchwatch.rules import FEED_TIME_ZONE, GENERAL_TEMPLATES, TEMPLATES, AlertRules
from tests.support import assert_rows_equal, create_df


def utc(*fields):
    return datetime(*fields, tzinfo=UTC)


def assert_expression_results(spark, expression, cases, input_type="string"):
    input_df = create_df(spark, f"value {input_type}", [(value,) for value in cases])
    assert_rows_equal(input_df.select("value", expression), cases.items())


def test_origin_and_domain_key(spark):
    cases = {
        "https://www.acme.example/x?ref=feed": (
            "https://www.acme.example",
            "acme.example",
        ),
        "HTTP://User:pw@Acme.Example:8080/a#b": ("http://acme.example", "acme.example"),
        "http://a@b@acme.example?to=c@d": ("http://acme.example", "acme.example"),
        "http://my_app.example /a b": ("http://my_app.example ", "my_app.example "),
        "git+ssh://www.www.blog.example": (
            "git+ssh://www.www.blog.example",
            "www.blog.example",
        ),
    }
    invalid_urls = [
        None,
        "",
        "/landing",
        "acme.example",
        " http://a",
        "http://user@",
        "http://:80",
        "null//null",
    ]
    cases |= dict.fromkeys(invalid_urls, (None, None))
    assert_expression_results(
        spark, F.array(urls.extract_origin("value"), urls.domain_key("value")), cases
    )


def test_extract_domain_strips_only_http_schemes_and_one_www_prefix(spark):
    cases = {
        "https://www.www.a": "www.a",
        "www.a/b": "a/b",
        "HTTP://A": "HTTP://A",
        "ftp://a": "ftp://a",
        None: None,
    }
    assert_expression_results(spark, urls.extract_domain("value"), cases)


def test_social_handle_removes_first_occurrences_only(spark):
    cases = {
        "https://social.example/ann": "ann",
        "http://www.social.example/ann/": "ann",
        "https://social.example/#!/ann/": "ann/",
        "https://social.example/ann?lang=en": "annlang=en",
        "https://mobile.social.example/ann": "mobile.ann",
        "https://Social.example/ann": "Social.exampleann",
        "https://socialXexample/ann": "socialXexampleann",
        "@ann": "@ann",
        "https://social.example/": None,
        "": None,
        None: None,
    }
    assert_expression_results(spark, urls.extract_social_handle("value"), cases)
    assert_expression_results(
        spark,
        urls.extract_social_handle("value", "chat.example"),
        {"https://www.chat.example/bo": "bo"},
    )


def test_directory_slug_and_top_level(spark):
    slug = urls.extract_directory_slug("value")
    cases = {
        "https://dir.example/acme": ("acme", True),
        "https://dir.example/": ("", True),
        "acme": ("acme", True),
        "https://dir.example/acme/": ("acme/", False),
        "https://dir.example/acme?x=1": ("acme?x=1", False),
        "http://dir.example/acme": ("http://dir.example/acme", False),
    }
    assert_expression_results(
        spark,
        F.struct(slug.alias("slug"), urls.is_top_level(slug).alias("is_top_level")),
        cases,
    )


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Tokyo", FEED_TIME_ZONE])
def test_day_starts_at_local_midnight_in_any_session_time_zone(
    spark, settings, session_zone
):
    settings(**{"spark.sql.session.timeZone": session_zone})
    cases = {
        utc(2024, 1, 30, 8): utc(2024, 1, 30, 8),
        utc(2024, 1, 30, 7, 59, 59, 999_999): utc(2024, 1, 29, 8),
        utc(2024, 3, 10, 20): utc(2024, 3, 10, 8),
        utc(2024, 3, 11, 20): utc(2024, 3, 11, 7),
        utc(2024, 11, 4, 7, 30): utc(2024, 11, 3, 7),
        utc(1969, 12, 31, 9): utc(1969, 12, 31, 8),
    }
    assert_expression_results(
        spark,
        days.day_start(days.local_date("value", FEED_TIME_ZONE), FEED_TIME_ZONE),
        cases,
        "timestamp",
    )
    assert {
        as_of: days.get_day_cutoff(as_of, FEED_TIME_ZONE) for as_of in cases
    } == cases


def test_day_cutoff_subtracts_calendar_days_across_dst():
    assert days.get_day_cutoff(
        utc(2024, 3, 11, 20), FEED_TIME_ZONE, days_back=1
    ) == utc(2024, 3, 10, 8)


def test_day_cutoff_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        days.get_day_cutoff(datetime(2024, 3, 11), FEED_TIME_ZONE)


def test_iso_timestamps_and_dates_are_parsed_strictly(spark):
    timestamp_cases = {
        "2024-03-09T00:36:21.250-08:00": utc(2024, 3, 9, 8, 36, 21, 250_000),
        "2024-03-09T00:36Z": utc(2024, 3, 9, 0, 36),
        "2024-03-09T06:00:00+0530": utc(2024, 3, 9, 0, 30),
        **dict.fromkeys(
            ["2024-03-09T00:36:21", "2024-02-30T00:00:00Z", "2024", "now", None]
        ),
    }
    assert_expression_results(spark, days.parse_iso_timestamp("value"), timestamp_cases)
    date_cases = {
        "2024-03-09": date(2024, 3, 9),
        **dict.fromkeys(["2024-3-9", "2024-13-01", "2024-03-09\n", "today"]),
    }
    assert_expression_results(spark, days.parse_iso_date("value"), date_cases)


def test_vote_tier_thresholds_are_exclusive(spark):
    cases = {None: None, 50: None, 51: 50, 100: 50, 101: 100, 200: 100, 201: 200}
    assert_expression_results(spark, vote_tier("value"), cases, "bigint")
    assert_expression_results(
        spark, vote_tier("value", [30, 10]), {10: None, 11: 10, 31: 30}, "bigint"
    )


def test_json_must_be_one_complete_object(spark):
    # These malformed inputs are synthetic.
    malformed_json = [
        '{"id":1',
        '{"id":1}x',
        '{"id":1}]',
        '{"id":1},{"id":2}]',
        '{"id":1,"name":{"a":',
        "{'id':1}",
    ]
    cases = {
        ' {"name":"\\u00e9", "id":4294967296}\n': (2**32, "é"),
        '{"id":"1","name":"a"}': (None, "a"),
        '{"id":1.0,"name":""}': (None, ""),
        "{}": (None, None),
        **dict.fromkeys([*malformed_json, '[{"id":1}]', "null", "", None]),
    }
    assert_expression_results(
        spark, parse_json_object("value", "id bigint, name string"), cases
    )


def test_extracts_normalised_distinct_email_addresses(spark):
    cases = {
        " A@x\r\n;b@y;a@X": ("a@x", "b@y"),
        "a b@x;@x;a@;a@@x;;c@z": ("c@z",),
        "": (),
        None: None,
    }
    assert_expression_results(spark, text.extract_email_addresses("value"), cases)


def test_trigrams_of_normalised_name(spark):
    cases = {"A-a a'ab": ("aaa", "aab"), "aB": (), None: None}
    assert_expression_results(spark, text.trigrams(text.normalize_name("value")), cases)


def test_values_are_rendered_verbatim(spark):
    rows = [
        ("{product}", "A$&B {link} %s", "https://s.example/$1", 50),
        ("ann", None, "l", 50),
    ]
    rendered = render_message(
        F.lit("@{handle} 100% {product}|{link}|{tier}"),
        "handle",
        "name",
        "link",
        "tier",
    )
    assert_rows_equal(
        create_df(
            spark, "handle string, name string, link string, tier bigint", rows
        ).select(rendered),
        [
            ("@{product} 100% A$&B {link} %s|https://s.example/$1|50",),
            ("@ann 100% |l|50",),
        ],
    )


def test_template_selection_is_roughly_uniform_within_each_tier(spark):
    messages_df = spark.range(2_000).selectExpr(
        "id", "explode(array(50L, 75L)) AS tier", "'ann' AS handle"
    )
    templates_df = messages_df.select(
        "tier", pick_template("id", "tier", "handle", AlertRules(thresholds=[50, 75]))
    )
    template_counts = Counter(map(tuple, templates_df.collect()))
    assert set(template_counts) == {(50, template) for template in TEMPLATES[50]} | {
        (75, template) for template in GENERAL_TEMPLATES
    }
    assert all(425 <= count <= 575 for count in template_counts.values())


@pytest.mark.parametrize("thresholds", [[], [0, 50], [50, 50]])
def test_rejects_invalid_thresholds(thresholds):
    with pytest.raises(ValueError, match="thresholds"):
        AlertRules(thresholds=thresholds)
