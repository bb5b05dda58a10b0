"""Tests for model accuracy on held-out launches and for data leakage."""

import json
import math
import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from launchwatch.functions.text import words
from launchwatch.models import bursts, company_match, early_votes, topics
from launchwatch.queries import models
from launchwatch.queries.base import read
from launchwatch.queries.statements import render_statement
from launchwatch.sources.tables import COMPANIES, POST_POLLS, PRODUCT_LINKS, PRODUCTS
from tests.support import (
    assert_rows_equal,
    at_hour,
    create_duckdb_connection,
    create_df,
    sample_dir,
)

SPLIT = models.DEFAULT_SPLIT
TRAIN_BEFORE = SPLIT - timedelta(days=1)
LAST_FULL_DAY = datetime(2024, 3, 10, 20, tzinfo=UTC)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request):
    return sample_dir(request.param)


def held_out(input_dir, predictions):
    """Return outcomes for the training launches and for predicted launches with a complete first day."""
    outcomes = create_duckdb_connection(input_dir).sql(f"""
        SELECT product_id, started, max(votes_count) > 100 AS broke_out,
            ln(1 + last(votes_count ORDER BY observed_at, seq)) AS log_votes
        FROM (SELECT *, min(observed_at) OVER (PARTITION BY product_id) AS started FROM ({render_statement("vote_polls")}))
        WHERE observed_at <= started + INTERVAL 24 HOUR
        GROUP BY ALL
    """)
    outcomes = outcomes.df()
    predictions = predictions.toArrow().to_pandas()
    assert sorted(predictions.product_id) == sorted(
        outcomes.product_id[outcomes.started >= SPLIT]
    )
    test_set = outcomes.merge(predictions, on="product_id")
    assert (test_set.started == test_set.first_polled).all()
    return (
        outcomes[outcomes.started < TRAIN_BEFORE],
        test_set[test_set.started <= LAST_FULL_DAY],
    )


def test_breakout_model_meets_auc_and_brier_score_thresholds(spark, folder):
    train_set, test_set = held_out(folder, models.predict_breakout(spark, folder))
    probability = test_set.probability.to_numpy()
    label = test_set.broke_out.to_numpy()
    assert ((0 <= probability) & (probability <= 1)).all()
    assert (probability[label][:, None] > probability[~label]).mean() >= 0.88
    assert np.mean((probability - label) ** 2) <= 0.6 * np.mean(
        (train_set.broke_out.mean() - label) ** 2
    )


def test_vote_forecast_outperforms_median_baseline(spark, folder):
    train_set, test_set = held_out(folder, models.forecast_votes(spark, folder))
    log_mae = (np.log1p(test_set.forecast) - test_set.log_votes).abs().mean()
    assert (test_set.forecast >= 0).all()
    assert (
        log_mae
        <= 0.55 * (train_set.log_votes.median() - test_set.log_votes).abs().mean()
    )


@pytest.mark.parametrize(
    "predict", [early_votes.predict_breakout, early_votes.forecast_votes]
)
def test_future_polls_do_not_leak_into_predictions(spark, predict):
    [polls] = read(spark, sample_dir("sf0.01"), POST_POLLS)
    start_times = (
        polls.where("votes_count >= 0")
        .groupBy("product_id")
        .agg(F.min("observed_at").alias("started"))
    )
    is_available = (F.col("started") < TRAIN_BEFORE) | F.expr(
        "observed_at <= started + INTERVAL 2 HOURS"
    )
    full, truncated = (
        {row[0]: row[2] for row in predict(df, TRAIN_BEFORE, SPLIT).collect()}
        for df in (polls, polls.join(start_times, "product_id").where(is_available))
    )
    assert truncated == pytest.approx(full, rel=1e-6)


def test_company_match_is_accurate_and_calibrated(spark, folder):
    rows = models.learned_company_match(spark, folder).collect()
    linked = create_duckdb_connection(folder).sql(f"""
        SELECT product_id, list(company_id) FILTER (company_id IN (SELECT company_id FROM companies))
        FROM products LEFT JOIN product_links USING (product_id) WHERE created_at >= '{SPLIT}' GROUP BY ALL
    """)
    ground_truth = dict(linked.fetchall())
    assert sorted(row.product_id for row in rows) == sorted(ground_truth)
    assert all(0 <= row.confidence <= 1 for row in rows)
    labeled_rows = [row for row in rows if ground_truth[row.product_id]]
    accuracy = np.mean(
        [row.company_id in ground_truth[row.product_id] for row in labeled_rows]
    )
    assert accuracy >= 0.6
    assert np.mean([row.confidence for row in labeled_rows]) == pytest.approx(
        accuracy, abs=0.1
    )


def test_urls_and_future_links_do_not_leak_into_company_match(spark):
    products, links, companies = read(
        spark, sample_dir("sf0.01"), PRODUCTS, PRODUCT_LINKS, COMPANIES
    )
    train_links = links.join(
        products.where(F.col("created_at") < SPLIT), "product_id", "left_semi"
    )
    texts = products.select("product_id", "created_at", "product_name", "tagline")
    masked_companies = companies.withColumn(
        "doc", F.regexp_replace("doc", "company_url", "hidden")
    )
    full, masked = (
        {
            row[:2]: row.confidence
            for row in company_match.learned_company_match(*tables, SPLIT).collect()
        }
        for tables in [
            (products, links, companies),
            (texts, train_links.union(train_links), masked_companies),
        ]
    )
    assert masked == pytest.approx(full, rel=1e-6)


@pytest.mark.parametrize("namesakes", [0, 3 * company_match.COMMON_KEY_THRESHOLD])
def test_company_matches_on_any_name_token_despite_more_popular_similar_name(
    spark, namesakes
):
    rng = random.Random(3)
    brands, suffixes, pitches = (
        ["".join(rng.choices("abcdefghijklmnop", k=8)) for _ in range(200)]
        for _ in range(3)
    )
    companies = [(f"{brands[n // 2]} {suffixes[n]}", pitches[n]) for n in range(60)]
    companies += [("Acme Zyxwv", "maps"), ("Acme Qrstu", "recipes"), ("星帳", None)]
    companies += [
        (f"Acme {suffixes[100 + n]}", pitches[100 + n]) for n in range(namesakes)
    ]
    companies += [
        *((f"Nova {suffixes[100 + n]}", None) for n in range(namesakes)),
        ("Nova", None),
    ]
    train_company_ids = [*range(60), *[*range(0, 62, 2)] * 4]
    test_texts = [
        ("Acme", None),
        ("Acme", "recipes"),
        ("Acme Qrstu", None),
        ("星帳", None),
        ("Nova", None),
    ]
    rows = [
        (
            n,
            TRAIN_BEFORE,
            name.split()[0] if n % 4 < 2 else name,
            None if n % 3 else pitch,
        )
        for n, (name, pitch) in enumerate(
            companies[company_id] for company_id in train_company_ids
        )
    ]
    rows += [(1000 + n, SPLIT, *texts) for n, texts in enumerate(test_texts)]
    matched = company_match.learned_company_match(
        create_df(
            spark,
            "product_id bigint, created_at timestamp, product_name string, tagline string",
            rows,
        ),
        create_df(
            spark,
            PRODUCT_LINKS.schema,
            [(n, n, company_id) for n, company_id in enumerate(train_company_ids)],
        ),
        create_df(
            spark,
            COMPANIES.schema,
            enumerate(
                json.dumps({"name": name, "pitch": pitch}) for name, pitch in companies
            ),
        ),
        SPLIT,
    )
    assert [row.company_id for row in matched.orderBy("product_id").collect()] == [
        60,
        61,
        61,
        62,
        len(companies) - 1,
    ]


@pytest.mark.parametrize("holders", [company_match.COMMON_KEY_THRESHOLD + 1, 300])
def test_company_match_selects_best_candidate_given_only_a_common_token(spark, holders):
    rng = random.Random(5)
    random_words = iter(lambda: "".join(rng.choices("abcdefghijklmnop", k=8)), None)

    def make_long_name(brand):
        return " ".join([brand, *(next(random_words) for _ in range(4))])

    brands = [next(random_words) for _ in range(30)]
    company_names = [
        *(f"{brand} {next(random_words)}" for brand in brands),
        *map(make_long_name, brands),
    ]
    company_names += [
        *(make_long_name("Nova") for _ in range(holders - 1)),
        "Nova Labs",
    ]
    train_set = [*enumerate(brands), *((n, company_names[n]) for n in range(30, 61))]
    rows = [
        *((n, TRAIN_BEFORE, name, None) for n, name in train_set),
        *((n, SPLIT, "Nova", None) for n in (1000, 1001)),
    ]
    matched = company_match.learned_company_match(
        create_df(
            spark,
            "product_id bigint, created_at timestamp, product_name string, tagline string",
            rows,
        ),
        create_df(spark, PRODUCT_LINKS.schema, [(n, n, n) for n, _ in train_set]),
        create_df(
            spark,
            COMPANIES.schema,
            enumerate(json.dumps({"name": name}) for name in company_names),
        ),
        SPLIT,
    )
    assert_rows_equal(
        matched.select("product_id", "company_id"),
        [(1000, len(company_names) - 1), (1001, len(company_names) - 1)],
    )


def test_score_bound_pruning_preserves_best_company_matches(spark, monkeypatch):
    rng = random.Random(6)

    def make_text(stem):
        return " ".join(
            f"{stem}{letter}" for letter in rng.sample("abcdef", rng.randint(1, 3))
        )

    companies = [(make_text("brand"), make_text("use")) for _ in range(300)]
    rows = [(n, TRAIN_BEFORE, *companies[n % 90]) for n in range(150)]
    rows += [(1000 + n, SPLIT, make_text("brand"), make_text("use")) for n in range(40)]
    tables = (
        create_df(
            spark,
            "product_id bigint, created_at timestamp, product_name string, tagline string",
            rows,
        ),
        create_df(spark, PRODUCT_LINKS.schema, [(n, n, n % 90) for n in range(150)]),
        create_df(
            spark,
            COMPANIES.schema,
            enumerate(
                json.dumps({"name": name, "pitch": pitch}) for name, pitch in companies
            ),
        ),
    )
    pruned = {
        row[:2]: row.confidence
        for row in company_match.learned_company_match(*tables, SPLIT).collect()
    }

    def get_all_words(company_words, products, candidates, confidence):
        return candidates.select("product_id", "word").distinct()

    monkeypatch.setattr(company_match, "_open_words", get_all_words)
    unpruned = {
        row[:2]: row.confidence
        for row in company_match.learned_company_match(*tables, SPLIT).collect()
    }
    assert pruned == pytest.approx(unpruned, rel=1e-6)


def test_injected_bursts_are_flagged_and_organic_launches_are_not(spark):
    rng = random.Random(1)
    burst_hours = {product_id: rng.uniform(6, 18) for product_id in range(15)}
    rows = []
    for product_id in range(400):
        final_votes = rng.uniform(10, 150 if product_id in burst_hours else 900)
        time_constant = rng.uniform(2, 9)
        for hours in (step * 1.5 + rng.random() for step in range(16)):
            burst_votes = 120 if hours >= burst_hours.get(product_id, math.inf) else 0
            votes = (
                int(final_votes * (1 - math.exp(-hours / time_constant))) + burst_votes
            )
            rows.append(
                (
                    product_id,
                    at_hour(0),
                    at_hour(hours),
                    len(rows),
                    None if rng.random() < 0.02 else votes,
                )
            )
    schema = "product_id bigint, created_at timestamp, observed_at timestamp, seq bigint, votes_count bigint"
    flagged = (
        bursts.suspicious_vote_bursts(create_df(spark, schema, rows + rows[::9]))
        .where("suspicious")
        .toArrow()
    )
    assert sorted(flagged["product_id"].to_pylist()) == sorted(burst_hours)
    for row in flagged.to_pylist():
        assert (
            timedelta(0)
            <= row["burst_at"] - at_hour(burst_hours[row["product_id"]])
            <= timedelta(hours=4)
        )
        assert row["tier_gained"] and not row["fell_back"]


def test_bursts_in_first_hour_or_reverted_within_an_hour_are_flagged(spark):
    rng = random.Random(4)
    burst_intervals = {0: (0.0, 99), 1: (0.5, 99), 2: (5.1, 5.5)}
    rows = [(999, None, at_hour(1), -1, 500)]
    for product_id in range(300):
        final_votes = rng.uniform(10, 100 if product_id in burst_intervals else 900)
        time_constant = rng.uniform(2, 9)
        start, end = burst_intervals.get(product_id, (0, 0))
        for hours in (0.3, 0.7, 1.5, 2.5, 4, 5.05, 5.3, 5.8, 8, 12):
            votes = int(final_votes * (1 - math.exp(-hours / time_constant))) + 150 * (
                start <= hours < end
            )
            rows.append((product_id, at_hour(0), at_hour(hours), len(rows), votes))
    schema = "product_id bigint, created_at timestamp, observed_at timestamp, seq bigint, votes_count bigint"
    scored = bursts.suspicious_vote_bursts(create_df(spark, schema, rows))
    assert scored.where("NOT suspicious").count() == 298
    flagged = scored.where("suspicious").select("product_id", "burst_at", "fell_back")
    assert_rows_equal(
        flagged,
        [(0, at_hour(0.3), False), (1, at_hour(0.7), False), (2, at_hour(5.3), True)],
    )


def test_every_sample_product_with_votes_is_scored(spark, folder):
    products_with_votes = (
        create_duckdb_connection(folder)
        .sql(f"SELECT DISTINCT product_id FROM ({render_statement('vote_polls')})")
        .fetchall()
    )
    scored = models.suspicious_vote_bursts(spark, folder).toArrow()
    assert_rows_equal(scored.select(["product_id"]), products_with_votes)
    assert 0 < np.mean(scored["suspicious"].to_numpy()) < 0.08


def test_topic_vocabulary_is_not_truncated_on_large_input(spark):
    words_expr = "if(id < 50, array('beehive', 'pollen'), array('kind' || id % 2500, 'sort' || id % 2500)) AS words"
    word_topics = topics.learn_word_topics(
        spark.range(100_000).selectExpr("id AS product_id", words_expr), 3
    )
    assert (
        word_topics.count() == 5002
        and word_topics.where("word IN ('beehive', 'pollen')").count() == 2
    )


def test_synthetic_topics_are_recovered_despite_shared_phrasing(spark):
    rng = random.Random(2)
    nouns = [
        [f"{category}{letter}" for letter in "abcdef"]
        for category in ("cook", "code", "trip", "song", "cash", "game")
    ]
    verbs = [f"verb{letter}" for letter in "abcdefghij"]
    taglines = [
        f"{rng.choice(verbs)} your {' and '.join(rng.sample(nouns[n % 6], 2))}"
        for n in range(900)
    ]
    texts = create_df(
        spark, "product_id int, tagline string", enumerate([*taglines, None, ""])
    )
    texts = texts.select("product_id", words("tagline").alias("words"))
    assignments = dict(
        topics.assign_topics(texts, topics.learn_word_topics(texts, 6)).collect()
    )
    assert assignments.pop(900) == assignments.pop(901) == 0
    assert len(set(assignments.values())) == 6
    assert set(
        Counter((n % 6, topic) for n, topic in assignments.items()).values()
    ) == {150}


@pytest.mark.parametrize("launches", [30, 2000])
def test_dominant_category_gets_its_own_topic(spark, launches):
    rng = random.Random(3)
    categories = [
        ("cook", "cook", "code", "trip", "song")[n % 5] for n in range(launches)
    ]
    letters = "ab" if launches == 30 else "abcdef"
    taglines = [
        ["app", *(category + letter for letter in rng.sample(letters, 2))]
        for category in categories
    ]
    texts = create_df(spark, "product_id int, words array<string>", enumerate(taglines))
    assignments = topics.assign_topics(
        texts, topics.learn_word_topics(texts, 4)
    ).collect()
    assert sorted(
        topic for _, topic in {(categories[n], topic) for n, topic in assignments}
    ) == [1, 2, 3, 4]


def test_every_sample_launch_is_in_one_topic(spark):
    input_dir = sample_dir("sf0.01")
    rows = models.launch_topics(spark, input_dir).collect()
    assert (
        sum(row.launches for row in rows) == read(spark, input_dir, PRODUCTS)[0].count()
    )
    assert all(
        1 >= row.share_over_50 >= row.share_over_100 >= row.share_over_200 >= 0
        for row in rows
    )
    assert any(
        {"menus", "recipes", "kitchens"} <= set((row.top_words or "").split())
        for row in rows
    )
