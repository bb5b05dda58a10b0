"""Tests comparing the generic operators with plain Python reference implementations on skewed input."""

import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from launchwatch.operators import keyed, timeline
from launchwatch.operators.joins import many_to_many_join, skew_join
from launchwatch.operators.numbering import assign_serial_ids, number_rows
from launchwatch.operators.reach import count_reach, split_reach
from launchwatch.operators.similarity import fuzzy_join_names
from tests.metering import metered
from tests.support import assert_rows_equal, at_hour, create_df

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_latest_and_earliest_per_key_select_whole_rows_by_time_then_seq(spark):
    rows = [
        (1, at_hour(2), 1, 70, 3),
        (1, at_hour(2), 2, None, 4),
        (1, at_hour(1), 3, 90, None),
        (1, at_hour(1), 3, 90, None),
    ]
    polls = create_df(
        spark, "id int, observed_at timestamp, seq int, votes int, comments int", rows
    )
    assert_rows_equal(
        keyed.latest_per_key(polls, ["id"], ["votes", "comments"]), [(1, None, 4)]
    )
    assert_rows_equal(
        keyed.earliest_per_key(polls, ["id"], ["votes", "comments"]), [(1, 90, None)]
    )


def test_insert_update_and_upsert_merge_by_key(spark):
    existing = create_df(
        spark, "id int, value string", [(1, "old"), (2, "old"), (4, None)]
    )
    incoming = create_df(spark, "id int, value string", [(2, None), (3, "new")])
    assert_rows_equal(
        keyed.insert_if_absent(existing, incoming, ["id"]),
        [(1, "old", False), (2, "old", False), (3, "new", True), (4, None, False)],
    )
    updated = [(1, "old", "kept"), (2, None, "updated"), (4, None, "kept")]
    assert_rows_equal(keyed.update_matched(existing, incoming, ["id"]), updated)
    assert_rows_equal(
        keyed.upsert(existing, incoming, ["id"]).drop("previous"),
        [*updated, (3, "new", "inserted")],
    )


def test_skew_join_splits_hot_key_partition(spark, settings):
    settings(
        **{
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        }
    )
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 4 = 0, id, 0) AS key", "md5(string(id)) AS text"
    )
    lookup = (
        spark.range(60_000)
        .groupBy(F.col("id").alias("key"))
        .agg(F.max("id").alias("answer"))
    )
    totals = (
        skew_join(df, lookup, "key", "left")
        .groupBy("key")
        .agg(F.max("text"), F.count("answer").alias("n"))
    )
    assert sum(row.n for row in totals.collect()) == 60_000
    assert "skew=true" in totals._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_row_numbers_are_contiguous_for_any_partition_count(
    spark, settings, partitions
):
    settings(**NO_COALESCE_CONF, **{"spark.sql.shuffle.partitions": partitions})
    values = random.Random(1).sample(range(-500, 500), 30)
    numbered = number_rows(
        create_df(spark, "value int", [(value,) for value in values]),
        [F.desc("value")],
        "n",
        2**40,
    )
    assert_rows_equal(
        numbered,
        [(value, n) for n, value in enumerate(sorted(values, reverse=True), 2**40 + 1)],
    )


@pytest.mark.parametrize(("stored_ids", "first"), [([], 1), ([3, 9], 10), ([-5], -4)])
def test_serial_ids_continue_from_max_existing_id(spark, stored_ids, first):
    existing = create_df(spark, "id bigint", [(stored_id,) for stored_id in stored_ids])
    added = assign_serial_ids(
        create_df(spark, "name string", [("b",), ("a",)]), existing, "id", ["name"]
    )
    assert_rows_equal(added, [("a", first), ("b", first + 1)])


@pytest.fixture(scope="module")
def events():
    """Generate events with two hot keys and many low-volume keys. All rows of one hot key share a timestamp."""
    rng = random.Random(2)
    keys = [rng.choice([0, 1, rng.randrange(2, 200)]) for _ in range(3_000)]
    values = [None, 1, 1, 1, 1, 1, 2]
    return [
        (key, at_hour(rng.randrange(50) if key else 0), seq, rng.choice(values))
        for seq, key in enumerate(keys)
    ]


EVENTS_SCHEMA = "key int, observed_at timestamp, seq bigint, value int"


@pytest.mark.parametrize("min_slice_rows", [1, 10**6])
def test_window_results_are_independent_of_slice_boundaries(
    spark, monkeypatch, events, min_slice_rows
):
    monkeypatch.setattr(timeline, "MIN_SLICE_ROWS", min_slice_rows)
    df = create_df(spark, EVENTS_SCHEMA, events)
    window_funcs = {
        "before": timeline.lag_row("seq", "value"),
        "after": timeline.lead_row("seq"),
        "earlier": timeline.count_preceding(),
        "later": timeline.count_following(),
        "peak": timeline.max_preceding("seq"),
        "low": timeline.min_following("seq"),
    }
    expected = []
    for _, group in groupby(sorted(events), key=lambda event: event[0]):
        ordered = [event[2:] for event in group]
        seqs = [seq for seq, _ in ordered]
        for index, seq in enumerate(seqs):
            preceding = seqs[:index]
            following = seqs[index + 1 :]
            neighbours = ordered[index - 1] if preceding else None, (
                (following[0],) if following else None
            )
            extremes = max(preceding, default=None), min(following, default=None)
            expected.append(
                (seq, *neighbours, len(preceding), len(following), *extremes)
            )
    assert_rows_equal(
        timeline.SkewAwareWindow(df, "key", keyed.OBSERVATION_ORDER)
        .fold(df, **window_funcs)
        .select("seq", *window_funcs),
        expected,
    )


def test_hot_keys_are_split_across_window_partitions(spark, events):
    df = create_df(spark, EVENTS_SCHEMA, events)
    sliced = timeline.SkewAwareWindow(df, "key", keyed.OBSERVATION_ORDER).fold(
        df, earlier=timeline.count_preceding()
    )
    assert (
        sliced.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < len(events) / 10
    )


@pytest.mark.parametrize(
    "prepare", [timeline.SkewAwareWindow.distinct, timeline.SkewAwareWindow.thin_out]
)
def test_window_task_size_is_bounded_with_one_shuffle_partition(
    spark, settings, prepare
):
    settings(**{"spark.sql.shuffle.partitions": "1"})
    df = spark.range(600_000).selectExpr(
        "if(id % 10 = 0, -1, id DIV 10) AS key", "id AS seq"
    )
    window = timeline.SkewAwareWindow(df, "key", ["seq"])
    windowed = window.fold(prepare(window, df), earlier=timeline.count_preceding())
    correct_count = F.expr(
        "count_if(earlier = if(key < 0, seq DIV 10, seq % 10 - 1)) AS right"
    )
    with metered(spark) as metrics:
        tasks = (
            windowed.groupBy(F.spark_partition_id())
            .agg(F.expr("count(*) AS held"), correct_count)
            .collect()
        )
    assert (
        sum(task.held for task in tasks) == sum(task.right for task in tasks) == 600_000
    )
    assert max(task.held for task in tasks) < 300_000
    assert metrics.rows_shuffled < 700_000


def test_heavily_duplicated_row_is_aggregated_before_windowing(spark, events):
    df = create_df(spark, EVENTS_SCHEMA, events + events[:1] * 1_500)
    aggregated = timeline.SkewAwareWindow(df, "key", keyed.OBSERVATION_ORDER).thin_out(
        df
    )
    assert_rows_equal(
        aggregated, [(*events[0], 1_501), *((*event, 1) for event in events[1:])]
    )


@pytest.mark.parametrize("mass_copies", [0, 1_500])
def test_scd2_versions_span_slice_boundaries_and_ignore_duplicates(
    spark, events, mass_copies
):
    expected = []
    for key, group in groupby(sorted(events), key=lambda event: event[0]):
        runs = [list(run) for _, run in groupby(group, key=lambda event: event[3])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (key, n, run[0][3], run[0][1], end, len(run))
            for n, (run, end) in enumerate(zip(runs, end_times), 1)
        ]
    df = create_df(
        spark, EVENTS_SCHEMA, events + events[::3] + events[:1] * mass_copies
    )
    assert_rows_equal(
        timeline.build_scd2_history(df, "key", keyed.OBSERVATION_ORDER, ["value"]),
        expected,
    )


def test_reach_counts_distinct_members_without_expanding_largest_group(spark):
    rng = random.Random(3)
    team_members = {(0, member) for member in range(300)} | {
        (rng.randrange(1, 20), rng.randrange(600)) for _ in range(60)
    }
    owner_teams = [
        (rng.randrange(200), rng.choice([0, rng.randrange(25)])) for _ in range(400)
    ]
    dfs = create_df(spark, "owner int, team int", owner_teams), create_df(
        spark, "team int, member int", team_members
    )
    members_by_owner = {owner: set() for owner, _ in owner_teams}
    for owner, team in owner_teams:
        members_by_owner[owner] |= {
            member for group, member in team_members if group == team
        }
    reach_counts = count_reach(*dfs, "owner", "team", "member", "n")
    assert_rows_equal(
        reach_counts,
        [
            (owner, len(members))
            for owner, members in members_by_owner.items()
            if members
        ],
    )
    assert (
        split_reach(*dfs, "owner", "team", "member").extra.count()
        < sum(map(len, members_by_owner.values())) / 50
    )


@pytest.mark.parametrize(
    ("threshold", "width"), [(0.6, 2), (0.6, 1), (0.6, 4), (0.3, 3), (1.0, 2)]
)
def test_fuzzy_join_matches_brute_force_jaccard_similarity(spark, threshold, width):
    rng = random.Random(4)
    stems = [
        "".join(rng.choices("abcdefgh", k=size))
        for size in [*range(2, 24), 30, 50, 55, 60, 90, 330, 500]
    ]

    def generate_variants():
        stem_offsets = [
            (rng.randint(0, len(stem) // 3), stem) for stem in stems for _ in range(4)
        ]
        variants = [
            stem[offset:] + rng.choice(["", "x", " Labs"])
            for offset, stem in stem_offsets
        ]
        return [None, "", "é!", "A-b C", *stems[:9], *variants]

    def extract_trigrams(name):
        normalized = re.sub("[^a-z0-9]", "", (name or "").lower())
        return {normalized[start : start + 3] for start in range(len(normalized) - 2)}

    left = generate_variants()
    right = generate_variants()
    expected = [
        (
            i,
            j,
            float(
                f"{len(left_trigrams & right_trigrams) / len(left_trigrams | right_trigrams):.10g}"
            ),
        )
        for i, left_trigrams in enumerate(map(extract_trigrams, left))
        for j, right_trigrams in enumerate(map(extract_trigrams, right))
        if left_trigrams
        and len(left_trigrams & right_trigrams) / len(left_trigrams | right_trigrams)
        >= threshold
    ]
    dfs = create_df(spark, "i int, one string", enumerate(left)), create_df(
        spark, "j int, other string", enumerate(right)
    )
    assert_rows_equal(
        fuzzy_join_names(*dfs, "one", "other", threshold, width).select(
            "i", "j", "similarity"
        ),
        expected,
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_many_to_many_join_balances_partitions_when_both_sides_are_skewed(
    spark, settings, broadcast_limit
):
    settings(**{"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    join_key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 1 THEN id END AS company"
    left, right = (
        spark.range(6000).selectExpr(f"id AS {name}", join_key_expr)
        for name in ("product", "person")
    )
    count_and_checksum = F.count("*"), F.expr("bit_xor(xxhash64(product, person))")
    joined = many_to_many_join(left, right, "company")
    assert (
        joined.agg(*count_and_checksum).first()
        == left.join(right, "company").agg(*count_and_checksum).first()
    )
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 2 * sum(
        partition_sizes
    ) / len(partition_sizes)
