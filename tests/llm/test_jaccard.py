"""Tests for the Jaccard similarity join against a brute-force, all-pairs reference."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from launchwatch.llm import jaccard, queries
from launchwatch.llm.partenum import PartEnum
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    apply_random_edits,
    assign_doc_ids,
    random_words,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, sample_dir


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.sampled_from(["0.3", "0.8", "0.85", "0.99", "1"]),
    st.integers(1, 700),
    st.floats(0, 1),
    st.integers(0, 999),
)
def test_shared_signature_count_exceeds_slack_at_threshold(
    threshold, n_common, split_fraction, seed
):
    n_different = int(n_common / Fraction(threshold)) - n_common
    elements = np.random.default_rng(seed).integers(
        2**64, size=n_common + n_different, dtype=np.uint64
    )
    n_left_only = int(n_different * split_fraction)
    sets = elements[: n_left_only + n_common], elements[n_left_only:]
    signature_batches = PartEnum(Fraction(threshold)).sign(
        np.concatenate(sets), np.cumsum([0, *map(len, sets)])
    )
    signatures, row_ids, bands, slack = map(np.concatenate, zip(*signature_batches))
    in_shared_band = bands == min(bands[row_ids == 0].max(), bands[row_ids == 1].max())
    assert (
        len(
            set(signatures[in_shared_band & (row_ids == 0)])
            & set(signatures[row_ids == 1])
        )
        > slack[in_shared_band].max()
    )
    assert slack.min() >= 0


def make_near_duplicate_corpus():
    """Build a corpus of borderline near-duplicates, a chain, a large cluster, boilerplate, case variants and edge cases."""
    rng, texts = random.Random(1), []
    for seed, length in enumerate([3, 6, 12, 25, 40, 80, 150, 300, 1200]):
        texts += [
            apply_random_edits(
                random_words(seed, length), rng.randint(0, length // 25 + 1), rng
            )
            for _ in range(8)
        ]
    texts += [random_words(20, 400)[start : start + 100] for start in range(0, 300, 6)]
    texts += [
        apply_random_edits(random_words(21, 90), rng.randint(1, 4), rng)
        for _ in range(120)
    ]
    texts += [
        random_words(22, 60) + random_words(100 + seed, rng.randint(1, 30))
        for seed in range(60)
    ]
    case_variants = ["ONE", "école", "École", "\n".join(texts[-1]).upper()]
    return assign_doc_ids(
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *case_variants, *map(" ".join, texts)]
    )


@pytest.mark.parametrize(
    ("width", "threshold", "count_links"), [(4, 0.85, False), (5, 0.8, True)]
)
def test_clusters_and_link_counts_match_reference(
    spark, monkeypatch, width, threshold, count_links
):
    monkeypatch.setattr(jaccard, "BLOCK_SIDE", 32)
    docs = make_near_duplicate_corpus()
    clusters_df = jaccard.cluster_near_duplicates(
        with_edge_case_rows(spark, docs), width, threshold, count_links
    )
    assert_rows_equal(
        clusters_df,
        [
            row[: 3 + count_links]
            for row in plain.find_near_duplicate_groups(docs, width, threshold)
        ],
    )


def test_deduplicates_pair_at_exact_threshold_and_keeps_smallest_id(spark):
    words_a = random_words(1, 24)
    words_b = random_words(2, 24)
    docs = documents(
        spark,
        dict(
            enumerate(
                map(
                    " ".join,
                    [words_a, words_a[:20], words_b, words_b[:19], words_a, [], []],
                )
            )
        ),
    )
    deduplicated_df = jaccard.drop_near_duplicates(
        docs.union(docs).selectExpr("*", "map(1, 2) AS unordered")
    )
    assert_rows_equal(
        deduplicated_df.drop("unordered"),
        docs.filter("doc_id IN (0, 2, 3, 5, 6)").collect(),
    )


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    captured_tiles = []
    original_compare = jaccard._compare
    monkeypatch.setattr(
        jaccard,
        "_compare",
        lambda tiles, *args: captured_tiles.append(tiles)
        or original_compare(tiles, *args),
    )
    monkeypatch.setattr(jaccard, "BLOCK_SIDE", 64)
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", f"concat('{' '.join(random_words(3, 50))} ', id) AS text"
    )
    assert_rows_equal(
        jaccard.cluster_near_duplicates(docs).groupBy("component_id").count(),
        [(0, 3000)],
    )
    assert sum(tiles.count() for tiles in captured_tiles) < 30 * 3000


def test_link_counting_shuffle_volume_scales_linearly_with_cluster_size(
    spark, monkeypatch
):
    captured_tiles = []
    original_compare = jaccard._compare
    monkeypatch.setattr(
        jaccard,
        "_compare",
        lambda tiles, *args: captured_tiles.append(tiles)
        or original_compare(tiles, *args),
    )
    for size in (2000, 4000):
        rng, words = random.Random(1), random_words(3, 200)
        near_duplicates = [apply_random_edits(words, 1, rng) for _ in range(size)] + [
            words[:177]
        ]
        clusters_df = jaccard.cluster_near_duplicates(
            documents(spark, dict(enumerate(map(" ".join, near_duplicates)))),
            count_links=True,
        )
        assert_rows_equal(
            clusters_df.groupBy("component_id", "n_links").count(),
            [(0, size, size + 1)],
        )
    small_count, large_count = (tiles.count() for tiles in captured_tiles)
    assert large_count <= 2.3 * small_count


@pytest.mark.parametrize("count_links", [False, True])
def test_empty_corpus_returns_no_clusters(spark, count_links):
    assert jaccard.cluster_near_duplicates(
        documents(spark, []), count_links=count_links
    ).isEmpty()


def test_jaccard_groups_matches_sql_on_sample_data(spark):
    assert_matches_sql(
        queries.jaccard_groups(spark, sample_dir("sf0.01")), "jaccard_groups"
    )


def test_jaccard_groups_counts_links_per_document(spark, tmp_path):
    words = [f"word{n}" for n in range(120)]
    overlapping_docs = {
        doc_id: " ".join(words[start : start + 100])
        for doc_id, start in enumerate([0, 0, 6, 12])
    }
    documents(spark, overlapping_docs | {4: "alone", 5: None}).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    clusters_df = queries.jaccard_groups(spark, str(tmp_path)).select(
        "doc_id", "component_id", "n_links"
    )
    assert_rows_equal(
        clusters_df, [(0, 0, 2), (1, 0, 2), (2, 0, 3), (3, 0, 1), (4, 4, 0), (5, 5, 0)]
    )
