"""Tests for deduplication of word windows and long byte substrings, checked against brute-force references."""

import hashlib
import os
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from launchwatch.llm import long_repeats, queries, repeats
from launchwatch.llm.run_index import RunIndex, build_suffix_array
from launchwatch.llm.substrings import remove_repeated_windows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    apply_random_edits,
    assign_doc_ids,
    random_words,
    read_sample_texts,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, sample_dir


def make_repetitive_corpus():
    """Build a corpus of exact and near duplicates, shared boilerplate, periodic and two-letter texts, and edge cases."""
    rng = random.Random(2)
    boilerplate = " ".join(random_words(1, 70))
    texts = [
        " ".join(apply_random_edits(random_words(2, 400), rng.randint(0, 9), rng))
        for _ in range(25)
    ]
    for _ in range(80):
        prefix, suffix = (
            "".join(rng.choices("éè a", k=rng.randint(0, 90))) for _ in range(2)
        )
        texts.append(prefix + boilerplate[: rng.choice([398, 399, 400, 999])] + suffix)
    texts += [
        "q" * 399,
        "r" * 400,
        "s" * 401,
        "tu" * 200 + "t",
        "vw" * 201,
        boilerplate[:200],
        boilerplate[200:],
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(0, 300))) for _ in range(20)]
    words = random_words(3, 30_000)
    return assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            " ".join(words),
            " ".join(words[9000:21_000] + random_words(4, 50) + words[:70]),
            *texts,
        ]
    )


@pytest.mark.parametrize(
    ("window", "fan_out"), [(1, 8192), (9, 8192), (20, 8192), (9, 4)]
)
def test_removes_duplicate_windows_after_first_occurrence(
    spark, monkeypatch, window, fan_out
):
    monkeypatch.setattr(repeats, "FAN_OUT", fan_out)
    monkeypatch.setattr(repeats, "_HELD", 1000)
    docs = make_repetitive_corpus()
    result_df = remove_repeated_windows(with_edge_case_rows(spark, docs), window)
    assert_rows_equal(
        result_df.drop("spans"), plain.without_repeated_windows(docs, window)
    )


@pytest.mark.parametrize(
    ("size", "crowded_bytes"), [(400, 1 << 20), (400, 3000), (23, 500)]
)
def test_removes_all_occurrences_of_long_repeats(
    spark, monkeypatch, size, crowded_bytes
):
    monkeypatch.setattr(long_repeats, "CROWDED_BYTES", crowded_bytes)
    docs = make_repetitive_corpus()
    result_df = long_repeats.remove_long_repeats(with_edge_case_rows(spark, docs), size)
    result_df = result_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(spans)", "kept"
    )
    assert_rows_equal(result_df, plain.remove_long_repeats(docs, size))


@pytest.mark.parametrize(
    "remove", [remove_repeated_windows, long_repeats.remove_long_repeats]
)
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(documents(spark, [])).isEmpty()


def test_hot_key_does_not_skew_its_bucket():
    hot_key_occurrences = repeats.pack_occurrences(
        np.full(64_000, 7, np.uint64), np.arange(64_000), 0, 1
    )
    assert (
        max(
            repeats._flush_blocks([hot_key_occurrences], buckets=64)[
                "count"
            ].to_pylist()
        )
        < 1500
    )


def test_bytes_per_occurrence_stay_bounded_at_100_tb_bucket_counts():
    keys = np.random.default_rng(0).integers(2**64, size=1 << 20, dtype=np.uint64)
    positions = np.arange(1 << 20)

    def measure_bytes(buckets, width):
        return repeats._flush_blocks(
            [repeats.pack_occurrences(keys, positions // 400, positions % 400, 20)],
            buckets,
            width,
        ).nbytes

    assert max(
        measure_bytes(8000**2, width=8000), measure_bytes(8000, width=1)
    ) < 1.5 * measure_bytes(320, width=1)


def test_sample_repeated_windows_match_sql_reference(spark):
    assert_matches_sql(
        queries.repeated_windows(spark, sample_dir("sf0.01")), "repeated_windows"
    )


def test_sample_long_repeats_match_python_reference(spark):
    expected = plain.remove_long_repeats(read_sample_texts("sf0.001"), 400)
    repeated_bytes = {
        row[0]: row[2]
        for row in plain.remove_long_repeats(read_sample_texts("sf0.001"), 200)
    }
    digests = [
        (*counts, hashlib.sha256(retained).hexdigest(), repeated_bytes[counts[0]])
        for *counts, retained in expected
    ]
    assert_rows_equal(queries.long_repeats(spark, sample_dir("sf0.001")), digests)


def test_duplicate_paragraph_below_threshold_is_reported_but_not_removed(spark):
    paragraph = " ".join(f"w{number:03}" for number in range(60))
    docs = {
        1: f"({paragraph})",
        2: f"see [{paragraph}] " + " ".join(random_words(7, 90)),
        3: " ".join(random_words(8, 90)),
        4: None,
    }
    result = long_repeats.remove_long_repeats(documents(spark, docs), report_bytes=200)
    result = {
        row.doc_id: (row.kept, row.n_repeated, row.repeated_spans)
        for row in result.collect()
    }
    assert result == {
        1: (docs[1].encode(), 299, [(1, 300)]),
        2: (docs[2].encode(), 299, [(5, 304)]),
        3: (docs[3].encode(), 0, []),
        4: (b"", 0, []),
    }


@pytest.mark.parametrize(
    ("size", "reported", "crowded_bytes"),
    [(400, 200, 1 << 20), (400, 200, 3000), (40, 23, 500)],
)
def test_short_repeats_are_counted_exactly_but_not_removed(
    spark, monkeypatch, size, reported, crowded_bytes
):
    monkeypatch.setattr(long_repeats, "CROWDED_BYTES", crowded_bytes)
    docs = make_repetitive_corpus()
    result_df = long_repeats.remove_long_repeats(
        with_edge_case_rows(spark, docs), size, reported
    )
    result_df = result_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(spans)", "kept", "n_repeated"
    )
    removal_rows, report_rows = (
        plain.remove_long_repeats(docs, min_bytes) for min_bytes in (size, reported)
    )
    assert_rows_equal(
        result_df,
        [(*row, report_row[2]) for row, report_row in zip(removal_rows, report_rows)],
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abaab" * 9]), max_size=25)
)
def test_index_bwt_and_matching_statistics_match_brute_force(fragments):
    text = b"".join(fragments) + b"\xff"
    data = np.frombuffer(text, np.uint8)
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(data).tolist() == suffix_array
    index = RunIndex.build(data)
    bwt = [text[start - 1] if start else -1 for start in (len(text), *suffix_array)]
    assert np.repeat(index.heads, index.lengths).tolist() == bwt
    lcp = [
        0,
        *(
            len(os.path.commonprefix([text[a:], text[b:]]))
            for a, b in zip(suffix_array, suffix_array[1:])
        ),
        0,
    ]
    assert index.matching_statistics(data)[suffix_array].tolist() == list(
        map(max, lcp, lcp[1:])
    )
    assert (
        RunIndex.build(data, 9).matching_statistics(data)
        == np.minimum(index.matching_statistics(data), 9)
    ).all()


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.sampled_from(b"ab\xff"), st.booleans()), min_size=1, max_size=150
    )
)
def test_matching_statistics_ignore_excluded_positions(flagged_bytes):
    text = bytes(byte for byte, _ in flagged_bytes)
    mask = np.array([included for _, included in flagged_bytes])
    positions = np.flatnonzero(mask)
    expected = [0] * len(text)
    for pos in positions:
        prefix_lengths = (
            len(os.path.commonprefix([text[pos:], text[other:]]))
            for other in positions
            if other != pos
        )
        expected[pos] = max(prefix_lengths, default=0)
    data = np.frombuffer(text, np.uint8)
    assert RunIndex.build(data).matching_statistics(data, mask).tolist() == expected


@pytest.mark.parametrize("part", ["heads", "lengths", "seams"])
def test_corrupting_run_arrays_changes_matching_statistics(part):
    words = random_words(5, 200)
    text = np.frombuffer(
        " ".join(words + apply_random_edits(words, 9, random.Random(1))).encode(),
        np.uint8,
    )
    index = RunIndex.build(text)
    corrupted = replace(index, **{part: np.roll(getattr(index, part), 1)})
    assert (
        corrupted.matching_statistics(text) != index.matching_statistics(text)
    ).mean() > 0.2


def test_duplicating_text_adds_few_runs_to_index():
    text = " ".join(random_words(5, 200)).encode() + b"\xff"
    single_copy_runs, multi_copy_runs = (
        len(RunIndex.build(np.frombuffer(text * copies, np.uint8)).heads)
        for copies in (1, 50)
    )
    assert multi_copy_runs <= single_copy_runs + 4


def test_index_groups_stay_within_size_limit_for_boilerplate_and_separator_lines(
    spark, monkeypatch
):
    boilerplate = " ".join(random_words(6, 65))
    indexed_dfs = []
    original_matches = long_repeats._matches
    docs = assign_doc_ids(
        [f"{n} {boilerplate} {n}" for n in range(1500)]
        + ["-" * n + "." for n in range(400, 1500)]
    )
    monkeypatch.setattr(long_repeats, "CROWDED_BYTES", 200_000)
    monkeypatch.setattr(
        long_repeats,
        "_matches",
        lambda df, size: indexed_dfs.append(df) or original_matches(df, size),
    )
    result_df = long_repeats.remove_long_repeats(documents(spark, docs)).select(
        "doc_id", "n_bytes", "n_removed"
    )
    assert_rows_equal(
        result_df, [row[:3] for row in plain.remove_long_repeats(docs, 400)]
    )
    for passages in indexed_dfs:
        assert (
            passages.groupBy("home")
            .agg(F.expr("sum(end - start) AS size"))
            .filter("size > 200000")
            .isEmpty()
        )


def test_duplicate_passage_inherits_one_span_per_length_in_skewed_group(
    spark, monkeypatch
):
    monkeypatch.setattr(long_repeats, "CROWDED_BYTES", 3000)
    rng = random.Random(3)
    words = random_words(9, 300)
    captured_dfs = []
    original_fn = long_repeats._in_all_copies
    monkeypatch.setattr(
        long_repeats,
        "_in_all_copies",
        lambda *args: captured_dfs.append(args[1]) or original_fn(*args),
    )
    docs = assign_doc_ids(
        [" ".join(words)] * 40
        + [" ".join(apply_random_edits(words, 2, rng)) for _ in range(40)]
    )
    spans = long_repeats.find_long_repeat_spans(
        documents(spark, docs).select("doc_id", "text"), 400, 200
    ).collect()

    for length in (200, 400):
        covered = {doc_id: set() for doc_id in docs}
        for span in (span for span in spans if span.length == length):
            covered[span.doc_id].update(range(span.start, span.end))
        for doc_id, *_, retained in plain.remove_long_repeats(docs, length):
            assert (
                bytes(
                    byte
                    for pos, byte in enumerate(docs[doc_id].encode())
                    if pos not in covered[doc_id]
                )
                == retained
            )

    passage_counts = Counter(row.doc_id for row in captured_dfs[-1].collect())
    span_counts = Counter((span.doc_id, span.length) for span in spans)
    for duplicate_id in sorted(list(docs)[:40])[1:]:
        assert (
            span_counts[duplicate_id, 200]
            == passage_counts[duplicate_id]
            >= span_counts[duplicate_id, 400]
            > 0
        )


def test_passage_splitting_does_not_create_self_matches(spark):
    rng = random.Random(9)
    docs = assign_doc_ids(["".join(rng.choices("ab", k=300)) for _ in range(100)])
    result_df = long_repeats.remove_long_repeats(documents(spark, docs), 20).select(
        "doc_id", "n_bytes", "n_removed"
    )
    assert_rows_equal(
        result_df, [row[:3] for row in plain.remove_long_repeats(docs, 20)]
    )
