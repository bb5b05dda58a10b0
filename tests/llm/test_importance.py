"""Tests for importance resampling against a pure-Python reference that counts every n-gram."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from launchwatch.llm import importance, intern_table, queries
from launchwatch.llm.arrays import counts_to_offsets
from launchwatch.llm.importance import FeatureConfig, select_sampled_documents, resample
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    assign_doc_ids,
    random_words,
)
from tests.support import assert_rows_equal, create_df, sample_dir

BYTE_STRING_LISTS = st.lists(
    st.lists(st.sampled_from([b"a", b"b", b"\0", b"\xff" * 7]), min_size=1).map(
        b"".join
    ),
    min_size=1,
)


def to_buffer_slices(byte_strings):
    lengths = np.array(list(map(len, byte_strings)))
    return (
        np.frombuffer(b"".join(byte_strings), np.uint8),
        counts_to_offsets(lengths)[:-1],
        lengths,
    )


def reference_sample(
    rows, target_texts, percent, max_words, n_buckets, min_words, seed
):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    def hash_ngrams(text):
        tokens = tokenize(text)
        ngrams = (
            tokens[i : i + n]
            for n in range(1, max_words + 1)
            for i in range(len(tokens) - n + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % n_buckets for ngram in ngrams]

    corpus_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    corpus_total = corpus_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    scored, candidates = [], []
    for doc_id, text in rows:
        log_ratios = [
            math.floor(
                1000
                * math.log(
                    (target_counts[b] + 1)
                    * corpus_total
                    / ((corpus_counts[b] + 1) * target_total)
                )
            )
            for b in hash_ngrams(text)
        ]
        scored.append(
            [
                doc_id,
                len(log_ratios),
                sum(log_ratios) // max(len(log_ratios), 1),
                None,
                None,
            ]
        )
        if doc_id is not None:
            uniform = (
                int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
                + 0.5
            ) / 2**32
            scored[-1][3] = scored[-1][2] + math.floor(
                -1000 * math.log(-math.log(uniform))
            )
            candidates += [scored[-1]] * (len(tokenize(text)) >= min_words)
    candidates.sort(key=lambda row: (-row[3], *row[:2]))
    for rank, row in enumerate(candidates[: percent * len(candidates) // 100], 1):
        row[4] = rank
    return map(tuple, scored)


@settings(deadline=None, database=None)
@given(st.lists(st.binary(min_size=1, max_size=70), min_size=1) | BYTE_STRING_LISTS)
def test_xxhash64_matches_xxhash_library(byte_strings):
    assert intern_table.xxhash64(*to_buffer_slices(byte_strings)).tolist() == list(
        map(xxhash.xxh64_intdigest, byte_strings)
    )


@settings(deadline=None, database=None, max_examples=200)
@given(BYTE_STRING_LISTS, st.booleans())
def test_only_equal_ngrams_share_a_slot_despite_hash_collisions(
    ngrams, force_collisions
):
    with pytest.MonkeyPatch.context() as patch:
        if force_collisions:
            patch.setattr(
                intern_table,
                "xxhash64",
                lambda data, starts, _: np.full(len(starts), 2**64 - 1, np.uint64),
            )
        table = intern_table.NgramTable(*to_buffer_slices(ngrams), n_buckets=97)
    assert len(table.used) == len(set(ngrams)) == len(set(zip(ngrams, table.slots)))
    assert table.counts[table.slots].tolist() == list(map(ngrams.count, ngrams))
    assert table.buckets[table.slots].tolist() == [
        zlib.crc32(ngram) % 97 for ngram in ngrams
    ]


def test_importance_draw_matches_sql_on_sample_data(spark):
    assert_matches_sql(
        queries.importance_draw(spark, sample_dir("sf0.01")), "importance_draw"
    )


@pytest.mark.parametrize(
    ("max_words", "percent", "targets"),
    [(3, 29, [None, "", "W1 w2, w3 É"]), (1, 100, [])],
)
def test_resample_handles_edge_case_texts_ties_and_duplicate_rows(
    spark, monkeypatch, max_words, percent, targets
):
    monkeypatch.setattr(importance, "_TABLE_WORDS", 5000)
    rows = list(
        assign_doc_ids(
            [*EDGE_CASE_TEXTS, *(f"w{n % 4}_W2-w3 É é" for n in range(400))]
        ).items()
    )
    rows += [*rows[-3:], (None, "w1 w2 w3"), (None, None)]
    docs = documents(spark, [(*row, None, None) for row in rows])
    target_df = create_df(spark, "text string", zip(targets))
    result_df = resample(
        docs,
        target_df,
        percent / 100,
        FeatureConfig(max_words, 50),
        min_words=3,
        seed=7,
    )
    assert_rows_equal(
        result_df, reference_sample(rows, targets, percent, max_words, 50, 3, 7)
    )


def test_sample_favors_target_distribution_and_preserves_columns(spark):
    topics = [" ".join(random_words(seed, 30)) for seed in range(5)]
    docs = documents(spark, {n: topics[n % 5] for n in range(500)})
    sampled_df = select_sampled_documents(
        docs,
        resample(
            docs, create_df(spark, "text string", [(topics[0],)] * 500), share=0.1
        ),
    )
    assert sampled_df.columns == docs.columns
    sampled_topics = [row.doc_id % 5 for row in sampled_df.collect()]
    assert len(sampled_topics) == 50 and sampled_topics.count(0) >= 45


def test_empty_corpus_returns_empty_sample(spark):
    assert resample(
        documents(spark, []), documents(spark, {1: "word"}), share=0.5
    ).isEmpty()
