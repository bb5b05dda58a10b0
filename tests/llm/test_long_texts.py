"""Check that multi-megabyte texts mixed with short ones are processed without truncation, using synthetic data."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from launchwatch.llm.jaccard import cluster_near_duplicates
from launchwatch.llm.mixing import cycling_weights, mix_sources
from launchwatch.llm.quality import compute_quality_metrics
from launchwatch.llm.queries import END_ID, TOKENIZER_NAME, stored_tokens
from launchwatch.llm.sharding import assign_shards
from tests.llm import plain
from tests.llm.corpora import documents
from tests.support import assert_rows_equal

WORD_COUNT = 300_000


@pytest.fixture(scope="module")
def texts():
    """Return a long text, a copy with a repeated suffix, one sharing only its first half, and short, empty and null texts."""
    rng = random.Random(3)
    words, other_words = (
        [f"w{rng.randrange(10**5)}" for _ in range(count)]
        for count in (WORD_COUNT, WORD_COUNT // 2)
    )
    long_word_lists = words, words + words[-20:], words[: WORD_COUNT // 2] + other_words
    return dict(
        enumerate([*map(" ".join, long_word_lists), "just a few words here", "", None])
    )


@pytest.fixture(scope="module")
def docs(spark, texts):
    return documents(spark, texts)


def test_shared_prefix_does_not_make_long_texts_near_duplicates(docs):
    clusters_df = cluster_near_duplicates(
        docs, shingle_words=4, threshold=0.85, count_links=True
    )
    expected = [
        (0, WORD_COUNT - 3, 0, 1),
        (1, WORD_COUNT, 0, 1),
        (2, WORD_COUNT - 3, 2, 0),
        (3, 2, 3, 0),
        (4, 0, 4, 0),
        (5, 0, 5, 0),
    ]
    assert_rows_equal(
        clusters_df.select("doc_id", "n_shingles", "component_id", "n_links"), expected
    )


def test_stored_tokens_round_trip(docs, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    )
    expected = []
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID], "<u4"
        )
        expected.append(
            (
                doc_id,
                sum(row[2] for row in expected),
                len(token_ids),
                zlib.crc32(token_ids),
            )
        )
    assert_rows_equal(stored_tokens(docs).drop("copy"), expected)


def test_quality_metrics_count_repeated_suffix(docs, texts):
    metrics_df = compute_quality_metrics(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_rows_equal(
        metrics_df,
        [(doc_id, *plain.base_quality_counts(text)) for doc_id, text in texts.items()],
    )


def test_assigns_long_texts_to_separate_shards(docs, texts):
    assignments = {row.doc_id: row for row in assign_shards(docs, shards=3).collect()}
    checksums = {
        doc_id: zlib.crc32((text or "").encode()) for doc_id, text in texts.items()
    }
    assert {doc_id: row.text_crc32 for doc_id, row in assignments.items()} == checksums
    assert sorted(assignments[doc_id].shard for doc_id in range(3)) == [0, 1, 2]


def test_single_source_mixture_samples_each_word_once(spark, texts):
    rows = [(doc_id, text, None, "only") for doc_id, text in texts.items()]
    usage_df = mix_sources(documents(spark, rows), cycling_weights(1)).taken()
    assert_rows_equal(
        usage_df.select("doc_id", "taken"),
        [(doc_id, len(plain.words(text))) for doc_id, text in texts.items()],
    )
