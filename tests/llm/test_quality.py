"""Tests for the quality rules. The low-quality texts are deliberately corrupted."""

import random
from collections import Counter

import numpy as np
import pytest

from launchwatch.llm import quality, queries
from launchwatch.llm.corpus import read_table
from launchwatch.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    Rule,
    drop_low_quality,
    fit_vote_model,
    score_quality,
    compute_quality_metrics,
)
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    read_sample_table,
    read_sample_texts,
    random_sentences,
)
from tests.support import assert_rows_equal, sample_dir

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def test_quality_metrics_match_python_reference(spark):
    rng = random.Random(7)
    fragments = [
        "a ",
        "b ",
        "a b a b a b a b ",
        "\n",
        "\r\n",
        " ",
        "#<|",
        "\U0001f600",
        " ",
        "line\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "w " * 8,
        "w " * 9,
        *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)),
    ]
    result_df = compute_quality_metrics(
        documents(spark, dict(enumerate(texts)))
    ).select("doc_id", *BASE_COUNT_COLUMNS)
    assert_rows_equal(
        result_df,
        [
            (doc_id, *plain.base_quality_counts(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_vote_model_recovers_rule_accuracies_without_labels():
    rng = random.Random(8)
    accuracies = [0.97, 0.9, 0.85, 0.75, 0.55]

    def sample_vote(is_good, accuracy):
        return (
            ABSTAIN
            if rng.random() < 0.2
            else GOOD if is_good == (rng.random() < accuracy) else BAD
        )

    pattern_counts = Counter(
        tuple(sample_vote(n % 10 < 7, accuracy) for accuracy in accuracies)
        for n in range(50_000)
    )
    model = fit_vote_model(
        pattern_counts,
        [Rule(str(accuracy), "false", "false") for accuracy in accuracies],
    )
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.03)
    assert model.good_share == pytest.approx(0.7, abs=0.03)


def test_drops_low_quality_documents_but_tolerates_one_bad_vote(spark):
    words = random_words(0, 90)
    low_quality_texts = [
        *EDGE_CASE_TEXTS,
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}$$$" for word in words),
        " ".join(word for word in words[:12] for _ in range(6)),
        random_sentences(1, 19),
        random_sentences(2, 33) + "\n" + random_sentences(2, 33),
    ]
    duplicate_line_text = random_sentences(3, 220).replace("\n", "\nOh.\n")
    clean_texts = [
        duplicate_line_text,
        random_sentences(4, 20),
        *(random_sentences(seed, seed) for seed in range(30, 130)),
    ]
    rows = [
        (doc_id, text, None, None)
        for text in (*low_quality_texts, *clean_texts)
        for doc_id in (None, 1, 1)
    ]
    expected_df = documents(spark, [row for row in rows if row[1] in clean_texts])
    assert_rows_equal(drop_low_quality(documents(spark, rows)), expected_df.collect())
    [scored_row] = score_quality(documents(spark, {1: duplicate_line_text})).collect()
    assert scored_row.kept and scored_row.votes.count(BAD) == 1


def test_empty_input_returns_no_rows(spark):
    assert score_quality(documents(spark, [])).isEmpty()


def test_sample_predictions_match_held_out_labels(spark):
    result = queries.quality_verdicts(spark, sample_dir("sf0.01")).toArrow()
    assert_rows_equal(
        result.select(["doc_id", *BASE_COUNT_COLUMNS]),
        [
            (n, *plain.base_quality_counts(text))
            for n, text in read_sample_texts().items()
        ],
    )
    rows = (
        result.to_pandas()
        .drop(columns="quality")
        .merge(read_sample_table("labels").to_pandas())
    )
    assert (
        rows.base_failed
        == (rows.n_words < 20) | (100 * rows.n_repeat_words > 30 * rows.n_words)
    ).all()
    assert not rows.kept[rows.base_failed].any()
    assert (rows.kept == rows.quality)[~rows.base_failed].mean() >= 0.99


def test_quality_scores_match_per_document_em_reference(spark):
    scored_rows = (
        score_quality(read_table(spark, sample_dir("sf0.001"), "documents"))
        .select("votes", "quality")
        .collect()
    )
    one_hot_votes = np.eye(3)[[row.votes for row in scored_rows]]
    class_probs = np.array([1 - quality._PRIOR_GOOD_PROB, quality._PRIOR_GOOD_PROB])
    pseudo_counts = class_probs * (
        quality._BELIEF_DOCUMENTS + quality._BELIEF_SHARE * len(scored_rows)
    )
    vote_probs = vote_prior = np.array([quality._PRIOR_VOTE_PROBS] * len(quality.RULES))
    for _ in range(51):
        joint = class_probs * np.einsum("drv,rcv->drc", one_hot_votes, vote_probs).prod(
            axis=1
        )
        posterior = joint / joint.sum(axis=1, keepdims=True)
        class_counts = pseudo_counts + posterior.sum(axis=0)
        vote_probs = (
            pseudo_counts[:, None] * vote_prior
            + np.einsum("drv,dc->rcv", one_hot_votes, posterior)
        ) / class_counts[:, None]
        class_probs = class_counts / class_counts.sum()
    assert posterior[:, 1].min() < 0.5 < posterior[:, 1].max()
    assert [row.quality for row in scored_rows] == pytest.approx(
        posterior[:, 1].tolist(), abs=1e-9
    )
