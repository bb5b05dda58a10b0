"""Tests for PII detection and masking. All addresses, numbers, names and keys are synthetic."""

import hashlib
import math
import re
import time
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from launchwatch.llm import pii, queries, span_features
from launchwatch.llm.pii_examples import generate_synthetic_examples
from launchwatch.llm.semi_crf import SpanModel, viterbi_decode, compute_marginals
from launchwatch.llm.span_features import MAX_TOKENS, Tokens
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_sample_texts
from tests.support import assert_rows_equal, create_df, sample_dir

TEXT_FRAGMENTS = [
    *"@.-+() ab07é٣\n",
    "a@b.c",
    "255.",
    "256",
    "1.2.3.4",
    "4111 1111 1111 1111",
    "+49 30 1234567",
    "00",
]


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_linear_scan_matches_reference_regexes(text):
    assert pii.pattern_spans(text) == plain.find_pattern_spans(text)


@pytest.mark.parametrize("piece", ["a", "1", "1 ", "a@", "+1(", "0."])
def test_pattern_scan_stays_fast_on_long_repetitive_input(piece):
    start_time = time.process_time()
    pii.pattern_spans(piece * 300_000 + "@x.y.1.2.3")
    assert time.process_time() - start_time < 10


def enumerate_labellings(n_tokens, max_length, n_kinds, start=0):
    if start == n_tokens:
        yield []
        return
    yield from enumerate_labellings(n_tokens, max_length, n_kinds, start + 1)
    for end in range(start + 1, min(start + max_length, n_tokens) + 1):
        for rest in enumerate_labellings(n_tokens, max_length, n_kinds, end):
            yield from ([(start, end, kind), *rest] for kind in range(n_kinds))


@pytest.mark.parametrize("seed", range(8))
def test_marginals_and_viterbi_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(-0.5, size=(1, 6, 3, 2))
    transitions = rng.normal(size=(2, 2))
    weights = {}
    segment_weights = np.zeros_like(scores)
    transition_weights = np.zeros((2, 2))
    for labelling in enumerate_labellings(6, 3, 2):
        adjacent_kinds = [
            (left[2], right[2])
            for left, right in zip(labelling, labelling[1:])
            if left[1] == right[0]
        ]
        cells = [(0, start, end - start - 1, kind) for start, end, kind in labelling]
        weight = math.exp(
            sum(scores[cell] for cell in cells)
            + sum(transitions[pair] for pair in adjacent_kinds)
        )
        weights[tuple(labelling)] = weight
        for cell in cells:
            segment_weights[cell] += weight
        for pair in adjacent_kinds:
            transition_weights[pair] += weight
    for actual, expected in zip(
        compute_marginals(scores, transitions), (segment_weights, transition_weights)
    ):
        assert actual == pytest.approx(expected / sum(weights.values()))
    segments = [
        (pos, pos + n + 1, kind, score)
        for (_, pos, n, kind), score in np.ndenumerate(scores)
        if pos + n < 6
    ]
    assert tuple(viterbi_decode(segments, transitions)) == max(weights, key=weights.get)


def test_default_model_predicts_exact_spans_on_held_out_examples():
    texts, gold_spans = zip(*generate_synthetic_examples(1000, seed=99))
    predicted = pii.default_model().spans(texts)
    n_correct = sum(
        len(set(actual) & set(expected))
        for actual, expected in zip(predicted, gold_spans)
    )
    assert n_correct >= 0.97 * sum(map(len, gold_spans)) and n_correct >= 0.97 * sum(
        map(len, predicted)
    )


MASKING_CASES = {
    "Write to ann.lee@mail.example or call (202) 555-0143 today.": "Write to [EMAIL] or call [PHONE] today.",
    "\U0001f600 host 192.0.2.7 and 2001:db8:85a3::7334 replied": "\U0001f600 host [IP] and [IP] replied",
    "Reach bob [at] mail [dot] org if it fails": "Reach [EMAIL] if it fails",
    "a mistyped card 4111 1111 1111 1112 was refused": "a mistyped card [CARD] was refused",
    'set token = "0123456789abcdef0123456789abcdef01234567" first': 'set token = "[SECRET]" first',
    "we met Dr. Ann Lee at 12 Maple Street, as planned": "we met [NAME] at [ADDRESS], as planned",
    "the number 987-65-4320 is on file": "the number [NATIONAL_ID] is on file",
}
NON_PII_TEXTS = [
    "In 1998 about 4,500 people paid $19.99 for version 2.0.",
    "The meeting on 2024-03-11 starts at 10:30, see pages 12-19.",
    "The population grew from 12 500 to 13 400 between 1990 and 2000.",
    "See https://docs.example.com/a/123456?x=9 and commit 3f2a9c1.",
    "Licensed under the Apache License, Version 2.0.",
]


def test_masks_pii_and_preserves_other_text(spark):
    long_text = " ".join(["so much filler"] * 20_000)
    cases = MASKING_CASES | {
        text: text or "" for text in (*EDGE_CASE_TEXTS, *NON_PII_TEXTS)
    }
    cases[f"{long_text} a@b.example"] = f"{long_text} [EMAIL]"
    doc_ids = [None, 1, 1]
    docs = documents(
        spark, [(doc_id, text, None, None) for text in cases for doc_id in doc_ids]
    )
    result_df = pii.find_personal_data(docs, mask=True).select("doc_id", "text")
    assert_rows_equal(
        result_df, [(doc_id, text) for text in cases.values() for doc_id in doc_ids]
    )


def test_model_learns_custom_entity_type(spark):
    spans = [{"kind": "ticket", "start": 7, "end": 13}]
    rows = [(f"ticket AB-{n} of {n % 90} is open", spans) for n in range(100, 300)]
    model = pii.fit_span_model(
        create_df(
            spark,
            "text string, spans array<struct<kind:string,start:int,end:int>>",
            rows,
        )
    )
    assert model.spans(["the ticket AB-777 of 5 is shut"]) == [[("ticket", 11, 17)]]


def test_masks_uppercase_names_and_keys_without_digits(spark):
    # The name and the key are synthetic.
    cases = {
        "we met DR. ANN LEE at noon": "we met [NAME] at noon",
        "use the key qZxRtBnWkLpVsHdGmYcJ for now": "use the key [SECRET] for now",
        "then call addDocumentListener again": "then call addDocumentListener again",
    }
    result_df = pii.find_personal_data(
        documents(spark, dict(enumerate(cases))), mask=True
    )
    assert_rows_equal(
        result_df.select("doc_id", "text"), list(enumerate(cases.values()))
    )


def test_model_learns_alphabetic_spans(spark):
    # The names are synthetic.
    names = [
        f"{first}ara {last}olt"
        for first in "BCDFGHJKLMNPRST"
        for last in "BCDFGHJKLMNPRST"
    ]
    rows = [
        (f"we ask {name} for help", [{"kind": "name", "start": 7, "end": 16}])
        for name in names
    ]
    model = pii.fit_span_model(
        create_df(
            spark,
            "text string, spans array<struct<kind:string,start:int,end:int>>",
            rows,
        )
    )
    result_df = pii.find_personal_data(
        documents(spark, {1: "we ask Ann Lee for help"}), model, mask=True
    )
    assert result_df.first().text == "we ask [NAME] for help"


def test_candidate_pruning_keeps_all_segments_above_threshold():
    weights = pii.default_model().weights
    tokens = Tokens([text for text, _ in generate_synthetic_examples(600, seed=5)])

    def filter_by_score(batches):
        return {
            (pos, n)
            for starts, n, cells in batches
            for pos in starts[weights[cells].sum(axis=1).max(axis=1) > -3]
        }

    assert filter_by_score(
        tokens.candidates(weights.max(axis=1), -3)
    ) == filter_by_score(tokens.candidates())
    token_counts = np.bincount(tokens.row[tokens.row >= 0])
    expected_count = np.maximum(token_counts[:, None] - np.arange(MAX_TOKENS), 0).sum()
    assert sum(len(starts) for starts, _, _ in tokens.candidates()) == expected_count


def test_empty_input_returns_no_rows(spark):
    assert pii.find_personal_data(documents(spark, [])).isEmpty()


def test_sample_query_keeps_pattern_spans_and_adds_only_secrets_and_cards(spark):
    docs, added_kinds = read_sample_texts(), Counter()
    for row in queries.personal_data(spark, sample_dir("sf0.01")).collect():
        spans = plain.find_pattern_spans(docs.pop(row.doc_id))
        serialized = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in pii.PATTERN_KINDS
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized
        ] == serialized
        added_kinds.update(
            span.split(":")[0]
            for span in row.spans.split(",")
            if span and span not in serialized
        )
    assert not docs and set(added_kinds) == {"secret", "card"}


# Handwritten, independent of the default model's training data generator. Entities are annotated as [kind|text].
ANNOTATED_TEXT = """
The lease was signed by [name|John Smith] and witnessed by [name|Maria Garcia] on 3 May 2021.
Please ask [name|Dr. Okonkwo] to ring me back on [phone|(415) 555-0134] before noon.
[name|Priya Raman] chaired the meeting, and [name|Chen Wei] took the minutes.
Wir wohnen seit 2019 in der [address|Hauptstraße 12, 10115 Berlin] und sind zufrieden.
Send the parcel to [address|221 Baker Street], not to the office.
Son cabinet se trouve au [address|14 rue des Lilas] depuis mars.
You can reach the editor as [email|jane dot roe at example dot org] most days.
My number changed to [phone|030 1234567], sorry for the trouble!
The login came from [ip|2001:0db8:85a3::7334] at 04:12 this morning.
Refund it to IBAN [account|DE00 1234 5678 9012 3456 78] by Friday, thanks.
The form listed [national_id|000-12-3456] next to [name|Mrs. Adeyemi] in block letters.
I paid with [card|3700 123456 12345] and never got a receipt.
Gestern hat [name|Klaus Brandt] den Vertrag mit [name|Frau Özdemir] besprochen.
Pi begins 3.1415926535897932 and e begins 2.718281828459045, as every student learns.
The results were 120 340 5600 for the three runs.
Revenue rose from $12,400 to $15,950 between 2018 and 2020, or about 28.6%.
Upgrade to version 3.12.1 and see chapter 7, pages 112-140.
New York and San Francisco both voted on Tuesday, the Supreme Court said.
The ferry to Victoria Island leaves at 10:45 from pier 3.
"""


def test_precision_and_recall_on_handwritten_text():
    texts, expected = [], set()
    for row, line in enumerate(ANNOTATED_TEXT.strip().splitlines()):
        while entity := re.search(r"\[(\w+)\|(.*?)]", line):
            expected.add(
                (row, entity[1], entity.start(), entity.start() + len(entity[2]))
            )
            line = line[: entity.start()] + entity[2] + line[entity.end() :]
        texts.append(line)
    predicted = {
        (row, *span)
        for row, spans in enumerate(pii.default_model().spans(texts))
        for span in spans
    }
    assert len(predicted & expected) >= 0.9 * len(predicted) and len(
        predicted & expected
    ) >= 0.75 * len(expected)


def test_reloaded_model_with_small_windows_predicts_same_spans(monkeypatch, tmp_path):
    texts = [
        " ".join(text for text, _ in generate_synthetic_examples(300, seed=8)),
        " " * 99,
    ]
    expected = pii.default_model().spans(texts)
    pii.default_model().save(tmp_path / "model.npz")
    monkeypatch.setattr(span_features, "_GROUPS_PER_WINDOW", 2)
    assert (
        len(expected[0]) > 300
        and SpanModel.load(tmp_path / "model.npz").spans(texts) == expected
    )


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [([], "no labelled span"), ([("x " * 5000, [])], "into sentences")],
)
def test_training_rejects_missing_labels_and_long_texts(spark, rows, complaint):
    with pytest.raises(ValueError, match=complaint):
        pii.fit_span_model(
            create_df(
                spark,
                "text string, spans array<struct<kind: string, start: int, end: int>>",
                rows,
            )
        )
