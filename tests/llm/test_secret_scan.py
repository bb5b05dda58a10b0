"""Tests for the indexed secret scan, checked against a full regex scan. All credentials are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from launchwatch.llm import queries
from launchwatch.llm.secret_scan import DEFAULT_RULES, SecretRule, find_secrets
from launchwatch.llm.trigram_index import TrigramIndex
from launchwatch.llm.trigram_query import MATCH_ALL, all_of, build_trigram_query
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    read_sample_texts,
)
from tests.support import assert_rows_equal, sample_dir

FAKE_SECRETS = {
    "assign": "API_KEY\" : '" + "Zz" * 6,
    "access": "AKIA" + "Z" * 14,
    "hex": "0f" * 8,
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nZZZZ\n-----END TEST PRIVATE KEY-----",
    "github_token": "ghp_" + "Z" * 36,
    "slack_token": "xoxb-" + "Z" * 10,
    "stripe_key": "sk_live_" + "Z" * 16,
    "google_key": "AIza" + "Z" * 35,
    "web_token": "eyJZZZZZZZZ.eyJZZZZZZZZ.ZZZZZZZZ",
    "bearer": "Bearer " + "Z" * 24,
    "url_password": "ftp://ann:zzz@host.example",
}
NEAR_MISSES = (
    "AKIA" + "Z" * 13,
    "akia" + "Z" * 20,
    "f" * 15,
    "token=short",
    "password=token: " + "Z" * 12,
)

PATTERNS = st.recursive(
    st.sampled_from(
        [
            "a",
            "b",
            "ab",
            "abc",
            "Ca",
            "é",
            ".",
            "[ab]",
            "[^a]",
            "[a-z]",
            r"\b",
            "(?=a)",
            "(?<!b)",
        ]
    ),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}".format,
        inner,
        st.sampled_from(["?", "*", "+", "{2}", "{4}", "{1,2}", "{3,}", "{0}"]),
    ),
    max_leaves=6,
)


def matches_term(term, text):
    if isinstance(term, str):
        return term in text.lower()
    return (all if term.needs_all else any)(
        matches_term(subterm, text) for subterm in term.terms
    )


def reference_spans(text, rules):
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(matches))


def reference_mask(text, spans):
    parts, cursor = [], 0
    for kind, start, end in spans:
        parts += [text[cursor:start], f"[{kind.upper()}]"] * (start >= cursor)
        cursor = max(cursor, end)
    return "".join(parts) + (text or "")[cursor:]


@settings(deadline=None, database=None, max_examples=500)
@given(PATTERNS, st.sampled_from(["", "(?i)"]), st.integers(0, 99))
def test_trigram_query_has_no_false_negatives(pattern, flags, seed):
    query = build_trigram_query(flags + pattern)
    rng = random.Random(seed)
    for _ in range(60):
        text = "".join(rng.choices(["a", "b", "ab", "abc", "Ca", "B", "é", " "], k=7))
        assert all(
            matches_term(query, match[0])
            for match in re.finditer(flags + pattern, text)
        )


def test_trigram_query_extracts_required_trigrams_or_falls_back_to_match_all():
    assert build_trigram_query("AKIA[A-Z0-9]+") == all_of(["aki", "kia"])
    assert build_trigram_query("x(abc)+y.*z{5}") == all_of(["xab", "abc", "bcy", "zzz"])
    query = build_trigram_query("(?i)(token|api_?key) *=")
    assert [
        matches_term(query, text)
        for text in ("TOKEN", "apikey", "api_key", "api key toke")
    ] == [True] * 3 + [False]
    for pattern in (
        "[0-9a-f]{16,}",
        "abc|d",
        "(abc)*",
        r"\p{L}abc",
        "[a-c&&[^b]]xyz",
        "(?iu)secret",
    ):
        assert build_trigram_query(pattern) == MATCH_ALL
    assert [
        rule.kind
        for rule in DEFAULT_RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_spans_and_masks_match_reference_on_edge_cases_and_duplicate_rows(spark):
    rng = random.Random(3)
    fragments = [
        *FAKE_SECRETS.values(),
        *NEAR_MISSES,
        "İß \U0001f600",
        "secret=" + "0f" * 8,
    ]
    mixed_texts = [
        rng.choice(" \n,").join(rng.choices(fragments, k=rng.randint(2, 9)))
        for _ in range(60)
    ]
    boundary_texts = [
        "." * (1020 + shift) + FAKE_SECRETS["access"] for shift in range(6)
    ]
    rows = list(
        assign_doc_ids(
            [
                *EDGE_CASE_TEXTS,
                *fragments,
                *mixed_texts,
                *boundary_texts,
                f"\ufeffé {FAKE_SECRETS['hex']} " * 20_000,
            ]
        ).items()
    )
    rows += [
        rows[20],
        (rows[0][0], FAKE_SECRETS["access"]),
        (None, FAKE_SECRETS["bearer"]),
        (None, None),
    ]
    expected = [
        (
            doc_id,
            spans := reference_spans(text, DEFAULT_RULES),
            reference_mask(text, spans),
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(
        find_secrets(documents(spark, [(*row, None, None) for row in rows]), mask=True),
        expected,
    )
    assert all(
        reference_spans(text, DEFAULT_RULES)[0][0] == kind
        for kind, text in FAKE_SECRETS.items()
    )
    assert not any(reference_spans(text, DEFAULT_RULES) for text in NEAR_MISSES)


def test_sample_query_matches_reference_without_python_udfs(spark):
    base_rules = [
        SecretRule("assign", DEFAULT_RULES[0].pattern, min_length=12, group=2),
        SecretRule("access", "AKIA[A-Z0-9]+", min_length=18),
        SecretRule("hex", "[0-9a-f]+", min_length=16),
    ]
    expected = []
    for doc_id, text in read_sample_texts().items():
        base_spans, all_spans = (
            ",".join("%s:%d:%d" % s for s in reference_spans(text, rules))
            for rules in (base_rules, DEFAULT_RULES)
        )
        counts = (base_spans.count(rule.kind) for rule in base_rules)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(base_spans.encode()).hexdigest(),
                all_spans,
            )
        )
    result_df = queries.secret_spans(spark, sample_dir("sf0.01"))
    assert any(row[-1] for row in expected)
    assert_rows_equal(result_df, expected)
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_saved_index_supports_new_rules_and_limits_scan_to_candidates(spark, tmp_path):
    docs = documents(spark, {1: "é PIN-12", 2: "in-1 pin", 3: "no", -64: "pin-7"})
    TrigramIndex.build(docs).postings.write.parquet(str(tmp_path / "postings"))
    index = TrigramIndex(spark.read.parquet(str(tmp_path / "postings")))
    rules = [SecretRule("pin", r"(?i)pin-\d+"), SecretRule("number", r"\d\d")]
    assert_rows_equal(
        index.candidates([build_trigram_query(rules[0].pattern)]),
        [(0, (0b110,)), (-1, (1,))],
    )

    unindexed_df = documents(spark, {9: "pin-99"})
    result_df = find_secrets(docs.union(unindexed_df), rules, index).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert_rows_equal(
        result_df,
        [
            (1, "pin", 2, 8),
            (1, "number", 6, 8),
            (-64, "pin", 0, 5),
            (9, "number", 4, 6),
        ],
    )


@pytest.mark.parametrize("rules", [DEFAULT_RULES[:1], DEFAULT_RULES[2:3]])
def test_empty_input_returns_no_rows(spark, rules):
    assert find_secrets(documents(spark, []), rules).isEmpty()
