"""Tests for benchmark decontamination, using synthetic benchmark items."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from launchwatch.llm import decontamination, queries
from launchwatch.llm.decontamination import (
    LeakRules,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from launchwatch.llm.edit_search import closest_substring
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    read_sample_table,
    read_sample_texts,
)
from tests.support import assert_rows_equal, create_df, sample_dir


def benchmark(spark, rows):
    return create_df(spark, "item_id bigint, text string", rows)


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=80))
def test_bit_vector_edit_distance_matches_reference(pattern, text):
    assert closest_substring(pattern, text)[0] == plain.substring_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize(
    "rules", [LeakRules(), LeakRules(max_edit_rate=0.25, block_bytes=4000)]
)
def test_fuzzy_matching_meets_target_recall_without_false_positives(spark, rules):
    rng = random.Random(3)
    items = [random_words(seed, rng.randint(7, 70)) for seed in range(40)]
    docs, expected_leaks = {}, set()
    for doc_id in range(600):
        item = items[doc_id % 40]
        max_edits = int(len(item) * rules.max_edit_rate + 1e-9)
        edited_item = apply_random_edits(
            item,
            rng.choice([0, max_edits, max_edits, max_edits + 1, 2 * max_edits]),
            rng,
        )
        words = (
            random_words(1000 + doc_id, rng.choice([0, 20]))
            + edited_item
            + random_words(2000 + doc_id, rng.choice([0, 20]))
        )
        docs[doc_id] = " ".join(words)
        if (distance := plain.substring_edit_distance(item, words)) <= max_edits:
            expected_leaks.add((doc_id, str(doc_id % 40), distance))
    leaks_df = find_leaks(
        documents(spark, docs), benchmark(spark, enumerate(map(" ".join, items))), rules
    )
    actual_leaks = set(leaks_df.select("doc_id", "item_id", "edits").collect())
    assert (
        {leak for leak in expected_leaks if not leak[2]}
        <= actual_leaks
        <= expected_leaks
    )
    assert len(actual_leaks) >= 0.97 * len(expected_leaks)


def test_flags_long_item_excerpt_at_any_offset(spark):
    item = random_words(1, 59)
    excerpts = [
        item,
        item[:50],
        item[9:],
        *(item[start : start + 20] for start in range(40)),
    ]
    passages = enumerate([*excerpts, item[20:28]])
    docs = documents(
        spark,
        {
            doc_id: " ".join(["before"] * 30 + words + ["after"] * 30)
            for doc_id, words in passages
        },
    )
    benchmark_df = benchmark(spark, [(7, " ".join(item))])
    expected_flagged = [
        (doc_id, True, 1, "7", len(item) - len(excerpt), 59)
        for doc_id, excerpt in enumerate(excerpts)
    ]
    assert_rows_equal(
        flag_contaminated(docs, benchmark_df),
        [*expected_flagged, (len(excerpts), False, 0, "", None, None)],
    )
    assert_rows_equal(
        drop_contaminated(docs, benchmark_df).select("doc_id"), [(len(excerpts),)]
    )


def test_ignores_case_and_punctuation_and_handles_edge_case_rows(spark):
    item = "Wie groß ist die Straße, die zur École führt?"
    cjk_item = "这是一个很长的问题吗"
    benchmark_df = benchmark(
        spark,
        [
            (1, item),
            (1, item),
            (None, cjk_item),
            (3, None),
            (4, ""),
            (5, "one"),
            (6, "?!"),
        ],
    )
    contaminated_texts = [
        item.upper(),
        f"{'la ' * 400_000}«{item.replace(' ', ' | ')}»",
        f"他问{cjk_item}。",
        "one",
    ]
    clean_texts = [
        *(text for text in EDGE_CASE_TEXTS if text != "one"),
        item[:20],
        item[20:],
    ]
    rows = [
        (doc_id, text, None, None)
        for text in (*clean_texts, *contaminated_texts)
        for doc_id in (None, 1, 1)
    ]
    flags_df = flag_contaminated(documents(spark, rows), benchmark_df).select(
        "doc_id", "contaminated"
    )
    assert_rows_equal(
        flags_df, [(row[0], row[1] in contaminated_texts) for row in rows]
    )
    expected_df = documents(spark, [row for row in rows if row[1] in clean_texts])
    assert_rows_equal(
        drop_contaminated(documents(spark, rows), benchmark_df), expected_df.collect()
    )


def test_short_items_require_exact_match_and_respect_min_item_words(spark):
    benchmark_df = benchmark(
        spark, [(1, "Who wrote Zarathustra Unbound?"), (2, "Yes."), (3, "not at all")]
    )
    texts = [
        "They asked: who wrote 'Zarathustra unbound' first?",
        "Who wrote Zarathustra?",
        "Oh yes",
        "not at",
        "all",
    ]
    docs = documents(spark, dict(enumerate(texts)))
    flagged_df = (
        flag_contaminated(docs, benchmark_df)
        .filter("contaminated")
        .select("doc_id", "item_ids", "max_item_words")
    )
    assert_rows_equal(flagged_df, [(0, "1", 4), (2, "2", 1)])
    assert_rows_equal(
        drop_contaminated(docs, benchmark_df, min_item_words=4).select("doc_id"),
        zip([1, 2, 3, 4]),
    )


def test_multi_block_benchmark_meets_target_recall_in_one_pass_without_shuffle(spark):
    rng = random.Random(5)
    items = [rng.choices(random_words(0, 6), k=rng.randint(5, 13)) for _ in range(40)]
    texts = [
        rng.choices(random_words(0, 6), k=30) + items[doc_id % 40] * (doc_id % 3 == 0)
        for doc_id in range(90)
    ]
    docs = documents(spark, dict(enumerate(map(" ".join, texts))))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    rules = LeakRules(block_bytes=decontamination.total_text_bytes(benchmark_df) // 9)
    expected_leaks = {
        (doc_id, str(item_id), distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := plain.substring_edit_distance(item, text)) <= 0.15 * len(item)
    }
    clean_df = drop_contaminated(docs, benchmark_df, rules)
    plan = clean_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "hashpartitioning" not in plan
    dropped_ids = set(range(90)) - {row.doc_id for row in clean_df.collect()}
    assert (
        {leak[0] for leak in expected_leaks if not leak[2]}
        <= dropped_ids
        <= {leak[0] for leak in expected_leaks}
    )
    assert len(dropped_ids) >= 0.9 * len({leak[0] for leak in expected_leaks})


def test_handles_empty_corpus_or_benchmark(spark):
    assert flag_contaminated(
        documents(spark, []), benchmark(spark, [(1, "a b c d e")])
    ).isEmpty()
    assert_rows_equal(
        flag_contaminated(documents(spark, {1: "a"}), benchmark(spark, [])),
        [(1, False, 0, "", None, None)],
    )


def test_flags_sample_documents_containing_benchmark_items(spark):
    items = [
        text.casefold() for text in read_sample_table("benchmark")["text"].to_pylist()
    ]
    expected_counts = [
        (doc_id, sum(item in text.casefold() for item in items))
        for doc_id, text in read_sample_texts().items()
    ]
    assert any(count for _, count in expected_counts)
    assert_rows_equal(
        queries.benchmark_leaks(spark, sample_dir("sf0.01")).select(
            "doc_id", "n_items"
        ),
        expected_counts,
    )
