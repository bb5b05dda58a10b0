"""Tests for language identification, including accuracy on held-out texts."""

import random
import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from launchwatch.llm import queries
from launchwatch.llm.arrays import mix64
from launchwatch.llm.corpus import read_table
from launchwatch.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    read_sample_table,
)
from tests.support import assert_rows_equal, to_multiset, sample_dir


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    predictions = queries.languages(spark, sample_dir("sf0.01")).toArrow()
    labeled_pdf = predictions.to_pandas().merge(
        read_sample_table("documents").to_pandas()
    )
    assert (
        0.15 < labeled_pdf.held_out.mean() < 0.25
        and labeled_pdf.score.between(0, 1).all()
    )
    assert (labeled_pdf.lang_pred == labeled_pdf.lang)[
        labeled_pdf.held_out
    ].mean() >= 0.98

    corrupted_label = F.expr("if(crc32(string(doc_id)) % 5 = 0, 'xx', lang)")
    docs = (
        read_table(spark, sample_dir("sf0.01"), "documents")
        .withColumn("lang", corrupted_label)
        .drop("source")
    )
    docs.repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    assert to_multiset(queries.languages(spark, str(tmp_path))) == to_multiset(
        predictions
    )


def test_scores_are_calibrated_and_low_confidence_snippets_are_rejected(spark):
    rng = random.Random(6)
    docs = read_table(spark, sample_dir("sf0.01"), "documents")
    snippets = []
    for row in docs.where("doc_id >= 700").collect() * 8:
        start = rng.randrange(len(words := row.text.split()))
        snippets.append(
            (
                len(snippets),
                " ".join(words[start : start + rng.randint(1, 3)]),
                row.lang,
                None,
            )
        )
    predictions = identify_languages(
        documents(spark, snippets), fit_language_model(docs.where("doc_id < 700"))
    )
    predictions = predictions.where("lang_pred != 'und'").toArrow().to_pandas()
    is_correct = predictions.lang_pred == [
        snippets[doc_id][2] for doc_id in predictions.doc_id
    ]
    assert predictions.score.mean() == pytest.approx(is_correct.mean(), abs=0.05)
    assert (
        is_correct[predictions.accepted].mean()
        >= 0.97
        > 0.8
        > is_correct[~predictions.accepted].mean()
    )
    assert predictions.accepted.mean() > 0.7


def test_model_trains_on_full_texts(spark):
    # Each synthetic text has eight segments, and only the start of each segment resembles its labeled language.
    word_by_lang = {"ab": "aba ", "xy": "xyx "}
    rows = [
        (
            doc_id,
            (word_by_lang[lang] * 10 + word_by_lang[other_lang] * 90) * 8 + str(doc_id),
            lang,
            None,
        )
        for doc_id, (lang, other_lang) in enumerate([("ab", "xy"), ("xy", "ab")] * 50)
    ]
    docs = documents(spark, rows)
    predictions = identify_languages(docs, fit_language_model(docs)).join(
        docs, "doc_id"
    )
    assert predictions.where("lang_pred != lang").isEmpty()


def test_trains_on_few_examples_and_scores_full_text(spark):
    training_rows = [
        (1, "aba ab baa", "ab", None),
        (2, "xyx yy xy", "xy", None),
        (3, None, "no", None),
        (4, "12", "no", None),
    ]
    model = fit_language_model(
        documents(spark, [*training_rows, *training_rows, (None, "aba", None, None)])
    )
    assert model.languages == ("ab", "xy")

    expected = {
        None: "und",
        "": "und",
        "12 !? \U0001f600": "und",
        "ABBA": "ab",
        "ab " * 9000 + "xy " * 90_000: "xy",
    }
    rows = [(doc_id, text, "ab", None) for text in expected for doc_id in (None, 1, 1)]
    predictions = identify_languages(documents(spark, rows), model).selectExpr(
        "doc_id", "lang_pred", "score > 0"
    )
    assert_rows_equal(
        predictions,
        [
            (doc_id, expected[text], expected[text] != "und")
            for doc_id, text, *_ in rows
        ],
    )
    edge_case_predictions = identify_languages(
        documents(spark, dict(enumerate(EDGE_CASE_TEXTS))), model
    )
    assert edge_case_predictions.where("score BETWEEN 0 AND 1").count() == len(
        EDGE_CASE_TEXTS
    )


def test_classifies_many_languages_with_bounded_training_sample(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "string(if(id < 1000, 0, id % 20)) AS lang"
    )
    docs = docs.withColumn(
        "text", F.expr("concat(repeat(chr(97 + int(lang)) || ' ', 9), doc_id)")
    )
    predictions = identify_languages(docs, fit_language_model(docs, max_examples=300))
    assert predictions.join(docs, "doc_id").where("lang_pred != lang").isEmpty()


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(documents(spark, []))
    assert_rows_equal(
        identify_languages(documents(spark, {1: "text"}), model),
        [(1, "und", 0.0, False)],
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_scores_match_subword_averaging_and_ties_resolve_to_first_language(spark):
    rng = np.random.default_rng(0)
    model = LanguageModel(
        ("aa", "bb", "cc"), rng.normal(size=(1 << 17, 16)), rng.normal(size=(16, 3))
    )
    docs = dict(enumerate(["a", "Größe, 12  ÉCOLE!", " ".join(random_words(1, 300))]))
    expected = []
    multipliers = (mix64(np.arange(2, 6)) | 1).tolist()
    for doc_id, text in docs.items():
        normalized = re.sub(rb"[^a-z\x80-\xff]+", b" ", b" " + text.lower().encode())
        buckets = [
            int.from_bytes(normalized[i : i + length].ljust(length), "little")
            * multiplier
            % 2**64
            >> 47
            for i in range(len(normalized))
            for length, multiplier in enumerate(multipliers, 2)
        ]
        exp_logits = np.exp(
            model.embeddings[buckets].sum(axis=0) / len(normalized) @ model.weights
        )
        expected.append(
            (
                doc_id,
                model.languages[exp_logits.argmax()],
                round(exp_logits.max() / exp_logits.sum(), 6),
            )
        )
    predictions = identify_languages(documents(spark, docs), model)
    assert_rows_equal(
        predictions.selectExpr("doc_id", "lang_pred", "round(score, 6)"), expected
    )
    tied_predictions = identify_languages(
        documents(spark, docs), replace(model, weights=0 * model.weights)
    )
    assert_rows_equal(tied_predictions.select("lang_pred"), [("aa",)] * 3)
