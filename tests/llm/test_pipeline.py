"""End-to-end tests for the corpus pipeline, using synthetic documents."""

from contextlib import ExitStack
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from launchwatch.llm.corpus import checkpoint_to_scratch, settling, staged
from launchwatch.llm.token_store import TokenStore
from launchwatch.session import concurrently
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_words, random_sentences
from tests.support import to_multiset, create_df

BENCHMARK_TEXT = random_sentences(900, 30)
CLEAN_DOCS = {doc_id: random_sentences(doc_id, 60 + doc_id) for doc_id in range(40)}


def write_tables(spark, data_dir, rows):
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    create_df(
        spark, "item_id bigint, text string", [(1, BENCHMARK_TEXT)]
    ).write.parquet(str(data_dir / "benchmark.parquet"))


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, tmp_path):
    expected_drops = {
        "quality_rules": {
            **dict(enumerate(EDGE_CASE_TEXTS, 100)),
            120: " | ".join(random_words(120, 80)),
        },
        "jaccard_join": {
            200: CLEAN_DOCS[1],
            201: CLEAN_DOCS[39] + " One more.",
            None: random_sentences(202, 50),
        },
        "decontamination": {
            300: f"{random_sentences(300, 90)} {BENCHMARK_TEXT} {random_sentences(301, 40)}"
        },
    }
    texts = CLEAN_DOCS | {
        doc_id: text
        for cases in expected_drops.values()
        for doc_id, text in cases.items()
    }
    rows = [
        (doc_id, text, None, "big" if doc_id is None or doc_id % 8 else None)
        for doc_id, text in texts.items()
    ]
    write_tables(spark, tmp_path, rows + rows[:3])

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filters:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        input_df, docs = docs, spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_df.dtypes and set(to_multiset(docs)) <= set(
            to_multiset(input_df)
        )
        if name in expected_drops:
            assert {
                row[0] for row in set(to_multiset(input_df)) - set(to_multiset(docs))
            } == set(expected_drops[name])

    copies = {
        doc_id: count for (doc_id,), count in to_multiset(docs.select("doc_id")).items()
    }
    assert all(count == (1 if doc_id % 8 else 3) for doc_id, count in copies.items())
    assert sum(
        len(CLEAN_DOCS[doc_id].split()) * count for doc_id, count in copies.items()
    ) == pytest.approx(3180, rel=0.05)
    assert to_multiset(
        tokenize(spark, docs, str(tmp_path)).select("doc_id")
    ) == to_multiset(docs.select("doc_id"))


@pytest.mark.parametrize(
    "texts", [{}, {1: CLEAN_DOCS[1], 2: CLEAN_DOCS[1], 3: "junk", 4: CLEAN_DOCS[4]}]
)
def test_run_writes_retained_documents_to_token_store(spark, tmp_path, texts):
    write_tables(spark, tmp_path, texts)
    stored_rows = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "tokens")
    ).collect()
    assert sorted(row.doc_id for row in stored_rows) == sorted({1, 4} & set(texts))
    assert all(
        len(TokenStore.open(str(tmp_path / "tokens")).get(row.doc_id)) == row.n_tokens
        for row in stored_rows
    )


def test_downstream_stages_handle_unfiltered_edge_cases(spark, tmp_path):
    write_tables(spark, tmp_path, dict(enumerate(EDGE_CASE_TEXTS)))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))

    def make_id_collector(stage):
        return lambda: sorted(
            row.doc_id
            for row in stage(spark, docs, str(tmp_path)).select("doc_id").collect()
        )

    all_ids = list(range(len(EDGE_CASE_TEXTS)))
    ids_per_stage = concurrently(
        spark, *(make_id_collector(stage) for _, stage in corpus_pipeline.STAGES[1:])
    )
    assert ids_per_stage == [all_ids, all_ids, all_ids[3:], all_ids]


def test_completed_stages_delete_intermediate_files(spark):
    intermediate_files = []

    def stage(docs):
        checkpointed_df = checkpoint_to_scratch(docs)
        intermediate_files.extend(docs.inputFiles() + checkpointed_df.inputFiles())
        return checkpointed_df

    with staged(spark.range(5), [stage, stage]) as docs:
        assert intermediate_files and not any(
            Path(urlparse(file).path).exists() for file in intermediate_files
        )
        assert docs.count() == 5


def test_overlapping_contexts_restore_spark_conf_after_last_exit(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    first_context = ExitStack()
    first_context.enter_context(settling(spark))
    with settling(spark):
        first_context.close()
        assert spark.conf.get(conf_key) != original_value
    assert spark.conf.get(conf_key) == original_value
