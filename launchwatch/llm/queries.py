"""Queries taking ``(spark, data_dir)`` that each run one corpus operator on a full table and summarise it per row."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchwatch.llm.corpus import read_table
from launchwatch.llm.decontamination import flag_contaminated
from launchwatch.llm.importance import FeatureConfig, resample
from launchwatch.llm.jaccard import cluster_near_duplicates
from launchwatch.llm.language import fit_language_model, identify_languages
from launchwatch.llm.long_repeats import remove_long_repeats
from launchwatch.llm.mixing import cycling_weights, mix_sources
from launchwatch.llm.pii import PATTERN_KINDS, find_personal_data
from launchwatch.llm.quality import score_quality
from launchwatch.llm.secret_scan import BASE_RULES, find_secrets
from launchwatch.llm.sharding import assign_shards
from launchwatch.llm.substrings import remove_repeated_windows
from launchwatch.llm.token_store import write_token_store
from launchwatch.llm.vector_codes import encode_vectors, fit_codebooks, with_group_error
from launchwatch.session import create_scratch_folder

TOKENIZER_NAME, END_ID = "word_bpe_49k.json", 1


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by a Jaccard similarity of at least 0.85 on four-word shingles.

    ``n_links`` is each document's number of neighbours at that threshold.
    """
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"),
        shingle_words=4,
        threshold=0.85,
        count_links=True,
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store and return each document's offset and the checksum of its stored token ids."""
    return stored_tokens(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, with per-kind counts and a digest of the regex matches."""
    regex_spans = F.filter("spans", lambda span: span.by_pattern)
    count_sql = "bigint(size(filter(spans, span -> span.by_pattern AND span.kind = '{0}'))) AS n_{0}"
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(F.expr(count_sql.format(kind)) for kind in PATTERN_KINDS),
        F.sha2(_listed(regex_spans), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with text from ``benchmark`` and identify the matching item."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards of nearly equal byte size."""
    return assign_shards(
        read_table(spark, data_dir, "documents"), shards=40
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled from each document in a mix whose source weights cycle through 1, 2 and 3."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), cycling_weights(1, 2, 3)
    ).taken()


def long_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and summarise each document's remaining text.

    ``n_repeated`` counts the bytes in repeats of at least 200 bytes, so it also covers duplicates too short to remove.
    """
    deduped_df = remove_long_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=400, report_bytes=200
    )
    summary_exprs = "bigint(size(spans)) AS n_spans", "sha2(kept, 256) AS kept_sha256"
    return deduped_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", *summary_exprs, "n_repeated"
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows, keeping the first occurrence, and summarise each document's remaining text."""
    return remove_repeated_windows(
        read_table(spark, data_dir, "documents"), window=20
    ).selectExpr("doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% ``held_out`` split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.expr("coalesce(crc32(string(doc_id)) % 5 = 0, true)")
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic quality metrics, whether it is kept, and the probability that it is good."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_df = score_quality(read_table(spark, data_dir, "documents"))
    return scored_df.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-quantise ``embeddings`` with eight 16-entry codebooks, reporting the error per vector and per label."""
    vectors = read_table(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(vectors, parts=8, entries=16, rounds=6, scale=4096)
    codes_df = with_group_error(
        encode_vectors(vectors, codebooks, carry=["label"]), "label", "label_error"
    )
    digest_expr = f"'{codebooks.sha256()}' AS codebooks_sha256"
    return codes_df.selectExpr(
        "vec_id", "lower(hex(code)) AS code", "error", "label_error", digest_expr
    )


def importance_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's unigram similarity to ``benchmark`` and rank those in a 10% importance sample."""
    docs, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return resample(
        docs,
        target,
        share=0.1,
        features=FeatureConfig(max_words=1, buckets=10_000),
        min_words=20,
        seed=2024,
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all credential spans in each document, with per-kind counts and a digest of the base rule matches."""
    kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in kinds
        ),
        F.sha2(
            _listed(F.filter("spans", lambda span: span.kind.isin(kinds))), 256
        ).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def stored_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_path: str | None = None
) -> DataFrame:
    """Write a token store, read it all back through its index, and return one checksum per document.

    By default the store is written to a scratch directory and the tokenizer is loaded from ``$TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    tokenizer_path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    store = write_token_store(
        docs,
        output_dir or create_scratch_folder(spark, "tokens"),
        tokenizer_path,
        END_ID,
    )
    tokens_df = store.fetch(store.keys(spark))
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32", "copy"
    )


def _listed(spans: Column) -> Column:
    return F.concat_ws(
        ",",
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
    )
