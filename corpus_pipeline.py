"""From raw documents to token files for training.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR TOKEN_FOLDER

``DATA_DIR`` holds ``documents.parquet`` and ``benchmark.parquet``. Each stage takes the session, the documents that
the stage before it kept, and that folder. All but the last return rows of the documents with all their columns,
whatever those are called, and no rows if they are given none.
"""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from launchwatch.llm.corpus import read_table, staged
from launchwatch.llm.decontamination import drop_contaminated
from launchwatch.llm.jaccard import drop_near_duplicates
from launchwatch.llm.mixing import cycling_weights, mix_sources
from launchwatch.llm.quality import drop_low_quality
from launchwatch.llm.queries import stored_tokens
from launchwatch.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per group of exact and near duplicates. Drop rows with a null id."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample whole documents to source weights that cycle through 1, 2 and 3, with the null source last.

    Documents with no words are dropped.
    """
    return mix_sources(docs, cycling_weights(1, 2, 3)).whole_documents(docs)


def tokenize(
    spark: SparkSession, docs: DataFrame, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token ids for every row with an id, including duplicates, and return each row's location and checksum."""
    return stored_tokens(docs, folder)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_files", tokenize),
]


def run(
    spark: SparkSession, data_dir: str, token_folder: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``. Without a ``token_folder``, the files last only as long as the session."""
    *filter_stages, (_, write_stage) = STAGES
    stages = (partial(stage, spark, data_dir=data_dir) for _, stage in filter_stages)
    with staged(read_table(spark, data_dir, "documents"), stages) as docs:
        return write_stage(spark, docs, data_dir, token_folder)


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), *sys.argv[1:]).selectExpr(
        "count(*) AS documents", "sum(n_tokens) AS tokens"
    ).show()
