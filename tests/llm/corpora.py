"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from launchwatch.llm.statements import get_statement
from tests.support import assert_rows_equal, to_multiset, create_df, sample_dir

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "size words spans start end source_id row key text_hash kept votes shard copy count pool score _range a.b"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "\x00 \x00\x00",
    "no break here\u0085or\u001fthere",
    "Größe 星帳 \U0001f600 ÉCOLE é",
    "x" * 70_000,
    "la " * 30_000,
)


def random_words(seed, num_words):
    """Return ``num_words`` random words, nearly all distinct."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 9)))
        for _ in range(num_words)
    ]


def random_sentences(seed, num_words):
    """Return ``num_words`` random words formatted as sentences, one sentence per line."""
    words = random_words(seed, num_words)
    return "\n".join(
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, num_words, 11)
    )


def apply_random_edits(words, num_edits, rng):
    """Return a copy of ``words`` with ``num_edits`` random substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(num_edits):
        index, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[index : index + num_removed] = [f"edit{rng.randrange(10**9)}"] * num_added
    return words


def assign_doc_ids(texts):
    """Return the texts keyed by random ids, including negative ids and ids outside the 32-bit range."""
    ids = random.Random(0).sample(range(-(2**40), 2**40), len(texts))
    return dict(zip(ids, texts))


def documents(spark, rows):
    """Build a multi-partition DataFrame from ``SCHEMA`` rows or an id-to-text dict, adding conflicting columns."""
    rows = (
        [(doc_id, text, None, None) for doc_id, text in rows.items()]
        if isinstance(rows, dict)
        else rows
    )
    return (
        create_df(spark, SCHEMA, rows)
        .repartition(3)
        .withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES.split()})
    )


def with_edge_case_rows(spark, docs):
    """Build a DataFrame from an id-to-text dict, adding duplicates, null ids and a null text for an existing id."""
    first, second = list(docs.items())[-2:]
    rows = [
        *docs.items(),
        first,
        first,
        (None, first[1]),
        (None, None),
        (second[0], None),
    ]
    return documents(spark, [(*row, None, None) for row in rows])


def read_sample_table(name, scale="sf0.01"):
    return pq.read_table(f"{sample_dir(scale)}/{name}.parquet")


def read_sample_texts(scale="sf0.01"):
    return dict(
        zip(
            *read_sample_table("documents", scale)
            .select(["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assert_matches_sql(actual, statement_name, scale="sf0.01"):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.register(table, read_sample_table(table, scale))
    expected = connection.sql(get_statement(statement_name))
    assert actual.columns == expected.columns
    assert_rows_equal(actual, to_multiset(expected.to_arrow_table()).elements())
