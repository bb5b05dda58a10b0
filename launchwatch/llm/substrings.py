"""Deduplicate substrings across a corpus using Rabin-Karp hashes of sliding word windows."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchwatch.llm.arrays import (
    RollingHash,
    iter_chunks,
    ragged_indices,
    mix64,
    hash_words,
)
from launchwatch.llm.corpus import (
    deduplicate_by_id,
    checkpoint_to_scratch,
    total_text_bytes,
    select_texts,
    with_computed_columns,
    words,
)
from launchwatch.llm.repeats import pack_occurrences, find_repeated_keys
from launchwatch.llm.spans import span_gaps, merge_spans, with_spans

_TYPICAL_WORD_BYTES = 6


def remove_repeated_windows(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by document id and then by position, so the first one is kept. Windows are matched against
    the original input and never cross documents. Returns one row per document with ``doc_id``, ``n_words``,
    ``n_removed``, the merged removed ``spans`` as word offsets, and ``text``: the kept words, joined by single spaces.

    A null or empty text has no words, and a text shorter than a window is kept whole. Rows with a null id are dropped
    and the rest are deduplicated by id. Windows are compared by two independent hashes, with a false positive rate of
    about one window in 10**14 at any corpus size.
    """
    docs = deduplicate_by_id(select_texts(docs))
    annotated = with_computed_columns(
        with_spans(docs, find_repeated_window_spans(docs, window)), words=words()
    )
    retained = F.transform(
        span_gaps("spans", "size(words)"),
        lambda gap: F.slice("words", gap.start + 1, gap.length),
    )
    return annotated.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "n_removed",
        "spans",
        F.concat_ws(" ", F.flatten(retained)).alias("text"),
    )


def find_repeated_window_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return the merged word spans (``doc_id``, ``start``, ``end``) of windows that duplicate an earlier window."""
    if window < 1:
        raise ValueError("a window needs at least one word")

    def hash_windows(batches):
        hasher = RollingHash(window)
        for chunk in iter_chunks(batches):
            hashes, offsets = hash_words(chunk["text"])
            row, start = ragged_indices(np.maximum(np.diff(offsets) - window + 1, 0))
            indices = offsets[row] + start
            doc_id = chunk["doc_id"].to_numpy()[row]
            yield pack_occurrences(
                hasher(hashes)[indices],
                doc_id,
                start,
                window,
                route=hasher(mix64(hashes))[indices],
            )

    repeats = find_repeated_keys(
        docs, hash_windows, expected=total_text_bytes(docs) // _TYPICAL_WORD_BYTES
    ).filter("NOT is_first")
    return checkpoint_to_scratch(
        merge_spans(
            repeats.selectExpr("doc_id", "start", "start + length AS end"), "doc_id"
        )
    )
