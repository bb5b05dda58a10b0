"""Detect benchmark contamination: documents with exact or fuzzy matches of all or part of a benchmark item."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchwatch.llm.arrays import iter_chunks, hash_words
from launchwatch.llm.corpus import (
    checkpoint_to_scratch,
    total_text_bytes,
    clean_text,
    select_texts,
)
from launchwatch.llm.edit_search import EditIndex, QuotationIndex

_WORD_BYTES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_LEAKS_SCHEMA = "doc_id long, text_hash long, item_id string, item_words long, edits long, end_word long"
_SEARCH_BYTES = 1 << 20

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LeakRules:
    """Match thresholds, target recall and index sizing for leak detection.

    A document leaks an item if one of its passages is within ``max_edit_rate`` word edits of the item, per item
    word. Case and punctuation are ignored. Exact matches are always found, and recall at the maximum edit distance
    is ``target_recall``. Every item is searched for; items too short to allow an edit must match exactly.

    The benchmark is indexed in blocks of about ``block_bytes``, and each index is roughly 35 times that size. Each
    pass over the corpus tokenizes every text once and probes up to ``blocks_per_pass`` indexes, which bounds the
    broadcast size. A task holds one index in memory at a time.

    A document partially matches an item if it leaks, by the same definition, a segment of ``piece_words`` words.
    Segments overlap by half, so by default any 20 consecutive words of an item are always found.
    """

    max_edit_rate: float = 0.15
    target_recall: float = 0.98
    block_bytes: int = 1 << 21
    piece_words: int = 14
    blocks_per_pass: int = 16

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_edit_rate < 0.5
            or min(self.piece_words, self.block_bytes, self.blocks_per_pass) < 1
        ):
            raise ValueError(
                "fewer than half of an item's words may be edited, and all sizes must be positive"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per passage that matches a whole benchmark item, verified by exact edit distance.

    The columns are the document's ``doc_id`` and ``text_hash``, ``item_id`` as a string, ``item_words``, and the
    passage's ``edits`` and ``end_word``. ``benchmark`` must have ``item_id`` and ``text``. Null, empty and duplicate
    items are ignored. Every row of ``docs`` is searched in full, regardless of its id; null texts never match.
    A task needs about 40 bytes of memory per byte of the longest text.
    """
    return _search_all_passes(
        docs, _iter_broadcast_passes(benchmark, rules, in_part=False)
    )


def find_quotations(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the rows of ``find_leaks``, plus one row per document-item pair that matches only partially.

    ``edits`` is always the distance from the whole item, so it includes the words missing from a partial match.
    """
    return _search_all_passes(
        docs, _iter_broadcast_passes(benchmark, rules, in_part=True)
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched item count and ids, and minimum edit distance.

    ``max_item_words`` is the length of the longest matched item. A match on a very short item may be a false positive.
    """
    join_key = F.struct("doc_id", "text_hash").alias("row")
    aggs = (
        "sort_array(collect_set(item_id)) AS items",
        "min(edits) AS min_edits",
        "max(item_words) max_item_words",
    )
    leaks_df = (
        find_quotations(docs, benchmark, rules)
        .groupBy(join_key)
        .agg(*map(F.expr, aggs))
    )
    doc_keys_df = (
        select_texts(docs).withColumn("text_hash", F.xxhash64("text")).select(join_key)
    )
    return doc_keys_df.join(leaks_df, "row", "left").selectExpr(
        "row.doc_id",
        "min_edits IS NOT NULL AS contaminated",
        "bigint(coalesce(array_size(items), 0)) AS n_items",
        "concat_ws(',', items) AS item_ids",
        "min_edits",
        "max_item_words",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    min_item_words: int = 1,
) -> DataFrame:
    """Drop rows that fully or partially match an item, preserving all columns. Rows are filtered as they are read.

    Increase ``min_item_words`` to ignore matches on items short enough to be common phrases.
    """
    for pass_idx, blocks in enumerate(
        _iter_broadcast_passes(benchmark, rules, in_part=True)
    ):
        docs = (checkpoint_to_scratch(docs) if pass_idx else docs).filter(
            _is_clean(blocks, min_item_words)
        )
    return docs


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's lowercased alphanumeric words. In scripts without spaces, each character counts as a word."""
    texts = pc.replace_substring(
        pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"), "ς", "σ"
    )
    texts = pc.replace_substring_regex(
        texts,
        r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7F\pL\pM\pN]",
        r" \1 ",
    )
    return hash_words(texts, _WORD_BYTES)


def _iter_broadcast_passes(
    benchmark: DataFrame, rules: LeakRules, in_part: bool
) -> Iterator[list[Broadcast]]:
    """Yield the broadcast ``(index, item_ids)`` pairs for each pass over the corpus."""
    blocks = map(
        benchmark.sparkSession.sparkContext.broadcast,
        _build_index_blocks(benchmark, rules, in_part),
    )
    while pass_blocks := list(islice(blocks, rules.blocks_per_pass)):
        yield pass_blocks


def _build_index_blocks(
    benchmark: DataFrame, rules: LeakRules, in_part: bool
) -> Iterator[bytes]:
    items = checkpoint_to_scratch(
        benchmark.select(
            F.col("item_id").cast("string"), clean_text().alias("text")
        ).distinct()
    )
    num_blocks = total_text_bytes(items) // rules.block_bytes + 1
    for block_idx in range(num_blocks):
        block = items.filter(
            f"text != '' AND pmod(xxhash64(item_id, text), {num_blocks}) = {block_idx}"
        ).toArrow()
        block = block.sort_by([("text", "ascending"), ("item_id", "ascending")])
        word_hashes, offsets = hash_normalized_words(block["text"].combine_chunks())
        if len(word_hashes):
            index = EditIndex.reaching(
                rules.target_recall,
                word_hashes,
                np.unique(offsets),
                rules.max_edit_rate,
            )
            log.info(
                "indexed %d benchmark items with %d walks",
                len(index.lengths),
                index.walks,
            )
            if in_part:
                index = QuotationIndex(
                    index, rules.piece_words, rules.max_edit_rate, rules.target_recall
                )
            # Unlike the default broadcast pickler, cloudpickle also serializes the class definitions.
            yield cloudpickle.dumps(
                (index, block["item_id"].combine_chunks().filter(np.diff(offsets) > 0))
            )


def _matches(texts: pa.Array, blocks: list[Broadcast]) -> Iterator[tuple]:
    """Yield each block's matches as arrays of row index, ``item_id``, ``item_words``, ``edits`` and ``end_word``."""
    ragged_hashes = hash_normalized_words(texts)
    for block in blocks:
        # Unlike ``Broadcast.value``, this does not cache a copy in the worker.
        index, item_ids = cloudpickle.loads(block.load_from_path(block._path))
        row_idx, item_idx, edits, end_word = (
            np.array(list(index.search(*ragged_hashes)), np.int64).reshape(-1, 4).T
        )
        yield row_idx, item_ids.take(item_idx), index.lengths[item_idx], edits, end_word


def _is_clean(blocks: list[Broadcast], min_item_words: int) -> Column:
    @F.arrow_udf("boolean")
    def is_clean(texts: pa.Array) -> pa.Array:
        clean_mask = np.ones(len(texts), bool)
        for chunk in iter_chunks(
            [pa.record_batch({"text": texts, "row": np.arange(len(texts))})],
            _SEARCH_BYTES,
        ):
            for row_idx, _, item_words, *_ in _matches(chunk["text"], blocks):
                clean_mask[
                    chunk["row"].to_numpy()[row_idx[item_words >= min_item_words]]
                ] = False
        return pa.array(clean_mask)

    return is_clean(clean_text())


def _search_all_passes(docs: DataFrame, passes: Iterator[list[Broadcast]]) -> DataFrame:
    docs = select_texts(docs).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "text"
    )
    results = []
    for blocks in passes:
        results.append(checkpoint_to_scratch(_search_blocks(docs, blocks)))
        for block in blocks:
            block.unpersist()
    return (
        reduce(DataFrame.unionByName, results)
        if results
        else docs.sparkSession.createDataFrame([], _LEAKS_SCHEMA)
    )


def _search_blocks(docs: DataFrame, blocks: list[Broadcast]) -> DataFrame:
    def search(batches):
        for chunk in iter_chunks(batches, _SEARCH_BYTES):
            for row_idx, *match in _matches(chunk["text"], blocks):
                names = [
                    "doc_id",
                    "text_hash",
                    "item_id",
                    "item_words",
                    "edits",
                    "end_word",
                ]
                yield pa.record_batch(
                    [
                        chunk["doc_id"].take(row_idx),
                        chunk["text_hash"].take(row_idx),
                        *match,
                    ],
                    names,
                )

    return docs.mapInArrow(search, _LEAKS_SCHEMA)
