"""Exact substring deduplication: remove long repeated byte strings using run-length compressed indexes.

A single task cannot index the whole corpus, so it is partitioned into small indexes that co-locate equal strings:

1. Each minimum-length string has a *minimizer*: the smallest hash of its slightly shorter substrings. Equal
   strings have equal minimizers, so a string with a unique minimizer cannot be a repeat.
2. Each repeated minimizer is assigned to a *bucket* (the ``home`` column), identified by one document segment in
   which it occurs. Adjacent strings in the same bucket form a *passage*, so a bucket holds the variants of one piece
   of text. A run-length index compresses such repetitive collections well.
3. Each bucket's passages are indexed and streamed against that index, and the matching statistics locate long
   matches at byte granularity. Only two copies of identical passages are indexed; the rest reuse their matches.

Boilerplate that appears in many different contexts would skew a bucket. Passages in skewed buckets are reprocessed
with the whole string's hash as the minimizer and with tiny buckets, each with a bounded number of distinct passages.

Multiple string lengths are handled in one pass. The shortest determines the minimizers, and each passage fits the
longest string at each of its first ``starts`` positions. Strings that start later belong to another passage, if any.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchwatch.llm.arrays import (
    RollingHash,
    flag_run_starts,
    iter_chunks,
    to_ragged_bytes,
    runs,
)
from launchwatch.llm.corpus import (
    join_texts,
    deduplicate_by_id,
    checkpoint_to_scratch,
    total_text_bytes,
    select_texts,
    with_computed_columns,
)
from launchwatch.llm.repeats import pack_occurrences, find_repeated_keys
from launchwatch.llm.run_index import RunIndex
from launchwatch.llm.spans import span_gaps, merge_spans, with_spans
from launchwatch.operators.joins import skew_join

# Small buckets share an index of about INDEX_BYTES. Buckets larger than CROWDED_BYTES are treated as skewed.
INDEX_BYTES, CROWDED_BYTES = 1 << 16, 1 << 20

# Length of the document segment that defines a bucket, for the first pass and for reprocessing skewed buckets.
_WIDE_HOME, _NARROW_HOME = 1 << 16, 64
_MIN_SEGMENT_LENGTH = 128
_SCAN_BYTES = 1 << 16
# This byte never occurs in valid UTF-8.
_SEPARATOR = 0xFF


def remove_long_repeats(
    docs: DataFrame, min_bytes: int = 400, report_bytes: int | None = None
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs elsewhere in the corpus.

    All occurrences are removed, including overlapping ones. Matches are computed on the input and never cross
    documents. Returns one row per document with ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans``
    in UTF-8 bytes, and ``kept``: the remaining bytes, as binary because a span boundary may split a character.

    A duplicated paragraph can be too short to be removed. Setting ``report_bytes`` adds the maximal ``repeated_spans``
    covered by repeats of that length, and their total size ``n_repeated``. It does not affect what is removed.

    Null or empty texts have zero bytes, and short texts are unchanged. Rows with a null id are dropped and the rest
    are deduplicated by id. Very long texts are scanned in chunks and split into passages, so no index holds one whole.
    """
    docs = deduplicate_by_id(select_texts(docs))

    def remove_spans(data: Column) -> Column:
        pieces = F.transform(
            span_gaps("spans", "n_bytes"),
            lambda gap: F.substring(data, gap.start + 1, gap.length),
        )
        return F.concat_ws("", pieces.cast("array<string>")).cast("binary")

    # Bind the bytes to a lambda argument to avoid copying them for every gap.
    remaining_bytes = F.transform(F.array(F.col("text").cast("binary")), remove_spans)[
        0
    ]
    spans = find_long_repeat_spans(docs, min_bytes, report_bytes)
    result = with_spans(docs, spans.filter(F.col("length") == min_bytes))
    result = result.withColumn("n_bytes", F.octet_length("text").cast("long"))
    result = result.select(
        "doc_id", "n_bytes", "n_removed", "spans", remaining_bytes.alias("kept")
    )
    if report_bytes is None:
        return result
    report = with_spans(
        docs.select("doc_id"), spans.filter(F.col("length") == report_bytes)
    )
    return join_texts(
        result,
        report.selectExpr(
            "doc_id", "spans AS repeated_spans", "n_removed AS n_repeated"
        ),
    )


def find_long_repeat_spans(
    docs: DataFrame, min_bytes: int, report_bytes: int | None = None
) -> DataFrame:
    """Return unmerged byte spans (``doc_id``, ``start``, ``end``) that cover exactly the repeated substrings.

    The ``length`` column holds the threshold that a span matched: ``min_bytes`` or ``report_bytes``.
    """
    lengths = sorted({min_bytes, report_bytes} - {None})
    if lengths[0] < 1:
        raise ValueError("a repeat needs at least one byte")
    duplicates, distinct = _deduplicate_passages(
        _extract_candidate_passages(
            docs, lengths, lengths[0] - lengths[0] // 5, _WIDE_HOME
        )
    )
    bucket_sizes = distinct.groupBy("home").agg(F.expr("sum(end - start) AS size"))
    skewed_buckets = checkpoint_to_scratch(
        bucket_sizes.filter(F.col("size") > CROWDED_BYTES)
    )
    matches = _matches(
        skew_join(distinct, skewed_buckets, "home", "left_anti"), lengths
    )
    if not skewed_buckets.isEmpty():
        skewed_passages = skew_join(distinct, skewed_buckets, "home", "left_semi")
        # Process each length separately, because a short string can have arbitrarily many continuations.
        for length in lengths:
            matches = matches.union(_find_passage_matches(skewed_passages, length))
    return _in_all_copies(matches, duplicates)


def _find_passage_matches(passages: DataFrame, min_bytes: int) -> DataFrame:
    """Find and merge long matches among passages, treating each passage as a separate document."""
    passages = passages.withColumn(
        "text", F.expr(f"substring(text, 1, starts + {min_bytes - 1})")
    )
    passages = passages.selectExpr(
        "doc_id", "start", "explode(array_repeat(text, if(twice, 2, 1))) AS text"
    )
    numbered = checkpoint_to_scratch(
        passages.withColumn("number", F.monotonically_increasing_id())
    )
    passage_docs = numbered.selectExpr("number AS doc_id", "text")
    duplicates, distinct = _deduplicate_passages(
        _extract_candidate_passages(passage_docs, [min_bytes], min_bytes, _NARROW_HOME)
    )
    matches = _in_all_copies(
        _matches(distinct, [min_bytes]), duplicates
    ).withColumnRenamed("doc_id", "number")
    matches = matches.join(
        numbered.selectExpr("number", "struct(doc_id, start) AS passage"), "number"
    )
    # Each tiny bucket matches only a fragment of a passage. Merge to avoid fanning out every fragment to every copy.
    merged = merge_spans(matches, "passage", "length")
    return merged.selectExpr("passage.*", "start AS low", "end AS high", "length")


def _extract_candidate_passages(
    docs: DataFrame, lengths: Sequence[int], minimizer_bytes: int, bucket_width: int
) -> DataFrame:
    """Extract passages (``home``, ``doc_id``, ``start``, ``starts``, ``text``, ``end``) covering all possible repeats."""
    min_bytes = min(lengths)
    hashes_per_window = min_bytes - minimizer_bytes + 1
    # Split passages after about this many strings, so periodic text of any length yields the same few passages.
    segment_length = max(bucket_width, _MIN_SEGMENT_LENGTH)

    def compute_minimizers(batches):
        rolling_hash = RollingHash(minimizer_bytes)
        for chunk in iter_chunks(batches, _SCAN_BYTES // 2):
            data, offsets = to_ragged_bytes(chunk["text"])
            for scan_start in range(0, len(data) - min_bytes + 1, _SCAN_BYTES):
                hashes = rolling_hash(
                    data[scan_start : scan_start + _SCAN_BYTES + min_bytes - 1]
                )
                key, row, start, count = _find_minimizer_runs(
                    hashes,
                    offsets - scan_start,
                    min_bytes,
                    hashes_per_window,
                    segment_length,
                )
                yield pack_occurrences(
                    key, chunk["doc_id"].to_numpy()[row], start, count
                )

    repeated = find_repeated_keys(
        docs,
        compute_minimizers,
        expected=2 * total_text_bytes(docs) // (hashes_per_window + 1),
    )
    repeated = checkpoint_to_scratch(
        repeated.selectExpr("key", "doc_id", "start", "start + length AS end")
    )
    buckets = repeated.groupBy("key").agg(
        F.expr(f"min(xxhash64(doc_id, start div {bucket_width})) AS home")
    )
    bucketed = skew_join(repeated, buckets, "key").withColumn(
        "stretch", F.expr(f"start div {segment_length}")
    )
    # Merge start positions rather than byte ranges, so each string is in one passage and cannot match itself.
    ranges = merge_spans(bucketed.repartition("doc_id"), "doc_id", "stretch", "home")
    ranges = ranges.groupBy("doc_id").agg(
        F.expr("collect_list(struct(home, start, end - start AS starts)) AS ranges")
    )
    doc_ranges = with_computed_columns(
        join_texts(docs, ranges), data="cast(text AS binary)"
    )
    doc_ranges = doc_ranges.select("doc_id", "data", F.inline("ranges"))
    size = f"least(starts + {max(lengths) - 1}, octet_length(data) - start)"
    return doc_ranges.selectExpr(
        "home",
        "doc_id",
        "start",
        "starts",
        f"substring(data, start + 1, {size}) AS text",
        f"start + {size} AS end",
    )


def _find_minimizer_runs(
    hashes: np.ndarray,
    offsets: np.ndarray,
    min_bytes: int,
    choices: int,
    max_run_length: int,
) -> tuple[np.ndarray, ...]:
    """Return (minimizer, row, start, count) for each run of strings with the same minimum over ``choices`` hashes."""
    minimizers, window_size = hashes, 1
    while window_size < choices:
        step = min(window_size, choices - window_size)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        window_size = window_size + step
    is_run_start = flag_run_starts(minimizers)
    is_run_start[::max_run_length] = True
    is_run_start[offsets[(offsets >= 0) & (offsets < len(minimizers))]] = True

    # In periodic text, a minimizer is replaced by an equal one. Split the run there once so it counts as a repeat.
    splits = np.flatnonzero(
        is_run_start
        | np.insert(hashes[: len(minimizers) - 1] == minimizers[:-1], 0, False)
    )
    start = splits[is_run_start[splits] | np.roll(is_run_start[splits], 1)]
    row = np.searchsorted(offsets, start, side="right") - 1
    count = (
        np.minimum(
            np.append(start[1:], len(minimizers)), offsets[row + 1] - min_bytes + 1
        )
        - start
    )
    start = start[count > 0]
    row = row[count > 0]
    count = count[count > 0]
    return minimizers[start], row, start - offsets[row], count


def _deduplicate_passages(passages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return duplicate locations with their ``first`` occurrence, and distinct passages (``twice`` if duplicated)."""
    passages = checkpoint_to_scratch(
        passages.withColumn("digest", F.unhex(F.sha2("text", 256)))
    )
    first = F.expr("min(struct(doc_id, start)) AS first")
    dedup_keys = ["home", "digest", "starts"]
    dup_groups = (
        passages.groupBy(*dedup_keys)
        .agg(F.count("*").alias("copies"), first)
        .filter("copies > 1")
    )
    occurrences = checkpoint_to_scratch(
        skew_join(passages, dup_groups, dedup_keys).select("doc_id", "start", "first")
    )
    is_duplicate = "struct(doc_id, start) != first"
    distinct = join_texts(passages, occurrences, ["doc_id", "start"], "left").filter(
        f"({is_duplicate}) IS NOT TRUE"
    )
    distinct = distinct.selectExpr(
        "home", "doc_id", "start", "starts", "end", "text", "first IS NOT NULL AS twice"
    )
    return occurrences.filter(is_duplicate), checkpoint_to_scratch(distinct)


def _in_all_copies(marks: DataFrame, later: DataFrame) -> DataFrame:
    """Propagate passage matches (``marks``) to duplicate passages (``later``) and convert all to document spans.

    A duplicated passage is repeated throughout, so each duplicate inherits at most one maximal match per length.
    """
    marks = checkpoint_to_scratch(marks)
    propagated = skew_join(
        later,
        marks.selectExpr("struct(doc_id, start) AS first", "low", "high", "length"),
        "first",
    )
    marks = marks.unionByName(propagated.drop("first"))
    return marks.selectExpr(
        "doc_id", "start + low AS start", "start + high AS end", "length"
    )


def _matches(passages: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Find matches of each ``length`` as passage offsets ``low`` to ``high``. Cross-bucket matches are also valid."""
    n_shards = (
        passages.agg(F.expr("sum((end - start) * if(twice, 2, 1))")).first()[0] or 0
    ) // INDEX_BYTES + 1

    def find_shard_matches(shard: pa.Table) -> pa.Table:
        indexed = pa.concat_tables([shard, shard.filter(shard["twice"])])
        data, offsets = to_ragged_bytes(indexed["text"].combine_chunks())
        text = np.insert(data, offsets[1:], _SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        positions = np.arange(len(text))
        sizes = np.diff(offsets)
        is_start = positions < np.repeat(
            offsets[:-1] + indexed["starts"].to_numpy(), sizes
        )
        match_lengths = RunIndex.build(text, max(lengths)).matching_statistics(
            text, is_start
        )
        match_lengths = np.minimum(
            match_lengths, np.repeat(offsets[1:] - 1, sizes) - positions
        )

        offsets, matches = offsets[: len(shard) + 1], []
        for length in lengths:
            start, count = runs(match_lengths[: offsets[-1]] >= length, offsets)
            row = np.searchsorted(offsets, start, side="right") - 1
            low, high = (
                np.int32(pos - offsets[row])
                for pos in (start, start + count - 1 + length)
            )
            passage_keys = {name: shard[name].take(row) for name in ("doc_id", "start")}
            matches.append(
                pa.table(
                    passage_keys
                    | {"low": low, "high": high, "length": np.full_like(low, length)}
                )
            )
        return pa.concat_tables(matches)

    shards = passages.selectExpr(
        f"pmod(home, {n_shards}) AS shard", "doc_id", "start", "starts", "text", "twice"
    )
    # Indexing costs far more per byte than Spark assumes when it sizes tasks.
    n_partitions = max(
        n_shards // 64, passages.sparkSession.sparkContext.defaultParallelism
    )
    grouped = shards.repartition(n_partitions, "shard").groupBy("shard")
    return grouped.applyInArrow(
        find_shard_matches, "doc_id long, start int, low int, high int, length int"
    )
