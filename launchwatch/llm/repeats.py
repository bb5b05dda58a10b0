"""Duplicate hash detection for corpora with roughly one hash per word.

Most hashes are unique, and one Spark row per hash would take several times the size of the corpus. Instead, each task
packs its occurrences into one compressed block per hash bucket, Spark groups the blocks by bucket, and only
occurrences of duplicate keys are emitted as rows.

Blocks are efficient only when each holds many occurrences. Above ``FAN_OUT`` buckets they are therefore shuffled in
two stages: first by bucket range, then by bucket.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchwatch.llm.arrays import flag_run_starts, mix64

# An occurrence of ``key`` in a document. The caller defines the units of ``start`` and ``length``.
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("key", "u8"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("length", "i4"),
        ("state", "u1"),
    ]
)
_ROUTED_DTYPE = np.dtype([("found", _OCCURRENCE_DTYPE), ("place", "u4")])
_ALONE, _FIRST, _LATER = range(3)

# Target number of occurrences a task holds in memory, before and after the shuffle respectively.
_HELD, _PER_BUCKET = 1 << 20, 1 << 18
# Above this many buckets, blocks are so small that one shuffle costs more than two shuffles of full blocks.
FAN_OUT = 1 << 17

Occurrences = tuple[np.ndarray, np.ndarray]


def pack_occurrences(
    key, doc_id, start, length, route: np.ndarray | None = None
) -> Occurrences:
    """Pack parallel arrays for ``find_repeated_keys``.

    ``route`` is a second hash of the same content, used to select the bucket. A false match then requires both the
    key and the bucket to collide, so the collision probability per occurrence does not grow with the corpus.
    """
    records = np.zeros(len(key), _OCCURRENCE_DTYPE)
    records["key"], records["doc_id"], records["start"], records["length"] = (
        key,
        doc_id,
        start,
        length,
    )
    return records, mix64(key if route is None else route)


def find_repeated_keys(
    rows: DataFrame,
    extract_keys: Callable[[Iterable[pa.RecordBatch]], Iterator[Occurrences]],
    expected: int,
) -> DataFrame:
    """Return all occurrences (``key``, ``doc_id``, ``start``, ``length``) of duplicate keys from ``extract_keys``.

    ``is_first`` flags each key's earliest occurrence by (``doc_id``, ``start``). ``expected`` is the estimated total
    number of occurrences and determines the bucket count. Within a task's buffer, only each key's earliest occurrence
    is sent to the key's bucket. The rest are known duplicates and are distributed by document, so hot keys do not
    cause skew.
    """
    buckets = max(
        expected // _PER_BUCKET + 1,
        4 * rows.sparkSession.sparkContext.defaultParallelism,
    )
    width = 1 if buckets <= FAN_OUT else math.isqrt(buckets) + 1

    def build_blocks(batches):
        buffer, count = [], 0
        for chunk in extract_keys(batches):
            buffer.append(chunk)
            count += len(chunk[0])
            if count >= _HELD:
                yield _flush_blocks(buffer, buckets, width)
                buffer, count = [], 0
        if count:
            yield _flush_blocks(buffer, buckets, width)

    blocks = rows.mapInArrow(build_blocks, "bucket long, count long, block binary")
    grouped = (
        blocks if width == 1 else _repack_by_bucket(blocks, buckets, width)
    ).groupBy("bucket")
    return grouped.applyInArrow(
        _find_repeats_in_bucket,
        "key long, doc_id long, start int, length int, is_first boolean",
    )


def _repack_by_bucket(blocks: DataFrame, buckets: int, width: int) -> DataFrame:
    """Repack blocks covering ranges of ``width`` buckets into per-bucket blocks. A range may span any number of tasks."""

    def repack_buffer(buffer: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        range_ids, counts, compressed = zip(*buffer)
        routed = _unpack(counts, compressed, _ROUTED_DTYPE)
        return _pack(
            routed["found"].copy(),
            np.repeat(range_ids, counts) * width + routed["place"],
        )

    def repack_partition(batches):
        buffer, count = [], 0
        for block in (
            block for batch in batches for block in zip(*batch.to_pydict().values())
        ):
            buffer.append(block)
            if (count := count + block[1]) >= _HELD:
                yield repack_buffer(buffer)
                buffer, count = [], 0
        if buffer:
            yield repack_buffer(buffer)

    num_salts = (
        int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * width
        // buckets
        + 1
    )
    salted_df = blocks.repartition(
        "bucket", F.pmod(F.xxhash64("block"), F.lit(num_salts))
    )
    return salted_df.sortWithinPartitions("bucket").mapInArrow(
        repack_partition, blocks.schema
    )


def _flush_blocks(
    buffer: list[Occurrences], buckets: int, width: int = 1
) -> pa.RecordBatch:
    """Pack one block per range of ``width`` buckets. Clears ``buffer`` to avoid holding two copies in memory."""
    records, route = map(np.concatenate, zip(*buffer))
    buffer.clear()
    first, later = _find_repeat_indices(records, np.arange(len(records)))
    records["state"][first], records["state"][later] = _FIRST, _LATER
    route[later] = mix64(records["doc_id"][later] + (records["start"][later] >> 16))
    bucket = ((route >> 32) * buckets >> 32).astype(np.min_scalar_type(buckets))
    if width == 1:
        return _pack(records, bucket)
    routed = np.empty(len(records), _ROUTED_DTYPE)
    routed["found"], routed["place"] = records, bucket % width
    return _pack(routed, bucket // width)


def _pack(records: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    record_bytes = np.take(
        records.view(np.uint8).reshape(len(records), -1), order, axis=0
    )
    starts = np.flatnonzero(flag_run_starts(bucket))
    parts = np.split(record_bytes, starts[1:])
    # Transpose into byte planes, so that every field except the key compresses to almost nothing.
    compressed = [pa.compress(part.T.tobytes(), "zstd", asbytes=True) for part in parts]
    return pa.record_batch(
        {
            "bucket": bucket[starts].astype(np.int64),
            "count": list(map(len, parts)),
            "block": compressed,
        }
    )


def _unpack(
    counts: Iterable[int], blocks: Iterable[bytes], dtype: np.dtype
) -> np.ndarray:
    planes = [
        np.frombuffer(
            pa.decompress(block, count * dtype.itemsize, "zstd"), np.uint8
        ).reshape(-1, count)
        for count, block in zip(counts, blocks)
    ]
    return np.ascontiguousarray(np.hstack(planes).T).view(dtype).ravel()


def _find_repeats_in_bucket(blocks: pa.Table) -> pa.Table:
    records = _unpack(
        blocks["count"].to_pylist(), blocks["block"].to_pylist(), _OCCURRENCE_DTYPE
    )
    first, later = _find_repeat_indices(
        records, np.flatnonzero(records["state"] != _LATER)
    )
    records["state"][first], records["state"][later] = _FIRST, _LATER
    repeated = np.flatnonzero(records["state"] != _ALONE)
    columns = {
        name: records[name][repeated] for name in ("key", "doc_id", "start", "length")
    }
    return pa.table(
        {
            **columns,
            "key": columns["key"].view(np.int64),
            "is_first": records["state"][repeated] == _FIRST,
        }
    )


def _find_repeat_indices(
    records: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find duplicate keys within ``indices`` and return the indices of their first and of their later occurrences."""
    # The fastest way to rule out unique keys is a plain sort with each key's low bits replaced by its index.
    index_bits = len(records).bit_length()
    packed_keys = np.sort(
        records["key"][indices] >> index_bits << index_bits | indices.view(np.uint64)
    )
    is_unique = flag_run_starts(packed_keys >> index_bits)
    is_unique[:-1] &= is_unique[1:]
    candidates = (packed_keys[~is_unique] & (1 << index_bits) - 1).view(np.int64)
    candidates = candidates[
        np.lexsort([records[name][candidates] for name in ("start", "doc_id", "key")])
    ]
    is_run_start = flag_run_starts(records["key"][candidates])
    return (
        candidates[:-1][is_run_start[:-1] & ~is_run_start[1:]],
        candidates[~is_run_start],
    )
