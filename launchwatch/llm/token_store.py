"""Binary storage for token ids, with a minimal perfect hash index from document keys to file locations.

A store is a folder on a file system that pyarrow can access from every executor:

``shard-N.ids``   raw little-endian token ids for a range of documents, sorted by key
``shard-N.keys``  the shard's keys, each two little-endian 64-bit integers: ``doc_id`` and ``copy``
``index-N.npz``   index partition N: a perfect hash function over its keys, and one slot per key holding
                  the key's fingerprint and the shard, offset and length of its token ids
``manifest.json`` the token id dtype, index partition count and each shard's global token offset; written last
"""

import io
import json
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from itertools import accumulate
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from launchwatch.llm.arrays import flag_run_starts, iter_chunks, release_memory
from launchwatch.llm.corpus import checkpoint_to_scratch, total_text_bytes, select_texts
from launchwatch.llm.perfect_hash import PerfectHash, hash_keys
from launchwatch.llm.tokenizing import Encoder
from launchwatch.sources.folders import Folder

_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i4"), ("offset", "<i8"), ("length", "<i4")]
)
_PART_SEED, _FINGERPRINT_SEED = 1001, 1002
# Approximate number of text bytes a task encodes, or token ids it returns, per chunk.
_CHUNK_SIZE = 1 << 21
# Coalesce reads separated by up to this many token ids: reading the gap is cheaper than another request.
_MAX_READ_GAP = 1 << 15


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store, keyed by ``doc_id`` and ``copy``. ``copy`` is 0 unless the id was duplicated."""

    folder: str
    id_type: str
    index_parts: int
    shard_starts: list[int]
    _loaded: dict = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Open an existing store. A path without a scheme is resolved by the active Spark session, or else locally."""
        if spark := SparkSession.getActiveSession():
            # Import locally: this class is pickled with the globals it references, and executors may lack the package.
            from launchwatch.sources import folders

            folder = folders.Folder(spark, folder).uri()
        return cls(str(folder), **json.loads(_read(folder, "manifest.json")))

    def get(self, doc_id: int, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if missing. Uses one index lookup and one range read, without Spark."""
        key = np.array([[doc_id, copy]], np.int64)
        partition_id = int(_index_partition(key, self.index_parts)[0])
        if partition_id not in self._loaded:
            self._loaded[partition_id] = self._index(partition_id)
        for _, shard, offset, length in _lookup_keys(*self._loaded[partition_id], key)[
            1
        ].tolist():
            return next(self._payloads(shard, np.array([offset]), np.array([length])))
        return None

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every stored document."""
        folder = self.folder
        num_shards = len(self.shard_starts)

        def read_keys(batches):
            for batch in batches:
                for shard in batch["id"].to_pylist():
                    keys = np.frombuffer(
                        _read(folder, f"shard-{shard:06}.keys"), "<i8"
                    ).reshape(-1, 2)
                    yield pa.record_batch({"doc_id": keys[:, 0], "copy": keys[:, 1]})

        return spark.range(0, num_shards, 1, max(num_shards, 1)).mapInArrow(
            read_keys, "doc_id long, copy long"
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up ``keys`` and return each match with its ``shard``, ``start``, ``n_tokens`` and ``ids``.

        ``start`` is the document's global token offset. ``ids`` is binary: little-endian unsigned 32-bit
        integers. Null and unknown keys are dropped. ``copy`` defaults to 0 if the column is missing.
        """
        store = TokenStore(
            self.folder, self.id_type, self.index_parts, self.shard_starts
        )

        def lookup_locations(partition: pa.Table) -> pa.Table:
            matched, slots = _lookup_keys(
                *store._index(partition["part"][0].as_py()), _key_matrix(partition)
            )
            locations = {name: slots[name] for name in ("shard", "offset", "length")}
            return pa.table(
                {
                    "doc_id": partition["doc_id"].take(matched),
                    "copy": partition["copy"].take(matched),
                    **locations,
                }
            )

        def read_tokens(batches):
            for batch in batches:
                shard, offset, length = (
                    batch[name].to_numpy() for name in ("shard", "offset", "length")
                )
                chunk_starts = np.flatnonzero(
                    flag_run_starts(shard, np.cumsum(length) // _CHUNK_SIZE)
                ).tolist()
                for rows in map(slice, chunk_starts, [*chunk_starts[1:], len(batch)]):
                    payloads = store._payloads(
                        shard[rows.start], offset[rows], length[rows]
                    )
                    ids = pa.array(
                        [payload.astype("<u4").tobytes() for payload in payloads],
                        pa.binary(),
                    )
                    start = offset[rows] + store.shard_starts[shard[rows.start]]
                    columns = [
                        *batch[rows].columns[:3],
                        start,
                        length[rows].astype(np.int64),
                        ids,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "copy", "shard", "start", "n_tokens", "ids"]
                    )

        keys = keys.selectExpr(
            "bigint(doc_id)", "bigint(copy)" if "copy" in keys.columns else "0L AS copy"
        ).dropna()
        grouped_keys = _with_index_partition(keys, self.index_parts).groupBy("part")
        locations_df = grouped_keys.applyInArrow(
            lookup_locations,
            "doc_id long, copy long, shard int, offset long, length int",
        )
        locations_df = locations_df.repartitionById(
            len(self.shard_starts) or 1, "shard"
        ).sortWithinPartitions("shard", "offset")
        return locations_df.mapInArrow(
            read_tokens,
            "doc_id long, copy long, shard int, start long, n_tokens long, ids binary",
        )

    def _index(self, partition_id: int) -> tuple[PerfectHash, np.ndarray]:
        arrays = dict(
            np.load(io.BytesIO(_read(self.folder, f"index-{partition_id:06}.npz")))
        )
        slots = arrays.pop("slots")
        return PerfectHash(**arrays), slots

    def _payloads(
        self, shard: int, offsets: np.ndarray, lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield a shard's token ids at the given ascending offsets, coalescing nearby ranges into one read."""
        fs, path = _file_system(self.folder)
        itemsize = np.dtype(self.id_type).itemsize
        ends = offsets + lengths
        splits = (
            np.flatnonzero(
                (offsets[1:] - ends[:-1] > _MAX_READ_GAP)
                | flag_run_starts(offsets // _CHUNK_SIZE)[1:]
            )
            + 1
        )
        with fs.open_input_file(f"{path}/shard-{shard:06}.ids") as file:
            for starts, stops in zip(np.split(offsets, splits), np.split(ends, splits)):
                ids = np.frombuffer(
                    file.read_at(
                        (stops[-1] - starts[0]) * itemsize, starts[0] * itemsize
                    ),
                    self.id_type,
                )
                yield from (
                    ids[start:stop]
                    for start, stop in zip(starts - starts[0], stops - starts[0])
                )


def write_token_store(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_text_bytes: int = 64 << 20,
    keys_per_index: int = 1 << 16,
) -> TokenStore:
    """Tokenize each text, append ``end_id``, and write the ids in ascending ``doc_id`` order to an empty ``folder``.

    Token ids use two bytes if the vocabulary fits, otherwise four. A null or empty text is stored as just ``end_id``.
    Rows with a null ``doc_id`` are dropped. Rows with duplicate ids, as in an upsampled mix, are all stored as copies
    0, 1, ... ordered by text. Files are committed by rename and task retries are idempotent, so the write tolerates
    executor loss. A ``folder`` without a scheme resolves to Spark's default file system. Each text is encoded
    whole, so task memory grows with the longest text.
    """
    folder = Folder(docs_df.sparkSession, folder).uri()
    fs, path = _file_system(folder)
    fs.create_dir(path)
    if fs.get_file_info(FileSelector(path)):
        raise FileExistsError(f"{folder} is not empty")
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    id_type = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else "<u4"
    )

    docs_df = select_texts(docs_df).filter("doc_id IS NOT NULL")
    num_shards = max(
        total_text_bytes(docs_df) // shard_text_bytes + 1,
        docs_df.sparkSession.sparkContext.defaultParallelism,
    )
    sorted_df = docs_df.repartitionByRange(num_shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    locations_df = checkpoint_to_scratch(
        sorted_df.mapInArrow(
            lambda batches: _write_shard(
                batches, folder, tokenizer_json, end_id, id_type
            ),
            "doc_id long, copy long, shard int, offset long, length int",
        )
    )
    # Safe to collect: one row per shard.
    shard_stats = (
        locations_df.groupBy("shard")
        .agg(F.sum("length").alias("ids"), F.count("*").alias("keys"))
        .collect()
    )
    token_counts = {row.shard: row.ids for row in shard_stats}
    num_partitions = sum(row["keys"] for row in shard_stats) // keys_per_index + 1
    _write_index(locations_df, folder, num_partitions)

    *starts, _ = accumulate(
        (
            token_counts.get(shard, 0)
            for shard in range(max(token_counts, default=-1) + 1)
        ),
        initial=0,
    )
    with _open_atomic(folder, "manifest.json") as file:
        file.write(
            json.dumps(
                {
                    "id_type": id_type,
                    "index_parts": num_partitions,
                    "shard_starts": starts,
                }
            ).encode()
        )
    return TokenStore.open(folder)


def _write_shard(
    batches, folder: str, tokenizer_json: str, end_id: int, id_type: str
) -> Iterator[pa.RecordBatch]:
    """Write one sorted partition as a shard and yield each document's location."""
    shard = TaskContext.get().partitionId()
    doc_ids = [np.empty(0, np.int64)]
    lengths = [np.empty(0, np.int32)]
    encoder = Encoder(tokenizer_json)
    with _open_atomic(folder, f"shard-{shard:06}.ids") as file:
        for chunk in iter_chunks(batches, _CHUNK_SIZE):
            ids, offsets = encoder(chunk["text"])
            file.write(np.insert(ids, offsets[1:], end_id).astype(id_type))
            doc_ids.append(np.array(chunk["doc_id"]))
            lengths.append(np.diff(offsets).astype(np.int32) + 1)
    del encoder
    release_memory()

    doc_id = np.concatenate(doc_ids)
    length = np.concatenate(lengths)
    copy = np.arange(len(doc_id)) - np.searchsorted(doc_id, doc_id)
    with _open_atomic(folder, f"shard-{shard:06}.keys") as file:
        file.write(np.column_stack([doc_id, copy]).astype("<i8").tobytes())
    columns = [
        doc_id,
        copy,
        np.full(len(copy), shard, np.int32),
        np.cumsum(length) - length,
        length,
    ]
    yield pa.record_batch(columns, ["doc_id", "copy", "shard", "offset", "length"])


def _write_index(locations_df: DataFrame, folder: str, parts: int) -> None:
    def write_partition(group_key: tuple, _: pa.Table, rows: pa.Table) -> pa.Table:
        keys = _key_matrix(rows)
        perfect_hash = PerfectHash.build(keys)
        slots = np.zeros(len(keys), _SLOT_DTYPE)
        slot_indices = perfect_hash(keys)
        slots["fingerprint"][slot_indices] = hash_keys(keys, _FINGERPRINT_SEED)
        for name in ("shard", "offset", "length"):
            slots[name][slot_indices] = rows[name].to_numpy()
        np.savez(buffer := io.BytesIO(), slots=slots, **asdict(perfect_hash))
        with _open_atomic(folder, f"index-{group_key[0].as_py():06}.npz") as file:
            file.write(buffer.getbuffer())
        return pa.table({"keys": [len(keys)]})

    all_partitions = locations_df.sparkSession.range(parts).toDF("part").groupBy("part")
    all_partitions.cogroup(
        _with_index_partition(locations_df, parts).groupBy("part")
    ).applyInArrow(write_partition, "keys long").collect()


def _lookup_keys(
    perfect_hash: PerfectHash, slots: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and slots of the keys found. Fingerprints reject unknown keys that hash to a valid slot."""
    slot_indices = perfect_hash(keys)
    candidates = np.flatnonzero(slot_indices >= 0)
    matched = candidates[
        slots["fingerprint"][slot_indices[candidates]]
        == hash_keys(keys[candidates], _FINGERPRINT_SEED)
    ]
    return matched, slots[slot_indices[matched]]


def _key_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([rows["doc_id"].to_numpy(), rows["copy"].to_numpy()])


def _index_partition(keys: np.ndarray, parts: int) -> np.ndarray:
    return (hash_keys(keys, _PART_SEED) % parts).astype(np.int64)


def _with_index_partition(df: DataFrame, parts: int) -> DataFrame:
    def add_partition_column(batches):
        return (
            batch.append_column(
                "part", pa.array(_index_partition(_key_matrix(batch), parts))
            )
            for batch in batches
        )

    return df.mapInArrow(
        add_partition_column, f"{df.schema.toDDL().replace(' NOT NULL', '')}, part long"
    )


def _file_system(folder: str) -> tuple[FileSystem, str]:
    folder = re.sub("^s3[an]:", "s3:", str(folder))
    return FileSystem.from_uri(
        quote(folder, "/:@") if re.match(r"\w+:/", folder) else os.path.abspath(folder)
    )


def _read(folder: str, name: str) -> bytes:
    fs, path = _file_system(folder)
    with fs.open_input_file(f"{path}/{name}") as file:
        return file.read()


@contextmanager
def _open_atomic(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``name`` on success."""
    fs, path = _file_system(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as file:
        yield file
    fs.move(temp_path, f"{path}/{name}")
