"""Compress embeddings to one byte per subvector with product quantization (Jégou, Douze and Schmid, TPAMI 2011).

All arithmetic is on integers, so codebooks and codes are deterministic across machines and partitionings.
Each k-means iteration is a single scan in which a task emits only its partial sums, one row per codebook cell.

Input rows need an integer ``vec_id`` and an array ``embedding``; other columns are read only if requested.
Rows whose vector is null or has a null or non-finite component are dropped. Rows with null or duplicate ids are
kept. Vectors that are shorter than the longest, or do not fill the last subvector, are zero-padded.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from launchwatch.llm.arrays import ragged_indices
from launchwatch.llm.corpus import checkpoint_to_scratch
from launchwatch.llm.exact_gemm import (
    dot_products,
    dtype_for_bound,
    max_abs,
    find_nearest_entries,
)
from launchwatch.operators.joins import skew_join

# Approximate number of vector components, or distances, that a task processes at a time.
_SLAB = 1 << 19


@dataclass(frozen=True)
class Codebooks:
    """Fixed-point centroids, stored as ``entries[subvector, centroid, component]`` in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int

    def sha256(self) -> str:
        """Hash the comma-separated decimal components, so that codes can reference the codebooks that produced them."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def decode(self, code: Column | str = "code") -> Column:
        """Reconstruct a vector from its code, including padding."""
        lookup_table = F.from_json(
            F.lit(str((self.entries / self.scale).tolist())),
            "array<array<array<double>>>",
        )

        def lookup_centroid(codebook: Column, subspace: Column) -> Column:
            return codebook[
                F.conv(F.hex(F.substring(code, subspace + 1, 1)), 16, 10).cast("int")
            ]

        return F.flatten(F.transform(lookup_table, lookup_centroid))

    def assign(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return nearest-centroid indices and per-row squared error for ``points[row, subvector, component]``."""
        max_diff = max_abs(points) + max_abs(self.entries)
        dtype = dtype_for_bound(points[0].size * max_diff**2)
        nearest = [
            find_nearest_entries(points[:, subspace], centroids, dtype)
            for subspace, centroids in enumerate(self.entries)
        ]
        return np.column_stack([index for index, _ in nearest]), sum(
            distance for _, distance in nearest
        )


def fit_codebooks(
    vectors_df: DataFrame,
    parts: int = 8,
    entries: int = 256,
    rounds: int = 10,
    scale: int = 4096,
) -> Codebooks:
    """Fit a codebook on all rows for each of ``parts`` equal-sized subvectors, with components ``floor(scale * x)``.

    Centroids are initialized from the rows with the smallest ids, with nulls last and ties broken by embedding.
    Each iteration assigns every subvector to its nearest centroid (the first on ties), then updates each centroid
    to the floor of its cluster's mean. Empty clusters keep their centroid. With fewer rows than ``entries``, there is
    one centroid per row, possibly none. Raises ``ValueError`` if a scaled component does not fit in 62 bits.
    """
    if min(parts, entries, scale) < 1 or entries > 256 or rounds < 0:
        raise ValueError(
            "parts, entries and scale must be positive, and a byte tells 256 entries apart at most"
        )
    valid_df = _filter_valid_vectors(vectors_df)
    stats_exprs = (
        "max(size(embedding))",
        "max(greatest(array_max(embedding), -array_min(embedding)))",
    )
    max_dim, max_magnitude = valid_df.selectExpr(*stats_exprs).first()
    if (max_magnitude or 0) * scale >= 1 << 62:
        raise ValueError(
            f"a component of size {max_magnitude} is too large for the scale {scale}"
        )
    width = max(-(-(max_dim or 0) // parts), 1)
    seeds = (
        valid_df.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(entries)
        .toArrow()
    )
    codebooks = Codebooks(
        _to_fixed_point(
            seeds["embedding"].combine_chunks(), parts, width, scale
        ).swapaxes(0, 1),
        scale,
    )
    for _ in range(rounds if len(seeds) else 0):
        codebooks = _update_centroids(valid_df.select("embedding"), codebooks)
    return codebooks


def encode_vectors(
    vectors_df: DataFrame, codebooks: Codebooks, carry: Sequence[str] = ()
) -> DataFrame:
    """Return each row's ``vec_id``, ``carry`` columns, ``code`` (one byte per subvector) and squared ``error``.

    The error is in the codebooks' units and is null on 64-bit overflow; the code is still exact. A vector longer
    than the codebooks' dimension fails the job.
    """
    valid_df = _filter_valid_vectors(vectors_df, *carry)

    def encode_batches(batches):
        for rows, points in _iter_point_batches(batches, codebooks):
            assignments, errors = codebooks.assign(points)
            if errors.dtype == object:
                errors = [error if error < 1 << 63 else None for error in errors]
            buffer = pa.py_buffer(assignments.astype(np.uint8).tobytes())
            codes = pa.Array.from_buffers(
                pa.binary(assignments.shape[1]), len(rows), [None, buffer]
            ).cast(pa.binary())
            encoded = rows.drop_columns("embedding").append_column("code", codes)
            yield encoded.append_column("error", pa.array(errors, pa.int64()))

    schema = (
        StructType(list(valid_df.drop("embedding").schema))
        .add("code", "binary")
        .add("error", "long")
    )
    return valid_df.mapInArrow(encode_batches, schema)


def with_group_error(codes_df: DataFrame, by: str, name: str) -> DataFrame:
    """Add a column ``name`` with the total ``error`` for each value of ``by``, treating nulls as one group.

    Use this to find classes with high quantization error. The total is null on 64-bit overflow.
    """
    codes_df = checkpoint_to_scratch(codes_df).withColumn("_group", F.struct(by))
    total_error = F.expr(
        "if(count(error) = count(*), try_cast(sum(CAST(error AS decimal(20))) AS bigint), NULL)"
    )
    return skew_join(
        codes_df,
        checkpoint_to_scratch(codes_df.groupBy("_group").agg(total_error.alias(name))),
        "_group",
    ).drop("_group")


def _filter_valid_vectors(vectors_df: DataFrame, *others: str) -> DataFrame:
    # This also drops null vectors and those with a null component: array_contains returns null for them if nothing matches.
    finite_checks = [
        ~F.array_contains("embedding", float(value)) for value in ("nan", "inf", "-inf")
    ]
    typed_df = vectors_df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), *others
    )
    return typed_df.filter(finite_checks[0] & finite_checks[1] & finite_checks[2])


def _update_centroids(vectors_df: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one k-means iteration and return the updated codebooks."""
    shape = codebooks.entries.shape

    def compute_partial_sums(batches):
        sums = np.zeros(shape, object)
        counts = np.zeros(shape, np.int64)
        for _, points in _iter_point_batches(batches, codebooks):
            dtype = dtype_for_bound(len(points) * max_abs(points))
            for subspace, assignments in enumerate(codebooks.assign(points)[0].T):
                one_hot = (assignments == np.arange(shape[1])[:, None]).astype(np.int64)
                sums[subspace] += dot_products(
                    one_hot, points[:, subspace].T, dtype
                ).astype(object)
                counts[subspace] += one_hot.sum(axis=1, keepdims=True)
        cells = np.flatnonzero(counts)
        totals = pa.array(sums.ravel()[cells].tolist(), pa.decimal128(38))
        yield pa.record_batch(
            [cells, totals, counts.ravel()[cells]], ["cell", "total", "members"]
        )

    partial_sums_df = vectors_df.mapInArrow(
        compute_partial_sums, "cell long, total decimal(38), members long"
    )
    centroids = codebooks.entries.flatten()
    for cell, total, count in (
        partial_sums_df.groupBy("cell").agg(F.sum("total"), F.sum("members")).collect()
    ):
        centroids[cell] = int(total) // count
    return Codebooks(centroids.reshape(shape), codebooks.scale)


def _iter_point_batches(
    batches: Iterable[pa.RecordBatch], codebooks: Codebooks
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    num_subvectors, num_centroids, width = codebooks.entries.shape
    batch_size = max(_SLAB // max(num_subvectors * width, num_centroids), 1)
    for batch in batches:
        for rows in (
            batch.slice(start, batch_size) for start in range(0, len(batch), batch_size)
        ):
            yield rows, _to_fixed_point(
                rows["embedding"], num_subvectors, width, codebooks.scale
            )


def _to_fixed_point(
    vectors: pa.Array, parts: int, width: int, scale: int
) -> np.ndarray:
    """Convert vectors to zero-padded fixed-point integers, indexed by ``[row, subvector, component]``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    if lengths.max(initial=0) > parts * width:
        raise ValueError(
            f"the codebooks are for vectors of up to {parts * width} components, not {lengths.max()}"
        )
    values = np.floor(pc.list_flatten(vectors).to_numpy() * scale).astype(np.int64)
    if (lengths < parts * width).any():
        values, unpadded = np.zeros((len(vectors), parts * width), np.int64), values
        values[ragged_indices(lengths)] = unpadded
    return values.reshape(len(vectors), parts, width)
