"""Tests for product quantisation against a pure Python integer reference, using synthetic vectors."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from launchwatch.llm import queries, vector_codes
from launchwatch.llm.exact_gemm import dot_products, find_nearest_entries
from launchwatch.llm.vector_codes import encode_vectors, fit_codebooks
from tests.llm.corpora import read_sample_table
from tests.support import assert_rows_equal, create_df, sample_dir


def create_vectors_df(spark, rows):
    conflicting_columns = {
        name: F.lit(name)
        for name in ("code", "error", "label_error", "_group", "cell", "a.b")
    }
    return (
        create_df(spark, "vec_id bigint, embedding array<double>, label int", rows)
        .repartition(3)
        .withColumns(conflicting_columns)
    )


def reference_codes(rows, num_subspaces=8, num_centroids=16, num_iterations=6):
    rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    subspace_dim = -(-max(len(row[1]) for row in rows) // num_subspaces)
    padded = [
        [math.floor(4096 * x) for x in row[1]]
        + [0] * (num_subspaces * subspace_dim - len(row[1]))
        for row in rows
    ]
    codes, errors, components = [""] * len(rows), [0] * len(rows), []
    for subspace in range(num_subspaces):
        points = [
            vector[subspace * subspace_dim : (subspace + 1) * subspace_dim]
            for vector in padded
        ]
        codebook = points[:num_centroids]
        for iteration in range(num_iterations + 1):
            assignments = [
                min(
                    (sum((x - y) ** 2 for x, y in zip(point, centroid)), index)
                    for index, centroid in enumerate(codebook)
                )
                for point in points
            ]
            for index in range(len(codebook) if iteration < num_iterations else 0):
                members = [
                    point
                    for point, (_, cluster) in zip(points, assignments)
                    if cluster == index
                ]
                codebook[index] = [
                    sum(column) // len(members) for column in zip(*members)
                ] or codebook[index]
        codes = [f"{code}{index:02x}" for code, (_, index) in zip(codes, assignments)]
        errors = [error + distance for error, (distance, _) in zip(errors, assignments)]
        components += [str(value) for centroid in codebook for value in centroid]
    error_by_label = Counter()
    digest = hashlib.sha256(",".join(components).encode()).hexdigest()
    for row, error in zip(rows, errors):
        error_by_label[row[2]] += error
    return [
        (
            row[0],
            code,
            *(
                value if value < 2**63 else None
                for value in (error, error_by_label[row[2]])
            ),
            digest,
        )
        for row, code, error in zip(rows, codes, errors)
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.integers(0, 63),
    st.integers(0, 63),
    st.sampled_from([1, 7, 8, 300]),
    st.integers(0, 99),
)
def test_dot_products_are_exact_at_any_magnitude(left_bits, right_bits, width, seed):
    rng = np.random.default_rng(seed)
    left, right = (
        rng.integers(-(2**bits), 2**bits, (4, width))
        for bits in (left_bits, right_bits)
    )
    left[0], right[0], left[1], right[1] = (
        2**left_bits - 1,
        2**right_bits - 1,
        -(2**left_bits),
        -(2**right_bits),
    )
    expected = left.astype(object) @ right.astype(object).T
    assert (dot_products(left, right, object) == expected).all()
    assert (
        dot_products(left, right).view(np.uint64).astype(object) == expected % 2**64
    ).all()


def test_nearest_entry_is_exact_beyond_float_precision_and_breaks_ties_by_lowest_index():
    base = 2**60
    indices, distances = find_nearest_entries(
        np.array([[base, base]]),
        np.array([[base + 2, base], [base, base - 1], [base + 1, base]]),
    )
    assert (indices.tolist(), distances.tolist()) == ([1], [1])


def test_sample_codes_match_integer_reference(spark):
    rows = list(zip(*read_sample_table("embeddings").to_pydict().values()))
    assert_rows_equal(
        queries.vector_codes(spark, sample_dir("sf0.01")), reference_codes(rows)
    )


def test_handles_malformed_vectors_large_values_ties_and_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(vector_codes, "_SLAB", 100)
    rng = random.Random(1)
    rows = [
        (n // 2, [rng.choice([-0.5, -1e-9, 0.25]) for _ in range(15)], n % 3 or None)
        for n in range(60)
    ]
    rows += [
        (n, [rng.uniform(-1e5, 1e5) for _ in range(15)], 4) for n in range(100, 110)
    ]
    rows += [
        rows[0],
        (None, [1.0] * 15, 1),
        (-5, [], 1),
        (2**40, [2.0], None),
        (200, [1e14] * 15, 5),
        (201, [3e14], 5),
    ]
    rows += [
        (-9, vector, 1)
        for vector in (None, [None], [1.0, math.nan], [math.inf], [0.0, -math.inf])
    ]
    create_vectors_df(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = reference_codes(rows)
    assert {row[2] is None for row in expected} == {True, False}
    assert_rows_equal(queries.vector_codes(spark, str(tmp_path)), expected)


def test_encoding_round_trips_with_fewer_vectors_than_centroids(spark):
    rows = [(1, (0.5, -0.25, 3.0), 0), (2, (1.0, 0.0, -2.0), 0)]
    codebooks = fit_codebooks(create_vectors_df(spark, rows), parts=2, rounds=1)
    decoded_df = encode_vectors(create_vectors_df(spark, rows), codebooks).select(
        "vec_id", codebooks.decode(), "error"
    )
    assert_rows_equal(
        decoded_df, [(vec_id, (*vector, 0.0), 0) for vec_id, vector, _ in rows]
    )


def test_empty_input_returns_no_codes_and_integer_overflow_raises(spark):
    empty_df = create_vectors_df(spark, [])
    assert encode_vectors(empty_df, fit_codebooks(empty_df)).isEmpty()
    with pytest.raises(ValueError, match="too large"):
        fit_codebooks(create_vectors_df(spark, [(1, [-1e30], 0)]))
