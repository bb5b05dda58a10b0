"""Tests for shard assignment, checked against the optimum computed by dynamic programming."""

import random
import zlib
from collections import Counter

import pytest

from launchwatch.llm import queries, sharding
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    with_edge_case_rows,
)
from tests.support import sample_dir

RNG = random.Random(4)
SKEWED_TEXTS = [f"{n} é" + "x" * int(RNG.expovariate(1 / 300)) for n in range(220)]
CORPORA = {
    "uneven": (SKEWED_TEXTS + SKEWED_TEXTS[:30], 17),
    "one giant group": (SKEWED_TEXTS + ["copy " * 60] * 110, 40),
    "ties": ([f"{n:03}" for n in range(101)], 10),
    "fewer groups than shards": (list(EDGE_CASE_TEXTS), 40),
    "one shard": (SKEWED_TEXTS, 1),
}


@pytest.mark.parametrize("name", CORPORA)
def test_contiguous_partitioning_minimizes_max_shard_size(spark, monkeypatch, name):
    monkeypatch.setattr(sharding, "FAN_OUT", 4)
    docs = assign_doc_ids(CORPORA[name][0])
    n_shards = CORPORA[name][1]
    rows = (
        sharding.assign_shards(with_edge_case_rows(spark, docs), n_shards)
        .orderBy("shard", "slot")
        .collect()
    )

    groups = {}
    for doc_id in sorted(docs):
        data = (docs[doc_id] or "").encode()
        groups.setdefault(data, []).append((doc_id, len(data) + 16, zlib.crc32(data)))
    assert [row[:3] for row in rows] == [
        member for group in groups.values() for member in group
    ]
    assert len({(docs[row.doc_id] or "", row.shard) for row in rows}) == len(groups)

    shard_sizes, row_counts = Counter(), Counter()
    for row in rows:
        assert row.slot == row_counts[row.shard]
        row_counts[row.shard] += 1
        shard_sizes[row.shard] += row.size
    assert list(shard_sizes) == list(range(min(n_shards, len(groups))))
    group_sizes = [sum(member[1] for member in group) for group in groups.values()]
    assert max(shard_sizes.values()) == plain.min_shard_capacity(group_sizes, n_shards)


def test_empty_input_returns_no_rows(spark):
    assert sharding.assign_shards(documents(spark, [])).isEmpty()


def test_sample_is_split_into_forty_balanced_shards(spark):
    rows = queries.balanced_shards(spark, sample_dir("sf0.1")).toArrow().to_pandas()
    shard_sizes = rows.groupby("shard")["size"].sum()
    assert (
        shard_sizes.index.tolist() == list(range(40))
        and shard_sizes.max() < 1.25 * shard_sizes.min()
    )
    assert set(rows.law) == {"bytes"} and rows.grown_shard.isna().all()
