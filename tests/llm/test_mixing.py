"""Tests for weighted source mixing."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from launchwatch.llm import queries
from launchwatch.llm.mixing import cycling_weights, mix_sources, permute
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_sample_table
from tests.support import to_multiset, sample_dir


def corpus():
    """Build a skewed corpus with a dominant source, tiny sources, a null source and an empty one. All words are unique."""
    rng = random.Random(5)
    sources = (
        ["hot"] * 150
        + ["Zed"] * 40
        + ["é"] * 3
        + ["ｚ", "\U0001d4b5", ""]
        + [None] * 30
    )
    texts = [
        " ".join(f"{doc_id}:{position}" for position in range(rng.randint(1, 120)))
        for doc_id in range(len(sources))
    ]
    empty_text_rows = [(-1, None, None, "a"), (-2, "", None, "é")]
    return [
        (doc_id, texts[doc_id], None, source) for doc_id, source in enumerate(sources)
    ] + empty_text_rows


def assert_source_targets_met(usage_rows, input_rows):
    sizes = Counter()
    for _, text, _, source in input_rows:
        sizes[source] += len(plain.words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = plain.allocate_source_targets(
        sizes,
        {source: 1 + rank % 3 for rank, source in enumerate(sorted_sources)},
        sizes.total(),
        3,
    )
    assert sorted((row.doc_id, row.size) for row in usage_rows) == sorted(
        (row[0], len(plain.words(row[1]))) for row in input_rows
    )
    for row in usage_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
    for source, target in targets.items():
        assert sum(
            row.taken for row in usage_rows if row.source == source
        ) == pytest.approx(target, abs=0.501)


def test_mixture_meets_source_targets_in_full_blocks(spark):
    rows = corpus()
    docs = documents(spark, rows)
    mixture = mix_sources(
        docs, cycling_weights(1, 2, 3), block_words=16, shard_blocks=50
    )
    usage_rows = mixture.taken().collect()
    assert_source_targets_met(usage_rows, rows)

    blocks = mixture.blocks(docs).orderBy("shard", "slot").collect()
    assert [block[:2] for block in blocks] == [
        divmod(i, 50) for i in range(len(blocks))
    ]
    assert sum(len(block.words) != 16 for block in blocks) <= 3 * 7
    word_counts = Counter(word for block in blocks for word in block.words)
    assert max(word_counts.values()) == 3
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_per_doc == Counter({row.doc_id: row.taken for row in usage_rows})

    middle_word_counts = {
        row[0]: word_counts[f"{row[0]}:{len(plain.words(row[1])) // 2}"] for row in rows
    }
    assert to_multiset(mixture.whole_documents(docs.union(docs))) == Counter(
        {row: middle_word_counts[row[0]] for row in to_multiset(docs)}
    )


def test_mixture_depends_on_seed_but_not_partitioning_duplicates_or_null_ids(
    spark, settings
):
    rows = corpus() + [
        (1000 + n, text, None, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)
    ]

    def collect_pieces(rows, seed):
        return to_multiset(
            mix_sources(
                documents(spark, rows),
                cycling_weights(1, 2, 3),
                block_words=64,
                seed=seed,
            ).pieces
        )

    baseline = collect_pieces(rows, 0)
    reseeded = collect_pieces(rows, 1)
    settings(
        **{
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert (
        collect_pieces([*rows[::-1], *rows[:9], (None, "no id", None, "hot")], 0)
        == baseline
        != reseeded
    )


def test_source_counts_per_shard_have_multinomial_mean_and_variance(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'word' AS text", "string(id % 3) AS source"
    )
    weight = F.expr("CASE source WHEN '0' THEN 1 WHEN '1' THEN 3 END")
    pieces_df = mix_sources(docs, weight, block_words=1, shard_blocks=100).pieces
    counts = np.array(
        pieces_df.groupBy("shard")
        .pivot("source_id", [0, 1, 2])
        .count()
        .fillna(0)
        .collect()
    )[:, 1:]
    assert counts.mean(axis=0).tolist() == [25, 75, 0]
    assert counts[:, 0].var() == pytest.approx(100 * 0.25 * 0.75, rel=0.25)


def test_permute_is_bijective_for_any_size(spark):
    indexes_df = spark.sql(
        "SELECT size, explode(sequence(0, size - 1)) AS index FROM VALUES 1, 2, 7, 64, 1001 AS t(size)"
    )
    permuted_df = indexes_df.withColumn(
        "moved", permute(F.col("index"), F.col("size"), F.lit(3))
    )
    assert to_multiset(permuted_df.select("size", "moved")) == to_multiset(indexes_df)
    assert abs(permuted_df.filter("size = 1001").corr("index", "moved")) < 0.1


@pytest.mark.parametrize("docs", [{}, {1: None}])
def test_samples_no_words_from_empty_corpus_or_null_text(spark, docs):
    usage_df = mix_sources(documents(spark, docs), cycling_weights(1, 2, 3)).taken()
    assert usage_df.collect() == [(doc_id, 0, 0, 0.0, 0, None) for doc_id in docs]


def test_source_mix_meets_targets_on_sample_data(spark):
    rows = list(
        to_multiset(
            read_sample_table("documents").select(["doc_id", "text", "lang", "source"])
        )
    )
    assert_source_targets_met(
        queries.source_mix(spark, sample_dir("sf0.01")).collect(), rows
    )


def spark_xxhash64(*values):
    """Compute Spark's xxhash64 of strings and NumPy integers: each value's hash seeds the next, and nulls are skipped."""
    state = 42
    for value in values:
        if value is not None:
            state = xxhash.xxh64_intdigest(
                value.encode() if isinstance(value, str) else value.tobytes(), state
            )
    return state - (state >> 63 << 64)


def permuted(index, size, key):
    for round_index in np.arange(48, dtype=np.int32):
        partner = (spark_xxhash64(key, round_index) - index) % size
        index = (
            partner
            if spark_xxhash64(key, round_index, np.int64(max(index, partner))) < 0
            else index
        )
    return index


def sample_blocks(source, stream, quota, block_words, seed):
    """Yield a source's blocks in sampling order, epoch by epoch, until they total ``quota`` words."""
    blocks = [
        stream[start : start + block_words]
        for start in range(0, len(stream), block_words)
    ]
    n_full_blocks = len(stream) // block_words
    epoch = 0
    while quota > 0:
        key = np.int64(spark_xxhash64(source, np.int32(epoch), seed))
        for block in [
            blocks[permuted(i, n_full_blocks, key)] for i in range(n_full_blocks)
        ] + blocks[n_full_blocks:]:
            if quota > 0:
                yield block[:quota]
            quota -= len(block)
        epoch += 1


def test_block_assignments_match_sequential_reference(spark):
    rows = corpus()
    block_words = 32
    shard_blocks = 16
    seed = np.int32(3)
    docs = documents(spark, rows)
    mixture = mix_sources(
        docs,
        cycling_weights(1, 2, 3),
        block_words=block_words,
        shard_blocks=shard_blocks,
        seed=int(seed),
    )

    streams = defaultdict(list)
    for _, text, _, source in sorted(
        rows, key=lambda row: spark_xxhash64(np.int64(row[0]), seed)
    ):
        streams[source] += plain.words(text)
    blocks_by_source = [
        list(
            sample_blocks(
                row.source,
                streams[row.source],
                int(row.target + 0.5),
                block_words,
                seed,
            )
        )
        for row in mixture.sources.orderBy("source_id").collect()
    ]
    n_blocks = sum(map(len, blocks_by_source))
    shard_ids = (permuted(i, n_blocks, seed) // shard_blocks for i in range(n_blocks))
    blocks_by_shard = defaultdict(list)
    for source_id, blocks in enumerate(blocks_by_source):
        for draw_index, shard in enumerate(sorted(next(shard_ids) for _ in blocks)):
            blocks_by_shard[shard].append(
                (
                    spark_xxhash64(np.int32(source_id), np.int64(draw_index), seed),
                    tuple(blocks[draw_index]),
                )
            )

    expected = [
        (shard, slot, block)
        for shard, keyed_blocks in blocks_by_shard.items()
        for slot, (_, block) in enumerate(sorted(keyed_blocks))
    ]
    assert len(blocks_by_shard) > 20
    assert to_multiset(mixture.blocks(docs)) == Counter(expected)
