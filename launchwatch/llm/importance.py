"""Select documents that resemble a target corpus using importance resampling (Xie et al., NeurIPS 2023).

Both corpora are modelled as bags of hashed n-grams. A document's weight measures how much likelier its n-grams are
in the target than in the corpus. Adding Gumbel noise to the weights and taking the top k samples without replacement.
The corpus is scanned twice, to count features and to compute weights, and no text is shuffled. Weights and noise are
integers in thousandths of a nat, so the sample does not depend on summation order.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchwatch.llm.arrays import (
    iter_chunks,
    to_ragged_bytes,
    lookup_byte_mask,
    counts_to_offsets,
    runs,
)
from launchwatch.llm.corpus import (
    join_texts,
    checkpoint_to_scratch,
    settling,
    select_texts,
)
from launchwatch.llm.intern_table import NgramTable
from launchwatch.operators.numbering import number_rows

_WORD_BYTES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_UNITS_PER_NAT = 1000

# Maximum number of n-gram start positions (words) per table.
_TABLE_WORDS = (1 << 17) - 1


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing settings: space-joined n-grams of 1 to ``max_words`` words, hashed by CRC-32 into ``buckets``.

    A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased.
    """

    max_words: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 1 <= self.buckets <= 1 << 22:
            raise ValueError(
                "a feature needs a word, and there must be between 1 and 2**22 buckets"
            )

    def interned(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, NgramTable]]]:
        """Return each text's word count and an iterator of (row index per occurrence, n-gram table) pairs."""
        data, offsets = to_ragged_bytes(pc.ascii_lower(texts))
        in_word = lookup_byte_mask(data, _WORD_BYTES)
        starts, lengths = runs(in_word, offsets)
        # Put a single space after each word so that every n-gram is a contiguous slice.
        normalized = np.insert(data[in_word], np.cumsum(lengths), 32)
        row_offsets = np.searchsorted(starts, offsets)
        return np.diff(row_offsets), self._tables(
            normalized, counts_to_offsets(lengths + 1), row_offsets
        )

    def _tables(
        self, normalized: np.ndarray, word_offsets: np.ndarray, row_offsets: np.ndarray
    ):
        for first_word in range(0, row_offsets[-1], _TABLE_WORDS):
            word_idx = np.arange(
                first_word, min(first_word + _TABLE_WORDS, row_offsets[-1])
            )
            rows = np.searchsorted(row_offsets, word_idx, side="right") - 1
            extra_words, idx = np.nonzero(
                word_idx + np.arange(self.max_words)[:, None] < row_offsets[rows + 1]
            )
            starts = word_offsets[word_idx[idx]]
            ends = word_offsets[word_idx[idx] + extra_words + 1] - 1
            data = normalized[word_offsets[first_word] : ends.max()]
            yield rows[idx], NgramTable(
                data, starts - word_offsets[first_word], ends - starts, self.buckets
            )


def count_bucket_features(
    docs: DataFrame, features: FeatureConfig = FeatureConfig()
) -> np.ndarray:
    """Count the features in the ``text`` column per hash bucket. Each task emits at most one row per bucket."""

    def count_partition(batches):
        counts = np.zeros(features.buckets, np.int64)
        for chunk in iter_chunks(batches):
            for _, table in features.interned(chunk["text"])[1]:
                np.add.at(counts, table.buckets[table.used], table.counts[table.used])
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "features": counts[nonempty_buckets]}
        )

    partial_counts = select_texts(
        docs.select("text", F.lit(0).alias("doc_id"))
    ).mapInArrow(count_partition, "bucket long, features long")
    with settling(docs.sparkSession):
        totals = (
            partial_counts.groupBy("bucket")
            .agg(F.sum("features").alias("features"))
            .toArrow()
        )
    counts = np.zeros(features.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["features"].to_numpy()
    return counts


def compute_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's floored fixed-point log ratio of target to corpus frequency, with add-one smoothing."""
    smoothed_corpus = corpus_counts + 1
    smoothed_target = target_counts + 1
    ratios = (
        smoothed_target
        * float(smoothed_corpus.sum())
        / (smoothed_corpus * float(smoothed_target.sum()))
    )
    return np.floor(_UNITS_PER_NAT * np.log(ratios)).astype(np.int64)


def compute_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, features: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight`` (floored mean log ratio, or 0 if no features)."""

    def compute_weights(batches):
        for chunk in iter_chunks(batches):
            n_words, tables = features.interned(chunk["text"])
            n_features, log_ratio_sums = np.zeros((2, len(chunk)), np.int64)
            for rows, table in tables:
                n_features += np.bincount(rows, minlength=len(chunk))
                np.add.at(log_ratio_sums, rows, log_ratios[table.buckets][table.slots])
            columns = [
                chunk["doc_id"],
                n_words,
                n_features,
                log_ratio_sums // np.maximum(n_features, 1),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_words", "n_features", "weight"]
            )

    return select_texts(docs).mapInArrow(
        compute_weights, "doc_id long, n_words long, n_features long, weight long"
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    share: float,
    features: FeatureConfig = FeatureConfig(),
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Sample a ``share`` (rounded down) of the documents with at least ``min_words`` words to resemble ``target``.

    Returns each row's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``. The score is the weight plus
    noise that depends only on ``seed`` and the id. The top-scoring rows are sampled and ranked from 1, with ties
    broken by smallest id. All other rows have a null rank.

    A null or empty text has no features and a weight of 0. Duplicate rows are each counted and can each be sampled.
    Rows with a null id contribute to the statistics, but have no score and are never sampled. An empty target
    favours rare n-grams. Texts are loaded in full, using about ten bytes of memory per byte of the longest text.
    """
    if not 0 <= share <= 1:
        raise ValueError("the share to draw must be between 0 and 1")
    log_ratios = compute_log_ratios(
        count_bucket_features(docs, features), count_bucket_features(target, features)
    )
    uniform_expr = f"(bigint(conv(left(sha2('{seed:d}:' || doc_id, 256), 8), 16, 10)) + 0.5D) / {2**32}D"
    score_expr = (
        f"weight + floor(-{_UNITS_PER_NAT}D * ln(-ln({uniform_expr}))) AS score"
    )
    scored = checkpoint_to_scratch(
        compute_importance_weights(docs, log_ratios, features).selectExpr(
            "*", score_expr
        )
    )

    is_candidate = F.expr(f"n_words >= {min_words:d} AND doc_id IS NOT NULL")
    sample_size, min_score = _find_sample_cutoff(
        scored.filter(is_candidate), Fraction(share).limit_denominator(10**9)
    )
    meets_cutoff = is_candidate & (F.col("score") >= min_score)
    ranked = number_rows(
        scored.filter(meets_cutoff), [F.desc("score"), "doc_id", "n_features"], "rank"
    )
    ranked = ranked.withColumn("rank", F.expr(f"if(rank <= {sample_size}, rank, NULL)"))
    return ranked.unionByName(
        scored.filter(~meets_cutoff), allowMissingColumns=True
    ).drop("n_words")


def select_sampled_documents(docs: DataFrame, draw: DataFrame) -> DataFrame:
    """Return the full rows of ``docs`` whose ``doc_id`` has a rank in ``draw``, the output of ``resample``."""
    return join_texts(
        docs, draw.filter("rank IS NOT NULL").select("doc_id"), how="left_semi"
    ).to(docs.schema)


def _find_sample_cutoff(candidates: DataFrame, share: Fraction) -> tuple[int, int]:
    """Return the sample size and minimum sampled score, so that only rows meeting the cutoff need to be sorted."""
    # Safe to collect: scores are logs of 64-bit ratios in thousandths, so at most about 100,000 are distinct.
    histogram = sorted(candidates.groupBy("score").count().collect(), reverse=True)
    cum_counts = np.cumsum([count for _, count in histogram], dtype=np.int64)
    sample_size = int(share * int(cum_counts.max(initial=0)))
    return sample_size, (
        histogram[np.searchsorted(cum_counts, sample_size)].score if histogram else 0
    )
