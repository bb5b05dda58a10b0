"""An exact similarity join on names, using trigram Jaccard similarity.

Comparing all names that share a trigram would pair up everything called "... Labs". With trigrams ordered from
rare to common, two sufficiently similar names must share several of their first few (the prefix filter, as
described by Wang, Li and Feng, SIGMOD 2012). Names are therefore joined on signatures, small sets of their rarest
trigrams, and a bitmap filter prunes nearly all false positives within the join. Neither step introduces false
negatives. Names are deduplicated before comparison.
"""

import math
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchwatch.functions.text import jaccard_similarity, normalize_name, trigrams
from launchwatch.operators.joins import skew_join
from launchwatch.session import materialize

# Long names that would exceed this many signatures use fewer trigrams per signature.
_SIGNATURE_BUDGET = 250

# Prevents floating-point error in a product such as 0.6 * 5 from tightening a bound.
_EPSILON = 1e-9


def fuzzy_join_names(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    threshold: float,
    max_width: int = 2,
) -> DataFrame:
    """Join left and right rows whose names have a ``similarity`` of at least ``threshold``.

    Names are compared in lower case, on ``a-z`` and ``0-9`` only. The two sides must not share any column names.
    ``max_width`` is the maximum number of trigrams per signature and only affects performance: raising it from 2
    to 3 yields a quarter of the false-positive candidates but more than twice as many signatures.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    left = _with_name_id(left, left_col, "_left")
    right = _with_name_id(right, right_col, "_right")
    names = materialize(
        _encode_trigrams_by_frequency(
            left.selectExpr("_left AS id", "_text", "true AS is_left")
            .unionByName(right.selectExpr("_right AS id", "_text", "false AS is_left"))
            .distinct()
        )
    )
    left_names = names.filter("is_left")
    right_names = names.filter("NOT is_left")

    pairs = _find_candidate_pairs(
        left_names, right_names, threshold - _EPSILON, max_width
    )
    pairs = skew_join(
        pairs, left_names.selectExpr("id AS _left", "grams AS _left_grams"), "_left"
    )
    pairs = skew_join(
        pairs, right_names.selectExpr("id AS _right", "grams AS _right_grams"), "_right"
    )
    pairs = pairs.select(
        "_left",
        "_right",
        jaccard_similarity("_left_grams", "_right_grams").alias("similarity"),
    )
    pairs = skew_join(
        left.drop("_text"), pairs.filter(F.col("similarity") >= threshold), "_left"
    )
    return skew_join(pairs, right.drop("_text"), "_right").drop("_left", "_right")


def _with_name_id(df: DataFrame, name_col: str, id_col: str) -> DataFrame:
    return df.withColumn("_text", normalize_name(name_col)).withColumn(
        id_col, F.expr("unhex(sha1(_text))")
    )


def _encode_trigrams_by_frequency(names: DataFrame) -> DataFrame:
    """Encode each name's trigrams as a hashed ``bitmap`` and as ``grams``, integer codes sorted rarest first."""
    grams = materialize(names).select(
        "id", "is_left", F.explode(trigrams("_text")).alias("gram")
    )
    # Safe to broadcast: there are at most 36**3 = 46,656 trigrams, regardless of the number of names.
    ranks = F.broadcast(
        grams.groupBy("gram").agg(
            F.expr("count(*) * 46656 + bigint(conv(gram, 36, 10)) AS rank")
        )
    )
    return (
        grams.join(ranks, "gram")
        .groupBy("id", "is_left")
        .agg(
            F.expr("sort_array(collect_list(rank)) AS grams"),
            F.expr("bit_or(1L << (hash(gram) & 63)) AS bitmap"),
        )
    )


def _find_candidate_pairs(
    left: DataFrame, right: DataFrame, threshold: float, max_width: int
) -> DataFrame:
    """Return the (``_left``, ``_right``) name id pairs that share a signature and may meet the threshold.

    The right name's trigram count determines the signature width. Each left name generates signatures at every
    width that a right name of compatible size could use.
    """
    left_signatures, right_signatures = [], []
    for width, right_ranges in _size_ranges_by_width(threshold, max_width).items():
        left_ranges = [
            (min_size * threshold, max_size / threshold)
            for min_size, max_size in right_ranges
        ]
        left_signatures.append(
            _generate_signatures(
                left.filter(_size_range_predicate(left_ranges)), threshold, width
            )
        )
        right_signatures.append(
            _generate_signatures(
                right.filter(_size_range_predicate(right_ranges)), threshold, width
            )
        )
    # Each bit set in only one bitmap implies at least one trigram that the names do not share.
    max_overlap = "least(l.room, r.room, (l.size + r.size - bit_count(l.bitmap ^ r.bitmap)) DIV 2)"
    # Force a sort-merge join: Spark estimates the signatures at the size of the names and might broadcast them.
    index = reduce(DataFrame.unionByName, right_signatures).hint("merge")
    return (
        reduce(DataFrame.unionByName, left_signatures)
        .alias("l")
        .join(index.alias("r"), "signature")
        .filter(f"{max_overlap} >= (l.size + r.size) * {threshold / (1 + threshold)}D")
        .selectExpr("l.id AS _left", "r.id AS _right")
        .distinct()
    )


def _size_ranges_by_width(
    threshold: float, max_width: int
) -> dict[int, list[tuple[int, int]]]:
    """Map each signature width to the ranges of trigram counts that use it.

    A name uses the largest width allowed by its minimum required overlap and the signature budget.
    """

    def choose_width(size: int) -> int:
        min_overlap = math.ceil(size * threshold)
        widths = range(2, min(max_width, min_overlap) + 1)
        return max(
            (
                w
                for w in widths
                if math.comb(size - min_overlap + w, w) <= _SIGNATURE_BUDGET
            ),
            default=1,
        )

    ranges = {1: [(_SIGNATURE_BUDGET + 1, 2**31)]}
    for width, run in groupby(range(1, _SIGNATURE_BUDGET + 1), choose_width):
        sizes = list(run)
        ranges.setdefault(width, []).append((sizes[0], sizes[-1]))
    return ranges


def _size_range_predicate(ranges: list[tuple[float, float]]) -> str:
    return " OR ".join(
        f"size(grams) BETWEEN {min_size}D AND {max_size}D"
        for min_size, max_size in ranges
    )


def _generate_signatures(names: DataFrame, threshold: float, width: int) -> DataFrame:
    """Hash every combination of ``width`` trigrams that could be the first ones shared with a similar name.

    ``room`` is the upper bound on the two names' trigram overlap in that case.
    """
    max_unmatched = f"size(grams) - int(ceil(size(grams) * {threshold}D))"
    signatures = names.filter(f"size(grams) >= {width}").selectExpr(
        "id", "grams", "bitmap", "-1 AS at", "0L AS signature"
    )
    for offset in range(width):
        last_index = f"least({max_unmatched}, size(grams) - {width}) + {offset}"
        signatures = signatures.withColumn(
            "at", F.expr(f"explode(sequence(at + 1, {last_index}))")
        )
        signatures = signatures.withColumn(
            "signature", F.expr("xxhash64(signature, grams[at])")
        )
    max_overlap = f"size(grams) - at + {width - 1}"
    return signatures.selectExpr(
        "signature", "id", "bitmap", "size(grams) AS size", f"{max_overlap} AS room"
    )
