"""Cluster near-duplicate documents with an exact Jaccard similarity join on their word shingles.

1. Deduplicate identical shingle sets, keeping one representative document for each.
2. Compute PartEnum signatures for the representatives, and prune the most frequent ones where no match can be lost.
3. Assign all documents sharing a signature to a candidate bucket (``pool``) keyed by their smallest id, so every
   similar pair shares a bucket.
4. Split buckets into blocks, and compare the sets in each pair of blocks (a *tile*) exactly. Tasks emit only enough
   links to connect their matches, so no step writes a row per pair.

Jaccard distance is a metric, so all sets within half the maximum distance of a pivot link with each other. When links
are counted, such a cluster (``ball``) around each large bucket's centroid is counted by size, not compared pairwise.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchwatch.llm.arrays import flag_run_starts, iter_chunks, ragged_indices, mix64
from launchwatch.llm.corpus import (
    join_texts,
    deduplicate_by_id,
    checkpoint_to_scratch,
    settling,
    select_texts,
    with_computed_columns,
)
from launchwatch.llm.partenum import PartEnum, shingle_sets
from launchwatch.llm.repeats import pack_occurrences, find_repeated_keys
from launchwatch.operators.components import merge_components
from launchwatch.operators.joins import skew_join
from launchwatch.operators.keyed import top_n_per_key

# A block holds about this many sets of up to this many shingles each, or fewer sets if they are larger.
BLOCK_SIDE = 512
_PIVOT_SAMPLE_SIZE = 9


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A document's shingle set is its distinct n-grams of ``shingle_words`` words, with A-Z lowercased; a shorter text
    is a single shingle. Two documents are linked if their Jaccard similarity is at least ``threshold``. A text that
    is null or has no words has an empty set and no links. Rows with a null id are dropped, and the rest are
    deduplicated by id. Shingles are compared by 64-bit hash, and only within a candidate bucket.

    ``count_links`` adds ``n_links``, the number of other documents each one is linked to. This requires comparing
    bucket members outside the pivot cluster with all other members. Without it, pairs already known to be connected
    are skipped. Each set is held fully in memory, at eight bytes per word and about ten times that while its
    signatures are computed.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    docs = deduplicate_by_id(select_texts(docs))

    members = _group_identical_sets(docs, shingle_words)
    representatives = members.filter("doc_id = representative AND n_shingles > 0")
    candidates = _assign_candidate_buckets(
        join_texts(docs, representatives, how="left_semi"),
        representatives,
        shingle_words,
        min_similarity,
    )
    if count_links:
        sets = _shingle_candidates(
            docs,
            candidates.join(members.select("doc_id", "copies"), "doc_id"),
            shingle_words,
        )
        links = _build_links_with_counts(sets, min_similarity)
        components = _merge_components(links)
    else:
        components = _find_components(
            _shingle_candidates(docs, candidates, shingle_words), min_similarity
        )

    clustered = skew_join(
        members,
        components.withColumnRenamed("doc_id", "representative"),
        "representative",
        "left",
    )
    columns = [
        "doc_id",
        "n_shingles",
        "coalesce(component, representative) AS component_id",
    ]
    if count_links:
        link_counts = links.groupBy(F.col("doc_id").alias("representative")).agg(
            F.sum("n_links").alias("n_links")
        )
        clustered = skew_join(clustered, link_counts, "representative", "left")
        columns.append("coalesce(n_links, 0) + copies - 1 AS n_links")
    return clustered.selectExpr(*columns)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per ``cluster_near_duplicates`` cluster: the document with the smallest id, with all its columns."""
    docs = deduplicate_by_id(docs)
    duplicates = cluster_near_duplicates(docs, shingle_words, threshold).filter(
        "doc_id != component_id"
    )
    return join_texts(docs, duplicates.select("doc_id"), how="left_anti").to(
        docs.schema
    )


def _group_identical_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each document's ``n_shingles``, plus the ``representative`` and number of ``copies`` of its set."""

    def compute_digests(batches):
        for chunk in iter_chunks(batches):
            shingles, offsets = shingle_sets(pc.ascii_lower(chunk["text"]), width)
            prefix_sums = [
                np.insert(np.cumsum(mix64(shingles, seed)), 0, 0)[offsets]
                for seed in (1, 2)
            ]
            columns = [
                chunk["doc_id"],
                np.diff(offsets),
                *np.diff(prefix_sums).view(np.int64),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "high", "low"])

    digests = checkpoint_to_scratch(
        docs.mapInArrow(
            compute_digests, "doc_id long, n_shingles long, high long, low long"
        )
    )
    groups = digests.filter("n_shingles > 0").groupBy("high", "low")
    groups = groups.agg(
        F.min("doc_id").alias("smallest"), F.count("*").alias("copies")
    ).filter("copies > 1")
    return checkpoint_to_scratch(
        skew_join(digests, groups, ["high", "low"], "left").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(smallest, doc_id) AS representative",
            "coalesce(copies, 1) AS copies",
        )
    )


def _assign_candidate_buckets(
    docs: DataFrame, set_sizes: DataFrame, width: int, least: Fraction
) -> DataFrame:
    """Return the documents that may have a near-duplicate, each with its array of candidate buckets (``pools``)."""
    scheme = PartEnum(least)

    def compute_signatures(batches):
        for chunk in iter_chunks(batches):
            for signature, row, band, n_prunable in scheme.sign(
                *shingle_sets(pc.ascii_lower(chunk["text"]), width)
            ):
                yield pack_occurrences(
                    signature, chunk["doc_id"].to_numpy()[row], band, n_prunable
                )

    expected_signatures = int(
        (set_sizes.agg(F.sum("n_shingles")).first()[0] or 0)
        * scheme.signatures_per_shingle()
    )
    shared_signatures = find_repeated_keys(
        docs, compute_signatures, expected_signatures
    )
    shared_signatures = checkpoint_to_scratch(
        shared_signatures.selectExpr(
            "key AS signature", "doc_id", "start AS band", "length AS spare"
        )
    )
    signature_stats = shared_signatures.groupBy("signature").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("pool")
    )
    # Similar documents share more signatures than either can prune, so both keep their rarest shared signature.
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        F.desc("holders"), "pool"
    )
    retained_signatures = (
        skew_join(shared_signatures, signature_stats, "signature")
        # Reuse one shuffle for both the window and the deduplication below.
        .repartition("doc_id")
        .withColumn("so_far", F.count("*").over(frequency_window))
        .filter("so_far > spare")
    )
    members = checkpoint_to_scratch(
        retained_signatures.select("pool", "doc_id").distinct()
    )
    shared_buckets = members.groupBy("pool").count().filter("count > 1")
    return (
        skew_join(members, shared_buckets, "pool", "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_list("pool").alias("pools"))
    )


def _shingle_candidates(
    docs: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    def compute_shingles(batches):
        for chunk in iter_chunks(batches):
            shingles, offsets = shingle_sets(pc.ascii_lower(chunk["text"]), width)
            sets = pa.ListArray.from_arrays(
                offsets.astype(np.int32), shingles.view(np.int64)
            )
            yield chunk.drop_columns("text").append_column("shingles", sets)

    candidate_docs = join_texts(docs, candidates).select(*candidates.columns, "text")
    passthrough_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in candidates.dtypes
    )
    return checkpoint_to_scratch(
        candidate_docs.mapInArrow(
            compute_shingles, f"{passthrough_schema}, shingles array<long>"
        )
    )


def _build_links_with_counts(sets: DataFrame, least: Fraction) -> DataFrame:
    """Build enough links to span each component, with partial ``n_links`` that sum to each document's link count."""
    bucket_sizes = _explode_buckets(sets).groupBy("pool").count()
    large_buckets = checkpoint_to_scratch(
        bucket_sizes.filter(f"count > {BLOCK_SIDE}").select("pool")
    )
    if large_buckets.isEmpty():
        return checkpoint_to_scratch(
            _compare(
                _replicate_to_tiles(
                    _assign_blocks(
                        _explode_buckets(sets).withColumn("ball", F.col("doc_id"))
                    )
                ),
                least,
                True,
            )
        )

    large_bucket_members = skew_join(
        _explode_buckets(sets).select("pool", "doc_id"),
        large_buckets,
        "pool",
        "left_semi",
    )
    clusters = _cluster_around_pivots(
        sets,
        large_bucket_members.groupBy("doc_id").agg(F.min("pool").alias("pivot")),
        least,
    )
    cluster_sizes = (
        clusters.select(F.explode("pools").alias("pool"), "ball")
        .groupBy("pool", "ball")
        .count()
    )
    largest = checkpoint_to_scratch(
        cluster_sizes.groupBy("pool").agg(
            F.expr("max(struct(count, ball)).ball AS largest")
        )
    )
    members = skew_join(
        _explode_buckets(
            sets.join(clusters.select("doc_id", "ball"), "doc_id", "left")
        ),
        largest,
        "pool",
        "left",
    )
    members = members.withColumns(
        {
            "connected": F.expr("(ball = largest) IS TRUE"),
            "ball": F.coalesce("ball", "doc_id"),
        }
    )
    return checkpoint_to_scratch(
        _compare(_replicate_to_tiles(_assign_blocks(members)), least, True).union(
            clusters.select("doc_id", "ball", "n_links")
        )
    )


def _cluster_around_pivots(
    sets: DataFrame, pivots: DataFrame, least: Fraction
) -> DataFrame:
    """Return the sets near their ``pivot``, with their cluster's smallest id (``ball``) and intra-cluster ``n_links``.

    Any set is a valid pivot. A majority vote over a small sample's shingles approximates the cluster's centroid.
    """

    def compute_centroid(members: pa.Table) -> pa.Table:
        shingles, doc_counts = np.unique(
            pc.list_flatten(members["shingles"]).to_numpy(), return_counts=True
        )
        return pa.table(
            {
                "pivot": members["pivot"][:1],
                "centre": [shingles[2 * doc_counts > len(members)]],
            }
        )

    sets = checkpoint_to_scratch(sets.join(pivots, "doc_id"))
    samples = top_n_per_key(
        sets, "pivot", [F.xxhash64("doc_id")], _PIVOT_SAMPLE_SIZE
    ).groupBy("pivot")
    centroids = checkpoint_to_scratch(
        samples.applyInArrow(compute_centroid, "pivot long, centre array<long>")
    )
    overlaps = with_computed_columns(
        skew_join(sets, centroids, "pivot"),
        common="size(array_intersect(shingles, centre))",
    )
    cutoff = (1 + least) / 2
    in_cluster = f"common * {cutoff.denominator}L >= (size(shingles) + size(centre) - common) * {cutoff.numerator}L"
    clustered = checkpoint_to_scratch(
        overlaps.filter(in_cluster).select("pivot", "doc_id", "copies", "pools")
    )
    totals = clustered.groupBy("pivot").agg(
        F.min("doc_id").alias("ball"), F.sum("copies").alias("total")
    )
    return checkpoint_to_scratch(
        skew_join(clustered, totals, "pivot").selectExpr(
            "doc_id", "pools", "ball", "total - copies n_links"
        )
    )


def _find_components(sets: DataFrame, least: Fraction) -> DataFrame:
    """Find the connected components of similar sets. Adjacent blocks are compared first, resolving most buckets."""
    blocks = _assign_blocks(_explode_buckets(sets))
    adjacent_tiles = blocks.withColumn(
        "low", F.expr("explode(array_distinct(array(greatest(block - 1, 0), block)))")
    )
    components = _merge_components(
        _compare(adjacent_tiles.withColumn("high", F.col("low") + 1), least)
    )

    large_bucket_members = checkpoint_to_scratch(
        blocks.filter("n_blocks > 2").select("pool", "doc_id")
    )
    if large_bucket_members.isEmpty():
        return components
    sets = _prune_low_overlap_sets(
        sets.join(large_bucket_members, "doc_id", "left_semi"), least
    )
    members = large_bucket_members.join(sets, "doc_id").join(
        components, "doc_id", "left"
    )
    members = members.withColumn("component", F.coalesce("component", "doc_id"))
    component_sizes = members.groupBy("pool", "component").count().filter("count > 1")
    largest = component_sizes.groupBy("pool").agg(
        F.expr("max(struct(count, component)).component AS largest")
    )
    members = skew_join(members, largest, "pool", "left")
    tiles = _replicate_to_tiles(
        _assign_blocks(
            members.withColumn(
                "connected", F.expr("coalesce(component = largest, false)")
            )
        )
    )
    return _merge_components(_compare(tiles, least), earlier=components)


def _prune_low_overlap_sets(sets: DataFrame, least: Fraction) -> DataFrame:
    """Drop sets with too many unshared shingles to reach similarity ``least``. They matched only on boilerplate."""
    doc_shingles = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    shingle_stats = doc_shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
    )
    unshared_counts = (
        shingle_stats.filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )
    has_min_overlap = f"(size(shingles) - coalesce(own, 0)) * {least.denominator} >= size(shingles) * {least.numerator}L"
    return checkpoint_to_scratch(
        sets.join(unshared_counts, "doc_id", "left").filter(has_min_overlap).drop("own")
    )


def _explode_buckets(sets: DataFrame) -> DataFrame:
    return sets.select(
        "*", F.explode("pools").alias("pool"), F.lit(False).alias("connected")
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each bucket into ``n_blocks``, placing ``connected`` members after the first ``n_open`` blocks."""
    weight_expr = f"greatest(size(shingles), {BLOCK_SIDE})"
    block_counts = members.groupBy("pool").agg(
        F.expr(
            f"ceil(sum(if(connected, 0, {weight_expr})) / {BLOCK_SIDE**2}) AS n_open"
        ),
        F.expr(
            f"ceil(sum(if(connected, {weight_expr}, 0)) / {BLOCK_SIDE**2}) AS n_closed"
        ),
    )
    # Nearly every bucket is a single open block. Joining only the exceptions usually avoids shuffling the sets.
    split_buckets = checkpoint_to_scratch(
        block_counts.filter("n_open != 1 OR n_closed != 0")
    )
    return (
        skew_join(members, split_buckets, "pool", "left")
        .fillna({"n_open": 1, "n_closed": 0})
        .selectExpr(
            "*",
            "n_open + n_closed AS n_blocks",
            "if(connected, n_open + pmod(xxhash64(doc_id), n_closed), pmod(xxhash64(doc_id), n_open)) AS block",
        )
    )


def _replicate_to_tiles(blocks: DataFrame) -> DataFrame:
    """Replicate each member to every tile (``low``, ``high``) that includes its block and at least one open block."""
    other_block = F.explode(
        F.expr("sequence(0, if(connected, n_open, n_blocks) - 1)")
    ).alias("other")
    block_pairs = blocks.filter("n_open > 0").select("*", other_block)
    return block_pairs.selectExpr(
        "*", "least(block, other) AS low", "greatest(block, other) AS high"
    )


def _compare(tiles: DataFrame, least: Fraction, count_links: bool = False) -> DataFrame:
    link_count_columns = ["block", "copies", "pools", "ball"] * count_links
    projected = tiles.select(
        "pool", "low", "high", "doc_id", "shingles", *link_count_columns
    )
    return projected.groupBy("pool", "low", "high").applyInArrow(
        lambda tile: _links_in_tile(tile, least, count_links),
        "doc_id long, reaches long, n_links long",
    )


def _merge_components(links: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Merge links into the ``earlier`` components. Return the ``component`` of each id connected to a smaller one."""
    edges = links.selectExpr("doc_id AS a", "reaches AS b")
    with settling(links.sparkSession):
        merged = merge_components(
            edges, None if earlier is None else earlier.toDF("node", "component")
        )
    return merged.toDF("doc_id", "component")


def _links_in_tile(tile: pa.Table, least: Fraction, count_links: bool) -> pa.Table:
    """Return each linked document with the smallest id reachable from it within the tile (``reaches``)."""
    doc_ids = tile["doc_id"].to_numpy()
    sizes = pc.list_value_length(tile["shingles"]).to_numpy()
    overlaps = _count_pairwise_overlaps(
        ragged_indices(sizes)[0],
        pc.list_flatten(tile["shingles"]).to_numpy(),
        len(tile),
    )
    adjacency = (
        overlaps * least.denominator
        >= (sizes[:, None] + sizes - overlaps) * least.numerator
    )
    np.fill_diagonal(adjacency, False)

    labels = doc_ids
    min_over_neighbours = partial(
        np.min, axis=1, where=adjacency, initial=np.iinfo(np.int64).max
    )
    while (
        (
            neighbour_labels := min_over_neighbours(
                np.broadcast_to(labels, adjacency.shape)
            )
        )
        < labels
    ).any():
        labels = np.minimum(labels, neighbour_labels)

    n_links = np.zeros(len(tile), np.int64)
    if count_links:
        # Count each pair once: in its pivot cluster, or else in the tile of its two blocks in its first shared bucket.
        bucket_ids = pc.list_flatten(tile["pools"]).to_numpy()
        block_ids = tile["block"].to_numpy()
        is_earlier = bucket_ids < tile["pool"][0].as_py()
        rows = ragged_indices(pc.list_value_length(tile["pools"]).to_numpy())[0]
        is_tile_pair = (block_ids[:, None] == block_ids) == (
            tile["low"][0] == tile["high"][0]
        )
        cluster_ids = tile["ball"].to_numpy()
        is_tile_pair &= cluster_ids[:, None] != cluster_ids
        is_counted = (
            adjacency
            & is_tile_pair
            & (
                _count_pairwise_overlaps(
                    rows[is_earlier], bucket_ids[is_earlier], len(tile)
                )
                == 0
            )
        )
        n_links = is_counted @ tile["copies"].to_numpy()
    has_links = adjacency.any(axis=1)
    return pa.table(
        {
            "doc_id": doc_ids[has_links],
            "reaches": labels[has_links],
            "n_links": n_links[has_links],
        }
    )


def _count_pairwise_overlaps(
    row: np.ndarray, element: np.ndarray, n_rows: int, batch_size: int = 4096
) -> np.ndarray:
    """Count the elements each pair of distinct rows shares by multiplying their incidence matrix in column batches."""
    order = np.argsort(element, kind="stable")
    is_run_start = flag_run_starts(element[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    row = row[order][is_shared]
    column = np.cumsum(is_run_start[is_shared]) - 1
    overlaps = np.zeros((n_rows, n_rows), np.int64)
    split_points = np.flatnonzero(flag_run_starts(column // batch_size))[1:]
    for batch_rows, batch_columns in zip(
        np.split(row, split_points), np.split(column % batch_size, split_points)
    ):
        incidence = np.zeros((n_rows, batch_columns.max(initial=0) + 1), np.float32)
        incidence[batch_rows, batch_columns] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
