"""Mix data sources to target weights, in blocks with a fixed word count.

Each source's documents are concatenated in pseudorandom order and split into numbered blocks. The output is a
sequence of shards with a fixed number of slots. Per-source slot counts in a shard are a multinomial draw, conditioned
on the source totals so that sampling noise cannot move a source off its target. A source's n-th slot is mapped to a
block by a separate permutation for each source and epoch, and blocks are joined by index.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchwatch.llm.corpus import (
    join_texts,
    deduplicate_by_id,
    checkpoint_to_scratch,
    select_texts,
    with_computed_columns,
    with_offsets,
    words,
)
from launchwatch.operators.joins import skew_join

_SHUFFLE_ROUNDS = 48
_TICKETS_PER_ROW = 4096


@dataclass(frozen=True)
class Mixture:
    """Sampling plan for a data mixture.

    ``sources``: ``source``, ``source_id``, ``source_size`` and ``target``, with sizes in words.
    ``documents``: ``doc_id``, ``source_id`` and ``size``.
    ``pieces``: the document slices in each (``shard``, ``slot``). Each row places ``n_words`` words of ``doc_id``,
    starting at ``first_word``, at word offset ``at`` in the slot. ``epoch`` is the pass number over the source.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return words sampled (``taken``) per ``doc_id``, with ``size``, ``source_size``, ``target``, ``source``."""
        word_counts = self.pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
        return skew_join(
            self.documents.join(word_counts, "doc_id", "left"),
            self.sources,
            "source_id",
        ).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Assemble the ``words`` of each (``shard``, ``slot``) from the documents used to plan the mixture."""
        doc_slices = self.pieces.groupBy("doc_id").agg(
            F.expr("collect_list(struct(*)) AS pieces")
        )
        slice_expr = """inline(transform(pieces, piece -> struct(
            piece.shard, piece.slot, piece.at, slice(words, piece.first_word + 1, piece.n_words) AS words)))"""
        sliced = with_computed_columns(
            join_texts(deduplicate_by_id(select_texts(docs)), doc_slices), words=words()
        ).selectExpr(slice_expr)
        ordered_words = F.expr(
            "flatten(sort_array(collect_list(struct(at, words))).words) AS words"
        )
        return sliced.groupBy("shard", "slot").agg(ordered_words)

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return each full row of ``docs`` once per time its middle word is sampled, omitting rows with no words."""
        midpoint_slices = self.pieces.filter(
            "first_word <= size div 2 AND size div 2 < first_word + n_words"
        )
        docs = deduplicate_by_id(docs)
        return join_texts(docs, midpoint_slices.select("doc_id")).to(docs.schema)


def cycling_weights(*cycle: float) -> Column:
    """Return a weight expression that repeats ``cycle`` over the sources in code point order, nulls last."""
    return F.lit([float(weight) for weight in cycle])[F.col("source_id") % len(cycle)]


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``share`` times the corpus word count, allocated across ``source`` values by ``weight``.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_id`` (the source's rank in code point
    order). Null or negative weights count as 0. Each source is capped at ``max_epochs`` epochs, and any shortfall
    is redistributed to the others by weight. Each source contributes its target, rounded to a whole word. All
    blocks are full except a source's final block and the last block sampled from it.

    Null is treated as a separate source. Null or empty texts have size 0 and are never sampled. Rows with a null id
    are dropped and the rest are deduplicated by id. The result depends on the rows and ``seed``, not on partitioning.
    A very long text spans many blocks; counting its words requires holding them in memory as one array.
    """
    if min(max_epochs, block_words, shard_blocks) < 1 or share < 0:
        raise ValueError(
            "epochs, blocks and shards need a size, and the share cannot be negative"
        )
    doc_sizes = deduplicate_by_id(select_texts(docs, "source")).select(
        "doc_id", "source", F.size(words()).cast("long").alias("size")
    )
    doc_sizes = checkpoint_to_scratch(doc_sizes)
    sources = checkpoint_to_scratch(
        _compute_source_targets(doc_sizes, weight, share, max_epochs, block_words)
    )

    # Wrap the source in an array to make the join key null-safe.
    null_safe_key = {"source": F.array("source")}
    packed = with_offsets(
        doc_sizes,
        [F.asc_nulls_last("source"), F.xxhash64("doc_id", F.lit(seed)), "doc_id"],
        at="size",
    )
    packed = skew_join(
        packed.withColumns(null_safe_key), sources.withColumns(null_safe_key), "source"
    )
    packed = checkpoint_to_scratch(
        packed.selectExpr("doc_id", "source_id", "size", "at - source_start AS start")
    )
    block_range = F.expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
    )
    doc_blocks = packed.filter("size > 0").withColumn("block", F.explode(block_range))

    slots = _fill_slots(
        _sample_slot_counts(sources, shard_blocks, seed), block_words, seed
    )
    pieces = (
        # Force a sort-merge join: Spark estimates the size of `slots` from `sources` and would broadcast it.
        doc_blocks.join(slots.hint("merge"), ["source_id", "block"])
        .withColumn("low", F.expr(f"greatest(start, block * {block_words})"))
        .withColumn(
            "n_words",
            F.expr(f"int(least(start + size, block * {block_words} + length) - low)"),
        )
        .filter("n_words > 0")
        .selectExpr(
            "shard",
            "slot",
            f"int(low % {block_words}) AS at",
            "doc_id",
            "int(low - start) AS first_word",
            "n_words",
            "epoch",
            "size",
            "source_id",
        )
    )
    return Mixture(
        sources.select("source", "source_id", "source_size", "target"),
        packed.drop("start"),
        pieces,
    )


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. size - 1`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, CRYPTO 2012), which works for any size. Each round
    pairs all values around a pivot, and a hash bit shared by each pair decides whether its values swap.
    """

    def swap_or_not(value: Column, round_: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_), size) - value, size)
        return F.when(
            F.xxhash64(key, round_, F.greatest(value, partner)) < 0, partner
        ).otherwise(value)

    return F.aggregate(
        F.lit(list(range(_SHUFFLE_ROUNDS))), index.cast("long"), swap_or_not
    )


def _compute_source_targets(
    doc_sizes: DataFrame,
    weight: Column,
    share: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Return one row per source with its ``target``, its block count and the number of blocks to sample."""
    source_window = Window.orderBy(F.asc_nulls_last("source"))
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.select(
        "*",
        (F.row_number().over(source_window) - 1).alias("source_id"),
        (F.sum("source_size").over(source_window) - F.col("source_size")).alias(
            "source_start"
        ),
        (F.col("source_size") * max_epochs).alias("cap"),
    ).withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))

    # Water-filling: sources reach their caps in order of cap / weight. For each source, assume all earlier ones are
    # capped and compute the words per unit of weight for the rest. The true level is the maximum of these values.
    window_spec = "ORDER BY try_divide(cap, weight) NULLS LAST, source_id ROWS BETWEEN"
    allocated = f"coalesce(sum(cap) OVER ({window_spec} UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    remaining_weight = (
        f"sum(weight) OVER ({window_spec} CURRENT ROW AND UNBOUNDED FOLLOWING)"
    )
    level = f"try_divide(sum(source_size) OVER () * double({share}) - {allocated}, {remaining_weight})"
    return (
        sources.withColumn("level", F.expr(level))
        .withColumn(
            "target",
            F.expr("least(double(cap), weight * coalesce(max(level) OVER (), 0))"),
        )
        .withColumn("quota", F.expr("bigint(round(target))"))
        .withColumn(
            "n_blocks", F.expr(f"(source_size + {block_words - 1}) div {block_words}")
        )
        .withColumn(
            "rest",
            F.expr(
                f"(try_mod(quota, source_size) + {block_words - 1}) div {block_words}"
            ),
        )
        .withColumn(
            "n_draws",
            F.expr("if(quota = 0, 0, quota div source_size * n_blocks + rest)"),
        )
        .withColumn(
            "first_ticket", F.expr("sum(n_draws) OVER (ORDER BY source_id) - n_draws")
        )
        .withColumn("n_tickets", F.expr("sum(n_draws) OVER ()"))
    )


def _sample_slot_counts(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Sample the slot ``count`` per ``shard`` and source by globally permuting the block draws of all sources."""
    batches = sources.filter("n_draws > 0").selectExpr(
        "*", f"explode(sequence(0L, n_draws - 1, {_TICKETS_PER_ROW}L)) AS bundle"
    )
    repartitioned = _repartition_for_explode(batches, "source_id", "bundle")
    draws = repartitioned.selectExpr(
        "*",
        f"explode(sequence(bundle, least(bundle + {_TICKETS_PER_ROW}, n_draws) - 1)) AS n",
    )
    position = permute(F.expr("first_ticket + n"), F.col("n_tickets"), F.lit(seed))
    sharded = draws.withColumn("place", position).withColumn(
        "shard", F.expr(f"place div {shard_blocks}")
    )
    return sharded.groupBy(
        "shard", "source_id", "source", "source_size", "quota", "n_blocks"
    ).count()


def _fill_slots(counts: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Assign each (``shard``, ``slot``) a source ``block`` and the ``length`` in words to read from it."""
    running_total = F.sum("count").over(
        Window.partitionBy("source_id").orderBy("shard")
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("source_id", "draw", F.lit(seed)), "source_id", "draw"
    )
    key = F.xxhash64("source", "epoch", F.lit(seed))
    permuted_block = permute(F.col("turn"), F.col("n_full"), F.col("key"))
    return (
        _repartition_for_explode(counts.withColumn("so_far", running_total), "shard")
        .withColumn("draw", F.expr("explode(sequence(so_far - count, so_far - 1))"))
        .withColumns(
            {
                "epoch": F.expr("int(draw div n_blocks)"),
                "turn": F.expr("draw % n_blocks"),
            }
        )
        .withColumns({"slot": F.row_number().over(shard_window) - 1, "key": key})
        # A source's final block may be partial. Keep it last in each epoch so `turn` determines the words sampled.
        .withColumn("n_full", F.expr(f"source_size div {block_words}"))
        .withColumn(
            "block",
            F.when(F.expr("turn < n_full"), permuted_block).otherwise(F.col("turn")),
        )
        .withColumn(
            "length",
            F.expr(
                f"least({block_words}, quota - epoch * source_size - turn * {block_words})"
            ),
        )
        .select("shard", "slot", "source_id", "epoch", "block", "length")
    )


def _repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before an explode, since Spark would otherwise size tasks by their pre-explode input."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
