"""Utilities for half-open spans (``start``, ``end``) over a document's words or bytes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchwatch.llm.corpus import join_texts


def merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent spans within each group of ``keys``."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    merged_start = F.max(F.expr("if(opens, start, NULL)")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    merged = flagged.select(*keys, merged_start.alias("start"), "end")
    return merged.groupBy(*keys, "start").agg(F.max("end").alias("end"))


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each document's merged ``spans`` as a sorted array, and their total length as ``n_removed``."""
    grouped = merge_spans(spans, "doc_id").groupBy("doc_id")
    spans_by_doc = grouped.agg(
        F.expr("sort_array(collect_list(struct(start, end))) AS spans")
    )
    return (
        join_texts(docs, spans_by_doc, how="left")
        .withColumn("spans", F.expr("coalesce(spans, array())"))
        .withColumn(
            "n_removed",
            F.expr(
                "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
            ),
        )
    )


def span_gaps(spans: str, length: str) -> Column:
    """Return the gaps (``start``, ``length``) before, between and after the sorted, disjoint spans in an array."""
    return F.expr(
        f"""zip_with(array_prepend({spans}.end, 0), array_append({spans}.start, {length}),
                     (first, last) -> struct(first AS start, last - first AS length))"""
    )
