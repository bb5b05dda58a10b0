"""Replay landed polls through a schedule of cycles to simulate each run."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchwatch.plans.cycle import run_cycle
from launchwatch.rules import DEFAULT_RULES, AlertRules
from launchwatch.sources.store import TableStore
from launchwatch.sources.tables import (
    COUNT_SOURCES,
    NOTIFICATIONS,
    POST_POLLS,
    PRODUCT_COUNTS,
    PRODUCT_LINKS,
    PRODUCTS,
    QUEUED_MESSAGES,
)


def simulate_schedule(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_times: Sequence[datetime],
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Replay the polls into a new ``output_dir``, one batch per run time, and run a cycle after each batch.

    The outbox starts empty. Each batch ends before the first ``seq`` observed after its run time, and the last batch
    includes all remaining polls. Returns each product's final state, with the numbers of the run that inserted it and
    the run that received its latest poll (0 for none), and the vote counts of the alerts that the runs recorded.
    """
    polls = TableStore(spark, input_dir).read(POST_POLLS)
    landing_path = f"{output_dir}/{POST_POLLS.name}.parquet"
    store = TableStore(
        spark,
        input_dir,
        output_dir,
        ignore=[QUEUED_MESSAGES],
        landing={POST_POLLS.name: landing_path},
    )
    end_seqs = polls.select(
        *(
            F.min(F.when(F.col("observed_at") > time, F.col("seq")))
            for time in run_times
        )
    ).first()

    def read_state() -> list[DataFrame]:
        return [
            store.read(PRODUCTS).select("product_id"),
            store.read(COUNT_SOURCES),
            store.read(NOTIFICATIONS),
        ]

    states = [read_state()]
    for run_time, end_seq in zip(run_times, [*end_seqs[:-1], None]):
        is_in_batch = F.lit(True) if end_seq is None else F.col("seq") < end_seq
        polls.filter(is_in_batch).write.parquet(landing_path, mode="append")
        polls = polls.filter(~is_in_batch)
        run_cycle(store, run_time, rules)
        states.append(read_state())

    inserted, count_sources, notifications = map(_with_first_run, zip(*states))
    metrics = (
        store.read(PRODUCTS).select("product_id", "product_name", "product_url"),
        store.read(PRODUCT_COUNTS).select("product_id", "votes_count"),
        store.read(PRODUCT_LINKS)
        .groupBy("product_id")
        .agg(F.expr("min(company_id) AS company_id")),
        store.read(QUEUED_MESSAGES)
        .groupBy("product_id")
        .agg(F.expr("count(*) AS messages")),
        inserted.withColumnRenamed("run", "inserted_run"),
        count_sources.groupBy("product_id").agg(F.expr("max(run) AS counts_run")),
        notifications.filter("run > 0")
        .groupBy("product_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(run, num_votes))).num_votes AS alert_votes"
            )
        ),
    )
    summary = reduce(
        lambda left, right: left.join(right, "product_id", "left"), metrics
    )
    return summary.fillna(0, ["messages", "counts_run"]).withColumn(
        "alert_votes", F.expr("nvl(alert_votes, array())")
    )


def _with_first_run(versions: Sequence[DataFrame]) -> DataFrame:
    """Return the distinct rows across a table's successive versions, each with the first ``run`` it appeared in."""
    numbered = reduce(
        DataFrame.union,
        (df.withColumn("run", F.lit(run)) for run, df in enumerate(versions)),
    )
    return numbered.groupBy(*versions[0].columns).agg(F.expr("min(run) AS run"))
