"""Detect anomalous vote bursts that suggest purchased votes.

Organic votes arrive fastest at launch and then slow down, while purchased votes arrive all at once. The gain in each
step between polls is compared with the product's own vote rate so far, and the votes at its first poll with its
rate just after. The distribution of that ratio at each age is estimated from all launches using quantiles,
so that fraudulent launches do not inflate the baseline.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchwatch.functions.days import HOUR, SECOND, elapsed_time
from launchwatch.functions.tiers import vote_tier
from launchwatch.operators.keyed import OBSERVATION_ORDER, latest_per_key
from launchwatch.operators.timeline import (
    SkewAwareWindow,
    max_preceding,
    min_following,
    lead_row,
    lag_row,
)
from launchwatch.rules import THRESHOLDS
from launchwatch.session import materialize
from launchwatch.steps.ingest import filter_polls_with_votes

# Additive smoothing for the numerator and denominator, so that small vote counts cannot look like a surge.
_SMOOTHING = 5

# Ages are bucketed into bands that double in width: under 2 hours, 2 to 4, and so on. The last band is open-ended.
_LAST_AGE_BAND = 5

# The z-score of a normal distribution's 90th percentile, and a lower bound on the estimated spread.
_NORMAL_P90 = 1.2816
_MIN_SPREAD = 0.2


def suspicious_vote_bursts(
    polls_df: DataFrame,
    min_score: float = 3.5,
    min_excess_votes: int = 15,
    thresholds: Sequence[int] = THRESHOLDS,
) -> DataFrame:
    """Return the most anomalous step for each product with votes, along with a ``suspicious`` flag.

    ``score`` is the number of standard deviations by which the step's ``gain`` exceeds the ``expected_gain``.
    ``tier_gained`` is the alert tier that the step reached, and ``fell_back`` indicates that votes were later removed.
    A product with a single poll has no baseline vote rate, so its score is null and it is not flagged.
    """
    steps_df = materialize(compute_vote_steps(polls_df))
    # Safe to broadcast: one row per age band, and the number of bands is fixed.
    baseline_df = F.broadcast(fit_surge_baseline(steps_df))
    expected_gain_sql = f"(gain_at_pace + {_SMOOTHING}) * exp(typical) - {_SMOOTHING}"
    scored_df = (
        steps_df.join(baseline_df, "age_band", "left")
        .withColumn("tier", vote_tier("votes_count", thresholds))
        .selectExpr(
            "product_id",
            "observed_at AS burst_at",
            "votes_count",
            "gain",
            f"nvl2(surge, greatest({expected_gain_sql}, 0), NULL) AS expected_gain",
            "(surge - typical) / spread AS score",
            "if(votes_count - gain <= tier, tier, NULL) AS tier_gained",
            "coalesce(lowest_after < votes_count, false) AS fell_back",
        )
        .withColumn(
            "suspicious",
            F.expr(
                f"score >= {min_score} AND gain - expected_gain >= {min_excess_votes}"
            ),
        )
        .fillna(False, ["suspicious"])
    )
    return latest_per_key(
        scored_df,
        ["product_id"],
        scored_df.columns[1:],
        order=["suspicious", "score", "burst_at"],
    )


def compute_vote_steps(polls_df: DataFrame) -> DataFrame:
    """Compute each poll's vote ``gain`` and ``surge`` since the previous poll, or since launch for the first poll.

    The surge is the log ratio of the actual gain to the gain expected at the product's average vote rate so far.
    Small counts give noisy rates, so the rate is estimated with an upper confidence bound.
    Gains are measured from the running maximum, so that recovering from a dip is not mistaken for a burst.
    """
    # Negate the start time so that the maximum over preceding rows gives the earliest start.
    select_exprs = (
        "greatest(votes_count, 0) AS votes_count",
        "-unix_micros(least(observed_at, created_at)) AS start",
    )
    votes_df = materialize(
        filter_polls_with_votes(polls_df).selectExpr(
            "product_id", *OBSERVATION_ORDER, *select_exprs
        )
    )
    window = SkewAwareWindow(votes_df, "product_id", OBSERVATION_ORDER)
    steps_df = window.fold(
        window.distinct(votes_df),
        before=lag_row("observed_at"),
        after=lead_row("observed_at", "votes_count"),
        peak_before=max_preceding("votes_count"),
        start_before=max_preceding("start"),
        lowest_after=min_following("votes_count"),
    )
    launched_at = F.timestamp_micros(-F.greatest("start", "start_before"))
    prior_rate_sql = _vote_rate_sql("peak_before", "age")
    next_rate_sql = _vote_rate_sql("abs(after.votes_count - votes_count)", "wait")
    return (
        steps_df.select(
            "*",
            F.greatest(
                elapsed_time(launched_at, "before.observed_at", HOUR),
                F.lit(SECOND / HOUR),
            ).alias("age"),
            elapsed_time(
                F.coalesce("before.observed_at", launched_at), "observed_at", HOUR
            ).alias("duration"),
            elapsed_time("observed_at", "after.observed_at", HOUR).alias("wait"),
        )
        .selectExpr(
            "product_id",
            "observed_at",
            "votes_count",
            "lowest_after",
            "greatest(votes_count - coalesce(peak_before, 0), 0) AS gain",
            f"nvl2(before, {prior_rate_sql} * duration, {next_rate_sql} * nullif(duration, 0)) AS gain_at_pace",
            # First steps are bucketed by duration into separate, negative bands.
            f"nvl2(before, {_age_band_sql('age')}, -1 - {_age_band_sql('duration')}) AS age_band",
        )
        .withColumn(
            "surge",
            F.expr(f"ln((gain + {_SMOOTHING}D) / (gain_at_pace + {_SMOOTHING}))"),
        )
    )


def fit_surge_baseline(steps_df: DataFrame) -> DataFrame:
    """Estimate the median surge (``typical``) and the upper-tail ``spread`` for each ``age_band``."""
    quantiles_df = steps_df.groupBy("age_band").agg(
        F.percentile_approx("surge", [0.5, 0.9]).alias("surges")
    )
    spread_sql = f"greatest((surges[1] - surges[0]) / {_NORMAL_P90}, {_MIN_SPREAD})"
    return quantiles_df.selectExpr(
        "age_band", "surges[0] AS typical", f"{spread_sql} AS spread"
    )


def _vote_rate_sql(votes: str, hours: str) -> str:
    return f"try_divide(pow(sqrt({votes} + 1) + 1, 2), {hours})"


def _age_band_sql(hours: str) -> str:
    return f"least(floor(log2(greatest({hours}, 1))), {_LAST_AGE_BAND})"
