"""Model queries for prediction, company matching, anomaly detection and topic discovery."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from launchwatch.models import bursts, company_match, early_votes, topics
from launchwatch.queries.base import read
from launchwatch.sources.tables import (
    COMPANIES,
    POST_POLLS,
    PRODUCT_COUNTS,
    PRODUCT_LINKS,
    PRODUCTS,
)

# Training cutoff: models train on data available by this time and score launches from this time onward.
DEFAULT_SPLIT = datetime(2024, 3, 6, tzinfo=UTC)

_OUTCOME_DELAY = timedelta(hours=early_votes.OUTCOME_HOURS)


def predict_breakout(
    spark: SparkSession, data_dir: str, split_at: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Predict each new launch's probability of exceeding 100 votes within a day, based on its first two hours."""
    return early_votes.predict_breakout(
        *read(spark, data_dir, POST_POLLS), split_at - _OUTCOME_DELAY, split_at
    )


def forecast_votes(
    spark: SparkSession, data_dir: str, split_at: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Forecast each new launch's vote count after one day, based on its first two hours."""
    return early_votes.forecast_votes(
        *read(spark, data_dir, POST_POLLS), split_at - _OUTCOME_DELAY, split_at
    )


def learned_company_match(
    spark: SparkSession, data_dir: str, split_at: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Predict the most likely company for each new product using only names, taglines and pitches."""
    return company_match.learned_company_match(
        *read(spark, data_dir, PRODUCTS, PRODUCT_LINKS, COMPANIES), split_at
    )


def suspicious_vote_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each launch's most anomalous vote increase and flag suspected vote buying."""
    return bursts.suspicious_vote_bursts(*read(spark, data_dir, POST_POLLS))


def launch_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from names and taglines and report how often each topic's launches exceed the thresholds."""
    return topics.launch_topics(*read(spark, data_dir, PRODUCTS, PRODUCT_COUNTS))
