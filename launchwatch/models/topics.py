"""Topic modelling to discover product categories from names and taglines.

Taglines are too short to cluster directly and consist largely of generic marketing language. Words are clustered
instead, based on the words they co-occur with far more often than expected by chance. Each product is then
assigned to the cluster in which its words have the highest total weight.
"""

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchwatch.functions.text import words
from launchwatch.operators.joins import skew_join
from launchwatch.operators.keyed import top_n_per_key
from launchwatch.rules import THRESHOLDS
from launchwatch.session import concurrently, materialize

_log = logging.getLogger(__name__)

# Length of the hashed context vectors, independent of the vocabulary size.
_DIMENSIONS = 512

# Minimum document frequency. Rarer words are assumed to be brand names.
_MIN_USES = 5

# Two words are associated if they co-occur within this window, in at least this many launches, with at least this lift.
_NEIGHBOURS = 4
_MIN_COOCCURRENCES = 2
_MIN_LIFT = 2.5

# Words in a category covering half the launches cannot have a lift above 2. So if both words appear in at least this
# share of launches, accept a lower lift, provided the count is this many standard deviations above the expected one.
_COMMON_SHARE = 0.05
_MIN_COMMON_LIFT = 1.2
_MIN_DEVIATIONS = 2

_CLUSTERING_ATTEMPTS = 3
_NUM_TOP_WORDS = 8


def launch_topics(
    products: DataFrame,
    counts: DataFrame,
    num_topics: int = 12,
    thresholds: Sequence[int] = THRESHOLDS,
) -> DataFrame:
    """Return each topic's ``top_words``, launch count and share of launches above each vote threshold.

    Launches with no informative words go to topic 0, so every launch is counted exactly once.
    """
    documents = materialize(
        products.select("product_id", words("product_name", "tagline").alias("words"))
    )
    word_topics = learn_word_topics(documents, num_topics)
    top_words = (
        top_n_per_key(
            word_topics, "topic_id", [F.desc("evidence"), "word"], _NUM_TOP_WORDS
        )
        .groupBy("topic_id")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(place, word))).word, ' ') AS top_words"
            )
        )
    )
    metrics = (
        assign_topics(documents, word_topics)
        .join(counts, "product_id", "left")
        .groupBy("topic_id")
        .agg(
            F.expr("count(*) AS launches"),
            F.expr("avg(votes_count) AS mean_votes"),
            *(
                F.expr(
                    f"count_if(votes_count > {threshold:d}) / count(*) AS share_over_{threshold}"
                )
                for threshold in thresholds
            ),
        )
    )
    return metrics.join(top_words, "topic_id", "left").select(
        "topic_id", "top_words", *metrics.columns[1:]
    )


def learn_word_topics(documents: DataFrame, num_topics: int) -> DataFrame:
    """Fit the model, returning each informative ``word``'s ``topic_id``, total ``evidence`` and ``weight`` per use."""
    contexts = materialize(_build_context_vectors(documents))
    num_words = contexts.count()
    if num_words < 2 or num_topics < 2:
        _log.warning(
            "%d telling words cannot be split into %d topics, so there is only one",
            num_words,
            num_topics,
        )
        return contexts.selectExpr("word", "1 AS topic_id", "evidence", "weight")

    def make_fit_task(seed: int):
        kmeans = KMeans(
            k=min(num_topics, num_words),
            distanceMeasure="cosine",
            weightCol="evidence",
            seed=seed,
        )
        return lambda: kmeans.fit(contexts)

    models = concurrently(
        documents.sparkSession, *map(make_fit_task, range(_CLUSTERING_ATTEMPTS))
    )
    best = min(models, key=lambda model: model.summary.trainingCost)
    return materialize(
        best.transform(contexts).selectExpr(
            "word", "prediction + 1 AS topic_id", "evidence", "weight"
        )
    )


def assign_topics(documents: DataFrame, word_topics: DataFrame) -> DataFrame:
    """Return each product's ``topic_id``, or 0 if none of its words is in the model."""
    assignments = (
        skew_join(
            documents.selectExpr(
                "product_id", "explode(array_distinct(words)) AS word"
            ),
            word_topics,
            "word",
        )
        .groupBy("product_id", "topic_id")
        .agg(F.expr("sum(weight) AS support"))
        .groupBy("product_id")
        .agg(F.expr("max_by(topic_id, struct(support, -topic_id)) AS topic_id"))
    )
    return (
        documents.select("product_id")
        .join(assignments, "product_id", "left")
        .fillna(0, ["topic_id"])
    )


def _build_vocabulary(documents: DataFrame) -> DataFrame:
    """Return each word with its document frequency (``uses``), excluding rare words, numbers and stop words."""
    return (
        documents.selectExpr("explode(array_distinct(words)) AS word")
        .groupBy("word")
        .agg(F.expr("count(*) AS uses"))
        .filter(f"uses >= {_MIN_USES}")
        .filter(
            ~F.col("word").rlike(
                rf"^(\d+|{'|'.join(StopWordsRemover.loadDefaultStopWords('english'))})$"
            )
        )
    )


def _score_cooccurrences(documents: DataFrame) -> DataFrame:
    """Return word pairs that co-occur more than expected, with their Poisson log-likelihood ratio (``surprise``)."""
    num_documents = documents.count()
    vocabulary = materialize(_build_vocabulary(documents))
    pairs = (
        documents.selectExpr("array_distinct(words) AS words")
        .selectExpr("words", "posexplode(words) AS (at, one)")
        .selectExpr("one", f"explode(slice(words, at + 2, {_NEIGHBOURS})) AS other")
        .selectExpr("stack(2, one, other, other, one) AS (word, neighbour)")
        .groupBy("word", "neighbour")
        .agg(F.expr("count(*) AS met"))
        .filter(f"met >= {_MIN_COOCCURRENCES}")
    )
    are_common = f"least(uses, neighbour_uses) >= {_COMMON_SHARE * num_documents}D"
    min_common_count = f"greatest({_MIN_COMMON_LIFT} * chance, chance + {_MIN_DEVIATIONS} * sqrt(chance))"
    return (
        skew_join(
            skew_join(pairs, vocabulary, "word"),
            vocabulary.toDF("neighbour", "neighbour_uses"),
            "neighbour",
        )
        .withColumn("chance", F.expr(f"uses / {num_documents} * neighbour_uses"))
        .filter(
            f"met >= {_MIN_LIFT} * chance OR ({are_common} AND met >= {min_common_count})"
        )
        .withColumn("surprise", F.expr("met * ln(met / chance) - met + chance"))
    )


def _build_context_vectors(documents: DataFrame) -> DataFrame:
    """Build a feature-hashed vector of co-occurrence scores for each word."""
    cooccurrences = materialize(_score_cooccurrences(documents))
    totals = cooccurrences.groupBy("word", "uses").agg(
        F.expr("max(surprise) AS closest"), F.expr("sum(surprise) AS evidence")
    )
    # Add each word as its own closest neighbour, so two words that co-occur only with each other get similar vectors.
    neighbours = cooccurrences.select("word", "neighbour", "surprise").union(
        totals.select("word", "word", "closest")
    )
    components = (
        neighbours.groupBy(
            "word", F.expr(f"pmod(hash(neighbour), {_DIMENSIONS}) AS at")
        )
        .agg(F.expr("sum(sqrt(surprise)) AS component"))
        .groupBy("word")
        .agg(F.expr("map_from_entries(collect_list((at, component))) AS components"))
    )
    vector = array_to_vector(
        F.expr(
            f"transform(sequence(0, {_DIMENSIONS - 1}), at -> coalesce(components[at], 0))"
        )
    )
    return (
        totals.join(components, "word")
        .select(
            "word",
            "evidence",
            F.expr("evidence / uses AS weight"),
            vector.alias("features"),
        )
        .sortWithinPartitions("word")
    )
