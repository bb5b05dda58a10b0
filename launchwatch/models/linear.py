"""Linear and logistic models, trained with Spark ML and scored as plain column expressions."""

import logging
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_log = logging.getLogger(__name__)

# Just enough L2 regularization to keep the weights finite when the labels are perfectly separable.
_RIDGE = 1e-3


def fit_linear(
    examples: DataFrame, features: Sequence[str], target: str, untrained: Column
) -> Column:
    """Return the least-squares prediction of ``target`` from ``features``, which must be non-null SQL expressions.

    Falls back to ``untrained`` if there are no examples or the target is constant.
    """
    score = _fit(examples, features, target, "gaussian")
    return untrained if score is None else score


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label: str, untrained: Column
) -> Column:
    """Return the probability that ``label`` is true, using logistic regression. Otherwise like ``fit_linear``."""
    score = _fit(examples, features, label, "binomial")
    return untrained if score is None else 1 / (1 + F.exp(-score))


def _fit(
    examples: DataFrame, features: Sequence[str], label: str, family: str
) -> Column | None:
    feature_array = F.expr(
        f"array({', '.join(f'double({feature})' for feature in features)})"
    )
    training = examples.select(
        array_to_vector(feature_array).alias("features"),
        F.expr(f"double({label}) AS label"),
    ).persist()
    try:
        if not training.selectExpr("min(label) < max(label)").first()[0]:
            _log.warning(
                "the examples hold nothing to learn about %s, so a fixed rule is used instead",
                label,
            )
            return None
        model = GeneralizedLinearRegression(
            family=family, regParam=_RIDGE, tol=1e-3
        ).fit(training)
    finally:
        training.unpersist()
    terms = [
        f"{weight:.17e}D * double({feature})"
        for weight, feature in zip(model.coefficients, features)
    ]
    return F.expr(" + ".join([f"{model.intercept:.17e}D", *terms]))
