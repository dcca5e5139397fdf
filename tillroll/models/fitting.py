"""Fit a generalised linear model on Spark, and apply it as a plain column expression."""

import logging
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

# A small ridge penalty keeps the fit stable when features are collinear.
RIDGE = 1e-3


def fit_linear_predictor(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label: Column,
    family: str,
    intercept: bool = True,
) -> Column | None:
    """Fit a GLM on ``feature_cols`` and return its linear predictor, before the inverse link.

    Logs a warning and returns None only if there are no examples or the label is constant.
    """
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    training = assembler.transform(examples).select(
        "features", label.cast("double").alias("label")
    )
    training.persist()
    try:
        count, min_label, max_label = training.agg(
            F.count("*"), F.min("label"), F.max("label")
        ).first()
        if min_label == max_label:
            logger.warning(
                "No %s model fits %d examples whose labels never vary", family, count
            )
            return None
        model = GeneralizedLinearRegression(
            family=family, regParam=RIDGE, fitIntercept=intercept
        ).fit(training)
    finally:
        training.unpersist()
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
