"""Logistic regression shared by the predictive models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, col, exp, lit

# Approximate minimum probability for every class, regardless of model confidence.
_PROBABILITY_FLOOR = 1e-6


def fit_classifier(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, num_classes: int
) -> LogisticRegressionModel:
    """Fit a classifier on numeric ``feature_cols``. ``label_col`` holds class indices from 0 to ``num_classes - 1``.

    One all-zero example per class is added as a weak prior, so the model includes every class even
    when the training data is small or empty.
    """
    prior = examples.sparkSession.range(num_classes, numPartitions=1).select(
        "id", *(lit(0.0) for _ in feature_cols)
    )
    training_data = examples.select(
        col(label_col).cast("long").alias("label"), *feature_cols
    ).union(prior)
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(training_data)
    return LogisticRegression(
        family="multinomial", maxIter=50, tol=1e-5, regParam=1e-3
    ).fit(assembled)


def with_probabilities(
    model: LogisticRegressionModel, df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Add a ``probabilities`` array with one positive value per class, summing to 1.

    The coefficients are applied as column expressions. This keeps scoring in generated code and avoids
    serializing the model, whose training summary references the Spark session and may not be serializable.
    """
    coefficients = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    margins = [
        sum(
            (col(name) * weight for name, weight in zip(feature_cols, weights)),
            lit(intercept),
        )
        for weights, intercept in zip(coefficients.tolist(), intercepts.tolist())
    ]
    exp_margins = [
        exp(col("margins")[label] - array_max("margins"))
        for label in range(model.numClasses)
    ]
    scale = (1 - model.numClasses * _PROBABILITY_FLOOR) / sum(exp_margins)
    probabilities = array(
        *(_PROBABILITY_FLOOR + scale * exp_margin for exp_margin in exp_margins)
    )
    return df.withColumn("margins", array(*margins)).select(
        *df.columns, probabilities.alias("probabilities")
    )
