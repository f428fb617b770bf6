"""Logistic regression on binned features, so solver cost doesn't grow with the number of examples."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, lit

from cardmart.sources.scratch import materialize

FEATURE_DECIMALS = 1
REGULARIZATION = 0.002


def fit_logistic_regression(
    examples: DataFrame, features: Mapping[str, Column], label: Column
) -> Column:
    """Fit a model for `label` and return the predicted probability as an expression over `features`.

    Features should be non-null and on a scale of a few units. Examples are grouped by label and by their
    features rounded to one decimal, so the input is scanned once and the solver iterates over weighted bins.
    With fewer than two distinct labels, no model can be fitted and the smoothed base rate is returned.
    """
    binned_features = [
        F.round(value.cast("double"), FEATURE_DECIMALS).alias(name)
        for name, value in features.items()
    ]
    bin_counts = materialize(
        examples.groupBy(*binned_features, label.cast("double").alias("label")).count()
    )
    label_counts = dict(bin_counts.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        return lit((label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2))

    estimator = LogisticRegression(weightCol="count", regParam=REGULARIZATION)
    model = estimator.fit(
        bin_counts.withColumn("features", array_to_vector(array(*features)))
    )
    terms = [
        value * float(weight)
        for value, weight in zip(features.values(), model.coefficients.toArray())
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
