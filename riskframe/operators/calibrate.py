"""Turn the models' probabilities into true chances of distress.

The models learn from rebalanced borrowers, among whom distress is more common than in
life, so their probabilities are too high.  The correction is the never-decreasing
function with the least squared error on borrowers they didn't learn from.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.schema import LABEL


def fit_correction(scored: DataFrame, probability: str) -> IsotonicRegressionModel:
    """The best never-decreasing course from ``probability`` to the observed label."""
    # Equal probabilities get one value, so their mean label and number say all about them.
    points = scored.groupBy(F.col(probability).alias("p")).agg(
        F.avg(LABEL).alias("observed"), F.count("*").cast("double").alias("rows"))
    return IsotonicRegression(featuresCol="p", labelCol="observed", weightCol="rows").fit(points)


def correct(df: DataFrame, correction: IsotonicRegressionModel, probability: str, name: str) -> DataFrame:
    """``df`` with the corrected ``probability`` as ``name``; between fitted points it runs straight."""
    fitted = correction.copy().setFeaturesCol(probability).setPredictionCol(name)
    # Rounding keeps the last digits of that course from going down.
    return fitted.transform(df).withColumn(name, F.round(name, 12))


def squared_errors(scored: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Mean squared error of each model before and after correction; ``columns`` has both by model."""
    errors = [
        F.struct(F.lit(model).alias("model"), *(
            F.avg(F.pow(F.col(column) - F.col(LABEL), 2)).alias(name)
            for name, column in zip(("error_before", "error_after"), pair, strict=True)))
        for model, pair in columns.items()
    ]
    return scored.agg(F.array(*errors).alias("errors")).select(F.inline("errors"))
