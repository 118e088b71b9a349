"""Scoring with a regression of known weights equals the sigmoid by hand."""

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import DenseMatrix, DenseVector

from riskframe.operators.features import feature_assembler, label_indexer
from riskframe.operators.models import LOGISTIC_THRESHOLD, score_with
from riskframe.schema import FEATURES
from tests.test_models import _borrowers

WEIGHTS = [0.8, -0.03, 0.5, 0.001, -0.0001, -0.02, 0.7, 0.05, 0.6, 0.1]
INTERCEPT = -1.2


def test_probabilities_are_the_sigmoid_of_known_weights(spark):
    df = _borrowers(spark, n=300)
    fixed = LogisticRegression(
        featuresCol="features", labelCol="label", family="binomial", threshold=LOGISTIC_THRESHOLD,
        regParam=0.0, elasticNetParam=0.0, standardization=False,
        lowerBoundsOnCoefficients=DenseMatrix(1, len(WEIGHTS), WEIGHTS),
        upperBoundsOnCoefficients=DenseMatrix(1, len(WEIGHTS), WEIGHTS),
        lowerBoundsOnIntercepts=DenseVector([INTERCEPT]), upperBoundsOnIntercepts=DenseVector([INTERCEPT]),
    )
    model = Pipeline(stages=[feature_assembler(), label_indexer("alphabetAsc"), fixed]).fit(df)
    weights = [float(w) for w in model.stages[-1].coefficients]
    intercept = float(model.stages[-1].intercept)
    assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(weights, WEIGHTS))
    assert math.isclose(intercept, INTERCEPT, rel_tol=1e-12)
    scored = score_with(model, df, "lr", LOGISTIC_THRESHOLD).collect()
    for row in scored:
        margin = intercept + sum(w * float(row[f]) for w, f in zip(weights, FEATURES))
        p = 1.0 / (1.0 + math.exp(-margin))
        assert abs(row.lr_probability - p) <= 1e-12
        assert row.lr_prediction == (1.0 if p > LOGISTIC_THRESHOLD else 0.0)
